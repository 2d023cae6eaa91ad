"""Row fingerprints for comparing two copies of a table without shuffling full rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column


def fingerprint(*columns: ColumnOrName) -> Column:
    """Compute a 64-bit hash of the column values. Column types must match in the tables being compared.

    Spark's hash functions skip nulls, which would make (x, null) and (null, x) collide, so each
    value is prefixed with a null flag.
    """
    return F.xxhash64(
        *(
            part
            for column in map(as_column, columns)
            for part in (column.isNull(), column)
        )
    )
