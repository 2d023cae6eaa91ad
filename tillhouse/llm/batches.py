"""Running numpy code over a column in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.runtime.shipping import ship_package

SLICE_SIZE = 1 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Have the session send Python 8 MB at a time, unless it sets a size itself.

    A task holds several copies of a batch outside the heap, which matters beside a large model.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, 8 * SLICE_SIZE)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Cut texts or lists into runs of about `size` bytes or elements. No value is divided."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(measure(values).fill_null(0).to_numpy() + 1, dtype=np.int64)
    firsts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    return (slice(first, end) for first, end in pairwise([*firsts, len(values)]))


def make_batch_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], Any],
    returns: str,
    size: int = SLICE_SIZE,
) -> Callable[[Column | str], Column]:
    """Turn a function of one slice of values into a function of a column.

    `compute` is broadcast with the model that it is bound to, so a worker unpacks that once. It
    returns one value per row or, for a struct, a dict with such a sequence for each field.
    """
    ship_package(spark)
    kind = to_arrow_type(DataType.fromDDL(returns))
    shared = spark.sparkContext.broadcast(compute)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for cut in iter_slices(batch, size):
                yield _as_arrow(shared.value(batch[cut]), kind)

    run.__name__ = getattr(compute, "func", compute).__name__
    return F.arrow_udf(run, returns)


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator],
    schema: str,
) -> DataFrame:
    """`mapInArrow` for a function that yields dicts of columns, or lists of rows."""
    ship_package(rows.sparkSession)
    kind = to_arrow_type(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in compute(batches):
            yield pa.RecordBatch.from_struct_array(_as_arrow(result, kind))

    run.__name__ = getattr(compute, "func", compute).__name__
    return rows.mapInArrow(run, schema)


def to_list_array(bounds: np.ndarray, values: Any) -> pa.ListArray:
    """Group a flat sequence, or a dict of them that are the fields of a struct, into one list per row."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _as_arrow(result: Any, kind: pa.DataType) -> pa.Array:
    if isinstance(result, dict):
        fields = list(kind)
        return pa.StructArray.from_arrays(
            [_as_arrow(result[f.name], f.type) for f in fields], fields=fields
        )
    return result.cast(kind) if isinstance(result, pa.Array) else pa.array(result, kind)
