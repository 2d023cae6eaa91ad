"""Read and write payment changes in the tab-separated text format used by database dumps.

Tabs, line breaks and backslashes are backslash-escaped, and `\\N` represents null. Unlike quoted CSV, this
distinguishes null from any string and keeps each record on one line, so large files are splittable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import array_of_matches
from tillhouse.functions.dates import is_valid_date_id, round_to_second, date_id_to_date
from tillhouse.model import DATES, MONEY, Table
from tillhouse.sources.warehouse import Warehouse

# Record fields in file order, mapped to the types they are parsed as.
FIELD_TYPES = {
    "change_id": "bigint",
    "payment_reference": "string",
    "date_id": "int",
    "amount": MONEY,
    "decline_reason": "string",
    "last_updated": "timestamp_ntz",
}

SEPARATOR = "\t"
BACKSLASH = "\\"
NULL = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}

PAYMENT_EXTRACT = Table("payment_extract")
PAYMENT_EXTRACT_REJECTS = Table("payment_extract_rejects")


def write_extract(changes_df: DataFrame, extract_dir: str) -> None:
    """Write one record per change to a new directory."""
    fields = (
        F.coalesce(_escape(F.col(name).cast("string")), F.lit(NULL))
        for name in FIELD_TYPES
    )
    changes_df.select(F.concat_ws(SEPARATOR, *fields)).write.text(extract_dir)


def read_extract(
    spark: SparkSession, extract_dir: str, *calendar_bounds: int
) -> DataFrame:
    """Parse an extract into typed columns, plus `problems` and the raw `record`. Malformed records never fail the read.

    A value that cannot be cast becomes null and its field is listed in `problems`. The same applies
    to dates outside the calendar. Pass the first and last date ids as `calendar_bounds` to override
    the default calendar. Change timestamps are rounded to whole seconds.
    """
    raw_df = spark.read.text(extract_dir).select(
        F.col("value").alias("record"), F.split("value", SEPARATOR).alias("parts")
    )
    raw_fields = {
        name: F.nullif(F.get("parts", index), F.lit(NULL))
        for index, name in enumerate(FIELD_TYPES)
    }
    typed_df = raw_df.withColumns(
        {
            name: (
                _unescape(raw_fields[name])
                if dtype == "string"
                else raw_fields[name].try_cast(dtype)
            )
            for name, dtype in FIELD_TYPES.items()
        }
    )
    error_conditions = {
        name: raw_value.isNotNull() & F.col(name).isNull()
        for name, raw_value in raw_fields.items()
    }
    error_conditions |= {
        "date_id": ~is_valid_date_id("date_id", *calendar_bounds),
        "field_count": F.size("parts") != len(FIELD_TYPES),
    }
    return typed_df.select(
        "change_id",
        "payment_reference",
        F.when(
            is_valid_date_id("date_id", *calendar_bounds), date_id_to_date("date_id")
        ).alias("full_date"),
        "amount",
        "decline_reason",
        round_to_second("last_updated").alias("last_updated"),
        array_of_matches(
            (condition, F.lit(name)) for name, condition in error_conditions.items()
        ).alias("problems"),
        "record",
    )


def ingest_extract(warehouse: Warehouse, extract_dir: str) -> DataFrame:
    """Publish all records of an extract as typed rows, and the raw text of malformed records to the rejects table."""
    calendar_bounds = (
        warehouse.read(DATES).agg(F.min("date_id"), F.max("date_id")).first()
        if warehouse.has(DATES)
        else ()
    )
    parsed_df = read_extract(warehouse.spark, extract_dir, *calendar_bounds)
    warehouse.replace(PAYMENT_EXTRACT, parsed_df.drop("problems", "record"))
    warehouse.replace(
        PAYMENT_EXTRACT_REJECTS,
        parsed_df.filter(F.size("problems") > 0).select(
            "change_id", "problems", "record"
        ),
    )
    warehouse.publish()
    return warehouse.read(PAYMENT_EXTRACT)


def _replace_each(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _escape(text: Column) -> Column:
    return _replace_each(text, {BACKSLASH: BACKSLASH * 2, **ESCAPES})


def _unescape(text: Column) -> Column:
    """Decode escape sequences, splitting on escaped backslashes first so they cannot start another sequence."""
    replacements = {escaped: original for original, escaped in ESCAPES.items()}
    segments = F.transform(
        F.split(text, r"\\\\"), lambda segment: _replace_each(segment, replacements)
    )
    return F.when(
        text.contains(BACKSLASH), F.array_join(segments, BACKSLASH)
    ).otherwise(text)
