"""Definitions and validation for the payment and fee change feeds.

A raw feed may contain duplicates, multiple versions of a key, and invalid rows. A row is invalid if
it has a null in a required column, a string over its length limit or an unmatched foreign key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import FEE_CHANGES, PAYMENT_CHANGES, Table
from tillhouse.operators.constraints import (
    apply_defaults,
    is_valid_row,
    with_violations,
)
from tillhouse.sources.tables import read_table, read_with_parents, read_parent_tables
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Feed:
    """A change feed: its staging table and its process name in the watermark table."""

    table: Table
    process: str

    def side_table(self, suffix: str) -> Table:
        """Return a side output table for this feed, such as `stg_fees_quarantine`."""
        return Table(f"{self.table.name}_{suffix}")


PAYMENT_FEED = Feed(PAYMENT_CHANGES, "payment_etl")
FEE_FEED = Feed(FEE_CHANGES, "fees_etl")
ALL_FEEDS = (PAYMENT_FEED, FEE_FEED)

Deliveries = Mapping[Feed, DataFrame]


def read_deliveries(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = ALL_FEEDS
) -> Deliveries:
    """Read the raw rows of each given feed."""
    return {feed: read_table(spark, data_dir, feed.table) for feed in feeds}


def validate_changes(
    warehouse: Warehouse, feed: Feed, changes_df: DataFrame
) -> DataFrame:
    """Validate raw changes against the warehouse's dimension and lookup tables, adding a `faults` column."""
    return with_violations(
        changes_df, feed.table, read_parent_tables(warehouse, feed.table)
    )


def filter_valid_changes(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the changes that passed validation, with null flags defaulted to false."""
    return apply_defaults(
        validated_df.filter(is_valid_row()).drop("faults"), feed.table
    )


def read_changes_with_faults(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    """Read a feed and validate it against the dimensions in the same directory, adding a `faults` column."""
    table_dfs = read_with_parents(spark, data_dir, [feed.table])
    return with_violations(table_dfs[feed.table], feed.table, table_dfs)


def read_valid_changes(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the valid rows of a feed, including duplicates and superseded versions."""
    return filter_valid_changes(read_changes_with_faults(spark, data_dir, feed), feed)
