"""Review records from `status_history`, one per review of a customer, merchant or wallet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import Entity


def filter_complete_reviews(history_df: DataFrame, entity: Entity) -> DataFrame:
    """Return an entity's records whose id and reviewed columns are all non-null. Jobs ignore incomplete records."""
    required_cols = [entity.id, *entity.reviewed]
    return (
        history_df.filter(F.col("entity") == entity.name)
        .dropna(subset=required_cols)
        .select("history_id", "valid_from", *required_cols)
    )
