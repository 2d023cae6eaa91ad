"""SCD Type 2 history for payments, since the fact table stores only current state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import record
from tillhouse.functions.statuses import status_after_change
from tillhouse.model import PAYMENT_STATE_COLUMNS, Table
from tillhouse.operators.merge import latest_per_key
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.runtime.scratch import materialize

PAYMENT_HISTORY = Table("payment_history", key=("payment_reference", "version_no"))


def build_payment_versions(valid_changes: DataFrame) -> DataFrame:
    """Build a version for each state change of a staged payment, valid until the next version.

    Changes with the same timestamp (to the second) are deduplicated, keeping the last to arrive.
    A change that repeats the previous state does not create a version.
    """
    state = F.struct(*PAYMENT_STATE_COLUMNS, "is_deleted")
    deduplicated_changes = materialize(
        latest_per_key(valid_changes, ["payment_reference", "last_updated"])
    )
    timeline = OrderedGroups.of(
        deduplicated_changes, ["payment_reference"], ["last_updated"]
    )
    versions = (
        timeline.max_before(previous=record(time="last_updated", state=state))
        .filter(~F.col("previous.state").eqNullSafe(state))
        .running_sum(version_no=F.lit(1))
        .min_after(valid_to="last_updated")
    )
    return versions.rows.withColumn("status", status_after_change()).select(
        "payment_reference",
        F.col("version_no").cast("int"),
        "change_id",
        F.col("last_updated").alias("valid_from"),
        "valid_to",
        *PAYMENT_STATE_COLUMNS,
        "is_deleted",
    )
