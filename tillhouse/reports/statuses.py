"""Status history reports: point-in-time statuses for each payment, and status transitions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_of, explode_structs, record
from tillhouse.functions.dates import seconds_between, to_date_id
from tillhouse.model import ENTITIES, Entity
from tillhouse.operators.joins import join_group_summary, with_latest_before
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.unions import union_all
from tillhouse.runtime.scratch import materialize, release_materialized
from tillhouse.sources.reviews import filter_complete_reviews

TRACKED_ATTRIBUTES = ("kyc_status", "onboarding_status", "risk_tier", "wallet_status")
TRANSITION_COLUMNS = ["attribute", "month_id", "from_value", "to_value"]


def statuses_at_payment(
    payments: DataFrame, history: DataFrame, *dimensions: DataFrame
) -> DataFrame:
    """Return each payment with its start-of-day entity statuses, plus point-in-time and current clearance flags.

    `dimensions` are the customer, merchant and wallet tables. They are never used as a fallback for a missing review.
    """
    enriched = payments
    for entity, dimension in zip(ENTITIES, dimensions, strict=True):
        current_statuses = dimension.select(
            entity.id, F.col(entity.status).alias(f"{entity.name}_today")
        )
        enriched = with_latest_before(
            enriched,
            _get_end_of_day_reviews(history, entity),
            [entity.id],
            entity.name,
            days_of=payments,
        )
        enriched = enriched.join(current_statuses, entity.id, "left")

    def is_cleared(status_cols: dict[Entity, str]) -> Column:
        return all_of(
            F.col(status_col).eqNullSafe(entity.cleared)
            for entity, status_col in status_cols.items()
        )

    return enriched.select(
        "payment_id",
        "date_id",
        "customer.kyc_level",
        "customer.kyc_status",
        "merchant.onboarding_status",
        "merchant.risk_tier",
        "wallet.wallet_status",
        is_cleared(
            {entity: f"{entity.name}.{entity.status}" for entity in ENTITIES}
        ).alias("cleared_then"),
        is_cleared({entity: f"{entity.name}_today" for entity in ENTITIES}).alias(
            "cleared_today"
        ),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count status intervals by attribute, start month and from/to value, with exact median and p90 durations.

    An interval spans an entity's consecutive reviews with the same value. Open intervals have a
    null `to_value` and duration.
    """
    attribute_values = materialize(
        union_all(_unpivot_tracked_attributes(history, entity) for entity in ENTITIES)
    )
    timestamped_value = record(time="valid_from", value="value")
    intervals = (
        OrderedGroups.of(attribute_values, ["attribute", "id"], ["valid_from"])
        .max_before(previous=timestamped_value)
        .filter(~F.col("previous.value").eqNullSafe(F.col("value")))
        .min_after(next=timestamped_value)
    )
    month = F.year("valid_from") * 100 + F.month("valid_from")
    seconds = seconds_between("valid_from", "next.time")
    transitions = intervals.rows.select(
        "attribute", month, "value", "next.value", seconds
    ).toDF(*TRANSITION_COLUMNS, "seconds")
    duration_counts = materialize(transitions.groupBy(transitions.columns).count())
    release_materialized(attribute_values)

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("through") >= percent * F.col("spells"), F.col("seconds")
            )
        )

    cumulative_counts = (
        OrderedGroups.of(duration_counts, TRANSITION_COLUMNS, ["seconds"])
        .running_sum(through="count")
        .rows
    )
    return (
        join_group_summary(
            cumulative_counts,
            duration_counts.groupBy(TRANSITION_COLUMNS).agg(
                F.sum("count").alias("spells")
            ),
            TRANSITION_COLUMNS,
        )
        .groupBy(*TRANSITION_COLUMNS, "spells")
        .agg(
            percentile(50).alias("median_seconds"), percentile(90).alias("p90_seconds")
        )
    )


def _get_end_of_day_reviews(history: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest review per entity ID and day. A review at exactly midnight belongs to the previous day."""
    date_id = to_date_id(F.col("valid_from") - F.lit(timedelta(microseconds=1))).alias(
        "date_id"
    )
    latest_review = F.max(F.struct("valid_from", "history_id", *entity.reviewed)).alias(
        "last"
    )
    return (
        filter_complete_reviews(history, entity)
        .groupBy(entity.id, date_id)
        .agg(latest_review)
        .select(entity.id, "date_id", "last.*")
    )


def _unpivot_tracked_attributes(history: DataFrame, entity: Entity) -> DataFrame:
    """Unpivot reviews to one row per entity ID, timestamp and attribute, keeping the highest `history_id` on ties."""
    reviews = filter_complete_reviews(
        history.replace("med", "medium", "risk_tier"), entity
    )
    latest_reviews = reviews.groupBy(entity.id, "valid_from").agg(
        F.max(F.struct("history_id", *entity.reviewed)).alias("last")
    )
    attribute_structs = (
        record(attribute=F.lit(name), value=f"last.{name}")
        for name in entity.reviewed
        if name in TRACKED_ATTRIBUTES
    )
    return latest_reviews.select(
        F.col(entity.id).alias("id"), "valid_from", explode_structs(*attribute_structs)
    )
