"""Fuzzy name matching to detect rejected merchants that may have re-registered under a similar name."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_group_summary


def _one_edit_patterns(name: Column) -> Column:
    """Return blocking keys: hashes of the name with a wildcard substituted or inserted at each position.

    Two names share a pattern if and only if their edit distance is at most 1, so common prefixes
    or words do not produce extra candidate pairs in the join.
    """
    length = F.length(name)

    def remove_char_at(pos: Column) -> Column:
        return F.concat(F.substr(name, F.lit(1), pos - 1), F.substr(name, pos + 1))

    positions = F.sequence(F.lit(1), length + 1)
    substitution_hashes = F.transform(
        F.slice(positions, 1, length), lambda pos: F.xxhash64(pos, remove_char_at(pos))
    )
    insertion_hashes = F.transform(positions, lambda pos: F.xxhash64(pos, name))
    return F.concat(substitution_hashes, insertion_hashes)


def _explode_name_patterns(merchants: DataFrame, name_col: str) -> DataFrame:
    return (
        merchants.select(name_col)
        .distinct()
        .withColumn("pattern", F.explode(_one_edit_patterns(F.col(name_col))))
    )


def similar_merchant_names(merchants: DataFrame) -> DataFrame:
    """Match each rejected merchant to non-rejected merchants whose names are within an edit distance of 1.

    Matching ignores spaces and ASCII case. Names are deduplicated before matching and then joined
    back to their merchants, so a name shared by many merchants is compared only once.
    """
    normalized_name = F.translate(
        "merchant_name", ascii_uppercase + " ", ascii_lowercase
    )
    is_rejected = F.col("onboarding_status") == "rejected"
    rejected = merchants.filter(is_rejected).select(
        F.col("merchant_id").alias("rejected_id"),
        F.col("merchant_name").alias("rejected_name"),
        normalized_name.alias("rejected_plain"),
    )
    non_rejected = merchants.filter(~is_rejected).select(
        "merchant_id", "merchant_name", normalized_name.alias("plain")
    )
    name_matches = (
        _explode_name_patterns(rejected, "rejected_plain")
        .join(_explode_name_patterns(non_rejected, "plain"), "pattern")
        .select("rejected_plain", "plain")
        .distinct()
        .withColumn("distance", F.levenshtein("rejected_plain", "plain"))
        .filter(F.col("distance") <= 1)
    )
    matched_merchants = join_group_summary(
        non_rejected, name_matches, ["plain"], "inner"
    )
    return join_group_summary(
        matched_merchants, rejected, ["rejected_plain"], "inner"
    ).select("rejected_id", "merchant_id", "rejected_name", "merchant_name", "distance")
