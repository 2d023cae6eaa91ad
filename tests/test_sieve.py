import pytest
from pyspark.sql import functions as F

from tests.builders import write_export
from tests.compare import collect_sorted_rows
from tillhouse.operators import sieve
from tillhouse.plans import merges
from tillhouse.plans.setup import open_warehouse
from tillhouse.sources.feeds import PAYMENT_FEED
from tillhouse.sources.tables import read_table


@pytest.mark.parametrize(
    ("max_words", "most_candidates"), [(sieve.MAX_WORDS, 1200), (2, 20000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_candidates
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(20000)
    keys_df = spark.range(0, 20000, 20).select(F.col("id").cast("int"))
    bloom_filter = sieve.BloomFilter(keys_df, ["id"], df)
    candidates = collect_sorted_rows(bloom_filter.candidates(df))
    non_matches = collect_sorted_rows(bloom_filter.others(df))
    assert (
        set(collect_sorted_rows(keys_df)) <= set(candidates)
        and len(candidates) <= most_candidates
    )
    assert sorted(candidates + non_matches) == collect_sorted_rows(df)


def test_large_merge_prunes_most_unchanged_keys_before_the_join(
    spark, tmp_path, monkeypatch
):
    export = write_export(
        tmp_path,
        fact_payment=[{"reference": f"r{number}"} for number in range(1, 3001)],
        stg_payment=[
            {"payment_reference": f"r{number}"} for number in range(10, 3011, 10)
        ],
    )
    join_input_counts = []
    original_decide = merges.decide

    def count_and_decide(existing_df, *args):
        join_input_counts.append(existing_df.count())
        return original_decide(existing_df, *args)

    monkeypatch.setattr(merges, "decide", count_and_decide)
    monkeypatch.setattr(merges, "MIN_SIFTED_CHANGES", 0)
    merge = merges.plan_payment_merge(
        open_warehouse(spark, export), read_table(spark, export, PAYMENT_FEED.table)
    )
    assert 300 <= join_input_counts[0] < 350
    expected_updates = [(number, f"r{number}") for number in range(10, 3001, 10)]
    assert collect_sorted_rows(merge.applied, "payment_id", "reference") == [
        *expected_updates,
        (3001, "r3010"),
    ]
