"""Test that deduplication operators clean up all intermediate tables their output does not depend on."""

from tests.compare import collect_sorted_rows, list_intermediate_tables
from tests.llm.samples import documents, generate_text
from tillhouse.llm.embedding_dedup import group_embeddings
from tillhouse.llm.simhash import drop_near_duplicates


def test_drop_near_duplicates_retains_only_drop_list_table(spark):
    tables_before = list_intermediate_tables(spark)
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, [generate_text(1, 50), generate_text(2, 50), generate_text(1, 50)]
        )
    )
    assert len(list_intermediate_tables(spark) - tables_before) == 1
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (1,)]


def test_group_embeddings_retains_only_row_and_group_tables(spark):
    tables_before = list_intermediate_tables(spark)
    grouped_df = group_embeddings(
        spark.range(3).selectExpr("id AS vec_id", "array(9d, pow(id, 6)) AS embedding")
    )
    assert len(list_intermediate_tables(spark) - tables_before) == 2
    assert collect_sorted_rows(grouped_df, "vec_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]
