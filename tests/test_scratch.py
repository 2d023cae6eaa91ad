"""Check that intermediate tables are deleted once they are no longer needed."""

from tests.compare import collect_sorted_rows, list_intermediate_tables
from tillhouse.runtime.scratch import materialize, materialize_result, temporary_steps


def test_materialize_result_keeps_only_the_result_until_enclosing_scope_exits(spark):
    input_df = materialize(spark.range(3))
    tables_before = list_intermediate_tables(spark)
    with temporary_steps(spark):
        result_df = materialize_result(
            spark, lambda: materialize(input_df.filter("id > 0")).filter("id < 2")
        )
        assert len(list_intermediate_tables(spark) - tables_before) == 1
        assert collect_sorted_rows(result_df) == [(1,)]
    assert list_intermediate_tables(spark) == tables_before
