from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import write_export
from tests.compare import CLUSTER_LIKE_CONF, collect_sorted_rows, run_sql, settings
from tillhouse.catalog import JOBS
from tillhouse.model import PAYMENT_CHANGES, PAYMENTS
from tillhouse.quality.reconciliation import compare_payments
from tillhouse.quality.sql import PAYMENT_LABELS_SQL
from tillhouse.sources.tables import read_tables


@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
def test_labels_row_order_and_hashes_match_column_comparison(request, spark, export):
    export_dir = request.getfixturevalue(export)
    result = JOBS["reconcile_payments"](spark, export_dir).toArrow()
    expected = run_sql(PAYMENT_LABELS_SQL, export_dir)
    assert result.select(expected.column_names).to_pylist() == expected.to_pylist()
    for row in result.to_pylist():
        assert (row["src_hash"] is None) == (
            row["validation_result"] == "MISSING_IN_SOURCE"
        )
        assert (row["tgt_hash"] is None) == (
            row["validation_result"] == "MISSING_IN_TARGET"
        )
        assert (row["src_hash"] == row["tgt_hash"]) == (
            row["validation_result"] == "OK"
        )


def test_null_payment_references_do_not_skew_partitions(spark, tmp_path):
    export = write_export(
        tmp_path, fact_payment=[{}] * 800, stg_payment=[{"payment_reference": "R"}]
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        comparison_df = compare_payments(
            *read_tables(spark, export, PAYMENT_CHANGES, PAYMENTS)
        )
        partition_sizes = Counter(
            comparison_df.select(F.spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 200


def test_any_column_difference_is_a_mismatch_except_empty_decline_reason(
    spark, tmp_path
):
    differences = [
        {"date_id": 20250611},
        *(
            {column: 2}
            for column in [
                "customer_id",
                "merchant_id",
                "wallet_id",
                "payment_method_id",
                "currency_id",
            ]
        ),
        {"amount": "10.01"},
        {"status": "approved "},
        {"status": "approve", "decline_reason": "d"},
        {"decline_reason": " "},
        {"is_refund": True},
        {"decline_reason": ""},
    ]
    export = write_export(
        tmp_path,
        fact_payment=[
            {"reference": f"R{n:02}", **difference}
            for n, difference in enumerate(differences)
        ],
        stg_payment=[
            {"payment_reference": f"R{n:02}", "is_refund": None}
            for n in range(len(differences))
        ],
    )
    labels = collect_sorted_rows(
        JOBS["reconcile_payments"](spark, export),
        "payment_reference",
        "validation_result",
    )
    assert [label for _, label in labels] == ["MISMATCH"] * 11 + ["OK"]
