import pytest

from tests.builders import write_export
from tests.compare import CLUSTER_LIKE_CONF, collect_sorted_rows, settings
from tillhouse.catalog import JOBS
from tillhouse.cli import main
from tillhouse.model import BALANCES, CURRENCIES, CUSTOMERS, PAYMENTS, WALLETS
from tillhouse.operators import joins
from tillhouse.operators.constraints import ConstraintViolationError
from tillhouse.plans.inserts import insert_batches, insert_rows, rejected_rows_table
from tillhouse.plans.setup import open_warehouse
from tillhouse.sources.tables import read_table


@pytest.fixture
def warehouse(spark, tmp_path):
    export = write_export(
        tmp_path,
        dim_currency=[{"currency_code": "USD"}],
        fact_wallet_balance_daily=[{}],
    )
    return open_warehouse(spark, export)


def test_insert_generates_missing_ids_and_applies_defaults(spark, warehouse, tmp_path):
    customers_df = spark.sql(
        "VALUES ('consumer', '20250101', 'none', 'pending', 2), ('business', '20250102', 'full', 'approved', 1)"
        " AS customers (customer_type, created_date_id, kyc_level, kyc_status, country_id)"
    )
    customers_df.coalesce(1).write.parquet(str(tmp_path / "new"))
    main(["insert", warehouse.root, CUSTOMERS.name, str(tmp_path / "new")])
    assert collect_sorted_rows(read_table(spark, warehouse.root, CUSTOMERS))[1:] == [
        (2, "consumer", 20250101, "none", "pending", True, 2),
        (3, "business", 20250102, "full", "approved", True, 1),
    ]


@pytest.mark.parametrize(
    ("table", "values", "problem"),
    [
        (BALANCES, "(1, 20250101, 1, 1), (1, 20250610, 1, 1)", "repeated_key"),
        (BALANCES, "(1, 20250101, 1, 1), (9, 20250101, 1, 1)", "unknown_key"),
        (BALANCES, "(1, 20250101, 1, NULL)", "null"),
        (BALANCES, "(1, 20250101, 1, 1000000000000)", "do not fit"),
        (CURRENCIES, "(40000, 'EUR')", "do not fit"),
        (CURRENCIES, "(2, 'EURO')", "too_long"),
        (CURRENCIES, "(2, 'USD')", "repeated_value"),
    ],
)
def test_constraint_violation_rejects_entire_insert(
    spark, warehouse, table, values, problem
):
    with pytest.raises(ConstraintViolationError, match=problem):
        insert_rows(
            warehouse, table, spark.sql(f"VALUES {values}").toDF(*table.columns)
        )
    assert read_table(spark, warehouse.root, table).count() == 1


def test_invalid_row_rejects_its_batch_and_cascades_to_child_rows(spark, tmp_path):
    export = write_export(
        tmp_path,
        dim_customer=[{}, {}],
        dim_wallet=[{}, {"customer_id": 2}, {"customer_id": 2, "currency_id": 7}],
        fact_payment=[
            {"is_deleted": True, "date_id": 20270104},
            {"wallet_id": 2},
            *[{"reference": "twice"}] * 2,
        ],
        fact_fees=[{}, {}, {"payment_id": 2}],
        fact_dispute=[{}, {"dispute_status": "x" * 21}],
    )
    root = str(tmp_path / "warehouse")
    first_run = collect_sorted_rows(
        JOBS["insert_with_constraints"](spark, export, root, last_day=20271231)
    )
    assert first_run == [
        ("dim_customer", 1, 1, 0, 1),
        ("dim_customer", 2, 1, 0, 1),
        ("dim_merchant", 1, 1, 0, 1),
        ("dim_wallet", 1, 1, 0, 1),
        ("dim_wallet", 2, 2, 1, 0),
        ("fact_dispute", 1, 2, 1, 0),
        ("fact_fees", 1, 2, 0, 2),
        ("fact_fees", 2, 1, 1, 0),
        ("fact_payment", 1, 1, 0, 1),
        *(("fact_payment", key, 1, 1, 0) for key in (2, 3, 4)),
    ]
    assert collect_sorted_rows(
        read_table(spark, root, rejected_rows_table(WALLETS)), "wallet_id", "faults"
    ) == [(2, []), (3, ["unknown_key"])]
    second_run = collect_sorted_rows(
        JOBS["insert_with_constraints"](spark, export, root)
    )
    assert all(row[3] > 0 for row in second_run) and [row[4] for row in second_run] == [
        row[4] for row in first_run
    ]


@pytest.mark.parametrize(
    ("most_broadcast", "shuffled"), [(joins.MAX_BROADCAST_ROWS, False), (0, True)]
)
def test_constraint_checks_shuffle_full_rows_only_when_violations_exceed_broadcast_limit(
    spark, warehouse, tmp_path, monkeypatch, most_broadcast, shuffled
):
    payments = [
        {},
        {"wallet_id": 9},
        {"payment_id": None},
        *[{"payment_id": 4, "reference": "twice"}] * 2,
    ]
    payments_df = read_table(
        spark, write_export(tmp_path / "new", fact_payment=payments), PAYMENTS
    )
    plans, original_append = [], warehouse.append

    def recording_append(table, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_append(table, df)

    monkeypatch.setattr(warehouse, "append", recording_append)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_broadcast)
    with settings(spark, CLUSTER_LIKE_CONF):
        batch_results_df = insert_batches(warehouse, {PAYMENTS: payments_df})[PAYMENTS]
    assert ["Exchange hashpartitioning" in plan for plan in plans] == [
        shuffled,
        shuffled,
    ]
    assert collect_sorted_rows(batch_results_df) == [
        (1, 1, 0, 1),
        (2, 1, 1, 0),
        (4, 2, 2, 0),
        (None, 1, 1, 0),
    ]
    assert collect_sorted_rows(
        warehouse.read(rejected_rows_table(PAYMENTS)), "batch_key", "faults"
    ) == [
        (2, ["unknown_key"]),
        *[(4, ["repeated_key", "repeated_value"])] * 2,
        (None, ["null"]),
    ]
