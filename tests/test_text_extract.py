from datetime import date, datetime
from decimal import Decimal
from itertools import product

from tests.builders import write_export
from tests.compare import collect_sorted_rows
from tillhouse.model import PAYMENT_CHANGES
from tillhouse.sources.tables import read_table, warehouse_at
from tillhouse.sources.text_extract import (
    PAYMENT_EXTRACT_REJECTS,
    ingest_extract,
    read_extract,
    write_extract,
)


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    alphabet = ["\\", "N", "n", "\t", "\n", "\r", '"', ",", " ", "\0", " ", "😀"]
    texts = [
        None,
        "é" * 5000,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product(alphabet, repeat=length)
        ),
    ]
    feed = [
        {
            "payment_reference": text,
            "decline_reason": text,
            "amount": "-999999999999.99",
        }
        for text in texts
    ]
    changes_df = read_table(
        spark, write_export(tmp_path, stg_payment=feed), PAYMENT_CHANGES
    )
    write_extract(changes_df, str(tmp_path / "extract"))
    columns = [
        "change_id",
        "payment_reference",
        "amount",
        "decline_reason",
        "last_updated",
    ]
    assert collect_sorted_rows(
        read_extract(spark, str(tmp_path / "extract")), *columns
    ) == collect_sorted_rows(changes_df, *columns)


def test_malformed_records_are_retained_and_reported(spark, tmp_path):
    # Synthetic records; all but the first are deliberately malformed.
    records = [
        "1\tA\t20240229\t1.50\t\\N\t2025-07-01 23:59:59.5",
        "2\tB\t20250229\tmuch\t\tyesterday",
        "3\tcut short",
    ]
    (tmp_path / "part.txt").write_text("\n".join(records))
    warehouse = warehouse_at(spark, None)
    assert collect_sorted_rows(ingest_extract(warehouse, str(tmp_path))) == [
        (1, "A", date(2024, 2, 29), Decimal("1.50"), None, datetime(2025, 7, 2)),
        (2, "B", None, None, "", None),
        (3, "cut short", None, None, None, None),
    ]
    assert collect_sorted_rows(warehouse.read(PAYMENT_EXTRACT_REJECTS)) == [
        (2, ["date_id", "amount", "last_updated"], records[1]),
        (3, ["date_id", "field_count"], records[2]),
    ]
