"""Builders for small test exports. All names, references and amounts are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from string import ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.model import EXPORTED_TABLES, MONEY, TABLES, Table

BASE_WATERMARK = datetime(2025, 6, 30, 23, 0)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "tinyint": pa.int8(),
    "date": pa.date32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(14, 2),
}

# Defaults for columns that a test does not set. Other ids and codes default to 1.
COLUMN_DEFAULTS = {
    "date_id": 20250610,
    "created_date_id": 20240101,
    "opened_date_id": 20240101,
    "closed_date_id": None,
    "customer_type": "consumer",
    "kyc_level": "full",
    "kyc_status": "approved",
    "is_active": True,
    "merchant_name": "Corner Shop",
    "industry": None,
    "onboarding_status": "approved",
    "risk_tier": "low",
    "wallet_status": "active",
    "amount": 10,
    "status": "approved",
    "decline_reason": None,
    "is_refund": False,
    "reference": None,
    "is_deleted": False,
    "fee_type": "processing",
    "dispute_type": "chargeback",
    "dispute_status": "open",
    "settlement_status": "paid",
    "settlement_reference": None,
    "transfer_type": "p2p",
    "last_updated": BASE_WATERMARK + timedelta(hours=1),
    "last_run_at": BASE_WATERMARK,
    "entity": "customer",
    "valid_from": datetime(2024, 1, 1),
    "country_code": "CA",
    "currency_code": "CU1",
    "full_date": date(2025, 6, 10),
}

DEFAULT_TABLES = {
    "dim_country": [
        {"country_code": f"C{letter}", "country_name": letter}
        for letter in ascii_uppercase[:24]
    ],
    "dim_currency": [{"currency_code": f"CU{number}"} for number in range(1, 7)],
    "status_history": [],
    "stg_dimension": [],
    "dim_customer": [{}],
    "dim_merchant": [{}],
    "dim_wallet": [{}],
    "etl_watermark": [{"process_name": "payment_etl"}, {"process_name": "fees_etl"}],
}


def at(minutes: float) -> datetime:
    """Return the change timestamp `minutes` after `BASE_WATERMARK`."""
    return BASE_WATERMARK + timedelta(seconds=round(minutes * 60))


def day_id(days: int, start: date = date(2025, 1, 1)) -> int:
    """Return the YYYYMMDD date key `days` after `start`."""
    return int((start + timedelta(days)).strftime("%Y%m%d"))


def write_table(path: Path, table: Table, rows: list[dict]) -> None:
    """Write rows to Parquet, filling omitted columns with defaults. The first column defaults to the row number."""
    defaults = (
        {**COLUMN_DEFAULTS, "status": "completed"}
        if table.name == "fact_transfer"
        else COLUMN_DEFAULTS
    )
    assert all(set(row) <= set(table.columns) for row in rows)
    filled_rows = [
        {**defaults, table.columns[0]: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    columns = {}
    for field in table.fields:
        values = [row.get(field.name, 1) for row in filled_rows]
        if field.type == MONEY:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[field.name] = pa.array(values, ARROW_TYPES[field.type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_export(folder: Path, **tables: list[dict] | None) -> str:
    """Write a full export, skipping tables passed as None. Omitted tables use `DEFAULT_TABLES` or are empty."""
    for name, rows in {
        **{table.name: [] for table in EXPORTED_TABLES},
        **DEFAULT_TABLES,
        **tables,
    }.items():
        if rows is not None:
            write_table(folder / f"{name}.parquet", TABLES[name], rows)
    return str(folder)
