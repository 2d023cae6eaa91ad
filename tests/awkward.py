"""Generate a random, low-cardinality export with frequent ties, boundary values and key collisions.

All data is synthetic, including the deliberately invalid change feed rows.
"""

import random
from datetime import date, datetime, timedelta

from tests.builders import at, day_id

NAMES = [
    "ab",
    "AB",
    "a b",
    "abc",
    "abd",
    "b",
    "",
    " ",
    "É",
    "é",
    "a😀b",
    "a😁b",
    "xab",
    "aab",
    "ba",
]
DECLINE_REASONS = [
    None,
    "",
    "low",
    "Low",
    "low ",
    "é",
    "😀",
    "￿",
    'a,"b"\t|\r\n',
    "\\N",
    "\\n\\",
]
AMOUNTS = [
    "0",
    "8.99",
    "9",
    "10",
    "10",
    "10",
    "10.01",
    "11",
    "11.11",
    "-10",
    "-9",
    "500",
    "999999999999.99",
]
STATUSES = ["approved"] * 5 + ["declined"] * 3 + ["reversed", "APPROVED", "approved "]
FEE_TYPES = ["processing", "Processing", "scheme"]

# Dates around a year boundary, around the edges of the jobs' date ranges, and after the reporting date.
DATE_IDS = [
    day_id(-days_before, date(2025, 6, 30))
    for days_before in [
        -2,
        0,
        1,
        2,
        3,
        7,
        8,
        9,
        28,
        29,
        30,
        31,
        32,
        60,
        89,
        90,
        91,
        92,
        180,
        181,
        182,
        487,
    ]
]

INVALID_PAYMENT_OVERRIDES = [
    *(
        {column: None}
        for column in [
            "payment_reference",
            "date_id",
            "customer_id",
            "merchant_id",
            "wallet_id",
        ]
    ),
    *(
        {column: None}
        for column in [
            "payment_method_id",
            "currency_id",
            "amount",
            "status",
            "last_updated",
        ]
    ),
    *(
        {"date_id": key}
        for key in [0, -1, 20250229, 20251301, 20250100, 20191231, 20270101, 2147483647]
    ),
    {"payment_reference": "r" * 81},
    {"status": "approved" + " " * 13},
    {"decline_reason": "😀" * 81, "amount": None},
    {"payment_method_id": 5},
    {"currency_id": 0},
]
INVALID_FEE_OVERRIDES = [
    *(
        {column: None}
        for column in [
            "payment_reference",
            "date_id",
            "fee_type",
            "fee_amount",
            "last_updated",
        ]
    ),
    {"date_id": 20250431},
    {"fee_type": "é" * 31},
]
INVALID_DIMENSION_OVERRIDES = [
    *(
        {column: None}
        for column in [
            "customer_id",
            "merchant_id",
            "kyc_level",
            "country_code",
            "last_updated",
        ]
    ),
    {"country_code": "ca", "currency_code": "CU1 "},
    {"created_date_id": 20250229, "opened_date_id": 20270101, "industry": "é" * 61},
]

# Change time offsets from the watermark, in minutes. Covers the watermark and window, session and lag boundaries.
MINUTE_OFFSETS = [
    -1,
    0,
    1 / 60,
    4,
    5,
    9,
    10,
    40,
    70,
    70 + 1 / 60,
    100 + 2 / 60,
    130,
    200,
    1500,
    50_000,
]
EDGE_CASE_TIMESTAMPS = [
    datetime(1900, 1, 1),
    datetime(1969, 12, 31, 23, 58, 1),
    datetime(2025, 9, 28, 3, 0),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for `write_export`. Foreign key ranges slightly exceed the parent tables' to create orphans."""
    rng = random.Random(seed)
    choice, randint = rng.choice, rng.randint

    def sample_skewed_id(max_id: int) -> int:
        return choice([1, randint(1, max_id), randint(1, max_id)])

    def generate_payment() -> dict:
        return {
            "date_id": choice(DATE_IDS),
            "customer_id": sample_skewed_id(11),
            "merchant_id": choice([1, 1, 2, randint(1, 31)]),
            "wallet_id": choice([1, 2, randint(1, 13)]),
            "payment_method_id": sample_skewed_id(4),
            "currency_id": sample_skewed_id(2),
            "amount": choice(AMOUNTS),
            "status": choice(STATUSES),
            "decline_reason": choice([*DECLINE_REASONS, "😀" * 80]),
            "is_refund": rng.random() < 0.2,
        }

    def generate_feed(
        count: int, generate_payload, invalid_overrides: list[dict]
    ) -> list[dict]:
        changes = []
        for change_id in rng.sample(range(-20, 5000), count):
            minutes = choice(MINUTE_OFFSETS)
            changes.append(
                {
                    "change_id": change_id,
                    "batch_no": MINUTE_OFFSETS.index(minutes) // 2
                    + choice([0, 0, 0, 1, 3]),
                    "payment_reference": choice(
                        [
                            "R1",
                            f"R{randint(1, 30)}",
                            f"N{randint(1, 30)}",
                            choice(["r1", "R1 ", ""]),
                        ]
                    ),
                    "last_updated": (
                        at(minutes)
                        if rng.random() < 0.97
                        else choice(EDGE_CASE_TIMESTAMPS[:2])
                    ),
                    "is_deleted": choice([False, False, None, True]),
                    **generate_payload(),
                    **(choice(invalid_overrides) if rng.random() < 0.2 else {}),
                }
            )
        changes[0] |= {"batch_no": 12, "last_updated": EDGE_CASE_TIMESTAMPS[2]}
        repeated_changes = [
            {**change, "change_id": 6000 + n, "last_updated": at(6)}
            for n, change in enumerate(changes[:30])
        ]
        return changes + repeated_changes + rng.choices(changes, k=count // 4)

    def generate_fee() -> dict:
        return {
            "date_id": choice(DATE_IDS),
            "fee_type": choice(FEE_TYPES),
            "fee_amount": choice(AMOUNTS),
        }

    tables = {
        "dim_customer": [
            {
                "created_date_id": choice(DATE_IDS),
                "kyc_level": choice(["none", "full", "full "]),
                "kyc_status": choice(["approved", "approved", "expired"]),
                "country_id": choice([1, 2, 25]),
            }
            for _ in range(10)
        ],
        "dim_merchant": [
            {
                "merchant_name": choice(NAMES),
                "industry": choice([None, "", "travel"]),
                "onboarding_status": choice(["approved", "rejected", "Rejected"]),
                "risk_tier": choice(["low", "med", "medium", "high", "HIGH"]),
                "country_id": randint(1, 2),
            }
            for _ in range(30)
        ],
        "dim_wallet": [
            {
                "wallet_id": wallet_id,
                "customer_id": randint(1, 11),
                "currency_id": randint(1, 2),
                "opened_date_id": choice(DATE_IDS),
                "wallet_status": (
                    "frozen"
                    if wallet_id == 5
                    else choice(["active", "active", "Active", "closed"])
                ),
            }
            for wallet_id in [*range(1, 13), *range(20, 60)]
        ],
        "fact_payment": [
            {
                **generate_payment(),
                "reference": f"R{n}" if n % 7 else None,
                "is_deleted": rng.random() < 0.2,
            }
            for n in range(1, 901)
        ],
        "fact_fees": [
            {
                "payment_id": choice([1, randint(1, 30), randint(1, 930)]),
                **generate_fee(),
            }
            for _ in range(300)
        ],
        "fact_dispute": [
            {
                "payment_id": sample_skewed_id(930),
                "opened_date_id": choice(DATE_IDS),
                "closed_date_id": choice([None, *DATE_IDS]),
                "dispute_type": choice(["chargeback", "fraud_claim"]),
                "dispute_amount": choice(AMOUNTS),
            }
            for _ in range(60)
        ],
        "fact_settlement": [
            {
                "date_id": choice(DATE_IDS),
                "merchant_id": sample_skewed_id(4),
                "currency_id": sample_skewed_id(2),
                "gross_amount": choice(AMOUNTS),
                "total_fees": choice(["0", "1"]),
                "net_amount": choice(AMOUNTS),
                "settlement_status": choice(["paid", "paid", "pending", "failed"]),
                "settlement_reference": choice([None, "", "S1", "s1"]),
            }
            for _ in range(40)
        ],
        "fact_transfer": [
            {
                "date_id": choice(DATE_IDS),
                "from_wallet_id": sample_skewed_id(choice([6, 30])),
                "to_wallet_id": sample_skewed_id(choice([6, 30])),
                "currency_id": sample_skewed_id(2),
                "amount": choice(AMOUNTS),
                "transfer_type": choice(["p2p"] * 6 + ["P2P", "deposit"]),
                "status": choice(
                    ["completed"] * 8 + ["pending", "failed", "cancelled"]
                ),
                "reference": choice([None, "", "T1", f"T{n}"]),
            }
            for n in range(500)
        ],
        "fact_wallet_balance_daily": [
            {
                "wallet_id": wallet_id,
                "date_id": date_id,
                "ending_balance": choice(AMOUNTS),
                "available_balance": choice(AMOUNTS),
            }
            for wallet_id in range(1, 40)
            for date_id in rng.sample(DATE_IDS, randint(0, 5))
        ],
        "stg_payment": generate_feed(
            300,
            lambda: generate_payment() | {"is_refund": choice([False, None, True])},
            INVALID_PAYMENT_OVERRIDES,
        ),
        "stg_fees": generate_feed(200, generate_fee, INVALID_FEE_OVERRIDES),
        "etl_watermark": [
            {"process_name": "payment_etl"},
            {"process_name": "other_etl", "last_run_at": None},
            *([{"process_name": "fees_etl"}] if seed % 2 else []),
        ],
    }
    _cap_open_period_amounts(tables)
    _add_fraud_victims(tables)
    return tables | _generate_reviews_and_dimension_changes(rng)


def _cap_open_period_amounts(tables: dict[str, list[dict]]) -> None:
    """Cap June payment and fee amounts so their totals do not overflow a single settlement."""
    june_payments = {
        n: payment
        for n, payment in enumerate(tables["fact_payment"], 1)
        if payment["date_id"] // 100 == 202506
    }
    for row in [
        *june_payments.values(),
        *(fee for fee in tables["fact_fees"] if fee["payment_id"] in june_payments),
    ]:
        row |= {
            column: "999999999.99"
            for column, value in row.items()
            if value == AMOUNTS[-1]
        }


def _generate_reviews_and_dimension_changes(
    rng: random.Random,
) -> dict[str, list[dict]]:
    """Generate rows that populate all three entity types' columns; jobs must use only those of the row's entity."""
    choice, randint = rng.choice, rng.randint
    # Timestamps near and far from midnight on a day with payments.
    timestamps = [
        datetime(2025, 6, 22) + timedelta(seconds=offset)
        for offset in (-1, 0, 1, 86_400, -3e6, -3e7, 1e6)
    ] + EDGE_CASE_TIMESTAMPS

    def generate_review() -> dict:
        return {
            "entity": choice(["customer", "merchant", "wallet"]),
            "customer_id": choice([1, randint(1, 12)]),
            "merchant_id": choice([1, 2, randint(1, 32)]),
            "wallet_id": randint(1, 14),
            "kyc_level": choice(["full", "full", "full "]),
            "kyc_status": choice(["approved", "approved", "expired"]),
            "is_active": choice([True, True, True, False, None]),
            "onboarding_status": choice(["approved", "approved", "Rejected"]),
            "risk_tier": choice(["low", "med", "medium"]),
            "wallet_status": choice(["active", "active", "closed", None]),
        }

    def generate_change(change_id: int) -> dict:
        attributes = {
            "country_code": choice(["CA", "CX"]),
            "currency_code": choice(["CU1", "CU6"]),
            "merchant_name": choice(NAMES),
        }
        invalid_override = (
            choice(INVALID_DIMENSION_OVERRIDES) if rng.random() < 0.5 else {}
        )
        return {
            "change_id": change_id,
            "last_updated": choice(timestamps),
            **generate_review(),
            **attributes,
            **invalid_override,
        }

    changes = [
        generate_change(change_id) for change_id in rng.sample(range(-20, 500), 120)
    ]
    return {
        "status_history": [
            {**generate_review(), "valid_from": choice(timestamps)} for _ in range(250)
        ],
        "stg_dimension": changes + rng.choices(changes, k=30),
    }


def _add_fraud_victims(tables: dict[str, list[dict]]) -> None:
    """Add wallets that paid the same merchant 0 to 31 days before a fraud, a pattern that is rare in random data."""
    payments = tables["fact_payment"]
    for wallet_id, days_before in enumerate([0, *range(1, 31), 31], start=70):
        payments.append(
            {"wallet_id": wallet_id, "merchant_id": 40, "date_id": day_id(-days_before)}
        )
        payments.append({"wallet_id": wallet_id, "date_id": day_id(0)})
        tables["fact_dispute"].append(
            {"payment_id": len(payments), "dispute_type": "fraud_claim"}
        )
