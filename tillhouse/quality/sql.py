"""Plain SQL equivalents of the data quality checks."""

from tillhouse.functions.sql import day, in_calendar
from tillhouse.model import EXPORTED_TABLES
from tillhouse.sources.sql import FEED_CTES

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, change_id, '{column}' AS column_name, batch_no, count(*) AS copies
        FROM {table} WHERE {column} IS NULL GROUP BY change_id, batch_no"""
    for table, columns in {
        "stg_payment": "customer_id merchant_id wallet_id payment_method_id currency_id amount status",
        "stg_fees": "fee_type fee_amount",
    }.items()
    for column in ["payment_reference", "date_id", "last_updated", *columns.split()]
)

CHECK_TYPE_BOUNDS_SQL = " UNION ".join(
    f"""SELECT '{table}' AS table_name, change_id, '{column}' AS column_name, {max_length} AS declared_length,
               length({column})::INT AS actual_length FROM {table} WHERE actual_length > {max_length}"""
    for table, column, max_length in [
        ("stg_payment", "payment_reference", 80),
        ("stg_payment", "status", 20),
        ("stg_payment", "decline_reason", 80),
        ("stg_fees", "payment_reference", 80),
        ("stg_fees", "fee_type", 30),
    ]
)

CHECK_PRIMARY_KEYS_SQL = """
WITH keys AS (
    SELECT 'stg_payment' AS table_name, batch_no, payment_reference, NULL AS fee_type, change_id,
           payment_reference IS NULL AS has_null
    FROM stg_payment
    UNION ALL
    SELECT 'stg_fees', batch_no, payment_reference, fee_type, change_id, payment_reference IS NULL OR fee_type IS NULL
    FROM stg_fees
)
SELECT table_name, batch_no, payment_reference, fee_type, count(*) AS row_count, count(DISTINCT change_id) AS changes,
       CASE WHEN has_null THEN 'null_key' WHEN changes > 1 THEN 'several_versions' ELSE 'redelivered' END AS problem
FROM keys GROUP BY table_name, batch_no, payment_reference, fee_type, has_null HAVING row_count > 1 OR has_null
"""

CHECK_UNIQUE_REFERENCES_SQL = """
SELECT table_name, reference, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM (
    SELECT 'fact_payment' AS table_name, reference, payment_id AS id FROM fact_payment
    UNION ALL SELECT 'fact_transfer', reference, transfer_id FROM fact_transfer
    UNION ALL SELECT 'fact_settlement', settlement_reference, settlement_id FROM fact_settlement
)
WHERE reference IS NOT NULL GROUP BY ALL HAVING row_count > 1
"""

CHECK_UNIQUE_MERCHANT_NAMES_SQL = """
SELECT merchant_name, count(DISTINCT m.merchant_id) AS merchants, min(m.merchant_id) AS first_merchant_id,
       max(m.merchant_id) AS last_merchant_id, count(payment_id) AS payments,
       count(DISTINCT p.merchant_id) AS paid_merchants
FROM dim_merchant m LEFT JOIN fact_payment p USING (merchant_id) GROUP BY merchant_name HAVING merchants > 1
"""

_VALID_KEY_PREDICATES = {
    "date_id": in_calendar("missing_value"),
    "country_id": "missing_value BETWEEN 1 AND 24",
    "currency_id": "missing_value BETWEEN 1 AND 6",
    "payment_method_id": "missing_value BETWEEN 1 AND 4",
    "customer_id": "missing_value IN (SELECT customer_id FROM dim_customer)",
    "merchant_id": "missing_value IN (SELECT merchant_id FROM dim_merchant)",
    "wallet_id": "missing_value IN (SELECT wallet_id FROM dim_wallet)",
    "payment_id": "missing_value IN (SELECT payment_id FROM fact_payment)",
}

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, missing_value, count(*) AS row_count
        FROM (SELECT {column}::BIGINT AS missing_value FROM {table})
        WHERE missing_value IS NOT NULL AND NOT ({predicate}) GROUP BY missing_value"""
    for table, columns in {
        "dim_customer": "created_date_id country_id",
        "dim_merchant": "country_id",
        "dim_wallet": "customer_id currency_id opened_date_id",
        "fact_payment": "date_id customer_id merchant_id wallet_id payment_method_id currency_id",
        "fact_fees": "payment_id date_id",
        "fact_dispute": "payment_id opened_date_id closed_date_id",
        "fact_settlement": "date_id merchant_id currency_id",
        "fact_transfer": "date_id from_wallet_id to_wallet_id currency_id",
        "fact_wallet_balance_daily": "wallet_id date_id",
        "stg_payment": "date_id customer_id merchant_id wallet_id payment_method_id currency_id",
        "stg_fees": "date_id",
    }.items()
    for column in columns.split()
    for suffix, predicate in _VALID_KEY_PREDICATES.items()
    if column.endswith(suffix)
)

CHECK_DOMAINS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value, count(*) AS row_count
        FROM {table} WHERE {column} NOT IN {allowed_values} GROUP BY bad_value"""
    for table, column, allowed_values in [
        ("dim_customer", "customer_type", ("consumer", "business")),
        ("dim_customer", "kyc_level", ("none", "basic", "full")),
        ("dim_customer", "kyc_status", ("pending", "approved", "rejected")),
        ("dim_merchant", "onboarding_status", ("pending", "approved", "rejected")),
        ("dim_merchant", "risk_tier", ("low", "med", "medium", "high")),
        ("dim_wallet", "wallet_status", ("active", "frozen", "closed")),
        ("fact_payment", "status", ("approved", "declined", "reversed")),
        ("stg_payment", "status", ("approved", "declined", "reversed")),
        ("fact_transfer", "transfer_type", ("p2p", "withdrawal", "deposit")),
        ("fact_transfer", "status", ("completed", "pending", "failed")),
    ]
)

_WALLET_JOIN = "fact_payment p JOIN dim_wallet w USING (wallet_id)"
_PAYMENT_JOIN = "JOIN fact_payment p USING (payment_id)"

CHECK_LIFECYCLE_CONSISTENCY_SQL = f"""
SELECT 'wallet_owner' AS rule, payment_id AS row_id FROM {_WALLET_JOIN} WHERE p.customer_id <> w.customer_id
UNION ALL SELECT 'wallet_currency', payment_id FROM {_WALLET_JOIN} WHERE p.currency_id <> w.currency_id
UNION ALL SELECT 'before_wallet_opened', payment_id FROM {_WALLET_JOIN} WHERE date_id < opened_date_id
UNION ALL SELECT 'fee_before_payment', fee_id FROM fact_fees f {_PAYMENT_JOIN} WHERE f.date_id < p.date_id
UNION ALL SELECT 'dispute_before_payment', dispute_id FROM fact_dispute {_PAYMENT_JOIN} WHERE opened_date_id < date_id
UNION ALL SELECT 'closed_before_opened', dispute_id FROM fact_dispute WHERE closed_date_id < opened_date_id
UNION ALL SELECT 'dispute_over_amount', dispute_id FROM fact_dispute {_PAYMENT_JOIN} WHERE dispute_amount > abs(amount)
UNION ALL SELECT 'net_mismatch', settlement_id FROM fact_settlement WHERE net_amount <> gross_amount - total_fees
"""

_STATE_COLUMNS = """(date_id, customer_id, merchant_id, wallet_id, payment_method_id, currency_id, amount, status,
             coalesce(decline_reason, ''), is_refund)"""

# Compare staged rows with payments column by column, excluding soft deletes. Requires FEED_CTES and `loaded_payments`.
COMPARED_PAYMENTS = f"""
compared AS (
    SELECT coalesce(s.payment_reference, t.reference) AS payment_reference,
           s.amount AS source_amount, t.amount AS target_amount,
           CASE WHEN s.state = t.state THEN 'OK' WHEN s.state <> t.state THEN 'MISMATCH'
                WHEN s.state IS NULL THEN 'MISSING_IN_SOURCE' ELSE 'MISSING_IN_TARGET' END AS validation_result
    FROM (SELECT *, {_STATE_COLUMNS} AS state FROM staged_payments WHERE NOT is_deleted) s
    FULL JOIN (SELECT *, {_STATE_COLUMNS} AS state FROM loaded_payments WHERE NOT is_deleted) t
           ON s.payment_reference = t.reference
)
"""

# Payment reconciliation without the hash columns, whose values are implementation-specific.
PAYMENT_LABELS_SQL = f"""
WITH {FEED_CTES}, loaded_payments AS (FROM fact_payment), {COMPARED_PAYMENTS}
SELECT payment_reference, validation_result FROM compared ORDER BY validation_result, payment_reference NULLS FIRST
"""

RECONCILE_FEES_SQL = f"""
WITH {FEED_CTES}, stored AS (
    SELECT reference AS payment_reference, f.* FROM fact_fees f {_PAYMENT_JOIN}
    WHERE reference IS NOT NULL AND NOT is_deleted
)
SELECT payment_reference, fee_type, s.fee_amount AS source_amount, sum(t.fee_amount) AS target_amount,
       count(fee_id) AS target_rows,
       CASE WHEN source_amount IS NULL THEN 'MISSING_IN_SOURCE' WHEN target_rows = 0 THEN 'MISSING_IN_TARGET'
            WHEN bool_and(s.date_id = t.date_id AND s.fee_amount = t.fee_amount) THEN 'OK'
            ELSE 'MISMATCH' END AS validation_result
FROM (FROM staged_fees WHERE NOT is_deleted) s FULL JOIN stored t USING (payment_reference, fee_type)
GROUP BY 1, 2, 3
"""

CHECK_QUESTIONABLE_FEES_SQL = f"""
WITH judged AS (
    SELECT fee_id, status <> 'approved' OR is_deleted AS no_sale, fee_amount > abs(amount) AS above_amount,
           {day("f.date_id")} > {day("p.date_id")} + 7 AS booked_late,
           fee_id > min(fee_id) OVER (PARTITION BY payment_id, fee_type, fee_amount) AS booked_twice
    FROM fact_fees f {_PAYMENT_JOIN} WHERE fee_amount > 0
)
SELECT rule, fee_id FROM judged UNPIVOT (broken FOR rule IN (no_sale, above_amount, booked_late, booked_twice))
WHERE broken
"""

_TEXT_PROFILE = """NULL AS min_value, NULL AS max_value, max(length(value))::INT AS max_length,
                   count(*) FILTER (value = '' OR value LIKE ' %' OR value LIKE '% ') AS untidy_rows"""
_OTHER_PROFILE = """min(value)::VARCHAR AS min_value, max(value)::VARCHAR AS max_value, NULL AS max_length,
                    NULL AS untidy_rows"""

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, count(*) AS row_count, '{field.name}' AS column_name,
               count(*) - count(value) AS null_rows, {_TEXT_PROFILE if field.type == "string" else _OTHER_PROFILE}
        FROM (SELECT {field.name} AS value FROM {table.name})"""
    for table in EXPORTED_TABLES
    for field in table.fields
)
