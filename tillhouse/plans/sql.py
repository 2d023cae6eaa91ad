"""Plain SQL equivalents of the results returned by the setup and load jobs."""

from tillhouse.functions.sql import date_key, in_calendar, total
from tillhouse.quality.sql import COMPARED_PAYMENTS
from tillhouse.reports import sql as reports
from tillhouse.sources.sql import (
    DIMENSION_FEED_CTES,
    FEED_CTES,
    ORDER_BY_LATEST_SQL,
    REVIEWS_CTE,
)

_STATE_COLUMNS = "date_id, customer_id, merchant_id, wallet_id, payment_method_id, currency_id, amount"
_PAYMENT_COLUMNS = f"{_STATE_COLUMNS}, status, decline_reason, is_refund"

# The payment fact table after the load. Requires FEED_CTES.
LOADED_PAYMENTS = f"""
last_payment_id AS (
    SELECT coalesce(max(payment_id), 0) FROM (
        SELECT payment_id FROM fact_payment UNION ALL SELECT payment_id FROM fact_fees
        UNION ALL SELECT payment_id FROM fact_dispute
    )
), loaded_payments AS (
    SELECT payment_id, payment_id AS stored_id, reference, {_PAYMENT_COLUMNS}, is_deleted
    FROM fact_payment ANTI JOIN payment_winners ON reference = payment_reference
    UNION ALL
    SELECT payment_id, payment_id, reference, {_STATE_COLUMNS}, if(is_deleted, 'reversed', status), decline_reason,
           is_refund, is_deleted
    FROM payment_winners JOIN (SELECT payment_id, reference FROM fact_payment) ON reference = payment_reference
    UNION ALL
    SELECT (FROM last_payment_id) + row_number() OVER (ORDER BY change_id), NULL, payment_reference, {_PAYMENT_COLUMNS}, false
    FROM payment_winners ANTI JOIN fact_payment ON reference = payment_reference WHERE NOT is_deleted
)
"""

# The fee fact table after the load. Requires FEED_CTES and a `loaded_payments` CTE.
LOADED_FEES = """
placed_fees AS (
    SELECT payment_id, w.* FROM fee_winners w
    JOIN loaded_payments p ON reference = payment_reference AND NOT p.is_deleted
), loaded_fees AS (
    SELECT fee_id, fee_id AS stored_id, payment_id, coalesce(w.date_id, f.date_id) AS date_id, fee_type,
           coalesce(w.fee_amount, f.fee_amount) AS fee_amount
    FROM fact_fees f LEFT JOIN placed_fees w USING (payment_id, fee_type) WHERE w.is_deleted IS NOT TRUE
    UNION ALL
    SELECT (SELECT coalesce(max(fee_id), 0) FROM fact_fees) + row_number() OVER (ORDER BY change_id, payment_id),
           NULL, payment_id, date_id, fee_type, fee_amount
    FROM placed_fees ANTI JOIN fact_fees USING (payment_id, fee_type) WHERE NOT is_deleted
)
"""

CREATE_WAREHOUSE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, min({date_column})::INT AS first_date_id,
               max({date_column})::INT AS last_date_id, sum({amount_column})::DECIMAL(38,2) AS money_total FROM {table}"""
    for table, date_column, amount_column in [
        ("dim_customer", "created_date_id", "NULL"),
        ("dim_merchant", "NULL", "NULL"),
        ("dim_wallet", "opened_date_id", "NULL"),
        ("fact_payment", "date_id", "amount"),
        ("fact_fees", "date_id", "fee_amount"),
        ("fact_dispute", "opened_date_id", "dispute_amount"),
        ("fact_settlement", "date_id", "gross_amount"),
        ("fact_transfer", "date_id", "amount"),
        ("fact_wallet_balance_daily", "date_id", "ending_balance"),
        ("stg_payment", "date_id", "amount"),
        ("stg_fees", "date_id", "fee_amount"),
        ("etl_watermark", "NULL", "NULL"),
    ]
)

WRITE_CLUSTERED_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {date_column} // 100 AS month_id, count(*) AS row_count, min({id_column}) AS min_id,
               max({id_column}) AS max_id, {total(amount_column)} AS money_total FROM {table} GROUP BY month_id"""
    for table, id_column, date_column, amount_column in [
        ("fact_payment", "payment_id", "date_id", "amount"),
        ("fact_fees", "fee_id", "date_id", "fee_amount"),
        ("fact_settlement", "settlement_id", "date_id", "net_amount"),
        ("fact_dispute", "dispute_id", "opened_date_id", "dispute_amount"),
        ("fact_transfer", "transfer_id", "date_id", "amount"),
    ]
)

BUILD_DATE_DIMENSION_SQL = f"""
WITH used (date_id) AS (
    SELECT created_date_id FROM dim_customer UNION SELECT opened_date_id FROM dim_wallet
    UNION SELECT date_id FROM fact_payment UNION SELECT date_id FROM fact_fees
    UNION SELECT opened_date_id FROM fact_dispute UNION SELECT closed_date_id FROM fact_dispute
    UNION SELECT date_id FROM fact_settlement UNION SELECT date_id FROM fact_transfer
    UNION SELECT date_id FROM fact_wallet_balance_daily
), days AS (
    SELECT unnest(generate_series(
        make_date(min(date_id) // 10000, 1, 1), make_date(max(date_id) // 10000, 12, 31), INTERVAL 1 DAY
    ))::DATE AS full_date
    FROM used
)
SELECT {date_key("full_date")} AS date_id, full_date, day(full_date)::TINYINT AS day,
       month(full_date)::TINYINT AS month, quarter(full_date)::TINYINT AS quarter, year(full_date)::SMALLINT AS year
FROM days
"""

RELOAD_STAGING_SQL = f"""
WITH {FEED_CTES}
SELECT 'stg_payment' AS table_name, change_id, payment_reference, NULL AS fee_type, date_id, amount, status,
       is_refund, last_updated, is_deleted
FROM staged_payments
UNION ALL
SELECT 'stg_fees', change_id, payment_reference, fee_type, date_id, fee_amount, NULL, NULL, last_updated, is_deleted
FROM staged_fees
"""

GATE_STAGED_BATCHES_SQL = f"""
WITH {FEED_CTES}
SELECT table_name, batch_no, count(*) AS row_count, count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (too_long) AS long_rows, count(*) FILTER (unknown_key) AS unknown_key_rows,
       count(*) FILTER (has_null OR too_long OR unknown_key) AS unsound_rows, unsound_rows = 0 AS accepted
FROM (SELECT 'stg_payment' AS table_name, * FROM screened_payments
      UNION ALL BY NAME SELECT 'stg_fees' AS table_name, * FROM screened_fees)
GROUP BY table_name, batch_no
"""

LOAD_PAYMENTS_SQL = f"WITH {FEED_CTES}, {LOADED_PAYMENTS} FROM loaded_payments"

LOAD_FEES_SQL = f"WITH {FEED_CTES}, loaded_payments AS (FROM fact_payment), {LOADED_FEES} FROM loaded_fees"

RUN_LOADS_SQL = f"""
WITH {FEED_CTES}, {LOADED_PAYMENTS}, {LOADED_FEES}
SELECT * EXCLUDE (payment_id) FROM (
    SELECT payment_id, p.stored_id, reference, p.date_id, amount, status, is_deleted, count(fee_id) AS fee_count,
           {total("fee_amount")} AS fee_total, max(f.date_id) AS last_fee_date_id
    FROM loaded_payments p LEFT JOIN loaded_fees f USING (payment_id) GROUP BY ALL
)
"""

FULL_RELOAD_SQL = f"""
WITH etl_watermark AS (SELECT '' AS process_name, NULL::TIMESTAMP AS last_run_at)
SELECT * EXCLUDE (last_fee_date_id) FROM ({RUN_LOADS_SQL})
"""

ADVANCE_WATERMARKS_SQL = f"""
WITH {FEED_CTES}, changes AS (
    SELECT 'payment_etl' AS process_name, last_updated, last_updated > (FROM payment_mark) AS is_new FROM sound_payments
    UNION ALL SELECT 'fees_etl', last_updated, last_updated > (FROM fee_mark) FROM sound_fees
), processes AS (SELECT process_name FROM etl_watermark UNION VALUES ('payment_etl'), ('fees_etl'))
SELECT process_name, w.last_run_at AS old_run_at,
       coalesce(max(last_updated) FILTER (is_new), w.last_run_at) AS last_run_at,
       count(*) FILTER (is_new) AS new_changes, count(*) FILTER (NOT is_new) AS skipped_changes
FROM processes LEFT JOIN etl_watermark w USING (process_name) LEFT JOIN changes USING (process_name)
GROUP BY process_name, w.last_run_at
"""

RESUME_INTERRUPTED_LOAD_SQL = f"""
WITH {FEED_CTES}, {LOADED_PAYMENTS}, {LOADED_FEES}, totals AS (
    SELECT 'payment_etl' AS process_name, count(*) AS row_count, count(*) AS distinct_ids,
           count(*) - count(stored_id) AS new_rows, {total("amount")} AS money_total
    FROM loaded_payments
    UNION ALL SELECT 'fees_etl', count(*), count(*), count(*) - count(stored_id), {total("fee_amount")} FROM loaded_fees
)
SELECT totals.*, last_run_at FROM totals JOIN ({ADVANCE_WATERMARKS_SQL}) USING (process_name)
"""

_LATEST_PER_BATCH = f"""batch_winners AS (
    FROM sound_payments c
    WHERE last_updated > greatest(
        (FROM payment_mark), (SELECT max(last_updated) FROM sound_payments WHERE batch_no < c.batch_no)
    )
    QUALIFY row_number() OVER (PARTITION BY payment_reference, batch_no {ORDER_BY_LATEST_SQL}) = 1
)"""

REPLAY_PAYMENT_BATCHES_SQL = f"""
WITH {FEED_CTES}, {_LATEST_PER_BATCH}, last_changes AS (
    SELECT *, bool_or(NOT is_deleted) OVER (PARTITION BY payment_reference) AS was_live FROM batch_winners
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY payment_reference)
)
SELECT payment_id AS stored_id, reference, {_PAYMENT_COLUMNS}, is_deleted, NULL::BIGINT AS change_id
FROM fact_payment ANTI JOIN last_changes ON reference = payment_reference
UNION ALL
SELECT payment_id, payment_reference, {_STATE_COLUMNS}, if(is_deleted, 'reversed', status), decline_reason, is_refund,
       is_deleted, change_id
FROM last_changes LEFT JOIN (SELECT payment_id, reference FROM fact_payment) ON reference = payment_reference
WHERE payment_id IS NOT NULL OR was_live
"""

_ELIGIBLE_FEES = f"""counted AS (
    FROM sound_fees c
    WHERE last_updated > greatest(
        (FROM fee_mark), (SELECT max(last_updated) FROM sound_fees WHERE batch_no < c.batch_no)
    ) AND NOT coalesce(
        (SELECT arg_max(is_deleted, batch_no) FROM batch_winners
         WHERE payment_reference = c.payment_reference AND batch_no <= c.batch_no),
        (SELECT bool_and(is_deleted) FROM fact_payment WHERE reference = c.payment_reference)
    )
    QUALIFY row_number() OVER (PARTITION BY payment_reference, fee_type, batch_no {ORDER_BY_LATEST_SQL}) = 1
)"""

REPLAY_FEE_BATCHES_SQL = f"""
WITH {FEED_CTES}, {_LATEST_PER_BATCH}, {_ELIGIBLE_FEES}, last_changes AS (
    SELECT *, payment_reference AS reference, bool_or(is_deleted) OVER fee AS ever_deleted FROM counted
    WINDOW fee AS (PARTITION BY payment_reference, fee_type) QUALIFY batch_no = max(batch_no) OVER fee
), kept AS (
    SELECT fee_id AS stored_id, reference, fee_type, coalesce(c.date_id, f.date_id) AS date_id,
           coalesce(c.fee_amount, f.fee_amount) AS fee_amount
    FROM fact_fees f LEFT JOIN fact_payment USING (payment_id) LEFT JOIN last_changes c USING (reference, fee_type)
    WHERE ever_deleted IS NOT TRUE
)
FROM kept
UNION ALL
SELECT NULL, reference, fee_type, date_id, fee_amount
FROM last_changes ANTI JOIN kept USING (reference, fee_type) WHERE NOT is_deleted
"""

APPEND_NEW_PAYMENTS_SQL = f"""
WITH {FEED_CTES}, {LOADED_PAYMENTS}, arrivals AS (
    FROM sound_payments ANTI JOIN fact_payment ON reference = payment_reference WHERE NOT is_deleted
    QUALIFY change_id = min(change_id) OVER (PARTITION BY payment_reference)
)
SELECT (FROM last_payment_id) + row_number() OVER (ORDER BY change_id) AS payment_id,
       change_id, payment_reference AS reference, {_PAYMENT_COLUMNS}, is_deleted
FROM arrivals
"""

LOAD_AND_RECONCILE_SQL = f"""
WITH {FEED_CTES}, {LOADED_PAYMENTS}, {COMPARED_PAYMENTS}
SELECT validation_result, count(compared.validation_result) AS row_count,
       {total("source_amount")} AS source_amount, {total("target_amount")} AS target_amount
FROM (VALUES ('OK'), ('MISMATCH'), ('MISSING_IN_SOURCE'), ('MISSING_IN_TARGET')) AS outcomes (validation_result)
LEFT JOIN compared USING (validation_result) GROUP BY validation_result
"""

REFRESH_WAREHOUSE_SQL = f"""
WITH {FEED_CTES}, {LOADED_PAYMENTS}, {LOADED_FEES}
SELECT report, label, value_1::DECIMAL(38,4) AS value_1, value_2::DECIMAL(38,4) AS value_2,
       value_3::DECIMAL(38,4) AS value_3
FROM (
    WITH fact_payment AS (FROM loaded_payments), fact_fees AS (FROM loaded_fees)
    SELECT 'approval_rate_by_day', COLUMNS(*)::VARCHAR FROM ({reports.APPROVAL_RATE_BY_DAY_SQL})
    UNION ALL SELECT 'merchant_net_after_fees', COLUMNS(*)::VARCHAR FROM ({reports.MERCHANT_NET_AFTER_FEES_SQL})
    UNION ALL SELECT 'decline_reasons', COLUMNS(*)::VARCHAR, NULL, NULL FROM ({reports.DECLINE_REASONS_SQL})
    UNION ALL SELECT 'dispute_rate_by_merchant', COLUMNS(*)::VARCHAR FROM ({reports.DISPUTE_RATE_BY_MERCHANT_SQL})
) AS listing (report, label, value_1, value_2, value_3)
"""

PAYMENT_CHANGE_OUTCOMES_SQL = f"""
WITH {FEED_CTES}, changes AS (SELECT *, count(*) AS copies FROM screened_payments GROUP BY ALL),
stored AS (FROM fact_payment QUALIFY payment_id = min(payment_id) OVER (PARTITION BY reference))
SELECT change_id, payment_reference, copies,
       CASE WHEN has_null OR too_long OR unknown_key THEN 'unsound'
            WHEN last_updated <= (FROM payment_mark) THEN 'stale'
            WHEN change_id NOT IN (SELECT change_id FROM staged_payments) THEN 'superseded'
            WHEN payment_id IS NULL AND c.is_deleted THEN 'ignored'
            WHEN payment_id IS NULL THEN 'insert'
            WHEN c.is_deleted THEN 'soft_delete'
            WHEN stored.is_deleted THEN 'revive'
            ELSE 'update' END AS outcome,
       payment_id
FROM changes c LEFT JOIN stored ON reference = payment_reference
"""

PARENTLESS_FEE_CHANGES_SQL = f"""
WITH {FEED_CTES}, {LOADED_PAYMENTS}
SELECT change_id, payment_reference, fee_type, fee_amount, last_updated, is_deleted,
       if(payment_reference IN (SELECT reference FROM fact_payment), 'deleted_payment', 'missing_payment') AS cause
FROM fee_winners ANTI JOIN loaded_payments p ON reference = payment_reference AND NOT p.is_deleted
"""

PAYMENT_HISTORY_SQL = f"""
WITH {FEED_CTES}, per_second AS (
    SELECT *, ({_PAYMENT_COLUMNS}, is_deleted) AS state FROM sound_payments
    QUALIFY change_id = max(change_id) OVER (PARTITION BY payment_reference, last_updated)
), versions AS (
    FROM per_second
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY payment_reference ORDER BY last_updated)
)
SELECT payment_reference, (row_number() OVER timeline)::INT AS version_no, change_id, last_updated AS valid_from,
       lead(last_updated) OVER timeline AS valid_to, amount, if(is_deleted, 'reversed', status) AS status, is_deleted
FROM versions WINDOW timeline AS (PARTITION BY payment_reference ORDER BY last_updated)
"""

FEE_CHANGE_OUTCOMES_SQL = f"""
WITH {FEED_CTES}, {LOADED_PAYMENTS}, changes AS (
    SELECT *, CASE WHEN payment_reference IN (SELECT reference FROM loaded_payments WHERE NOT is_deleted) THEN (
        SELECT count(*) FROM fact_fees f JOIN loaded_payments p USING (payment_id)
        WHERE reference = payment_reference AND f.fee_type = c.fee_type AND NOT p.is_deleted
    ) END AS stored_fees
    FROM (SELECT *, count(*) AS copies FROM screened_fees GROUP BY ALL) c
)
SELECT change_id, payment_reference, fee_type, copies,
       CASE WHEN has_null OR too_long OR unknown_key THEN 'unsound'
            WHEN last_updated <= (FROM fee_mark) THEN 'stale'
            WHEN change_id NOT IN (SELECT change_id FROM staged_fees) THEN 'superseded'
            WHEN stored_fees IS NULL THEN 'parentless'
            WHEN is_deleted THEN if(stored_fees = 0, 'ignored', 'delete')
            ELSE if(stored_fees = 0, 'insert', 'update') END AS outcome,
       stored_fees
FROM changes
"""

LOAD_RESTATEMENTS_SQL = f"""
WITH {FEED_CTES}, {LOADED_PAYMENTS}
SELECT date_id, currency_id, coalesce(old.amount, 0) AS amount_before,
       coalesce(new.amount, 0) - amount_before AS amount_change,
       coalesce(new.payments, 0) - coalesce(old.payments, 0) AS count_change
FROM (SELECT date_id, currency_id, sum(amount) AS amount, count(*) AS payments
      FROM fact_payment SEMI JOIN payment_winners ON reference = payment_reference
      WHERE status = 'approved' GROUP BY ALL) old
FULL JOIN (SELECT date_id, currency_id, sum(amount) AS amount, count(*) AS payments
           FROM loaded_payments SEMI JOIN payment_winners ON reference = payment_reference
           WHERE status = 'approved' GROUP BY ALL) new USING (date_id, currency_id)
WHERE amount_change <> 0 OR count_change <> 0
"""

FEED_LATENESS_SQL = f"""
WITH {FEED_CTES}, changes AS (
    SELECT 'stg_payment' AS table_name, batch_no, last_updated, (FROM payment_mark) AS start FROM sound_payments
    UNION ALL SELECT 'stg_fees', batch_no, last_updated, (FROM fee_mark) FROM sound_fees
), marked AS (
    SELECT *, greatest(
        start, (SELECT max(last_updated) FROM changes WHERE table_name = c.table_name AND batch_no < c.batch_no)
    ) AS mark
    FROM changes c
)
SELECT table_name, batch_no, mark, count(*) AS changes, count(*) FILTER (last_updated <= mark) AS late_changes,
       greatest(date_diff('second', min(last_updated), mark), 0) AS max_seconds_late
FROM marked GROUP BY table_name, batch_no, mark
"""

MERGE_DIMENSION_CHANGES_SQL = f"""
WITH {REVIEWS_CTE}, {DIMENSION_FEED_CTES}, entries AS (
    FROM (FROM reviews UNION ALL BY NAME SELECT *, last_updated AS valid_from FROM dimension_changes)
    QUALIFY row_number() OVER (
        PARTITION BY entity, entity_id, valid_from ORDER BY change_id DESC NULLS LAST, history_id DESC
    ) = 1
), current_rows AS (
    FROM (
        FROM entries
        QUALIFY valid_from = max(valid_from) OVER (PARTITION BY entity, entity_id) AND change_id IS NOT NULL
        UNION ALL BY NAME
        SELECT 'customer' AS entity, customer_id AS entity_id, kyc_status AS status, * FROM dim_customer
        UNION ALL BY NAME
        SELECT 'merchant' AS entity, merchant_id AS entity_id, onboarding_status AS status, * FROM dim_merchant
        UNION ALL BY NAME SELECT 'wallet' AS entity, wallet_id AS entity_id, wallet_status AS status, * FROM dim_wallet
    ) QUALIFY row_number() OVER (PARTITION BY entity, entity_id ORDER BY change_id NULLS LAST) = 1
), versions AS (
    SELECT *, (status, tier, is_active) AS state FROM entries
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY entity, entity_id ORDER BY valid_from)
)
SELECT entity, entity_id, (row_number() OVER timeline)::INT AS version_no, v.valid_from,
       lead(v.valid_from) OVER timeline AS valid_to, v.status, v.tier, v.is_active,
       c.status AS current_status, c.merchant_name, c.country_id, c.currency_id
FROM versions v LEFT JOIN current_rows c USING (entity, entity_id)
WINDOW timeline AS (PARTITION BY entity, entity_id ORDER BY v.valid_from)
"""

_MERGED_IDS = ", ".join(f"""dim_{entity} AS (
        SELECT {entity}_id FROM main.dim_{entity}
        UNION SELECT entity_id FROM merged WHERE entity = '{entity}' AND current_status IS NOT NULL
    )""" for entity in ("customer", "merchant", "wallet"))

RETRY_HELD_PAYMENTS_SQL = f"""
WITH {FEED_CTES}, merged AS ({MERGE_DIMENSION_CHANGES_SQL}), replayed AS ({REPLAY_PAYMENT_BATCHES_SQL}), now_sound AS (
    WITH {_MERGED_IDS}, {FEED_CTES}
    SELECT *, change_id IN (SELECT change_id FROM staged_payments) AS is_newest FROM sound_payments
), held AS (
    SELECT DISTINCT change_id, payment_reference AS reference FROM screened_payments c
    WHERE has_null OR too_long OR unknown_key OR last_updated <= greatest(
        (FROM payment_mark), (SELECT max(last_updated) FROM sound_payments WHERE batch_no < c.batch_no)
    )
), outcomes AS (
    SELECT held.*, c.merchant_id, c.amount, if(c.is_deleted, 'reversed', c.status) AS status, c.is_deleted,
           CASE WHEN is_newest IS NULL THEN 'unsound'
                WHEN NOT is_newest THEN 'superseded'
                WHEN last_updated <= (FROM payment_mark) AND stored_id IS NOT NULL THEN 'stale'
                WHEN p.status IS NOT NULL THEN 'updated'
                ELSE if(c.is_deleted, 'ignored', 'inserted') END AS outcome
    FROM held LEFT JOIN now_sound c USING (change_id) LEFT JOIN replayed p USING (reference)
), payments AS (
    FROM (FROM outcomes WHERE outcome IN ('inserted', 'updated') UNION ALL BY NAME FROM replayed)
    QUALIFY row_number() OVER (PARTITION BY reference ORDER BY outcome NULLS LAST) = 1
)
SELECT o.change_id, reference AS payment_reference, o.outcome, p.merchant_id, p.amount, p.status, p.is_deleted
FROM outcomes o LEFT JOIN payments p USING (reference)
"""

RETRY_HELD_FEES_SQL = f"""
WITH {FEED_CTES}, {_LATEST_PER_BATCH}, {_ELIGIBLE_FEES}, held AS (
    SELECT *, payment_reference AS reference FROM sound_fees c WHERE last_updated <= greatest(
        (FROM fee_mark), (SELECT max(last_updated) FROM sound_fees WHERE batch_no < c.batch_no)
    )
), newest AS (
    FROM (FROM held UNION ALL BY NAME FROM counted)
    QUALIFY row_number() OVER (PARTITION BY payment_reference, fee_type {ORDER_BY_LATEST_SQL}) = 1
)
SELECT change_id, payment_reference, fee_type, c.fee_amount, is_deleted, count(*) AS fees
FROM newest c SEMI JOIN (FROM ({REPLAY_PAYMENT_BATCHES_SQL}) WHERE NOT is_deleted) USING (reference)
LEFT JOIN ({REPLAY_FEE_BATCHES_SQL}) f USING (reference, fee_type)
WHERE if(f.fee_amount IS NULL, NOT is_deleted, last_updated > (FROM fee_mark)) GROUP BY ALL
"""


def _build_validation_ctes(
    table: str,
    batch_key: str,
    max_lengths: dict[str, int],
    foreign_keys: dict[str, str],
    unique_key: str,
) -> str:
    """Build CTEs that flag constraint violations as `is_bad` and keep only fully valid batches in `stored_<table>`."""
    violations = [
        f"length({column}) > {limit}" for column, limit in max_lengths.items()
    ]
    for column, parent in foreign_keys.items():
        parent_table, _, parent_key = parent.partition(".")
        key_exists = (
            f"{column} IN (SELECT {parent_key} FROM {parent_table})"
            if parent_key
            else in_calendar(column)
        )
        violations.append(f"{column} IS NOT NULL AND NOT {key_exists}")
    return f"""judged_{table} AS (
        SELECT *, '{table}' AS table_name, {batch_key} AS batch_key,
               ({" OR ".join(violations)} OR count({unique_key}) OVER (PARTITION BY {unique_key}) > 1) IS TRUE AS is_bad
        FROM {table}
    ), stored_{table} AS (FROM judged_{table} QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY batch_key))"""


_DATE_FOREIGN_KEY = {"date_id": "calendar"}
_COUNTRY = {"country_id": "dim_country.country_id"}
_CURRENCY = {"currency_id": "dim_currency.currency_id"}
_CUSTOMER, _MERCHANT, _WALLET = (
    {f"{x}_id": f"stored_dim_{x}.{x}_id"} for x in ("customer", "merchant", "wallet")
)
_PAYMENT_FOREIGN_KEY = {"payment_id": "stored_fact_payment.payment_id"}
_INSERT_CONSTRAINTS = {
    "dim_customer": (
        "customer_id",
        {"customer_type": 20, "kyc_level": 20, "kyc_status": 20},
        {"created_date_id": "calendar", **_COUNTRY},
        "customer_id",
    ),
    "dim_merchant": (
        "merchant_id",
        {
            "merchant_name": 120,
            "industry": 60,
            "onboarding_status": 20,
            "risk_tier": 20,
        },
        _COUNTRY,
        "merchant_id",
    ),
    "dim_wallet": (
        "customer_id",
        {"wallet_status": 20},
        {"opened_date_id": "calendar", **_CUSTOMER, **_CURRENCY},
        "wallet_id",
    ),
    "fact_payment": (
        "payment_id",
        {"status": 20, "decline_reason": 80, "reference": 80},
        {
            "payment_method_id": "range(1, 5).range",
            **_DATE_FOREIGN_KEY,
            **_CUSTOMER,
            **_MERCHANT,
            **_WALLET,
            **_CURRENCY,
        },
        "reference",
    ),
    "fact_fees": (
        "payment_id",
        {"fee_type": 30},
        _PAYMENT_FOREIGN_KEY | _DATE_FOREIGN_KEY,
        "fee_id",
    ),
    "fact_dispute": (
        "payment_id",
        {"dispute_type": 30, "dispute_status": 20},
        {
            "opened_date_id": "calendar",
            "closed_date_id": "calendar",
            **_PAYMENT_FOREIGN_KEY,
        },
        "dispute_id",
    ),
    "fact_settlement": (
        "merchant_id",
        {"settlement_status": 20, "settlement_reference": 80},
        _DATE_FOREIGN_KEY | _MERCHANT | _CURRENCY,
        "settlement_id",
    ),
    "fact_transfer": (
        "from_wallet_id",
        {"transfer_type": 30, "status": 20, "reference": 80},
        dict.fromkeys(["from_wallet_id", "to_wallet_id"], _WALLET["wallet_id"])
        | _DATE_FOREIGN_KEY
        | _CURRENCY,
        "transfer_id",
    ),
    "fact_wallet_balance_daily": (
        "wallet_id",
        {},
        _WALLET | _DATE_FOREIGN_KEY,
        "[wallet_id, date_id]",
    ),
}

INSERT_WITH_CONSTRAINTS_SQL = f"""
WITH {", ".join(_build_validation_ctes(table, *rules) for table, rules in _INSERT_CONSTRAINTS.items())}
SELECT table_name, batch_key, count(*) AS row_count, count(*) FILTER (is_bad) AS bad_rows,
       if(bad_rows = 0, row_count, 0) AS stored_rows
FROM ({" UNION ALL ".join(f"SELECT table_name, batch_key, is_bad FROM judged_{table}" for table in _INSERT_CONSTRAINTS)})
GROUP BY table_name, batch_key
"""

LOOKUPS_AFTER_LOAD_SQL = f"""
WITH {FEED_CTES}, {LOADED_PAYMENTS}, {LOADED_FEES}, requests AS (
    FROM sound_payments ORDER BY change_id DESC LIMIT 10
), payments AS (
    SELECT 'reference' AS lookup, * FROM loaded_payments SEMI JOIN requests ON reference = payment_reference
    UNION ALL SELECT 'customer', * FROM loaded_payments SEMI JOIN requests USING (customer_id) WHERE date_id >= 20250601
    UNION ALL SELECT 'merchant', * FROM loaded_payments SEMI JOIN requests USING (merchant_id, date_id)
    UNION ALL SELECT 'date', * FROM loaded_payments WHERE date_id = 20250630
), fees AS (
    SELECT 'payment_fees' AS lookup, *
    FROM loaded_fees SEMI JOIN (FROM payments WHERE lookup = 'customer') USING (payment_id)
    UNION ALL SELECT 'fee_date', * FROM loaded_fees WHERE date_id = 20250630
)
SELECT lookup, stored_id AS stored_payment_id, reference, status, NULL AS stored_fee_id, NULL AS fee_type,
       date_id, amount
FROM payments
UNION ALL SELECT lookup, p.stored_id, reference, status, f.stored_id, fee_type, f.date_id, fee_amount
FROM fees f LEFT JOIN loaded_payments p USING (payment_id)
"""
