"""Batch SQL queries that compute each streaming job's final result from the full feed."""

from tillhouse.functions.sql import rate
from tillhouse.plans.sql import LOAD_PAYMENTS_SQL, LOADED_FEES, LOADED_PAYMENTS
from tillhouse.reports.sql import APPROVAL_RATE_BY_DAY_SQL
from tillhouse.sources.sql import FEED_CTES

_PAYMENT_CHANGES_SQL = "(SELECT DISTINCT * FROM stg_payment WHERE is_deleted IS NOT TRUE AND last_updated IS NOT NULL)"
_FEE_CHANGES_SQL = "(SELECT DISTINCT * FROM stg_fees WHERE is_deleted IS NOT TRUE AND last_updated IS NOT NULL)"

STREAM_LOAD_PAYMENTS_SQL = f"SELECT * EXCLUDE (payment_id, is_deleted) FROM ({LOAD_PAYMENTS_SQL}) WHERE NOT is_deleted"

STREAM_LOADS_SQL = f"""
WITH {FEED_CTES}, {LOADED_PAYMENTS}, {LOADED_FEES}
SELECT p.stored_id AS stored_payment_id, reference, status, f.stored_id AS stored_fee_id,
       fee_type, f.date_id, fee_amount
FROM loaded_payments p JOIN loaded_fees f USING (payment_id) WHERE NOT is_deleted
"""

STREAM_APPROVAL_RATE_SQL = f"""
WITH loaded AS ({LOAD_PAYMENTS_SQL}) FROM (WITH fact_payment AS (FROM loaded) {APPROVAL_RATE_BY_DAY_SQL})
"""

STREAM_ARCHIVE_CHANGES_SQL = """
SELECT DISTINCT change_id, batch_no, payment_reference, amount, status, last_updated, is_deleted FROM stg_payment
"""

STREAM_RESTRICTED_PAYMENTS_SQL = " UNION ".join(
    f"""SELECT change_id, '{rule}' AS rule, {column} AS found_status, payment_reference, amount
        FROM stg_payment LEFT JOIN dim_{rule} USING ({rule}_id)
        WHERE status = 'approved' AND is_deleted IS NOT TRUE AND {column} IS DISTINCT FROM '{allowed}'"""
    for rule, column, allowed in [
        ("wallet", "wallet_status", "active"),
        ("customer", "kyc_status", "approved"),
        ("merchant", "onboarding_status", "approved"),
    ]
)

STREAM_HOURLY_DECLINES_SQL = f"""
SELECT date_trunc('hour', last_updated) AS hour_start, payment_method_id, count(*) AS changes,
       count(*) FILTER (status = 'declined') AS declined_cnt, {rate("declined_cnt", "changes")} AS decline_rate
FROM {_PAYMENT_CHANGES_SQL} GROUP BY hour_start, payment_method_id
"""

STREAM_WALLET_VELOCITY_SQL = f"""
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, last_updated) - to_minutes(unnest([0, 5])) AS window_start
    FROM {_PAYMENT_CHANGES_SQL} WHERE wallet_id IS NOT NULL
)
SELECT wallet_id, window_start, count(DISTINCT payment_reference) AS payments,
       count(DISTINCT payment_reference) FILTER (status = 'declined') AS declined_payments
FROM windowed GROUP BY ALL HAVING payments >= 5
"""

STREAM_CUSTOMER_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, last_updated - lag(last_updated) OVER (PARTITION BY customer_id ORDER BY last_updated, change_id) AS gap
    FROM {_PAYMENT_CHANGES_SQL} WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
              OVER (PARTITION BY customer_id ORDER BY last_updated, change_id) AS session_no
    FROM gaps
)
SELECT customer_id, min(last_updated) AS session_start, max(last_updated) AS session_end, count(*) AS changes,
       count(*) FILTER (status = 'declined') AS declined_cnt,
       last(status ORDER BY last_updated, change_id) AS last_status
FROM numbered GROUP BY customer_id, session_no
"""

STREAM_MATCH_FEES_SQL = f"""
SELECT f.change_id AS fee_change_id, f.payment_reference, fee_amount, p.change_id AS payment_change_id, merchant_id,
       date_diff('second', p.last_updated, f.last_updated) AS lag_seconds
FROM {_FEE_CHANGES_SQL} f LEFT JOIN {_PAYMENT_CHANGES_SQL} p ON p.payment_reference = f.payment_reference
 AND p.last_updated BETWEEN f.last_updated - INTERVAL 1 HOUR AND f.last_updated + INTERVAL 1 HOUR
WHERE f.payment_reference IS NOT NULL
"""
