"""Reference SQL defining the expected output of each report."""

from tillhouse.functions.sql import date_key, day, rate, total
from tillhouse.sources.sql import REVIEWS_CTE

APPROVAL_RATE_BY_DAY_SQL = f"""
SELECT {day("date_id")} AS full_date, count(*) FILTER (status = 'approved') AS approved_cnt,
       count(*) AS total_cnt, {rate("approved_cnt", "total_cnt")} AS approval_rate
FROM fact_payment GROUP BY date_id ORDER BY full_date
"""

_PAYMENTS_WITH_FEES_SQL = """(
    SELECT *, (SELECT count(*) FROM fact_fees f WHERE f.payment_id = p.payment_id) AS fee_count,
           (SELECT coalesce(sum(fee_amount), 0) FROM fact_fees f WHERE f.payment_id = p.payment_id) AS fee_total
    FROM fact_payment p
)"""

_PAYMENTS_WITH_DISPUTES_SQL = """(
    SELECT *, (SELECT count(*) FROM fact_dispute d WHERE d.payment_id = p.payment_id) AS dispute_count
    FROM fact_payment p
)"""

MERCHANT_NET_AFTER_FEES_SQL = f"""
SELECT merchant_name, {total("amount * greatest(fee_count, 1)", "status = 'approved'")} AS gross_approved,
       {total("fee_total")} AS total_fees, gross_approved - total_fees AS net_after_fees
FROM {_PAYMENTS_WITH_FEES_SQL} JOIN dim_merchant USING (merchant_id)
GROUP BY merchant_name ORDER BY net_after_fees DESC, merchant_name
"""

MERCHANT_NET_PER_PAYMENT_SQL = f"""
SELECT merchant_name, {total("amount", "status = 'approved'")} AS gross_approved,
       {total("fee_total")} AS total_fees, gross_approved - total_fees AS net_after_fees
FROM {_PAYMENTS_WITH_FEES_SQL} JOIN dim_merchant USING (merchant_id)
GROUP BY merchant_name ORDER BY net_after_fees DESC, merchant_name
"""

DECLINE_REASONS_SQL = """
SELECT decline_reason, count(*) FILTER (status = 'declined') AS declined_count
FROM fact_payment GROUP BY ALL HAVING declined_count > 0
ORDER BY declined_count DESC, decline_reason NULLS FIRST
"""

DISPUTE_RATE_BY_MERCHANT_SQL = f"""
SELECT merchant_name, sum(dispute_count)::BIGINT AS disputes, count(*) AS payments,
       {rate("disputes", "payments")} AS dispute_rate
FROM {_PAYMENTS_WITH_DISPUTES_SQL} JOIN dim_merchant USING (merchant_id)
GROUP BY merchant_name ORDER BY dispute_rate DESC, merchant_name
"""

PAYMENT_LIFECYCLE_SQL = f"""
SELECT payment_id, {day("date_id")} AS full_date, p.currency_id, amount, status, merchant_name, risk_tier,
       kyc_level, wallet_status,
       (SELECT {total("fee_amount")} FROM fact_fees f WHERE f.payment_id = p.payment_id) AS fee_total,
       (SELECT count(*) FROM fact_dispute d WHERE d.payment_id = p.payment_id) AS dispute_count,
       (SELECT {total("dispute_amount")} FROM fact_dispute d WHERE d.payment_id = p.payment_id) AS disputed_amount,
       (SELECT min(s.date_id) FROM fact_settlement s
        WHERE p.status = 'approved' AND settlement_status = 'paid' AND s.merchant_id = p.merchant_id
          AND s.currency_id = p.currency_id AND s.date_id >= p.date_id) AS settled_date_id
FROM fact_payment p
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_merchant USING (merchant_id)
LEFT JOIN dim_wallet USING (wallet_id)
"""

FEE_REVENUE_BY_MONTH_SQL = f"""
SELECT *, sum(revenue) OVER (PARTITION BY currency_id, fee_type, month_id // 100 ORDER BY month_id) AS year_to_date
FROM (
    SELECT f.date_id // 100 AS month_id, currency_id, fee_type, count(*) AS fee_count,
           {total("fee_amount")} AS revenue
    FROM fact_fees f LEFT JOIN fact_payment USING (payment_id) GROUP BY ALL
)
"""

REVENUE_ROLLUP_SQL = f"""
WITH dated AS (
    SELECT *, date_id // 10000 AS year, quarter({day("date_id")})::INT AS quarter, date_id // 100 % 100 AS month
    FROM {_PAYMENTS_WITH_FEES_SQL} WHERE status = 'approved'
)
SELECT currency_id,
       CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
            ELSE 'all' END AS grain,
       year, quarter, month, count(*) AS payments, {total("amount", "NOT is_refund")} AS purchases,
       {total("abs(amount)", "is_refund")} AS refunds, {total("fee_total")} AS fees,
       fees / nullif(purchases, 0) AS take_rate
FROM dated GROUP BY currency_id, ROLLUP (year, quarter, month)
"""

TOP_MERCHANTS_BY_COUNTRY_SQL = f"""
SELECT country_id, currency_id, (row_number() OVER (market ORDER BY gross DESC, merchant_id))::INT AS rank_no,
       merchant_id, merchant_name, gross, gross / nullif(sum(gross) OVER market, 0) AS volume_share
FROM (
    SELECT country_id, currency_id, merchant_id, merchant_name, {total("amount")} AS gross
    FROM fact_payment JOIN dim_merchant USING (merchant_id) WHERE status = 'approved' GROUP BY ALL
)
WINDOW market AS (PARTITION BY country_id, currency_id)
QUALIFY rank_no <= 10
"""

MERCHANT_MONTHLY_GROWTH_SQL = f"""
WITH monthly AS (
    SELECT merchant_id, currency_id, date_trunc('month', {day("date_id")}) AS month, {total("amount")} AS amount
    FROM fact_payment WHERE status = 'approved' GROUP BY ALL
), shifted AS (
    SELECT merchant_id, currency_id, month + INTERVAL 1 MONTH AS month, amount AS previous FROM monthly
)
SELECT merchant_id, currency_id, strftime(month, '%Y%m')::INT AS month_id, coalesce(amount, 0) AS gross,
       coalesce(previous, 0) AS previous_gross, CASE WHEN previous > 0 THEN (gross - previous) / previous END AS growth
FROM monthly FULL JOIN shifted USING (merchant_id, currency_id, month)
WHERE month_id <= (SELECT max(date_id) // 100 FROM fact_payment)
"""

APPROVAL_CUBE_SQL = f"""
SELECT grouping(payment_method_id, kyc_level, industry)::INT AS rolled_up, payment_method_id, kyc_level, industry,
       count(*) FILTER (status = 'approved') AS approved_cnt, count(*) AS total_cnt,
       {rate("approved_cnt", "total_cnt")} AS approval_rate
FROM fact_payment LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_merchant USING (merchant_id)
GROUP BY CUBE (payment_method_id, kyc_level, industry) HAVING total_cnt > 0
"""

DECLINE_RETRY_RECOVERY_SQL = f"""
WITH attempts AS (SELECT *, {day("date_id")} AS day FROM fact_payment WHERE NOT is_refund),
declines AS (
    SELECT decline_reason, (
        SELECT min(a.day - d.day) FROM attempts a
        WHERE a.status = 'approved' AND a.wallet_id = d.wallet_id AND a.merchant_id = d.merchant_id
          AND a.currency_id = d.currency_id AND a.amount = d.amount
          AND (a.day - d.day BETWEEN 1 AND 7 OR a.day = d.day AND a.payment_id > d.payment_id)
    ) AS wait
    FROM attempts d WHERE status = 'declined'
)
SELECT decline_reason, count(*) AS declined_count, count(wait) AS recovered_count,
       {rate("recovered_count", "declined_count")} AS recovery_rate, avg(wait) AS mean_days
FROM declines GROUP BY decline_reason
"""

TRANSFER_COMPLETION_RATES_SQL = f"""
SELECT date_id // 100 AS month_id, transfer_type, currency_id, count(*) AS transfers,
       count(*) FILTER (status = 'completed') AS completed_cnt, count(*) FILTER (status = 'pending') AS pending_cnt,
       count(*) FILTER (status = 'failed') AS failed_cnt, {total("amount", "status = 'completed'")} AS completed_amount,
       {rate("completed_cnt", "transfers")} AS completion_rate
FROM fact_transfer GROUP BY month_id, transfer_type, currency_id
"""

CROSS_BORDER_CORRIDORS_SQL = f"""
SELECT c.country_id AS payer_country_id, m.country_id AS merchant_country_id, p.currency_id, count(*) AS payments,
       count(DISTINCT c.customer_id) AS payers, count(DISTINCT merchant_id) AS merchants,
       count(*) FILTER (status = 'approved') AS approved_cnt,
       {total("amount", "status = 'approved'")} AS approved_amount
FROM fact_payment p JOIN dim_merchant m USING (merchant_id) JOIN dim_wallet w USING (wallet_id)
JOIN dim_customer c ON c.customer_id = w.customer_id
WHERE c.country_id <> m.country_id GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH customers AS (
    SELECT *, created_date_id // 100 AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customer
)
SELECT cohort_month, date_diff('month', {day("created_date_id")}, {day("date_id")})::INT AS months_since,
       count(DISTINCT customer_id) AS paying_customers, cohort_size,
       {rate("paying_customers", "cohort_size")} AS retention
FROM customers JOIN fact_payment USING (customer_id)
WHERE status = 'approved' AND NOT is_refund AND months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_CHURN_SQL = f"""
WITH paid AS (
    SELECT DISTINCT customer_id, date_trunc('month', {day("date_id")}) AS month,
           month = min(month) OVER (PARTITION BY customer_id) AS is_first
    FROM fact_payment WHERE status = 'approved' AND NOT is_refund
), expected AS (SELECT customer_id, month + INTERVAL 1 MONTH AS month, true AS paid_before FROM paid)
SELECT strftime(month, '%Y%m')::INT AS month_id, count(*) FILTER (is_first) AS new_customers,
       count(*) FILTER (NOT is_first AND paid_before) AS retained_customers,
       count(*) FILTER (NOT is_first AND paid_before IS NULL) AS returned_customers,
       count(*) FILTER (is_first IS NULL) AS lost_customers
FROM paid FULL JOIN expected USING (customer_id, month)
WHERE month_id <= (SELECT max(date_id) // 100 FROM fact_payment) GROUP BY month_id
"""

DISPUTE_RESOLUTION_TIMES_SQL = f"""
WITH timed AS (SELECT *, {day("closed_date_id")} - {day("opened_date_id")} AS duration FROM fact_dispute),
grouped AS (
    SELECT opened_date_id // 100 AS opened_month, dispute_type, count(*) AS disputes,
           count(*) FILTER (duration IS NULL) AS open_cnt, count(*) FILTER (duration < 0) AS misdated_cnt,
           list(duration::INT ORDER BY duration) FILTER (duration >= 0) AS durations
    FROM timed GROUP BY ALL
)
SELECT * EXCLUDE (durations), durations[(len(durations) + 1) // 2] AS median_days,
       durations[(9 * len(durations) + 9) // 10] AS p90_days, list_avg(durations) AS mean_days
FROM grouped
"""

OPEN_DISPUTES_BY_DAY_SQL = f"""
WITH days AS (
    SELECT day::DATE AS day, {date_key("day")} AS date_id
    FROM generate_series(DATE '2020-01-01', DATE '2025-06-30', INTERVAL 1 DAY) AS calendar (day)
)
SELECT currency_id, days.date_id, count(*) AS open_cnt, {total("dispute_amount")} AS open_amount,
       count(*) FILTER (day - {day("opened_date_id")} > 30) AS over_30_cnt,
       max(day - {day("opened_date_id")})::INT AS oldest_days
FROM fact_dispute LEFT JOIN fact_payment USING (payment_id)
JOIN days ON days.date_id >= opened_date_id AND days.date_id < coalesce(closed_date_id, 99999999)
GROUP BY ALL
"""

MERCHANT_ROLLING_DISPUTE_RATE_SQL = f"""
WITH events AS (
    SELECT merchant_id, date_id, false AS is_dispute FROM fact_payment
    UNION ALL SELECT merchant_id, opened_date_id, true FROM fact_dispute JOIN fact_payment USING (payment_id)
)
SELECT DISTINCT merchant_id, date_id, count(*) FILTER (NOT is_dispute) OVER span AS payments_30d,
       count(*) FILTER (is_dispute) OVER span AS disputes_30d, {rate("disputes_30d", "payments_30d")} AS dispute_rate
FROM events
WINDOW span AS (PARTITION BY merchant_id ORDER BY {day("date_id")} RANGE INTERVAL 29 DAYS PRECEDING)
"""

RISK_TIER_PERFORMANCE_SQL = f"""
SELECT if(risk_tier = 'med', 'medium', risk_tier) AS risk_tier, onboarding_status,
       count(DISTINCT merchant_id) AS merchants, count(payment_id) AS payments,
       count(*) FILTER (status = 'declined') AS declined_cnt, count(*) FILTER (dispute_count > 0) AS disputed_cnt,
       {rate("declined_cnt", "payments")} AS decline_rate, {rate("disputed_cnt", "payments")} AS disputed_rate
FROM dim_merchant LEFT JOIN {_PAYMENTS_WITH_DISPUTES_SQL} USING (merchant_id) GROUP BY 1, 2
"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH counts AS (
    SELECT date_id // 100 AS month_id, payment_method_id, count(*) AS payments,
           count(*) FILTER (status = 'approved') AS approved
    FROM fact_payment GROUP BY ALL
), methods (payment_method_id, payment_method) AS (VALUES (1, 'card'), (2, 'wallet'), (3, 'bank_transfer'), (4, 'ach'))
SELECT month_id, payment_method_id, payment_method, payments,
       {rate("payments", "sum(payments) OVER (PARTITION BY month_id)")} AS month_share,
       {rate("approved", "payments")} AS approval_rate
FROM counts LEFT JOIN methods USING (payment_method_id)
"""

DISPUTE_VINTAGES_SQL = f"""
WITH aged AS (
    SELECT payment_id, date_id // 100 AS month_id, {day("date_id")} AS day,
           unnest(generate_series(0, date_diff('month', day, DATE '2025-06-30')))::INT AS months_since
    FROM fact_payment WHERE status = 'approved' AND NOT is_refund
)
SELECT month_id, months_since, count(DISTINCT a.payment_id) AS payments, count(DISTINCT d.payment_id) AS disputed_cnt,
       {rate("disputed_cnt", "payments")} AS disputed_rate
FROM aged a LEFT JOIN fact_dispute d
  ON d.payment_id = a.payment_id AND date_diff('month', day, {day("opened_date_id")}) <= months_since
GROUP BY month_id, months_since
"""

_LATEST_REVIEWS_CTES = f"""{REVIEWS_CTE}, last_reviews AS (
    FROM reviews QUALIFY history_id = max(history_id) OVER (PARTITION BY entity, entity_id, valid_from)
)"""

STATUSES_AT_PAYMENT_SQL = f"""
WITH {_LATEST_REVIEWS_CTES}
SELECT payment_id, date_id, c.tier AS kyc_level, c.status AS kyc_status, m.status AS onboarding_status,
       m.tier AS risk_tier, w.status AS wallet_status,
       (c.status = 'approved' AND m.status = 'approved' AND w.status = 'active') IS TRUE AS cleared_then,
       customer_id IN (SELECT customer_id FROM dim_customer WHERE kyc_status = 'approved')
       AND merchant_id IN (SELECT merchant_id FROM dim_merchant WHERE onboarding_status = 'approved')
       AND wallet_id IN (SELECT wallet_id FROM dim_wallet WHERE wallet_status = 'active') AS cleared_today
FROM (SELECT *, {day("date_id")}::TIMESTAMP AS midnight FROM fact_payment)
ASOF LEFT JOIN (FROM last_reviews WHERE entity = 'customer') c ON customer_id = c.entity_id AND midnight >= c.valid_from
ASOF LEFT JOIN (FROM last_reviews WHERE entity = 'merchant') m ON merchant_id = m.entity_id AND midnight >= m.valid_from
ASOF LEFT JOIN (FROM last_reviews WHERE entity = 'wallet') w ON wallet_id = w.entity_id AND midnight >= w.valid_from
"""

STATUS_TRANSITIONS_SQL = f"""
WITH {_LATEST_REVIEWS_CTES}, followed AS (
    SELECT CASE entity WHEN 'customer' THEN 'kyc' WHEN 'merchant' THEN 'onboarding' ELSE entity END || '_status'
           AS attribute, entity_id, valid_from, status AS value
    FROM last_reviews
    UNION ALL SELECT 'risk_tier', entity_id, valid_from, if(tier = 'med', 'medium', tier)
    FROM last_reviews WHERE entity = 'merchant'
), starts AS (
    FROM followed QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY attribute, entity_id ORDER BY valid_from)
), spells AS (
    SELECT *, lead(value) OVER next AS to_value, date_diff('second', valid_from, lead(valid_from) OVER next) AS length
    FROM starts WINDOW next AS (PARTITION BY attribute, entity_id ORDER BY valid_from)
)
SELECT attribute, (year(valid_from) * 100 + month(valid_from))::INT AS month_id, value AS from_value, to_value,
       count(*) AS spells, list(length ORDER BY length)[(count(*) + 1) // 2] AS median_seconds,
       list(length ORDER BY length)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM spells GROUP BY attribute, month_id, from_value, to_value
"""
