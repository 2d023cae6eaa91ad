"""Plain SQL equivalents of the risk monitors."""

from tillhouse.functions.sql import day, total

DUPLICATE_CHARGES_SQL = """
SELECT payment_id, min(payment_id) OVER charge AS original_id, wallet_id, merchant_id, date_id, amount,
       count(*) OVER charge AS charges
FROM fact_payment WHERE status = 'approved' AND NOT is_refund AND amount > 0
WINDOW charge AS (PARTITION BY wallet_id, merchant_id, currency_id, amount, date_id)
QUALIFY payment_id <> original_id
"""

PAYMENT_AMOUNT_OUTLIERS_SQL = """
WITH purchases AS (FROM fact_payment WHERE NOT is_refund AND amount > 0),
medians AS (
    SELECT merchant_id, currency_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM purchases GROUP BY ALL HAVING count(*) >= 30
), norms AS (
    SELECT merchant_id, currency_id, median_amount,
           list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2]::DECIMAL(14,2) AS median_deviation
    FROM purchases JOIN medians USING (merchant_id, currency_id) GROUP BY ALL
)
SELECT payment_id, merchant_id, currency_id, amount, median_amount, median_deviation
FROM purchases JOIN norms USING (merchant_id, currency_id)
WHERE median_deviation > 0 AND amount - median_amount > 20 * median_deviation
"""

DECLINE_SPIKES_SQL = f"""
WITH daily AS (
    SELECT payment_method_id, date_id, count(*) AS total_cnt, count(*) FILTER (status = 'declined') AS declined_cnt
    FROM fact_payment GROUP BY ALL
), compared AS (
    SELECT d.*, sum(b.total_cnt)::BIGINT AS base_total, sum(b.declined_cnt)::BIGINT AS base_declined
    FROM daily d JOIN daily b USING (payment_method_id)
    WHERE {day("d.date_id")} - {day("b.date_id")} BETWEEN 1 AND 28 GROUP BY ALL
)
SELECT *, (
    SELECT decline_reason FROM fact_payment p
    WHERE p.payment_method_id = c.payment_method_id AND p.date_id = c.date_id AND status = 'declined'
      AND decline_reason IS NOT NULL
    GROUP BY decline_reason ORDER BY count(*) DESC, decline_reason LIMIT 1
) AS top_reason
FROM compared c WHERE declined_cnt >= 3 AND declined_cnt * base_total >= 2 * base_declined * total_cnt
"""

PASS_THROUGH_WALLETS_SQL = f"""
WITH moves AS (
    SELECT *, {day("date_id")} AS day FROM fact_transfer
    WHERE transfer_type = 'p2p' AND status = 'completed' AND amount > 0 AND from_wallet_id <> to_wallet_id
), received AS (
    SELECT *, EXISTS (
        FROM moves s
        WHERE s.from_wallet_id = r.to_wallet_id AND s.currency_id = r.currency_id AND s.to_wallet_id <> r.from_wallet_id
          AND s.day - r.day BETWEEN 0 AND 2 AND s.amount BETWEEN 0.9 * r.amount AND r.amount
    ) AS passed
    FROM moves r
)
SELECT to_wallet_id AS wallet_id, currency_id, count(*) AS received_cnt, count(*) FILTER (passed) AS passed_cnt,
       {total("amount", "passed")} AS passed_amount
FROM received GROUP BY ALL HAVING passed_cnt > 0
"""

# DuckDB's built-in edit distance counts bytes, so check each possible edit position instead.
SIMILAR_MERCHANT_NAMES_SQL = """
WITH names AS (
    SELECT *, translate(merchant_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM dim_merchant
)
SELECT r.merchant_id AS rejected_id, m.merchant_id, r.merchant_name AS rejected_name, m.merchant_name,
       (r.plain <> m.plain)::INT AS distance
FROM names r JOIN names m ON abs(length(r.plain) - length(m.plain)) <= 1
WHERE r.onboarding_status = 'rejected' AND m.onboarding_status <> 'rejected'
  AND list_bool_or(list_transform(generate_series(0, length(r.plain)), lambda kept:
      left(r.plain, kept) = left(m.plain, kept)
      AND substr(r.plain, kept + 1 + (length(r.plain) >= length(m.plain))::INT)
        = substr(m.plain, kept + 1 + (length(m.plain) >= length(r.plain))::INT)))
"""

UNVERIFIED_CUSTOMER_EXPOSURE_SQL = f"""
WITH outward AS (
    FROM fact_transfer WHERE status = 'completed' AND NOT EXISTS (
        FROM dim_wallet a JOIN dim_wallet b USING (customer_id)
        WHERE a.wallet_id = from_wallet_id AND b.wallet_id = to_wallet_id
    )
), sent AS (
    SELECT wallet_id, date_id, amount FROM fact_payment WHERE status = 'approved'
    UNION ALL SELECT from_wallet_id, date_id, amount FROM outward
    UNION ALL SELECT to_wallet_id, date_id, -amount FROM outward
), spans AS (
    SELECT *, sum(amount) OVER (
        PARTITION BY customer_id, currency_id ORDER BY {day("date_id")} RANGE INTERVAL 29 DAYS PRECEDING
    ) AS recent
    FROM sent JOIN dim_wallet USING (wallet_id) JOIN dim_customer USING (customer_id)
    WHERE amount > 0 AND kyc_status <> 'approved'
)
SELECT customer_id, kyc_status, currency_id, {total("amount")} AS outflow, max(recent) AS peak_outflow,
       first(date_id ORDER BY recent DESC, date_id) AS peak_date_id
FROM spans GROUP BY ALL
"""

FAN_IN_WALLETS_SQL = f"""
WITH counted AS (
    SELECT to_wallet_id AS wallet_id, date_id, count(DISTINCT from_wallet_id) OVER (
        PARTITION BY to_wallet_id ORDER BY {day("date_id")} RANGE INTERVAL 6 DAYS PRECEDING
    ) AS senders
    FROM fact_transfer WHERE transfer_type = 'p2p' AND status = 'completed' AND from_wallet_id <> to_wallet_id
)
SELECT wallet_id, max(senders) AS peak_senders, first(date_id ORDER BY senders DESC, date_id) AS peak_date_id
FROM counted GROUP BY wallet_id HAVING peak_senders >= 4
"""

COMMON_POINTS_OF_PURCHASE_SQL = f"""
WITH defrauded AS (
    SELECT wallet_id, {day("min(date_id)")} AS day
    FROM fact_payment JOIN fact_dispute USING (payment_id) WHERE dispute_type = 'fraud_claim' GROUP BY wallet_id
), merchants AS (
    SELECT merchant_id, count(DISTINCT wallet_id) AS wallets,
           count(DISTINCT wallet_id) FILTER (day - {day("date_id")} BETWEEN 1 AND 30) AS victims
    FROM fact_payment LEFT JOIN defrauded USING (wallet_id) WHERE status = 'approved' AND NOT is_refund GROUP BY ALL
), judged AS (
    SELECT *, wallets * sum(victims) OVER () / sum(wallets) OVER () AS expected_victims FROM merchants
)
SELECT *, victims / expected_victims AS lift,
       lift ^ (-victims)
       * ((wallets - expected_victims) / greatest(wallets - victims, 1)) ^ (wallets - victims) AS chance
FROM judged WHERE victims >= 3 AND lift > 1 AND chance * (SELECT count(*) FROM merchants) <= 1
"""
