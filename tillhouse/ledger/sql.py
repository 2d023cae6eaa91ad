"""Reference SQL queries that define the expected output of each ledger job."""

from tillhouse.functions.sql import date_key, day, total

_SALES_CTE = """sales AS (
    SELECT *, (SELECT coalesce(sum(fee_amount), 0) FROM fact_fees f WHERE f.payment_id = p.payment_id) AS fee_total
    FROM fact_payment p WHERE status = 'approved'
)"""

_ENTRIES_CTE = """entries AS (
    SELECT to_wallet_id AS wallet_id, date_id, 1 AS place, 'transfer_in' AS entry_type, transfer_id AS source_id,
           amount AS delta
    FROM fact_transfer WHERE status = 'completed'
    UNION ALL SELECT wallet_id, date_id, 2, 'payment', payment_id, -amount FROM fact_payment WHERE status = 'approved'
    UNION ALL SELECT from_wallet_id, date_id, 3, 'transfer_out', transfer_id, -amount
    FROM fact_transfer WHERE status = 'completed'
)"""

_CALENDAR_CTE = f"""calendar AS (
    SELECT {date_key("day")} AS date_id
    FROM generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days (day)
)"""

BUILD_SETTLEMENTS_SQL = f"""
WITH {_SALES_CTE}
SELECT (SELECT coalesce(max(settlement_id), 0) FROM fact_settlement)
       + row_number() OVER (ORDER BY merchant_id, currency_id) AS settlement_id,
       20250630 AS date_id, merchant_id, currency_id, sum(amount)::DECIMAL(14,2) AS gross_amount,
       {total("fee_total")}::DECIMAL(14,2) AS total_fees, (gross_amount - total_fees)::DECIMAL(14,2) AS net_amount
FROM sales WHERE sales.date_id BETWEEN 20250601 AND 20250630 GROUP BY merchant_id, currency_id
"""

RECONCILE_SETTLEMENTS_SQL = f"""
WITH {_SALES_CTE}, payouts AS (
    SELECT merchant_id, currency_id, date_id, count(*) AS settlement_rows, sum(gross_amount) AS gross,
           sum(total_fees) AS fees, sum(net_amount) AS net,
           lag(date_id, 1, 0) OVER (PARTITION BY merchant_id, currency_id ORDER BY date_id) AS previous_date_id
    FROM fact_settlement WHERE settlement_status <> 'failed' GROUP BY merchant_id, currency_id, date_id
)
SELECT o.merchant_id, o.currency_id, o.date_id, settlement_rows, count(payment_id) AS payments,
       gross - {total("amount")} AS gross_diff, fees - {total("fee_total")} AS fees_diff,
       net - {total("amount - fee_total")} AS net_diff
FROM payouts o LEFT JOIN sales s ON s.merchant_id = o.merchant_id AND s.currency_id = o.currency_id
                                AND s.date_id > previous_date_id AND s.date_id <= o.date_id
GROUP BY o.merchant_id, o.currency_id, o.date_id, settlement_rows, gross, fees, net
HAVING gross_diff <> 0 OR fees_diff <> 0 OR net_diff <> 0
"""

MERCHANT_PAYABLE_LEDGER_SQL = f"""
WITH entries AS (
    SELECT merchant_id, currency_id, date_id, amount FROM fact_payment WHERE status = 'approved'
    UNION ALL BY NAME
    SELECT merchant_id, currency_id, f.date_id, fee_amount FROM fact_fees f JOIN fact_payment USING (payment_id)
    UNION ALL BY NAME
    SELECT merchant_id, currency_id, date_id, net_amount FROM fact_settlement WHERE settlement_status = 'paid'
), daily AS (
    SELECT merchant_id, currency_id, date_id, {total("amount")} AS gross, {total("fee_amount")} AS fees,
           {total("net_amount")} AS paid_out
    FROM entries GROUP BY ALL
)
SELECT *, sum(gross - fees - paid_out) OVER (PARTITION BY merchant_id, currency_id ORDER BY date_id) AS owed FROM daily
"""

WALLET_TRANSFER_FLOWS_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT wallet_id, date_id, {total("delta", "entry_type = 'transfer_in'")} AS inflow,
       {total("-delta", "entry_type = 'transfer_out'")} AS outflow
FROM entries WHERE entry_type <> 'payment' GROUP BY ALL
"""

WALLET_STATEMENTS_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT wallet_id, row_number() OVER statement AS line_no, date_id, entry_type, source_id, delta,
       sum(delta) OVER statement AS running_total
FROM entries WINDOW statement AS (PARTITION BY wallet_id ORDER BY date_id, place, source_id)
"""

BUILD_DAILY_BALANCES_SQL = f"""
WITH {_ENTRIES_CTE}, {_CALENDAR_CTE}, openings AS (
    SELECT wallet_id, max(date_id) AS opened, arg_max(ending_balance, date_id) AS opening
    FROM fact_wallet_balance_daily GROUP BY wallet_id
)
SELECT o.wallet_id, c.date_id, opening + {total("delta", "entry_type = 'payment'")} AS ending_balance,
       ending_balance AS available_balance, opening + {total("delta")} AS balance_with_transfers
FROM openings o JOIN calendar c ON c.date_id > opened AND c.date_id <= 20250630
LEFT JOIN entries e ON e.wallet_id = o.wallet_id AND e.date_id > opened AND e.date_id <= c.date_id
GROUP BY o.wallet_id, c.date_id, opening
"""

RECONCILE_WALLET_BALANCES_SQL = f"""
WITH {_ENTRIES_CTE}, steps AS (
    SELECT wallet_id, date_id, lag(date_id) OVER by_day AS previous_date_id,
           (ending_balance - lag(ending_balance) OVER by_day)::DECIMAL(38,2) AS recorded_change
    FROM fact_wallet_balance_daily WINDOW by_day AS (PARTITION BY wallet_id ORDER BY date_id)
)
SELECT s.*, {total("delta")} AS expected_change, recorded_change - expected_change AS unexplained
FROM steps s
LEFT JOIN entries e ON e.wallet_id = s.wallet_id AND e.date_id > previous_date_id AND e.date_id <= s.date_id
GROUP BY s.wallet_id, s.date_id, previous_date_id, recorded_change HAVING unexplained <> 0
"""

WALLET_FLOAT_BY_DAY_SQL = f"""
WITH {_CALENDAR_CTE}, spans AS (
    SELECT *, lead(date_id, 1, 99999999) OVER (PARTITION BY wallet_id ORDER BY date_id) AS next_date_id
    FROM fact_wallet_balance_daily LEFT JOIN dim_wallet USING (wallet_id)
)
SELECT currency_id, c.date_id, count(*) AS wallets, {total("ending_balance")} AS ending_total,
       {total("available_balance")} AS available_total, count(*) FILTER (ending_balance < 0) AS overdrawn_wallets
FROM spans s JOIN calendar c ON c.date_id >= s.date_id AND c.date_id < next_date_id
WHERE c.date_id <= (SELECT max(date_id) FROM fact_wallet_balance_daily) GROUP BY ALL
"""

AVERAGE_DAILY_BALANCES_SQL = f"""
WITH {_CALENDAR_CTE}, spans AS (
    SELECT *, lead(date_id, 1, 99999999) OVER (PARTITION BY wallet_id ORDER BY date_id) AS next_date_id
    FROM fact_wallet_balance_daily
), monthly AS (
    SELECT wallet_id, c.date_id // 100 AS month_id, count(*) AS days, (100 * sum(ending_balance))::BIGINT AS cents,
           min(ending_balance) AS lowest_balance, count(*) FILTER (ending_balance < 0) AS overdrawn_days
    FROM spans s JOIN calendar c ON c.date_id >= s.date_id AND c.date_id < next_date_id
    WHERE c.date_id <= (SELECT max(date_id) FROM fact_wallet_balance_daily) GROUP BY ALL
)
SELECT wallet_id, month_id, days,
       (sign(cents) * ((2 * abs(cents) + days) // (2 * days)) * 0.01)::DECIMAL(14,2) AS average_balance,
       lowest_balance, overdrawn_days
FROM monthly
"""

BALANCE_BEFORE_PAYMENT_SQL = """
SELECT payment_id, amount, status, b.date_id AS snapshot_date_id, available_balance,
       available_balance >= amount AS covered
FROM fact_payment p ASOF LEFT JOIN fact_wallet_balance_daily b ON p.wallet_id = b.wallet_id AND p.date_id > b.date_id
"""

DORMANT_WALLETS_SQL = f"""
WITH {_ENTRIES_CTE}, activity AS (
    SELECT wallet_id, max(date_id) AS last_activity_date_id FROM entries WHERE date_id <= 20250630 GROUP BY wallet_id
)
SELECT wallet_id, customer_id, last_activity_date_id,
       (DATE '2025-06-30' - {day("coalesce(last_activity_date_id, opened_date_id)")})::INT AS idle_days,
       (SELECT arg_max(ending_balance, date_id) FROM fact_wallet_balance_daily b
        WHERE b.wallet_id = w.wallet_id AND date_id <= 20250630) AS last_balance
FROM dim_wallet w LEFT JOIN activity USING (wallet_id) WHERE wallet_status = 'active' AND idle_days >= 90
"""

MATCH_REFUNDS_SQL = f"""
WITH approved AS (SELECT *, {day("date_id")} AS day FROM fact_payment WHERE status = 'approved')
SELECT r.payment_id AS refund_id, abs(r.amount) AS refund_amount, p.payment_id AS purchase_id,
       p.amount AS purchase_amount, (r.day - p.day)::INT AS days_between
FROM approved r
LEFT JOIN (FROM approved WHERE NOT is_refund) p
       ON p.wallet_id = r.wallet_id AND p.merchant_id = r.merchant_id AND p.currency_id = r.currency_id
      AND p.amount >= abs(r.amount) AND p.day BETWEEN r.day - 90 AND r.day
WHERE r.is_refund
QUALIFY row_number() OVER (
    PARTITION BY refund_id ORDER BY purchase_amount = refund_amount DESC, p.day DESC, purchase_id DESC
) = 1
"""

UNSETTLED_PAYMENT_AGING_SQL = f"""
WITH sales AS (
    SELECT *, DATE '2025-06-30' - {day("date_id")} AS age, (
        SELECT max(date_id) FROM fact_settlement s WHERE settlement_status = 'paid' AND date_id <= 20250630
        AND s.merchant_id = p.merchant_id AND s.currency_id = p.currency_id
    ) AS last_paid_date_id
    FROM fact_payment p WHERE status = 'approved'
)
SELECT merchant_id, currency_id, last_paid_date_id, count(*) AS payments, {total("amount", "age < 8")} AS up_to_7_days,
       {total("amount", "age BETWEEN 8 AND 31")} AS up_to_31_days, {total("amount", "age > 31")} AS older,
       max(age)::INT AS oldest_days
FROM sales WHERE age >= 0 AND date_id > coalesce(last_paid_date_id, 0) GROUP BY ALL
"""

TRIAL_BALANCE_SQL = f"""
WITH events (currency_id, date_id, amount, debited, credited) AS (
    SELECT currency_id, date_id, amount, 'customer_funds', 'merchant_payable'
    FROM fact_payment WHERE status = 'approved'
    UNION ALL SELECT currency_id, f.date_id, fee_amount, 'merchant_payable', 'fee_revenue'
    FROM fact_fees f JOIN fact_payment USING (payment_id)
    UNION ALL SELECT currency_id, closed_date_id, dispute_amount, 'merchant_payable', 'customer_funds'
    FROM fact_dispute JOIN fact_payment USING (payment_id) WHERE dispute_status = 'lost' AND closed_date_id IS NOT NULL
    UNION ALL SELECT currency_id, date_id, net_amount, 'merchant_payable', 'bank'
    FROM fact_settlement WHERE settlement_status = 'paid'
    UNION ALL SELECT currency_id, date_id, if(transfer_type = 'deposit', amount, -amount), 'bank', 'customer_funds'
    FROM fact_transfer WHERE status = 'completed' AND transfer_type IN ('deposit', 'withdrawal')
), monthly AS (
    SELECT currency_id, date_id // 100 AS month_id, account, {total("greatest(posted, 0)")} AS debit,
           {total("greatest(-posted, 0)")} AS credit
    FROM (SELECT *, unnest([debited, credited]) AS account, unnest([amount, -amount]) AS posted FROM events)
    GROUP BY ALL
)
SELECT *, sum(debit - credit) OVER (PARTITION BY currency_id, account ORDER BY month_id) AS closing_balance FROM monthly
"""
