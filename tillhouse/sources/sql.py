"""Plain SQL equivalents of the change feed validation."""

from tillhouse.functions.sql import in_calendar

ORDER_BY_LATEST_SQL = "ORDER BY last_updated DESC, change_id DESC"

# CTEs for each feed: raw rows with violation flags, valid changes, the staging table (latest change
# per key), and the staged changes that are newer than the feed's watermark.
FEED_CTES = f"""
screened_payments AS (
    SELECT *,
           payment_reference IS NULL OR date_id IS NULL OR customer_id IS NULL OR merchant_id IS NULL
           OR wallet_id IS NULL OR payment_method_id IS NULL OR currency_id IS NULL OR amount IS NULL
           OR status IS NULL OR last_updated IS NULL AS has_null,
           (length(payment_reference) > 80 OR length(status) > 20 OR length(decline_reason) > 80) IS TRUE AS too_long,
           (date_id IS NOT NULL AND NOT {in_calendar("date_id")}
            OR payment_method_id NOT BETWEEN 1 AND 4 OR currency_id NOT BETWEEN 1 AND 6
            OR customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer)
            OR merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM dim_merchant)
            OR wallet_id IS NOT NULL AND wallet_id NOT IN (SELECT wallet_id FROM dim_wallet)) IS TRUE AS unknown_key
    FROM stg_payment
), screened_fees AS (
    SELECT *,
           payment_reference IS NULL OR date_id IS NULL OR fee_type IS NULL OR fee_amount IS NULL
           OR last_updated IS NULL AS has_null,
           (length(payment_reference) > 80 OR length(fee_type) > 30) IS TRUE AS too_long,
           date_id IS NOT NULL AND NOT {in_calendar("date_id")} AS unknown_key
    FROM stg_fees
), sound_payments AS (
    SELECT DISTINCT * REPLACE (is_refund IS TRUE AS is_refund, is_deleted IS TRUE AS is_deleted)
    FROM screened_payments WHERE NOT (has_null OR too_long OR unknown_key)
), sound_fees AS (
    SELECT DISTINCT * REPLACE (is_deleted IS TRUE AS is_deleted)
    FROM screened_fees WHERE NOT (has_null OR too_long OR unknown_key)
), staged_payments AS (
    FROM sound_payments QUALIFY row_number() OVER (PARTITION BY payment_reference {ORDER_BY_LATEST_SQL}) = 1
), staged_fees AS (
    FROM sound_fees QUALIFY row_number() OVER (PARTITION BY payment_reference, fee_type {ORDER_BY_LATEST_SQL}) = 1
), payment_mark AS (
    SELECT coalesce(max(last_run_at), TIMESTAMP '1900-01-01') FROM etl_watermark WHERE process_name = 'payment_etl'
), fee_mark AS (
    SELECT coalesce(max(last_run_at), TIMESTAMP '1900-01-01') FROM etl_watermark WHERE process_name = 'fees_etl'
), payment_winners AS (FROM staged_payments WHERE last_updated > (FROM payment_mark)
), fee_winners AS (FROM staged_fees WHERE last_updated > (FROM fee_mark))
"""

# Complete reviews, normalized to the common columns `entity_id`, `status` and `tier`.
REVIEWS_CTE = """
reviews AS (
    SELECT entity, customer_id AS entity_id, valid_from, history_id, kyc_status AS status, kyc_level AS tier, is_active
    FROM status_history WHERE entity = 'customer' AND COLUMNS('customer_id|kyc|is_active') IS NOT NULL
    UNION ALL SELECT entity, merchant_id, valid_from, history_id, onboarding_status, risk_tier, NULL
    FROM status_history WHERE entity = 'merchant' AND COLUMNS('merchant_id|onboarding|risk') IS NOT NULL
    UNION ALL SELECT entity, wallet_id, valid_from, history_id, wallet_status, NULL, NULL
    FROM status_history WHERE entity = 'wallet' AND COLUMNS('wallet') IS NOT NULL
)
"""

# Valid dimension feed changes, with codes resolved to ids and columns named as in `REVIEWS_CTE`.
DIMENSION_FEED_CTES = f"""
customer_changes AS (
    SELECT entity, customer_id AS entity_id, last_updated, change_id, kyc_status AS status, kyc_level AS tier,
           is_active IS NOT FALSE AS is_active, country_id
    FROM stg_dimension JOIN dim_country USING (country_code)
    WHERE entity = 'customer' AND length(COLUMNS('customer_type|kyc')) <= 20 AND {in_calendar("created_date_id")}
), merchant_changes AS (
    SELECT entity, merchant_id AS entity_id, last_updated, change_id, onboarding_status AS status, risk_tier AS tier,
           merchant_name, country_id
    FROM stg_dimension JOIN dim_country USING (country_code)
    WHERE entity = 'merchant' AND length(COLUMNS('onboarding|risk')) <= 20 AND length(merchant_name) <= 120
      AND length(coalesce(industry, '')) <= 60
), wallet_changes AS (
    SELECT entity, wallet_id AS entity_id, last_updated, change_id, wallet_status AS status, currency_id
    FROM stg_dimension JOIN dim_currency USING (currency_code)
    WHERE entity = 'wallet' AND length(wallet_status) <= 20 AND {in_calendar("opened_date_id")} AND customer_id IN (
        SELECT customer_id FROM dim_customer UNION SELECT entity_id FROM customer_changes WHERE last_updated IS NOT NULL
    )
), dimension_changes AS (
    FROM (FROM customer_changes UNION BY NAME FROM merchant_changes UNION BY NAME FROM wallet_changes)
    WHERE entity_id IS NOT NULL AND last_updated IS NOT NULL
)
"""
