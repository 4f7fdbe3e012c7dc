"""DuckDB reference queries for the risk plans."""

from ledgerlake.plans.common_sql import PORTAL_ENTRIES_CTE, VERDICTS_CTE

RISK_FEATURES = """
    SELECT invoice_id, issuer_id, count(*) OVER earlier AS prior_count, avg(amount_usd) OVER earlier AS prior_mean,
           (micros - max(micros) OVER earlier) / 1e6 AS seconds_since_previous, count(*) OVER recent AS count_30d,
           coalesce(sum(amount_usd) OVER recent, 0)::DECIMAL(22, 2) AS amount_30d,
           CASE WHEN receiver_id IS NOT NULL THEN count(*) OVER same_pair END AS pair_prior_count
    FROM (SELECT *, epoch_us(issue_date) AS micros FROM invoices WHERE issuer_id IS NOT NULL)
    WINDOW earlier AS (PARTITION BY issuer_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           recent AS (PARTITION BY issuer_id ORDER BY micros
                      RANGE BETWEEN 30 * 86400000000 PRECEDING AND 1 PRECEDING),
           same_pair AS (PARTITION BY issuer_id, receiver_id ORDER BY micros
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

RISK_SCORE_BACKTEST = f"""
    WITH {VERDICTS_CTE},
    scored AS (
        SELECT invoice_id, issuer_id, amount_usd::DECIMAL(22, 2) * count(*) OVER earlier AS scaled_amount,
               sum(amount_usd) OVER earlier AS past
        FROM invoices
        WINDOW earlier AS (PARTITION BY issuer_id ORDER BY year(issue_date) * 12 + month(issue_date)
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ),
    outcomes AS (
        SELECT threshold, is_fraud,
               (issuer_id IS NOT NULL AND past > 0 AND scaled_amount >= past * threshold) IS TRUE AS alerts
        FROM unnest([1, 2, 3, 5, 10]) AS thresholds (threshold)
        LEFT JOIN (FROM scored JOIN verdicts USING (invoice_id)) ON true
    )
    SELECT threshold, count(*) FILTER (alerts AND is_fraud) AS true_positives,
           count(*) FILTER (alerts AND NOT is_fraud) AS false_positives,
           count(*) FILTER (NOT alerts AND is_fraud) AS false_negatives,
           count(*) FILTER (NOT alerts AND NOT is_fraud) AS true_negatives,
           avg(is_fraud::INTEGER) FILTER (alerts) AS alert_precision,
           avg(alerts::INTEGER) FILTER (is_fraud) AS alert_recall
    FROM outcomes GROUP BY threshold"""

DUPLICATE_INVOICES = """
    SELECT invoice_id, issuer_id, receiver_id, amount_usd, lag(invoice_id) OVER alike AS previous_invoice_id,
           (epoch_us(issue_date) - epoch_us(lag(issue_date) OVER alike)) / 1e6 AS gap_seconds
    FROM invoices WHERE issuer_id IS NOT NULL AND receiver_id IS NOT NULL
    WINDOW alike AS (PARTITION BY issuer_id, receiver_id, amount_usd ORDER BY issue_date, invoice_id)
    QUALIFY gap_seconds <= 86400"""

AMOUNT_OUTLIERS = """
    WITH medians AS (
        SELECT issuer_id, list(amount_usd ORDER BY amount_usd)[(count(*) + 1) // 2] AS median_amount
        FROM invoices GROUP BY issuer_id HAVING count(*) >= 10
    ),
    centred AS (SELECT *, abs(amount_usd - median_amount) AS gap FROM invoices JOIN medians USING (issuer_id)),
    spreads AS (
        SELECT issuer_id, list(gap ORDER BY gap)[(count(*) + 1) // 2]::DECIMAL(13, 2) AS median_deviation
        FROM centred GROUP BY issuer_id
    )
    SELECT invoice_id, issuer_id, amount_usd, median_amount, median_deviation
    FROM centred JOIN spreads USING (issuer_id) WHERE median_deviation > 0 AND gap > 10 * median_deviation"""

SHARED_DEVICE_INVOICES = f"""
    WITH {PORTAL_ENTRIES_CTE},
    used AS (
        FROM (SELECT DISTINCT device_id, business_id FROM portal_entries WHERE business_id IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY device_id) <= 10
    )
    SELECT invoice_id, issuer_id, receiver_id, amount_usd, count(*) AS shared_devices,
           min(a.device_id) AS first_device
    FROM invoices
    JOIN used a ON a.business_id = issuer_id
    JOIN used b ON b.business_id = receiver_id AND b.device_id = a.device_id
    WHERE issuer_id <> receiver_id GROUP BY ALL"""

RISK_REVIEW_QUEUE = f"""
    WITH flags AS (
        SELECT invoice_id, 'duplicate' AS rule FROM ({DUPLICATE_INVOICES})
        UNION ALL SELECT invoice_id, 'outlier' FROM ({AMOUNT_OUTLIERS})
        UNION ALL SELECT invoice_id, 'shared_device' FROM ({SHARED_DEVICE_INVOICES})
    )
    SELECT invoice_id, issuer_id, amount_usd, count(*) AS reason_count, string_agg(rule, ',' ORDER BY rule) AS reasons
    FROM invoices JOIN flags USING (invoice_id)
    WHERE invoice_id NOT IN (SELECT invoice_id FROM risk_reviews WHERE is_fraud IS NOT NULL)
    GROUP BY ALL"""
