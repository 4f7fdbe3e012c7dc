"""DuckDB reference queries for the report plans that produce exact results, with their default parameters."""

from ledgerlake.plans.common_sql import INVOICE_SIDES_CTE

LOOKUP_INVOICE = "SELECT * FROM invoices WHERE invoice_id IN (1000, 3000000000, -1)"

LOOKUP_INVOICES_BATCH = """
    SELECT lookup_id, asked.invoice_id, i.invoice_id IS NOT NULL AS is_found, i.* EXCLUDE (invoice_id)
    FROM invoice_lookups asked LEFT JOIN invoices i ON i.invoice_id = asked.invoice_id"""

REPEATED_LOOKUPS = """
    SELECT requested_at::DATE AS requested_on, count(*) AS request_count,
           count(*) FILTER (requested_at <= previous + INTERVAL 1 MINUTE) AS repeats_within_minute,
           count(*) FILTER (requested_at <= previous + INTERVAL 1 HOUR) AS repeats_within_hour,
           count(*) FILTER (requested_at <= previous + INTERVAL 1 DAY) AS repeats_within_day
    FROM (
        SELECT *, lag(requested_at) OVER (PARTITION BY invoice_id ORDER BY requested_at) AS previous
        FROM invoice_lookups WHERE invoice_id IS NOT NULL
    )
    GROUP BY ALL"""

TOP_BUSINESSES = f"""
    WITH {INVOICE_SIDES_CTE}
    SELECT issue_date_yearmonth, role, (row_number() OVER largest_first)::INTEGER AS place, business_id,
           sum(amount_usd)::DECIMAL(22, 2) AS total_amount, count(*) AS invoice_count
    FROM sides GROUP BY issue_date_yearmonth, role, business_id
    WINDOW largest_first AS (PARTITION BY issue_date_yearmonth, role ORDER BY sum(amount_usd) DESC, business_id)
    QUALIFY place <= 10"""

BUSINESS_STATEMENT = f"""
    WITH {INVOICE_SIDES_CTE}
    SELECT invoice_id, role, business_id, counterparty_id, issue_date, row_number() OVER so_far AS line_number,
           signed_amount, (sum(signed_amount) OVER so_far)::DECIMAL(22, 2) AS balance
    FROM (SELECT *, if(role = 'issuer', amount_usd, -amount_usd) AS signed_amount FROM sides)
    WINDOW so_far AS (PARTITION BY business_id ORDER BY issue_date, invoice_id, role)"""

COUNTERPARTY_CONCENTRATION = f"""
    WITH {INVOICE_SIDES_CTE},
    shares AS (
        SELECT business_id, role, counterparty_id, sum(amount_usd) AS amount,
               sum(amount_usd) / sum(sum(amount_usd)) OVER (PARTITION BY business_id, role) AS share
        FROM sides WHERE amount_usd > 0 AND business_id <> counterparty_id
        GROUP BY business_id, role, counterparty_id
    )
    SELECT business_id, role, count(*) AS counterparties, sum(amount)::DECIMAL(22, 2) AS total_amount,
           first(counterparty_id ORDER BY amount DESC, counterparty_id) AS top_counterparty_id,
           max(share) AS top_share, sum(share * share) AS concentration
    FROM shares GROUP BY ALL"""

BUSINESS_ACTIVITY_BY_MONTH = f"""
    WITH {INVOICE_SIDES_CTE},
    calendar AS (
        SELECT unnest(generate_series(min(issue_date_yearmonth), max(issue_date_yearmonth), INTERVAL 1 MONTH))
               ::DATE AS issue_date_yearmonth
        FROM dated
    ),
    states AS (
        SELECT issue_date_yearmonth, list_contains(months, issue_date_yearmonth) AS is_active,
               list_contains(months, (issue_date_yearmonth - INTERVAL 1 MONTH)::DATE) AS was_active,
               list_min(months) = issue_date_yearmonth AS is_new
        FROM calendar
        LEFT JOIN (SELECT list(DISTINCT issue_date_yearmonth) AS months FROM sides GROUP BY business_id)
               ON list_min(months) <= issue_date_yearmonth
    )
    SELECT issue_date_yearmonth, count(*) FILTER (is_active) AS active_count,
           count(*) FILTER (is_new) AS new_count,
           count(*) FILTER (is_active AND was_active) AS retained_count,
           count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returning_count,
           count(*) FILTER (was_active AND NOT is_active) AS lapsed_count
    FROM states GROUP BY ALL"""
