"""DuckDB reference queries for the summary plans' results with default parameters."""

from ledgerlake.plans.common_sql import (
    CHANGES_CTE,
    INVOICE_SIDES_CTE,
    monthly_summary_sql,
)

FULL_SUMMARY = monthly_summary_sql("invoices")

MONTHLY_EXPORT = monthly_summary_sql(
    "(FROM invoices WHERE strftime(issue_date, '%Y-%m') = '2023-11')"
)

DAILY_REFRESH = monthly_summary_sql("""(
    FROM invoices
    WHERE issue_date::DATE BETWEEN '2023-12-01' AND '2023-12-30'
       OR issue_date::DATE BETWEEN '2024-01-01' AND '2024-01-02')""")

BACKFILL_MONTHS = monthly_summary_sql(
    "(FROM invoices WHERE issue_date::DATE BETWEEN '2022-01-01' AND '2024-01-31')"
)

REPLACE_MONTH = monthly_summary_sql(
    "(FROM invoices WHERE strftime(issue_date, '%Y-%m') <> '2024-01')"
)

SUMMARY_FROM_ROLE_TOTALS = FULL_SUMMARY

SUMMARY_CORRECTION = f"""
    WITH {CHANGES_CTE},
    touched AS (
        SELECT issue_date FROM invoices SEMI JOIN last_changes USING (invoice_id)
        UNION SELECT issue_date FROM last_changes WHERE op <> 'd'
    )
    SELECT *, issue_date_yearmonth IN (SELECT date_trunc('month', issue_date)::DATE FROM touched) AS was_rebuilt
    FROM ({monthly_summary_sql("changed_invoices")})"""

_PER_BUSINESS = """
    SELECT business_id, issue_date_yearmonth AS month,
           sum(total_amount_issued) AS issued, sum(total_amount_received) AS received
    FROM ({}) GROUP BY ALL"""

SUMMARY_AUDIT = f"""
    WITH {CHANGES_CTE}
    SELECT coalesce(stored.month, due.month) AS issue_date_yearmonth,
           count(*) - count(stored.month) AS missing_businesses, count(*) - count(due.month) AS excess_businesses,
           count(*) FILTER (stored.issued <> due.issued OR stored.received <> due.received) AS differing_businesses,
           sum(coalesce(due.issued, 0) - coalesce(stored.issued, 0))::DECIMAL(22, 2) AS amount_difference,
           missing_businesses + excess_businesses + differing_businesses = 0 AS is_current
    FROM ({_PER_BUSINESS.format(FULL_SUMMARY)}) AS stored
    FULL JOIN ({_PER_BUSINESS.format(monthly_summary_sql("changed_invoices"))}) AS due
           ON stored.month = due.month AND stored.business_id IS NOT DISTINCT FROM due.business_id
    GROUP BY 1"""

SUMMARY_DASHBOARD_SQL = f"""
    SELECT business_id, date_trunc('quarter', issue_date_yearmonth)::DATE AS quarter_start,
           count(*) AS active_months,
           sum(s.total_amount_issued)::DECIMAL(22, 2) AS total_amount_issued,
           sum(s.total_amount_received)::DECIMAL(22, 2) AS total_amount_received,
           (sum(s.total_amount_issued) - sum(s.total_amount_received))::DECIMAL(22, 2) AS net_amount
    FROM ({FULL_SUMMARY}) s
    WHERE year(issue_date_yearmonth) = 2023 AND business_id IS NOT NULL
    GROUP BY ALL"""

TRAILING_SUMMARY = """
    WITH recent AS (FROM invoices WHERE issue_date >= '2023-08-01' AND issue_date < '2024-02-01')
    SELECT business_id, coalesce(issued, 0)::DECIMAL(22, 2) AS total_amount_issued,
           coalesce(received, 0)::DECIMAL(22, 2) AS total_amount_received
    FROM (SELECT issuer_id AS business_id, sum(amount_usd) AS issued FROM recent GROUP BY ALL)
    FULL JOIN (SELECT receiver_id AS business_id, sum(amount_usd) AS received FROM recent GROUP BY ALL)
    USING (business_id)"""

TRAILING_GROWTH = f"""
    WITH {INVOICE_SIDES_CTE},
    covered AS (
        SELECT *, issue_date >= '2023-08-01' AS is_recent, role = 'issuer' AS is_issuer
        FROM sides WHERE issue_date >= '2023-02-01' AND issue_date < '2024-02-01'
    )
    SELECT business_id,
           sum(if(is_recent AND is_issuer, amount_usd, 0))::DECIMAL(22, 2) AS total_amount_issued,
           sum(if(is_recent AND NOT is_issuer, amount_usd, 0))::DECIMAL(22, 2) AS total_amount_received,
           sum(if(NOT is_recent AND is_issuer, amount_usd, 0))::DECIMAL(22, 2) AS earlier_issued,
           sum(if(NOT is_recent AND NOT is_issuer, amount_usd, 0))::DECIMAL(22, 2) AS earlier_received,
           (total_amount_issued - earlier_issued) / if(earlier_issued > 0, earlier_issued, NULL) AS issued_growth,
           (total_amount_received - earlier_received) / if(earlier_received > 0, earlier_received, NULL)
               AS received_growth
    FROM covered GROUP BY business_id"""

ROLLING_SUMMARY = f"""
    WITH summary AS ({FULL_SUMMARY}),
    paired AS (
        SELECT s.*, other.total_amount_issued AS issued, other.total_amount_received AS received,
               date_diff('month', other.issue_date_yearmonth, s.issue_date_yearmonth) AS age
        FROM summary s JOIN summary other USING (business_id)
    )
    SELECT business_id, issue_date_yearmonth, total_amount_issued, total_amount_received,
           (sum(issued) FILTER (age BETWEEN 0 AND 2))::DECIMAL(22, 2) AS rolling_issued,
           (sum(received) FILTER (age BETWEEN 0 AND 2))::DECIMAL(22, 2) AS rolling_received,
           coalesce(sum(issued) FILTER (age = 1), 0)::DECIMAL(22, 2) AS issued_month_before,
           coalesce(sum(issued) FILTER (age = 12), 0)::DECIMAL(22, 2) AS issued_year_before
    FROM paired GROUP BY ALL"""

MONTH_TO_DATE_TOTALS = f"""
    WITH {INVOICE_SIDES_CTE}
    SELECT DISTINCT business_id, issue_date::DATE AS run_date,
           (sum(if(role = 'issuer', amount_usd, 0)) OVER so_far)::DECIMAL(22, 2) AS total_amount_issued,
           (sum(if(role = 'receiver', amount_usd, 0)) OVER so_far)::DECIMAL(22, 2) AS total_amount_received
    FROM sides WINDOW so_far AS (PARTITION BY business_id, issue_date_yearmonth ORDER BY issue_date::DATE)"""
