"""DuckDB reference queries for the enrichment plans with their default parameters."""

from string import ascii_lowercase, ascii_uppercase

from ledgerlake.plans.common_sql import (
    CURRENT_PROFILES_CTE,
    PORTAL_ENTRIES_CTE,
    INVOICE_SIDES_CTE,
    monthly_summary_sql,
)

ENRICH_INVOICES = f"""
    WITH {CURRENT_PROFILES_CTE}
    SELECT i.*, ic.customer_name AS issuer_name, ip.industry AS issuer_industry, ip.country AS issuer_country,
           rc.customer_name AS receiver_name, rp.industry AS receiver_industry, rp.country AS receiver_country
    FROM invoices i
    LEFT JOIN customers ic ON ic.customer_id = issuer_id
    LEFT JOIN current_profiles ip ON ip.customer_id = issuer_id
    LEFT JOIN customers rc ON rc.customer_id = receiver_id
    LEFT JOIN current_profiles rp ON rp.customer_id = receiver_id"""

PROFILE_AT_ISSUE = f"""
    WITH {INVOICE_SIDES_CTE},
    in_force AS (
        SELECT invoice_id, role, profile_id, credit_rating
        FROM sides JOIN business_profiles ON customer_id = business_id AND valid_from <= issue_date
        QUALIFY row_number() OVER (PARTITION BY invoice_id, role ORDER BY valid_from DESC, profile_id DESC) = 1
    )
    SELECT invoice_id, issue_date, amount_usd,
           issuer.profile_id AS issuer_profile_id, issuer.credit_rating AS issuer_rating,
           receiver.profile_id AS receiver_profile_id, receiver.credit_rating AS receiver_rating
    FROM invoices
    LEFT JOIN (FROM in_force WHERE role = 'issuer') issuer USING (invoice_id)
    LEFT JOIN (FROM in_force WHERE role = 'receiver') receiver USING (invoice_id)"""

INDUSTRY_ROLLUP = f"""
    WITH {CURRENT_PROFILES_CTE},
    placed AS (
        SELECT date_trunc('month', issue_date)::DATE AS issue_date_yearmonth, issuer_id, amount_usd,
               coalesce(country, 'unknown') AS country, coalesce(industry, 'unknown') AS industry
        FROM invoices LEFT JOIN current_profiles ON customer_id = issuer_id
    )
    SELECT (3 - grouping(issue_date_yearmonth) - grouping(country) - grouping(industry))::INTEGER AS detail_level,
           issue_date_yearmonth, country, industry, count(*) AS invoice_count,
           count(DISTINCT issuer_id) AS issuer_count, sum(amount_usd)::DECIMAL(22, 2) AS total_amount
    FROM placed GROUP BY ROLLUP (issue_date_yearmonth, country, industry) HAVING count(*) > 0"""

BUSINESS_OVERVIEW = f"""
    WITH {CURRENT_PROFILES_CTE}, {INVOICE_SIDES_CTE}
    SELECT c.customer_id, customer_name, credit_rating,
           (SELECT coalesce(sum(amount_usd), 0) FROM invoices WHERE issuer_id = c.customer_id)::DECIMAL(22, 2)
               AS total_amount_issued,
           (SELECT coalesce(sum(amount_usd), 0) FROM invoices WHERE receiver_id = c.customer_id)::DECIMAL(22, 2)
               AS total_amount_received,
           (SELECT max(issue_date) FROM sides WHERE business_id = c.customer_id) AS last_invoice_at,
           (SELECT coalesce(sum(amount_usd), 0) FROM (SELECT DISTINCT * FROM payments)
            WHERE payer_id = c.customer_id)::DECIMAL(22, 2) AS total_paid,
           (SELECT count(*) FROM support_notes n WHERE n.customer_id = c.customer_id) AS note_count
    FROM customers c LEFT JOIN current_profiles USING (customer_id)"""

JOIN_JSON_ACTIVITY = f"""
    WITH {PORTAL_ENTRIES_CTE}
    SELECT s.*, count(activity_id) AS activity_count, count(*) FILTER (type = 'login_failed') AS failed_logins,
           count(*) FILTER (type = 'dispute_opened') AS disputes, count(DISTINCT device_id) AS device_count
    FROM ({monthly_summary_sql("invoices")}) s
    LEFT JOIN portal_entries e
           ON e.business_id = s.business_id AND date_trunc('month', logged_at) = issue_date_yearmonth
    WHERE s.business_id IS NOT NULL GROUP BY ALL"""

JOIN_TEXT_NOTES = """
    WITH tokens AS (SELECT *, regexp_extract_all(body, '[A-Za-z0-9]+|[^A-Za-z0-9]+') AS parts FROM support_notes),
    mentions AS (
        SELECT DISTINCT note_id, written_at, regexp_matches(body, '[Dd][Ii][Ss][Pp][Uu][Tt][Ee]') AS is_dispute,
               unnest(list_filter(parts, lambda part, n: n > 2 AND regexp_full_match(
                   parts[n - 2] || parts[n - 1] || part, '[Ii][Nn][Vv]-[0-9]{1,18}')))::BIGINT AS invoice_id
        FROM tokens
    )
    SELECT invoice_id, issuer_id, amount_usd, count(note_id) AS note_count,
           count(*) FILTER (is_dispute) AS dispute_notes, max(written_at) AS last_note_at
    FROM invoices LEFT JOIN mentions USING (invoice_id) GROUP BY ALL"""

PAYMENT_STATUS = """
    WITH paid AS (
        SELECT invoice_id, i.amount_usd, count(payment_id) AS payment_count,
               coalesce(sum(p.amount_usd), 0)::DECIMAL(22, 2) AS paid_amount,
               (i.amount_usd - coalesce(sum(p.amount_usd), 0))::DECIMAL(22, 2) AS open_amount,
               max(paid_at) AS last_paid_at
        FROM invoices i LEFT JOIN (SELECT DISTINCT * FROM payments) p USING (invoice_id)
        GROUP BY invoice_id, i.amount_usd
    )
    SELECT *, CASE WHEN amount_usd <= 0 THEN 'not_payable' WHEN paid_amount <= 0 THEN 'unpaid'
                   WHEN open_amount > 0 THEN 'partly_paid' WHEN open_amount = 0 THEN 'paid'
                   ELSE 'overpaid' END AS status
    FROM paid"""

RECEIVABLES_AGING = """
    WITH claims AS (
        SELECT issuer_id, DATE '2024-01-31' - issue_date::DATE AS age,
               i.amount_usd - coalesce(sum(p.amount_usd), 0) AS owed
        FROM invoices i
        LEFT JOIN (SELECT DISTINCT * FROM payments WHERE paid_at < '2024-02-01') p USING (invoice_id)
        WHERE issuer_id IS NOT NULL AND i.amount_usd > 0 AND issue_date < '2024-02-01'
        GROUP BY invoice_id, issuer_id, issue_date, i.amount_usd
    )
    SELECT issuer_id, count(*) AS open_invoices, sum(owed)::DECIMAL(22, 2) AS open_amount,
           sum(if(age <= 30, owed, 0))::DECIMAL(22, 2) AS age_0_30,
           sum(if(age BETWEEN 31 AND 60, owed, 0))::DECIMAL(22, 2) AS age_31_60,
           sum(if(age BETWEEN 61 AND 90, owed, 0))::DECIMAL(22, 2) AS age_61_90,
           sum(if(age > 90, owed, 0))::DECIMAL(22, 2) AS age_over_90
    FROM claims WHERE owed > 0 GROUP BY issuer_id"""

PAYMENT_HABITS = f"""
    WITH debts AS (
        SELECT receiver_id, greatest(open_amount, 0) AS owed,
               CASE WHEN owed = 0 THEN greatest(last_paid_at::DATE - issue_date::DATE, 0) END AS days
        FROM ({PAYMENT_STATUS}) JOIN invoices USING (invoice_id)
        WHERE receiver_id IS NOT NULL AND status <> 'not_payable'
    )
    SELECT receiver_id, count(*) AS invoice_count, count(days) AS settled_count,
           count(*) FILTER (days > 30) AS late_count, avg(days) AS mean_days_to_settle,
           max(days)::INTEGER AS max_days_to_settle, sum(owed)::DECIMAL(22, 2) AS open_amount
    FROM debts GROUP BY receiver_id"""

MATCH_UNREFERENCED_PAYMENTS = """
    SELECT payment_id, count(i.invoice_id) AS candidate_count,
           first(i.invoice_id ORDER BY issue_date DESC, i.invoice_id) AS invoice_id
    FROM (SELECT DISTINCT * FROM payments WHERE invoice_id IS NULL) p
    LEFT JOIN invoices i ON receiver_id = payer_id AND i.amount_usd = p.amount_usd
                        AND issue_date BETWEEN paid_at - INTERVAL 90 DAY AND paid_at
    GROUP BY payment_id"""

# DuckDB's levenshtein operates on bytes, so match names within one character edit explicitly.
SIMILAR_CUSTOMER_NAMES = f"""
    WITH names AS (
        SELECT customer_id, trim(regexp_replace(
                   translate(customer_name, '{ascii_uppercase}', '{ascii_lowercase}'), ' +', ' ', 'g'), ' ') AS name
        FROM customers WHERE name <> ''
    ),
    gaps AS (
        SELECT customer_id, substr(name, 1, n - 1) AS head, substr(name, n + 1) AS tail
        FROM (SELECT *, unnest(generate_series(1, length(name))) AS n FROM names)
    ),
    pairs AS (
        SELECT a.customer_id AS one, b.customer_id AS other, 0 AS distance FROM names a JOIN names b USING (name)
        UNION ALL SELECT a.customer_id, b.customer_id, 1 FROM gaps a JOIN gaps b USING (head, tail)
        UNION ALL SELECT a.customer_id, b.customer_id, 1 FROM gaps a JOIN names b ON head || tail = name
    ),
    alike AS (
        SELECT greatest(one, other) AS customer_id, least(one, other) AS lower_id, min(distance) AS distance
        FROM pairs WHERE one <> other GROUP BY ALL
    )
    SELECT customer_id, min(lower_id) AS similar_to_id, arg_min(distance, lower_id) AS edit_distance,
           count(*) AS similar_count
    FROM alike GROUP BY customer_id"""

JOIN_CALLER_SOURCES = f"""
    WITH listed AS (
        SELECT activity_id, logged_at, doc ->> '$.type' AS type, unnest(doc -> '$.invoice_ids[*]') AS item
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM portal_activity)
    ),
    entries AS (
        SELECT TRY_CAST(item::VARCHAR AS BIGINT) AS invoice_id, count(DISTINCT activity_id) AS size,
               max(logged_at) FILTER (type = 'invoice_viewed') AS last_viewed_at
        FROM listed WHERE json_type(item) IN ('BIGINT', 'UBIGINT') GROUP BY 1
    ),
    notes AS (
        SELECT customer_id AS receiver_id, count(*) AS size,
               count(*) FILTER (translate(body, '{ascii_uppercase}', '{ascii_lowercase}') LIKE '%refund%') AS refunds
        FROM support_notes GROUP BY 1
    )
    SELECT invoice_id, receiver_id, amount_usd, coalesce(entries.size, 0) AS portal_entries, last_viewed_at,
           coalesce(notes.size, 0) AS receiver_notes, coalesce(refunds, 0) AS receiver_refund_notes
    FROM invoices LEFT JOIN entries USING (invoice_id) LEFT JOIN notes USING (receiver_id)"""
