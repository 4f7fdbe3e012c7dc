"""DuckDB reference queries for the loading plans with their default parameters."""

from ledgerlake.plans.common_sql import (
    INVOICE_SIDES_CTE,
    parse_amount_sql,
    parse_id_sql,
)

_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?)?"

_VALIDATED_ROWS_CTE = f"""
    texts AS (
        SELECT row_id, batch_id, nullif(trim(invoice_id, ' '), '') AS id_text,
               nullif(trim(issue_date, ' '), '') AS time_text, nullif(trim(issuer_id, ' '), '') AS issuer_text,
               nullif(trim(receiver_id, ' '), '') AS receiver_text, amount_usd AS amount_text
        FROM raw_invoices
    ),
    typed AS (
        SELECT *, {parse_id_sql("id_text")} AS invoice_id,
               CASE WHEN time_text = 'DEFAULT' THEN TIMESTAMP '2024-02-01'
                    WHEN regexp_full_match(time_text, '{_TIMESTAMP_PATTERN}') AND time_text >= '0001'
                    THEN TRY_CAST(time_text AS TIMESTAMP) END AS issue_date,
               {parse_id_sql("issuer_text")} AS issuer_id, {parse_id_sql("receiver_text")} AS receiver_id,
               {parse_amount_sql("amount_text")} AS amount_usd
        FROM texts
    ),
    conformed AS (
        SELECT *, nullif(concat_ws(',',
                   if(id_text IS NOT NULL AND invoice_id IS NULL, 'invoice_id', NULL),
                   if(issue_date IS NULL, 'issue_date', NULL),
                   if(issuer_text IS NOT NULL AND issuer_id IS NULL, 'issuer_id', NULL),
                   if(receiver_text IS NOT NULL AND receiver_id IS NULL, 'receiver_id', NULL),
                   if(amount_usd IS NULL, 'amount_usd', NULL)), '') AS bad_columns
        FROM typed
    ),
    checked AS (
        SELECT *, bad_columns IS NULL
                  AND (issuer_id IS NULL OR issuer_id IN (SELECT customer_id FROM customers))
                  AND (receiver_id IS NULL OR receiver_id IN (SELECT customer_id FROM customers)) AS is_good
        FROM conformed
    )"""

CONFORM_INVOICES = f"""
    WITH {_VALIDATED_ROWS_CTE}
    SELECT row_id, invoice_id, issue_date, issuer_id, receiver_id, amount_usd, bad_columns FROM conformed"""

LOAD_INVOICES = f"""
    WITH {_VALIDATED_ROWS_CTE}
    SELECT row_id,
           (SELECT coalesce(max(invoice_id), 0) FROM invoices) + row_number() OVER (ORDER BY row_id) AS invoice_id,
           issue_date, issuer_id, receiver_id, amount_usd
    FROM checked WHERE id_text IS NULL AND is_good"""

LOAD_CUSTOMERS = """
    WITH judged AS (
        SELECT *, CASE WHEN customer_name IS NULL THEN 'name_missing'
                       WHEN length(customer_name) > 255 THEN 'name_too_long' ELSE 'loaded' END AS outcome
        FROM raw_customers
    )
    SELECT row_id, customer_name,
           CASE WHEN outcome = 'loaded' THEN (SELECT coalesce(max(customer_id), 0) FROM customers)
                + row_number() OVER (PARTITION BY outcome ORDER BY row_id) END AS customer_id,
           outcome
    FROM judged"""

ATOMIC_BATCH_LOAD = f"""
    WITH {_VALIDATED_ROWS_CTE}
    SELECT batch_id, count(*) AS row_count, count(*) FILTER (NOT is_good) AS bad_rows,
           min(row_id) FILTER (NOT is_good) AS first_bad_row, bool_and(is_good) AS is_committed,
           if(bool_and(is_good), sum(amount_usd), 0)::DECIMAL(22, 2) AS stored_amount
    FROM checked WHERE id_text IS NULL GROUP BY batch_id"""

UPSERT_INVOICE_CORRECTIONS = f"""
    WITH {_VALIDATED_ROWS_CTE},
    winners AS (
        SELECT invoice_id, issue_date, issuer_id, receiver_id, amount_usd, row_id AS source_row_id
        FROM checked WHERE id_text IS NOT NULL AND is_good
        QUALIFY row_id = max(row_id) OVER (PARTITION BY invoice_id)
    )
    SELECT * FROM winners UNION ALL BY NAME SELECT * FROM invoices ANTI JOIN winners USING (invoice_id)"""

DATABASE_BULK_APPEND = """
    SELECT i.*, issuer.customer_name AS issuer_name, receiver.customer_name AS receiver_name
    FROM invoices i
    LEFT JOIN customers issuer ON issuer.customer_id = issuer_id
    LEFT JOIN customers receiver ON receiver.customer_id = receiver_id
    WHERE issuer_id IS NOT DISTINCT FROM issuer.customer_id
      AND receiver_id IS NOT DISTINCT FROM receiver.customer_id"""

KEY_VIOLATIONS = f"""
    SELECT table_name, key_value, count(*) AS row_count
    FROM (
        SELECT 'customers' AS table_name, customer_id AS key_value FROM customers
        UNION ALL SELECT 'invoices', invoice_id FROM invoices
        UNION ALL SELECT 'payments', payment_id FROM payments
        UNION ALL SELECT 'raw_invoices', {parse_id_sql("invoice_id")} FROM raw_invoices
    )
    GROUP BY ALL HAVING key_value IS NULL OR count(*) > 1"""

ORPHAN_INVOICES = f"""
    WITH {INVOICE_SIDES_CTE}
    SELECT invoice_id, role, business_id, issue_date, amount_usd
    FROM sides WHERE business_id NOT IN (SELECT customer_id FROM customers)"""

INVOICE_QUALITY_REPORT = """
    SELECT date_trunc('month', issue_date)::DATE AS issue_date_yearmonth, count(*) AS invoice_count,
           count(*) - count(issuer_id) AS null_issuers, count(*) - count(receiver_id) AS null_receivers,
           count(*) FILTER (issuer_id = receiver_id) AS self_invoices,
           count(*) FILTER (amount_usd <= 0) AS non_positive,
           count(*) FILTER (invoice_id > previous_id + 1) AS after_id_gap,
           count(*) FILTER (issue_date < previous_date) AS out_of_order
    FROM (
        SELECT *, lag(invoice_id) OVER by_id AS previous_id, lag(issue_date) OVER by_id AS previous_date
        FROM invoices WINDOW by_id AS (ORDER BY invoice_id)
    )
    GROUP BY ALL"""

INVOICE_INTAKE_TO_SCORE = f"""
    WITH history AS (SELECT issuer_id, avg(amount_usd) AS mean FROM invoices GROUP BY issuer_id)
    SELECT invoice_id, issue_date, issuer_id, receiver_id, amount_usd,
           CASE WHEN mean > 0 THEN amount_usd / mean END AS risk_score
    FROM ({LOAD_INVOICES}) LEFT JOIN history USING (issuer_id)"""
