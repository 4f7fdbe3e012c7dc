"""DuckDB reference queries for the streaming plans' results after all input is processed."""

from ledgerlake.plans.common_sql import (
    CHANGES_CTE,
    FLAT_MESSAGES_CTE,
    PORTAL_ENTRIES_CTE,
    monthly_summary_sql,
)

_TIMED_INVOICES = f"""{CHANGES_CTE},
    timed AS (FROM new_invoices WHERE issuer_id IS NOT NULL AND committed_at IS NOT NULL)"""

CONSUME_INVOICE_STREAM = f"""
    WITH {FLAT_MESSAGES_CTE}
    SELECT invoice_id, issue_date_unixts,
           if(year(issued) BETWEEN 1 AND 9999, strftime(issued, '%Y-%m-%d %H:%M:%S'), NULL) AS issue_date_converted,
           issuer_id, receiver_id, amount_usd
    FROM (SELECT *, try(make_timestamp(issue_date_unixts)) AS issued FROM flat_messages)"""

CONSUME_STREAM_RESTART = f"""
    WITH {FLAT_MESSAGES_CTE}
    SELECT msg_partition, msg_offset, make_timestamp(sent_us)::DATE AS sent_on,
           invoice_id, issue_date_unixts, issuer_id, receiver_id, amount_usd
    FROM flat_messages"""

REPLICA_MERGE_STREAM = f"WITH {CHANGES_CTE} SELECT * FROM changed_invoices"

LIVE_SUMMARY = f"WITH {CHANGES_CTE} {monthly_summary_sql('new_invoices')}"

LIVE_SUMMARY_CORRECTED = f"WITH {CHANGES_CTE} {monthly_summary_sql('changed_invoices')}"

LIVE_HOURLY_KPIS = f"""
    WITH {CHANGES_CTE}
    SELECT date_trunc('hour', committed_at) AS hour_start, count(*) FILTER (op = 'c') AS created_count,
           count(*) FILTER (op = 'u') AS updated_count, count(*) FILTER (op = 'd') AS deleted_count,
           sum(if(op = 'c', amount_usd, 0))::DECIMAL(22, 2) AS created_amount,
           count(DISTINCT issuer_id) FILTER (op = 'c') AS issuer_count
    FROM changes WHERE op <> 'r' AND committed_at IS NOT NULL GROUP BY ALL"""

NEW_INVOICE_FEED = f"""
    WITH {CHANGES_CTE}
    SELECT invoice_id, issue_date, issuer_id, receiver_id, amount_usd, committed_at,
           (SELECT customer_name FROM customers WHERE customer_id = issuer_id) AS issuer_name,
           (SELECT customer_name FROM customers WHERE customer_id = receiver_id) AS receiver_name
    FROM new_invoices"""

NOTIFICATION_OUTBOX = f"""
    WITH {CHANGES_CTE},
    versions AS (FROM changes WHERE op <> 'd' UNION ALL BY NAME FROM invoices),
    events AS (
        SELECT invoice_id, lsn, if(op = 'c', 'created', 'updated') AS status,
               issuer_id AS issuer, receiver_id AS receiver, amount_usd
        FROM changes WHERE op IN ('c', 'u')
        UNION ALL
        SELECT d.invoice_id, d.lsn, 'deleted', v.issuer_id, v.receiver_id, v.amount_usd
        FROM changes d JOIN versions v ON v.invoice_id = d.invoice_id AND (v.lsn IS NULL OR v.lsn < d.lsn)
        WHERE d.op = 'd'
        QUALIFY row_number() OVER (PARTITION BY d.invoice_id, d.lsn ORDER BY v.lsn DESC NULLS LAST) = 1
    )
    SELECT invoice_id, lsn, role, status, customer_id, customer_name, amount_usd
    FROM (FROM events UNPIVOT (customer_id FOR role IN (issuer, receiver)))
    LEFT JOIN customers USING (customer_id)"""

SCORE_NEW_INVOICES = f"""
    WITH {CHANGES_CTE},
    history AS (
        SELECT issuer_id, count(*) AS size, avg(amount_usd) AS mean
        FROM invoices WHERE issue_date < '2023-12-01' GROUP BY issuer_id
    )
    SELECT invoice_id, issuer_id, amount_usd, coalesce(size, 0) AS history_count,
           CASE WHEN mean > 0 THEN amount_usd / mean END AS risk_score
    FROM new_invoices LEFT JOIN history USING (issuer_id)"""

STREAM_VELOCITY_ALERTS = f"""
    WITH {_TIMED_INVOICES},
    windowed AS (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, committed_at) - to_minutes(unnest([0, 5])) AS window_start
        FROM timed
    )
    SELECT issuer_id, window_start, count(*) AS invoice_count, sum(amount_usd)::DECIMAL(22, 2) AS total_amount
    FROM windowed GROUP BY ALL HAVING count(*) >= 5"""

STREAM_BILLING_SESSIONS = f"""
    WITH {_TIMED_INVOICES},
    paused AS (
        SELECT *, committed_at > lag(committed_at) OVER (PARTITION BY issuer_id ORDER BY committed_at)
                                 + INTERVAL 30 MINUTE AS follows_pause
        FROM timed
    ),
    numbered AS (
        SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY issuer_id ORDER BY committed_at) AS run
        FROM paused
    )
    SELECT issuer_id, min(committed_at) AS session_start, max(committed_at) AS session_end,
           count(*) AS invoice_count, sum(amount_usd)::DECIMAL(22, 2) AS total_amount
    FROM numbered GROUP BY issuer_id, run"""

STREAM_FIRST_TRADES = f"""
    WITH {CHANGES_CTE}
    SELECT issuer_id, receiver_id, invoice_id, amount_usd, committed_at
    FROM new_invoices ANTI JOIN (FROM invoices WHERE issue_date < '2023-12-01') USING (issuer_id, receiver_id)
    WHERE issuer_id <> receiver_id
    QUALIFY row_number() OVER (PARTITION BY issuer_id, receiver_id ORDER BY lsn, invoice_id) = 1"""

STREAM_ACCOUNT_CHANGE_ALERTS = f"""
    WITH {CHANGES_CTE}, {PORTAL_ENTRIES_CTE}
    SELECT invoice_id, activity_id, issuer_id, amount_usd, committed_at, logged_at AS changed_at
    FROM new_invoices JOIN portal_entries ON business_id = issuer_id
    WHERE type = 'bank_account_changed' AND committed_at BETWEEN logged_at AND logged_at + INTERVAL 72 HOUR"""

LOOKUP_CURRENT_INVOICES = f"""
    WITH {CHANGES_CTE},
    asked AS (SELECT invoice_id FROM invoice_lookups WHERE invoice_id IS NOT NULL UNION SELECT invoice_id FROM changes)
    SELECT invoice_id, i.issue_date IS NOT NULL AS is_found, i.issue_date, i.issuer_id, i.receiver_id, i.amount_usd,
           c.lsn
    FROM asked LEFT JOIN changed_invoices i USING (invoice_id) LEFT JOIN last_changes c USING (invoice_id)"""

PUBLISH_LIVE_TABLES = f"""
    WITH {CHANGES_CTE}
    SELECT business_id, count(*) AS summary_rows, max(issue_date_yearmonth) AS last_month,
           sum(total_amount_issued)::DECIMAL(22, 2) AS total_amount_issued,
           sum(total_amount_received)::DECIMAL(22, 2) AS total_amount_received,
           (SELECT count(*) FROM changed_invoices WHERE issuer_id IS NOT DISTINCT FROM business_id) AS issued_count,
           (SELECT count(*) FROM changed_invoices WHERE receiver_id IS NOT DISTINCT FROM business_id) AS received_count
    FROM ({monthly_summary_sql("changed_invoices")}) GROUP BY business_id"""

# Assumes that no daily partition exceeds half the target file size.
COMPACT_STREAM_TABLE = """
    SELECT topic, msg_partition, msg_offset, make_timestamp(epoch_us(msg_timestamp))::DATE AS sent_on,
           sha256(msg_value) AS value_sha256, 1::BIGINT AS day_files
    FROM invoice_messages"""
