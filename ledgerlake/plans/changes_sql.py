"""DuckDB reference queries for the change-log plans."""

from ledgerlake.plans.common_sql import CHANGES_CTE

DECODE_CHANGES = f"""
    WITH {CHANGES_CTE}
    SELECT msg_partition, msg_offset, d.op IS NULL AS is_corrupt, d.op, d.lsn, d.committed_at,
           d.invoice_id, d.issue_date, d.issuer_id, d.receiver_id, d.amount_usd
    FROM flat_messages LEFT JOIN deliveries d USING (msg_partition, msg_offset)
    WHERE NOT is_tombstone"""

TOPIC_MESSAGE_COUNTS = """
    SELECT topic, count(DISTINCT msg_partition) AS partition_count,
           (sum(msg_offset + 1) FILTER (is_last))::BIGINT AS total_messages, count(*) AS retained_messages,
           count(*) - count(msg_value) AS tombstones, total_messages - count(*) AS expired_messages
    FROM (
        SELECT *, msg_offset = max(msg_offset) OVER (PARTITION BY topic, msg_partition) AS is_last
        FROM invoice_messages
    )
    GROUP BY topic"""

CORRUPT_MESSAGE_REPORT = f"""
    WITH {CHANGES_CTE},
    sent AS (
        SELECT *, make_timestamp(sent_us)::DATE AS sent_on, count(*) OVER (PARTITION BY sent_on) AS sent_that_day
        FROM flat_messages WHERE NOT is_tombstone
    ),
    corrupt AS (
        SELECT *, CASE WHEN payload_type IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                       WHEN (op IN ('c', 'u', 'd', 'r')) IS NOT TRUE THEN 'unknown_op'
                       WHEN lsn IS NULL THEN 'no_log_position'
                       WHEN op = 'd' OR invoice_id IS NULL THEN 'no_invoice_id'
                       WHEN year(try(make_timestamp(issue_date_unixts))) BETWEEN 1 AND 9999 THEN 'bad_amount'
                       ELSE 'bad_issue_date' END AS fault
        FROM sent ANTI JOIN deliveries USING (msg_partition, msg_offset)
    )
    SELECT sent_on, fault, count(*) AS message_count, count(*) / max(sent_that_day) AS share_of_day,
           min(msg_partition) AS msg_partition, first(msg_offset ORDER BY msg_partition, msg_offset) AS msg_offset
    FROM corrupt GROUP BY sent_on, fault"""

INVOICE_REPLICA = (
    f"WITH {CHANGES_CTE} SELECT * FROM changed_invoices WHERE lsn IS NOT NULL"
)

INVOICES_AS_OF = f"""
    WITH {CHANGES_CTE}
    SELECT invoice_id, issue_date, issuer_id, receiver_id, amount_usd, lsn
    FROM changes WHERE committed_at <= '2024-02-01'
    QUALIFY lsn = max(lsn) OVER (PARTITION BY invoice_id) AND op <> 'd'"""

INVOICE_HISTORY = f"""
    WITH {CHANGES_CTE}
    SELECT invoice_id, issue_date, issuer_id, receiver_id, amount_usd, lsn,
           (count(*) FILTER (op <> 'd') OVER in_order)::INTEGER AS version_number, committed_at AS valid_from,
           lead(committed_at) OVER in_order AS valid_to, lead(op) OVER in_order AS ended_by
    FROM changes WINDOW in_order AS (PARTITION BY invoice_id ORDER BY lsn)
    QUALIFY op <> 'd'"""

CHANGE_AUDIT = f"""
    WITH {CHANGES_CTE},
    fields AS (
        SELECT invoice_id, lsn, op, unnest(['issue_date', 'issuer_id', 'receiver_id', 'amount_usd']) AS field_name,
               unnest([strftime(issue_date, '%Y-%m-%d %H:%M:%S.%f'), issuer_id::VARCHAR, receiver_id::VARCHAR,
                       amount_usd::VARCHAR]) AS new_value
        FROM changes
    )
    SELECT invoice_id, lsn, field_name, lag(new_value) OVER in_order AS old_value, new_value
    FROM fields WINDOW in_order AS (PARTITION BY invoice_id, field_name ORDER BY lsn)
    QUALIFY op = 'u' AND lag(op) OVER in_order <> 'd' AND old_value IS DISTINCT FROM new_value"""

REPLICA_RECONCILIATION = f"""
    WITH {CHANGES_CTE},
    compared AS (
        SELECT c.invoice_id, lsn, op = 'd' AS is_delete, i.invoice_id IS NOT NULL AS in_table,
               concat_ws(',', if(c.issue_date <> i.issue_date, 'issue_date', NULL),
                              if(c.issuer_id IS DISTINCT FROM i.issuer_id, 'issuer_id', NULL),
                              if(c.receiver_id IS DISTINCT FROM i.receiver_id, 'receiver_id', NULL),
                              if(c.amount_usd <> i.amount_usd, 'amount_usd', NULL)) AS unequal
        FROM last_changes c LEFT JOIN invoices i ON i.invoice_id = c.invoice_id
    )
    SELECT invoice_id, lsn, 'differs' AS finding, unequal AS differing_columns
    FROM compared WHERE in_table AND NOT is_delete AND unequal <> ''
    UNION ALL SELECT invoice_id, lsn, 'not_deleted', NULL FROM compared WHERE in_table AND is_delete
    UNION ALL SELECT invoice_id, lsn, 'missing', NULL FROM compared WHERE NOT in_table AND NOT is_delete"""

LATE_INVOICES = f"""
    WITH {CHANGES_CTE}
    SELECT date_trunc('month', issue_date)::DATE AS issue_date_yearmonth, count(*) AS late_count,
           sum(amount_usd)::DECIMAL(22, 2) AS late_amount, max(committed_at) AS last_committed_at,
           max(committed_at::DATE - issue_date::DATE)::INTEGER AS max_days_late
    FROM new_invoices WHERE committed_at::DATE > last_day(issue_date) GROUP BY ALL"""

CAPTURE_LAG = f"""
    WITH {CHANGES_CTE},
    lags AS (
        SELECT committed_at::DATE AS committed_on, count(*) - 1 AS repeats,
               min(sent_us) // 1000 - epoch_ms(committed_at) AS lag_ms
        FROM deliveries WHERE committed_at IS NOT NULL GROUP BY invoice_id, lsn, committed_at
    )
    SELECT committed_on, count(*) AS change_count, sum(repeats)::BIGINT AS redeliveries,
           list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS median_lag_ms,
           list(lag_ms ORDER BY lag_ms)[(count(*) * 99 + 99) // 100] AS p99_lag_ms, max(lag_ms) AS max_lag_ms
    FROM lags GROUP BY committed_on"""
