"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each constant holds one or more CTEs for a ``WITH`` clause."""


def parse_id_sql(column: str) -> str:
    """Build a SQL expression that parses a raw string column as an ID, or NULL if invalid."""
    return f"CASE WHEN regexp_full_match({column}, ' *[0-9]{{1,18}} *') THEN TRY_CAST({column} AS BIGINT) END"


def parse_amount_sql(column: str) -> str:
    """Build a SQL expression that parses a raw string column as a decimal amount, or NULL if invalid."""
    pattern = " *[+-]?[0-9]+([.][0-9]+)? *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST({column} AS DECIMAL(12, 2)) END"


def json_integer_sql(path: str) -> str:
    """Build a SQL expression that extracts ``path`` from the JSON column ``doc``, or NULL if it is not an integer."""
    is_integer = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(doc ->> '$.{path}' AS BIGINT) END"


def monthly_summary_sql(invoices: str) -> str:
    """Build the monthly summary query for a table or subquery of invoices."""
    return f"""
    SELECT business_id, issue_date_yearmonth,
           coalesce(sum(amount_usd) FILTER (role = 'issuer_id'), 0)::DECIMAL(22, 2) AS total_amount_issued,
           coalesce(sum(amount_usd) FILTER (role = 'receiver_id'), 0)::DECIMAL(22, 2) AS total_amount_received
    FROM (SELECT *, date_trunc('month', issue_date)::DATE AS issue_date_yearmonth FROM {invoices})
    UNPIVOT INCLUDE NULLS (business_id FOR role IN (issuer_id, receiver_id))
    GROUP BY business_id, issue_date_yearmonth, CASE WHEN business_id IS NULL THEN role END"""


INVOICE_SIDES_CTE = """
    dated AS (SELECT *, date_trunc('month', issue_date)::DATE AS issue_date_yearmonth FROM invoices),
    sides AS (
        SELECT *, 'issuer' AS role, issuer_id AS business_id, receiver_id AS counterparty_id
        FROM dated WHERE issuer_id IS NOT NULL
        UNION ALL
        SELECT *, 'receiver', receiver_id, issuer_id FROM dated WHERE receiver_id IS NOT NULL
    )"""

CURRENT_PROFILES_CTE = """
    current_profiles AS (
        SELECT * FROM business_profiles
        WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, profile_id DESC) = 1
    )"""

VERDICTS_CTE = """
    verdicts AS (
        SELECT invoice_id, is_fraud FROM risk_reviews
        WHERE is_fraud IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY reviewed_at DESC, review_id DESC) = 1
    )"""

PORTAL_ENTRIES_CTE = f"""
    portal_entries AS (
        SELECT DISTINCT activity_id, logged_at, doc ->> '$.type' AS type,
               {json_integer_sql("actor.customer_id")} AS business_id, doc ->> '$.device.id' AS device_id
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM portal_activity)
    )"""

FLAT_MESSAGES_CTE = f"""
    message_texts AS (
        SELECT *, try(decode(msg_value)) AS text FROM invoice_messages WHERE topic = 'postgres.public.invoices'
    ),
    flat_messages AS MATERIALIZED (
        SELECT msg_partition, msg_offset, msg_value IS NULL AS is_tombstone, epoch_us(msg_timestamp) AS sent_us,
               json_type(doc, '$.payload') AS payload_type, doc ->> '$.payload.op' AS op,
               {json_integer_sql("payload.source.lsn")} AS lsn,
               {json_integer_sql("payload.source.ts_ms")} AS ts_ms,
               {json_integer_sql("payload.before.invoice_id")} AS before_id,
               {json_integer_sql("payload.after.invoice_id")} AS invoice_id,
               {json_integer_sql("payload.after.issue_date")} AS issue_date_unixts,
               {json_integer_sql("payload.after.issuer_id")} AS issuer_id,
               {json_integer_sql("payload.after.receiver_id")} AS receiver_id,
               doc ->> '$.payload.after.amount_usd' AS amount_usd
        FROM (SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM message_texts)
    )"""

CHANGES_CTE = f"""{FLAT_MESSAGES_CTE},
    deliveries AS (
        SELECT msg_partition, msg_offset, sent_us, op, lsn, try(make_timestamp(ts_ms * 1000)) AS committed_at,
               invoice_id, try(make_timestamp(issue_date_unixts)) AS issue_date, issuer_id, receiver_id,
               {parse_amount_sql("amount_usd")} AS amount_usd
        FROM flat_messages
        WHERE op IN ('c', 'u', 'r') AND lsn IS NOT NULL AND invoice_id IS NOT NULL
          AND year(issue_date) BETWEEN 1 AND 9999 AND {parse_amount_sql("amount_usd")} IS NOT NULL
        UNION ALL
        SELECT msg_partition, msg_offset, sent_us, op, lsn, try(make_timestamp(ts_ms * 1000)),
               before_id, NULL, NULL, NULL, NULL
        FROM flat_messages WHERE op = 'd' AND lsn IS NOT NULL AND before_id IS NOT NULL
    ),
    changes AS (SELECT DISTINCT * EXCLUDE (msg_partition, msg_offset, sent_us) FROM deliveries),
    new_invoices AS (SELECT * FROM changes WHERE op = 'c'),
    last_changes AS (SELECT * FROM changes QUALIFY lsn = max(lsn) OVER (PARTITION BY invoice_id)),
    changed_invoices AS (
        SELECT invoice_id, issue_date, issuer_id, receiver_id, amount_usd, lsn FROM last_changes WHERE op <> 'd'
        UNION ALL BY NAME
        SELECT * FROM invoices ANTI JOIN last_changes USING (invoice_id)
    )"""
