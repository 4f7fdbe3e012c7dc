"""DuckDB reference queries for the network plans that produce exact results."""

from ledgerlake.plans.common_sql import (
    CURRENT_PROFILES_CTE,
    INVOICE_SIDES_CTE,
    VERDICTS_CTE,
)

_TRADE_LEGS_CTE = """
    trades AS (
        SELECT *, date_trunc('month', issue_date)::DATE AS issue_date_yearmonth
        FROM invoices WHERE amount_usd > 0 AND issuer_id <> receiver_id
    ),
    legs AS (
        SELECT issue_date_yearmonth, issuer_id, receiver_id, sum(amount_usd)::DECIMAL(22, 2) AS amount,
               count(*) AS invoices
        FROM trades GROUP BY ALL
    )"""

_EDGES_CTE = f"""{INVOICE_SIDES_CTE},
    businesses AS (SELECT DISTINCT business_id FROM sides),
    links AS (SELECT DISTINCT business_id, counterparty_id FROM sides WHERE counterparty_id IS NOT NULL)"""

RECIPROCAL_TRADE = f"""
    WITH {_TRADE_LEGS_CTE}
    SELECT ab.issue_date_yearmonth, ab.issuer_id AS business_a, ab.receiver_id AS business_b,
           ab.amount AS amount_a_to_b, ba.amount AS amount_b_to_a,
           (ab.amount - ba.amount)::DECIMAL(22, 2) AS net_amount, ab.invoices + ba.invoices AS invoice_count
    FROM legs ab
    JOIN legs ba ON ba.issue_date_yearmonth = ab.issue_date_yearmonth
                AND ba.issuer_id = ab.receiver_id AND ba.receiver_id = ab.issuer_id
    WHERE ab.issuer_id < ab.receiver_id"""

CIRCULAR_TRADE = f"""
    WITH {_TRADE_LEGS_CTE}
    SELECT ab.issue_date_yearmonth, ab.issuer_id AS business_a, bc.issuer_id AS business_b,
           ca.issuer_id AS business_c, least(ab.amount, bc.amount, ca.amount) AS circular_amount,
           ab.invoices + bc.invoices + ca.invoices AS invoice_count
    FROM legs ab
    JOIN legs bc ON bc.issue_date_yearmonth = ab.issue_date_yearmonth AND bc.issuer_id = ab.receiver_id
    JOIN legs ca ON ca.issue_date_yearmonth = ab.issue_date_yearmonth AND ca.issuer_id = bc.receiver_id
                AND ca.receiver_id = ab.issuer_id
    WHERE ab.issuer_id < bc.issuer_id AND ab.issuer_id < ca.issuer_id"""

TRADING_RINGS = f"""
    WITH RECURSIVE {_TRADE_LEGS_CTE},
    reaches AS (
        SELECT issue_date_yearmonth, amount_usd, issuer_id AS start, receiver_id AS finish FROM trades
        UNION
        SELECT r.issue_date_yearmonth, r.amount_usd, start, receiver_id
        FROM reaches r JOIN trades t ON t.issue_date_yearmonth = r.issue_date_yearmonth
                                    AND t.amount_usd = r.amount_usd AND issuer_id = finish
    )
    SELECT issue_date_yearmonth, amount_usd, start AS business_id, min(finish) AS ring_id, count(*) AS ring_size
    FROM (FROM reaches INTERSECT SELECT issue_date_yearmonth, amount_usd, finish, start FROM reaches)
    GROUP BY ALL"""

TRADING_GROUPS = f"""
    WITH RECURSIVE {_EDGES_CTE},
    lowest (business_id, group_id) USING KEY (business_id) AS (
        SELECT business_id, business_id FROM businesses
        UNION ALL
        SELECT counterparty_id, min(offer.group_id)
        FROM lowest offer JOIN links USING (business_id)
        JOIN recurring.lowest known ON known.business_id = counterparty_id
        WHERE offer.group_id < known.group_id GROUP BY counterparty_id
    ),
    issued AS (SELECT issuer_id AS business_id, sum(amount_usd) AS amount FROM invoices GROUP BY ALL)
    SELECT business_id, group_id, count(*) OVER members AS group_size,
           coalesce(sum(amount) OVER members, 0)::DECIMAL(22, 2) AS group_amount
    FROM lowest LEFT JOIN issued USING (business_id) WINDOW members AS (PARTITION BY group_id)"""

FRAUD_DISTANCE = f"""
    WITH RECURSIVE {_EDGES_CTE}, {VERDICTS_CTE},
    reached (business_id, hops, nearest_flagged_id) USING KEY (business_id) AS (
        SELECT DISTINCT issuer_id, 0, issuer_id
        FROM invoices JOIN verdicts USING (invoice_id) WHERE is_fraud AND issuer_id IS NOT NULL
        UNION ALL
        SELECT counterparty_id, min(hops) + 1, min(nearest_flagged_id)
        FROM reached JOIN links USING (business_id)
        WHERE counterparty_id NOT IN (SELECT business_id FROM recurring.reached) GROUP BY counterparty_id
    )
    SELECT * FROM businesses LEFT JOIN reached USING (business_id)"""

CORPORATE_GROUP_SUMMARY = f"""
    WITH RECURSIVE {INVOICE_SIDES_CTE}, {CURRENT_PROFILES_CTE},
    parents AS (SELECT customer_id, parent_id FROM current_profiles WHERE parent_id IS NOT NULL),
    ancestry AS (
        SELECT customer_id AS business_id, parent_id AS ancestor FROM parents
        UNION SELECT business_id, parent_id FROM ancestry JOIN parents ON customer_id = ancestor
    ),
    owners AS (
        SELECT business_id, min(ancestor) AS top FROM ancestry
        WHERE ancestor NOT IN (SELECT customer_id FROM parents)
           OR ancestor IN (SELECT ancestor FROM ancestry WHERE ancestor = business_id)
        GROUP BY business_id
    ),
    owned AS (
        SELECT s.*, coalesce(own.top, s.business_id) AS owner_id, coalesce(other.top, counterparty_id) AS other_owner
        FROM sides s
        LEFT JOIN owners own ON own.business_id = s.business_id
        LEFT JOIN owners other ON other.business_id = counterparty_id
    )
    SELECT owner_id, count(DISTINCT business_id) AS member_count,
           sum(if(role = 'issuer', amount_usd, 0))::DECIMAL(22, 2) AS total_amount_issued,
           sum(if(role = 'receiver', amount_usd, 0))::DECIMAL(22, 2) AS total_amount_received,
           sum(if(role = 'issuer' AND owner_id = other_owner, amount_usd, 0))::DECIMAL(22, 2) AS internal_amount
    FROM owned GROUP BY owner_id"""
