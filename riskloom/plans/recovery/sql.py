"""DuckDB SQL equivalents of the collections reports, run on views named after the source tables."""

from riskloom.plans.portfolio.sql import WRITTEN_OFF_IN_PERIOD
from riskloom.plans.sql_terms import (
    MONEY,
    period_to_date,
    date_to_period,
    points,
    probability,
    safe_divide,
    rounded_divide,
    total,
    to_utc,
)

LAST_CONTACT_PRIORITY = """
WITH latest AS (
    SELECT * FROM collection_contacts
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY contacted_on DESC, contact_id DESC) = 1
)
SELECT loan_id, client_id, name, segment, dpd, overdue_balance, contacted_on AS last_contact_on,
    channel AS last_channel, result AS last_result, agent AS last_agent,
    (DATE '2025-07-31' - contacted_on)::INTEGER AS days_since,
    CASE WHEN contact_id IS NULL THEN 'SIN GESTIÓN' WHEN days_since > 15 THEN 'PRIORITARIO'
        ELSE 'GESTIONADO' END AS status
FROM monthly_balances JOIN loans USING (loan_id) JOIN borrowers USING (client_id)
LEFT JOIN latest USING (loan_id)
WHERE period = 202506 AND dpd > 0
"""

COLLECTION_WORK_QUEUE = """
WITH queued AS (
    SELECT *, last_day(make_date(period // 100, period % 100, 1) + INTERVAL 1 MONTH) AS as_of
    FROM monthly_balances JOIN loans USING (loan_id) JOIN borrowers USING (client_id) WHERE dpd > 0
), latest AS (
    SELECT queued.*, made.* EXCLUDE (loan_id), (as_of - contacted_on)::INTEGER AS days_since
    FROM queued
    LEFT JOIN collection_contacts made ON made.loan_id = queued.loan_id AND contacted_on <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY period, queued.loan_id ORDER BY contacted_on DESC, contact_id DESC
    ) = 1
)
SELECT period, loan_id, as_of,
    row_number() OVER (
        PARTITION BY period ORDER BY days_since DESC NULLS FIRST, loan_id
    ) AS position,
    client_id, dpd, overdue_balance, contacted_on AS last_contact_on, channel AS last_channel,
    result AS last_result, agent AS last_agent, days_since,
    CASE WHEN days_since IS NULL THEN 'SIN GESTIÓN' WHEN days_since > 15 THEN 'PRIORITARIO'
        ELSE 'GESTIONADO' END AS status
FROM latest
"""

CURE_FEATURES = f"""
WITH months AS (
    SELECT loan_id, period, dpd, make_date(period // 100, period % 100, 1) AS opens,
        opens + INTERVAL 1 MONTH AS closes, opens - INTERVAL 5 MONTH AS since
    FROM monthly_balances
)
SELECT loan_id, period, dpd,
    (SELECT max(dpd) FROM months WHERE loan_id = m.loan_id AND opens BETWEEN m.since AND m.opens)
        AS worst_dpd,
    (SELECT count(*) FROM loan_payments
        WHERE loan_id = m.loan_id AND amount > 0 AND paid_on >= m.since AND paid_on < m.closes)
        AS payments,
    (SELECT first(pd ORDER BY scored_at DESC, score_id DESC) FROM score_log
        WHERE loan_id = m.loan_id AND {probability("pd")} AND {to_utc("scored_at")} < m.closes)
        AS prior_pd,
    (SELECT (dpd <= 0)::INTEGER FROM months WHERE loan_id = m.loan_id AND opens = m.closes) AS cured
FROM months m WHERE dpd > 0
"""

COLLECTION_STAGE_OPTIONS = """
SELECT loan_id, dpd,
    ['written_off', 'early', 'middle', 'serious', 'advanced', 'pre_writeoff'][place] AS stage,
    ['legal_or_sale', 'digital', 'call_center', 'adviser', 'agency', 'legal'][place] AS channel,
    concat_ws(',', if(dpd <= 30, 'agreement', NULL), if(dpd BETWEEN 30 AND 60, 'refinance', NULL),
        if(dpd BETWEEN 60 AND 90, 'restructure', NULL),
        if(dpd BETWEEN 91 AND 180, 'novation', NULL), if(dpd >= 90, 'haircut', NULL)) AS options,
    place > 1 AND dpd >= if(product = 'HIPOTECARIO', 360, 180) AS writeoff_candidate
FROM (
    SELECT *, CASE WHEN written_off_on < DATE '2025-07-01' THEN 1 WHEN dpd <= 30 THEN 2
        WHEN dpd <= 60 THEN 3 WHEN dpd <= 90 THEN 4 WHEN dpd <= 180 THEN 5 ELSE 6 END AS place
    FROM monthly_balances JOIN loans USING (loan_id)
    WHERE period = 202506 AND dpd > 0
)
"""

COLLECTION_STRATEGY_SEGMENTS = f"""
WITH scored AS (
    SELECT b.loan_id, period, dpd, pd
    FROM monthly_balances b LEFT JOIN score_log s ON s.loan_id = b.loan_id AND {probability("pd")}
        AND {date_to_period(to_utc("scored_at"))} <= period
    WHERE dpd > 0
    QUALIFY row_number()
        OVER (PARTITION BY b.loan_id, period ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT *,
    CASE WHEN {points("pd")} >= 700 THEN 'high' WHEN {points("pd")} >= 620 THEN 'medium'
        WHEN {points("pd")} >= 550 THEN 'low' WHEN pd IS NOT NULL THEN 'very_low' END AS score_band,
    CASE WHEN score_band = 'high' AND dpd <= 30 THEN 1
        WHEN score_band = 'medium' AND dpd BETWEEN 31 AND 60 THEN 2
        WHEN score_band = 'low' AND dpd BETWEEN 61 AND 90 THEN 3
        WHEN score_band = 'very_low' AND dpd BETWEEN 91 AND 119 THEN 4
        WHEN score_band = 'very_low' AND dpd >= 120 THEN 5 END AS strategy
FROM scored
"""

AGENT_PRODUCTIVITY = f"""
WITH agents AS (
    SELECT channel, agent, count(DISTINCT contact_id) AS effective_contacts,
        sum(amount)::{MONEY} AS recovered, avg(amount)::DOUBLE AS avg_ticket,
        max(sum(amount)::{MONEY}) OVER (PARTITION BY channel) AS top_recovered
    FROM collection_contacts c LEFT JOIN loan_payments p
        ON p.loan_id = c.loan_id AND paid_on BETWEEN contacted_on AND contacted_on + 3
    WHERE result = 'PAGO' AND {date_to_period("contacted_on")} = 202507
    GROUP BY 1, 2
)
SELECT channel, agent,
    (rank() OVER (PARTITION BY channel ORDER BY recovered DESC NULLS LAST))::INTEGER
        AS channel_rank,
    effective_contacts, recovered, avg_ticket, top_recovered,
    (top_recovered - recovered)::{MONEY} AS gap_to_top,
    {rounded_divide("100 * recovered", "top_recovered", 1)} AS pct_of_top
FROM agents
"""

BROKEN_PROMISES = f"""
WITH agents AS (
    SELECT agent, channel, count(DISTINCT contact_id) AS promises,
        count(DISTINCT contact_id) FILTER (payment_id IS NOT NULL) AS kept,
        promises - kept AS broken, sum(amount)::{MONEY} AS recovered,
        {rounded_divide("100 * kept", "promises", 2)} AS kept_rate
    FROM collection_contacts c LEFT JOIN loan_payments p
        ON p.loan_id = c.loan_id AND paid_on BETWEEN contacted_on AND contacted_on + 5
    WHERE result = 'PROMESA'
    GROUP BY 1, 2
)
SELECT *, percent_rank() OVER (PARTITION BY channel ORDER BY kept_rate) AS channel_percentile
FROM agents
"""

CONTACT_REACH_KPIS = f"""
SELECT {date_to_period("contacted_on")} AS period, channel, count(*) AS attempts,
    count(*) FILTER (result IN ('PAGO', 'PROMESA', 'LOCALIZADO')) AS holder_contacts,
    count(DISTINCT client_id) AS managed_clients,
    count(DISTINCT client_id) FILTER (result IN ('PAGO', 'PROMESA', 'LOCALIZADO', 'TERCERO'))
        AS reached_clients,
    100 * holder_contacts / attempts AS rpc_pct,
    100 * reached_clients / managed_clients AS contactability_pct,
    100 * (managed_clients - reached_clients) / managed_clients AS skip_pct
FROM collection_contacts JOIN loans USING (loan_id)
GROUP BY 1, 2
"""

PAYMENT_CREDITS = """
SELECT payment_id, p.loan_id, amount, contact_id, agent, channel,
    (paid_on - contacted_on)::INTEGER AS days_after
FROM loan_payments p LEFT JOIN collection_contacts c
    ON c.loan_id = p.loan_id AND result = 'PAGO' AND contacted_on BETWEEN paid_on - 3 AND paid_on
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY contacted_on DESC, contact_id DESC) = 1
"""

CHANNEL_RECOVERY_COST = f"""
WITH earned AS (
    SELECT contact_id, sum(amount) AS amount FROM ({PAYMENT_CREDITS}) GROUP BY 1
), channels AS (
    SELECT {date_to_period("contacted_on")} AS period, channel, {total("cost")} AS cost,
        count(DISTINCT agent) AS agents, {total("amount")} AS recovered
    FROM collection_contacts LEFT JOIN earned USING (contact_id)
    GROUP BY 1, 2
)
SELECT *, {safe_divide("cost", "greatest(recovered, 0)")} AS cost_to_collect,
    {safe_divide("recovered", "agents")} AS recovered_per_agent,
    100 * (sum(if(channel IN ('SMS', 'WHATSAPP', 'EMAIL'), recovered, 0)) OVER same_period)::DOUBLE
        / nullif(greatest(sum(recovered) OVER same_period, 0), 0)::DOUBLE AS digital_pct
FROM channels WINDOW same_period AS (PARTITION BY period)
"""

RECOVERY_CURVE = f"""
WITH overdue AS (
    SELECT loan_id, period, overdue_balance, segment, unnest([1, 3, 6, 12]) AS horizon_months,
        CASE WHEN dpd <= 30 THEN '1-30' WHEN dpd <= 60 THEN '31-60' WHEN dpd <= 90 THEN '61-90'
            ELSE '90+' END AS bucket
    FROM monthly_balances LEFT JOIN loans USING (loan_id) LEFT JOIN borrowers USING (client_id)
    WHERE dpd > 0 AND overdue_balance > 0
), followed AS (
    SELECT *, (
        SELECT sum(amount) FROM loan_payments p WHERE p.loan_id = overdue.loan_id
            AND date_diff('month', {period_to_date("period")}, paid_on) BETWEEN 1 AND horizon_months
    ) AS paid
    FROM overdue WHERE {period_to_date("period")} + to_months(horizon_months) <= DATE '2025-07-01'
)
SELECT period, bucket, segment, horizon_months, count(*) AS loans,
    {total("overdue_balance")} AS opening_overdue, {total("paid")} AS recovered,
    100 * {safe_divide("recovered", "opening_overdue")} AS recovery_pct
FROM followed GROUP BY 1, 2, 3, 4
"""

COLLECTION_EFFECTIVENESS = f"""
WITH openings AS (
    SELECT loan_id, overdue_balance,
        {date_to_period(period_to_date("period") + " + INTERVAL 1 MONTH")} AS opened
    FROM monthly_balances WHERE dpd > 0
), months AS (
    SELECT period,
        (SELECT {total("overdue_balance")} FROM openings WHERE opened = period) AS opening_overdue,
        (
            SELECT {total("amount")} FROM loan_payments JOIN openings USING (loan_id)
            WHERE opened = period AND {date_to_period("paid_on")} = period
        ) AS collected,
        (
            SELECT {total("overdue_balance")} FROM monthly_balances b
            ANTI JOIN openings o ON o.loan_id = b.loan_id AND opened = b.period
            WHERE b.period = closed.period AND dpd > 0
        ) AS new_overdue,
        {WRITTEN_OFF_IN_PERIOD} AS written_off
    FROM (SELECT DISTINCT period FROM monthly_balances) closed
)
SELECT *, {safe_divide("collected", "greatest(opening_overdue, 0)")} AS cei,
    {safe_divide("collected", "greatest(opening_overdue + new_overdue - written_off, 0)")}
        AS cei_adjusted
FROM months
"""

WRITEOFF_RECOVERY_SALE = f"""
WITH followed AS (
    SELECT {date_to_period("written_off_on")} AS period, product, written_off_amount,
        (
            SELECT sum(amount) FROM loan_payments p
            WHERE p.loan_id = l.loan_id AND paid_on > written_off_on
        ) AS ever,
        (
            SELECT sum(amount) FROM loan_payments p WHERE p.loan_id = l.loan_id
                AND paid_on BETWEEN written_off_on + 1 AND written_off_on + INTERVAL 12 MONTH
        ) AS first_year,
        (
            SELECT sum(cost) FROM collection_contacts c WHERE c.loan_id = l.loan_id
                AND contacted_on BETWEEN written_off_on + 1 AND written_off_on + INTERVAL 12 MONTH
        ) AS spent
    FROM loans l WHERE written_off_on IS NOT NULL AND written_off_amount > 0
)
SELECT period, product, count(*) AS loans, {total("written_off_amount")} AS written_off,
    {total("ever")} AS recovered_total, {total("first_year")} AS recovered_12m,
    {total("spent")} AS cost_12m,
    {safe_divide("100 * (recovered_12m - cost_12m)", "written_off")} AS net_yield_pct,
    CASE WHEN period > 202407 THEN NULL WHEN net_yield_pct < 10 THEN 'sell' ELSE 'keep' END
        AS decision
FROM followed GROUP BY 1, 2
"""
