"""DuckDB SQL equivalents of the portfolio reports, run on views named after the source tables."""

from riskloom.plans.sql_terms import (
    MONEY,
    known,
    period_to_date,
    date_to_period,
    probability,
    safe_divide,
    rounded_divide,
    total,
    to_utc,
)

PAR30_BY_VINTAGE = f"""
WITH cohorts AS (
    SELECT period, segment, strftime(disbursed_on, '%Y-%m') AS vintage,
        sum(principal_balance)::{MONEY} AS total_balance,
        {total("overdue_balance", "dpd > 30")} AS par_balance,
        count(*) FILTER (dpd > 30) AS loans_in_arrears
    FROM monthly_balances JOIN loans USING (loan_id) JOIN borrowers USING (client_id)
    GROUP BY 1, 2, 3
), compared AS (
    SELECT *, lag(par_pct) OVER (PARTITION BY segment, vintage ORDER BY period) AS par_pct_prev
    FROM (SELECT *, {rounded_divide("100 * par_balance", "total_balance", 2)} AS par_pct FROM cohorts)
)
SELECT *, (par_pct - par_pct_prev)::DECIMAL(18, 2) AS change,
    CASE WHEN change > 2 THEN '↑ DETERIORO' WHEN change < -2 THEN '↓ MEJORA'
        ELSE '→ ESTABLE' END AS trend
FROM compared
"""

WRITTEN_OFF_IN_PERIOD = f"""(
    SELECT {total("written_off_amount")} FROM loans WHERE {date_to_period("written_off_on")} = period
)"""

PORTFOLIO_QUALITY_MONTHLY = f"""
WITH months AS (
    SELECT period, count(*) AS loans, {total("principal_balance")} AS total_balance,
        {WRITTEN_OFF_IN_PERIOD} AS written_off,
        {total("overdue_balance", "dpd > 30")} AS par30,
        {total("overdue_balance", "dpd > 90")} AS par90,
        {total("overdue_balance", "dpd >= 90")} AS npl
    FROM monthly_balances GROUP BY period
)
SELECT period, loans, total_balance, written_off,
    {rounded_divide("100 * par30", "total_balance", 2)} AS par30_pct,
    {rounded_divide("100 * par90", "total_balance", 2)} AS par90_pct,
    {rounded_divide("100 * npl", "total_balance", 2)} AS npl_pct,
    {rounded_divide("100 * written_off", "total_balance", 2)} AS charge_off_pct
FROM months
"""

_LOAN_AGE_CTE = f"""aged AS (
    SELECT *, strftime(disbursed_on, '%Y-%m') AS vintage,
        date_diff('month', disbursed_on, {period_to_date("period")})::INTEGER AS age
    FROM monthly_balances JOIN loans USING (loan_id)
    WHERE age >= 1
)"""


def _overdue_pct(min_dpd: int) -> str:
    return f"100 * {safe_divide(total('overdue_balance', f'dpd >= {min_dpd}'), 'sum(principal_balance)')}"


VINTAGE_TRIANGLE = f"""
WITH {_LOAN_AGE_CTE}, cells AS (
    SELECT vintage, age, count(*) AS loans, {total("principal_balance")} AS total_balance,
        {_overdue_pct(30)} AS pct_30, {_overdue_pct(60)} AS pct_60, {_overdue_pct(90)} AS pct_90
    FROM aged GROUP BY 1, 2
)
SELECT *, coalesce(pct_30 - earlier_pct_30 > 2, false) AS alert
FROM (
    SELECT *, (
        SELECT avg(pct_30) FROM cells earlier
        WHERE earlier.age = cells.age AND earlier.vintage < cells.vintage
    ) AS earlier_pct_30
    FROM cells
)
"""

MATURATION_CURVE = f"""
WITH {_LOAN_AGE_CTE}, cells AS (
    SELECT product, vintage, age, {_overdue_pct(30)} AS pct
    FROM aged GROUP BY 1, 2, 3 HAVING sum(principal_balance) > 0
)
SELECT product, age, count(*) AS vintages, avg(pct) AS mean_overdue_pct,
    row_number() OVER (PARTITION BY product ORDER BY avg(pct) DESC, age) = 1 AS is_peak
FROM cells GROUP BY 1, 2
"""


def _overdue_within_year(min_dpd: int, start_col: str) -> str:
    return f"""EXISTS (
        SELECT 1 FROM monthly_balances b
        WHERE b.loan_id = loans.loan_id AND dpd >= {min_dpd}
            AND date_diff('month', {start_col}, {period_to_date("b.period")}) BETWEEN 1 AND 12
    )"""


VINTAGE_BACKTEST = f"""
SELECT date_trunc('quarter', disbursed_on)::DATE AS vintage_start, segment, count(*) AS loans,
    count(*) FILTER (bad) AS defaults, avg(bad::INTEGER) AS observed_pd,
    avg(origination_pd) AS predicted_pd, avg(bad::INTEGER) - avg(origination_pd) AS gap
FROM (
    SELECT *, {_overdue_within_year(90, "disbursed_on")} AS bad FROM loans
    WHERE {probability("origination_pd")} AND disbursed_on < DATE '2024-07-01'
)
LEFT JOIN borrowers USING (client_id)
GROUP BY 1, 2
"""

REAGING_RATE = f"""
SELECT period, count(*) AS refinanced, count(*) FILTER (late) AS relapsed,
    {rounded_divide("100 * count(*) FILTER (late)", "count(*)", 2)} AS reaging_pct,
    period <= 202406 AS mature
FROM (
    SELECT {date_to_period("refinanced_on")} AS period, {_overdue_within_year(1, "refinanced_on")} AS late
    FROM loans WHERE refinanced_on IS NOT NULL
)
GROUP BY period
"""

_STATE_NAMES = "['current', '1-30', '31-60', '61-90', '90+', 'paid']"

_TRANSITIONS_CTE = f"""states AS (
    SELECT *, {period_to_date("period")} AS first_day,
        CASE WHEN principal_balance = 0 THEN 6 WHEN dpd <= 0 THEN 1 WHEN dpd <= 30 THEN 2
            WHEN dpd <= 60 THEN 3 WHEN dpd <= 90 THEN 4 WHEN dpd > 90 THEN 5 END AS state
    FROM monthly_balances
), moved AS (
    SELECT b.period, a.state AS origin, b.state AS target, a.principal_balance
    FROM states a JOIN states b
        ON a.loan_id = b.loan_id AND b.first_day = a.first_day + INTERVAL 1 MONTH
    WHERE a.state < 6 AND b.state IS NOT NULL
)"""

TRANSITION_MATRIX = f"""
WITH {_TRANSITIONS_CTE}
SELECT {_STATE_NAMES}[origin] AS from_state, {_STATE_NAMES}[cell] AS to_state,
    count(*) FILTER (target = cell) AS moves, avg((target = cell)::INTEGER) AS share,
    {total("principal_balance", "target = cell")} AS balance,
    {safe_divide("balance", "sum(principal_balance)")} AS balance_share
FROM (SELECT *, unnest(range(1, 7)) AS cell FROM moved)
GROUP BY origin, cell
"""

ROLL_CURE_RATES = f"""
WITH {_TRANSITIONS_CTE}, counts AS (
    SELECT period, {period_to_date("period")} AS first_day, origin, count(*) AS loans,
        count(*) FILTER (target > origin AND target < 6) AS rolled,
        count(*) FILTER (target = origin + 1 AND target < 6) AS stepped,
        count(*) FILTER (target = 1) AS cured
    FROM moved GROUP BY period, origin
), rises AS (
    SELECT b.first_day FROM counts a JOIN counts b ON b.first_day = a.first_day + INTERVAL 1 MONTH
    WHERE a.origin = 3 AND b.origin = 3
        AND 100 * (b.stepped * a.loans - a.stepped * b.loans) >= 3 * a.loans * b.loans
)
SELECT period, {_STATE_NAMES}[origin] AS from_state, loans, 100 * rolled / loans AS roll_pct,
    100 * stepped / loans AS next_pct, if(origin = 1, NULL, 100 * cured / loans) AS cure_pct,
    origin = 3 AND first_day IN (FROM rises)
        AND (first_day - INTERVAL 1 MONTH)::DATE IN (FROM rises) AS alert
FROM counts
"""

RATING_PROVISIONS = f"""
WITH rated AS (
    SELECT *, least(greatest(dpd, 0) // 30, 4) + 1 AS grade
    FROM monthly_balances WHERE dpd IS NOT NULL
), provided AS (
    SELECT period, ['A', 'B', 'C', 'D', 'E'][grade] AS rating, count(*) AS loans,
        {total("principal_balance")} AS balance, {total("overdue_balance")} AS overdue,
        round(balance * [0.01, 0.032, 0.2, 0.5, 1.0][grade], 2)::{MONEY} AS individual_provision,
        round(balance * if(grade = 1, 0.01, 0.0), 2)::{MONEY} AS general_provision
    FROM rated GROUP BY period, grade
)
SELECT *, 100 * (sum(individual_provision + general_provision) OVER same_period)::DOUBLE
    / nullif(sum(overdue) OVER same_period, 0)::DOUBLE AS coverage_pct
FROM provided WINDOW same_period AS (PARTITION BY period)
"""

_LGD = "(CASE WHEN product = 'HIPOTECARIO' THEN 0.25 ELSE 0.70 END)::DOUBLE"

EXPECTED_LOSS_STAGING = f"""
WITH latest AS (
    SELECT loan_id, pd AS scored FROM score_log
    WHERE {probability("pd")} AND {to_utc("scored_at")} < DATE '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY scored_at DESC, score_id DESC) = 1
), staged AS (
    SELECT loan_id, {known("origination_pd")} AS at_signing,
        coalesce(scored, at_signing) AS pd,
        CASE WHEN dpd >= 90 THEN 3 WHEN dpd > 30 OR pd > 2 * at_signing THEN 2 ELSE 1 END AS stage,
        principal_balance::DOUBLE + greatest(credit_limit - principal_balance, 0) / 2 AS ead,
        {_LGD} AS lgd,
        greatest(term_months - date_diff('month', disbursed_on, DATE '2025-06-01'), 12) AS to_run
    FROM monthly_balances JOIN loans USING (loan_id) LEFT JOIN latest USING (loan_id)
    WHERE period = 202506 AND principal_balance > 0
)
SELECT loan_id, pd, stage, ead, lgd,
    CASE stage WHEN 1 THEN pd WHEN 2 THEN 1 - pow(1 - pd, to_run / 12) ELSE 1 END AS stage_pd,
    stage_pd * lgd * ead AS expected_loss
FROM staged
"""

DISCOUNTED_LGD = f"""
WITH first_defaults AS (
    SELECT loan_id, last_day({period_to_date("period")}) AS default_on, principal_balance AS ead,
        1 + greatest(rate, 0)::DOUBLE AS growth
    FROM monthly_balances JOIN loans USING (loan_id)
    WHERE dpd >= 90 AND principal_balance > 0
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY period) = 1
)
SELECT d.loan_id, default_on, ead, {total("amount")} AS recovered,
    coalesce(sum(amount::DOUBLE / pow(growth, (paid_on - default_on) / 365)), 0) AS discounted,
    1 - discounted / ead::DOUBLE AS lgd
FROM first_defaults d LEFT JOIN loan_payments p ON p.loan_id = d.loan_id AND paid_on > default_on
GROUP BY 1, 2, 3
"""

RISK_ADJUSTED_RETURN = f"""
SELECT product, count(*) AS loans, {total("principal_balance")} AS balance,
    sum(principal_balance::DOUBLE * rate::DOUBLE) AS income,
    sum(principal_balance::DOUBLE * origination_pd * {_LGD}) AS expected_loss,
    (income - expected_loss) / (0.1 * balance::DOUBLE) AS raroc,
    (sum(principal) FILTER (collateral_value > 0))::DOUBLE
        / (sum(collateral_value) FILTER (collateral_value > 0))::DOUBLE AS ltv
FROM monthly_balances JOIN loans USING (loan_id)
WHERE period = 202506 AND principal_balance > 0 AND rate IS NOT NULL
    AND {probability("origination_pd")}
GROUP BY product
"""
