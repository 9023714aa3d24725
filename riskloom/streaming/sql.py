"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from riskloom.plans.meters.sql import HOURLY_MEANS, READINGS_CTE
from riskloom.plans.recovery.sql import PAYMENT_CREDITS
from riskloom.plans.scores.sql import VALID_SCORES_CTE
from riskloom.plans.sql_terms import psi_bins, total

STREAM_METER_HOURLY = HOURLY_MEANS

STREAM_PAYMENT_ATTRIBUTION = PAYMENT_CREDITS

STREAM_METER_SLIDING_DAY = f"""
WITH {READINGS_CTE}
SELECT meter_id, date_trunc('hour', read_at) + to_hours(ahead) AS window_end, count(*) AS readings,
    avg(active_power) AS mean_power
FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM reading WHERE active_power IS NOT NULL)
GROUP BY 1, 2
"""

STREAM_PROMISE_OUTCOMES = f"""
SELECT contact_id, c.loan_id, agent, contacted_on + 5 AS deadline, count(payment_id) AS payments,
    min(paid_on) AS first_paid_on, {total("amount")} AS paid,
    CASE WHEN payments > 0 THEN 'kept' WHEN deadline > DATE '2025-07-31' THEN 'open'
        ELSE 'broken' END AS status
FROM collection_contacts c LEFT JOIN loan_payments p
    ON p.loan_id = c.loan_id AND paid_on BETWEEN contacted_on AND contacted_on + 5
WHERE result = 'PROMESA'
GROUP BY 1, 2, 3, 4
"""

STREAM_SCORE_DRIFT = f"""
WITH {VALID_SCORES_CTE}
SELECT model, span AS scored_on, n, sum(psi_bin) AS psi, psi > 0.25 AS alert
FROM ({psi_bins("usable", "model", "pd", "scored_on")})
GROUP BY 1, 2, 3
"""
