"""DuckDB SQL equivalents of the score reports, over views named after the source tables."""

from riskloom.plans.sql_terms import (
    points,
    probability,
    safe_divide,
    psi_bins,
    interpolate_deciles,
    to_utc,
)

VALID_SCORES_CTE = f"""usable AS (
    SELECT *, {to_utc("scored_at")}::DATE AS scored_on, scored_on < DATE '2024-01-01' AS development
    FROM score_log WHERE {probability("pd")}
)"""

_LABELLED_SCORES_CTE = (
    f"{VALID_SCORES_CTE}, known AS (SELECT * FROM usable WHERE defaulted IN (0, 1))"
)

_BOTH_CLASSES_CTE = f"""{_LABELLED_SCORES_CTE}, mixed AS (
    SELECT * FROM known QUALIFY count(DISTINCT defaulted) OVER (PARTITION BY model) = 2
)"""


def _auc_ks_query(source: str, group_cols: str) -> str:
    """Build a query for AUC (from the rank sum of defaults) and KS (from the two class CDFs)."""
    return f"""
    SELECT {group_cols}, count(*) AS n, sum(defaulted)::BIGINT AS bads,
        {safe_divide("sum(defaulted * mid_rank) - bads * (bads + 1) / 2", "bads * (n - bads)")} AS auc,
        2 * auc - 1 AS gini, max(abs(bad_share - good_share)) AS ks
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
            {safe_divide("sum(defaulted) OVER rising", "sum(defaulted) OVER whole")} AS bad_share,
            {safe_divide("sum(1 - defaulted) OVER rising", "sum(1 - defaulted) OVER whole")}
                AS good_share
        FROM {source}
        WINDOW whole AS (PARTITION BY {group_cols}), rising AS (PARTITION BY {group_cols} ORDER BY pd)
    )
    GROUP BY {group_cols}"""


def _classification_metrics(tp: str, fp: str, fn: str) -> str:
    return f"""coalesce({safe_divide(tp, f"{tp} + {fp}")}, 0) AS "precision",
        coalesce({safe_divide(tp, f"{tp} + {fn}")}, 0) AS recall,
        coalesce({safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")}, 0) AS f1"""


def _confusion_counts(threshold: str) -> str:
    return f"""count(*) FILTER (pd >= {threshold} AND defaulted = 1) AS tp,
        count(*) FILTER (pd >= {threshold} AND defaulted = 0) AS fp,
        count(*) FILTER (pd < {threshold} AND defaulted = 1) AS fn,
        count(*) FILTER (pd < {threshold} AND defaulted = 0) AS tn"""


ROC_PR_CAP_CURVES = f"""
WITH {_BOTH_CLASSES_CTE}
SELECT DISTINCT model, pd AS threshold, (sum(defaulted) OVER falling)::BIGINT AS tp,
    (sum(1 - defaulted) OVER falling)::BIGINT AS fp, tp / sum(defaulted) OVER whole AS tpr,
    fp / sum(1 - defaulted) OVER whole AS fpr, tp / (tp + fp) AS "precision",
    (tp + fp) / count(*) OVER whole AS population_share
FROM mixed
WINDOW whole AS (PARTITION BY model), falling AS (PARTITION BY model ORDER BY pd DESC)
"""

SCORE_DISCRIMINATION = f"""
WITH {_BOTH_CLASSES_CTE}, extras AS (
    SELECT model, avg(hit_rate) FILTER (defaulted = 1) AS average_precision,
        sum(if(10 * place <= 3 * size, defaulted, 0)) / sum(defaulted) AS capture_30
    FROM (
        SELECT *, avg(defaulted) OVER (PARTITION BY model ORDER BY pd DESC) AS hit_rate,
            row_number() OVER (PARTITION BY model ORDER BY pd DESC, score_id) AS place,
            count(*) OVER (PARTITION BY model) AS size
        FROM mixed
    )
    GROUP BY model
)
SELECT *,
    CASE WHEN round(ks, 12) < 0.2 THEN 'poor' WHEN round(ks, 12) < 0.3 THEN 'acceptable'
        WHEN round(ks, 12) < 0.4 THEN 'good' WHEN round(ks, 12) <= 0.5 THEN 'very good'
        ELSE 'excellent' END AS ks_band,
    CASE WHEN round(gini, 12) < 0.3 THEN 'unacceptable' WHEN round(gini, 12) < 0.45 THEN 'minimum'
        WHEN round(gini, 12) < 0.6 THEN 'standard' WHEN round(gini, 12) <= 0.75 THEN 'good'
        ELSE 'excellent' END AS gini_band
FROM ({_auc_ks_query("mixed", "model")}) JOIN extras USING (model)
"""

KS_DECILE_TABLE = f"""
WITH {_BOTH_CLASSES_CTE}, cuts AS (
    SELECT model, list_distinct({interpolate_deciles("sorted", 0, 10)}) AS edges
    FROM (SELECT model, list(pd ORDER BY pd) AS sorted FROM mixed GROUP BY 1)
), bins AS (
    SELECT model, greatest(len([e FOR e IN edges IF e < pd]), 1) AS bin, count(*) AS n,
        sum(defaulted)::BIGINT AS bads
    FROM mixed JOIN cuts USING (model) GROUP BY 1, 2
), deciles AS (
    SELECT model, (row_number() OVER falling)::INTEGER AS decile, n, bads, bads / n AS default_rate,
        default_rate / (sum(bads) OVER whole / sum(n) OVER whole) AS lift,
        sum(bads) OVER falling / sum(bads) OVER whole AS cum_bads,
        sum(n - bads) OVER falling / sum(n - bads) OVER whole AS cum_goods,
        abs(cum_bads - cum_goods) AS ks
    FROM bins
    WINDOW whole AS (PARTITION BY model), falling AS (PARTITION BY model ORDER BY bin DESC)
)
SELECT *, row_number() OVER (PARTITION BY model ORDER BY round(ks, 12) DESC, decile) = 1 AS is_max
FROM deciles
"""

CUTOFF_SELECTION = f"""
WITH curve AS ({ROC_PR_CAP_CURVES}), candidates AS (
    SELECT *, max(tp) OVER whole - tp AS fn, max(fp) OVER whole - fp AS tn
    FROM (SELECT model, threshold, tp, fp FROM curve UNION SELECT model, NULL, 0, 0 FROM curve)
    WINDOW whole AS (PARTITION BY model)
)
SELECT model, criterion, threshold, tp, fp, fn, tn, tp / (tp + fn) AS sensitivity,
    tn / (tn + fp) AS specificity, {safe_divide("tp", "tp + fp")} AS "precision",
    (tn + fn) / (tp + fp + fn + tn) AS approval_rate,
    (fn + 0.15::DOUBLE * fp) / (tp + fp + fn + tn) AS cost
FROM (SELECT *, unnest(['cost', 'youden']) AS criterion FROM candidates)
QUALIFY row_number() OVER (
    PARTITION BY model, criterion
    ORDER BY if(criterion = 'cost', 100 * fn + 15 * fp, fp * (tp + fn) - tp * (fp + tn)),
        threshold DESC NULLS FIRST
) = 1
"""

F1_THRESHOLD_SWEEP = f"""
WITH {_LABELLED_SCORES_CTE}, cells AS (
    SELECT model, threshold_pct, {_confusion_counts("threshold_pct / 100")}
    FROM (SELECT *, unnest(range(10, 95, 5))::INTEGER AS threshold_pct FROM known) GROUP BY 1, 2
), sweep AS (
    SELECT model, threshold_pct, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
        {_classification_metrics("tp", "fp", "fn")}
    FROM cells
)
SELECT *, threshold_pct = first(if(f1 > 0, threshold_pct, 50))
    OVER (PARTITION BY model ORDER BY f1 DESC, threshold_pct) AS is_best
FROM sweep
"""

CONFUSION_MATRIX = f"""
WITH {_LABELLED_SCORES_CTE}, cells AS (SELECT model, {_confusion_counts("0.5")} FROM known GROUP BY 1)
SELECT *, {safe_divide("n", "sum(n) OVER (PARTITION BY model, actual)")} AS share_of_actual
FROM (
    SELECT model, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
        unnest([tn, fp, fn, tp]) AS n
    FROM cells
)
"""

CLASSIFICATION_REPORT = f"""
WITH {_LABELLED_SCORES_CTE}, cells AS (SELECT model, {_confusion_counts("0.5")} FROM known GROUP BY 1), classes AS (
    SELECT model, 'good' AS class_name, tn + fp AS support, tn AS predicted_good,
        fp AS predicted_bad, {_classification_metrics("tn", "fn", "fp")}
    FROM cells
    UNION ALL SELECT model, 'bad', fn + tp, fn, tp, {_classification_metrics("tp", "fp", "fn")} FROM cells
)
SELECT * FROM classes
UNION ALL
SELECT model, kind, sum(support)::BIGINT, sum(predicted_good)::BIGINT, sum(predicted_bad)::BIGINT,
    sum("precision" * w) / sum(w), sum(recall * w) / sum(w), sum(f1 * w) / sum(w)
FROM (SELECT *, unnest(['macro', 'weighted']) AS kind, unnest([1, support]) AS w FROM classes)
GROUP BY 1, 2
"""

CALIBRATION_CURVE = f"""
WITH {_LABELLED_SCORES_CTE}
SELECT model, (1 + len([t FOR t IN range(1, 10) IF t / 10 < pd]))::INTEGER AS band, count(*) AS n,
    avg(pd) AS mean_pd, avg(defaulted) AS observed_rate, avg((pd - defaulted) ** 2) AS band_brier,
    (SELECT avg((pd - defaulted) ** 2) FROM known k WHERE k.model = known.model) AS model_brier
FROM known GROUP BY 1, 2
"""

RISK_SEGMENT_DEFAULTS = f"""
WITH {VALID_SCORES_CTE}, scored AS (
    SELECT model, if(defaulted IN (0, 1), defaulted, NULL) AS outcome,
        floor(least(greatest({points("pd")}, 300), 850)) AS score,
        CASE WHEN score >= 700 THEN 'BAJO' WHEN score >= 620 THEN 'NEAR_PRIME'
            WHEN score >= 550 THEN 'SUBPRIME' ELSE 'ALTO' END AS risk_segment
    FROM usable
)
SELECT model, risk_segment, count(score) AS n, count(*) FILTER (score >= 600) AS approved,
    count(*) FILTER (score BETWEEN 550 AND 599) AS reviewed,
    count(*) FILTER (score < 550) AS refused,
    avg(score) AS mean_score, count(outcome) AS known, avg(outcome) AS default_rate
FROM (
    SELECT DISTINCT model, unnest(['BAJO', 'NEAR_PRIME', 'SUBPRIME', 'ALTO']) AS risk_segment
    FROM usable
)
LEFT JOIN scored USING (model, risk_segment)
GROUP BY 1, 2
"""

SCORE_DECILE_TABLE = f"""
WITH {_LABELLED_SCORES_CTE}, scored AS (
    SELECT model, defaulted, 600 + 50 * log2(9 * (1 - pd) / (pd + 1e-9)) AS score
    FROM known WHERE pd < 1
), cuts AS (
    SELECT model, {interpolate_deciles("sorted", 1, 9)} AS edges
    FROM (SELECT model, list(score ORDER BY score) AS sorted FROM scored GROUP BY 1)
)
SELECT model, 'D' || (1 + len([e FOR e IN edges IF e < score])) AS decile, count(*) AS n,
    avg(defaulted) AS default_rate, avg(score) AS mean_score
FROM scored JOIN cuts USING (model) GROUP BY 1, 2
"""

SCORE_PSI_MONTHLY = f"""
WITH {VALID_SCORES_CTE}
SELECT model, span AS scored_month, bin, base_share, actual_share, psi_bin,
    sum(psi_bin) OVER (PARTITION BY model, span) AS psi,
    CASE WHEN psi < 0.10 THEN 'SIN CAMBIO' WHEN psi < 0.25 THEN 'MODERADO'
        ELSE 'ALTO — REENTRENAR' END AS level,
    psi > 0.15 AS alert
FROM ({psi_bins("usable", "model", "pd", "strftime(scored_on, '%Y-%m')")})
"""

MODEL_PERFORMANCE_MONITOR = f"""
WITH {_LABELLED_SCORES_CTE}, earlier AS (SELECT * FROM known WHERE development), later AS (
    SELECT *, date_trunc('quarter', scored_on)::DATE AS quarter_start
    FROM known WHERE NOT development
)
SELECT model, quarter_start, q.n, q.bads, q.gini, q.ks, d.gini AS dev_gini, d.ks AS dev_ks,
    coalesce(d.gini - q.gini > 0.05 OR d.ks - q.ks > 0.05, false) AS alert
FROM ({_auc_ks_query("later", "model, quarter_start")}) q
LEFT JOIN ({_auc_ks_query("earlier", "model")}) d USING (model)
"""


def _arm_metrics(model: str) -> str:
    model_filter = f"model = '{model}'"
    return f"""count(*) FILTER ({model_filter}) AS {model}_n,
        (SELECT auc FROM ranked WHERE {model_filter}) AS {model}_auc,
        avg((pd - defaulted) ** 2) FILTER ({model_filter}) AS {model}_brier,
        count(*) FILTER ({model_filter} AND pd < 0.05) AS {model}_approved,
        avg(defaulted) FILTER ({model_filter} AND pd < 0.05) AS {model}_bad_rate"""


CHAMPION_CHALLENGER = f"""
WITH {_LABELLED_SCORES_CTE}, trial AS (
    SELECT * FROM known
    WHERE NOT development AND loan_id IS NOT NULL AND model IN ('champion', 'challenger')
    QUALIFY row_number() OVER (PARTITION BY loan_id, model ORDER BY scored_at, score_id) = 1
), ranked AS ({_auc_ks_query("trial", "model")}), sides AS (
    SELECT {_arm_metrics("champion")}, {_arm_metrics("challenger")}, avg(defaulted) FILTER (pd < 0.05) AS p
    FROM trial
)
SELECT * EXCLUDE (p), (champion_bad_rate - challenger_bad_rate) / nullif(sqrt(
        p * (1 - p)
        * ({safe_divide("1", "champion_approved")} + {safe_divide("1", "challenger_approved")})
    ), 0) AS z,
    coalesce(z > 1.96 AND challenger_auc > champion_auc, false) AS promote
FROM sides
"""
