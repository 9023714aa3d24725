"""DuckDB reference queries for the application reports, run on views named after the tables."""

from riskloom.plans.applicants.features import FEATURES, MODEL_FEATURES
from riskloom.plans.sql_terms import (
    correlation,
    summary_stats,
    histogram,
    known,
    safe_divide,
    psi_bins,
    interpolate_deciles,
    to_utc,
)


def _cap_sql(expr: str, cap: int) -> str:
    return f"if({expr} > {cap}, {cap}, {expr})"


def _impute_median_sql(name: str) -> str:
    return f"coalesce({known(name)}, (SELECT median({known(name)}::DOUBLE) FROM applicants))"


def _unpivot_sql(source: str, columns: list[str], id_expr: str) -> str:
    values = ", ".join(f"{known(name)}::DOUBLE" for name in columns)
    return f"SELECT {id_expr}, unnest({columns}) AS feature, unnest([{values}]) AS x FROM {source}"


APPLICANT_PREPARATION = f"""
SELECT * EXCLUDE (defaulted), late_30_59 + late_60_89 + late_90 AS total_late_payments,
    if(utilization > 0.7, 1, 0) AS high_utilization,
    {safe_divide("debt_ratio", "dependents + 1")} AS debt_per_dependent, defaulted
FROM (
    SELECT applicant_id, {_cap_sql(known("utilization"), 1)} AS utilization, age,
        {_cap_sql("late_30_59", 10)} AS late_30_59,
        {_cap_sql(known("debt_ratio"), 10)} AS debt_ratio,
        {_cap_sql(_impute_median_sql("monthly_income"), 30000)} AS monthly_income, open_lines,
        {_cap_sql("late_90", 10)} AS late_90, real_estate_loans,
        {_cap_sql("late_60_89", 10)} AS late_60_89, {_impute_median_sql("dependents")} AS dependents, defaulted
    FROM applicants
)
"""

_PREPARED_CTE = f"prepared AS ({APPLICANT_PREPARATION})"


def _labelled_values_cte(columns: list[str]) -> str:
    return f"""{_PREPARED_CTE}, observed AS (
        FROM ({_unpivot_sql("prepared", columns, "defaulted")})
        WHERE defaulted IN (0, 1) AND x IS NOT NULL
    )"""


APPLICANT_VALIDATION = f"""
WITH limits(feature, low, high) AS (
    VALUES ('utilization', 0, 50), ('age', 18, 110), ('late_30_59', 0, 100), ('debt_ratio', 0, 500),
        ('monthly_income', 0, 1000000), ('open_lines', 0, 100), ('late_90', 0, 100),
        ('real_estate_loans', 0, 50), ('late_60_89', 0, 100), ('dependents', 0, 20)
), checks AS (
    SELECT *, coalesce(x BETWEEN low AND high, feature IN ('monthly_income', 'dependents')) AS fine
    FROM ({_unpivot_sql("applicants", FEATURES, "applicant_id")}) JOIN limits USING (feature)
)
SELECT applicant_id, bool_and(fine) AS valid,
    coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (NOT fine), '') AS errors
FROM checks GROUP BY 1
"""

_AUDIT_COLUMNS = [*FEATURES, "defaulted"]

APPLICANT_QUALITY_AUDIT = f"""
SELECT feature AS column_name, count(*) - count(x) AS n_missing,
    100 * n_missing / count(*) AS pct_missing, count(DISTINCT x) AS n_unique, min(x) AS min_value,
    max(x) AS max_value, avg(x) AS mean, median(x) AS median,
    count(*) - (
        SELECT count(*) FROM (SELECT DISTINCT {", ".join(map(known, _AUDIT_COLUMNS))} FROM applicants)
    ) AS duplicate_rows
FROM ({_unpivot_sql("applicants", _AUDIT_COLUMNS, "applicant_id")}) GROUP BY 1
"""

APPLICANT_CLASS_BALANCE = f"""
SELECT defaulted, count(applicant_id) AS n,
    {safe_divide("100 * n", "sum(count(applicant_id)) OVER ()")} AS share_pct,
    {safe_divide("sum(count(applicant_id)) OVER ()", "2 * n")} AS balanced_weight
FROM (SELECT unnest([0, 1]) AS defaulted) LEFT JOIN applicants USING (defaulted) GROUP BY 1
"""

APPLICANT_SUMMARY_BY_LABEL = f"""
WITH {_labelled_values_cte(MODEL_FEATURES)}
SELECT feature, defaulted, count(*) AS n, {summary_stats("x")} FROM observed GROUP BY 1, 2
"""

APPLICANT_HISTOGRAMS = f"""
WITH {_labelled_values_cte(FEATURES)} {histogram("observed", "feature, defaulted", "x", 30)}
"""

WOE_BINS = f"""
WITH {_labelled_values_cte(FEATURES)}, cuts AS (
    SELECT feature, list_sort(list_distinct({interpolate_deciles("sorted", 0, 10)})) AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM observed GROUP BY 1)
), bins AS (
    SELECT feature, bin, edges[bin] AS lo, coalesce(edges[bin + 1], lo) AS hi,
        sum(defaulted)::BIGINT AS events, count(*) - events AS non_events,
        avg(defaulted) AS default_rate
    FROM (
        SELECT *, greatest(len([e FOR e IN edges IF e < x]), 1)::INTEGER AS bin
        FROM observed JOIN cuts USING (feature)
    )
    GROUP BY feature, bin, edges
), shares AS (
    SELECT *, {safe_divide("events", "sum(events) OVER whole")} AS e,
        {safe_divide("non_events", "sum(non_events) OVER whole")} AS g
    FROM bins WINDOW whole AS (PARTITION BY feature)
)
SELECT * EXCLUDE (e, g), ln((e + 1e-6) / (g + 1e-6)) AS woe, (e - g) * woe AS iv_contribution
FROM shares
"""

IV_RANKING = f"""
WITH totals AS (
    SELECT feature, coalesce(sum(iv_contribution), 0) AS iv
    FROM (SELECT unnest({FEATURES}) AS feature) LEFT JOIN ({WOE_BINS}) USING (feature) GROUP BY 1
)
SELECT *, (row_number() OVER (ORDER BY iv DESC, feature))::INTEGER AS iv_rank,
    CASE WHEN iv < 0.02 THEN 'Sin valor predictivo' WHEN iv < 0.1 THEN 'Predictor débil'
        WHEN iv < 0.3 THEN 'Predictor medio' ELSE 'Predictor fuerte' END AS strength,
    iv > 0.05 AND iv_rank <= 4 AS shortlisted
FROM totals
"""

_WOE_COLUMNS = ", ".join(
    f"coalesce(max(woe) FILTER (v.feature = '{name}'), 0) AS woe_{name}"
    for name in FEATURES
)

WOE_ENCODING = f"""
WITH {_PREPARED_CTE}, bins AS (
    SELECT *, bin = max(bin) OVER (PARTITION BY feature) AS is_last FROM ({WOE_BINS})
)
SELECT applicant_id, {_WOE_COLUMNS}
FROM ({_unpivot_sql("prepared", FEATURES, "applicant_id")}) v
LEFT JOIN bins b ON b.feature = v.feature AND x IS NOT NULL
    AND (x > lo OR bin = 1) AND (x <= hi OR is_last)
GROUP BY 1
"""

APPLICANT_CORRELATIONS = f"""
WITH {_PREPARED_CTE}, cell AS ({_unpivot_sql("prepared", MODEL_FEATURES, "applicant_id")})
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n,
    {correlation("a.x", "b.x", flat_within=0)} AS correlation
FROM cell a JOIN cell b ON a.applicant_id = b.applicant_id AND a.feature < b.feature
GROUP BY 1, 2
"""

FEATURE_STABILITY_MONTHLY = f"""
WITH observed AS (
    SELECT *, received < DATE '2024-07-01' AS development
    FROM ({_unpivot_sql("applicants", FEATURES, to_utc("received_at") + " AS received")})
    WHERE x IS NOT NULL
)
SELECT feature, span AS received_month, n, sum(psi_bin) AS csi, csi > 0.15 AS alert
FROM ({psi_bins("observed", "feature", "x", "strftime(received, '%Y-%m')")})
GROUP BY 1, 2, 3
"""
