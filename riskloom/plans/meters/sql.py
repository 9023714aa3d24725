"""DuckDB SQL equivalents of the meter reports, run against views named after the source tables."""

from riskloom.plans.meters.lines import MEASURES
from riskloom.plans.sql_terms import correlation, summary_stats, histogram, number


def per_measure(template: str, separator: str = ", ") -> str:
    """Expand a SQL template for each measure, replacing ``@`` with the measure name."""
    return separator.join(template.replace("@", name) for name in MEASURES)


READINGS_CTE = rf"""reading AS (
    SELECT meter_id,
        try_strptime(reading_date || ' ' || reading_time, '%d/%m/%Y %H:%M:%S') AS read_at,
        {per_measure(number("@") + " AS @")}
    FROM (SELECT DISTINCT * FROM meter_readings)
    WHERE regexp_full_match(reading_date, '\d\d?/\d\d?/\d\d\d\d')
        AND regexp_full_match(reading_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND year(read_at) > 0
)"""

HOURLY_MEANS = f"""
WITH {READINGS_CTE}
SELECT meter_id, date_trunc('hour', read_at) AS hour_start, count(*) AS readings,
    {per_measure("avg(@) AS @")}
FROM reading GROUP BY 1, 2
"""


def _time_split_sql(condition: str) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY hour_start) AS place,
        count(*) OVER (PARTITION BY meter_id) AS size,
        CASE WHEN place <= 75 * size // 100 THEN 'train' WHEN place <= 85 * size // 100 THEN 'val'
            ELSE 'test' END AS split
    FROM ({HOURLY_MEANS}) WHERE {condition}"""


_SERIES_CTE = f"series AS ({_time_split_sql('active_power IS NOT NULL')})"

_ALL_MEASURES_NOT_NULL = per_measure("@ IS NOT NULL", " AND ")

_NEAREST_VALUE_COLUMNS = per_measure("""
    last_value(@ IGNORE NULLS) OVER past AS @_from,
    last_value(if(@ IS NULL, NULL, t) IGNORE NULLS) OVER past AS @_since,
    last_value(@ IGNORE NULLS) OVER future AS @_to,
    last_value(if(@ IS NULL, NULL, t) IGNORE NULLS) OVER future AS @_until""")

_INTERPOLATED_COLUMNS = per_measure(
    """
    CASE WHEN t - @_since > 60 THEN NULL WHEN @_until > @_since
        THEN @_from + (@_to - @_from) * (t - @_since) / (@_until - @_since) ELSE @_from END AS @"""
)

_MINUTES_CTE = f"""{READINGS_CTE}, observed AS (
    SELECT meter_id, floor(epoch(read_at) / 60)::BIGINT AS t, count(*) AS readings,
        {per_measure("avg(@) AS @")}
    FROM reading GROUP BY 1, 2
), grid AS (
    SELECT meter_id, unnest(generate_series(min(t), max(t))) AS t FROM observed GROUP BY 1
), nearest AS (
    SELECT meter_id, t, readings, {_ALL_MEASURES_NOT_NULL} AS whole, {_NEAREST_VALUE_COLUMNS}
    FROM grid LEFT JOIN observed USING (meter_id, t)
    WINDOW past AS (PARTITION BY meter_id ORDER BY t), future AS (PARTITION BY meter_id ORDER BY -t)
), filled AS (SELECT meter_id, t, readings, whole, {_INTERPOLATED_COLUMNS} FROM nearest)"""

METER_MINUTE_GRID = f"""
WITH {_MINUTES_CTE}
SELECT meter_id, make_timestamp(t * 60000000) AS minute_start, coalesce(readings, 0) AS readings,
    CASE WHEN whole THEN 'observed' WHEN {_ALL_MEASURES_NOT_NULL} THEN 'filled' ELSE 'missing' END AS status,
    {per_measure("@")}
FROM filled
"""

METER_HOURLY_LOAD = f"""
WITH {_MINUTES_CTE}
SELECT meter_id, date_trunc('hour', make_timestamp(t * 60000000)) AS hour_start,
    count(*)::INTEGER AS minutes, {per_measure("avg(@) AS @")}
FROM filled WHERE {_ALL_MEASURES_NOT_NULL} GROUP BY 1, 2
"""

METER_GAPS = f"""
WITH {READINGS_CTE}, steps AS (
    SELECT meter_id, lag(next_seen) OVER (PARTITION BY meter_id ORDER BY next_seen) AS last_seen,
        next_seen, date_diff('minute', last_seen, next_seen) AS gap_minutes
    FROM (
        SELECT DISTINCT meter_id, date_trunc('minute', read_at) AS next_seen
        FROM reading WHERE active_power IS NOT NULL
    )
), cadences AS (
    SELECT meter_id, gap_minutes AS cadence_minutes FROM steps WHERE gap_minutes > 0 GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY count(*) DESC, gap_minutes) = 1
)
SELECT * FROM steps JOIN cadences USING (meter_id) WHERE gap_minutes > cadence_minutes
"""

METER_FEATURE_TABLE = f"""
WITH {_SERIES_CTE}
SELECT meter_id, hour_start, active_power,
    sin(2 * pi() * hour(hour_start) / 24) AS hour_sin,
    cos(2 * pi() * hour(hour_start) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(hour_start) - 1) / 7) AS dow_sin,
    cos(2 * pi() * (isodow(hour_start) - 1) / 7) AS dow_cos,
    sin(2 * pi() * month(hour_start) / 12) AS month_sin,
    cos(2 * pi() * month(hour_start) / 12) AS month_cos,
    (isodow(hour_start) > 5)::INTEGER AS is_weekend, lag(active_power) OVER past AS lag_1h,
    lag(active_power, 24) OVER past AS lag_24h, lag(active_power, 168) OVER past AS lag_168h,
    avg(active_power) OVER (past ROWS 23 PRECEDING) AS rolling_mean_24h,
    avg(active_power) OVER (past ROWS 167 PRECEDING) AS rolling_mean_168h
FROM series WINDOW past AS (PARTITION BY meter_id ORDER BY hour_start)
"""

_SCALED_COLUMNS = per_measure(
    "(@ - @_min) / if(@_max - @_min < 1e-9, 1, @_max - @_min) AS @"
)

METER_SPLIT_SCALING = f"""
WITH complete AS ({_time_split_sql(_ALL_MEASURES_NOT_NULL)}), ranges AS (
    SELECT meter_id, {per_measure("min(@) AS @_min, max(@) AS @_max")}
    FROM complete WHERE split = 'train' GROUP BY 1
)
SELECT meter_id, hour_start, split, {_SCALED_COLUMNS} FROM complete LEFT JOIN ranges USING (meter_id)
"""

METER_TRAINING_WINDOWS = f"""
WITH {_SERIES_CTE}
SELECT meter_id, hour_start AS origin, split,
    list(active_power) OVER (past ROWS 167 PRECEDING) AS inputs,
    list(active_power) OVER (past ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS targets
FROM series WINDOW past AS (PARTITION BY meter_id, split ORDER BY hour_start)
QUALIFY len(inputs) = 168 AND len(targets) = 24
"""

_UNPIVOTED_CTE = f"""melted AS (
    SELECT meter_id, hour_start, active_power AS power, unnest({MEASURES}) AS measure,
        unnest([{per_measure("@")}]) AS x
    FROM ({HOURLY_MEANS})
)"""

METER_DISTRIBUTION_OUTLIERS = f"""
WITH {_UNPIVOTED_CTE}, summaries AS (
    SELECT meter_id, measure, count(*) AS hours, {summary_stats("x")}, list(x) AS xs,
        {correlation("x", "power", 1e-9)} AS corr_active
    FROM melted WHERE x IS NOT NULL GROUP BY 1, 2
)
SELECT * EXCLUDE (xs, corr_active),
    len([x FOR x IN xs IF greatest(q1 - x, x - q3) > 1.5 * (q3 - q1) + 1e-9]) AS outliers,
    corr_active
FROM summaries
"""

METER_MEASURE_CORRELATIONS = f"""
WITH {_UNPIVOTED_CTE}
SELECT meter_id, a.measure AS measure_a, b.measure AS measure_b, count(a.x + b.x) AS hours,
    {correlation("a.x", "b.x", 1e-9)} AS correlation
FROM melted a JOIN melted b USING (meter_id, hour_start)
WHERE a.measure < b.measure GROUP BY 1, 2, 3
"""

METER_POWER_HISTOGRAM = (
    f"WITH {_SERIES_CTE} {histogram('series', 'meter_id', 'active_power', 50)}"
)

METER_LOAD_PROFILES = f"""
WITH {_SERIES_CTE}, slots AS (
    SELECT meter_id, 'hour' AS profile, hour(hour_start) AS own, unnest(range(24)) AS slot,
        active_power
    FROM series
    UNION ALL
    SELECT meter_id, 'weekday', isodow(hour_start) - 1, unnest(range(7)), active_power FROM series
)
SELECT meter_id, profile, slot::INTEGER AS slot, count(*) FILTER (own = slot) AS hours,
    avg(active_power) FILTER (own = slot) AS mean_power
FROM slots GROUP BY meter_id, profile, slots.slot
"""

METER_DAILY_LOAD = f"""
WITH {_SERIES_CTE}
SELECT meter_id, hour_start::DATE AS reading_day, count(*) AS hours,
    avg(active_power) AS mean_power, max(active_power) AS peak_power
FROM series GROUP BY 1, 2
"""

METER_SEASONAL_DECOMPOSITION = f"""
WITH trended AS (
    SELECT meter_id, reading_day, mean_power AS observed, row_number() OVER past % 7 AS phase,
        if(count(*) OVER centred = 7, avg(mean_power) OVER centred, NULL) AS trend
    FROM ({METER_DAILY_LOAD})
    WINDOW past AS (PARTITION BY meter_id ORDER BY reading_day),
        centred AS (past ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER (PARTITION BY meter_id) >= 14
), phases AS (
    SELECT meter_id, phase,
        avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY meter_id) AS seasonal
    FROM trended GROUP BY 1, 2
)
SELECT meter_id, reading_day, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM trended JOIN phases USING (meter_id, phase)
"""

_BASELINES_CTE = f"""baseline AS (
    SELECT meter_id, origin, split, inputs[168] AS naive, list_avg(inputs[145:]) AS ma_24h,
        unnest(range(1, 25))::INTEGER AS ahead, unnest(targets) AS target
    FROM ({METER_TRAINING_WINDOWS})
)"""

BASELINE_FORECAST_ERRORS = f"""
WITH {_BASELINES_CTE}, misses AS (
    SELECT meter_id, ahead, target, unnest(['naive', 'ma_24h']) AS model,
        unnest([target - naive, target - ma_24h]) AS miss
    FROM baseline WHERE split = 'test'
)
SELECT meter_id, model, coalesce(ahead, 0) AS step, count(*) AS points, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    100 * avg(abs(miss / target)) FILTER (abs(target) > 1e-9) AS mape,
    if(max(target) - min(target) > 1e-9, 1 - avg(miss * miss) / var_pop(target), NULL) AS r2
FROM misses GROUP BY meter_id, model, ROLLUP (ahead)
"""

FORECAST_COMPARISON_TEST = f"""
WITH {_BASELINES_CTE}, losses AS (
    SELECT meter_id, (target - naive) ** 2 - (target - ma_24h) ** 2 AS d,
        d - avg(d) OVER (PARTITION BY meter_id) AS centred,
        row_number() OVER (PARTITION BY meter_id ORDER BY origin) AS place
    FROM baseline WHERE split = 'test' AND ahead = 24
), spreads AS (
    SELECT meter_id, sum(a.centred * b.centred) AS products
    FROM losses a JOIN losses b USING (meter_id) WHERE abs(a.place - b.place) < 24 GROUP BY 1
)
SELECT meter_id, count(*) AS windows, avg(d) AS mean_diff,
    CASE WHEN products > 1e-30 THEN mean_diff / sqrt(products / windows ** 2) END AS dm_stat,
    CASE WHEN dm_stat > 1.96 THEN 'ma_24h' WHEN dm_stat < -1.96 THEN 'naive' ELSE 'neither' END
        AS better
FROM losses JOIN spreads USING (meter_id) GROUP BY meter_id, products HAVING windows >= 48
"""

FORECAST_INTERVALS = f"""
WITH {_SERIES_CTE}, {_BASELINES_CTE}, forecasts AS (
    SELECT meter_id, unnest(range(1, 25))::INTEGER AS ahead,
        greatest(avg(active_power), 0) AS forecast
    FROM series WHERE size >= 168 AND place > size - 24 GROUP BY meter_id
), residuals AS (
    SELECT meter_id, ahead, quantile_cont(target - ma_24h, 0.05) AS low,
        quantile_cont(target - ma_24h, 0.95) AS high
    FROM baseline WHERE split = 'val' GROUP BY 1, 2
)
SELECT meter_id, ahead AS step, forecast, 0.9 * forecast AS band_low, 1.1 * forecast AS band_high,
    if(forecast + low < 0, 0, forecast + low) AS interval_low,
    if(forecast + high < 0, 0, forecast + high) AS interval_high
FROM forecasts LEFT JOIN residuals USING (meter_id, ahead)
"""
