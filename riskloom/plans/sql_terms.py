"""DuckDB SQL fragments shared by the SQL versions of several reports."""

MONEY = "DECIMAL(28, 2)"


def total(amount: str, where: str = "true") -> str:
    """Sum a monetary amount, returning 0 when there are no values to sum."""
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::{MONEY}"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null when the denominator is zero."""
    return f"(({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0))"


def rounded_divide(
    numerator: str, denominator: str, scale: int, half_even: bool = False
) -> str:
    """Divide counts or amounts and round to ``scale`` decimal places using integer arithmetic."""
    dividend = f"(({numerator}) * {100 * 10**scale})::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    magnitude = f"(2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    if half_even:
        magnitude += (
            f" - (2 * abs({dividend}) % (4 * abs({divisor})) = abs({divisor}))::INTEGER"
        )
    signed = f"(({magnitude}) * sign({dividend}) * sign({divisor}))::DECIMAL(30, 0)"
    return f"({signed} * {10**-scale:.{scale}f})::DECIMAL(18, {scale})"


def date_to_period(day: str) -> str:
    """Convert a date to a yyyymm period."""
    return f"(year({day}) * 100 + month({day}))::INTEGER"


def period_to_date(period: str) -> str:
    """Convert a yyyymm period to the first day of that month."""
    return f"make_date({period} // 100, {period} % 100, 1)"


def to_utc(timestamp: str) -> str:
    """Convert a timestamp to UTC wall-clock time, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def number(text: str) -> str:
    """Parse a plain decimal string as a double, returning null for any other input."""
    is_decimal = f"regexp_full_match({text}, ' *-?[0-9]+([.][0-9]+)? *')"
    return f"if({is_decimal}, try_cast({text} AS DOUBLE), NULL)"


def known(value: str) -> str:
    """Replace NaN with null.

    Check the string form, because DuckDB may evaluate ``isnan`` from file statistics that omit NaN.
    """
    return f"if({value}::VARCHAR LIKE '%nan', NULL, {value})"


def probability(value: str) -> str:
    """Check whether a value is between 0 and 1, inclusive."""
    return f"({value} BETWEEN 0 AND 1 AND {known(value)} IS NOT NULL)"


def points(pd: str) -> str:
    """Convert a probability of default to unclipped points on the published scale."""
    return f"(600 + 50 * log2(((1 - {pd}) / ({pd} + 1e-9) + 1e-9) / 19))"


def interpolate_deciles(values: str, first: int, last: int) -> str:
    """Interpolate deciles ``first`` to ``last`` of a sorted list using integer index arithmetic."""
    position = f"tenth * (len({values}) - 1)"
    low = f"{values}[{position} // 10 + 1]"
    high = f"{values}[({position} + 9) // 10 + 1]"
    return f"[{low} + ({high} - {low}) * ({position} % 10 / 10) FOR tenth IN range({first}, {last + 1})]"


def summary_stats(value: str) -> str:
    """Build aggregates for the mean, sample standard deviation, min, max and quartiles."""
    return f"""avg({value}) AS mean, stddev_samp({value}) AS std, min({value}) AS min_value,
        quantile_cont({value}, 0.25) AS q1, median({value}) AS median,
        quantile_cont({value}, 0.75) AS q3, max({value}) AS max_value"""


def correlation(x: str, y: str, flat_within: float) -> str:
    """Build a Pearson correlation aggregate over rows where both values are non-null.

    The result is null if the range of either column is at most ``flat_within``.
    """
    non_null_filter = f"FILTER ({x} + {y} IS NOT NULL)"
    both_vary = " AND ".join(
        f"max({v}) {non_null_filter} - min({v}) {non_null_filter} > {flat_within}"
        for v in (x, y)
    )
    return f"if({both_vary}, corr({x}, {y}), NULL)"


def histogram(source: str, group_by: str, value: str, bins: int) -> str:
    """Build a query for counts and densities in equal-width bins over each group's range."""
    return f"""
    SELECT {group_by}, bin::INTEGER AS bin, low + width * (bin - 1) / {bins} AS lo,
        low + width * bin / {bins} AS hi, count(*) FILTER (own = bin) AS n,
        n / (count(*) * width / {bins}) AS density
    FROM (
        SELECT *, if(top > bottom, bottom, bottom - 0.5) AS low,
            if(top > bottom, top - bottom, 1) AS width,
            least(1 + floor({bins} * ({value} - low) / width + 1e-9), {bins}) AS own,
            unnest(range(1, {bins + 1})) AS bin
        FROM (
            SELECT *, min({value}) OVER whole AS bottom, max({value}) OVER whole AS top
            FROM {source} WINDOW whole AS (PARTITION BY {group_by})
        )
    )
    GROUP BY {group_by}, bin, low, width"""


def psi_bins(source: str, group_by: str, value: str, period: str) -> str:
    """Build a query for the ten PSI terms per group and period, against the development sample."""
    return f"""
    WITH cuts AS (
        SELECT {group_by}, {interpolate_deciles("sorted", 1, 9)} AS edges
        FROM (
            SELECT {group_by}, list({value} ORDER BY {value}) AS sorted
            FROM {source} WHERE development GROUP BY 1
        )
    ), shares AS (
        SELECT {group_by}, span, bin::INTEGER AS bin, count(*) AS n, avg((own = bin)::INTEGER) AS share
        FROM (
            SELECT {group_by}, if(development, NULL, {period}) AS span,
                1 + len([e FOR e IN edges IF e <= {value}]) AS own, unnest(range(1, 11)) AS bin
            FROM {source} JOIN cuts USING ({group_by})
        )
        GROUP BY 1, 2, 3
    )
    SELECT {group_by}, later.span, later.n, bin, base.share AS base_share, later.share AS actual_share,
        (actual_share - base_share) * ln((actual_share + 1e-6) / (base_share + 1e-6)) AS psi_bin
    FROM shares later JOIN shares base USING ({group_by}, bin)
    WHERE later.span IS NOT NULL AND base.span IS NULL"""
