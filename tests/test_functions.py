"""Test the column expressions against exact arithmetic and Python date values."""

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, concat_ws, corr

from riskloom.functions import credit, dates, numbers, text
from riskloom.session import create_local_df
from tests.support import collect_sorted_rows


def evaluate(spark, expression, schema: str, *rows) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    df = create_local_df(
        spark, [(i, *row) for i, row in enumerate(rows)], f"at int, {schema}"
    )
    return [value for _, value in collect_sorted_rows(df.select("at", expression))]


@pytest.mark.parametrize("rounding", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_rounded_percent_avoids_double_rounding(spark, rounding):
    rng = random.Random(1)
    pairs = [
        (rng.randint(-900, 900), rng.choice([-800, 3, 32, 800, 1600]))
        for _ in range(300)
    ]
    # The first pair would give 0.01 if it were rounded to six decimal places beforehand.
    pairs += [(49_999_999_999, 10**15), (10**25, 3 * 10**24)]
    decimal_pairs = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in pairs
    ]
    percent = numbers.rounded_percent("a", "b", half_even=rounding == ROUND_HALF_EVEN)
    assert evaluate(
        spark, percent, "a decimal(28,2), b decimal(28,2)", *decimal_pairs
    ) == [
        (100 * numerator / denominator).quantize(Decimal("0.01"), rounding)
        for numerator, denominator in decimal_pairs
    ]


def test_ratios_are_null_for_zero_denominator_or_null_input(spark):
    ratios = array(numbers.safe_divide("a", "b"), numbers.rounded_percent("a", "b"))
    assert (
        evaluate(spark, ratios, "a long, b long", (1, 0), (None, 1), (1, None))
        == [[None, None]] * 3
    )


def test_clip_preserves_null(spark):
    assert evaluate(spark, numbers.clip("x", 0, 3), "x int", -1, 2, 9, None) == [
        0,
        2,
        3,
        None,
    ]


def test_fraction_to_count_avoids_floating_point_error(spark):
    assert math.floor(0.29 * 100) == 28
    assert evaluate(
        spark, numbers.fraction_to_count("n", 0.29), "n long", 100, 10**12
    ) == [29, 29 * 10**10]
    assert evaluate(
        spark, numbers.fraction_to_count("n", 0.3, nearest=True), "n long", 4, 5, 15
    ) == [1, 2, 5]


def test_random_draws_are_uniform_and_independent(spark):
    draws = spark.range(20_000).select(
        *(numbers.draw(name, 1, "id").alias(name) for name in "ab")
    )
    low, high, mean, correlation = draws.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert 0 <= low < high < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03


def test_parse_number_accepts_only_plain_decimals(spark):
    invalid = [
        None,
        "",
        "?",
        "N/D",
        "310000,50",
        "1e5",
        "NaN",
        "+5",
        ".5",
        "5.",
        "5\n",
        "1 2",
    ]
    parsed = evaluate(
        spark, text.parse_number("x"), "x string", " -12.50 ", "007", *invalid
    )
    assert parsed == [-12.5, 7.0] + [None] * len(invalid)


def test_parse_iso_timestamp_defaults_to_utc(spark):
    equivalent = (
        "2025-01-01 02:00:00",
        "2025-01-01T02:00:00.000Z",
        "2024-12-31T21:00:00-05:00",
    )
    invalid = (
        "2025-02-30 10:00:00",
        "2025-01-01",
        "2025-01-01 24:00:00",
        "0000-01-01 00:00:00",
    )
    parsed = evaluate(
        spark, text.parse_iso_timestamp("x"), "x string", *equivalent, *invalid
    )
    assert parsed == [datetime(2025, 1, 1, 2)] * 3 + [None] * 4


def test_parse_day_first_timestamp(spark):
    rows = (
        ("29/2/2024", "23:59:59"),
        ("01/02/2024", "00:00:00"),
        ("29/2/2025", "10:00:00"),
    )
    parsed = evaluate(
        spark, text.parse_day_first_timestamp("d", "t"), "d string, t string", *rows
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), datetime(2024, 2, 1), None]


@pytest.mark.parametrize(
    "span, expected",
    [
        (["2024"], [True, True, False]),
        (["2024-02"], [True, False, False]),
        (["2024-03-01", "2025-01-01"], [False, True, True]),
    ],
)
def test_in_utc_range_accepts_partial_dates(spark, span, expected):
    timestamps = "2024-02-29 23:59:59", "2024-03-01 00:00:00", "2025-01-01 00:00:00"
    in_range = dates.in_utc_range(text.parse_iso_timestamp("x"), *span)
    assert evaluate(spark, in_range, "x string", *timestamps) == expected


def test_period_arithmetic_handles_year_boundaries(spark):
    assert evaluate(spark, dates.shift_period("p", 1), "p int", 202412, 202501) == [
        202501,
        202502,
    ]
    assert evaluate(spark, dates.period_end("p"), "p int", 202402) == [
        date(2024, 2, 29)
    ]
    assert dates.last_closed_period(date(2025, 1, 31)) == 202412


def test_scores_are_clipped_and_truncated(spark):
    scores = evaluate(
        spark, credit.credit_score("pd"), "pd double", 0.0, 0.043, 0.05, 1.0, None
    )
    assert scores == [850, 611, 599, 300, None]


def test_risk_segments_and_decisions_use_separate_thresholds(spark):
    labels = concat_ws(" ", credit.risk_segment("s"), credit.decision("s"))
    assert evaluate(spark, labels, "s int", 549, 550, 600, 620, 700) == [
        "ALTO RECHAZAR",
        "SUBPRIME REVISAR",
        "SUBPRIME APROBAR",
        "NEAR_PRIME APROBAR",
        "BAJO APROBAR",
    ]


def test_top_quality_bands_have_exclusive_lower_bounds(spark):
    assert evaluate(spark, credit.ks_band("x"), "x double", 0.2, 0.5, 0.51) == [
        "acceptable",
        "very good",
        "excellent",
    ]
    assert evaluate(spark, credit.gini_band("x"), "x double", 0.29, 0.75) == [
        "unacceptable",
        "good",
    ]
