"""Null-safe arithmetic, exact rounding and deterministic random numbers."""

import operator
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    exp,
    lit,
    log,
    nanvl,
    nullif,
    shiftrightunsigned,
    signum,
    try_divide,
    when,
    xxhash64,
)

ColumnOrName = Column | str

MONEY = "decimal(28,2)"


def column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null so that aggregates skip it."""
    return nanvl(column(value).cast("double"), lit(None).cast("double"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN and infinite values with null."""
    number = column(value).cast("double")
    return when(F.abs(number) < float("inf"), number)


def clip(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = clipped = column(value)
    if high is not None:
        clipped = when(value > high, high).otherwise(clipped)
    if low is not None:
        clipped = when(value < low, low).otherwise(clipped)
    return clipped


def sum_columns(cols: Iterable[ColumnOrName]) -> Column:
    """Sum columns row-wise, returning null if any is null."""
    return reduce(operator.add, map(column, cols))


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array of doubles in element order."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def null_to_false(condition: Column) -> Column:
    """Replace null with false in a boolean column."""
    return coalesce(condition, lit(False))


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for all money totals, replacing null with 0."""
    return coalesce(column(amount), lit(0)).cast(MONEY)


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum amounts over the rows matching ``where``, returning 0 if there are none."""
    return to_money(F.sum(amount if where is None else when(where, column(amount))))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def divide_if_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return when(column(denominator) > 0, safe_divide(numerator, denominator))


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning 0 if the denominator is zero or either input is null."""
    return coalesce(safe_divide(numerator, denominator), lit(0.0))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return an unrounded percentage, or null if the total is zero."""
    return safe_divide(column(part) * 100, total)


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    places: int,
    half_even: bool = False,
) -> Column:
    """Divide integers or decimals with exact rounding, returning null if the denominator is zero.

    Spark's decimal division already rounds, to six places for wide types, so rounding again can
    change the last digit. Using the integer division remainder avoids this double rounding.
    """
    numerator = column(numerator)
    denominator = column(denominator)
    dividend = F.abs(numerator) * 10**places
    divisor = nullif(F.abs(denominator), lit(0))
    quotient = call_function("div", dividend, divisor)
    excess = (dividend % divisor) * 2 - divisor
    round_up = (
        (excess > 0) | ((excess == 0) & (quotient % 2 == 1))
        if half_even
        else excess >= 0
    )
    sign = (signum(numerator) * signum(denominator)).cast("long")
    unscaled_value = (sign * (quotient + round_up.cast("long"))).cast("decimal(20,0)")
    return (unscaled_value / 10**places).cast(f"decimal(18,{places})")


def rounded_percent(
    part: ColumnOrName, total: ColumnOrName, places: int = 2, half_even: bool = False
) -> Column:
    """Return an exactly rounded percentage, or null if the total is zero."""
    return rounded_ratio(column(part) * 100, total, places, half_even)


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two row counts without overflow, for comparing fractions exactly."""
    return column(left).cast("decimal(16,0)") * column(right).cast("decimal(16,0)")


def fraction_to_count(
    count: ColumnOrName, fraction: float | Fraction, nearest: bool = False
) -> Column:
    """Return ``floor(fraction * count)``, or the nearest integer, without floating-point error."""
    rational = Fraction(fraction).limit_denominator(100_000)
    dividend = column(count).cast("long") * (2 * rational.numerator)
    if nearest:
        dividend += rational.denominator
    return call_function("div", dividend, lit(2 * rational.denominator))


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-column(log_odds)))


def logit(probability: ColumnOrName) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    probability = column(probability)
    return log(probability / (1 - probability))


def draw(salt: str, seed: int, *key_cols: ColumnOrName) -> Column:
    """Hash a row's key columns to a uniform value in [0, 1), deterministic across task retries.

    Different salts produce independent values.
    """
    row_hash = xxhash64(lit(f"{salt}:{seed}"), *key_cols)
    return shiftrightunsigned(row_hash, 11) / float(2**53)


def case_when(*rules: tuple[Column, object], otherwise: object = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule."""
    case_expr = when(*rules[0])
    for rule in rules[1:]:
        case_expr = case_expr.when(*rule)
    return case_expr.otherwise(otherwise)


def band(value: ColumnOrName, bands: Sequence[tuple[float | None, object]]) -> Column:
    """Bin a value using ascending ``(lower bound, label)`` pairs; ``None`` means no lower bound.

    Nulls and values below the lowest bound get a null label.
    """
    value = column(value)
    rules = [
        (value.isNotNull() if lower is None else value >= lower, label)
        for lower, label in bands
    ]
    return case_when(*reversed(rules))
