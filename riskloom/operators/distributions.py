"""Histograms, correlations and standardisation of numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    var_pop,
    when,
)

from riskloom.functions.numbers import clip, finite_or_null, nan_to_null, safe_divide
from riskloom.operators.reshape import melt
from riskloom.operators.skew import broadcast_if_small
from riskloom.session import materialize

# Prevents floating-point error from pushing a value on a bin's lower edge into the previous bin.
EDGE_EPSILON = 1e-9


def histogram(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, num_bins: int
) -> DataFrame:
    """Compute counts and densities in equal-width bins over each group's range, keeping empty bins.

    A constant group uses a range of width 1 centred on its value.
    """
    group_cols = list(group_cols)
    non_null_df = rows.select(
        *group_cols, nan_to_null(value_col).alias("value")
    ).dropna(subset="value")
    min_value = F.min("value")
    max_value = F.max("value")
    ranges_df = non_null_df.groupBy(*group_cols).agg(
        when(min_value < max_value, min_value)
        .otherwise(min_value - 0.5)
        .alias("start"),
        when(min_value < max_value, max_value - min_value).otherwise(1.0).alias("span"),
        count("*").alias("size"),
    )
    ranges_df = broadcast_if_small(materialize(ranges_df))
    start = col("start")
    span = col("span")
    bin_number = col("bin")
    unclipped_bin = floor(num_bins * (col("value") - start) / span + EDGE_EPSILON) + 1
    counts_df = (
        non_null_df.join(ranges_df, group_cols)
        .groupBy(
            *group_cols, least(unclipped_bin, lit(num_bins)).cast("int").alias("bin")
        )
        .count()
    )
    n = coalesce("count", lit(0))
    return (
        ranges_df.withColumn("bin", explode(sequence(lit(1), lit(num_bins))))
        .join(counts_df, [*group_cols, "bin"], "left")
        .select(
            *group_cols,
            bin_number,
            (start + span * (bin_number - 1) / num_bins).alias("lo"),
            (start + span * bin_number / num_bins).alias("hi"),
            n.alias("n"),
            safe_divide(n, col("size") * span / num_bins).alias("density"),
        )
    )


def correlations(
    rows: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    tolerance: float = 0.0,
) -> DataFrame:
    """Compute the Pearson correlation of each column pair, using pairwise-complete rows.

    The correlation is null if either column's range over those rows is at most ``tolerance``.
    Column names within each pair are sorted by code point.
    """
    names = sorted(columns)
    index_pairs_sql = ", ".join(
        f"struct({a}, {b})" for a, b in combinations(range(len(names)), 2)
    )
    pairs_df = rows.select(
        *group_cols, array(*map(nan_to_null, names)).alias("values")
    ).select("*", inline(expr(f"array({index_pairs_sql})")).alias("a", "b"))
    first = col("values")[col("a")]
    second = col("values")[col("b")]
    x = when(second.isNotNull(), first)
    y = when(first.isNotNull(), second)
    return (
        pairs_df.groupBy(*group_cols, "a", "b")
        .agg(count(x).alias("n"), pearson(x, y, tolerance).alias("correlation"))
        .withColumns({side: lit(names)[col(side)] for side in "ab"})
    )


def pearson(x: Column, y: Column, tolerance: float = 0.0) -> Column:
    """Return an aggregate for the Pearson correlation of two columns with nulls in the same rows.

    The result is null if either column's range is at most ``tolerance``.
    """
    both_vary = (F.max(x) - F.min(x) > tolerance) & (F.max(y) - F.min(y) > tolerance)
    stddev_product = sqrt(var_pop(x)) * sqrt(var_pop(y))
    return when(
        both_vary, clip(safe_divide(covar_pop(x, y), stddev_product), -1.0, 1.0)
    )


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return the correlation matrix of columns with no missing values; undefined entries are 0."""
    matrix = np.eye(len(columns))
    for pair in correlations(rows, columns).take(len(columns) ** 2):
        a = columns.index(pair.a)
        b = columns.index(pair.b)
        matrix[a, b] = matrix[b, a] = pair.correlation or 0.0
    return matrix


@dataclass(frozen=True)
class Standardiser:
    """Z-score scaler holding per-column means and population standard deviations.

    ``rows`` is the row count at fit time. A standard deviation of 0 marks a constant column.
    """

    columns: list[str]
    means: list[float]
    deviations: list[float]
    rows: int

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> Self:
        """Compute statistics for all columns in one pass, ignoring null and non-finite values."""
        value = finite_or_null("value")
        stats_df = (
            melt(rows, columns, "name")
            .groupBy("name")
            .agg(
                coalesce(avg(value), lit(0.0)),
                when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0),
                count("*"),
            )
        )
        stats_by_column = {name: stats for name, *stats in stats_df.collect()}
        means, stddevs, counts = zip(
            *(stats_by_column.get(name, (0.0, 0.0, 0)) for name in columns)
        )
        return cls(list(columns), list(means), list(stddevs), counts[0])

    def scores(self) -> list[Column]:
        """Return a z-score expression per column. Constants and missing values map to 0, the mean."""
        return [
            coalesce(
                (finite_or_null(name) - mean) * (1 / stddev if stddev else 0.0),
                lit(0.0),
            )
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        ]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Return the DataFrame with the fitted columns replaced by their z-scores."""
        return rows.withColumns(dict(zip(self.columns, self.scores())))
