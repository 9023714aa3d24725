"""Population stability index (PSI) for measuring distribution drift from a fixed baseline."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, log, struct, transform, when

from riskloom.functions.numbers import ColumnOrName, array_sum, nan_to_null
from riskloom.operators.quantiles import Distribution, count_edges_at_or_below
from riskloom.operators.skew import broadcast_if_small

# The epsilon keeps the log finite for empty bins; bounded baselines use MIN_SHARE for zero shares.
SHARE_EPSILON = 1e-6
MIN_SHARE = 1e-9


@dataclass(frozen=True)
class BaselineDistribution:
    """The exact quantile ``edges`` and per-bin ``base_shares`` of each group in a baseline sample.

    The outer bins are open-ended. With ``bounded`` they end at the baseline's min and max, so
    out-of-range values count towards the total but are not assigned to a bin.
    """

    groups: DataFrame
    by: list[str]
    bins: int
    bounded: bool

    @classmethod
    def fit(
        cls,
        baseline_df: DataFrame,
        by: Sequence[str],
        value: ColumnOrName,
        bins: int = 10,
        bounded: bool = False,
    ) -> Self:
        """Compute quantile bin edges and bin shares for each group in the baseline."""
        by = list(by)
        dist = Distribution.of(baseline_df, by, value, bins)
        edges_df = broadcast_if_small(dist.cuts())
        shares_df = (
            dist.runs.join(edges_df, by)
            .withColumn("bin", count_edges_at_or_below("value", "edges", bins - 1))
            .groupBy(*by)
            .agg(_bin_shares("n", bins).alias("base_shares"))
        )
        return cls(broadcast_if_small(shares_df.join(edges_df, by)), by, bins, bounded)

    def compare(
        self, df: DataFrame, segment_by: Sequence[str], value: ColumnOrName
    ) -> DataFrame:
        """Compute the count ``n``, ``psi`` and per-bin terms (``bins``) by group and segment.

        ``df`` may be a streaming DataFrame. Groups without a baseline are dropped.
        """
        bin_index = count_edges_at_or_below("value", "edges", self.bins - 1)
        if self.bounded:
            in_range = col("value").between(col("least") - 1e-9, col("most") + 1e-9)
            bin_index = when(in_range, bin_index)
        observed_df = (
            df.withColumn("value", nan_to_null(value))
            .filter(col("value").isNotNull())
            .join(self.groups, self.by)
            .withColumn("bin", bin_index)
            .groupBy(*self.by, *segment_by)
            .agg(count("*").alias("n"), _bin_shares("1", self.bins).alias("shares"))
        )
        return (
            observed_df.join(self.groups, self.by)
            .select(
                *self.by,
                *segment_by,
                "n",
                transform("shares", self._term).alias("bins"),
            )
            .withColumn("psi", array_sum("bins.psi_bin"))
        )

    def _term(self, actual: Column, bin_index: Column) -> Column:
        expected = col("base_shares")[bin_index]
        if self.bounded:
            actual, expected = (
                when(s == 0, MIN_SHARE).otherwise(s) for s in (actual, expected)
            )
        eps = 0.0 if self.bounded else SHARE_EPSILON
        return struct(
            (bin_index + 1).alias("bin"),
            expected.alias("base_share"),
            actual.alias("actual_share"),
            ((actual - expected) * log((actual + eps) / (expected + eps))).alias(
                "psi_bin"
            ),
        )


def _bin_shares(weight: str, bins: int) -> Column:
    shares = (f"sum(if(bin = {i}, {weight}, 0)) / sum({weight})" for i in range(bins))
    return expr(f"array({', '.join(shares)})")
