"""Exact quantiles and quantile binning for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory, and a sort would
shuffle them all. Instead, a first pass counts values in narrow range buckets, with minimal shuffle.
A second pass counts individual values only in the few buckets that contain a requested quantile.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    sqrt,
    var_pop,
)

from riskloom.functions.numbers import ColumnOrName, clip, nan_to_null, safe_divide
from riskloom.operators import skew
from riskloom.operators.running import add_running_totals, running_totals_with_window
from riskloom.session import materialize

# Values are bucketed by rounding to this many significant bits: 1,024 buckets per power of two.
RANGE_BITS = 11


@dataclass(frozen=True)
class Distribution:
    """A compact summary of each group's non-missing values with exact ``parts``-quantiles.

    ``runs`` has one row per run of adjacent values: its maximum ``value``, its count ``n``, the
    cumulative count ``through``, the group ``size``, and any extra aggregates. No quantile falls
    inside a run, so quantile bins can be aggregated from the runs instead of the source rows.
    """

    runs: DataFrame
    by: list[str]
    parts: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        value: ColumnOrName,
        parts: int,
        **extra_aggs: Column,
    ) -> Self:
        """Build the summary. Keys must be non-null; ``extra_aggs`` may reference ``value``."""
        by, bucket_keys = list(by), [*by, "_range"]
        values_df = _with_range_bucket(rows.withColumn("value", nan_to_null(value)))
        aggs = [
            agg.alias(name) for name, agg in {"n": count("value"), **extra_aggs}.items()
        ]
        is_mixed = (F.min("value") < F.max("value")).alias("_mixed")
        coarse_df = values_df.groupBy(*bucket_keys).agg(
            F.max("value").alias("value"), *aggs, is_mixed
        )
        # The bucket count per group is bounded by floating-point precision, not by the row count.
        buckets_df = materialize(
            running_totals_with_window(
                coarse_df.filter("n > 0"),
                by,
                ["value"],
                {"through": "n"},
                {"size": "n"},
            )
        )
        columns = [*by, "value", "n", "through", "size", *extra_aggs]
        needs_split = col("_mixed") & _contains_quantile(parts)
        offset = (col("through") - col("n")).alias("_before")
        to_split_df = skew.broadcast_if_small(
            buckets_df.filter(needs_split).select(*bucket_keys, offset, "n", "size")
        )
        if to_split_df.isEmpty():
            return cls(buckets_df.select(columns), by, parts)

        fine_df = (
            values_df.join(to_split_df, bucket_keys)
            .groupBy(*bucket_keys, "_before", "size", "value")
            .agg(*aggs)
        )
        if to_split_df.filter(col("n") > skew.HEAVY_GROUP_ROWS).isEmpty():
            cumulative_df = running_totals_with_window(
                fine_df, bucket_keys, ["value"], {"through": "n"}, {}
            )
        else:
            cumulative_df = add_running_totals(
                materialize(fine_df), bucket_keys, ["value"], {"through": "n"}
            )
        refined_df = cumulative_df.withColumn(
            "through", col("_before") + col("through")
        ).select(columns)
        return cls(
            materialize(
                buckets_df.filter(~needs_split).select(columns).union(refined_df)
            ),
            by,
            parts,
        )

    def quantile(self, index: int) -> Column:
        """Aggregate ``runs`` to the linearly interpolated quantile at ``index / parts``."""
        # Positions use integer arithmetic, so a quantile that falls on a value equals it exactly.
        position = f"(size - 1) * {index}"
        lower = f"min(if(through * {self.parts} > {position}, value, null))"
        upper = f"min(if((through - 1) * {self.parts} >= {position}, value, null))"
        weight = f"(max(size) - 1) * {index} % {self.parts} / {self.parts}"
        return expr(
            f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({weight}))"
        )

    def cuts(self) -> DataFrame:
        """Return each group's min (``least``), inner quantiles (``edges``) and max (``most``)."""
        return self.runs.groupBy(*self.by).agg(
            F.min("value").alias("least"),
            array(*map(self.quantile, range(1, self.parts))).alias("edges"),
            F.max("value").alias("most"),
        )


def quantile_by(
    rows: DataFrame, by: Sequence[str], value: ColumnOrName, q: Fraction
) -> DataFrame:
    """Compute the exact ``quantile`` at ``q`` for each group."""
    dist = Distribution.of(rows, by, value, q.denominator)
    return dist.runs.groupBy(*by).agg(dist.quantile(q.numerator).alias("quantile"))


def describe(rows: DataFrame, by: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Compute each group's count, mean, sample standard deviation, min, max and exact quartiles."""
    dist = Distribution.of(
        rows, by, value, 4, mean=avg("value"), variance=var_pop("value")
    )
    n, mean = col("n"), col("mean")
    means_df = dist.runs.groupBy(*by).agg(
        (F.sum(n * mean) / F.sum(n)).alias("group_mean")
    )
    sum_of_squares = F.sum(n * (col("variance") + (mean - col("group_mean")) ** 2))
    return (
        dist.runs.join(means_df, list(by))
        .groupBy(*by)
        .agg(
            F.sum(n).alias("n"),
            F.max("group_mean").alias("mean"),
            sqrt(safe_divide(sum_of_squares, F.sum(n) - 1)).alias("std"),
            F.min("value").alias("min_value"),
            dist.quantile(1).alias("q1"),
            dist.quantile(2).alias("median"),
            dist.quantile(3).alias("q3"),
            F.max("value").alias("max_value"),
        )
    )


def count_edges_below(value: str, edges: str, max_edges: int) -> Column:
    """Count the edges below the value, up to ``max_edges``: a right-closed bin index."""
    return _count_edges(value, edges, max_edges, "<")


def count_edges_at_or_below(value: str, edges: str, max_edges: int) -> Column:
    """Count the edges at or below the value, up to ``max_edges``: a left-closed bin index."""
    return _count_edges(value, edges, max_edges, "<=")


def distinct_edges() -> Column:
    """Return the deduplicated edges from ``Distribution.cuts``, including the min and max."""
    return array_distinct(concat(array("least"), "edges", array("most"))).alias("edges")


def _count_edges(value: str, edges: str, max_edges: int, comparison: str) -> Column:
    # Unroll the sum, because higher-order functions do not support whole-stage codegen.
    terms = (
        f"if(get(`{edges}`, {i}) {comparison} `{value}`, 1, 0)"
        for i in range(max_edges)
    )
    return expr(" + ".join(terms))


def _with_range_bucket(values_df: DataFrame) -> DataFrame:
    """Add an order-preserving bucket: the value rounded to its leading bits (Veltkamp split)."""
    # Clip to keep the product finite. Nulls get their own bucket below the lower bound.
    clipped_df = values_df.withColumn(
        "_range", coalesce(clip("value", -1e290, 1e290), lit(-1e291))
    )
    scaled = col("_range") * float(2 ** (53 - RANGE_BITS) + 1)
    return clipped_df.withColumn("_range", scaled - (scaled - col("_range")))


def _contains_quantile(parts: int) -> Column:
    """Check whether a run contains the min, the max or a value needed to compute a quantile."""
    last_index = f"least((through * {parts} - 1) div greatest(size - 1, 1), {parts})"
    return expr(f"(size - 1) * {last_index} > (through - n - 1) * {parts}")
