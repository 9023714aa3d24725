"""Exact running totals and ranks within groups of any size.

A window sorts each group in one task, which fails for a master loan with billions of payments or
for "all scores of one model". Such groups are range-partitioned into ordered slices instead. Each
slice is accumulated independently, then offset by the totals of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    rank,
    spark_partition_id,
    struct,
)

from riskloom.functions.numbers import ColumnOrName
from riskloom.operators.skew import SkewedKeys, skew_aware_join
from riskloom.session import materialize


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    running: Mapping[str, ColumnOrName],
    overall: Mapping[str, ColumnOrName] | None = None,
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Add cumulative sums including the current row (``running``) and group totals (``overall``).

    ``order`` must be unique within each group. As in SQL, nulls are ignored, an all-null sum is
    null, and null keys form a group. Pass ``heavy`` if the skewed keys are already known.
    """
    overall = overall or {}
    heavy = SkewedKeys.find(df, by) if heavy is None else heavy
    if not heavy:
        return running_totals_with_window(df, by, order, running, overall)
    regular_df, skewed_df = heavy.split(df)
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    sliced_df = materialize(
        skewed_df.repartitionByRange(*by, *order).withColumn(
            "_part", spark_partition_id()
        )
    )
    totals_df = add_running_totals_by_slice(
        sliced_df, by, col("_part"), order, running, overall
    ).drop("_part")
    return running_totals_with_window(
        regular_df, by, order, running, overall
    ).unionByName(totals_df)


def add_ranks(
    df: DataFrame, by: Sequence[str], value: str, descending: bool = False
) -> DataFrame:
    """Add each row's ``rank`` by ``value`` within its group, and the ``group_size``.

    As with SQL ``RANK``, ties share a rank and leave a gap. Nulls sort last.
    """
    order = desc_nulls_last(value) if descending else asc_nulls_last(value)
    if not SkewedKeys.find(df, by):
        group_window = Window.partitionBy(*by)
        return df.withColumns(
            {
                "rank": rank().over(group_window.orderBy(order)).cast("long"),
                "group_size": count("*").over(group_window),
            }
        )
    # A single value can itself be heavily skewed, so rank the distinct values and join back.
    join_key = struct(*by, value).alias("_tie")
    counts_df = materialize(df.groupBy(*by, value).count())
    cumulative_df = add_running_totals(
        counts_df, by, [order], {"through": "count"}, {"group_size": "count"}
    )
    ranks_df = cumulative_df.select(
        join_key, (col("through") - col("count") + 1).alias("rank"), "group_size"
    )
    return skew_aware_join(df.select("*", join_key), ranks_df, ["_tie"]).drop("_tie")


def add_running_totals_by_slice(
    df: DataFrame,
    by: Sequence[str],
    slice_no: Column,
    order: Sequence[ColumnOrName],
    running: Mapping[str, ColumnOrName],
    overall: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add running totals over the given slices; ``slice_no`` must not decrease along ``order``."""
    # Structs compare null fields as equal, which makes the join on the group key null-safe.
    df = df.withColumns({"_group": struct(*by), "_slice": slice_no})
    slice_sums_df = df.groupBy("_group", "_slice").agg(
        *(F.sum(value).alias(name) for name, value in {**running, **overall}.items())
    )
    slice_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = slice_sums_df.select(
        "_group",
        "_slice",
        struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in running)
        ).alias("_carried"),
        *(F.sum(name).over(group_window).alias(name) for name in overall),
    )
    joined_df = df.join(offsets_df, ["_group", "_slice"])
    local_totals_df = running_totals_with_window(
        joined_df, ["_group", "_slice"], order, running, {}
    )
    offset = col("_carried")
    return local_totals_df.withColumns(
        {
            name: coalesce(offset[name] + col(name), offset[name], name)
            for name in running
        }
    ).drop("_group", "_slice", "_carried")


def running_totals_with_window(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    running: Mapping[str, ColumnOrName],
    overall: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add running totals using a plain window. Each group must fit in a single task."""
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in running.items()}
        | {name: F.sum(value).over(group_window) for name, value in overall.items()}
    )
