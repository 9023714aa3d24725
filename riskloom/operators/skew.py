"""Skewed key detection and skew-aware joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from riskloom.session import materialize

HEAVY_GROUP_ROWS = 100_000
MAX_LISTED_GROUPS = 5_000
MAX_BROADCAST_ROWS = 50_000


@dataclass(frozen=True)
class SkewedKeys:
    """The hashes of all keys with more than ``HEAVY_GROUP_ROWS`` rows.

    A small set is collected to the driver for use in a plain filter; a large one stays in a
    materialized DataFrame. Hashes only choose between two exact code paths and never alter results.
    """

    by: tuple[str, ...]
    hashes: tuple[int, ...] | DataFrame

    @classmethod
    def find(cls, rows: DataFrame, by: Sequence[str]) -> Self:
        """Detect skewed keys by counting rows per key hash."""
        counts_df = rows.groupBy(xxhash64(*by).alias("_hash")).count()
        skewed_df = counts_df.filter(col("count") > HEAVY_GROUP_ROWS).select("_hash")
        hashes = tuple(row[0] for row in skewed_df.take(MAX_LISTED_GROUPS + 1))
        return cls(
            tuple(by),
            hashes if len(hashes) <= MAX_LISTED_GROUPS else materialize(skewed_df),
        )

    def __bool__(self) -> bool:
        return not self.are_few or bool(self.hashes)

    @property
    def are_few(self) -> bool:
        """Whether there are at most ``MAX_LISTED_GROUPS`` skewed keys."""
        return isinstance(self.hashes, tuple)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by key into non-skewed and skewed DataFrames."""
        if self.are_few:
            is_skewed = xxhash64(*self.by).isin(*self.hashes)
            return rows.filter(~is_skewed), rows.filter(is_skewed)
        is_skewed = xxhash64(*self.by) == col("_hash")
        return rows.join(self.hashes, is_skewed, "anti"), rows.join(
            self.hashes, is_skewed, "semi"
        )


def skew_aware_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Inner- or left-join a possibly skewed fact table to a dimension with one row per key.

    Adaptive query execution (AQE) cannot split a skewed join whose other side is an aggregate. With
    few skewed keys, their dimension rows are broadcast to avoid shuffling the matching facts. With
    many, the dimension is materialized so that AQE can split the join. Pass ``heavy`` if the skewed
    keys are already known or cheaper to detect upstream.
    """
    on = list(on)
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    if any(fact_df.schema[key].dataType != dim_df.schema[key].dataType for key in on):
        raise TypeError(f"the keys {on} must have the same types on both sides")
    heavy = SkewedKeys.find(fact_df, on) if heavy is None else heavy
    if not heavy:
        return fact_df.join(dim_df, on, how)
    if not heavy.are_few:
        return fact_df.join(materialize(dim_df), on, how)
    regular_fact_df, skewed_fact_df = heavy.split(fact_df)
    _, skewed_dim_df = heavy.split(dim_df)
    skewed_joined_df = skewed_fact_df.join(broadcast(skewed_dim_df), on, how)
    return regular_fact_df.join(dim_df, on, how).unionByName(skewed_joined_df)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    head = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))
