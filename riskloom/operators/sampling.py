"""Deterministic random splits and samples with exact sizes.

A row's random sort key depends only on its ID and the seed, never on row order or partitioning, so
task retries and reruns give the same result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit, when

from riskloom.functions.numbers import draw, fraction_to_count
from riskloom.operators.running import add_running_totals, add_running_totals_by_slice

# Sort keys are uniform, so equal-width buckets split any stratum evenly without scanning the data.
NUM_HASH_BUCKETS = 2**14


def shuffle(df: DataFrame, strata: Sequence[str], id_col: str, seed: int) -> DataFrame:
    """Number each stratum's rows in random order: ``place`` runs from 1 to ``stratum_size``."""
    keyed_df = df.withColumn("_lot", draw("shuffle", seed, id_col))
    return add_running_totals_by_slice(
        keyed_df,
        by=strata,
        slice_no=floor(col("_lot") * NUM_HASH_BUCKETS),
        order=["_lot", id_col],
        running={"place": lit(1)},
        overall={"stratum_size": lit(1)},
    ).drop("_lot")


def stratified_split(
    df: DataFrame,
    label: str,
    id_col: str,
    seed: int,
    test_fraction: float = 0.3,
    folds: int = 5,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and, for training rows, a 1-based ``fold``.

    For each label, the test count is ``test_fraction`` of its rows rounded to the nearest integer,
    and fold sizes differ by at most one. ``sampleBy`` and ``randomSplit`` only match on average.
    """
    train_rank = col("place") - fraction_to_count(
        "stratum_size", test_fraction, nearest=True
    )
    return shuffle(df, [label], id_col, seed).select(
        *df.columns,
        when(train_rank > 0, "train").otherwise("test").alias("split"),
        when(train_rank > 0, (train_rank - 1) % folds + 1).cast("int").alias("fold"),
    )


def random_sample(df: DataFrame, id_col: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or all if fewer. Each task keeps only its top ``size`` rows."""
    return df.orderBy(draw("sample", seed, id_col), id_col).limit(size)


def systematic_sample(
    df: DataFrame, by: Sequence[str], order: Sequence[str], size: int
) -> DataFrame:
    """Sample ``size`` evenly spaced rows per group, from first to last, or all if fewer."""
    ranked_df = add_running_totals(df, by, order, {"_place": lit(1)}, {"_rows": lit(1)})
    positions = (
        expr(f"(_rows - 1) * {step} div {max(size - 1, 1)} + 1") for step in range(size)
    )
    return ranked_df.filter(col("_place").isin(*positions)).drop("_place", "_rows")
