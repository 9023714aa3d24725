"""Feature binning, weight of evidence (WoE) encoding and information value (IV) ranking."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    first,
    get,
    greatest,
    lit,
    log,
)

from riskloom.functions.credit import IV_STRENGTHS, is_labelled
from riskloom.functions.numbers import band, case_when, nan_to_null, safe_divide
from riskloom.operators.quantiles import Distribution, distinct_edges, count_edges_below
from riskloom.operators.reshape import melt
from riskloom.plans.applicants.features import FEATURES, LABEL
from riskloom.session import create_local_df


def woe_bins(
    prepared: DataFrame,
    features: Sequence[str] = FEATURES,
    bins: int = 10,
    guard: float = 1e-6,
    goods_over_bads: bool = False,
) -> DataFrame:
    """Compute the WoE and IV contribution of each quantile bin, for all features in one scan.

    Bins are (lo, hi], and the first also includes lo. Equal values share a bin, so ties reduce the
    bin count. WoE is positive where bads are over-represented; ``goods_over_bads`` flips the sign.
    ``guard`` is a smoothing term added to both class shares to keep WoE finite.
    """
    return woe_bins_with_edges(prepared, features, bins, guard, goods_over_bads).drop(
        "edges"
    )


def woe_bins_with_edges(
    prepared: DataFrame,
    features: Sequence[str] = FEATURES,
    bins: int = 10,
    guard: float = 1e-6,
    goods_over_bads: bool = False,
) -> DataFrame:
    """Compute ``woe_bins`` plus each feature's ``edges`` array, including edges of empty bins."""
    distribution = _build_labelled_distribution(prepared, features, bins)
    # Small enough to broadcast: one row per feature.
    edges = broadcast(distribution.cuts().select("feature", distinct_edges()))
    bin_no = col("bin")
    binned = (
        distribution.runs.join(edges, "feature")
        .withColumn("bin", greatest(count_edges_below("value", "edges", bins), lit(1)))
        .groupBy("feature", "bin")
        .agg(
            F.min(get("edges", bin_no - 1)).alias("lo"),
            F.min(coalesce(get("edges", bin_no), "value")).alias("hi"),
            first("edges").alias("edges"),
            F.sum("bads").alias("events"),
            F.sum(col("n") - col("bads")).alias("non_events"),
            (F.sum("bads") / F.sum("n")).alias("default_rate"),
        )
    )
    window = Window.partitionBy("feature")
    shares = [
        safe_divide(name, F.sum(name).over(window)) for name in ("events", "non_events")
    ]
    numerator, denominator = reversed(shares) if goods_over_bads else shares
    woe = log((numerator + guard) / (denominator + guard))
    return binned.withColumns(
        {"woe": woe, "iv_contribution": (numerator - denominator) * woe}
    )


def rank_by_information_value(
    bins: DataFrame,
    features: Sequence[str] = FEATURES,
    strengths: Sequence[tuple[float | None, str]] = IV_STRENGTHS,
    top_n: int = 4,
    iv_threshold: float = 0.05,
) -> DataFrame:
    """Rank features by their total IV in a bin table. A feature without bins has an IV of 0."""
    totals = dict(bins.groupBy("feature").sum("iv_contribution").collect())
    feature_iv = {name: totals.get(name) or 0.0 for name in features}
    sorted_features = sorted(features, key=lambda name: (-feature_iv[name], name))
    rows = [
        (name, feature_iv[name], rank)
        for rank, name in enumerate(sorted_features, start=1)
    ]
    ranked = create_local_df(
        bins.sparkSession, rows, "feature string, iv double, iv_rank int"
    )
    is_shortlisted = (col("iv") > iv_threshold) & (col("iv_rank") <= top_n)
    return ranked.withColumns(
        {"strength": band("iv", strengths), "shortlisted": is_shortlisted}
    )


def encode(
    prepared: DataFrame, bins: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``woe_<feature>`` columns from a bin table, using CASE expressions instead of a join.

    Out-of-range values fall into the first or last bin. Missing values and empty bins encode as 0.
    """
    # Safe to collect: the bin table is the fitted model, with only a few rows per feature.
    bin_rows = sorted(
        bins.select("feature", "bin", "lo", "hi", "woe").dropna().collect()
    )

    def build_woe_expr(name: str) -> Column:
        value = nan_to_null(name)
        feature_bins = [row for row in bin_rows if row.feature == name]
        cases = [(value.isNull(), 0.0)]
        for row, next_row in pairwise(feature_bins):
            cases.append((value <= row.hi, row.woe))
            if next_row.lo > row.hi:
                cases.append((value <= next_row.lo, 0.0))
        return case_when(
            *cases, otherwise=feature_bins[-1].woe if feature_bins else 0.0
        )

    return prepared.withColumns(
        {f"woe_{name}": build_woe_expr(name) for name in features}
    )


def fit_supervised_bins(
    prepared: DataFrame,
    features: Sequence[str] = FEATURES,
    max_bins: int = 10,
    num_quantiles: int = 100,
) -> DataFrame:
    """Fit (lo, hi] bins that separate goods from bads, using decision tree splits per feature.

    Spark first aggregates each feature into at most about ``2 * num_quantiles`` pre-bins, with
    boundaries close to each quantile and exactly at the deciles. These are the candidate splits.
    """
    ranked_runs = _build_labelled_distribution(prepared, features, parts=10).runs

    def count_quantiles_before(position: Column) -> Column:
        return ceil(position * num_quantiles / greatest(col("size") - 1, lit(1)))

    runs = ranked_runs.groupBy(
        "feature",
        count_quantiles_before(col("through") - col("n")),
        count_quantiles_before(col("through")),
    ).agg(
        F.max("value").alias("hi"), F.sum("n").alias("n"), F.sum("bads").alias("events")
    )

    def fit_feature_bins(feature_runs: pd.DataFrame) -> pd.DataFrame:
        return _grow_bins(feature_runs.sort_values("hi"), max_bins)

    schema = "feature string, bin int, lo double, hi double, n bigint, events bigint"
    return (
        runs.select("feature", "hi", "n", "events")
        .groupBy("feature")
        .applyInPandas(fit_feature_bins, schema)
        .withColumn("default_rate", safe_divide("events", "n"))
    )


def _build_labelled_distribution(
    prepared: DataFrame, features: Sequence[str], parts: int
) -> Distribution:
    melted = melt(prepared.where(is_labelled()), features, "feature", keep=[LABEL])
    return Distribution.of(melted, ["feature"], "value", parts, bads=F.sum(LABEL))


def _grow_bins(runs: pd.DataFrame, max_bins: int) -> pd.DataFrame:
    """Greedily split the sorted pre-bins in ``runs`` by the largest decrease in Gini impurity."""
    cum_rows, cum_events = (
        np.append(0, runs[name].cumsum()) for name in ("n", "events")
    )

    def impurity(start: int, end: int) -> float:
        n = int(cum_rows[end] - cum_rows[start])
        events = int(cum_events[end] - cum_events[start])
        return events * (n - events) / n

    bounds = [0, len(runs)]
    while len(bounds) <= max_bins:
        candidates = [
            (impurity(start, end) - impurity(start, cut) - impurity(cut, end), cut)
            for start, end in pairwise(bounds)
            for cut in range(start + 1, end)
        ]
        gain, cut = max(candidates, default=(0.0, None))
        if gain <= 1e-12:
            break
        bounds = sorted([*bounds, cut])
    edges = runs["hi"].to_numpy()[np.array(bounds[1:-1], dtype=int) - 1]
    return pd.DataFrame(
        {
            "feature": runs["feature"].iloc[0],
            "bin": range(1, len(bounds)),
            "lo": [np.nan, *edges],
            "hi": [*edges, np.nan],
            "n": np.diff(cum_rows[bounds]),
            "events": np.diff(cum_events[bounds]),
        }
    )
