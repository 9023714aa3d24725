"""Test generic operators against brute-force results on the regular and skewed-key code paths."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col, lit, when

from riskloom.operators import clustering, neighbours, ranking, skew
from riskloom.operators.logistic import fit_coefficients
from riskloom.operators.quantiles import Distribution, quantile_by
from riskloom.operators.running import add_running_totals
from riskloom.operators.sampling import random_sample, stratified_split
from riskloom.operators.stability import BaselineDistribution
from riskloom.session import create_local_df
from tests.counting import assert_max_jobs
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    collect_sorted_rows,
    exact_silhouette,
)


@pytest.fixture(params=["plain", "heavy"])
def either_path(request):
    if request.param == "heavy":
        request.getfixturevalue("every_group_is_heavy")


def make_skewed_rows(spark):
    rng = random.Random(3)
    keys = [None] * 20 + [1] * 40 + list(range(2, 60))
    rows = [
        (rng.choice(keys), pos, rng.choice([None, None, -2, 5])) for pos in range(400)
    ]
    rows += [(1, -pos, None) for pos in range(1, 80)]
    return rows, create_local_df(
        spark, rows, "key int, at int, amount int"
    ).repartition(5)


def test_running_totals(spark, either_path):
    rows, df = make_skewed_rows(spark)
    expected = {}
    for key in {row[0] for row in rows}:
        positions, amounts = zip(*sorted(row[1:] for row in rows if row[0] == key))
        sums = list(
            accumulate(amounts, lambda acc, x: acc if x is None else (acc or 0) + x)
        )
        expected |= {
            pos: (running_sum, sums[-1]) for pos, running_sum in zip(positions, sums)
        }
    totals = add_running_totals(
        df, ["key"], ["at"], {"so_far": "amount"}, {"all": "amount"}
    )
    assert collect_sorted_rows(totals.select("at", "so_far", "all")) == [
        (pos, *expected[pos]) for pos in sorted(expected)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_regular_join(spark, every_group_is_heavy, how):
    _, facts = make_skewed_rows(spark)
    lookup = create_local_df(
        spark,
        [(key, str(key)) for key in (None, *range(1, 40))],
        "key int, name string",
    )
    assert_same_rows(
        skew.skew_aware_join(facts, lookup, ["key"], how),
        facts.join(lookup, "key", how),
    )


@pytest.mark.parametrize("listed", [1, 5000])
def test_detects_all_skewed_keys_regardless_of_list_limit(spark, monkeypatch, listed):
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 4)
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", listed)
    _, df = make_skewed_rows(spark)
    regular_df, skewed_df = skew.SkewedKeys.find(df, ["key"]).split(df)
    key_counts = df.groupBy("key").count()
    assert_same_rows(skewed_df.groupBy("key").count(), key_counts.filter("count > 4"))
    assert_same_rows(regular_df.groupBy("key").count(), key_counts.filter("count <= 4"))
    assert_same_rows(
        skew.skew_aware_join(df, key_counts, ["key"]), df.join(key_counts, "key")
    )


def test_large_table_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    large_df = spark.range(11)
    assert skew.broadcast_if_small(large_df) is large_df
    assert skew.broadcast_if_small(spark.range(10)).count() == 10


def test_quantiles_are_exact(spark, either_path):
    rng = np.random.default_rng(5)
    groups = {
        "spread": rng.normal(size=501) * 1000,
        "crowded": 7 + rng.integers(0, 90, 300) * 1e-12,
        "tied": np.array([0, 0, 0, 0, 1, 2, 3, 4.0]),
        "single": np.array([-0.0]),
        "extreme": np.array([-1e300, -1e295, -5e-324, 0, 5e-324, 1e295, 1e300]),
    }
    rows = [
        (name, x)
        for name, values in groups.items()
        for x in [*values.tolist(), None, math.nan]
    ]
    df = create_local_df(spark, [*rows, ("empty", None)], "name string, x double")
    cuts = {
        row.name: row for row in Distribution.of(df, ["name"], "x", 10).cuts().collect()
    }
    assert set(cuts) == set(groups)
    for name, values in groups.items():
        actual = [cuts[name].least, *cuts[name].edges, cuts[name].most]
        np.testing.assert_allclose(
            actual, np.percentile(values, range(0, 101, 10)), rtol=1e-14, atol=1e-320
        )
    p99_by_group = dict(quantile_by(df, ["name"], "x", Fraction(99, 100)).collect())
    assert p99_by_group["spread"] == pytest.approx(np.percentile(groups["spread"], 99))


def test_auc_and_ks_handle_ties(spark, either_path):
    rng = np.random.default_rng(8)
    labels = rng.integers(0, 2, 300)
    scores = np.round(rng.random(300) + 0.3 * labels, 1)
    rows = [("mixed", *row) for row in zip(scores.tolist(), labels.tolist())]
    rows += [
        ("perfect", 0.1, 0),
        ("perfect", 0.9, 1),
        ("tie", 0.5, 0),
        ("tie", 0.5, 1),
        ("one", 0.2, 1),
    ]
    df = create_local_df(spark, rows, "model string, p double, y int")
    actual = {
        row.model: (row.auc, row.gini, row.ks)
        for row in ranking.discrimination(df, ["model"], "p", "y").collect()
    }
    auc = pairwise_auc(labels, scores)
    ks = max(
        abs(
            np.mean(scores[labels == 1] <= threshold)
            - np.mean(scores[labels == 0] <= threshold)
        )
        for threshold in scores
    )
    assert actual.pop("mixed") == pytest.approx((auc, 2 * auc - 1, ks))
    assert actual == {
        "perfect": (1, 1, 1),
        "tie": (0.5, 0, 0),
        "one": (None, None, None),
    }


def test_psi_with_values_outside_baseline_range(spark):
    base_df = spark.range(100).select(lit("x").alias("name"), "id")
    drifted_df = base_df.withColumn(
        "id", when(col("id") < 10, 500).otherwise(col("id"))
    )
    unbounded, bounded = (
        BaselineDistribution.fit(base_df, ["name"], "id", bounded=flag)
        for flag in (False, True)
    )
    assert unbounded.compare(base_df, [], "id").first().psi == 0
    for baseline, last_bin_share in (unbounded, 0.2), (bounded, 0.1):
        result = baseline.compare(drifted_df, [], "id").first()
        assert [bin_stats.actual_share for bin_stats in result.bins] == pytest.approx(
            [0] + [0.1] * 8 + [last_bin_share], abs=1e-8
        )
    assert result.psi == pytest.approx((1e-9 - 0.1) * math.log(1e-9 / 0.1))


def test_stratified_split_has_exact_sizes_regardless_of_partitioning(spark):
    df = spark.range(1000).withColumn("label", (col("id") < 75).cast("int"))
    split_df = stratified_split(df, "label", "id", seed=42)
    assert collect_sorted_rows(split_df.groupBy("label", "fold").count()) == [
        *(
            (0, fold, size)
            for fold, size in zip([None, 1, 2, 3, 4, 5], [278, 130, 130, 129, 129, 129])
        ),
        *(
            (1, fold, size)
            for fold, size in zip([None, 1, 2, 3, 4, 5], [23, 11, 11, 10, 10, 10])
        ),
    ]
    assert_same_rows(
        stratified_split(df.repartition(7), "label", "id", seed=42), split_df
    )
    assert collect_sorted_rows(
        stratified_split(df, "label", "id", seed=1)
    ) != collect_sorted_rows(split_df)
    assert split_df.filter("split = 'test'").agg(avg("id")).first()[0] == pytest.approx(
        500, abs=50
    )


def test_logistic_fit_handles_separable_data_and_collinear_features(spark):
    df = spark.range(40).select(
        array("id", "id", lit(1)).cast("array<double>").alias("x"),
        (col("id") >= 30).cast("int").alias("y"),
    )
    (coef_1, coef_2, constant_coef), intercept = fit_coefficients(
        df, col("x"), "y", polish=True
    )
    log_odds = (coef_1 + coef_2) * np.array([29, 30]) + constant_coef + intercept
    assert log_odds[0] < -3 and log_odds[1] > 3


def test_random_sample_is_deterministic(spark):
    sample = random_sample(spark.range(500), "id", 20, seed=1)
    assert sample.count() == 20
    assert_same_rows(
        random_sample(spark.range(500).repartition(3), "id", 20, seed=1), sample
    )


@pytest.mark.parametrize("block_points, least_share", [(4096, 1.0), (100, 0.9)])
def test_nearest_neighbours_meet_minimum_recall(
    spark, monkeypatch, block_points, least_share
):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", block_points)
    points = np.random.default_rng(2).normal(size=(900, 4))
    points[:300] = points[0]
    df = create_local_df(
        spark, enumerate(points.tolist()), "id long, point array<double>"
    )
    actual = np.array(
        [
            ids
            for _, ids in collect_sorted_rows(
                neighbours.nearest_neighbours(df, 900, 5, seed=1)
            )
        ]
    )
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        [np.inf] * 900
    )
    assert all(len({i, *ids}) == 6 for i, ids in enumerate(actual))
    in_top_k = (
        np.take_along_axis(distances, actual, axis=1)
        <= np.sort(distances)[:, [4]] + 1e-12
    )
    assert in_top_k.mean() >= least_share


@pytest.mark.parametrize("size", [2000, 24_000])
def test_neighbour_recall_holds_as_the_table_grows(spark, monkeypatch, size):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 256)
    points = np.random.default_rng(3).normal(size=(size, 10))
    df = create_local_df(
        spark, enumerate(points.tolist()), "id long, point array<double>"
    )
    actual = collect_sorted_rows(
        neighbours.nearest_neighbours(df, size, 5, seed=1).filter("id < 300")
    )
    expected = (
        np.argsort(np.linalg.norm(points - points[i], axis=1))[1:6] for i, _ in actual
    )
    assert (
        np.mean(
            [np.isin(ids, true_ids) for (_, ids), true_ids in zip(actual, expected)]
        )
        >= 0.95
    )


@pytest.mark.parametrize("scale", [1, 12])
def test_k_means_centroids_and_metrics_match_reference_across_scales(spark, scale):
    true_centroids = np.array([[-2.0, 0.0, 0, 1], [0.5, 2.0, 0, 0], [1.0, -1.0, 2, 0]])
    sizes = np.array([900, 500, 100]) * scale
    points = np.random.default_rng(4).normal(
        np.repeat(true_centroids, sizes, axis=0), 0.6
    )
    df = create_local_df(
        spark, points.tolist(), "w double, x double, y double, z double"
    )
    clusterings = clustering.k_means(df, [3, 5], seed=1)
    np.testing.assert_allclose(clusterings[0], true_centroids, atol=0.15)
    for centroids, (_, sizes, inertia, silhouette) in zip(
        clusterings,
        collect_sorted_rows(clustering.evaluate_clusterings(df, clusterings)),
    ):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert sizes == np.bincount(squared_distances.argmin(axis=1)).tolist()
        assert inertia == pytest.approx(squared_distances.min(axis=1).sum())
        assert silhouette == pytest.approx(
            exact_silhouette(points, squared_distances.argmin(axis=1)), abs=0.015
        )


def test_k_means_shares_jobs_across_k_values_and_restarts(spark):
    points = [[0.0, 0.0], [0.0, 1.0], [9.0, 0.0]]
    df = create_local_df(spark, points * 20, "x double, y double")
    with assert_max_jobs(spark, 30):
        centroids_k2, centroids_k3, centroids_k4 = clustering.k_means(
            df, [2, 3, 4], seed=1
        )
    assert centroids_k2.tolist() == [[0.0, 0.5], [9.0, 0.0]]
    assert centroids_k3.tolist() == points and centroids_k4.tolist() == [
        *points,
        points[-1],
    ]
