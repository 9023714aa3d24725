"""Brute-force checks for applicant jobs with no SQL equivalent, and tests for binning options."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions.credit import IV_STRENGTHS_FIVE_LEVELS
from riskloom.plans.applicants import binning, oversampling, profile, queries
from riskloom.plans.applicants.features import FEATURES, Preprocessor, prepared
from riskloom.plans.applicants.sql import APPLICANT_PREPARATION
from riskloom.sources.state import load_state
from riskloom.sources.tables import read_table
from tests.support import (
    index_by_applicant_id,
    make_input_df,
    collect_sorted_rows,
    run_sql,
    stored,
)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def labelled(data_dir) -> pd.DataFrame:
    return index_by_applicant_id(run_sql(data_dir, APPLICANT_PREPARATION)).query(
        "defaulted in (0, 1)"
    )


def test_preprocessing_saves_state_and_report(spark, odd_dir, tmp_path):
    queries.applicant_preparation(spark, odd_dir, str(tmp_path))
    income = index_by_applicant_id(run_sql(odd_dir, "FROM applicants")).monthly_income
    assert (
        load_state(spark, Preprocessor, tmp_path, "preparation").medians[
            "monthly_income"
        ]
        == income.median()
    )
    report_row = (
        stored(tmp_path / "preparation_report")
        .set_index("feature")
        .loc["monthly_income"]
    )
    assert (report_row.filled, report_row.capped) == (
        income.isna().sum(),
        (income > 30_000).sum(),
    )


def test_preprocessor_caps_at_quantile_and_handles_all_null_columns(spark):
    applicants = make_input_df(
        spark,
        "applicants",
        "applicant_id debt_ratio",
        *((n, float(n)) for n in range(101)),
    )
    preprocessor = Preprocessor.fit(applicants, cap_quantile=Fraction(99, 100))
    assert preprocessor == Preprocessor(
        {"monthly_income": None, "dependents": None}, {"debt_ratio": 99}
    )
    assert preprocessor.apply(applicants).agg(
        F.max("debt_ratio"), F.max("dependents")
    ).first() == (99, None)


def test_woe_encoding_clamps_out_of_range_values_and_maps_empty_bins_to_zero(spark):
    train_df = make_input_df(spark, "applicants", "age defaulted", (20, 1), (40, 0))
    bins = binning.woe_bins(train_df, ["age"], bins=4, guard=1e-9, goods_over_bads=True)
    assert collect_sorted_rows(bins.select("bin", "lo", "hi")) == [
        (1, 20, 25),
        (4, 35, 40),
    ]
    unseen_df = make_input_df(
        spark, "applicants", "age", (None,), (5,), (25,), (30,), (35,), (99,)
    )
    max_woe = np.log(1e9 + 1)
    encoded = [
        woe
        for _, woe in collect_sorted_rows(
            binning.encode(unseen_df, bins, ["age"]).select("age", "woe_age")
        )
    ]
    assert encoded == pytest.approx([0, -max_woe, -max_woe, 0, 0, max_woe])
    ranking = binning.rank_by_information_value(
        bins, ["age", "dependents"], IV_STRENGTHS_FIVE_LEVELS
    )
    assert collect_sorted_rows(ranking.select("feature", "strength")) == [
        ("age", "Muy fuerte"),
        ("dependents", "Sin poder"),
    ]


def test_vif_matches_least_squares_reference(spark, data_dir):
    complete_cases = index_by_applicant_id(run_sql(data_dir, APPLICANT_PREPARATION))[
        FEATURES
    ].dropna()
    for feature, n, vif in queries.variance_inflation(spark, data_dir).collect():
        design = complete_cases.drop(columns=feature).assign(one=1).to_numpy()
        target = complete_cases[feature]
        residuals = target - design @ np.linalg.lstsq(design, target)[0]
        assert n == len(complete_cases)
        assert vif == (
            pytest.approx(target.var() / residuals.var()) if target.var() else None
        )


def test_vif_is_null_for_collinear_features(spark, tiny_dir):
    applicants = prepared(read_table(spark, tiny_dir, "applicants")).withColumn(
        "open_lines", 2 * col("age") + 1
    )
    null_vif_df = profile.compute_vif(applicants).where("vif IS NULL").select("feature")
    assert collect_sorted_rows(null_vif_df) == [("age",), ("open_lines",)]


def test_approx_percentile_caps_are_within_rank_tolerance(spark, data_dir):
    raw = index_by_applicant_id(run_sql(data_dir, "FROM applicants"))
    for row in queries.percentile_caps_approx(spark, data_dir).collect():
        values = raw[row.feature].dropna()
        for estimate, quantile in (row.median, 0.5), (row.cap, 0.99):
            ranks = np.flatnonzero(np.sort(values) == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )
        assert (row.n, row.n_capped) == (len(values), (values > row.cap).sum())
        assert row.capped_mean == pytest.approx(values.clip(upper=row.cap).mean())


def test_stratified_split_covers_all_labelled_applicants(
    spark, data_dir, labelled, tmp_path
):
    assignments = index_by_applicant_id(
        queries.stratified_split_folds(spark, data_dir, str(tmp_path))
    )
    assert assignments.index.equals(labelled.index)
    assert assignments.fold.isna().tolist() == (assignments.split == "test").tolist()
    class_counts = labelled.groupby("defaulted").size()
    assert (
        stored(tmp_path / "test").groupby("defaulted").size().tolist()
        == ((3 * class_counts + 5) // 10).tolist()
    )
    assert set(FEATURES) < set(stored(tmp_path / "train"))


def test_supervised_bin_impurity_does_not_exceed_best_decile_split(
    spark, data_dir, labelled
):
    def compute_impurity(groups) -> float:
        return float((groups.var(ddof=0) * groups.size()).sum())

    result = queries.supervised_binning(spark, data_dir).toPandas().sort_values("bin")
    assert set(result.feature) == set(FEATURES)
    for feature, bins in result.groupby("feature"):
        rows, edges = labelled.dropna(subset=feature), bins.hi.tolist()[:-1]
        assert len(bins) <= 10 and bins.lo.tolist()[1:] == edges
        assert np.isnan([bins.lo.iloc[0], bins.hi.iloc[-1]]).all()
        binned = rows.defaulted.groupby(np.searchsorted(edges, rows[feature]))
        assert (bins.n.tolist(), bins.events.tolist()) == (
            binned.size().tolist(),
            binned.sum().tolist(),
        )
        deciles = np.percentile(rows[feature], range(0, 101, 10))
        assert (
            compute_impurity(binned)
            <= min(
                compute_impurity(rows.defaulted.groupby(rows[feature] > threshold))
                for threshold in deciles
            )
            + 1e-9
        )


@pytest.mark.parametrize("copies_at_once", [1, 1000])
def test_oversampling_interpolates_between_nearest_minority_neighbours(
    spark, data_dir, labelled, monkeypatch, copies_at_once
):
    monkeypatch.setattr(oversampling, "COPIES_AT_ONCE", copies_at_once)
    training = labelled.dropna(subset=FEATURES)
    minority = training[training.defaulted == 1][FEATURES]
    synthetic = queries.minority_oversampling(spark, data_dir).toPandas()
    assert len(synthetic) == len(training) - 2 * len(minority)
    copies = synthetic.groupby("base_id").copy_no
    assert (
        np.ptp(copies.size()) <= 1
        and copies.max().tolist() == copies.nunique().tolist()
    )
    base = minority.loc[synthetic.base_id].to_numpy()
    neighbour = minority.loc[synthetic.neighbor_id].to_numpy()
    np.testing.assert_allclose(
        np.stack(synthetic.features),
        base + synthetic[["fraction"]].to_numpy() * (neighbour - base),
    )
    scale = training[FEATURES].std(ddof=0).replace(0, 1).to_numpy()
    fifth_neighbour_dist = np.sort(
        np.linalg.norm((base[:, None] - minority.to_numpy()) / scale, axis=2)
    )[:, 5]
    assert (synthetic.base_id != synthetic.neighbor_id).all()
    assert (
        np.linalg.norm((base - neighbour) / scale, axis=1)
        <= fifth_neighbour_dist + 1e-9
    ).all()


def test_oversampling_is_empty_for_single_minority_sample(spark, tiny_dir):
    applicants = prepared(read_table(spark, tiny_dir, "applicants"))
    assert oversampling.oversample_defaults(
        applicants.withColumn("defaulted", (col("applicant_id") == 9).cast("int"))
    ).isEmpty()


def test_supports_inverted_woe_sign_and_five_level_iv_scale(spark, sample_dir):
    standard_rows, inverted_rows = (
        collect_sorted_rows(
            queries.woe_bins(spark, sample_dir, invert, 1e-9).select(
                "feature", "bin", "woe"
            )
        )
        for invert in (False, True)
    )
    assert [row[2] for row in inverted_rows] == pytest.approx(
        [-row[2] for row in standard_rows]
    )
    levels = ["Sin poder", "Débil", "Medio", "Fuerte", "Muy fuerte"]
    for row in queries.iv_ranking(spark, sample_dir, five_levels=True).collect():
        assert (
            row.strength
            == levels[sum(row.iv >= threshold for threshold in (0.02, 0.1, 0.3, 0.5))]
        )
