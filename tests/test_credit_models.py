"""Test the credit modelling jobs against brute-force reference fits and holdout metrics."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.plans.applicants.features import FEATURES, MODEL_FEATURES
from riskloom.plans.applicants.sql import (
    APPLICANT_PREPARATION,
    APPLICANT_VALIDATION,
    WOE_ENCODING,
)
from riskloom.plans.credit_models import queries, scorecard, scoring, study
from riskloom.plans.credit_models.segmentation import (
    SEGMENT_POLICIES,
    SEGMENT_FEATURES,
    NamedSegments,
)
from riskloom.sources.tables import read_table
from tests.odd_data import generate_learnable_applicants
from tests.support import (
    index_by_applicant_id,
    write_data_dir,
    read_logged_values,
    fit_newton_logistic,
    pairwise_auc,
    read_export,
    run_sql,
    stored,
    exact_silhouette,
)


@pytest.fixture(scope="module", params=["built", "sample"])
def data_dir(request, tmp_path_factory, sample_dir) -> str:
    if request.param == "sample":
        return sample_dir
    return write_data_dir(
        tmp_path_factory.mktemp("applicants"),
        applicants=generate_learnable_applicants(),
    )


@pytest.fixture(scope="module")
def prepared(data_dir) -> pd.DataFrame:
    """Return the model features with a ``turned_down`` flag and non-binary labels set to null."""
    applicants = index_by_applicant_id(run_sql(data_dir, APPLICANT_PREPARATION))
    label = applicants.defaulted
    return applicants.assign(
        turned_down=label.isna(), defaulted=label.where(label.isin([0, 1]))
    )


@pytest.fixture(scope="module")
def segment_points(prepared) -> np.ndarray:
    return standardise(prepared[SEGMENT_FEATURES].fillna(0))


@pytest.fixture(scope="module")
def study_inputs(data_dir) -> pd.DataFrame:
    applicants = index_by_applicant_id(run_sql(data_dir, "FROM applicants"))
    applicants = applicants.query(
        "monthly_income > 0 and months_on_book >= 0 and defaulted in (0, 1)"
    )
    dti = (applicants.total_debt / (12 * applicants.monthly_income)).clip(0, 5)
    log_features = {
        "log_income": np.log1p(applicants.monthly_income),
        "log_months": np.log1p(applicants.months_on_book),
    }
    return applicants.assign(dti=dti, dti_clip=dti.clip(upper=3), **log_features)[
        [*study.STUDY_FEATURES, "defaulted"]
    ].dropna()


def standardise(values: pd.DataFrame, by: pd.DataFrame | None = None) -> np.ndarray:
    by = values if by is None else by
    return ((values - by.mean()) / by.std(ddof=0)).to_numpy()


def sigmoid(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(x @ coefficients[:-1] + coefficients[-1])))


def fit_reference_logistic(train: pd.DataFrame) -> np.ndarray:
    weights = len(train) / (2 * train.groupby("defaulted").defaulted.transform("size"))
    x = standardise(train[study.STUDY_FEATURES])
    return fit_newton_logistic(
        x, train.defaulted.to_numpy(), weights.to_numpy(), ridge=1.0
    )


def labelled_auc(prepared: pd.DataFrame, scores: pd.Series) -> float:
    return pairwise_auc(prepared.defaulted[scores.index], scores)


def squared_distances(points: np.ndarray, centres) -> np.ndarray:
    return ((points[:, None] - np.stack(centres)) ** 2).sum(axis=2)


def best_inertia(points: np.ndarray, k: int, runs: int) -> float:
    rng, inertias = np.random.default_rng(k), []
    for _ in range(runs):
        centres = [rng.choice(points)]
        while len(centres) < k:
            min_sq_distances = squared_distances(points, centres).min(axis=1)
            centres.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        for _ in range(40):
            labels = squared_distances(points, centres).argmin(axis=1)
            centres = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        inertias.append(squared_distances(points, centres).min(axis=1).sum())
    return min(inertias)


def test_odds_ratios_match_reference_fit(spark, data_dir, study_inputs):
    actual = (
        queries.logistic_odds_ratios(spark, data_dir).toPandas().set_index("feature")
    )
    expected_coefficients = fit_reference_logistic(study_inputs)[:-1]
    np.testing.assert_allclose(
        actual.coefficient[study.STUDY_FEATURES], expected_coefficients, atol=1e-10
    )
    np.testing.assert_allclose(
        actual.odds_low[study.STUDY_FEATURES],
        np.exp(expected_coefficients - 0.098),
        atol=1e-5,
    )


def test_odds_ratios_require_both_classes_and_ignore_constant_features(spark, data_dir):
    applicants = read_table(spark, data_dir, "applicants")
    assert study.compute_odds_ratios(applicants.where("defaulted = 0")).count() == 0
    ratios = study.compute_odds_ratios(applicants.where("products = 2"))
    assert ratios.where("feature = 'products'").first().odds_ratio == 1


def test_logistic_model_fits_on_train_split_only(
    spark, data_dir, study_inputs, tmp_path
):
    result = index_by_applicant_id(
        queries.logistic_default_model(spark, data_dir, str(tmp_path))
    )
    assert result.index.equals(study_inputs.index)
    train = study_inputs[result.split == "train"]
    test = result[result.split == "test"]
    features = study.STUDY_FEATURES
    expected = sigmoid(
        standardise(study_inputs[features], by=train[features]),
        fit_reference_logistic(train),
    )
    np.testing.assert_allclose(result.pd, expected, atol=1e-4)
    np.testing.assert_allclose(
        result.score, 600 + 50 * np.log2(9 * (1 - result.pd) / (result.pd + 1e-9))
    )
    summary = {
        row["metric"]: float(row["value"])
        for row in read_export(tmp_path / "model_summary")
    }
    assert summary["test_auc"] == pytest.approx(pairwise_auc(test.defaulted, test.pd))
    assert summary["approval_rate"] == pytest.approx(
        (test.pd < summary["threshold"]).mean()
    )
    assert summary["cv_auc_mean"] > 0.7
    assert summary["psi_train_test"] == pytest.approx(
        stored(tmp_path / "score_stability").psi_bin.sum()
    )


def test_scorecard_points_match_reference_fit(spark, data_dir, prepared, tmp_path):
    card = queries.woe_scorecard(spark, data_dir, str(tmp_path)).toPandas()
    labels = prepared.defaulted.dropna()
    woe_features = (
        index_by_applicant_id(run_sql(data_dir, WOE_ENCODING))
        .loc[labels.index]
        .to_numpy()
    )
    coefficients = np.append(
        card.groupby("feature").coefficient.first()[FEATURES], card.intercept[0]
    )
    np.testing.assert_allclose(
        coefficients, fit_newton_logistic(woe_features, labels.to_numpy()), atol=1e-8
    )
    expected_points = (600 - 50 * math.log2(19)) / 10 - 50 / math.log(2) * (
        card.coefficient * card.woe + card.intercept / 10
    )
    assert card.points.tolist() == expected_points.round().tolist()
    assert len(read_export(tmp_path / "scorecard")) == len(card)


def test_score_equals_sum_of_bin_points(spark, data_dir, prepared, tmp_path):
    scored = index_by_applicant_id(
        queries.scorecard_scoring(spark, data_dir, str(tmp_path))
    )
    card = (
        pd.DataFrame(read_export(tmp_path / "scorecard"))
        .set_index("feature")
        .astype(float)
    )
    bins = np.stack(scored.bins)
    points = np.stack(scored.points)
    neutral_points = round(
        (600 - 50 * math.log2(19) - 50 / math.log(2) * card.intercept.iloc[0]) / 10
    )
    for i, feature in enumerate(FEATURES):
        feature_bins = card.loc[[feature]].set_index("bin")
        values = prepared[feature].to_numpy(float)
        assert ((bins[:, i] == 0) == np.isnan(values)).all()
        for bin_id, (lo, hi) in feature_bins[["lo", "hi"]].iterrows():
            assert (bins[(values > lo) & (values <= hi), i] == bin_id).all()
        assert (bins[values <= feature_bins.lo.min(), i] == 1).all()
        assert (
            bins[values > feature_bins.hi.max(), i] == feature_bins.index.max()
        ).all()
        assert (
            points[:, i]
            == feature_bins.points.reindex(bins[:, i]).fillna(neutral_points)
        ).all()
    assert scored.total_points.tolist() == points.sum(axis=1).tolist()
    assert scored.score.equals(scored.total_points.clip(300, 850))
    implied_pd = (
        1
        / (1 + 19 * 2 ** ((scored.total_points - 600) / 50))[prepared.defaulted.notna()]
    )
    assert labelled_auc(prepared, implied_pd) >= 0.75
    assert implied_pd.mean() == pytest.approx(prepared.defaulted.mean(), abs=0.01)

    raw = index_by_applicant_id(read_table(spark, data_dir, "applicants"))
    request = raw[raw.monthly_income.isna()][FEATURES].head(1).convert_dtypes()
    request.to_csv(tmp_path / "request.csv")
    single_result = scorecard.score_by_card(
        spark, tmp_path / "request.csv", tmp_path, tmp_path / "alone"
    )
    pd.testing.assert_frame_equal(
        index_by_applicant_id(single_result), scored.loc[request.index]
    )


def test_reject_inference_weights_sum_to_one_per_applicant(spark, data_dir, prepared):
    result = index_by_applicant_id(queries.reject_inference(spark, data_dir))
    expected_counts = prepared.defaulted.notna() + 2 * prepared.turned_down
    assert (
        result.groupby(level=0).size().to_dict()
        == expected_counts[expected_counts > 0].to_dict()
    )
    np.testing.assert_allclose(result.groupby(level=0).weight.sum(), 1)
    assert np.average(result.pd - result.label, weights=result.weight) == pytest.approx(
        0, abs=0.001
    )
    assert labelled_auc(prepared, result[~result.inferred].pd) >= 0.72
    pilot = queries.reject_pilot_sample(spark, data_dir, share=0.5)
    assert prepared.turned_down[index_by_applicant_id(pilot).index].all()
    assert pilot.count() == pytest.approx(prepared.turned_down.sum() / 2, rel=0.2)


def expected_tree_output(nodes: dict, node_id: int, x: np.ndarray, known: set) -> float:
    """Return a tree's expected output for ``x``, conditioned on the features in ``known``."""
    node = nodes[node_id]
    feature = node["split"]["featureIndex"]
    children = [node["leftChild"], node["rightChild"]]
    if feature < 0:
        return node["prediction"]
    if feature in known:
        return expected_tree_output(
            nodes,
            children[int(x[feature] > node["split"]["leftCategoriesOrThreshold"][0])],
            x,
            known,
        )
    child_sizes = [nodes[child]["impurityStats"][0] for child in children]
    return np.average(
        [expected_tree_output(nodes, child, x, known) for child in children],
        weights=child_sizes,
    )


def test_feature_impacts_sum_to_log_odds(spark, data_dir, prepared, tmp_path):
    result = index_by_applicant_id(
        queries.score_explanations(spark, data_dir, str(tmp_path))
    )
    impacts = np.stack(result.impacts)
    np.testing.assert_allclose(
        result.base_value + impacts.sum(axis=1),
        np.log(result.pd / (1 - result.pd)),
        atol=1e-6,
    )
    assert result.top_feature.tolist() == [
        MODEL_FEATURES[i] for i in np.abs(impacts).argmax(axis=1)
    ]
    assert labelled_auc(prepared, result.pd) >= 0.72
    importance = stored(tmp_path / "feature_importance").sort_values("feature_rank")
    np.testing.assert_allclose(
        importance.mean_abs_impact, sorted(np.abs(impacts).mean(axis=0), reverse=True)
    )


def test_single_request_scoring_matches_batch_scoring(
    spark, data_dir, prepared, tmp_path
):
    scored = index_by_applicant_id(
        queries.applicant_batch_scoring(spark, data_dir, str(tmp_path))
    )
    validation = index_by_applicant_id(run_sql(data_dir, APPLICANT_VALIDATION))
    assert scored.index.equals(validation[validation.valid].index)
    assert len(stored(tmp_path / "quarantine")) == (~validation.valid).sum()
    assert labelled_auc(prepared, scored.pd) >= 0.72
    assert set(scored.cluster) == {0, 1, 2, 3}
    abs_impacts = np.array(
        [
            [abs(feature["impact"]) for feature in features]
            for features in scored.top_features
        ]
    )
    assert abs_impacts.shape[1] == 5 and (np.diff(abs_impacts) <= 0).all()

    raw = index_by_applicant_id(read_table(spark, data_dir, "applicants")).loc[
        scored.index
    ]
    request = raw[raw.monthly_income.isna()][FEATURES].head(1).convert_dtypes()
    request.reset_index().to_json(
        tmp_path / "request.json", orient="records", lines=True
    )
    single_result = index_by_applicant_id(
        scoring.score_applications(
            spark, tmp_path / "request.json", tmp_path, tmp_path / "alone"
        )
    )
    pd.testing.assert_frame_equal(single_result, scored.loc[request.index])


def test_projection_matches_reference_pca(spark, data_dir, segment_points):
    components = np.linalg.svd(segment_points, full_matrices=False).Vh[:2]
    components *= np.sign(
        [[component[np.abs(component).argmax()]] for component in components]
    )
    projected = index_by_applicant_id(queries.applicant_projection(spark, data_dir))
    np.testing.assert_allclose(projected, segment_points @ components.T, atol=1e-8)


def test_segmentation_converges_with_low_inertia(
    spark, data_dir, prepared, segment_points, tmp_path
):
    result = index_by_applicant_id(
        queries.applicant_segmentation(spark, data_dir, str(tmp_path))
    )
    _, singular_values, components = np.linalg.svd(segment_points, full_matrices=False)
    points = (
        segment_points
        @ components[
            : np.argmax(
                np.cumsum(singular_values**2) > 0.95 * np.sum(singular_values**2)
            )
            + 1
        ].T
    )
    sq_distances = squared_distances(
        points, [points[result.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert np.mean(sq_distances.argmin(axis=1) == result.cluster) >= 0.99
    np.testing.assert_allclose(
        result.distance, np.sqrt(sq_distances.min(axis=1)), atol=0.02
    )
    assert np.sum(result.distance**2) <= 1.02 * best_inertia(points, 4, runs=10)
    np.testing.assert_allclose(
        result.cluster_default_rate,
        prepared.defaulted.groupby(result.cluster).transform("mean"),
    )
    assert read_logged_values(tmp_path)["silhouette"] == pytest.approx(
        exact_silhouette(points, result.cluster.to_numpy()), abs=0.01
    )


def test_segments_are_named_by_default_rate(spark, data_dir, prepared, tmp_path):
    segments = queries.segment_credit_policies(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    segments = segments.sort_values("risk_rank").set_index("segment_name")
    assert tuple(zip(segments.index, segments.policy)) == SEGMENT_POLICIES
    assert (
        segments.default_rate.is_monotonic_increasing
        and segments.share.sum() == pytest.approx(1)
    )
    assignments = index_by_applicant_id(
        spark.read.parquet(str(tmp_path / "applicant_segments"))
    )
    by_segment = prepared.fillna(dict.fromkeys(SEGMENT_FEATURES, 0)).groupby(
        assignments.segment_name
    )
    assert segments.applicants.to_dict() == by_segment.size().to_dict()
    means = by_segment[["defaulted", *SEGMENT_FEATURES]].mean()
    np.testing.assert_allclose(
        segments.loc[:, "default_rate":], means.loc[segments.index]
    )
    reassigned = NamedSegments.load(spark, tmp_path).assign(
        read_table(spark, data_dir, "applicants")
    )
    pd.testing.assert_frame_equal(index_by_applicant_id(reassigned), assignments)


def test_cluster_count_sweep_metrics_match_reference(spark, data_dir, segment_points):
    sweep = queries.cluster_count_sweep(spark, data_dir).collect()
    assert [row.k for row in sweep] == list(range(2, 9))
    for row in sweep:
        sq_distances = squared_distances(segment_points, row.centers)
        assert (
            row.sizes == np.bincount(sq_distances.argmin(axis=1)).tolist()
            and min(row.sizes) > 0
        )
        assert row.inertia == pytest.approx(sq_distances.min(axis=1).sum())
        assert row.inertia <= 1.03 * best_inertia(segment_points, row.k, runs=5)
        assert row.silhouette == pytest.approx(
            exact_silhouette(segment_points, sq_distances.argmin(axis=1)), abs=0.01
        )
