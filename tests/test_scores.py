"""Test score calibration and monitoring results that have no SQL equivalent."""

from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskloom.plans.scores import calibration, monitoring, queries
from riskloom.plans.scores.sql import VALID_SCORES_CTE
from tests.support import (
    make_input_df,
    fit_newton_logistic,
    pairwise_auc,
    run_sql,
    stored,
)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def known(data_dir) -> pd.DataFrame:
    sql = f"WITH {VALID_SCORES_CTE} SELECT *, strftime(scored_on, '%Y-%m') AS span FROM usable"
    return run_sql(data_dir, sql).to_pandas().query("defaulted in (0, 1)")


def test_platt_calibration_matches_reference_fit(spark, data_dir, known, tmp_path):
    clipped = known.pd.clip(0.000001, 0.999999)
    known = known.assign(x=np.log(clipped / (1 - clipped)))
    fitted = queries.platt_calibration(spark, data_dir, str(tmp_path)).collect()
    has_variance = known[known.development].groupby("model").x.nunique() > 1
    assert {row.model for row in fitted} == set(has_variance[has_variance].index)
    assert {row.slope for row in fitted} == set(stored(tmp_path / "sigmoids").slope)
    for row in fitted:
        model_scores = known[known.model == row.model]
        dev = model_scores[model_scores.development]
        holdout = model_scores[~model_scores.development]
        bads = dev.defaulted.sum()
        targets = np.where(
            dev.defaulted == 1, (bads + 1) / (bads + 2), 1 / (len(dev) - bads + 2)
        )
        slope, intercept = fit_newton_logistic(dev.x.to_numpy(), targets)
        assert (row.n_fit, row.n_later) == (len(dev), len(holdout))
        assert (row.slope, row.intercept) == pytest.approx((slope, intercept), abs=1e-9)
        calibrated = 1 / (1 + np.exp(-(slope * holdout.x + intercept)))
        assert row.brier_after == pytest.approx(
            ((calibrated - holdout.defaulted) ** 2).mean()
        )


def test_sigmoid_fit_is_finite_for_perfectly_separated_scores(spark):
    rows = [
        ("m", datetime(2023, 5, 1, tzinfo=UTC), float(label), label)
        for label in (0, 0, 1)
    ]
    scores = make_input_df(spark, "score_log", "model scored_at pd defaulted", *rows)
    sigmoids = calibration.fit_sigmoids(scores)
    calibrated = calibration.calibrate(scores, sigmoids).orderBy("pd").collect()
    assert [row.calibrated_pd for row in calibrated] == pytest.approx(
        [1 / 4, 1 / 4, 2 / 3]
    )
    assert calibration.evaluate_calibration(scores, sigmoids).select(
        "n_later", "brier_after"
    ).first() == (0, None)


def test_approximate_auc_is_within_error_bound(spark, data_dir, known):
    monthly_groups = known[~known.development].groupby(["model", "span"])
    two_class_groups = {
        key: group for key, group in monthly_groups if group.defaulted.nunique() == 2
    }
    result = queries.monthly_auc_approx(spark, data_dir).collect()
    assert {(row.model, row.scored_month) for row in result} == set(two_class_groups)
    for row in result:
        group, dev = (
            two_class_groups[row.model, row.scored_month],
            known[known.development & (known.model == row.model)],
        )
        assert (row.n, row.bads) == (len(group), group.defaulted.sum())
        assert row.auc == pytest.approx(
            pairwise_auc(group.defaulted, group.pd), abs=0.0022
        )
        dev_auc = (
            pairwise_auc(dev.defaulted, dev.pd)
            if dev.defaulted.nunique() == 2
            else None
        )
        assert row.dev_auc == pytest.approx(dev_auc, abs=0.0022)
        assert row.alert == (row.dev_auc is not None and row.dev_auc - row.auc > 0.03)


def test_increasing_share_preserves_challenger_assignments(spark, data_dir):
    challenger_10pct, challenger_20pct = (
        queries.challenger_assignment(spark, data_dir, share).where(
            col("arm") == "challenger"
        )
        for share in (0.1, 0.2)
    )
    loan_count = queries.challenger_assignment(spark, data_dir).count()
    assert challenger_10pct.count() == pytest.approx(
        loan_count / 10, abs=loan_count**0.5
    )
    assert challenger_10pct.subtract(challenger_20pct).isEmpty()
    with pytest.raises(ValueError, match="share"):
        monitoring.assign_arms(challenger_10pct, challenger_share=0.5)
