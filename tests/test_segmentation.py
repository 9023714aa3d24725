"""Test the number of Spark jobs needed to fit the segmentation model used for scoring."""

import numpy as np

from riskloom.plans.credit_models.segmentation import (
    SEGMENT_FEATURES,
    SegmentationModel,
)
from riskloom.session import create_local_df
from tests.counting import assert_max_jobs


def test_segmentation_fit_with_restarts_stays_within_job_limit(spark):
    points = np.random.default_rng(2).normal(
        np.repeat(np.eye(4, 5), 50, axis=0), [0.01] * 4 + [0]
    )
    schema = ", ".join(f"{name} double" for name in SEGMENT_FEATURES)
    applicants = create_local_df(spark, points.tolist(), schema)
    with assert_max_jobs(spark, 35):
        model = SegmentationModel.fit(applicants)
    cluster_sizes = model.assign(applicants).groupBy("cluster").count()
    assert sorted(cluster_sizes.collect()) == [(cluster, 50) for cluster in range(4)]
