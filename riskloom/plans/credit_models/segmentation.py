"""Unsupervised behavioural segmentation: k-means on the principal components of five features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, sqrt, when

from riskloom.functions.credit import is_labelled
from riskloom.operators import clustering
from riskloom.operators.distributions import Standardiser, correlation_matrix
from riskloom.plans.applicants.features import LABEL, Preprocessor, read_applications
from riskloom.plans.policy import SEED
from riskloom.session import cached, run_concurrently, create_local_df
from riskloom.sources.run_log import log_run
from riskloom.sources.sinks import write_table
from riskloom.sources.state import load_state, save_state

SEGMENT_FEATURES = [
    "utilization",
    "debt_ratio",
    "total_late_payments",
    "monthly_income",
    "age",
]
COMPONENT_COLUMNS = ["pc1", "pc2", "pc3", "pc4", "pc5"]

# Name and credit policy for each of the four segments, ordered from lowest to highest risk.
SEGMENT_POLICIES = (
    ("Prime", "Aprobar — límite alto"),
    ("Near Prime", "Aprobar — límite moderado"),
    ("Subprime", "Revisar manualmente"),
    ("Alto Riesgo", "Rechazar o garantías"),
)


def fill_missing_segment_features(prepared: DataFrame) -> DataFrame:
    """Fill any segment features still missing after preprocessing with 0."""
    return prepared.fillna(0, SEGMENT_FEATURES)


@dataclass(frozen=True)
class PcaProjection:
    """The principal axes of the standardised segment features, by descending explained variance.

    MLlib's ``PCA`` neither centres its input on transform nor fixes the signs of its axes. Here
    each axis is oriented so that its largest loading is positive, which makes runs comparable.
    """

    scaling: Standardiser
    axes: list[list[float]]
    variance_shares: list[float]

    @classmethod
    def fit(cls, features_df: DataFrame) -> Self:
        """Compute the principal axes by eigendecomposition of the feature correlation matrix."""
        scaler, corr_matrix = run_concurrently(
            features_df.sparkSession,
            [
                lambda: Standardiser.fit(features_df, SEGMENT_FEATURES),
                lambda: correlation_matrix(features_df, SEGMENT_FEATURES),
            ],
        )
        np.fill_diagonal(corr_matrix, np.sign(scaler.deviations))
        variances, eigenvectors = np.linalg.eigh(corr_matrix)
        axes = [
            (axis * np.sign(axis[np.abs(axis).argmax()])).tolist()
            for axis in eigenvectors.T[::-1]
        ]
        return cls(scaler, axes, (variances[::-1] / max(variances.sum(), 1)).tolist())

    def apply(self, features_df: DataFrame, n_components: int) -> DataFrame:
        """Add the first ``n_components`` principal components, named by ``COMPONENT_COLUMNS``."""
        z_scores = {
            f"_{name}": z_score
            for name, z_score in zip(SEGMENT_FEATURES, self.scaling.scores())
        }
        coordinates = {
            component: expr(
                " + ".join(
                    f"{name} * {loading!r}D" for name, loading in zip(z_scores, axis)
                )
            )
            for component, axis in zip(COMPONENT_COLUMNS, self.axes[:n_components])
        }
        return (
            features_df.withColumns(z_scores).withColumns(coordinates).drop(*z_scores)
        )

    def axes_needed(self, variance_threshold: float) -> int:
        """Return the fewest components whose cumulative variance ratio exceeds the threshold."""
        n_within_threshold = int(
            np.sum(np.cumsum(self.variance_shares) <= variance_threshold)
        )
        return min(n_within_threshold + 1, len(self.axes))


@dataclass(frozen=True)
class SegmentationModel:
    """A PCA projection and the k-means cluster centres in the projected space."""

    projection: PcaProjection
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        prepared: DataFrame,
        clusters: int = 4,
        variance_threshold: float = 0.95,
        seed: int = SEED,
    ) -> Self:
        """Fit k-means on the fewest components whose explained variance exceeds the threshold."""
        features_df = fill_missing_segment_features(prepared)
        projection = PcaProjection.fit(features_df)
        n_components = projection.axes_needed(variance_threshold)
        with cached(
            projection.apply(features_df, n_components).select(
                COMPONENT_COLUMNS[:n_components]
            )
        ) as points:
            [centres] = clustering.k_means(points, [clusters], seed)
        return cls(projection, centres.tolist())

    def assign(self, prepared: DataFrame) -> DataFrame:
        """Add each row's nearest ``cluster`` and its ``distance`` from that centre."""
        nearest = clustering.nearest_centre(self._components, self.centres)
        assignments = self._projected(prepared).withColumn("nearest", nearest)
        distance = sqrt("nearest.square").alias("distance")
        return assignments.select(*prepared.columns, "nearest.cluster", distance)

    def silhouette(self, prepared: DataFrame) -> float:
        """Return the silhouette score, a measure of cluster separation from -1 to 1."""
        with cached(self._projected(prepared).select(self._components)) as points:
            return (
                clustering.evaluate_clusterings(points, [np.array(self.centres)])
                .first()
                .silhouette
            )

    @property
    def _components(self) -> list[str]:
        return COMPONENT_COLUMNS[: len(self.centres[0])]

    def _projected(self, prepared: DataFrame) -> DataFrame:
        return self.projection.apply(
            fill_missing_segment_features(prepared), len(self._components)
        )


def segment_applicants(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    clusters: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Fit, save, profile and log the segmentation; return each applicant's cluster assignment."""
    applicants = read_applications(spark, input_path)
    preprocessor = Preprocessor.fit(applicants)
    prepared = preprocessor.apply(applicants)
    segmentation = SegmentationModel.fit(prepared, clusters, seed=seed)
    assignments = segmentation.assign(prepared)
    profiles = assignments.groupBy("cluster").agg(
        count("*").alias("applicants"),
        *(avg(name).alias(name) for name in SEGMENT_FEATURES),
        avg(when(is_labelled(), col(LABEL))).alias("cluster_default_rate"),
    )
    profiles, silhouette, *_ = run_concurrently(
        spark,
        [
            lambda: write_table(profiles, model_dir, "cluster_profiles"),
            lambda: segmentation.silhouette(prepared),
            lambda: save_state(spark, preprocessor, model_dir, "segment_preparation"),
            lambda: save_state(spark, segmentation, model_dir, "segmentation"),
        ],
    )
    run_params = {
        "clusters": clusters,
        "components": len(segmentation.centres[0]),
        "seed": seed,
    }
    log_run(
        spark,
        model_dir,
        "applicant_segmentation",
        run_params,
        {"silhouette": silhouette},
    )
    default_rates = dict(
        profiles.select("cluster", "cluster_default_rate").take(clusters)
    )
    rate_col = lit([default_rates.get(cluster) for cluster in range(clusters)])[
        col("cluster")
    ]
    return assignments.select(
        "applicant_id",
        "cluster",
        "distance",
        rate_col.cast("double").alias("cluster_default_rate"),
    )


@dataclass(frozen=True)
class NamedSegments:
    """A segmentation model with its preprocessor and each cluster's name and credit policy."""

    preparation: Preprocessor
    segmentation: SegmentationModel
    names: list[str]
    policies: list[str]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model saved by ``name_segments``."""
        return load_state(spark, cls, model_dir, "named_segments")

    def assign(self, applicants: DataFrame) -> DataFrame:
        """Return each applicant's ``segment_name`` and ``policy``."""
        return self.segmentation.assign(self.preparation.apply(applicants)).select(
            "applicant_id",
            lit(self.names)[col("cluster")].alias("segment_name"),
            lit(self.policies)[col("cluster")].alias("policy"),
        )


def name_segments(
    spark: SparkSession, input_path: str, model_dir: str, seed: int = SEED
) -> DataFrame:
    """Fit four segments and assign each a name and a credit policy by its default rate.

    Returns the segment profiles. Saves the model for scoring and writes ``applicant_segments``.
    """
    applicants = read_applications(spark, input_path)
    preprocessor = Preprocessor.fit(applicants)
    features_df = fill_missing_segment_features(preprocessor.apply(applicants))
    segmentation = SegmentationModel.fit(features_df, len(SEGMENT_POLICIES), seed=seed)
    outcome = when(is_labelled(), col(LABEL))
    cluster_ids = range(len(SEGMENT_POLICIES))
    profiles_df = (
        segmentation.assign(features_df)
        .groupBy("cluster")
        .agg(
            count("*").alias("applicants"),
            count(outcome).alias("labelled"),
            count_if(outcome == 1).alias("bads"),
            avg(outcome).alias("default_rate"),
            *(avg(name).alias(f"mean_{name}") for name in SEGMENT_FEATURES),
        )
    )
    profiles = profiles_df.take(len(SEGMENT_POLICIES))

    def risk_sort_key(profile: Row) -> tuple:
        rate = profile.default_rate
        return rate is None, rate or 0.0, -profile.applicants, profile.cluster

    clusters_by_risk = [
        profile.cluster for profile in sorted(profiles, key=risk_sort_key)
    ]
    clusters_by_risk += [
        cluster for cluster in cluster_ids if cluster not in clusters_by_risk
    ]
    ranks = [clusters_by_risk.index(cluster) for cluster in cluster_ids]
    names, policies = map(list, zip(*(SEGMENT_POLICIES[rank] for rank in ranks)))
    named_segments = NamedSegments(preprocessor, segmentation, names, policies)
    save_state(spark, named_segments, model_dir, "named_segments")
    write_table(named_segments.assign(applicants), model_dir, "applicant_segments")
    segment_lookups = {"risk_rank": ranks, "segment_name": names, "policy": policies}
    return create_local_df(spark, profiles, profiles_df.schema).select(
        *(
            lit(values)[col("cluster")].alias(name)
            for name, values in segment_lookups.items()
        ),
        "applicants",
        (col("applicants") / sum(profile.applicants for profile in profiles)).alias(
            "share"
        ),
        *profiles_df.drop("cluster", "applicants").columns,
    )


def sweep_cluster_counts(
    prepared: DataFrame, k_values: Sequence[int] = range(2, 9), seed: int = SEED
) -> DataFrame:
    """Return centres, sizes, inertia and silhouette for each k, fitted on standardised features."""
    features_df = fill_missing_segment_features(prepared).select(SEGMENT_FEATURES)
    scaler = Standardiser.fit(features_df, SEGMENT_FEATURES)
    with cached(scaler.apply(features_df)) as points:
        centres = dict(zip(k_values, clustering.k_means(points, k_values, seed)))
        results = clustering.evaluate_clusterings(
            points, list(centres.values())
        ).collect()
    rows = [
        (k, scaler.rows, centres[k].tolist(), *metrics)
        for k, *metrics in sorted(results)
    ]
    schema = """k int, n bigint, centers array<array<double>>, sizes array<bigint>,
        inertia double, silhouette double"""
    return create_local_df(prepared.sparkSession, rows, schema)


def project(prepared: DataFrame, n_components: int = 2) -> DataFrame:
    """Project every applicant onto the leading principal components for visualisation."""
    features_df = fill_missing_segment_features(prepared)
    projected = PcaProjection.fit(features_df).apply(features_df, n_components)
    return projected.select("applicant_id", *COMPONENT_COLUMNS[:n_components])
