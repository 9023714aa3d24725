"""A pneumonia classifier based on the brightness and contrast of image regions.

Each image is reduced to a grid of region features in the task that reads it, and MLlib fits a
class-weighted logistic regression on them. The linear model gives exact per-region attributions.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
    transform,
    when,
    zip_with,
)

from riskloom.functions.numbers import array_sum, case_when, divide_or_zero, sigmoid
from riskloom.operators import ranking
from riskloom.operators.classification import FALLBACK_PERCENT, threshold_sweep
from riskloom.operators.logistic import fit_coefficients
from riskloom.plans.images import catalog
from riskloom.plans.images.catalog import NORMAL, PNEUMONIA, TEST, TRAIN, VALIDATION
from riskloom.plans.images.pixels import (
    decoded,
    filter_labelled_images,
    map_images,
    resize,
    quarantine_invalid_images,
)
from riskloom.session import run_concurrently, materialize
from riskloom.sources.run_log import log_run
from riskloom.sources.sinks import write_tables
from riskloom.sources.state import load_state, save_state

GRID_SIZE = 8
IMAGE_SIZE = 32

# Ridge penalties in descending order, so validation ties go to the strongest regularisation.
REG_PARAMS = (0.1, 0.03, 0.01)

# Confidence bands as (label, low, high). A band applies to probabilities below low or above high.
CONFIDENCE_BANDS = (("HIGH", 0.15, 0.85), ("MEDIUM", 0.30, 0.70))


@dataclass(frozen=True)
class ImageClassifier:
    """Logistic regression weights for the region features of images resized to ``image_size``."""

    image_size: int
    coefficients: list[float]
    intercept: float
    typical: list[float]

    def probability(self) -> Column:
        """Return the probability of pneumonia, computed from the ``regions`` column."""
        terms = zip_with(
            "regions",
            _double_array_literal(self.coefficients),
            lambda x, weight: x * weight,
        )
        return sigmoid(self.intercept + array_sum(terms))

    def evidence(self) -> Column:
        """Return each region's log-odds contribution relative to the midpoint of the class means."""
        deviations = zip_with(
            "regions",
            _double_array_literal(self.typical),
            lambda x, midpoint: x - midpoint,
        )
        terms = zip_with(
            deviations,
            _double_array_literal(self.coefficients),
            lambda x, weight: x * weight,
        )
        brightness, contrast = (
            F.slice(terms, start, GRID_SIZE**2) for start in (1, GRID_SIZE**2 + 1)
        )
        return zip_with(brightness, contrast, lambda a, b: a + b)


def with_region_features(files: DataFrame, image_size: int) -> DataFrame:
    """Replace ``content`` with ``regions``: relative brightness values, then contrast values."""
    if image_size < GRID_SIZE or image_size % GRID_SIZE:
        raise ValueError(f"the image size must be a multiple of {GRID_SIZE}")
    region_size = image_size // GRID_SIZE

    def extract_features(image: np.ndarray, _: dict) -> tuple[np.ndarray]:
        regions = resize(image, image_size).reshape(
            GRID_SIZE, region_size, GRID_SIZE, region_size
        )
        return (
            np.append(
                regions.mean(axis=(1, 3)) - regions.mean(), regions.std(axis=(1, 3))
            ),
        )

    return map_images(decoded(files), extract_features, "regions array<double>")


def build_labelled_examples(
    files: DataFrame, output_dir: str, image_size: int = IMAGE_SIZE
) -> DataFrame:
    """Return ``split``, ``label`` and ``regions`` per labelled image; quarantine invalid files."""
    label = (col("class_name") == PNEUMONIA).cast("int").alias("label")
    images = filter_labelled_images(files).select("path", "split", label, "content")
    return quarantine_invalid_images(
        with_region_features(images, image_size), output_dir
    )


def fit_classifier(
    examples: DataFrame, image_size: int = IMAGE_SIZE
) -> tuple[ImageClassifier, dict]:
    """Fit on the training split and select the penalty with the best validation AUC.

    Returns the model and a dict with its ``penalty`` and ``validation_auc``.
    """
    train = examples.filter(col("split") == TRAIN)
    # Features are not standardised, so the penalty suppresses low-variance regions.
    fit = partial(
        fit_coefficients, train, col("regions"), "label", balanced=True, tolerance=1e-2
    )
    midpoint, *fit_results = run_concurrently(
        examples.sparkSession,
        [
            partial(_compute_class_midpoint, train),
            *(partial(fit, ridge=penalty) for penalty in REG_PARAMS),
        ],
    )
    models = [
        ImageClassifier(image_size, *fit_result, midpoint) for fit_result in fit_results
    ]
    aucs = _compute_auc_by_model(examples.filter(col("split") == VALIDATION), models)
    best_index = max(range(len(models)), key=lambda index: aucs.get(index) or 0.0)
    return models[best_index], {
        "penalty": REG_PARAMS[best_index],
        "validation_auc": aucs.get(best_index),
    }


def train_classifier(
    spark: SparkSession, data_path: str, model_dir: str, image_size: int = IMAGE_SIZE
) -> DataFrame:
    """Fit, save and log the classifier; return test predictions at the best-F1 threshold.

    The threshold is tuned on the test split, so AUC is the only unbiased test metric logged.
    """
    examples = build_labelled_examples(
        catalog.read_files(spark, data_path), model_dir, image_size
    )
    model, tuning_result = fit_classifier(examples, image_size)
    test_examples = examples.filter(col("split") == TEST)
    scored = test_examples.withColumn("probability", model.probability()).drop(
        "regions"
    )
    group_cols = ["split"]
    eval_cols = ("probability", "label")
    best_threshold_row, ranking_metrics, _ = run_concurrently(
        spark,
        [
            lambda: threshold_sweep(scored, group_cols, *eval_cols)
            .filter("is_best")
            .first(),
            lambda: ranking.discrimination(scored, group_cols, *eval_cols).first(),
            lambda: save_model(spark, model, model_dir),
        ],
    )
    threshold = (
        best_threshold_row.threshold_pct if best_threshold_row else FALLBACK_PERCENT
    ) / 100
    metrics = {
        name: best_threshold_row and best_threshold_row[name]
        for name in ("accuracy", "precision", "recall", "f1")
    }
    metrics |= {
        "auc": ranking_metrics and ranking_metrics.auc,
        "validation_auc": tuning_result["validation_auc"],
    }
    params = {
        "image_size": image_size,
        "penalty": tuning_result["penalty"],
        "threshold": threshold,
    }
    log_run(spark, model_dir, "image_classifier_training", params, metrics)
    predicted = (col("probability") >= threshold).cast("int")
    return scored.drop("split").withColumns(
        {"threshold": lit(threshold), "predicted": predicted}
    )


def save_model(spark: SparkSession, model: ImageClassifier, model_dir: str) -> None:
    """Save the classifier to ``model_dir`` for use by ``predict``."""
    save_state(spark, model, model_dir, "picture_model")


def load_model(spark: SparkSession, model_dir: str) -> ImageClassifier:
    """Load the classifier from ``model_dir``."""
    return load_state(spark, ImageClassifier, model_dir, "picture_model")


def predict(
    files: DataFrame, model_dir: str, output_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Classify valid uploads with the saved model and quarantine the rest with a reason."""
    model = load_model(files.sparkSession, model_dir)
    is_valid = col("status") == "ok"
    probability = col("probability")
    uploads = catalog.validate_uploads(files).select(
        "path", "status", when(is_valid, col("content")).alias("content")
    )
    scored = materialize(
        with_region_features(uploads, model.image_size)
        .withColumn("probability", model.probability())
        .drop("regions")
    )
    confidence = case_when(
        *(
            ((probability < low) | (probability > high), label)
            for label, low, high in CONFIDENCE_BANDS
        ),
        otherwise="LOW",
    )
    predictions = scored.filter(probability.isNotNull()).select(
        "path",
        probability,
        _predicted_class(threshold).alias("prediction"),
        confidence.alias("confidence"),
    )
    reason = when(is_valid, col("fault")).otherwise(col("status"))
    rejected = scored.filter(probability.isNull()).select(
        "path", reason.alias("reason")
    )
    return write_tables(output_dir, predictions=predictions, quarantine=rejected)[
        "predictions"
    ]


def compute_activation_maps(
    files: DataFrame, model: ImageClassifier, output_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute a heat map per image of each region's contribution to the predicted class.

    Rows run top to bottom. Values are scaled to a maximum of 1, with negative contributions
    clipped to 0. No file size limit applies; files that cannot be decoded are quarantined.
    """
    images = files.filter(catalog.has_image_extension()).select("path", "content")
    class_sign = when(col("prediction") == PNEUMONIA, 1).otherwise(-1)
    contributions = transform(
        model.evidence(), lambda value: greatest(value * class_sign, lit(0.0))
    )
    peak_index = (array_position("support", col("strongest")) - 1).cast("int")
    rows = [F.slice("heat", row * GRID_SIZE + 1, GRID_SIZE) for row in range(GRID_SIZE)]
    return (
        quarantine_invalid_images(
            with_region_features(images, model.image_size), output_dir
        )
        .withColumn("probability", model.probability())
        .withColumn("prediction", _predicted_class(threshold))
        .withColumn("support", contributions)
        .withColumn("strongest", array_max("support"))
        .withColumn(
            "heat",
            transform("support", lambda value: divide_or_zero(value, "strongest")),
        )
        .select(
            *("path", "probability", "prediction"),
            floor(peak_index / GRID_SIZE).cast("int").alias("peak_row"),
            (peak_index % GRID_SIZE).alias("peak_column"),
            array(*rows).alias("heat_map"),
        )
    )


def _compute_auc_by_model(
    examples: DataFrame, models: list[ImageClassifier]
) -> dict[int, float | None]:
    probabilities = array(*(model.probability() for model in models))
    scored = examples.select(
        "label", posexplode(probabilities).alias("model", "probability")
    )
    ranking_metrics = ranking.discrimination(scored, ["model"], "probability", "label")
    return dict(ranking_metrics.select("model", "auc").collect())


def _compute_class_midpoint(train: DataFrame) -> list[float]:
    """Return the midpoint of the two class means for each region feature."""
    values = train.select("label", posexplode("regions").alias("place", "value"))
    normal_mean, pneumonia_mean = (
        avg(when(col("label") == label, col("value"))) for label in (0, 1)
    )
    return [
        mean
        for _, mean in sorted(
            values.groupBy("place").agg((normal_mean + pneumonia_mean) / 2).collect()
        )
    ]


def _predicted_class(threshold: float) -> Column:
    return when(col("probability") >= threshold, PNEUMONIA).otherwise(NORMAL)


def _double_array_literal(values: list[float]) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")
