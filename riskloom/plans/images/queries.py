"""Image reports and jobs that run on the files in a data directory.

Classification jobs first train a model on the training split of the same files.
Jobs that decode images write each failed file and its reason to the ``quarantine`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.plans.images import catalog, classifier, pixels
from riskloom.plans.images.augmentation import augment
from riskloom.session import materialize, make_run_path
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_table, table_path


def image_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images per split and class, with class percentages and balanced class weights."""
    return catalog.build_inventory(_read_image_files(spark, data_dir))


def image_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each file's format and validation status, and quarantine rejected files."""
    validation_results = materialize(
        catalog.validate_uploads(_read_image_files(spark, data_dir)).drop("content")
    )
    rejected = validation_results.filter(col("status") != "ok")
    write_table(rejected, output_dir or make_run_path(spark, "uploads"), "quarantine")
    return validation_results.select("path", "file_format", "status")


def image_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with identical content and report whether they span splits or classes."""
    return catalog.find_duplicates(_read_image_files(spark, data_dir))


def image_class_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 200 training images per class for review."""
    return catalog.sample_for_review(_read_image_files(spark, data_dir))


def image_size_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return resolution and file size statistics per split and class."""
    return pixels.profile_image_sizes(
        _read_image_files(spark, data_dir), _folder(spark, output_dir)
    )


def image_intensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the dimensions and mean grey level of each labelled image."""
    return pixels.measure_images(
        _read_image_files(spark, data_dir), _folder(spark, output_dir)
    ).drop("length")


def image_grey_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the histogram of pixel grey levels per split and class."""
    return pixels.compute_grey_histogram(
        _read_image_files(spark, data_dir), _folder(spark, output_dir)
    )


def image_augmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return 224x224 training images with random flip, rotation, zoom, shift and brightness."""
    return augment(_read_image_files(spark, data_dir), _folder(spark, output_dir))


def image_classifier_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the pneumonia classifier; return its predictions on the test split."""
    run_dir = _folder(spark, output_dir)
    return classifier.train_classifier(
        spark, table_path(data_dir, "image_files"), run_dir
    )


def image_batch_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the predicted class, probability and confidence for each valid image."""
    files = _read_image_files(spark, data_dir)
    run_dir = _folder(spark, output_dir)
    model, _ = classifier.fit_classifier(
        classifier.build_labelled_examples(files, run_dir)
    )
    classifier.save_model(spark, model, run_dir)
    return classifier.predict(files, run_dir, run_dir)


def image_activation_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a heat map per image of the regions that contributed to its prediction."""
    files = _read_image_files(spark, data_dir)
    run_dir = _folder(spark, output_dir)
    model, _ = classifier.fit_classifier(
        classifier.build_labelled_examples(files, run_dir)
    )
    return classifier.compute_activation_maps(files, model, run_dir)


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or make_run_path(spark, "pictures")


def _read_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")
