"""Image decoding and pixel statistics. Images are decoded on read; only metrics go downstream."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    inline,
    isnull,
    lit,
    map_from_entries,
    rint,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.numbers import array_sum
from riskloom.operators.quantiles import describe
from riskloom.operators.reshape import melt
from riskloom.plans.images.catalog import (
    has_image_extension,
    in_class_folder,
    has_valid_signature,
    with_split_and_class,
)
from riskloom.session import materialize, spread
from riskloom.sources.pictures import decode_grey
from riskloom.sources.sinks import write_table

FOLDER_COLUMNS = ["split", "class_name"]
GREY_LEVELS = 256

# Output rows can contain whole images, so keep Arrow batches small.
IMAGES_PER_BATCH = 256


def filter_labelled_images(files: DataFrame) -> DataFrame:
    """Return the image files in class folders, with their ``split`` and ``class_name``."""
    return with_split_and_class(files.where(in_class_folder() & has_image_extension()))


def decoded(files: DataFrame) -> DataFrame:
    """Decode ``content`` into ``width``, ``height`` and ``levels``, or set ``fault`` on failure.

    ``fault`` is 'corrupt', 'undecodable' or 'too_many_pixels'. Invalid files never fail the job.
    """
    image = decode_grey(files.sparkSession, when(has_valid_signature(), col("content")))
    # The inline generator ensures each image is decoded once, however often it is used downstream.
    images = spread(files).select(
        "*", has_valid_signature().alias("intact"), inline(array(image))
    )
    error_reason = when(col("intact"), col("fault")).otherwise("corrupt")
    return images.withColumn("fault", error_reason).drop("content", "intact")


def quarantine(images: DataFrame, output_dir: str) -> None:
    """Write the path and reason of each row with a ``fault`` to the ``quarantine`` table."""
    rejected = images.dropna(subset="fault").select(
        "path", col("fault").alias("reason")
    )
    write_table(rejected.distinct(), output_dir, "quarantine")


def quarantine_invalid_images(images: DataFrame, output_dir: str) -> DataFrame:
    """Materialize the input, quarantine rows with a ``fault`` and return the valid rows."""
    images = materialize(images)
    quarantine(images, output_dir)
    return images.where(isnull("fault")).drop("fault")


def map_images(
    images: DataFrame, func: Callable[[np.ndarray, dict], tuple], schema: str
) -> DataFrame:
    """Replace each decoded image with the ``schema`` columns returned by ``func(image, row)``.

    The new columns are null for files that failed to decode.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = images.drop("width", "height", "levels").schema
    output_schema = StructType([*passthrough_schema, *added_schema])
    arrow_schema = to_arrow_schema(output_schema)

    def map_row(row: dict, height: pa.Scalar, levels: pa.ListScalar) -> dict:
        if not levels.is_valid:
            return row
        image = levels.values.to_numpy().reshape(height.as_py(), -1)
        return row | dict(zip(added_schema.names, func(image, row)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), IMAGES_PER_BATCH):
                chunk = batch.slice(start, IMAGES_PER_BATCH)
                rows = chunk.select(passthrough_schema.names).to_pylist()
                rows = list(map(map_row, rows, chunk["height"], chunk["levels"]))
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return images.mapInArrow(map_partition, output_schema)


def resize(image: np.ndarray, size: int) -> np.ndarray:
    """Resize to ``size`` x ``size`` with bilinear interpolation, antialiasing when downsampling."""

    def compute_weights(length: int) -> np.ndarray:
        centres = (np.arange(size) + 0.5) * length / size - 0.5
        raw_weights = 1 - np.abs(centres[:, None] - np.arange(length)) / max(
            length / size, 1
        )
        weights = np.maximum(raw_weights, 0)
        return weights / weights.sum(axis=1, keepdims=True)

    height, width = image.shape
    return compute_weights(height) @ image @ compute_weights(width).T


def measure_images(files: DataFrame, output_dir: str) -> DataFrame:
    """Return ``length``, ``width``, ``height`` and ``mean_intensity`` for each labelled image."""
    images = decoded(
        filter_labelled_images(files).select(
            "path", *FOLDER_COLUMNS, "length", "content"
        )
    )
    image_stats = images.withColumn(
        "mean_intensity", array_sum("levels") / F.size("levels")
    )
    return quarantine_invalid_images(image_stats.drop("levels"), output_dir)


def profile_image_sizes(files: DataFrame, output_dir: str) -> DataFrame:
    """Compute summary statistics of width, height and file size (KB) per split and class."""
    sizes = measure_images(files, output_dir).withColumn(
        "size_kb", col("length") / 1024
    )
    values = melt(sizes, ["width", "height", "size_kb"], "measure", FOLDER_COLUMNS)
    return describe(values, [*FOLDER_COLUMNS, "measure"], "value")


def compute_grey_histogram(files: DataFrame, output_dir: str) -> DataFrame:
    """Compute the pixel count and share of each of the 256 grey levels per split and class."""
    level = rint(col("level") * (GREY_LEVELS - 1)).cast("int").alias("grey_level")
    invalid_file_path = when(col("fault").isNotNull(), col("path")).alias("path")
    counts = (
        decoded(
            filter_labelled_images(files).select("path", *FOLDER_COLUMNS, "content")
        )
        .withColumn("level", explode_outer("levels"))
        .groupBy(*FOLDER_COLUMNS, level, "fault", invalid_file_path)
        .count()
    )
    return (
        quarantine_invalid_images(counts, output_dir)
        .groupBy(*FOLDER_COLUMNS)
        .agg(
            map_from_entries(collect_list(struct("grey_level", "count"))).alias(
                "found"
            ),
            F.sum("count").alias("total"),
        )
        .withColumn("grey_level", explode(sequence(lit(0), lit(GREY_LEVELS - 1))))
        .withColumn("pixels", coalesce(col("found")[col("grey_level")], lit(0)))
        .select(
            *FOLDER_COLUMNS,
            "grey_level",
            "pixels",
            (col("pixels") / col("total")).alias("share")
        )
    )
