"""Training image augmentation, to keep a classifier from overfitting to exact framing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    cos,
    explode,
    isnull,
    lit,
    radians,
    sequence,
    sin,
    struct,
)

from riskloom.functions.numbers import draw
from riskloom.plans.images.catalog import TRAIN
from riskloom.plans.images.pixels import decoded, filter_labelled_images, quarantine
from riskloom.plans.policy import SEED
from riskloom.sources.pictures import encode_png_uint8, resample


@dataclass(frozen=True)
class AugmentationConfig:
    """Maximum magnitude of each augmentation, in either direction.

    Rotation is in degrees, zoom and shift are fractions of the image size, and brightness is a
    fraction of the greyscale range.
    """

    rotation_degrees: float = 15.0
    zoom: float = 0.10
    shift: float = 0.10
    brightness: float = 0.15


def augment(
    files: DataFrame,
    output_dir: str,
    size: int = 224,
    copies: int = 1,
    config: AugmentationConfig = AugmentationConfig(),
    seed: int = SEED,
) -> DataFrame:
    """Return resized, augmented ``copies`` of each training image as greyscale PNG ``content``.

    The random parameters are derived from the path, copy number and seed, and returned as columns,
    so every image is reproducible and auditable. Files that cannot be decoded are quarantined.
    """

    def sample_uniform(salt: str) -> Column:
        return draw(salt, seed, "path", "copy_no")

    def sample_symmetric(salt: str, limit: float) -> Column:
        return (2 * sample_uniform(salt) - 1) * limit

    @arrow_udf("binary")
    def encode_png(batch: pa.Array) -> pa.Array:
        arrays = (
            np.frombuffer(image.as_buffer(), np.uint8).reshape(size, size)
            for image in batch
        )
        return pa.array([encode_png_uint8(pixels) for pixels in arrays], pa.binary())

    augmentation_params = {
        "flipped": sample_uniform("flip") < 0.5,
        "rotation_degrees": sample_symmetric("rotation", config.rotation_degrees),
        "zoom": 1 + sample_symmetric("zoom", config.zoom),
        "shift_x": sample_symmetric("shift_x", config.shift),
        "shift_y": sample_symmetric("shift_y", config.shift),
        "brightness": sample_symmetric("brightness", config.brightness),
    }
    train_files = filter_labelled_images(files).filter(col("split") == TRAIN)
    images = decoded(train_files.select("path", "class_name", "content"))
    # Decoding a second time is much cheaper than materializing every augmented image.
    quarantine(images, output_dir)
    images_with_params = (
        images.filter(isnull("fault"))
        .drop("fault")
        .withColumn("copy_no", explode(sequence(lit(1), lit(copies))))
        .withColumns(augmentation_params)
    )
    return apply_augmentations(images_with_params, size, as_bytes=True).select(
        *("path", "class_name", "copy_no", *augmentation_params, "width", "height"),
        encode_png("levels").alias("content"),
    )


def apply_augmentations(
    images: DataFrame, size: int, as_bytes: bool = False
) -> DataFrame:
    """Resize decoded images to ``size`` x ``size`` and apply each row's augmentation parameters.

    ``as_bytes`` quantizes ``levels`` to uint8 binary (0-255), which is much cheaper to transfer.
    """
    side = lit(size)
    angle = radians("rotation_degrees")
    scaled_rotation = cos(angle) / col("zoom"), sin(angle) / col("zoom")
    offsets = (
        col(name).cast("double") for name in ("shift_x", "shift_y", "brightness")
    )
    transform_params = side, col("flipped"), *scaled_rotation, *offsets
    image = struct("levels", "width", "height")
    pixels = resample(images.sparkSession, image, transform_params, as_bytes)
    return images.withColumns({"levels": pixels, "width": side, "height": side})
