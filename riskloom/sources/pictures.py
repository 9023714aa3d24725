"""Decode and resample image columns in the JVM, and encode single images as PNG.

Spark's image source decodes only whole files, not a binary column. ``GreyLevels.java`` exposes the
same JDK codecs as a UDF. ``VariedLevels.java`` handles resampling, because array expressions are
too slow: Spark interprets them pixel by pixel. Both are compiled on first use by Spark's bundled
Janino compiler, so the library needs no build step.
"""

import io
import struct
import threading
import zipfile
import zlib
from collections.abc import Sequence
from importlib import resources

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit

from riskloom.functions.numbers import ColumnOrName, column
from riskloom.session import make_run_path
from riskloom.sources import files

# Magic bytes at the start and end of each file format.
JPEG_START = bytes.fromhex("FFD8FF")
JPEG_END = bytes.fromhex("FFD9")
PNG_START = bytes.fromhex("89504E470D0A1A0A")
PNG_END = bytes.fromhex("49454E44AE426082")

DECODER_UDF_NAME = "riskloom_grey_levels"
DECODED_IMAGE_SCHEMA = (
    "struct<width: int, height: int, levels: array<float>, fault: string>"
)

_REGISTRATION_LOCK = threading.Lock()


def decode_grey(spark: SparkSession, content: ColumnOrName) -> Column:
    """Decode an image to ``width``, ``height`` and row-major greyscale ``levels`` in [0, 1].

    If decoding fails, ``fault`` holds the error.
    """
    return _call_java_udf(
        spark, DECODER_UDF_NAME, "GreyLevels", DECODED_IMAGE_SCHEMA, column(content)
    )


def resample(
    spark: SparkSession,
    image: Column,
    transform_params: Sequence[Column],
    as_bytes: bool,
) -> Column:
    """Return the pixels of a transformed square image. See ``VariedLevels.java`` for parameters."""
    suffix, return_type = (
        ("bytes", "binary") if as_bytes else ("levels", "array<float>")
    )
    inputs = image, F.struct(*transform_params, lit(as_bytes))
    return _call_java_udf(
        spark, f"riskloom_varied_{suffix}", "VariedLevels", return_type, *inputs
    )


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode pixel values in [0, 1] as an 8-bit PNG: greyscale for 2D arrays, RGB for 3D."""
    return encode_png_uint8(np.rint(np.clip(pixels, 0, 1) * 255).astype(np.uint8))


def encode_png_uint8(pixels: np.ndarray) -> bytes:
    """Encode uint8 pixel values as a PNG: greyscale for 2D arrays, RGB for 3D."""
    height, width = pixels.shape[:2]
    scanlines = pixels.reshape(height, -1)
    chunks = {
        b"IHDR": struct.pack(
            ">IIBBBBB", width, height, 8, 2 * (pixels.ndim - 2), 0, 0, 0
        ),
        b"IDAT": zlib.compress(np.pad(scanlines, ((0, 0), (1, 0))).tobytes(), level=1),
        b"IEND": b"",
    }
    return PNG_START + b"".join(
        len(data).to_bytes(4)
        + chunk_type
        + data
        + zlib.crc32(chunk_type + data).to_bytes(4)
        for chunk_type, data in chunks.items()
    )


def _call_java_udf(
    spark: SparkSession, name: str, class_name: str, return_type: str, *inputs: Column
) -> Column:
    with _REGISTRATION_LOCK:
        if not spark.catalog.functionExists(name):
            _register_java_udf(spark, name, class_name, return_type)
    return call_function(name, *inputs)


def _register_java_udf(
    spark: SparkSession, name: str, class_name: str, return_type: str
) -> None:
    """Compile and register a Java UDF, shipping its JAR to executors via the shared directory."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        resources.files(__package__).joinpath(f"{class_name}.java").read_text()
    )
    jar = io.BytesIO()
    path = f"{make_run_path(spark, name)}.jar"
    with zipfile.ZipFile(jar, "w") as archive:
        for compiled_class, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{compiled_class.replace('.', '/')}.class", bytecode)
    files.write_bytes(spark, path, jar.getvalue())
    spark.sql(f'ADD JAR "{files.qualify_path(spark, path)}"')
    java_udf = (
        compiler.getClassLoader().loadClass(f"riskloom.{class_name}").newInstance()
    )
    data_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(return_type)
    spark._jsparkSession.udf().register(name, java_udf, data_type)
