"""Catalog and validate image files by path and raw bytes, without decoding them."""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    endswith,
    get,
    lit,
    md5,
    row_number,
    startswith,
    substr,
)

from riskloom.functions.numbers import case_when, safe_divide, rounded_percent
from riskloom.operators.reshape import union_by_name
from riskloom.operators.running import add_running_totals
from riskloom.session import materialize, create_local_df, spread
from riskloom.sources import files as file_system
from riskloom.sources.pictures import JPEG_END, JPEG_START, PNG_END, PNG_START
from riskloom.sources.schemas import IMAGE_FILES

TRAIN, VALIDATION, TEST = SPLITS = ("train", "val", "test")
NORMAL, PNEUMONIA = CLASSES = ("NORMAL", "PNEUMONIA")

IMAGE_SUFFIX_PATTERN = r"\.(jpeg|jpg|png)\z"
HIDDEN_PATH_PATTERN = r"(\A|/)[._]"
WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
MAX_UPLOAD_BYTES = 5 * 1024 * 1024
FORMAT_SIGNATURES = {"jpeg": (JPEG_START, JPEG_END), "png": (PNG_START, PNG_END)}


def read_files(spark: SparkSession, path: str, include_empty: bool = True) -> DataFrame:
    """Read files from a ``split/class/name`` directory tree or an equivalent Parquet table.

    Spark skips empty files. ``include_empty`` finds them with a distributed listing, which requires
    a file system that pyarrow can open.
    """
    path = str(path).rstrip("/")
    if path.endswith(".parquet"):
        return spark.read.schema(IMAGE_FILES).parquet(path)
    root = file_system.qualify_path(spark, path)
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = raw.withColumn("path", substr("path", lit(len(root) + 2))).toDF(
        *IMAGE_FILES.names
    )
    return (
        union_by_name(files, _find_empty_files(spark, root)) if include_empty else files
    )


def with_split_and_class(files: DataFrame) -> DataFrame:
    """Add the first two path segments as ``split`` and ``class_name``."""
    segments = F.split("path", "/")
    return files.withColumns(
        {"split": get(segments, 0), "class_name": get(segments, 1)}
    )


def in_class_folder() -> Column:
    """Check whether a file is directly under a known ``split/class`` directory."""
    return col("path").rlike(rf"\A({'|'.join(SPLITS)})/({'|'.join(CLASSES)})/[^/]+\z")


def has_image_extension() -> Column:
    """Check whether a file has an image extension (case-insensitive)."""
    return col("path").rlike(f"(?i){IMAGE_SUFFIX_PATTERN}")


def has_valid_signature() -> Column:
    """Check whether a file's header and trailer bytes match the same supported image format."""
    content = col("content")
    signature_checks = [
        (startswith(content, lit(header)), endswith(content, lit(trailer)))
        for header, trailer in FORMAT_SIGNATURES.values()
    ]
    return case_when(*signature_checks, otherwise=False)


def validate_uploads(files: DataFrame) -> DataFrame:
    """Add the detected ``file_format`` and the upload ``status`` ('ok' or the rejection reason)."""
    format_cases = [
        (startswith("content", lit(header)), name)
        for name, (header, _) in FORMAT_SIGNATURES.items()
    ]
    status = case_when(
        (~has_image_extension(), "bad_type"),
        (col("length") > MAX_UPLOAD_BYTES, "too_large"),
        (~has_valid_signature(), "corrupt"),
        otherwise="ok",
    )
    return files.withColumns(
        {"file_format": case_when(*format_cases), "status": status}
    )


def build_inventory(files: DataFrame) -> DataFrame:
    """Count images per split and class, with class percentages and balanced class weights."""
    labelled = with_split_and_class(files.filter(in_class_folder())).select(
        "split", "class_name", "path"
    )
    folder_keys = [(split, name) for split in SPLITS for name in CLASSES]
    folders = create_local_df(
        files.sparkSession, folder_keys, "split string, class_name string"
    )
    counts = (
        union_by_name(labelled, folders)
        .groupBy("split", "class_name")
        .agg(
            count_if(col("path").rlike(IMAGE_SUFFIX_PATTERN)).alias("images"),
            count("path").alias("all_files"),
        )
    )
    split_window = Window.partitionBy("split")
    return counts.withColumn("split_images", F.sum("images").over(split_window)).select(
        *("split", "class_name", "images", "split_images"),
        rounded_percent("images", "split_images", places=1, half_even=True).alias(
            "class_pct"
        ),
        "all_files",
        safe_divide(avg("all_files").over(split_window), "all_files").alias(
            "class_weight"
        ),
    )


def find_duplicates(files: DataFrame) -> DataFrame:
    """Group duplicate files by content hash and count the splits and classes each group spans.

    Hashes are shuffled instead of file contents, and counts are pre-aggregated per folder before
    the shuffle.
    """
    return (
        with_split_and_class(files.filter(col("length") > 0))
        .groupBy(md5("content").alias("content_md5"), "length", "split", "class_name")
        .agg(count("*").alias("files"), F.min("path").alias("path"))
        .groupBy("content_md5")
        .agg(
            F.sum("files").alias("files"),
            F.min("path").alias("kept_path"),
            (F.max("length") * (F.sum("files") - 1)).alias("wasted_bytes"),
            count_distinct("split").cast("int").alias("splits"),
            count_distinct("class_name").cast("int").alias("classes"),
        )
        .filter(col("files") > 1)
    )


def sample_for_review(files: DataFrame, per_class: int = 200) -> DataFrame:
    """Return the first ``per_class`` training JPEGs of each class, ordered by path.

    Up to Spark's window group limit threshold, each task shuffles only its top rows. Larger samples
    are ranked across range partitions to avoid sorting an entire class in a single task.
    """
    candidates = with_split_and_class(
        files.filter(in_class_folder() & col("path").endswith(".jpeg"))
    )
    candidates = candidates.filter(col("split") == TRAIN).select("class_name", "path")
    if per_class <= int(files.sparkSession.conf.get(WINDOW_GROUP_LIMIT_CONF)):
        class_window = Window.partitionBy("class_name").orderBy("path")
        ranked = candidates.withColumn("sample_no", row_number().over(class_window))
    else:
        ranked = add_running_totals(
            candidates, ["class_name"], ["path"], {"sample_no": lit(1)}
        )
    sample = ranked.filter(col("sample_no") <= per_class)
    return sample.select("class_name", col("sample_no").cast("int"), "path")


def _find_empty_files(spark: SparkSession, root: str) -> DataFrame:
    """Find zero-byte files with a breadth-first directory listing distributed across tasks."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root_path = fs.FileSystem.from_uri(quote(root, safe=":/"))
        for folder in (name for batch in batches for name in batch["path"].to_pylist()):
            entries = arrow_fs.get_file_info(
                fs.FileSelector(f"{root_path}/{folder}".rstrip("/"))
            )
            if matches := [entry for entry in entries if not entry.size]:
                paths = [entry.path[len(root_path) + 1 :] for entry in matches]
                yield pa.record_batch(
                    {"path": paths, "is_file": [entry.is_file for entry in matches]}
                )

    listings = []
    folders = create_local_df(spark, [("",)], "path string")
    while not folders.isEmpty():
        listing = spread(folders).mapInArrow(
            list_folders, "path string, is_file boolean"
        )
        listings.append(materialize(listing))
        folders = listings[-1].filter(~col("is_file"))
    empty_files = union_by_name(*listings).filter(
        col("is_file") & ~col("path").rlike(HIDDEN_PATH_PATTERN)
    )
    return empty_files.select("path", lit(0).alias("length"), lit(b"").alias("content"))
