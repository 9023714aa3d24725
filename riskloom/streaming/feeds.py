"""File source reader for Structured Streaming."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.sources import files
from riskloom.sources.extracts import (
    CSV_DIALECT,
    CORRUPT_RECORD_COLUMN,
    infer_format,
    with_corrupt_record_field,
)

# Process a backlog in micro-batches of this size to limit reprocessing after a restart.
MAX_BYTES_PER_BATCH = 256 * 2**30

# By default Spark ignores a file that arrives with a modification time more than a week old.
MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    file_format: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a directory, glob or single file as a stream with an explicit schema.

    The format is inferred from the file names by default. CSV columns must match the schema in
    name and order. Text formats add ``CORRUPT_RECORD_COLUMN``, which holds the raw text of
    malformed records.
    """
    path, file_format = str(path), file_format or infer_format(spark, path)
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        escaped_prefix = re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path[:-1])
        path = f"{escaped_prefix}[{path[-1]}]"
    reader = spark.readStream.format(file_format).schema(schema)
    if file_format != "parquet":
        reader = reader.schema(with_corrupt_record_field(schema))
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_RECORD_COLUMN)
    reader = reader.options(timeZone="UTC", maxFileAge=MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    if file_format == "csv":
        reader = reader.options(**CSV_DIALECT, enforceSchema="false")
    return reader.options(**options).load(path)
