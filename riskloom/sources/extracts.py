"""Readers for CSV, JSON Lines and Parquet extracts from upstream systems."""

from collections.abc import Mapping
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.sources import files

CORRUPT_RECORD_COLUMN = "unreadable_record"

FORMAT_BY_SUFFIX = {
    ".csv": "csv",
    ".txt": "csv",
    ".json": "json",
    ".jsonl": "json",
    ".parquet": "parquet",
}

# RFC 4180. A null sentinel that never occurs keeps quoted empty strings distinct from nulls.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "\0",
    "timeZone": "UTC",
}


def infer_format(spark: SparkSession, path: str) -> str:
    """Infer the format from the suffix of the path or a file under it, defaulting to Parquet."""

    def match_formats(name: str) -> list[str]:
        suffixes = PurePosixPath(name.lower()).suffixes
        return [
            FORMAT_BY_SUFFIX[suffix]
            for suffix in suffixes
            if suffix in FORMAT_BY_SUFFIX
        ]

    formats = match_formats(str(path)) or match_formats(
        files.find_first_data_file(spark, path) or ""
    )
    return formats[-1] if formats else "parquet"


def read_extract(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    headers: Mapping[str, str] | None = None,
    absent: Mapping[str, Column] | None = None,
    keep_unreadable: bool = False,
    file_format: str | None = None,
    **csv_options: str,
) -> DataFrame:
    """Read a file, directory or glob into exactly the columns of ``schema``.

    ``file_format`` is "csv", "json" or "parquet"; by default it is inferred from the file names.

    CSV columns are matched by header, in any order, after renaming through ``headers``. A column
    may be missing only if ``absent`` provides a default for it. Values that cannot be parsed become
    null; ``keep_unreadable`` adds the raw text of those records in ``CORRUPT_RECORD_COLUMN``.
    """
    path, file_format = str(path), file_format or infer_format(spark, path)
    if file_format == "parquet":
        df = spark.read.schema(schema).parquet(path)
        df = df.withColumn(CORRUPT_RECORD_COLUMN, lit(None).cast("string"))
    elif file_format == "json":
        reader = spark.read.schema(with_corrupt_record_field(schema)).option(
            "timeZone", "UTC"
        )
        df = reader.json(path, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN)
    else:
        df = _read_csv(spark, path, schema, headers or {}, absent or {}, csv_options)
    return df.select(
        *schema.names, *([CORRUPT_RECORD_COLUMN] if keep_unreadable else [])
    )


def with_corrupt_record_field(schema: StructType) -> StructType:
    """Return the schema plus the column where CSV and JSON readers store malformed records."""
    return StructType(
        [*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )


def _read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headers: Mapping[str, str],
    absent: Mapping[str, Column],
    options: Mapping[str, str],
) -> DataFrame:
    options = {**CSV_DIALECT, **options}
    source_cols = spark.read.options(**options).csv(path).columns
    renamed_cols = [headers.get(source_col, source_col) for source_col in source_cols]
    missing_cols = [name for name in schema.names if name not in renamed_cols]
    if missing_required := [name for name in missing_cols if name not in absent]:
        raise ValueError(f"{path} lacks the columns {missing_required}")
    source_schema = StructType(
        [
            StructField(
                source_col,
                schema[name].dataType if name in schema.names else StringType(),
            )
            for source_col, name in zip(source_cols, renamed_cols)
        ]
    )
    # Spark can validate each file's header against the schema only if no column name is blank.
    check_headers = "_c0" not in source_cols
    reader = spark.read.options(**options).schema(
        with_corrupt_record_field(source_schema)
    )
    df = reader.csv(
        path,
        enforceSchema=not check_headers,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    defaults = {name: absent[name].cast(schema[name].dataType) for name in missing_cols}
    return df.withColumns(defaults).toDF(
        *renamed_cols, CORRUPT_RECORD_COLUMN, *defaults
    )
