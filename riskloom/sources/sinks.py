"""Writers for job output.

Each job writes named tables under its output directory. A rerun replaces those tables using
Spark's overwrite mode; the directory itself and its other contents are left untouched.
"""

from functools import partial

from pyspark.sql import DataFrame

from riskloom.session import run_concurrently

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def join_path(folder: str, name: str) -> str:
    """Validate a table name and return its path under ``folder``."""
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a plain table name")
    return f"{str(folder).rstrip('/')}/{name}"


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a Parquet table and read it back so downstream steps do not recompute it."""
    path = join_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_sorted_partitions(
    rows: DataFrame, folder: str, name: str, partition_col: str, sort_col: str
) -> DataFrame:
    """Write a Parquet table partitioned by ``partition_col`` and read it back.

    Within each partition, reading the files in name order yields rows sorted by ``sort_col``.
    """
    path = join_path(folder, name)
    sorted_df = rows.repartitionByRange(partition_col, sort_col).sortWithinPartitions(
        partition_col, sort_col
    )
    writer = sorted_df.write.option("partitionOverwriteMode", "static").partitionBy(
        partition_col
    )
    writer.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write several independent tables concurrently with ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(write_table, rows, folder, name) for name, rows in tables.items()]
    return dict(zip(tables, run_concurrently(spark, writes)))


def export_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Write CSV for spreadsheets and dashboards, with a header, a UTF-8 BOM and UTC timestamps.

    Spark has no BOM option, so the BOM is prepended to the first column name in each file's header.
    """
    first_col = rows.columns[0]
    rows.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col).write.option(
        "timeZone", "UTC"
    ).csv(
        join_path(folder, name),
        mode="overwrite",
        header=True,
        encoding="UTF-8",
        escape='"',
        dateFormat="yyyy-MM-dd",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSS",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
