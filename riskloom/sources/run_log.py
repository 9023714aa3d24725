"""Training run log: an append-only table with one row per setting or metric."""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import create_local_df
from riskloom.sources.schemas import DOUBLE, INSTANT, TEXT, table
from riskloom.sources.sinks import join_path

RUN_LOG_SCHEMA = table(
    run_id=TEXT,
    job=TEXT,
    logged_at=INSTANT,
    kind=TEXT,
    name=TEXT,
    text=TEXT,
    number=DOUBLE,
)


def log_run(
    spark: SparkSession,
    folder: str,
    job_name: str,
    settings: Mapping[str, object],
    metrics: Mapping[str, float | None],
) -> str:
    """Append a run to the log in ``folder`` and return its run ID."""
    run_id, now = uuid.uuid4().hex, datetime.now(UTC)
    entries = [
        (run_id, job_name, now, kind, name, _str_or_none(value), _float_or_none(value))
        for kind, values in (("setting", settings), ("metric", metrics))
        for name, value in values.items()
    ]
    run_df = create_local_df(spark, entries, RUN_LOG_SCHEMA)
    run_df.coalesce(1).write.mode("append").parquet(join_path(folder, "run_log"))
    return run_id


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read all runs logged in ``folder``."""
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(join_path(folder, "run_log"))


def _str_or_none(value: object) -> str | None:
    return None if value is None else str(value)


def _float_or_none(value: object) -> float | None:
    return float(value) if isinstance(value, int | float) else None
