"""Helpers to build test tables and compare results with DuckDB or brute-force references."""

import codecs
import csv
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.session import create_local_df
from riskloom.sources.schemas import TABLES

START = datetime(2024, 3, 1, tzinfo=UTC)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table, filling omitted columns with null and casting amounts to decimal."""
    schema = to_arrow_schema(TABLES[table_name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    typed_rows = [
        {
            column: (
                Decimal(str(value))
                if column in decimal_columns and value is not None
                else value
            )
            for column, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_input_df(
    spark: SparkSession, table_name: str, columns: str, *rows: tuple
) -> DataFrame:
    """Build an input DataFrame from space-separated column names and row tuples."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        make_arrow_table(table_name, records), TABLES[table_name]
    )


def make_hourly_power_df(spark: SparkSession, **meters: Iterable[float]) -> DataFrame:
    """Build hourly power readings starting at ``START``, assigning meter IDs in argument order."""
    rows = [
        (meter_id, START + timedelta(hours=hour), float(value))
        for meter_id, values in enumerate(meters.values())
        for hour, value in enumerate(values)
    ]
    return create_local_df(
        spark, rows, "meter_id long, hour_start timestamp, active_power double"
    )


def write_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(
            [_normalise_value(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual.column_names}: {actual_row} instead of {expected_row}"


def pairwise_auc(labels, scores) -> float:
    """Compute AUC as the fraction of concordant positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((score_diffs > 0) + 0.5 * (score_diffs == 0)))


def exact_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean silhouette coefficient from all pairwise Euclidean distances."""
    sq_norms = (points**2).sum(axis=1)
    membership = np.eye(labels.max() + 1)[labels]
    blocks = np.array_split(np.arange(len(points)), len(points) // 500 + 1)
    sq_distances = (
        sq_norms[rows, None] + sq_norms - 2 * points[rows] @ points.T for rows in blocks
    )
    distance_sums = np.vstack(
        [np.sqrt(np.maximum(block, 0)) @ membership for block in sq_distances]
    )
    sizes = membership.sum(axis=0)
    intra_dist = distance_sums[membership == 1] / np.maximum(sizes[labels] - 1, 1)
    inter_dist = np.where(membership == 1, np.inf, distance_sums / sizes).min(axis=1)
    return float(
        np.mean(
            (sizes[labels] > 1)
            * (inter_dist - intra_dist)
            / np.maximum(intra_dist, inter_dist)
        )
    )


def fit_newton_logistic(
    x: np.ndarray, y: np.ndarray, weights=1.0, ridge: float = 0.0
) -> np.ndarray:
    """Minimise weighted log loss plus a ridge penalty; return coefficients, intercept last."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([2 * ridge] * (design.shape[1] - 1) + [0])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T * (weights * p * (1 - p)) @ design + penalty
        beta -= np.linalg.lstsq(
            hessian, design.T @ (weights * (p - y)) + penalty @ beta
        )[0]
    return beta


def read_export(export_dir: Path) -> list[dict]:
    """Read a CSV export independently of Spark, asserting that every file starts with a BOM."""
    rows = []
    for path in sorted(export_dir.glob("*.csv")):
        assert path.read_bytes().startswith(codecs.BOM_UTF8)
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def stored(table_dir: Path) -> pd.DataFrame:
    """Read a Parquet table into pandas independently of Spark."""
    return pq.read_table(table_dir).to_pandas()


def read_logged_values(model_dir: Path) -> dict[str, float]:
    """Return the numeric parameters and metrics from a run log. Assumes a single logged run."""
    return stored(model_dir / "run_log").set_index("name").number.to_dict()


def index_by_applicant_id(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to a pandas DataFrame indexed and sorted by ``applicant_id``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pandas().set_index("applicant_id").sort_index()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(type_: pa.DataType) -> str:
        if pa.types.is_list(type_):
            return f"list of {format_type(type_.value_type)}"
        return "timestamp" if pa.types.is_timestamp(type_) else str(type_)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _normalise_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value) -> tuple:
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    return (0, 0) if value is None else (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _is_close(list(got.items()), list(wanted.items()))
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
