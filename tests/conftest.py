"""Shared fixtures for the Spark session and sample data directories."""

import os
from pathlib import Path

import pytest

from riskloom.operators import skew
from riskloom.session import build_session, setting
from tests.odd_data import generate_edge_case_tables
from tests.support import write_data_dir


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    # A time zone with a half-hour offset exposes results that depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("riskloom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables large enough for model training."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def every_group_is_heavy(spark, monkeypatch):
    """Lower the skew thresholds so small datasets exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 3)
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 40)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
