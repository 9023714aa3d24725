"""Check physical plans on small inputs for properties that affect performance at scale."""

import contextlib
import io

import pytest

from riskloom.cli import discover_queries
from riskloom.operators import skew
from riskloom.plans.recovery import matching, performance
from riskloom.session import setting
from riskloom.sources.tables import read_table


def get_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_final_plan(df) -> str:
    df.collect()
    return get_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("last_contact_priority", "EqualTo(period,202506)"),
        ("expected_loss_staging", "LessThan(scored_at,"),
        ("agent_productivity", "GreaterThanOrEqual(paid_on,2025-07-01)"),
        ("broken_promises", "EqualTo(result,PROMESA)"),
        ("vintage_backtest", "GreaterThanOrEqual(dpd,90)"),
    ],
)
def test_filters_are_pushed_down(spark, tiny_dir, monkeypatch, name, pushed):
    # Checkpointing truncates the lineage, which would hide the upstream scans.
    monkeypatch.setattr(performance, "materialize", lambda df: df)
    assert pushed in get_plan(discover_queries()[name](spark, tiny_dir), "formatted")


@pytest.mark.parametrize("name", ["image_inventory", "image_class_sample"])
def test_image_reports_read_only_path_column(spark, tiny_dir, name):
    assert "ReadSchema: struct<path:string>" in get_plan(
        discover_queries()[name](spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "name", ["last_contact_priority", "crm_activity_pivot", "image_class_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, name):
    lines = get_plan(discover_queries()[name](spark, tiny_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


@pytest.mark.parametrize("heavy_rows", [100, 10**6])
def test_running_balance_shuffles_non_skewed_loans_once(
    spark, tiny_dir, nothing_is_small, monkeypatch, heavy_rows
):
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", heavy_rows)
    plan = get_plan(discover_queries()["running_balance_alerts"](spark, tiny_dir))
    assert (
        plan.count("Exchange hashpartitioning(loan_id") == 2
    ), "one for payments, one for loans"


def test_contact_attributions_are_not_broadcast(spark, odd_dir):
    attributions = matching.attribute_payments_to_contacts(
        read_table(spark, odd_dir, "collection_contacts")
    )
    payments = read_table(spark, odd_dir, "loan_payments")
    plan = get_final_plan(
        skew.skew_aware_join(payments, attributions, ["loan_id", "paid_on"], "left")
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
