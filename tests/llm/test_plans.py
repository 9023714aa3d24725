"""Tests for the physical plans of corpus queries, including intermediate table writes."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from riskloom.llm import queries
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.session import setting
from tests.test_plans import get_plan

PYTHON_OPERATOR_PATTERN = r"Python|Pandas|Arrow|ExistingRDD"


@pytest.fixture
def plans_of(spark, tiny_dir, monkeypatch):
    """Return a function that captures a query's write and result plans with auto-broadcast off."""
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan_and_write(writer, path):
        plans.append(get_plan(writer._df))
        original_write(writer, path)

    def capture_plans(query) -> list[str]:
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            result_plan = get_plan(query(spark, tiny_dir))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin", "".join([*plans, result_plan])
        )
        return [*plans, result_plan]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return capture_plans


@pytest.mark.parametrize("query", [queries.boilerplate_lines, queries.personal_data])
def test_plans_have_no_python_operators(plans_of, query):
    assert not re.search(PYTHON_OPERATOR_PATTERN, "".join(plans_of(query)))


@pytest.mark.parametrize(
    "query", [queries.sentencepiece_round_trip, queries.section_token_counts]
)
def test_tokenisation_does_not_shuffle(plans_of, query):
    [plan] = plans_of(query)
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_sharding_shuffles_text_once(plans_of):
    *_, write_plan, _ = plans_of(queries.shuffled_shards)
    plan_above_scan = write_plan[: write_plan.index("FileScan")]
    assert plan_above_scan.count("Exchange") == 1


def test_near_duplicate_removal_shuffles_text_once(plans_of):
    *_, result_plan = plans_of(
        lambda spark, data_dir: drop_near_duplicates(queries.read(spark, data_dir))
    )
    assert result_plan[: result_plan.index("FileScan")].count("Exchange") == 1


@pytest.mark.parametrize("query", [queries.simhash_components, queries.toxicity_scores])
def test_only_one_text_scan_plan_uses_python_operators(plans_of, query):
    scan_plans = [
        plan for plan in plans_of(query) if "struct<doc_id:bigint,text:string>" in plan
    ]
    assert (
        sum(bool(re.search(PYTHON_OPERATOR_PATTERN, plan)) for plan in scan_plans) == 1
    )


def test_terms_are_filtered_before_shuffle(plans_of):
    [search_plan] = [
        plan for plan in plans_of(queries.personal_data) if "posexplode" in plan
    ]
    plan_below_shuffle = search_plan[
        search_plan.index("Exchange hashpartitioning(term") :
    ]
    assert plan_below_shuffle.index("BroadcastHashJoin") < plan_below_shuffle.index(
        "posexplode"
    )
