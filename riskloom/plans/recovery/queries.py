"""Entry points that run the collections reports on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.policy import AS_OF
from riskloom.plans.recovery import cure_score, performance, worklists, yields
from riskloom.session import make_run_path
from riskloom.sources.sinks import write_sorted_partitions
from riskloom.sources.tables import read_tables, table_path

WORK_LIST_TABLES = "monthly_balances", "loans", "borrowers", "collection_contacts"


def last_contact_priority(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, point_in_time: bool = False
) -> DataFrame:
    """Build the work list of overdue loans, flagging those never or not recently contacted."""
    tables = read_tables(spark, data_dir, *WORK_LIST_TABLES)
    return worklists.prioritise_contacts(*tables, as_of, point_in_time=point_in_time)


def collection_work_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each month's point-in-time collections queue in priority order."""
    queues = worklists.work_queues(*read_tables(spark, data_dir, *WORK_LIST_TABLES))
    target_dir = output_dir or make_run_path(spark, "queues")
    return write_sorted_partitions(
        queues, target_dir, "work_queues", "period", "position"
    )


def collection_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each overdue loan's next-month cure probability and collection priority."""
    table_names = "monthly_balances", "loan_payments", "score_log"
    paths = (table_path(data_dir, name) for name in table_names)
    return cure_score.score_collections(
        spark, *paths, output_dir or make_run_path(spark, "cures")
    )


def collection_stage_options(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Assign a stage, channel, restructuring options and write-off flag to each overdue loan."""
    tables = read_tables(spark, data_dir, "monthly_balances", "loans")
    return worklists.assign_stage_options(*tables, as_of)


def collection_strategy_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a collection strategy to each overdue loan-month by score and days past due."""
    return worklists.assign_strategies(
        *read_tables(spark, data_dir, "monthly_balances", "score_log")
    )


def agent_productivity(
    spark: SparkSession, data_dir: str, month: date = AS_OF
) -> DataFrame:
    """Rank agents within each channel by amount recovered for the month of the given date."""
    tables = read_tables(spark, data_dir, "collection_contacts", "loan_payments")
    return performance.agent_productivity(*tables, month)


def broken_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept and broken promises to pay per agent and channel."""
    tables = read_tables(spark, data_dir, "collection_contacts", "loan_payments")
    return performance.compute_promise_kept_rates(*tables)


def contact_reach_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contactability, right-party contact and skip rates per month and channel."""
    return performance.reach(
        *read_tables(spark, data_dir, "collection_contacts", "loans")
    )


def channel_recovery_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost to collect, recovery per agent and digital share per month and channel."""
    tables = read_tables(spark, data_dir, "collection_contacts", "loan_payments")
    return performance.compute_channel_recovery_metrics(*tables)


def recovery_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the share of overdue balances recovered after 1, 3, 6 and 12 months."""
    table_names = "monthly_balances", "loans", "borrowers", "loan_payments"
    return yields.compute_recovery_curve(
        *read_tables(spark, data_dir, *table_names), as_of
    )


def collection_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly collection effectiveness index (CEI), unadjusted and adjusted."""
    tables = read_tables(spark, data_dir, "monthly_balances", "loan_payments", "loans")
    return yields.compute_collection_effectiveness(*tables)


def writeoff_recovery_sale(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute net post-write-off recoveries per tranche and whether a sale would have paid more."""
    tables = read_tables(
        spark, data_dir, "loans", "loan_payments", "collection_contacts"
    )
    return yields.evaluate_write_off_tranches(*tables, as_of)
