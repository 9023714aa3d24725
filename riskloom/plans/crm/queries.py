"""Entry points that run the CRM reports against the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.crm import cleaning, conversion, marts
from riskloom.plans.policy import AS_OF
from riskloom.session import materialize, make_run_path
from riskloom.sources.sinks import export_csv
from riskloom.sources.tables import read_table, read_tables, table_path

EXTRACT_TABLES = "crm_offers", "crm_contacts", "crm_sellers"


def crm_master_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write all dashboard marts and return offers enriched with call history and seller tenure."""
    offers_path, calls_path, sellers_path = (
        table_path(data_dir, name) for name in EXTRACT_TABLES
    )
    target_dir = output_dir or make_run_path(spark, "crm")
    return marts.build_marts(
        spark, offers_path, [calls_path], sellers_path, target_dir, as_of
    )


def crm_contacts_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the deduplicated call history, with UTC timestamps and trimmed notes."""
    return _export_mart(_read_clean_calls(spark, data_dir), output_dir, "clean_calls")


def crm_sellers_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write and return one record per seller, with tenure."""
    sellers = cleaning.clean_sellers(read_table(spark, data_dir, "crm_sellers"), as_of)
    return _export_mart(sellers, output_dir, "sellers")


def crm_monthly_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return monthly offer-to-agreement conversion rates."""
    monthly_summary = conversion.compute_monthly_conversion(
        _read_clean_offers(spark, data_dir)
    )
    return _export_mart(monthly_summary, output_dir, "monthly_summary")


def crm_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, duplicate, null and parse failure counts per column of the raw extracts."""
    return cleaning.audit_extracts(*read_tables(spark, data_dir, *EXTRACT_TABLES))


def crm_effort_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls per agreement for each month."""
    return conversion.compute_calls_per_agreement(
        _read_clean_offers(spark, data_dir), _read_clean_calls(spark, data_dir)
    )


def crm_funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row campaign summary: funnel metrics, mean amounts, best and worst months."""
    # Only distinct contact keys are used, so the calls do not need to be deduplicated first.
    return conversion.summarize_funnel(
        _read_clean_offers(spark, data_dir), read_table(spark, data_dir, "crm_contacts")
    )


def crm_refusal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent reasons for refusing an agreement."""
    return conversion.rank_refusal_reasons(_read_clean_calls(spark, data_dir))


def crm_conversion_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per call outcome, the percentage of calls to debtors who converted."""
    return conversion.compute_conversion_by_outcome(
        _read_clean_offers(spark, data_dir), _read_clean_calls(spark, data_dir)
    )


def crm_activity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts with one row per year and one column per month."""
    return conversion.pivot_calls_by_month(_read_clean_calls(spark, data_dir))


def _read_clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_offers(read_table(spark, data_dir, "crm_offers"))


def _read_clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_calls(read_table(spark, data_dir, "crm_contacts"))


def _export_mart(mart: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    mart = materialize(mart)
    export_csv(mart, output_dir or make_run_path(mart.sparkSession, "crm"), name)
    return mart
