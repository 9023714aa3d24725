"""End-to-end CRM pipeline that builds dashboard marts from raw extracts."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from riskloom.functions.dates import full_days_between
from riskloom.operators.reshape import union_by_name
from riskloom.operators.skew import skew_aware_join
from riskloom.plans.crm import cleaning
from riskloom.plans.crm.cleaning import CALLS_AUDIT, OFFERS_AUDIT, SELLERS_AUDIT
from riskloom.plans.crm.conversion import compute_monthly_conversion
from riskloom.plans.policy import AS_OF
from riskloom.session import run_concurrently, materialize
from riskloom.sources.extracts import read_extract
from riskloom.sources.schemas import CRM_CONTACTS, CRM_OFFERS, CRM_SELLERS
from riskloom.sources.sinks import export_csv

# Size of the ID range reserved per extract when missing row numbers are generated in read order.
LINE_NUMBERS_PER_EXTRACT = 2**53


def read_extracts(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read extracts of the same type and union them by column name, in path order.

    Each path is a file or a directory of part files. Only call notes may be multiline. Spark cannot
    split multiline files, so large call extracts should be delivered as multiple part files.
    """
    extracts = []
    multiline = str("explanation" in schema.names)
    for index, path in enumerate(paths):
        row_no = monotonically_increasing_id() + (index * LINE_NUMBERS_PER_EXTRACT + 1)
        defaults = {"row_no": row_no, "extract_year": lit(None)}
        extracts.append(
            read_extract(
                spark,
                path,
                schema,
                headers=headers,
                absent=defaults,
                multiLine=multiline,
            )
        )
    return union_by_name(*extracts)


def aggregate_call_history(calls: DataFrame) -> DataFrame:
    """Compute each debtor's call count, time span, latest notes and latest non-null seller.

    Calls with a missing or unparseable timestamp are treated as the latest.
    """
    recency = struct(isnull("contacted_at"), "contacted_at", "row_no")

    def latest(name: str, order_by: Column = recency) -> Column:
        return max_by(name, order_by)

    calls_by_debtor = calls.filter(col("contact_key").isNotNull()).groupBy(
        "contact_key"
    )
    return calls_by_debtor.agg(
        count("*").alias("n_contacts"),
        latest("outcome").alias("last_outcome"),
        latest("outcome_detail").alias("last_detail"),
        latest("explanation").alias("last_explanation"),
        full_days_between(F.min("contacted_at"), F.max("contacted_at")).alias(
            "span_days"
        ),
        latest("seller_key", when(col("seller_key").isNotNull(), recency)).alias(
            "seller_key"
        ),
    )


def enrich_offers(offers: DataFrame, calls: DataFrame, sellers: DataFrame) -> DataFrame:
    """Left-join offers to the debtor's call history and the tenure of the last seller to call."""
    tenure = sellers.select("seller_key", col("tenure_years").alias("seller_years"))
    history = skew_aware_join(
        materialize(aggregate_call_history(calls)), tenure, ["seller_key"], "left"
    )
    history = history.drop("seller_key")
    enriched = skew_aware_join(offers, history, ["contact_key"], "left")
    return enriched.select(*offers.columns, *history.drop("contact_key").columns)


def build_marts(
    spark: SparkSession,
    offers_path: str,
    calls_paths: Sequence[str],
    sellers_path: str,
    output_dir: str,
    as_of: date = AS_OF,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean the CRM extracts and overwrite the four CSV marts and the extract audit report.

    ``headers`` maps CRM source field names to schema column names. Returns the enriched offers.
    """
    raw_offers = read_extracts(spark, [offers_path], CRM_OFFERS, headers)
    raw_calls = read_extracts(spark, calls_paths, CRM_CONTACTS, headers)
    raw_sellers = read_extracts(spark, [sellers_path], CRM_SELLERS, headers)
    stats = OFFERS_AUDIT.tally(raw_offers), CALLS_AUDIT.tally(raw_calls)
    offer_stats, call_stats = run_concurrently(
        spark, [partial(materialize, df) for df in stats]
    )
    offers = cleaning.parse_offers(offer_stats.select("first.*"))
    calls = cleaning.parse_calls(call_stats.select("first.*"))
    sellers = cleaning.clean_sellers(raw_sellers, as_of)
    audit_report = union_by_name(
        OFFERS_AUDIT.findings(offer_stats),
        CALLS_AUDIT.findings(call_stats),
        SELLERS_AUDIT.findings(SELLERS_AUDIT.tally(raw_sellers)),
    )

    def export_enriched() -> DataFrame:
        enriched = materialize(enrich_offers(offers, calls, sellers))
        export_csv(enriched, output_dir, "enriched_offers")
        return enriched

    other_outputs = {
        "monthly_summary": compute_monthly_conversion(offers),
        "clean_calls": calls,
        "sellers": sellers,
        "extract_audit": audit_report,
    }
    exports = (
        partial(export_csv, df, output_dir, name) for name, df in other_outputs.items()
    )
    return run_concurrently(spark, [export_enriched, *exports])[0]
