"""Parse, deduplicate and audit the raw CRM text extracts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
)

from riskloom.functions.dates import (
    utc_start_of_day,
    format_year_month,
    utc_date,
    full_days_between,
)
from riskloom.functions.numbers import rounded_ratio
from riskloom.functions.text import parse_iso_timestamp, parse_number, strip
from riskloom.operators.dedup import first_per_key
from riskloom.operators.reshape import union_by_name

OFFER_KEY = ("contact_key", "product_key", "offer_month")
OFFER_AMOUNT_COLUMNS = ("capital", "monthly_fee", "agreement_total")
CALL_KEY = ("contact_key", "contacted_at", "seller_key")
CALL_NOTE_COLUMNS = ("outcome", "outcome_detail", "explanation")


def clean_offers(extract: DataFrame) -> DataFrame:
    """Deduplicate and parse offers, keeping the first row per debtor, product and month."""
    return parse_offers(first_per_key(extract, OFFER_KEY, ["row_no"]))


def parse_offers(raw_offers: DataFrame) -> DataFrame:
    """Parse offer amounts as numbers and add a ``sold`` flag."""
    return raw_offers.select(
        "row_no",
        "offer_month",
        "contact_key",
        "product_key",
        *(parse_number(name).alias(name) for name in OFFER_AMOUNT_COLUMNS),
        col("agreement_id").isNotNull().cast("int").alias("sold"),
    )


def clean_calls(extract: DataFrame) -> DataFrame:
    """Parse and deduplicate calls, keeping the first row per debtor, timestamp and seller."""
    return first_per_key(parse_calls(extract), CALL_KEY, ["row_no"])


def parse_calls(raw_calls: DataFrame) -> DataFrame:
    """Parse call timestamps to UTC and trim the note columns."""
    return raw_calls.withColumn(
        "contacted_at", parse_iso_timestamp("contacted_at")
    ).select(
        "row_no",
        "contact_key",
        "contacted_at",
        format_year_month(utc_date("contacted_at")).alias("contact_month"),
        *(strip(name).alias(name) for name in CALL_NOTE_COLUMNS),
        "seller_key",
    )


def clean_sellers(extract: DataFrame, as_of: date) -> DataFrame:
    """Return one row per seller, with tenure measured from the earliest valid ``created_at``."""
    return (
        extract.groupBy("seller_key")
        .agg(F.min(parse_iso_timestamp("created_at")).alias("created_at"))
        .withColumn(
            "tenure_days", full_days_between("created_at", utc_start_of_day(as_of))
        )
        .withColumn("tenure_years", rounded_ratio("tenure_days", lit(365), places=1))
    )


@dataclass(frozen=True)
class AuditSpec:
    """The deduplication key and column parsers used to audit one type of extract."""

    name: str
    key: Sequence[str]
    parsers: Mapping[str, Callable[[str], Column]]

    def tally(self, extract: DataFrame) -> DataFrame:
        """Compute per-key counts for ``findings``, plus the ``first`` row if ``row_no`` exists.

        This lets auditing and deduplication share a single scan and shuffle of the extract.
        """
        string_columns = [
            column for column, dtype in extract.dtypes if dtype == "string"
        ]
        parsed = {column: parse(column) for column, parse in self.parsers.items()}
        aggs = (
            {"rows": count("*")}
            | {f"filled_{column}": count(column) for column in string_columns}
            | {f"read_{column}": count(expr) for column, expr in parsed.items()}
        )
        if "row_no" in extract.columns:
            aggs["first"] = min_by(struct(*extract.columns), "row_no")
        grouped = extract.groupBy(*(parsed.get(column, column) for column in self.key))
        return grouped.agg(*(expr.alias(name) for name, expr in aggs.items())).select(
            *aggs
        )

    def findings(self, key_stats: DataFrame) -> DataFrame:
        """Report row, duplicate, null and parse failure counts for each string column."""
        totals = {name: coalesce(F.sum(name), lit(0)) for name in key_stats.columns}
        columns = [
            name.removeprefix("filled_")
            for name in totals
            if name.startswith("filled_")
        ]

        def build_column_metrics(column: str) -> Column:
            non_null_count = totals[f"filled_{column}"]
            return struct(
                lit(self.name).alias("source_table"),
                lit(column).alias("column_name"),
                totals["rows"].alias("row_count"),
                (totals["rows"] - count("*")).alias("duplicate_rows"),
                (totals["rows"] - non_null_count).alias("null_count"),
                (non_null_count - totals.get(f"read_{column}", non_null_count)).alias(
                    "unreadable"
                ),
            )

        metrics = key_stats.agg(
            array(*map(build_column_metrics, columns)).alias("findings")
        )
        return metrics.select(inline("findings"))


OFFERS_AUDIT = AuditSpec(
    "crm_offers", OFFER_KEY, dict.fromkeys(OFFER_AMOUNT_COLUMNS, parse_number)
)
CALLS_AUDIT = AuditSpec("crm_contacts", CALL_KEY, {"contacted_at": parse_iso_timestamp})
SELLERS_AUDIT = AuditSpec(
    "crm_sellers", ["seller_key"], {"created_at": parse_iso_timestamp}
)


def audit_extracts(
    offers: DataFrame, calls: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return data quality metrics for all three raw extracts."""
    audits = (OFFERS_AUDIT, offers), (CALLS_AUDIT, calls), (SELLERS_AUDIT, sellers)
    return union_by_name(
        *(spec.findings(spec.tally(extract)) for spec, extract in audits)
    )
