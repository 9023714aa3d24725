"""Offer-to-agreement conversion metrics. All inputs are cleaned offers and calls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    min_by,
    month,
    posexplode,
    sort_array,
    struct,
    when,
    year,
)

from riskloom.functions.dates import utc_date
from riskloom.functions.numbers import (
    percent,
    safe_divide,
    rounded_percent,
    rounded_ratio,
)
from riskloom.operators.reshape import union_by_name

# Call outcomes where the debtor was reached but refused an agreement.
REFUSAL_OUTCOMES = ("Localizado sin acuerdo", "Titular cuelga llamada")


def compute_monthly_conversion(offers: DataFrame) -> DataFrame:
    """Compute the offer count, agreement count and conversion rate per month."""
    return (
        offers.filter(col("offer_month").isNotNull())
        .groupBy("offer_month")
        .agg(count("*").alias("offers"), F.sum("sold").alias("agreements"))
        .withColumn("conversion_pct", _conversion_pct())
    )


def compute_calls_per_agreement(
    offers: DataFrame, calls: DataFrame, recent_months: int = 5
) -> DataFrame:
    """Compute calls per agreement for each month, along with the mean across all months."""
    monthly_calls = calls.groupBy(col("contact_month").alias("offer_month")).agg(
        count("*").alias("calls")
    )
    calls_per_agreement = rounded_ratio("calls", "agreements", places=1, half_even=True)
    monthly_stats = monthly_calls.join(
        compute_monthly_conversion(offers), "offer_month"
    ).select(
        "offer_month",
        "calls",
        "agreements",
        calls_per_agreement.alias("calls_per_agreement"),
    )
    # The join keeps only valid calendar months, so it is safe to collect them into a single row.
    series = monthly_stats.agg(
        sort_array(collect_list(struct("*")), asc=False).alias("latest_first"),
        avg(col("calls_per_agreement").cast("double")).alias("mean_effort"),
    )
    return series.select(
        posexplode("latest_first").alias("age", "month"), "mean_effort"
    ).select("month.*", "mean_effort", (col("age") < recent_months).alias("is_recent"))


def summarize_funnel(offers: DataFrame, calls: DataFrame) -> DataFrame:
    """Summarize the funnel in one row, including mean amounts and the best and worst months.

    The stages are offers, managed offers (the debtor was called) and agreements.
    """
    sold_total = when(col("sold") == 1, col("agreement_total"))
    aggs = {
        "offers": count("*"),
        "agreements": F.sum("sold"),
        "capital": F.sum("capital"),
        "capitals": count("capital"),
        "sold_total": F.sum(sold_total),
        "sold_totals": count(sold_total),
    }
    called_debtors = calls.select("contact_key", lit(True).alias("called")).distinct()
    monthly_stats = (
        offers.groupBy("contact_key", "offer_month")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .join(called_debtors, "contact_key", "left")
        .groupBy("offer_month")
        .agg(
            *(F.sum(name).alias(name) for name in aggs),
            F.sum(when(col("called"), col("offers"))).alias("managed"),
        )
    )
    has_month = col("offer_month").isNotNull()

    def argmin_month(metric: Column) -> Column:
        return min_by("offer_month", when(has_month, struct(metric, "offer_month")))

    offer_count, managed_count, agreement_count = (
        coalesce(F.sum(name), lit(0)) for name in ("offers", "managed", "agreements")
    )
    return monthly_stats.agg(
        offer_count.alias("offers"),
        managed_count.alias("managed"),
        agreement_count.alias("agreements"),
        percent(managed_count, offer_count).alias("managed_pct"),
        percent(agreement_count, managed_count).alias("closing_pct"),
        percent(agreement_count, offer_count).alias("conversion_pct"),
        safe_divide(F.sum("capital"), F.sum("capitals")).alias("mean_capital"),
        safe_divide(F.sum("sold_total"), F.sum("sold_totals")).alias("mean_agreement"),
        avg(when(has_month, _conversion_pct().cast("double"))).alias(
            "mean_monthly_pct"
        ),
        argmin_month(-col("agreements")).alias("best_month"),
        argmin_month(col("agreements")).alias("worst_month"),
        argmin_month(-_conversion_pct()).alias("best_rate_month"),
    )


def rank_refusal_reasons(
    calls: DataFrame, top_n: int = 8, outcomes: Sequence[str] = REFUSAL_OUTCOMES
) -> DataFrame:
    """Rank the most frequent refusal reasons, with their share of refusals that have a reason."""
    reasons = (
        calls.filter(col("outcome").isin(*outcomes) & col("explanation").isNotNull())
        .groupBy("explanation")
        .agg(count("*").alias("refusals"))
    )
    top_reasons = reasons.orderBy(desc("refusals"), "explanation").limit(top_n)
    entry = struct(-col("refusals"), "explanation", "refusals")
    report = union_by_name(
        top_reasons.select(entry.alias("entry")),
        reasons.agg(F.sum("refusals").alias("total")),
    ).agg(
        sort_array(collect_list("entry")).alias("entries"),
        F.max("total").alias("total"),
    )
    return report.select(posexplode("entries").alias("place", "entry"), "total").select(
        (col("place") + 1).alias("reason_rank"),
        "entry.explanation",
        "entry.refusals",
        percent("entry.refusals", "total").alias("share_pct"),
    )


def compute_conversion_by_outcome(offers: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute, per call outcome, the percentage of calls to debtors who converted at any time."""
    debtors = offers.groupBy("contact_key").agg(F.max("sold").alias("converted"))
    return (
        calls.groupBy("contact_key", "outcome")
        .count()
        .join(debtors, "contact_key")
        .groupBy("outcome")
        .agg(
            F.sum("count").alias("calls"),
            F.sum(col("count") * col("converted")).alias("converted_calls"),
        )
        .withColumn(
            "conversion_pct",
            rounded_percent("converted_calls", "calls", 1, half_even=True),
        )
    )


def pivot_calls_by_month(calls: DataFrame) -> DataFrame:
    """Pivot call counts to a row per year and a column per month. Months with no calls are null."""
    call_date = utc_date("contacted_at")
    periods = calls.select(
        year(call_date).alias("call_year"), month(call_date).alias("month")
    )
    month_aggs = [
        F.sum(when(col("month") == m, 1)).alias(f"m{m:02}") for m in range(1, 13)
    ]
    return (
        periods.filter(col("call_year").isNotNull())
        .groupBy("call_year")
        .agg(*month_aggs)
    )


def _conversion_pct() -> Column:
    return rounded_percent("agreements", "offers", half_even=True)
