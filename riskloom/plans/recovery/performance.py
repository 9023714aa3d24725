"""Collections performance by agent and channel: contact rates, recoveries and costs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from riskloom.functions.dates import first_of_month, to_period
from riskloom.functions.numbers import (
    MONEY,
    sum_money,
    percent,
    divide_if_positive,
    safe_divide,
    divide_or_zero,
    rounded_percent,
)
from riskloom.operators.running import add_ranks
from riskloom.operators.skew import broadcast_if_small
from riskloom.plans.ledger.accounts import aggregate_daily_payments
from riskloom.plans.recovery import matching
from riskloom.session import materialize

DIGITAL_CHANNELS = ("SMS", "WHATSAPP", "EMAIL")


def agent_productivity(
    contacts: DataFrame,
    payments: DataFrame,
    month: date,
    days: int = matching.CREDIT_DAYS,
) -> DataFrame:
    """Rank agents per channel by the amount recovered after the month's successful contacts."""
    start = first_of_month(month)
    end = first_of_month(month, 1) - timedelta(days=1)
    successful_contacts = contacts.filter(
        (col("result") == matching.PAYS) & col("contacted_on").between(start, end)
    )
    eligible_payments = payments.filter(
        col("paid_on").between(start, end + timedelta(days=days))
    )
    agent_metrics = materialize(
        matching.with_payments_after(
            _count_daily_contacts(successful_contacts), eligible_payments, days
        )
        .groupBy("channel", "agent")
        .agg(
            F.sum("contacts").alias("effective_contacts"),
            _sum_recovered().alias("recovered"),
            F.sum(col("amounts") * col("contacts")).alias("tickets"),
        )
    )
    channel_max = agent_metrics.groupBy(col("channel").alias("of")).agg(
        F.max("recovered").alias("top_recovered")
    )
    ranked = add_ranks(agent_metrics, ["channel"], "recovered", descending=True)
    return ranked.join(
        broadcast_if_small(channel_max), col("channel").eqNullSafe(col("of"))
    ).select(
        "channel",
        "agent",
        col("rank").cast("int").alias("channel_rank"),
        "effective_contacts",
        "recovered",
        safe_divide("recovered", "tickets").alias("avg_ticket"),
        "top_recovered",
        (col("top_recovered") - col("recovered")).cast(MONEY).alias("gap_to_top"),
        rounded_percent("recovered", "top_recovered", places=1).alias("pct_of_top"),
    )


def compute_promise_kept_rates(
    contacts: DataFrame, payments: DataFrame, days: int = matching.PROMISE_DAYS
) -> DataFrame:
    """Compute the share of promises followed by a payment within ``days``, per agent and channel."""
    promises = _count_daily_contacts(
        contacts.filter(col("result") == matching.PROMISES)
    )
    promise_count = F.sum("contacts")
    kept_count = F.sum(when(col("payments") > 0, col("contacts")).otherwise(0))
    agent_metrics = materialize(
        matching.with_payments_after(promises, payments, days)
        .groupBy("agent", "channel")
        .agg(
            promise_count.alias("promises"),
            kept_count.alias("kept"),
            (promise_count - kept_count).alias("broken"),
            _sum_recovered().alias("recovered"),
            rounded_percent(kept_count, promise_count).alias("kept_rate"),
        )
    )
    percentile = divide_or_zero(col("rank") - 1, col("group_size") - 1)
    ranked = add_ranks(agent_metrics, ["channel"], "kept_rate")
    return ranked.select(*agent_metrics.columns, percentile.alias("channel_percentile"))


def reach(contacts: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute right-party contact, contactability and skip rates per month and channel.

    Contacts are pre-aggregated per loan before the join to loans, then aggregated per client.
    This gives exact client counts without a distinct aggregate.
    """
    is_right_party = col("result").isin(
        matching.PAYS, matching.PROMISES, matching.HOLDER_REACHED
    )
    period = to_period("contacted_on").alias("period")
    counts_per_loan = contacts.groupBy("loan_id", period, "channel").agg(
        count("*").alias("attempts"),
        count_if(is_right_party).alias("holder_contacts"),
        count_if(is_right_party | (col("result") == matching.THIRD_PARTY)).alias(
            "answered"
        ),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("attempts", "holder_contacts")]
    managed_clients = col("managed_clients")
    reached_clients = col("reached_clients")
    return (
        counts_per_loan.join(loans, "loan_id")
        .groupBy("period", "channel", "client_id")
        .agg(*sum_exprs, F.sum("answered").alias("answered"))
        .groupBy("period", "channel")
        .agg(
            *sum_exprs,
            count("*").alias("managed_clients"),
            count_if(col("answered") > 0).alias("reached_clients"),
        )
        .withColumn("rpc_pct", percent("holder_contacts", "attempts"))
        .withColumn("contactability_pct", percent(reached_clients, managed_clients))
        .withColumn(
            "skip_pct", percent(managed_clients - reached_clients, managed_clients)
        )
    )


def compute_channel_recovery_metrics(
    contacts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute cost to collect, recovery per agent and digital share, counting each payment once."""
    group_cols = [to_period("contacted_on").alias("period"), "channel"]
    attributed_payments = matching.attribute_payments_to_contacts(contacts).join(
        aggregate_daily_payments(payments), ["loan_id", "paid_on"]
    )
    costs_and_payments = contacts.select(*group_cols, "agent", "cost").unionByName(
        attributed_payments.select(*group_cols, "paid"), allowMissingColumns=True
    )
    channel_totals = costs_and_payments.groupBy("period", "channel").agg(
        sum_money("cost").alias("cost"),
        count_distinct("agent").alias("agents"),
        sum_money("paid").alias("recovered"),
    )
    period_window = Window.partitionBy("period")
    digital_recovered = when(
        col("channel").isin(*DIGITAL_CHANNELS), col("recovered")
    ).otherwise(0)
    digital_share = divide_if_positive(
        F.sum(digital_recovered).over(period_window),
        F.sum("recovered").over(period_window),
    )
    return channel_totals.withColumns(
        {
            "cost_to_collect": divide_if_positive("cost", "recovered"),
            "recovered_per_agent": divide_if_positive("recovered", "agents"),
            "digital_pct": 100 * digital_share,
        }
    )


def _count_daily_contacts(contacts: DataFrame) -> DataFrame:
    grouped = contacts.groupBy("loan_id", "contacted_on", "channel", "agent")
    return grouped.agg(count("*").alias("contacts"))


def _sum_recovered() -> Column:
    return F.sum(col("paid") * col("contacts")).cast(MONEY)
