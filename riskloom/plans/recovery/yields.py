"""Recovery rates and timing for overdue and written-off balances."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from riskloom.functions.dates import (
    period_to_month_index,
    get_period_for_date,
    to_period,
    shift_period,
)
from riskloom.functions.numbers import band, sum_money, percent, divide_if_positive
from riskloom.operators.reshape import union_by_name
from riskloom.plans.ledger.accounts import with_borrowers
from riskloom.plans.portfolio.migration import DPD_BUCKETS
from riskloom.plans.portfolio.quality import compute_monthly_write_offs


def compute_recovery_curve(
    balances: DataFrame,
    loans: DataFrame,
    borrowers: DataFrame,
    payments: DataFrame,
    as_of: date,
    horizons: Sequence[int] = (1, 3, 6, 12),
) -> DataFrame:
    """Compute cumulative recoveries per monthly overdue cohort, DPD bucket, segment and horizon.

    Horizons that end after the month of ``as_of`` are excluded. Payments are pre-aggregated by
    month, so a loan's timeline has at most two rows per month.
    """
    overdue = balances.filter((col("dpd") > 0) & (col("overdue_balance") > 0))
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    paid_by_horizon = {
        f"paid_{h}": F.sum("paid").over(loan_window.rangeBetween(1, h))
        for h in horizons
    }
    recoveries = [
        struct(
            lit(h).alias("horizon_months"), sum_money(f"paid_{h}").alias("recovered")
        )
        for h in horizons
    ]
    cohorts = (
        union_by_name(overdue, _sum_monthly_payments(payments))
        .withColumn("month", period_to_month_index("period"))
        .withColumns(paid_by_horizon)
        .filter(col("dpd").isNotNull())
        .join(with_borrowers(loans, borrowers), "loan_id", "left")
        .groupBy("period", band("dpd", DPD_BUCKETS).alias("bucket"), "segment")
        .agg(
            count("*").alias("loans"),
            sum_money("overdue_balance").alias("opening_overdue"),
            array(*recoveries).alias("recoveries"),
        )
    )
    horizon_elapsed = shift_period(
        "period", col("horizon_months")
    ) <= get_period_for_date(as_of)
    return (
        cohorts.select("*", inline("recoveries"))
        .filter(horizon_elapsed)
        .select(
            "period",
            "bucket",
            "segment",
            "horizon_months",
            "loans",
            "opening_overdue",
            "recovered",
        )
        .withColumn("recovery_pct", percent("recovered", "opening_overdue"))
    )


def compute_collection_effectiveness(
    balances: DataFrame, payments: DataFrame, loans: DataFrame
) -> DataFrame:
    """Compute the monthly collection effectiveness index (CEI).

    CEI is the amount collected on loans overdue at the start of the month, divided by their opening
    overdue balance. The adjusted index adds the month's new arrears to the denominator and
    subtracts its write-offs.
    """
    is_overdue = col("dpd") > 0
    opening_balances = balances.filter(is_overdue).select(
        "loan_id",
        shift_period("period", 1).alias("period"),
        col("overdue_balance").alias("opening_overdue"),
        lit(True).alias("opened_late"),
    )
    closing_balances = balances.filter(is_overdue).select(
        "loan_id", "period", "overdue_balance"
    )
    receipts = payments.select(
        "loan_id", to_period("paid_on").alias("period"), "amount"
    )
    is_overdue_at_open = count("opened_late") > 0
    loan_months = (
        union_by_name(opening_balances, closing_balances, receipts)
        .groupBy("loan_id", "period")
        .agg(
            F.max("opening_overdue").alias("opening_overdue"),
            when(is_overdue_at_open, F.sum("amount")).alias("collected"),
            when(~is_overdue_at_open, F.max("overdue_balance")).alias("new_overdue"),
        )
    )
    closed_periods = balances.select("period", lit(True).alias("closed")).distinct()
    amount_cols = ["opening_overdue", "collected", "new_overdue", "written_off"]
    collectable = col("opening_overdue") + col("new_overdue") - col("written_off")
    return (
        union_by_name(loan_months, compute_monthly_write_offs(loans), closed_periods)
        .groupBy("period")
        .agg(
            *(sum_money(name).alias(name) for name in amount_cols),
            F.max("closed").alias("closed"),
        )
        .filter("closed")
        .select("period", *amount_cols)
        .withColumn("cei", divide_if_positive("collected", "opening_overdue"))
        .withColumn("cei_adjusted", divide_if_positive("collected", collectable))
    )


def evaluate_write_off_tranches(
    loans: DataFrame,
    payments: DataFrame,
    contacts: DataFrame,
    as_of: date,
    sale_price_ratio: Decimal = Decimal("0.10"),
) -> DataFrame:
    """Compare 12-month net recovery with an offered sale price, per write-off month and product."""
    written_off_loans = loans.filter(
        col("written_off_on").isNotNull() & (col("written_off_amount") > 0)
    )
    cash_flows = union_by_name(
        payments.select("loan_id", col("paid_on").alias("day"), "amount"),
        contacts.select("loan_id", col("contacted_on").alias("day"), "cost"),
    )
    daily_totals = cash_flows.groupBy("loan_id", "day").agg(
        F.sum("amount").alias("amount"), F.sum("cost").alias("cost")
    )
    after_write_off = col("day") > col("written_off_on")
    in_first_year = after_write_off & (col("day") <= add_months("written_off_on", 12))
    agg_exprs = {
        "written_off": F.max("written_off_amount"),
        "recovered_total": sum_money("amount", after_write_off),
        "recovered_12m": sum_money("amount", in_first_year),
        "cost_12m": sum_money("cost", in_first_year),
    }
    net_recovery = col("recovered_12m") - col("cost_12m")
    decision = when(
        net_recovery < col("written_off") * sale_price_ratio, "sell"
    ).otherwise("keep")
    return (
        written_off_loans.join(daily_totals, "loan_id", "left")
        .groupBy("loan_id", to_period("written_off_on").alias("period"), "product")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .groupBy("period", "product")
        .agg(
            count("*").alias("loans"),
            *(sum_money(name).alias(name) for name in agg_exprs),
        )
        .withColumn("net_yield_pct", percent(net_recovery, "written_off"))
        .withColumn(
            "decision", when(col("period") <= get_period_for_date(as_of, -12), decision)
        )
    )


def _sum_monthly_payments(payments: DataFrame) -> DataFrame:
    by_loan_month = payments.groupBy("loan_id", to_period("paid_on").alias("period"))
    return by_loan_month.agg(F.sum("amount").alias("paid"))
