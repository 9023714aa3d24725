"""Regulatory provisions: rating-based, general and countercyclical."""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from riskloom.functions.dates import period_to_month_index
from riskloom.functions.numbers import (
    MONEY,
    ColumnOrName,
    band,
    to_money,
    sum_money,
    percent,
    safe_divide,
)
from riskloom.plans.portfolio.quality import sum_overdue_where
from riskloom.session import create_local_df

# Regulatory ratings, as (minimum days past due, rating, provision rate).
RATINGS = (
    (None, "A", Decimal("0.01")),
    (30, "B", Decimal("0.032")),
    (60, "C", Decimal("0.20")),
    (90, "D", Decimal("0.50")),
    (120, "E", Decimal("1.00")),
)
HEALTHY_RATING = "A"

FUND_HISTORY_SCHEMA = f"""
    period int, total_balance {MONEY}, par30_pct double, usual_par30_pct double, stressed boolean,
    rating_provision {MONEY}, added {MONEY}, released {MONEY}, fund {MONEY}, net_charge {MONEY}
"""


def rating_for_dpd(dpd: ColumnOrName) -> Column:
    """Map days past due to a regulatory rating."""
    return band(dpd, [(min_dpd, rating) for min_dpd, rating, _ in RATINGS])


def provision_rate_for_dpd(dpd: ColumnOrName) -> Column:
    """Map days past due to a provision rate."""
    return band(dpd, [(min_dpd, rate) for min_dpd, _, rate in RATINGS])


def compute_provisions_by_rating(
    balances: DataFrame, general_rate: Decimal = Decimal("0.01")
) -> DataFrame:
    """Compute provisions per period and rating, and each period's coverage of overdue balances.

    Loans rated A carry a general provision at ``general_rate`` in addition to their individual one.
    """
    balance = sum_money("principal_balance")
    general_provision = when(col("rating") == HEALTHY_RATING, balance * general_rate)
    rated_balances = balances.filter(col("dpd").isNotNull()).withColumn(
        "rating", rating_for_dpd("dpd")
    )
    rating_provisions = rated_balances.groupBy("period", "rating").agg(
        count("*").alias("loans"),
        balance.alias("balance"),
        sum_money("overdue_balance").alias("overdue"),
        to_money(balance * provision_rate_for_dpd(F.min("dpd"))).alias(
            "individual_provision"
        ),
        to_money(general_provision).alias("general_provision"),
    )
    period_window = Window.partitionBy("period")
    total_provisions = F.sum(
        col("individual_provision") + col("general_provision")
    ).over(period_window)
    coverage = percent(to_money(total_provisions), F.sum("overdue").over(period_window))
    return rating_provisions.withColumn("coverage_pct", coverage)


@dataclass(frozen=True)
class CountercyclicalPolicy:
    """Contribution and release rules for the countercyclical fund.

    A month is stressed if its PAR30 exceeds ``stress_factor`` times the baseline: the PAR30
    implied by the rates for loans of the same age over the previous ``lookback_months``. Adjusting
    for age avoids mistaking portfolio seasoning for a downturn. Months with less history than the
    lookback are not stressed. If set, ``stress_calendar`` overrides this rule with explicit stress
    periods, such as those declared by a regulator.

    Each non-stressed month contributes ``monthly_rate`` of the A-rated balance, until the fund
    reaches ``ceiling_rate`` of the total balance.
    """

    monthly_rate: Decimal = Decimal("0.001")
    ceiling_rate: Decimal = Decimal("0.025")
    stress_factor: float = 1.25
    lookback_months: int = 12
    stress_calendar: frozenset[int] | None = None


def compute_countercyclical_fund(
    balances: DataFrame, policy: CountercyclicalPolicy = CountercyclicalPolicy()
) -> DataFrame:
    """Compute the countercyclical fund's monthly contributions, releases and balance.

    A stressed month releases the increase in rating provisions, capped at the fund balance, and
    ``net_charge`` is the resulting smoothed provision expense. Spark aggregates the balances to one
    row per month; only that small result is collected and processed sequentially on the driver.
    """
    month_index = period_to_month_index("period")
    balances_with_age = balances.withColumn(
        "age", month_index - F.min(month_index).over(Window.partitionBy("loan_id"))
    )
    cohorts = balances_with_age.groupBy("period", "age").agg(
        sum_money("principal_balance").alias("balance"),
        sum_money("principal_balance", rating_for_dpd("dpd") == HEALTHY_RATING).alias(
            "healthy"
        ),
        sum_overdue_where(col("dpd") > 30).alias("at_risk"),
        F.sum(col("principal_balance") * provision_rate_for_dpd("dpd")).alias(
            "required"
        ),
    )
    lookback_window = (
        Window.partitionBy("age")
        .orderBy(month_index)
        .rangeBetween(-policy.lookback_months, -1)
    )
    baseline_rate = safe_divide(
        F.sum("at_risk").over(lookback_window), F.sum("balance").over(lookback_window)
    )
    # Fall back to the actual at-risk balance for loan ages with no history in the lookback window.
    baseline_at_risk = coalesce(baseline_rate * col("balance"), "at_risk")
    total_balance = sum_money("balance")
    monthly_totals = (
        cohorts.withColumn("usual", baseline_at_risk)
        .groupBy("period")
        .agg(
            total_balance.alias("total_balance"),
            percent(sum_money("at_risk"), total_balance).alias("par30_pct"),
            percent(F.sum("usual"), total_balance).alias("usual_par30_pct"),
            sum_money("required").alias("rating_provision"),
            to_money(sum_money("healthy") * policy.monthly_rate).alias("instalment"),
            to_money(total_balance * policy.ceiling_rate).alias("ceiling"),
        )
    )
    history = _simulate_fund_history(sorted(monthly_totals.collect()), policy)
    return create_local_df(balances.sparkSession, history, FUND_HISTORY_SCHEMA)


def _simulate_fund_history(
    monthly_rows: list[Row], policy: CountercyclicalPolicy
) -> Iterator[tuple]:
    zero = fund = previous_provision = Decimal(0)
    for prior_months, (
        period,
        balance,
        par30,
        baseline_par30,
        provision,
        instalment,
        ceiling,
    ) in enumerate(monthly_rows):
        baseline_par30 = (
            baseline_par30 if prior_months >= policy.lookback_months else None
        )
        if policy.stress_calendar is None:
            is_stressed = (
                None not in (par30, baseline_par30)
                and par30 > policy.stress_factor * baseline_par30
            )
        else:
            is_stressed = period in policy.stress_calendar
        added = zero if is_stressed else max(zero, min(instalment, ceiling - fund))
        released = (
            max(zero, min(provision - previous_provision, fund))
            if is_stressed
            else zero
        )
        fund += added - released
        net_charge = provision - previous_provision + added - released
        yield period, balance, par30, baseline_par30, is_stressed, provision, added, released, fund, net_charge
        previous_provision = provision
