"""Expected and realised credit losses, and risk-adjusted returns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    lit,
    min_by,
    when,
)

from riskloom.functions.credit import is_probability
from riskloom.functions.dates import (
    first_of_month,
    last_closed_period,
    utc_start_of_day,
    months_since,
    period_end,
)
from riskloom.functions.numbers import case_when, sum_money, nan_to_null, safe_divide
from riskloom.operators.dedup import first_per_key
from riskloom.plans.ledger.accounts import aggregate_daily_payments
from riskloom.plans.policy import DEFAULT_DPD, MORTGAGE

# Assumed loss given default (LGD), as a fraction of exposure.
MORTGAGE_LGD, UNSECURED_LGD = 0.25, 0.70


def policy_lgd() -> Column:
    """Return the assumed loss given default for the loan's product."""
    return when(col("product") == MORTGAGE, MORTGAGE_LGD).otherwise(UNSECURED_LGD)


def get_open_loans(balances: DataFrame, loans: DataFrame, as_of: date) -> DataFrame:
    """Return loans with principal outstanding at the last close, joined to that month's balance."""
    is_open = (col("period") == last_closed_period(as_of)) & (
        col("principal_balance") > 0
    )
    return balances.filter(is_open).join(loans, "loan_id")


def expected_loss(
    balances: DataFrame,
    loans: DataFrame,
    scores: DataFrame,
    as_of: date,
    conversion_factor: float = 0.5,
) -> DataFrame:
    """Compute the IFRS 9 stage, exposure at default and expected loss for each open loan.

    Stage 1 uses the 12-month probability of default (PD). Stage 2 (over 30 days past due, or PD
    more than doubled since origination) uses the lifetime PD, and stage 3 (defaulted) a PD of 1.
    ``conversion_factor`` is the fraction of the unused limit assumed to be drawn before default.
    """
    is_eligible_score = is_probability("pd") & (
        col("scored_at") < utc_start_of_day(first_of_month(as_of))
    )
    newest_first = [desc("scored_at"), desc("score_id")]
    latest_scores = first_per_key(
        scores.filter(is_eligible_score), ["loan_id"], newest_first
    ).select("loan_id", "pd")

    pd = col("pd")
    origination_pd = nan_to_null("origination_pd")
    balance = col("principal_balance")
    stage = case_when(
        (col("dpd") >= DEFAULT_DPD, 3),
        ((col("dpd") > 30) | (pd > 2 * origination_pd), 2),
        otherwise=1,
    )
    remaining_months = greatest(
        col("term_months") - months_since("disbursed_on", "period"), lit(12)
    )
    stage_pd = case_when(
        (col("stage") == 1, pd),
        (col("stage") == 2, 1 - F.pow(1 - pd, remaining_months / 12)),
        otherwise=1.0,
    )
    unused_limit = greatest(col("credit_limit") - balance, lit(0))
    return (
        get_open_loans(balances, loans, as_of)
        .join(latest_scores, "loan_id", "left")
        .withColumn("pd", coalesce(pd, origination_pd))
        .withColumn("stage", stage)
        .withColumn(
            "ead",
            balance.cast("double") + unused_limit.cast("double") * conversion_factor,
        )
        .select(
            "loan_id",
            "pd",
            "stage",
            "ead",
            policy_lgd().alias("lgd"),
            stage_pd.alias("stage_pd"),
        )
        .withColumn("expected_loss", col("stage_pd") * col("lgd") * col("ead"))
    )


def compute_realised_lgd(
    balances: DataFrame, loans: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute realised LGD per defaulted loan, discounting recoveries at its interest rate."""
    defaulted_balances = balances.filter(
        (col("dpd") >= DEFAULT_DPD) & (col("principal_balance") > 0)
    )
    defaults = defaulted_balances.groupBy("loan_id").agg(
        period_end(F.min("period")).alias("default_on"),
        min_by("principal_balance", "period").alias("ead"),
    )
    days_since_default = datediff("paid_on", "default_on")
    recovery = when(days_since_default > 0, col("paid"))
    compounding_factor = 1 + greatest(col("rate").cast("double"), lit(0.0))
    recovery_pv = coalesce(
        F.sum(
            recovery.cast("double")
            / F.pow(compounding_factor, days_since_default / 365)
        ),
        lit(0.0),
    )
    return (
        defaults.join(loans, "loan_id")
        .join(aggregate_daily_payments(payments), "loan_id", "left")
        .groupBy("loan_id", "default_on", "ead")
        .agg(sum_money(recovery).alias("recovered"), recovery_pv.alias("discounted"))
        .withColumn("lgd", 1 - safe_divide("discounted", "ead"))
    )


def compute_risk_adjusted_return(
    balances: DataFrame, loans: DataFrame, as_of: date, capital_ratio: float = 0.10
) -> DataFrame:
    """Compute risk-adjusted return on capital (RAROC) and loan-to-value (LTV) per product."""
    priced_loans = loans.filter(
        col("rate").isNotNull() & is_probability("origination_pd")
    )
    balance = col("principal_balance")
    is_secured = col("collateral_value") > 0
    income = F.sum(balance * col("rate")).cast("double")
    loss = F.sum(balance.cast("double") * col("origination_pd") * policy_lgd())
    ltv = safe_divide(
        sum_money("principal", is_secured), sum_money("collateral_value", is_secured)
    )
    by_product = get_open_loans(balances, priced_loans, as_of).groupBy("product")
    return by_product.agg(
        count("*").alias("loans"),
        sum_money(balance).alias("balance"),
        income.alias("income"),
        loss.alias("expected_loss"),
        safe_divide(income - loss, sum_money(balance) * capital_ratio).alias("raroc"),
        ltv.alias("ltv"),
    )
