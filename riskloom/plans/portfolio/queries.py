"""Entry points that run the portfolio reports on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.dates import last_closed_period
from riskloom.plans.policy import AS_OF
from riskloom.plans.portfolio import losses, migration, provisions, quality, vintages
from riskloom.session import materialize, make_run_path
from riskloom.sources.sinks import export_csv
from riskloom.sources.tables import read_table, read_tables


def par30_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio at risk over 30 days and its trend per month, segment and vintage."""
    tables = read_tables(spark, data_dir, "monthly_balances", "loans", "borrowers")
    return quality.compute_par_by_vintage(*tables)


def portfolio_quality_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PAR30, PAR90, the non-performing loan ratio and the charge-off rate per month."""
    return quality.compute_monthly_quality(
        *read_tables(spark, data_dir, "monthly_balances", "loans")
    )


def portfolio_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up balances and approximate borrower counts by month, segment and vintage."""
    return quality.rollup(
        *read_tables(spark, data_dir, "monthly_balances", "loans", "borrowers")
    )


def vintage_triangle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return delinquency by vintage and loan age, and export a CSV pivoted by age."""
    tables = read_tables(spark, data_dir, "monthly_balances", "loans")
    triangle = materialize(vintages.build_vintage_triangle(*tables))
    export_dir = output_dir or make_run_path(spark, "vintages")
    export_csv(vintages.wide_triangle(triangle), export_dir, "wide_triangle")
    return triangle


def maturation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean overdue share by loan age, with the peak flagged."""
    return vintages.compute_maturation_curve(
        *read_tables(spark, data_dir, "monthly_balances", "loans")
    )


def vintage_backtest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare first-year default rates with origination PD, by quarter and segment."""
    tables = read_tables(spark, data_dir, "loans", "borrowers", "monthly_balances")
    return vintages.backtest_default_rates(*tables, as_of)


def reaging_rate(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the share of refinanced loans that are overdue again within a year."""
    return vintages.compute_reaging_rate(
        *read_tables(spark, data_dir, "loans", "monthly_balances"), as_of
    )


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly transition rates across arrears and paid states, by count and balance."""
    return migration.compute_transition_matrix(
        read_table(spark, data_dir, "monthly_balances")
    )


def roll_cure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roll and cure rates per month and bucket, flagging sustained roll rate increases."""
    return migration.compute_roll_cure_rates(
        read_table(spark, data_dir, "monthly_balances")
    )


def long_run_default_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-run share of open loans per bucket under the observed transition rates."""
    return migration.compute_long_run_distribution(
        read_table(spark, data_dir, "monthly_balances")
    )


def arrears_flow_forecast(
    spark: SparkSession,
    data_dir: str,
    start_period: int = last_closed_period(AS_OF),
    months: int = 12,
) -> DataFrame:
    """Project the monthly count and balance of open loans by arrears state."""
    tables = read_tables(spark, data_dir, "monthly_balances", "loans")
    return migration.project_arrears(*tables, start_period, months)


def rating_provisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provisions per month and rating (A to E), and their coverage of overdue balances."""
    return provisions.compute_provisions_by_rating(
        read_table(spark, data_dir, "monthly_balances")
    )


def countercyclical_provisions(
    spark: SparkSession,
    data_dir: str,
    policy: provisions.CountercyclicalPolicy = provisions.CountercyclicalPolicy(),
) -> DataFrame:
    """Return the countercyclical fund's monthly contributions, releases and balance."""
    return provisions.compute_countercyclical_fund(
        read_table(spark, data_dir, "monthly_balances"), policy
    )


def expected_loss_staging(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the impairment stage, exposure and expected loss per loan open at the last close."""
    tables = read_tables(spark, data_dir, "monthly_balances", "loans", "score_log")
    return losses.expected_loss(*tables, as_of)


def discounted_lgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the realised LGD of each defaulted loan, based on discounted recoveries."""
    tables = read_tables(spark, data_dir, "monthly_balances", "loans", "loan_payments")
    return losses.compute_realised_lgd(*tables)


def risk_adjusted_return(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute risk-adjusted return on capital and loan-to-value per product."""
    tables = read_tables(spark, data_dir, "monthly_balances", "loans")
    return losses.compute_risk_adjusted_return(*tables, as_of)
