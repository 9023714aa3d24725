"""Common ledger transformations shared across reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag

from riskloom.functions.dates import format_year_month, period_to_month_index


def with_borrowers(
    loans: DataFrame, borrowers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join loans to their borrowers and add ``vintage``, the disbursement month."""
    vintage = format_year_month("disbursed_on")
    return loans.join(borrowers, "client_id", how).withColumn("vintage", vintage)


def with_previous_snapshot(balances: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous_<column>`` from the loan's previous snapshot, and ``months_apart``.

    A loan has one row per month, so window partition size is bounded by the number of months.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("period")
    lag_cols = {
        f"previous_{name}": lag(name).over(loan_window) for name in ("period", *columns)
    }
    months_apart = period_to_month_index("period") - period_to_month_index(
        "previous_period"
    )
    return balances.withColumns(lag_cols).withColumn("months_apart", months_apart)


def aggregate_daily_payments(payments: DataFrame) -> DataFrame:
    """Return the payment count, non-null amount count and total paid per loan and day."""
    return payments.groupBy("loan_id", "paid_on").agg(
        count("*").alias("payments"),
        count("amount").alias("amounts"),
        F.sum("amount").alias("paid"),
    )
