"""Loan delinquency: roll-forwards, instalment schedules and days past due."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    nullif,
    sequence,
    when,
)

from riskloom.functions.numbers import band
from riskloom.plans.ledger.accounts import with_borrowers, with_previous_snapshot

# Arrears buckets for the instalment report, as (minimum days past due, label).
INSTALLMENT_BUCKETS = (
    (1, "Bucket 1 (1-30)"),
    (31, "Bucket 2 (31-60)"),
    (61, "Bucket 3 (61-90)"),
    (91, "Bucket 4 (>90)"),
)


def find_roll_forwards(
    balances: DataFrame,
    loans: DataFrame,
    borrowers: DataFrame,
    contiguous: bool = False,
) -> DataFrame:
    """Return each month in which a loan rolled from current to overdue, with borrower details.

    Each month is compared with the loan's previous snapshot. With ``contiguous``, that snapshot
    must be from the preceding calendar month.
    """
    became_overdue = (col("previous_dpd") == 0) & (col("dpd") > 0)
    if contiguous:
        became_overdue &= col("months_apart") == 1
    roll_forwards = with_previous_snapshot(balances, "dpd").filter(became_overdue)
    return roll_forwards.join(with_borrowers(loans, borrowers), "loan_id").select(
        "loan_id",
        "period",
        "client_id",
        "name",
        "segment",
        col("previous_dpd").alias("dpd_before"),
        col("dpd").alias("dpd_after"),
    )


def build_installment_schedule(loans: DataFrame) -> DataFrame:
    """Generate monthly instalment due dates from disbursement, clamped to month end."""
    installments = loans.filter(col("term_months") > 0).withColumn(
        "installment_no", explode(sequence(lit(1), "term_months"))
    )
    due_on = add_months("disbursed_on", "installment_no")
    return installments.select("loan_id", "installment_no", due_on.alias("due_on"))


def compute_days_past_due(
    loans: DataFrame,
    payments: DataFrame,
    borrowers: DataFrame,
    as_of: date,
    by_amount: bool = False,
) -> DataFrame:
    """Compute days past due for loans whose oldest unpaid instalment was due before ``as_of``.

    Each payment row settles one instalment. With ``by_amount``, the total paid is applied to equal
    principal instalments instead. Only the first unpaid due date is needed in either case, so the
    full schedule is never exploded.
    """
    payment_totals = payments.groupBy("loan_id").agg(
        count("*").alias("rows"), F.sum("amount").alias("paid")
    )
    if by_amount:
        paid_times_term = col("paid") * col("term_months")
        installments_paid = call_function(
            "div", paid_times_term, nullif("principal", lit(0))
        )
    else:
        installments_paid = col("rows")
    installments_paid = greatest(installments_paid, lit(0))
    first_unpaid_due = when(
        installments_paid < col("term_months"),
        add_months("disbursed_on", (installments_paid + 1).cast("int")),
    )
    return (
        with_borrowers(loans, borrowers)
        .join(payment_totals, "loan_id", "left")
        .withColumn("first_unpaid_due", first_unpaid_due)
        .filter(col("first_unpaid_due") < as_of)
        .select("loan_id", "client_id", "name", "segment", "first_unpaid_due")
        .withColumn("dpd", datediff(lit(as_of), "first_unpaid_due"))
        .withColumn("bucket", band("dpd", INSTALLMENT_BUCKETS))
    )
