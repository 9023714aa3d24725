"""Running loan balances and slow-repayment alerts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from riskloom.functions.numbers import MONEY
from riskloom.operators.running import add_running_totals
from riskloom.operators.skew import SkewedKeys, skew_aware_join

TOO_SLOW = "ALERTA: PAGOS INSUFICIENTES"
ON_TRACK = "OK"


def compute_running_balance(
    payments: DataFrame,
    loans: DataFrame,
    max_outstanding_ratio: Decimal = Decimal("0.8"),
    min_payments: int = 6,
) -> DataFrame:
    """Compute the cumulative amount paid and the outstanding principal after each payment.

    Once a loan has ``min_payments`` payments, a balance above ``max_outstanding_ratio`` of the
    principal is flagged. Master loans with many payments are summed in chunks to handle skew.
    """
    skewed_keys = SkewedKeys.find(payments, ["loan_id"])
    ledger = add_running_totals(
        skew_aware_join(
            payments,
            loans.select("loan_id", "principal"),
            ["loan_id"],
            heavy=skewed_keys,
        ),
        by=["loan_id"],
        order=["paid_on", "payment_id"],
        running={"paid_to_date": "amount", "payment_no": lit(1)},
        heavy=skewed_keys,
    )
    paid_to_date = col("paid_to_date").cast(MONEY)
    outstanding = (col("principal") - paid_to_date).cast(MONEY)
    is_slow_repayment = (outstanding > col("principal") * max_outstanding_ratio) & (
        col("payment_no") >= min_payments
    )
    return ledger.select(
        "payment_id",
        "loan_id",
        "paid_on",
        "amount",
        paid_to_date.alias("paid_to_date"),
        "principal",
        outstanding.alias("outstanding"),
        when(is_slow_repayment, TOO_SLOW).otherwise(ON_TRACK).alias("status"),
    )
