"""Rules for attributing payments to collection contacts, shared by batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from riskloom.operators.day_windows import group_by_forward_window, get_latest_as_of
from riskloom.plans.ledger.accounts import aggregate_daily_payments

# Contact result codes: payment, promise to pay, right-party contact, third-party contact.
PAYS = "PAGO"
PROMISES = "PROMESA"
HOLDER_REACHED = "LOCALIZADO"
THIRD_PARTY = "TERCERO"

# Payment attribution windows, in days after the contact.
CREDIT_DAYS, PROMISE_DAYS = 3, 5


def with_payments_after(
    contacts: DataFrame, payments: DataFrame, days: int
) -> DataFrame:
    """Add the loan's payment totals over the ``days`` days following each contact.

    Contact rows must be distinct. The window includes the contact date, and one payment can
    match multiple contacts.
    """
    grouped = group_by_forward_window(
        contacts,
        aggregate_daily_payments(payments),
        "loan_id",
        "contacted_on",
        "paid_on",
        days,
    )
    return grouped.agg(
        coalesce(F.sum("payments"), lit(0)).alias("payments"),
        F.sum("amounts").alias("amounts"),
        F.sum("paid").alias("paid"),
        F.min(when(col("payments") > 0, col("paid_on"))).alias("first_paid_on"),
    )


def attribute_payments_to_contacts(
    contacts: DataFrame, days: int = CREDIT_DAYS
) -> DataFrame:
    """Return the contact that payments are attributed to for each loan and ``paid_on`` date.

    Selects the latest successful contact within the last ``days`` days, breaking ties by the
    highest ``contact_id`` (the last one entered).
    """
    successful_contacts = contacts.filter(col("result") == PAYS)
    tiebreakers = [desc("contact_id")]
    return get_latest_as_of(
        successful_contacts, "loan_id", "contacted_on", "paid_on", days, tiebreakers
    )
