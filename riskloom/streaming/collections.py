"""Streaming jobs that match collection contacts to payments, regardless of arrival order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff
from pyspark.sql.types import DecimalType

from riskloom.functions.numbers import case_when, to_money
from riskloom.operators.reshape import union_by_name
from riskloom.operators.skew import SkewedKeys, skew_aware_join
from riskloom.plans.recovery import matching
from riskloom.plans.recovery.matching import CREDIT_DAYS, PROMISE_DAYS
from riskloom.session import run_concurrently
from riskloom.sources.schemas import (
    AMOUNT,
    COLLECTION_CONTACTS,
    DATE,
    ID,
    INT,
    LOAN_PAYMENTS,
    TEXT,
    table,
)
from riskloom.streaming.job import StreamJob, filter_affected_rows, expand_dates

KEPT, OPEN, BROKEN = "kept", "open", "broken"

OUTCOMES_SCHEMA = table(
    contact_id=ID,
    loan_id=ID,
    agent=TEXT,
    deadline=DATE,
    payments=ID,
    first_paid_on=DATE,
    paid=DecimalType(28, 2),
    status=TEXT,
)
CREDITS_SCHEMA = table(
    payment_id=ID,
    loan_id=ID,
    amount=AMOUNT,
    contact_id=ID,
    agent=TEXT,
    channel=TEXT,
    days_after=INT,
)


class ContactPaymentJob(StreamJob):
    """Base job that journals all payments and the contacts whose result is ``contact_result``.

    Each micro-batch recomputes only the loans it contains, for dates within the matching window
    of its rows. Redelivered rows are deduplicated.
    """

    contact_result: str

    def __init__(
        self, spark: SparkSession, folder: str, days_per_partition: int = 1
    ) -> None:
        super().__init__(spark, folder, days_per_partition)
        self.contacts = self.journal(
            "contacts", COLLECTION_CONTACTS, ["contact_id"], "contacted_on"
        )
        self.payments = self.journal(
            "payments", LOAN_PAYMENTS, ["payment_id"], "paid_on"
        )

    def prepare(self, contacts: DataFrame, payments: DataFrame) -> DataFrame:
        """Union the relevant contacts with the payments so both streams share one checkpoint."""
        return union_by_name(
            contacts.filter(col("result") == self.contact_result), payments
        )

    def record(self, batch_df: DataFrame, batch_id: int) -> list[set[date]]:
        """Write a micro-batch to the journals and return its contact dates and payment dates."""
        return run_concurrently(
            self.spark,
            [
                lambda: self.contacts.record(
                    batch_df.dropna(subset="contacted_on"), batch_id
                ),
                lambda: self.payments.record(
                    batch_df.dropna(subset="paid_on"), batch_id
                ),
            ],
        )


class PromiseOutcomesJob(ContactPaymentJob):
    """Maintains the ``outcomes`` table, which marks each promise to pay as kept, broken or open.

    Deadlines are compared with ``as_of`` on both write and read, so a promise can expire without
    its row being rewritten.
    """

    contact_result = matching.PROMISES

    def __init__(
        self, spark: SparkSession, folder: str, as_of: date, days_per_partition: int = 1
    ) -> None:
        super().__init__(spark, folder, days_per_partition)
        self.as_of, self.outcomes = as_of, self.table(
            "outcomes", OUTCOMES_SCHEMA, ["contact_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        contact_dates, payment_dates = self.record(batch_df, batch_id)
        affected_dates = contact_dates | expand_dates(
            payment_dates, before=PROMISE_DAYS
        )
        contacts = self.contacts.on(affected_dates)
        payments = self.payments.on(expand_dates(affected_dates, after=PROMISE_DAYS))
        promises = filter_affected_rows(
            contacts, union_by_name(contacts, payments), ["loan_id"], batch_id
        )

        join_keys = ["loan_id", "contacted_on"]
        payment_totals = matching.with_payments_after(
            promises.select(join_keys).distinct(),
            payments.dropDuplicates(["payment_id"]),
            PROMISE_DAYS,
        )
        skewed_keys = SkewedKeys.find(contacts, join_keys)
        updates = skew_aware_join(
            promises.dropDuplicates(["contact_id"]),
            payment_totals,
            join_keys,
            heavy=skewed_keys,
        )
        derived_columns = {
            "deadline": date_add("contacted_on", PROMISE_DAYS),
            "paid": to_money("paid"),
        }
        self.outcomes.append(
            self._judged(updates.withColumns(derived_columns)), batch_id
        )

    def result(self) -> DataFrame:
        return self._judged(self.outcomes.read()).select(OUTCOMES_SCHEMA.names)

    def _judged(self, promises: DataFrame) -> DataFrame:
        before_deadline = col("deadline") > self.as_of
        status = case_when(
            (col("payments") > 0, KEPT), (before_deadline, OPEN), otherwise=BROKEN
        )
        return promises.withColumn("status", status)


class PaymentAttributionJob(ContactPaymentJob):
    """Maintains the ``credits`` table, attributing each payment to a successful contact, if any."""

    contact_result = matching.PAYS

    def __init__(
        self, spark: SparkSession, folder: str, days_per_partition: int = 1
    ) -> None:
        super().__init__(spark, folder, days_per_partition)
        self.credits = self.table("credits", CREDITS_SCHEMA, ["payment_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        contact_dates, payment_dates = self.record(batch_df, batch_id)
        affected_dates = payment_dates | expand_dates(contact_dates, after=CREDIT_DAYS)
        payments = self.payments.on(affected_dates)
        contacts = self.contacts.on(expand_dates(affected_dates, before=CREDIT_DAYS))
        affected_payments = filter_affected_rows(
            payments, union_by_name(contacts, payments), ["loan_id"], batch_id
        )

        join_keys = ["loan_id", "paid_on"]
        attributions = matching.attribute_payments_to_contacts(
            contacts.select(COLLECTION_CONTACTS.names)
        )
        skewed_keys = SkewedKeys.find(payments, join_keys)
        attributed = skew_aware_join(
            affected_payments.dropDuplicates(["payment_id"]),
            attributions,
            join_keys,
            "left",
            skewed_keys,
        )
        updates = attributed.withColumn(
            "days_after", datediff("paid_on", "contacted_on")
        )
        self.credits.append(updates, batch_id)

    def result(self) -> DataFrame:
        return self.credits.read().select(CREDITS_SCHEMA.names)
