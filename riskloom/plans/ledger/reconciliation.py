"""Reconciliation of booked and billed amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from riskloom.functions.numbers import MONEY, finite_or_null, case_when, to_money
from riskloom.operators.running import add_running_totals
from riskloom.session import materialize

NOT_BOOKED = "SIN RESERVA"
NOT_BILLED = "SIN FACTURA"
UNDERBILLED = "SUBFACTURADO"
OVERBILLED = "SOBREFACTURADO"


def orders_to_bookings(orders: DataFrame) -> DataFrame:
    """Map orders to the bookings schema of ``reconcile``, rounding amounts to cents."""
    return orders.select(
        col("o_orderkey").alias("booking_id"),
        col("o_custkey").alias("client_id"),
        col("o_orderdate").cast("date").alias("check_in"),
        finite_or_null("o_totalprice").try_cast(MONEY).alias("booked"),
    )


def order_lines_to_billing(lines: DataFrame) -> DataFrame:
    """Map order lines to the billing schema of ``reconcile``, rounding amounts to cents."""
    return lines.select(
        col("l_orderkey").alias("booking_id"),
        finite_or_null("l_extendedprice").try_cast(MONEY).alias("billed"),
    )


def reconcile(
    bookings: DataFrame,
    billing: DataFrame,
    min_gap: int = 50_000,
    client_gap_threshold: int = 200_000,
    number_all: bool = False,
) -> DataFrame:
    """Return discrepancies for clients whose total absolute gap exceeds ``client_gap_threshold``.

    A discrepancy is a gap of at least ``min_gap``, or an amount missing from either side. Bills
    without a booking are grouped under a null ``client_id``, which can be a heavily skewed key.
    ``booking_no`` numbers a client's discrepancies, or all their bookings with ``number_all``.
    """
    billed_totals = billing.groupBy("booking_id").agg(
        F.sum("billed").cast(MONEY).alias("billed")
    )
    not_booked = isnull("booked")
    not_billed = isnull("billed")
    gap = col("gap")
    is_discrepancy = (F.abs(gap) >= min_gap) | not_booked | not_billed
    joined = bookings.join(billed_totals, "booking_id", "full").withColumn(
        "gap", to_money(to_money("booked") - to_money("billed"))
    )
    discrepancy_amount = when(is_discrepancy, F.abs(gap))
    running_totals = add_running_totals(
        materialize(joined if number_all else joined.filter(is_discrepancy)),
        by=["client_id"],
        order=["check_in", "booking_id"],
        running={"booking_no": lit(1), "running_abs_gap": discrepancy_amount},
        overall={"client_gap": discrepancy_amount},
    )
    discrepancy_type = case_when(
        (not_booked, NOT_BOOKED),
        (not_billed, NOT_BILLED),
        (gap > 0, UNDERBILLED),
        otherwise=OVERBILLED,
    )
    return running_totals.filter(
        is_discrepancy & (col("client_gap") > client_gap_threshold)
    ).select(
        "booking_id",
        "client_id",
        "check_in",
        col("booking_no").cast("int"),
        "booked",
        "billed",
        "gap",
        col("running_abs_gap").cast(MONEY),
        discrepancy_type.alias("kind"),
    )
