"""Ledger reports that run on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.ledger import arrears, reconciliation, repayment
from riskloom.plans.ledger.store import FACT_TABLES, LedgerStore
from riskloom.plans.policy import AS_OF
from riskloom.session import make_run_path
from riskloom.sources.tables import read_table, read_tables


def roll_forward_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans that rolled from current to overdue each month, with borrower details."""
    tables = read_tables(spark, data_dir, "monthly_balances", "loans", "borrowers")
    return arrears.find_roll_forwards(*tables)


def running_balance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid and outstanding amounts after each payment, flagging slow repayment."""
    return repayment.compute_running_balance(
        *read_tables(spark, data_dir, "loan_payments", "loans")
    )


def installment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instalment due dates for each loan."""
    return arrears.build_installment_schedule(read_table(spark, data_dir, "loans"))


def installment_dpd(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return days past due and the arrears bucket for each loan with a missed instalment."""
    tables = read_tables(spark, data_dir, "loans", "loan_payments", "borrowers")
    return arrears.compute_days_past_due(*tables, as_of)


def booking_billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked versus billed discrepancies for clients with a large total gap."""
    orders, lines = read_tables(spark, data_dir, "orders", "lineitem")
    return reconciliation.reconcile(
        reconciliation.orders_to_bookings(orders),
        reconciliation.order_lines_to_billing(lines),
    )


def ledger_monthly_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert payments, balances and contacts into the monthly store; return its control totals."""
    store = LedgerStore(spark, output_dir or make_run_path(spark, "ledger"))
    store.load({name: read_table(spark, data_dir, name) for name in FACT_TABLES})
    return store.control_totals()
