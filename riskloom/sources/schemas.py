"""Explicit schemas for all input tables. Types are never inferred from the data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()
AMOUNT = DecimalType(18, 2)
FLAG = BooleanType()


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BORROWERS = table(client_id=ID, name=TEXT, segment=TEXT, city=TEXT)

LOANS = table(
    loan_id=ID,
    client_id=ID,
    disbursed_on=DATE,
    principal=AMOUNT,
    term_months=INT,
    rate=DecimalType(9, 6),
    product=TEXT,
    credit_limit=AMOUNT,
    collateral_value=AMOUNT,
    origination_pd=DOUBLE,
    refinanced_on=DATE,
    written_off_on=DATE,
    written_off_amount=AMOUNT,
)

LOAN_PAYMENTS = table(payment_id=ID, loan_id=ID, paid_on=DATE, amount=AMOUNT)

MONTHLY_BALANCES = table(
    loan_id=ID, period=INT, principal_balance=AMOUNT, overdue_balance=AMOUNT, dpd=INT
)

COLLECTION_CONTACTS = table(
    contact_id=ID,
    loan_id=ID,
    contacted_on=DATE,
    channel=TEXT,
    result=TEXT,
    agent=TEXT,
    cost=AMOUNT,
)

SCORE_LOG = table(
    score_id=ID, loan_id=ID, scored_at=INSTANT, model=TEXT, pd=DOUBLE, defaulted=INT
)

APPLICANTS = table(
    applicant_id=ID,
    received_at=INSTANT,
    utilization=DOUBLE,
    age=INT,
    late_30_59=INT,
    debt_ratio=DOUBLE,
    monthly_income=DOUBLE,
    open_lines=INT,
    late_90=INT,
    real_estate_loans=INT,
    late_60_89=INT,
    dependents=INT,
    months_on_book=INT,
    products=INT,
    total_debt=DOUBLE,
    worst_dpd=INT,
    inquiries=INT,
    bureau_score=DOUBLE,
    defaulted=INT,
)

CRM_OFFERS = table(
    row_no=ID,
    offer_month=TEXT,
    contact_key=TEXT,
    product_key=TEXT,
    capital=TEXT,
    monthly_fee=TEXT,
    agreement_total=TEXT,
    agreement_id=TEXT,
)

CRM_CONTACTS = table(
    row_no=ID,
    extract_year=INT,
    contact_key=TEXT,
    contacted_at=TEXT,
    outcome=TEXT,
    outcome_detail=TEXT,
    explanation=TEXT,
    seller_key=TEXT,
)

CRM_SELLERS = table(seller_key=TEXT, created_at=TEXT)

METER_READINGS = table(
    meter_id=ID,
    reading_date=TEXT,
    reading_time=TEXT,
    active_power=TEXT,
    reactive_power=TEXT,
    voltage=TEXT,
    intensity=TEXT,
    sub_metering_1=TEXT,
    sub_metering_2=TEXT,
    sub_metering_3=TEXT,
)

IMAGE_FILES = table(
    path=TEXT, modification_time=INSTANT, length=ID, content=BinaryType()
)

# Orders and line items declare only the columns used by reconciliation.
ORDERS = table(
    o_orderkey=ID, o_custkey=ID, o_totalprice=DOUBLE, o_orderdate=TimestampNTZType()
)
LINEITEM = table(l_orderkey=ID, l_extendedprice=DOUBLE)

TABLES = {
    "applicants": APPLICANTS,
    "borrowers": BORROWERS,
    "collection_contacts": COLLECTION_CONTACTS,
    "crm_contacts": CRM_CONTACTS,
    "crm_offers": CRM_OFFERS,
    "crm_sellers": CRM_SELLERS,
    "image_files": IMAGE_FILES,
    "lineitem": LINEITEM,
    "loan_payments": LOAN_PAYMENTS,
    "loans": LOANS,
    "meter_readings": METER_READINGS,
    "monthly_balances": MONTHLY_BALANCES,
    "orders": ORDERS,
    "score_log": SCORE_LOG,
}
