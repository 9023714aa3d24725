"""DuckDB SQL equivalents of the ledger reports, run on views named after the tables."""

from riskloom.plans.sql_terms import MONEY, date_to_period, total

ROLL_FORWARD_REPORT = """
SELECT loan_id, period, client_id, name, segment, dpd_before, dpd AS dpd_after
FROM (
    SELECT *, lag(dpd) OVER (PARTITION BY loan_id ORDER BY period) AS dpd_before
    FROM monthly_balances
)
JOIN loans USING (loan_id) JOIN borrowers USING (client_id)
WHERE dpd_before = 0 AND dpd > 0
"""

RUNNING_BALANCE_ALERTS = f"""
SELECT payment_id, loan_id, paid_on, amount, paid::{MONEY} AS paid_to_date, principal,
    (principal - paid)::{MONEY} AS outstanding,
    CASE WHEN (principal - paid) * 5 > principal::{MONEY} * 4 AND payment_no >= 6
        THEN 'ALERTA: PAGOS INSUFICIENTES' ELSE 'OK' END AS status
FROM (
    SELECT *, sum(amount) OVER history AS paid, row_number() OVER history AS payment_no
    FROM loan_payments
    WINDOW history AS (PARTITION BY loan_id ORDER BY paid_on, payment_id)
)
JOIN loans USING (loan_id)
"""

INSTALLMENT_CALENDAR = """
SELECT loan_id, n::INTEGER AS installment_no,
    (disbursed_on + to_months(n::INTEGER))::DATE AS due_on
FROM (SELECT *, unnest(generate_series(1, term_months)) AS n FROM loans)
"""

INSTALLMENT_DPD = f"""
WITH unpaid AS (
    SELECT loan_id, min(due_on) AS first_unpaid_due,
        (DATE '2025-07-31' - min(due_on))::INTEGER AS dpd
    FROM ({INSTALLMENT_CALENDAR})
    LEFT JOIN (SELECT loan_id, count(*) AS settled FROM loan_payments GROUP BY 1) USING (loan_id)
    WHERE installment_no > coalesce(settled, 0) AND due_on < DATE '2025-07-31'
    GROUP BY 1
)
SELECT loan_id, client_id, name, segment, first_unpaid_due, dpd,
    CASE WHEN dpd <= 30 THEN 'Bucket 1 (1-30)' WHEN dpd <= 60 THEN 'Bucket 2 (31-60)'
        WHEN dpd <= 90 THEN 'Bucket 3 (61-90)' ELSE 'Bucket 4 (>90)' END AS bucket
FROM unpaid JOIN loans USING (loan_id) JOIN borrowers USING (client_id)
"""

BOOKING_BILLING_RECONCILIATION = f"""
WITH bookings AS (
    SELECT o_orderkey AS booking_id, o_custkey AS client_id, o_orderdate::DATE AS check_in,
        try_cast(o_totalprice AS {MONEY}) AS booked
    FROM orders
), bills AS (
    SELECT l_orderkey AS booking_id, sum(try_cast(l_extendedprice AS {MONEY}))::{MONEY} AS billed
    FROM lineitem GROUP BY 1
), discrepancies AS (
    SELECT *, (coalesce(booked, 0) - coalesce(billed, 0))::{MONEY} AS gap
    FROM bookings FULL JOIN bills USING (booking_id)
    WHERE abs(gap) >= 50000 OR booked IS NULL OR billed IS NULL
)
SELECT booking_id, client_id, check_in, (row_number() OVER history)::INTEGER AS booking_no,
    booked, billed, gap, (sum(abs(gap)) OVER history)::{MONEY} AS running_abs_gap,
    CASE WHEN booked IS NULL THEN 'SIN RESERVA' WHEN billed IS NULL THEN 'SIN FACTURA'
        WHEN gap > 0 THEN 'SUBFACTURADO' ELSE 'SOBREFACTURADO' END AS kind
FROM discrepancies
WINDOW history AS (PARTITION BY client_id ORDER BY check_in NULLS FIRST, booking_id)
QUALIFY sum(abs(gap)) OVER (PARTITION BY client_id) > 200000
"""

LEDGER_MONTHLY_STORE = f"""
SELECT source_table, period, count(*) AS row_count, count(DISTINCT loan_id) AS loans,
    {total("amount")} AS amount
FROM (
    SELECT 'loan_payments' AS source_table, {date_to_period("paid_on")} AS period, loan_id, amount
    FROM loan_payments
    UNION ALL SELECT 'monthly_balances', period, loan_id, principal_balance FROM monthly_balances
    UNION ALL SELECT 'collection_contacts', {date_to_period("contacted_on")}, loan_id, cost
    FROM collection_contacts
)
GROUP BY 1, 2
"""
