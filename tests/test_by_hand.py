"""Boundary tests for reports, using small inputs and hand-calculated expected results."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from riskloom.plans.crm import queries as crm
from riskloom.plans.meters import baselines
from riskloom.plans.portfolio import queries as portfolio
from riskloom.plans.recovery import cure_score
from riskloom.plans.recovery import queries as recovery
from riskloom.sources.tables import read_tables
from tests.support import write_data_dir, collect_sorted_rows, make_hourly_power_df

BALANCE_COLUMNS = "loan_id period principal_balance overdue_balance dpd"
PAYMENT_COLUMNS = "payment_id loan_id paid_on amount"
CONTACT_COLUMNS = "contact_id loan_id contacted_on result agent channel"
SCORE_COLUMNS = "score_id loan_id scored_at model pd"


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_loan(loan_id: int, **columns) -> dict:
    return {
        "loan_id": loan_id,
        "client_id": 1,
        "disbursed_on": date(2024, 1, 15),
    } | columns


@pytest.fixture
def book(tmp_path):
    """Return a factory that writes a data directory, defaulting to one retail borrower with nine loans."""
    default_tables = {
        "loans": map(make_loan, range(1, 10)),
        "borrowers": [{"client_id": 1, "segment": "retail"}],
    }
    return lambda **tables: write_data_dir(tmp_path, **default_tables | tables)


def test_par30_starts_at_31_dpd_and_trend_requires_change_over_two_points(spark, book):
    overdue_by_period = {
        202402: 100,
        202403: 120,
        202405: 140.1,
        202406: 120.1,
        202407: 100,
    }
    rows = [
        (1, period, 600, overdue, 31) for period, overdue in overdue_by_period.items()
    ]
    rows += [(2, period, 400, 400, 30) for period in overdue_by_period] + [
        (99, 202402, 5, 5, 90)
    ]
    report = portfolio.par30_by_vintage(
        spark, book(monthly_balances=records(BALANCE_COLUMNS, *rows))
    )
    assert collect_sorted_rows(
        report.select("period", "loans_in_arrears", "par_pct", "change", "trend")
    ) == [
        (202402, 1, 10, None, "→ ESTABLE"),
        (202403, 1, 12, 2, "→ ESTABLE"),
        (202405, 1, Decimal("14.01"), Decimal("2.01"), "↑ DETERIORO"),
        (202406, 1, Decimal("12.01"), -2, "→ ESTABLE"),
        (202407, 1, 10, Decimal("-2.01"), "↓ MEJORA"),
    ]


def test_promise_is_kept_if_paid_by_day_5_and_broken_on_day_6(spark, book):
    promises = [
        (n, n, date(2024, 3, 10), "PROMESA", agent, "CALL")
        for n, agent in enumerate("AAAB")
    ]
    payments = [
        (n, n, date(2024, 3, day), 10 * (n + 1))
        for n, day in enumerate([10, 15, 16, 9])
    ]
    data_dir = book(
        collection_contacts=records(CONTACT_COLUMNS, *promises),
        loan_payments=records(PAYMENT_COLUMNS, *payments),
    )
    assert collect_sorted_rows(recovery.broken_promises(spark, data_dir)) == [
        ("A", "CALL", 3, 2, 1, 30, Decimal("66.67"), 1.0),
        ("B", "CALL", 1, 0, 1, None, 0, 0.0),
    ]


def test_transition_matrix_splits_at_30_dpd_skips_gaps_and_treats_paid_as_terminal(
    spark, book
):
    rows = [(1, 202412, 100, 0, 0), (1, 202501, 90, 0, 30), (2, 202412, 300, 0, 0)]
    rows += [(2, 202501, 90, 0, 31), (3, 202412, 600, 0, -1), (3, 202501, 0, 0, 95)]
    rows += [(3, 202502, 5, 0, 0), (4, 202411, 50, 0, 0), (4, 202501, 50, 0, 91)]
    transitions = portfolio.transition_matrix(
        spark, book(monthly_balances=records(BALANCE_COLUMNS, *rows))
    )
    assert transitions.count() == 6
    assert collect_sorted_rows(transitions.filter("moves > 0")) == [
        ("current", "1-30", 1, 1 / 3, 100, 0.1),
        ("current", "31-60", 1, 1 / 3, 300, 0.3),
        ("current", "paid", 1, 1 / 3, 600, 0.6),
    ]


def test_roll_rate_alert_requires_two_consecutive_three_point_increases(spark, book):
    rows = []
    for month, roll_count in enumerate([10, 13, 16, 18]):
        next_dpds = [61] * roll_count + [91] * 5 + [0] * 20 + [60] * (75 - roll_count)
        for loan_id, dpd in enumerate(next_dpds, start=100 * month):
            rows += [
                (loan_id, 202401 + month, 1, 0, 31),
                (loan_id, 202402 + month, 1, 0, dpd),
            ]
    rates = portfolio.roll_cure_rates(
        spark, book(monthly_balances=records(BALANCE_COLUMNS, *rows))
    )
    assert collect_sorted_rows(rates) == [
        (202402, "31-60", 100, 15, 10, 20, False),
        (202403, "31-60", 100, 18, 13, 20, False),
        (202404, "31-60", 100, 21, 16, 20, True),
        (202405, "31-60", 100, 23, 18, 20, False),
    ]


def test_stage_changes_at_31_and_90_dpd_and_above_twice_origination_pd(spark, book):
    terms = {"origination_pd": 0.1, "term_months": 41}
    loans = [
        make_loan(1, **terms, credit_limit=1400),
        make_loan(2, **terms, product="HIPOTECARIO"),
    ]
    loans += [make_loan(n, **terms) for n in (3, 4, 5)]
    balances = [
        (n, 202506, 1000, 0, dpd) for n, dpd in enumerate([30, 31, 90, 0, 0], start=1)
    ]
    june = datetime(2025, 6, 30, 23, 59, tzinfo=UTC)
    july = datetime(2025, 7, 1, tzinfo=UTC)
    scores = records(
        SCORE_COLUMNS,
        (1, 4, june, "m", 0.2),
        (2, 4, july, "m", 0.9),
        (3, 5, june, "m", 0.5),
    )
    data_dir = book(
        loans=loans,
        monthly_balances=records(BALANCE_COLUMNS, *balances),
        score_log=scores,
    )
    staged = portfolio.expected_loss_staging(spark, data_dir)
    assert collect_sorted_rows(staged.select("loan_id", "stage", "expected_loss")) == [
        (1, 1, pytest.approx(0.1 * 0.7 * 1200)),
        (2, 2, pytest.approx(0.19 * 0.25 * 1000)),
        (3, 3, pytest.approx(700)),
        (4, 1, pytest.approx(0.2 * 700)),
        (5, 2, pytest.approx(0.75 * 700)),
    ]


def test_lgd_uses_discounted_recoveries_after_first_default(spark, book):
    balances = [
        (1, 202405, 900, 0, 89),
        (1, 202406, 1000, 0, 90),
        (1, 202407, 800, 0, 120),
    ]
    payments = [(1, 1, date(2024, 6, 30), 77), (2, 1, date(2025, 6, 30), 600)]
    payments += [(3, 1, date(2025, 6, 30), -100), (4, 1, date(2025, 1, 1), None)]
    data_dir = book(
        loans=[make_loan(1, rate=0.25), make_loan(2)],
        monthly_balances=records(BALANCE_COLUMNS, *balances, (2, 202402, 50, 0, 95)),
        loan_payments=records(PAYMENT_COLUMNS, *payments),
    )
    assert collect_sorted_rows(portfolio.discounted_lgd(spark, data_dir)) == [
        (1, date(2024, 6, 30), 1000, 500, pytest.approx(400), pytest.approx(0.6)),
        (2, date(2024, 2, 29), 50, 0, 0, 1),
    ]


def test_recovery_horizon_covers_full_subsequent_months_up_to_reporting_date(
    spark, book
):
    balances = [
        (1, 202504, 900, 200, 30),
        (2, 202505, 900, 50, 31),
        (3, 202504, 900, 0, 30),
    ]
    payment_dates = [
        date(2025, 4, 30),
        date(2025, 5, 31),
        date(2025, 6, 1),
        date(2025, 7, 31),
    ]
    payments = [(n, 1, paid_on, 10 * 2**n) for n, paid_on in enumerate(payment_dates)]
    data_dir = book(
        monthly_balances=records(BALANCE_COLUMNS, *balances),
        loan_payments=records(PAYMENT_COLUMNS, *payments),
    )
    assert collect_sorted_rows(
        recovery.recovery_curve(spark, data_dir).drop("segment")
    ) == [
        (202504, "1-30", 1, 1, 200, 20, 10),
        (202504, "1-30", 3, 1, 200, 140, 70),
        (202505, "31-60", 1, 1, 50, 0, 0),
    ]


def test_collection_effectiveness_counts_only_payments_on_opening_arrears(spark, book):
    balances = [(1, 202412, 900, 400, 1), (2, 202412, 900, 70, 0)]
    balances += [(1, 202501, 900, 999, 32), (2, 202501, 900, 150, 5)]
    payments = [(1, 1, date(2025, 1, 31), 100), (2, 1, date(2025, 2, 1), 9)]
    payments += [(3, 2, date(2025, 1, 9), 9)]
    data_dir = book(
        loans=[make_loan(3, written_off_on=date(2025, 1, 1), written_off_amount=50)],
        monthly_balances=records(BALANCE_COLUMNS, *balances),
        loan_payments=records(PAYMENT_COLUMNS, *payments),
    )
    assert collect_sorted_rows(recovery.collection_effectiveness(spark, data_dir)) == [
        (202412, 0, 0, 400, 0, None, 0),
        (202501, 400, 100, 150, 50, 0.25, 0.2),
    ]


def test_funnel_keeps_first_duplicate_offer_and_breaks_ties_by_earliest_month(
    spark, book
):
    offers = records(
        "row_no offer_month contact_key capital agreement_total agreement_id",
        (1, "2024-06", "a", "100", "80", "x"),
        (2, "2024-06", "b", " 300 ", "7", None),
        (3, "2024-06", "c", "N/D", None, None),
        (4, "2024-07", "d", "200", "40", "y"),
        (5, "2024-06", "b", "999", "999", "z"),
    )
    contacts = records(
        "row_no contact_key", (1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, "e")
    )
    assert collect_sorted_rows(
        crm.crm_funnel_summary(spark, book(crm_offers=offers, crm_contacts=contacts))
    ) == [
        (
            4,
            3,
            2,
            75,
            200 / 3,
            50,
            200,
            60,
            pytest.approx(66.665),
            "2024-06",
            "2024-06",
            "2024-07",
        )
    ]


def test_diebold_mariano_with_single_spike(spark):
    # The last 239 of 1,590 values yield 48 windows. A spike of 24 is the last input of the first window
    # and in the last input day of 24 windows: the loss differential is 575, then -1 (x23), then 0 (x24).
    values = [24 * (hour == 1351 + 167) for hour in range(1590)]
    centred_diffs = [575 - 11.5] + [-12.5] * 23 + [-11.5] * 24
    lagged_product_sum = sum(
        a * b
        for i, a in enumerate(centred_diffs)
        for b in centred_diffs[max(i - 23, 0) : i + 24]
    )
    result = baselines.diebold_mariano(
        make_hourly_power_df(spark, enough=values, too_short=values[10:])
    )
    statistic = 11.5 * 48 / math.sqrt(lagged_product_sum)
    assert collect_sorted_rows(result) == [
        (0, 48, 11.5, pytest.approx(statistic), "neither")
    ]


def test_arrears_forecast_uses_observed_transitions_with_absorbing_write_offs(
    spark, book
):
    rows = [(1, 202505, 9, 0, 0), (1, 202506, 800, 0, 0)]
    rows += [(2, 202505, 9, 0, 0), (2, 202506, None, 0, 91)]
    rows += [(3, 202505, 9, 0, 95), (3, 202506, 9, 0, 0), (4, 202506, 40, 0, 45)]
    data_dir = book(
        loans=[make_loan(3, written_off_on=date(2025, 6, 30))],
        monthly_balances=records(BALANCE_COLUMNS, *rows),
    )
    forecast = portfolio.arrears_flow_forecast(spark, data_dir, months=2)
    assert forecast.count() == 21
    assert collect_sorted_rows(
        forecast.filter("months_ahead != 1 AND expected_loans > 0")
    ) == [
        (0, "31-60", 1, 40),
        (0, "90+", 1, 0),
        (0, "current", 1, 800),
        (2, "31-60", 1, 40),
        (2, "90+", 0.25, 200),
        (2, "current", 0.25, 200),
        (2, "written_off", 1.5, 400),
    ]


def test_work_queue_is_point_in_time_correct(spark, book):
    contact_dates = {
        1: date(2024, 2, 14),
        2: date(2024, 2, 13),
        3: date(2024, 3, 1),
        4: date(2024, 2, 29),
    }
    contacts = [
        (n, n, contacted_on, "ERRADO", "A", "SMS")
        for n, contacted_on in contact_dates.items()
    ]
    data_dir = book(
        monthly_balances=records(
            BALANCE_COLUMNS, *((n, 202401, 9, 9, 1) for n in (1, 2, 3, 4, 5, 99))
        ),
        collection_contacts=records(CONTACT_COLUMNS, *contacts),
    )
    queue = recovery.collection_work_queue(spark, data_dir)
    assert collect_sorted_rows(
        queue.select("position", "loan_id", "days_since", "status")
    ) == [
        (1, 3, None, "SIN GESTIÓN"),
        (2, 5, None, "SIN GESTIÓN"),
        (3, 2, 16, "PRIORITARIO"),
        (4, 1, 15, "GESTIONADO"),
        (5, 4, 0, "GESTIONADO"),
    ]
    priorities = recovery.last_contact_priority(
        spark, data_dir, date(2024, 2, 29), point_in_time=True
    )
    common_columns = "loan_id", "days_since", "status"
    assert collect_sorted_rows(
        priorities.select(*common_columns)
    ) == collect_sorted_rows(queue.select(*common_columns))


def test_cure_features_use_six_calendar_month_lookback_and_next_month_label(
    spark, book
):
    dpd_by_period = {202401: 80, 202406: 5, 202407: 35, 202408: 0}
    balances = [(1, period, 9, 0, dpd) for period, dpd in dpd_by_period.items()]
    payments = [
        (1, 1, date(2024, 1, 1), 5),
        (2, 1, date(2024, 7, 31), 0),
        (3, 1, date(2024, 8, 1), 5),
    ]
    data_dir = book(
        monthly_balances=records(BALANCE_COLUMNS, *balances),
        loan_payments=records(PAYMENT_COLUMNS, *payments),
        score_log=records(
            SCORE_COLUMNS, (1, 1, datetime(2024, 7, 1, tzinfo=UTC), "m", 0.4)
        ),
    )
    tables = read_tables(
        spark, data_dir, "monthly_balances", "loan_payments", "score_log"
    )
    assert collect_sorted_rows(cure_score.build_cure_features(*tables)) == [
        (1, 202401, 80, 80, 1, None, None),
        (1, 202406, 5, 80, 1, None, 0),
        (1, 202407, 35, 35, 0, 0.4, 1),
    ]
