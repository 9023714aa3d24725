"""Test ledger options and portfolio results that have no SQL equivalent."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from riskloom.plans.ledger import arrears, reconciliation
from riskloom.plans.portfolio import migration, provisions
from riskloom.plans.portfolio import queries as portfolio
from riskloom.plans.portfolio.sql import TRANSITION_MATRIX
from riskloom.plans.recovery import performance
from riskloom.plans.recovery.queries import collection_score
from riskloom.plans.recovery.sql import CURE_FEATURES
from riskloom.session import create_local_df
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_logged_values,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
)

BALANCE_COLUMNS = "loan_id period principal_balance overdue_balance dpd"
PAYMENT_COLUMNS = "payment_id loan_id paid_on amount"


@pytest.fixture
def one_loan(spark):
    loan = 1, 1, date(2024, 1, 31), 300, 3
    loans = make_input_df(
        spark, "loans", "loan_id client_id disbursed_on principal term_months", loan
    )
    return loans, make_input_df(spark, "borrowers", "client_id", (1,))


def test_roll_forward_across_a_missing_month(spark, one_loan):
    balances = make_input_df(
        spark, "monthly_balances", "loan_id period dpd", (1, 202401, 0), (1, 202403, 20)
    )
    assert arrears.find_roll_forwards(balances, *one_loan).count() == 1
    assert arrears.find_roll_forwards(balances, *one_loan, contiguous=True).count() == 0


@pytest.mark.parametrize(
    "as_of, by_amount, expected",
    [
        (date(2024, 4, 30), False, []),
        (date(2024, 5, 1), False, [(date(2024, 4, 30), 1)]),
        (date(2024, 5, 1), True, [(date(2024, 3, 31), 31)]),
    ],
)
def test_instalments_are_settled_by_payment_count_or_amount(
    spark, one_loan, as_of, by_amount, expected
):
    loans, borrowers = one_loan
    payments = make_input_df(
        spark,
        "loan_payments",
        PAYMENT_COLUMNS,
        (1, 1, as_of, 100),
        (2, 1, as_of, 99.99),
    )
    overdue = arrears.compute_days_past_due(
        loans, payments, borrowers, as_of, by_amount
    )
    assert collect_sorted_rows(overdue.select("first_unpaid_due", "dpd")) == expected


def test_bookings_can_be_numbered_over_full_history(spark):
    rows = [
        (booking_id, 7, date(2024, 1, booking_id), Decimal(300_000))
        for booking_id in (1, 2)
    ]
    bookings = create_local_df(
        spark,
        rows,
        "booking_id long, client_id long, check_in date, booked decimal(28,2)",
    )
    billing = create_local_df(
        spark, [(1, Decimal(299_000))], "booking_id long, billed decimal(28,2)"
    )
    for number_all, booking_no in (False, 1), (True, 2):
        result = reconciliation.reconcile(bookings, billing, number_all=number_all)
        assert collect_sorted_rows(
            result.select("booking_no", "running_abs_gap", "kind")
        ) == [(booking_no, 300_000, "SIN FACTURA")]


def test_tied_agents_share_rank_in_selected_month(spark):
    calls = [(n, n, date(2024, 2, 29), "PAGO", agent) for n, agent in enumerate("ABC")]
    contacts = make_input_df(
        spark,
        "collection_contacts",
        "contact_id loan_id contacted_on result agent",
        *calls,
    )
    payment_rows = [
        (n, n, date(2024, 3, 3), amount) for n, amount in enumerate([100, 100, 50])
    ]
    payments = make_input_df(
        spark,
        "loan_payments",
        PAYMENT_COLUMNS,
        *payment_rows,
        (9, 2, date(2024, 3, 4), 500),
    )
    ranking = performance.agent_productivity(contacts, payments, month=date(2024, 2, 1))
    assert collect_sorted_rows(
        ranking.select("agent", "channel_rank", "gap_to_top")
    ) == [("A", 1, 0), ("B", 1, 0), ("C", 3, 50)]


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_rollup_is_exact_except_for_distinct_borrower_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """
        SELECT 3 - bit_count(grouping(period, segment, vintage)), period, segment, vintage,
            count(*), coalesce(sum(principal_balance), 0), count(DISTINCT client_id),
            count(DISTINCT client_id) FILTER (dpd > 30)
        FROM monthly_balances
        JOIN (SELECT *, strftime(disbursed_on, '%Y-%m') AS vintage FROM loans) USING (loan_id)
        JOIN borrowers USING (client_id)
        GROUP BY ROLLUP (period, segment, vintage)"""
    rows = collect_sorted_rows(portfolio.portfolio_rollup_approx(spark, data_dir))
    for actual, expected in zip(
        rows, collect_sorted_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual[:6] == expected[:6]
        assert actual[6:] == pytest.approx(expected[6:], rel=0.03)


def test_long_run_shares_are_stationary(spark, odd_dir):
    states = migration.STATES[:5]
    transitions = run_sql(odd_dir, TRANSITION_MATRIX).to_pandas()
    counts = transitions.pivot(
        index="from_state", columns="to_state", values="moves"
    ).loc[states, states]
    result = (
        portfolio.long_run_default_share(spark, odd_dir)
        .toPandas()
        .set_index("state")
        .loc[states]
    )
    assert result.moves.tolist() == counts.sum(axis=1).tolist()
    stationary = np.linalg.matrix_power(counts.div(result.moves, axis=0), 500)[0]
    np.testing.assert_allclose(result.long_run_share, stationary, atol=1e-12)


@pytest.mark.parametrize(
    "histories, expected",
    [
        ([], [1, 0, 0, 0, 0]),
        ([[0, 10, 0, 10, 0]], [0.5, 0.5, 0, 0, 0]),
        ([[0, 0, 100], [0, 40, 70, 40], [0, 100]], [0, 0, 1 / 6, 1 / 6, 2 / 3]),
    ],
    ids=["no moves", "periodic", "two ends"],
)
def test_long_run_shares_of_non_ergodic_chains(spark, histories, expected):
    rows = [
        (loan_id, 202401 + month, 5, 0, dpd)
        for loan_id, history in enumerate(histories)
        for month, dpd in enumerate(history)
    ]
    shares = migration.compute_long_run_distribution(
        make_input_df(spark, "monthly_balances", BALANCE_COLUMNS, *rows)
    )
    assert [row.long_run_share for row in shares.collect()] == pytest.approx(
        expected, abs=1e-12
    )


def test_fund_accumulates_to_cap_and_is_released_under_stress(spark):
    months = [(0, 0), (0, 0), (0, 0), (100, 45), (400, 75), (0, 0)]
    rows = [
        (1, 202401 + month, 1000, overdue, dpd)
        for month, (overdue, dpd) in enumerate(months)
    ]
    stress_periods = frozenset([202404, 202405])
    policy = provisions.CountercyclicalPolicy(
        Decimal("0.01"), Decimal("0.025"), stress_calendar=stress_periods
    )
    history = provisions.compute_countercyclical_fund(
        make_input_df(spark, "monthly_balances", BALANCE_COLUMNS, *rows), policy
    )
    assert collect_sorted_rows(
        history.select("period", "stressed", "added", "released", "fund", "net_charge")
    ) == [
        (202401, False, 10, 0, 10, 20),
        (202402, False, 10, 0, 20, 10),
        (202403, False, 5, 0, 25, 5),
        (202404, True, 0, 22, 3, 0),
        (202405, True, 0, 3, 0, 165),
        (202406, False, 10, 0, 10, -180),
    ]


@pytest.mark.parametrize("downturn", [None, 202409])
def test_stress_detection_controls_for_loan_age(spark, downturn):
    def get_overdue_balance(vintage: int, period: int) -> int:
        return 10 * (period - vintage) * (3 if period == downturn else 1)

    periods = range(202401, 202411)
    rows = [
        (v, p, 1000, get_overdue_balance(v, p), 45)
        for v in periods
        for p in periods
        if v <= p
    ]
    balances = make_input_df(spark, "monthly_balances", BALANCE_COLUMNS, *rows)
    history = provisions.compute_countercyclical_fund(
        balances, provisions.CountercyclicalPolicy(lookback_months=3)
    )
    assert collect_sorted_rows(history.where("stressed").select("period")) == [
        (downturn,)
    ] * bool(downturn)


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_collection_score_ranks_by_cure_probability(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    ranked = collection_score(spark, data_dir, str(tmp_path))
    assert_same_rows(
        ranked.drop("cure_probability", "priority"), run_sql(data_dir, CURE_FEATURES)
    )
    ranked_pdf = ranked.toPandas().sort_values(
        ["period", "cure_probability", "loan_id"]
    )
    assert ranked_pdf.priority.equals(ranked_pdf.groupby("period").cumcount() + 1)
    labelled = ranked_pdf.dropna(subset="cured")
    train = labelled[labelled.period < 202501]
    holdout = labelled[labelled.period >= 202501]
    assert train.cure_probability.mean() == pytest.approx(train.cured.mean(), abs=0.005)
    auc = pairwise_auc(holdout.cured, holdout.cure_probability)
    assert read_logged_values(tmp_path)["auc"] == pytest.approx(auc)
    assert folder == "odd_dir" or auc >= 0.66


def test_fund_balance_reconciles_on_edge_case_data(spark, odd_dir):
    history = portfolio.countercyclical_provisions(spark, odd_dir).toPandas()
    assert history.fund.tolist() == (history.added - history.released).cumsum().tolist()
    assert history.fund.min() >= 0
