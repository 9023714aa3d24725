"""Month-over-month loan transitions between arrears buckets."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lag, lit, struct, when

from riskloom.functions.dates import period_to_month_index, to_period
from riskloom.functions.numbers import (
    band,
    exact_product,
    null_to_false,
    sum_money,
    percent,
    safe_divide,
)
from riskloom.plans.ledger.accounts import with_previous_snapshot
from riskloom.session import create_local_df

# Arrears buckets in order of increasing severity, as (minimum days past due, label).
DPD_BUCKETS = (
    (None, "current"),
    (1, "1-30"),
    (31, "31-60"),
    (61, "61-90"),
    (91, "90+"),
)
STATES = [*(label for _, label in DPD_BUCKETS), "paid"]
CURRENT = STATES.index("current")
WATCHED = STATES.index("31-60")
PAID = STATES.index("paid")
PROJECTED_STATES = [*STATES, "written_off"]


def compute_monthly_transitions(balances: DataFrame) -> DataFrame:
    """Return open loans' transitions between consecutive months, as indices into ``STATES``."""
    snapshots = balances.withColumn("state", _state_index())
    snapshot_pairs = with_previous_snapshot(snapshots, "state", "principal_balance")
    is_transition = (col("months_apart") == 1) & (col("previous_state") != PAID)
    return snapshot_pairs.filter(is_transition & col("state").isNotNull()).select(
        "period",
        col("previous_state").alias("origin"),
        col("state").alias("target"),
        col("previous_principal_balance").alias("balance"),
    )


def compute_transition_matrix(balances: DataFrame) -> DataFrame:
    """Compute monthly transition rates between states, by loan count and by balance."""
    by_transition = compute_monthly_transitions(balances).groupBy("origin", "target")
    transition_totals = by_transition.agg(
        F.count("*").alias("moves"), F.sum("balance").alias("balance")
    )

    def build_cell(target: int) -> Column:
        is_target = col("target") == target
        transition_count = F.sum(when(is_target, col("moves")).otherwise(0))
        balance = sum_money("balance", is_target)
        return struct(
            lit(STATES[target]).alias("to_state"),
            transition_count.alias("moves"),
            safe_divide(transition_count, F.sum("moves")).alias("share"),
            balance.alias("balance"),
            safe_divide(balance, sum_money("balance")).alias("balance_share"),
        )

    matrix_rows = transition_totals.groupBy("origin").agg(
        array(*map(build_cell, range(len(STATES)))).alias("cells")
    )
    return matrix_rows.select(
        _state_name("origin").alias("from_state"), inline("cells")
    )


def compute_roll_cure_rates(balances: DataFrame, alert_threshold: int = 3) -> DataFrame:
    """Compute monthly roll and cure rates per bucket.

    The alert fires when the roll rate from 31-60 to 61-90 days rises by at least
    ``alert_threshold`` percentage points in each of two consecutive calendar months, an early
    warning of rising losses.
    """
    origin, target = col("origin"), col("target")
    by_period_and_origin = compute_monthly_transitions(balances).groupBy(
        "period", "origin"
    )
    counts = by_period_and_origin.agg(
        F.count("*").alias("loans"),
        count_if((target > origin) & (target != PAID)).alias("rolled"),
        count_if((target == origin + 1) & (target != PAID)).alias("stepped"),
        count_if(target == CURRENT).alias("cured"),
    )
    bucket_window = Window.partitionBy("origin").orderBy("period")
    previous = lag(struct("period", "loans", "stepped")).over(bucket_window)
    # Cross-multiply to avoid rounding error, so an increase exactly at the threshold counts.
    scaled_increase = exact_product("stepped", previous["loans"]) - exact_product(
        previous["stepped"], "loans"
    )
    meets_threshold = (
        period_to_month_index("period") - period_to_month_index(previous["period"]) == 1
    ) & (
        scaled_increase * 100
        >= exact_product("loans", previous["loans"]) * alert_threshold
    )
    return counts.withColumn("rose", meets_threshold).select(
        "period",
        _state_name("origin").alias("from_state"),
        "loans",
        percent("rolled", "loans").alias("roll_pct"),
        percent("stepped", "loans").alias("next_pct"),
        when(origin != CURRENT, percent("cured", "loans")).alias("cure_pct"),
        null_to_false(
            (origin == WATCHED) & col("rose") & lag("rose").over(bucket_window)
        ).alias("alert"),
    )


def compute_long_run_distribution(balances: DataFrame) -> DataFrame:
    """Compute the long-run state distribution of a current loan from observed transitions."""
    num_states = len(DPD_BUCKETS)
    by_transition = (
        compute_monthly_transitions(balances)
        .filter(col("target") != PAID)
        .groupBy("origin", "target")
    )
    transition_counts = np.zeros((num_states, num_states), dtype=np.int64)
    for origin, target, count in by_transition.count().take(num_states * num_states):
        transition_counts[origin, target] = count
    shares = _compute_limiting_matrix(transition_counts)[CURRENT]
    rows = zip(STATES, transition_counts.sum(axis=1).tolist(), shares.tolist())
    schema = "state string, moves bigint, long_run_share double"
    return create_local_df(balances.sparkSession, rows, schema)


def project_arrears(
    balances: DataFrame, loans: DataFrame, start_period: int, horizon_months: int
) -> DataFrame:
    """Project monthly loan counts and balances by state for loans open in ``start_period``.

    Transition probabilities are estimated from the full history. Paid, written-off and any state
    with no observed outgoing transitions are absorbing. New lending and amortisation are not
    modelled, so the total count and balance stay constant.
    """
    num_states = len(PROJECTED_STATES)
    write_offs = loans.select(
        "loan_id", to_period("written_off_on").alias("lost_in")
    ).dropna()
    state = when(col("lost_in") <= col("period"), num_states - 1).otherwise(
        _state_index()
    )
    snapshots = balances.join(write_offs, "loan_id", "left").withColumn("state", state)
    is_transition = (col("months_apart") == 1) & (col("previous_state") < PAID)
    is_open_at_start = (col("period") == start_period) & (col("state") < PAID)
    transition_totals = (
        with_previous_snapshot(snapshots, "state")
        .filter(col("state").isNotNull())
        .groupBy(when(is_transition, col("previous_state")), "state")
        .agg(
            F.count("*"),
            count_if(is_open_at_start),
            sum_money("principal_balance", is_open_at_start),
        )
    )
    transition_counts, state_totals = np.zeros((num_states, num_states)), np.zeros(
        (2, num_states)
    )
    for origin, target, count, open_loans, balance in transition_totals.take(
        num_states * (num_states + 1)
    ):
        state_totals[:, target] += open_loans, float(balance)
        if origin is not None:
            transition_counts[origin, target] = count
    rows = []
    for months_ahead in range(horizon_months + 1):
        rows += [
            (months_ahead, *state_row)
            for state_row in zip(PROJECTED_STATES, *state_totals.tolist())
        ]
        state_totals = state_totals @ _build_transition_probabilities(transition_counts)
    schema = (
        "months_ahead int, state string, expected_loans double, expected_balance double"
    )
    return create_local_df(balances.sparkSession, rows, schema)


def _state_index() -> Column:
    bucket = band(
        "dpd", [(min_dpd, index) for index, (min_dpd, _) in enumerate(DPD_BUCKETS)]
    )
    return when(col("principal_balance") == 0, PAID).otherwise(bucket)


def _build_transition_probabilities(transition_counts: np.ndarray) -> np.ndarray:
    """Row-normalise transition counts, treating states with no observations as absorbing."""
    weights = np.where(
        transition_counts.sum(axis=1, keepdims=True) > 0,
        transition_counts,
        np.eye(len(transition_counts)),
    )
    return weights / weights.sum(axis=1, keepdims=True)


def _compute_limiting_matrix(transition_counts: np.ndarray) -> np.ndarray:
    """Compute a Markov chain's limiting time-average distribution for each starting state.

    The lazy chain (P + I) / 2 has the same limit and is aperiodic, so its powers converge
    even if the original chain is periodic or has several closed classes.
    """
    lazy_chain = (
        _build_transition_probabilities(transition_counts)
        + np.eye(len(transition_counts))
    ) / 2
    for _ in range(256):
        lazy_chain = lazy_chain @ lazy_chain
        lazy_chain /= lazy_chain.sum(axis=1, keepdims=True)
    return lazy_chain


def _state_name(index_col: str) -> Column:
    return lit(STATES)[col(index_col)]
