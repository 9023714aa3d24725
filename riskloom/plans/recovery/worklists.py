"""Collections worklists: contact priorities, stages and strategies for overdue loans."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat_ws,
    datediff,
    desc,
    desc_nulls_first,
    isnull,
    last,
    lit,
    struct,
    when,
)

from riskloom.functions.credit import BEHAVIOUR_BANDS, is_probability, points
from riskloom.functions.dates import (
    first_of_month,
    last_closed_period,
    period_end,
    to_period,
    shift_period,
    utc_date,
)
from riskloom.functions.numbers import band, case_when, null_to_false
from riskloom.operators.dedup import first_per_key
from riskloom.operators.reshape import union_by_name
from riskloom.operators.running import add_running_totals
from riskloom.plans.ledger.accounts import with_borrowers
from riskloom.plans.policy import MORTGAGE
from riskloom.session import materialize

NEVER_CONTACTED = "SIN GESTIÓN"
NEGLECTED = "PRIORITARIO"
ATTENDED = "GESTIONADO"

# Collection stages as (minimum days past due, stage, channel), and the stage after a write-off.
STAGES = (
    (1, "early", "digital"),
    (31, "middle", "call_center"),
    (61, "serious", "adviser"),
    (91, "advanced", "agency"),
    (181, "pre_writeoff", "legal"),
)
WRITTEN_OFF_STAGE = "written_off"
WRITTEN_OFF_CHANNEL = "legal_or_sale"

# Restructuring options as (option, minimum days past due, maximum days past due). Ranges overlap.
RESTRUCTURING_OPTIONS = (
    ("agreement", 1, 30),
    ("refinance", 30, 60),
    ("restructure", 60, 90),
    ("novation", 91, 180),
    ("haircut", 90, None),
)

# Minimum days past due for a loan to be eligible for write-off.
MORTGAGE_WRITE_OFF_DPD, WRITE_OFF_DPD = 360, 180

# Automatic strategies as (strategy, score band, minimum days past due, maximum days past due).
STRATEGIES = (
    (1, "high", 1, 30),
    (2, "medium", 31, 60),
    (3, "low", 61, 90),
    (4, "very_low", 91, 119),
    (5, "very_low", 120, None),
)


def prioritise_contacts(
    balances: DataFrame,
    loans: DataFrame,
    borrowers: DataFrame,
    contacts: DataFrame,
    as_of: date,
    max_days_since_contact: int = 15,
    point_in_time: bool = False,
) -> DataFrame:
    """Return loans overdue in the last closed period with their latest contact and priority status.

    With ``point_in_time``, contacts after ``as_of`` are excluded to reproduce the list on that date.
    """
    if point_in_time:
        contacts = contacts.filter(col("contacted_on") <= as_of)
    overdue = (
        _filter_overdue_at_close(balances, as_of)
        .join(with_borrowers(loans, borrowers), "loan_id")
        .select("loan_id", "client_id", "name", "segment", "dpd", "overdue_balance")
        .join(_get_latest_contacts(contacts, "loan_id"), "loan_id", "left")
    )
    return _with_urgency(overdue, lit(as_of), max_days_since_contact)


def work_queues(
    balances: DataFrame,
    loans: DataFrame,
    borrowers: DataFrame,
    contacts: DataFrame,
    max_days_since_contact: int = 15,
) -> DataFrame:
    """Rank each period's overdue loans by contact priority, as of the end of the following month.

    ``position`` orders never-contacted loans first, then by descending days since last contact.
    Contacts are deduplicated to the latest per loan and month, so a loan's timeline has at most
    two rows per month.
    """
    first_visible_period = shift_period(to_period("contacted_on"), -1)
    monthly_contacts = _get_latest_contacts(
        contacts.withColumn("period", first_visible_period), "loan_id", "period"
    )
    contact = struct(*monthly_contacts.drop("loan_id", "period").columns).alias(
        "contact"
    )
    loan_clients = with_borrowers(loans, borrowers).select("loan_id", "client_id")
    overdue = balances.filter(col("dpd") > 0).join(loan_clients, "loan_id")
    as_of = period_end(shift_period("period", 1)).alias("as_of")
    queue = _with_latest_value(
        overdue, monthly_contacts.select("loan_id", "period", contact), "contact"
    ).select(
        "period", "loan_id", as_of, "client_id", "dpd", "overdue_balance", "contact.*"
    )
    queue = materialize(_with_urgency(queue, col("as_of"), max_days_since_contact))
    order_by = [desc_nulls_first("days_since"), "loan_id"]
    key_cols = ["period", "loan_id", "as_of"]
    ranked = add_running_totals(queue, ["period"], order_by, {"position": lit(1)})
    return ranked.select(*key_cols, "position", *queue.drop(*key_cols).columns)


def assign_stage_options(
    balances: DataFrame, loans: DataFrame, as_of: date
) -> DataFrame:
    """Assign a stage, channel, restructuring options and write-off flag to each overdue loan.

    Uses the balances of the last closed period.
    """
    is_written_off = null_to_false(col("written_off_on") < first_of_month(as_of))
    stage = band("dpd", [(min_dpd, name) for min_dpd, name, _ in STAGES])
    channel = band("dpd", [(min_dpd, name) for min_dpd, _, name in STAGES])
    options = [
        when(_dpd_between(min_dpd, max_dpd), option)
        for option, min_dpd, max_dpd in RESTRUCTURING_OPTIONS
    ]
    write_off_dpd = when(col("product") == MORTGAGE, MORTGAGE_WRITE_OFF_DPD).otherwise(
        WRITE_OFF_DPD
    )
    overdue = _filter_overdue_at_close(balances, as_of).join(loans, "loan_id")
    return overdue.select(
        "loan_id",
        "dpd",
        when(is_written_off, WRITTEN_OFF_STAGE).otherwise(stage).alias("stage"),
        when(is_written_off, WRITTEN_OFF_CHANNEL).otherwise(channel).alias("channel"),
        concat_ws(",", *options).alias("options"),
        (~is_written_off & (col("dpd") >= write_off_dpd)).alias("writeoff_candidate"),
    )


def assign_strategies(balances: DataFrame, scores: DataFrame) -> DataFrame:
    """Assign a collection strategy to each overdue loan and month from its point-in-time score.

    Scores are deduplicated to the latest per loan and month before the as-of join, so a loan's
    timeline has at most two rows per month.
    """
    overdue = balances.filter(col("dpd") > 0).select("loan_id", "period", "dpd")
    rules = [
        ((col("score_band") == score_band) & _dpd_between(min_dpd, max_dpd), strategy)
        for strategy, score_band, min_dpd, max_dpd in STRATEGIES
    ]
    return (
        _with_latest_value(overdue, get_latest_monthly_scores(scores), "pd")
        .withColumn("score_band", band(points("pd"), BEHAVIOUR_BANDS))
        .withColumn("strategy", case_when(*rules))
    )


def get_latest_monthly_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid ``pd`` per loan and ``period``, across all models."""
    valid_scores = scores.filter(is_probability("pd") & col("loan_id").isNotNull())
    scores_with_period = valid_scores.withColumn(
        "period", to_period(utc_date("scored_at"))
    )
    key_cols = "loan_id", "period"
    return first_per_key(
        scores_with_period, key_cols, [desc("scored_at"), desc("score_id")]
    ).select(*key_cols, "pd")


def _with_latest_value(
    overdue: DataFrame, monthly_values: DataFrame, value_col: str
) -> DataFrame:
    """As-of join each overdue row to the loan's latest non-null value in or before its period."""
    as_of_window = (
        Window.partitionBy("loan_id")
        .orderBy("period", asc_nulls_first("dpd"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = union_by_name(overdue, monthly_values).withColumn(
        value_col, last(value_col, ignorenulls=True).over(as_of_window)
    )
    return timeline.filter(col("dpd").isNotNull())


def _get_latest_contacts(contacts: DataFrame, *key_cols: str) -> DataFrame:
    return first_per_key(
        contacts, key_cols, [desc("contacted_on"), desc("contact_id")]
    ).select(
        *key_cols,
        col("contacted_on").alias("last_contact_on"),
        *(col(name).alias(f"last_{name}") for name in ("channel", "result", "agent")),
    )


def _with_urgency(
    loans: DataFrame, as_of: Column, max_days_since_contact: int
) -> DataFrame:
    status = case_when(
        (isnull("days_since"), NEVER_CONTACTED),
        (col("days_since") > max_days_since_contact, NEGLECTED),
        otherwise=ATTENDED,
    )
    loans_with_recency = loans.withColumn(
        "days_since", datediff(as_of, "last_contact_on")
    )
    return loans_with_recency.withColumn("status", status)


def _filter_overdue_at_close(balances: DataFrame, as_of: date) -> DataFrame:
    return balances.filter(
        (col("period") == last_closed_period(as_of)) & (col("dpd") > 0)
    )


def _dpd_between(min_dpd: int, max_dpd: int | None) -> Column:
    return (
        col("dpd") >= min_dpd
        if max_dpd is None
        else col("dpd").between(min_dpd, max_dpd)
    )
