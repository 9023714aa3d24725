"""Credit score scaling, and interpretation bands for scores and model metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import log2, when

from riskloom.functions.numbers import ColumnOrName, band, clip, column

# Keeps the odds finite at a probability of 0 or 1.
ODDS_EPSILON = 1e-9

# Published score range and lending policy cut-offs, as (lower bound, label).
SCORE_RANGE = (300, 850)
RISK_SEGMENTS = ((None, "ALTO"), (550, "SUBPRIME"), (620, "NEAR_PRIME"), (700, "BAJO"))
BEHAVIOUR_BANDS = ((None, "very_low"), (550, "low"), (620, "medium"), (700, "high"))
REFUSE = "RECHAZAR"
REVIEW = "REVISAR"
APPROVE = "APROBAR"
DECISIONS = ((None, REFUSE), (550, REVIEW), (600, APPROVE))

# Conventional bands for information value, stability index, KS and Gini, as (lower bound, label).
IV_STRENGTHS = (
    (None, "Sin valor predictivo"),
    (0.02, "Predictor débil"),
    (0.1, "Predictor medio"),
    (0.3, "Predictor fuerte"),
)
IV_STRENGTHS_FIVE_LEVELS = (
    (None, "Sin poder"),
    (0.02, "Débil"),
    (0.1, "Medio"),
    (0.3, "Fuerte"),
    (0.5, "Muy fuerte"),
)
STABILITY_LEVELS = (
    (None, "SIN CAMBIO"),
    (0.10, "MODERADO"),
    (0.25, "ALTO — REENTRENAR"),
)
KS_BANDS = ((None, "poor"), (0.2, "acceptable"), (0.3, "good"), (0.4, "very good"))
KS_EXCELLENT_ABOVE = 0.5
GINI_BANDS = (
    (None, "unacceptable"),
    (0.3, "minimum"),
    (0.45, "standard"),
    (0.6, "good"),
)
GINI_EXCELLENT_ABOVE = 0.75


def is_probability(value: ColumnOrName) -> Column:
    """Check whether a value is in [0, 1]. Null, NaN and error codes such as -1 do not pass."""
    return column(value).between(0.0, 1.0)


def is_labelled(outcome: ColumnOrName = "defaulted") -> Column:
    """Check whether the outcome is a valid label: 0 for non-default, 1 for default."""
    return column(outcome).isin(0, 1)


def points(
    pd: ColumnOrName, pdo: float = 50, base_score: float = 600, base_odds: float = 19
) -> Column:
    """Convert a probability of default (PD) to points.

    Good-to-bad odds of ``base_odds`` map to ``base_score``. ``pdo`` is points to double the odds.
    """
    pd = column(pd)
    odds = (1 - pd) / (pd + ODDS_EPSILON) + ODDS_EPSILON
    return base_score + pdo * log2(odds / base_odds)


def credit_score(pd: ColumnOrName) -> Column:
    """Convert a PD to the customer-facing integer score, 300 to 850. Higher means lower risk."""
    return clip(points(pd), *SCORE_RANGE).cast("int")


def scorecard_points(
    pd: ColumnOrName, pdo: float = 50, base_score: float = 600, base_bad_odds: float = 9
) -> Column:
    """Convert a PD to the unbounded points scale used for model analysis.

    Bad-to-good odds of ``base_bad_odds`` map to ``base_score``.
    """
    pd = column(pd)
    return base_score + pdo * log2(base_bad_odds * (1 - pd) / (pd + ODDS_EPSILON))


def risk_segment(score: ColumnOrName) -> Column:
    """Map a credit score to its risk segment."""
    return band(score, RISK_SEGMENTS)


def decision(score: ColumnOrName) -> Column:
    """Map a credit score to a lending decision: approve, review or refuse."""
    return band(score, DECISIONS)


def ks_band(ks: ColumnOrName) -> Column:
    """Map a KS statistic to its quality band."""
    return when(column(ks) > KS_EXCELLENT_ABOVE, "excellent").otherwise(
        band(ks, KS_BANDS)
    )


def gini_band(gini: ColumnOrName) -> Column:
    """Map a Gini coefficient to its quality band."""
    is_excellent = column(gini) > GINI_EXCELLENT_ABOVE
    return when(is_excellent, "excellent").otherwise(band(gini, GINI_BANDS))
