"""Reject inference for declined applicants, whose outcomes were never observed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from riskloom.functions.credit import is_labelled
from riskloom.functions.numbers import draw
from riskloom.operators.logistic import LogisticModel
from riskloom.plans.applicants.features import LABEL, MODEL_FEATURES
from riskloom.plans.policy import SEED


def apply_fuzzy_augmentation(prepared: DataFrame) -> DataFrame:
    """Expand each rejected applicant into a weighted bad row and a weighted good row, and refit.

    The weights are probabilities from a base model fitted on the labelled rows. ``pd`` comes
    from a second model fitted on the augmented dataset.
    """
    imputed = prepared.fillna(0, MODEL_FEATURES)
    base_model = LogisticModel.fit(imputed.filter(is_labelled()), MODEL_FEATURES, LABEL)

    def make_outcome(label: Column | int, weight: Column | float) -> Column:
        return struct(lit(label).alias("label"), lit(weight).alias("weight"))

    is_rejected = isnull(LABEL)
    base_pd = col("first_pd")
    outcomes = when(
        is_rejected, array(make_outcome(1, base_pd), make_outcome(0, 1 - base_pd))
    ).when(is_labelled(), array(make_outcome(col(LABEL), 1.0)))
    augmented = imputed.withColumn("first_pd", base_model.probability()).select(
        "*", inline(outcomes)
    )
    augmented_model = LogisticModel.fit(
        augmented, MODEL_FEATURES, "label", weight=col("weight")
    )
    return augmented.select(
        "applicant_id",
        "label",
        is_rejected.alias("inferred"),
        "weight",
        augmented_model.probability().alias("pd"),
    )


def sample_pilot_approvals(
    applicants: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Draw a seeded random sample of rejected applicants to approve and observe (parcelling)."""
    return applicants.filter(
        isnull(LABEL) & (draw("pilot", seed, "applicant_id") < fraction)
    )
