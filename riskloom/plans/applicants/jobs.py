"""Batch jobs that process credit applications and write the output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.credit import is_labelled
from riskloom.operators.sampling import stratified_split
from riskloom.plans.applicants.binning import encode, woe_bins
from riskloom.plans.applicants.features import (
    FEATURES,
    LABEL,
    MODEL_FEATURES,
    Preprocessor,
    read_applications,
    validate,
)
from riskloom.plans.policy import SEED
from riskloom.session import cached
from riskloom.sources.sinks import write_table, write_tables
from riskloom.sources.state import save_state


def prepare_applications(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write the model features, the fitted preprocessor, and its imputation and capping report."""
    applicants = read_applications(spark, input_path)
    preprocessor = Preprocessor.fit(applicants)
    save_state(spark, preprocessor, output_dir, "preparation")
    prepared = preprocessor.apply(applicants).select(
        "applicant_id", *MODEL_FEATURES, LABEL
    )
    report = preprocessor.report(applicants)
    return write_tables(output_dir, prepared=prepared, preparation_report=report)[
        "prepared"
    ]


def validate_and_route_requests(requests: DataFrame, output_dir: str) -> DataFrame:
    """Write valid requests, quarantine invalid ones with their errors, and return all results."""
    validated = validate(requests)
    write_tables(
        output_dir,
        valid=validated.filter("valid").drop("valid", "errors"),
        quarantine=validated.filter(~col("valid")).drop("valid"),
    )
    return validated.select("applicant_id", "valid", "errors")


def encode_applications(applicants: DataFrame, output_dir: str) -> DataFrame:
    """Write WoE-encoded features, plus the preprocessor and bins needed to encode new rows."""
    preprocessor = Preprocessor.fit(applicants)
    save_state(applicants.sparkSession, preprocessor, output_dir, "preparation")
    prepared = preprocessor.apply(applicants)
    bins = write_table(woe_bins(prepared), output_dir, "woe_bins")
    encoded = encode(prepared, bins).select(
        "applicant_id", *(f"woe_{name}" for name in FEATURES)
    )
    return write_table(encoded, output_dir, "encoded")


def split_applications(
    applicants: DataFrame, output_dir: str, seed: int = SEED
) -> DataFrame:
    """Write labelled applicants to train and test tables; return the split and fold assignments."""
    assignments = stratified_split(
        applicants.filter(is_labelled()), LABEL, "applicant_id", seed
    )
    with cached(assignments):
        train, test = (
            write_table(assignments.filter(col("split") == name), output_dir, name)
            for name in ("train", "test")
        )
    return train.unionByName(test).select("applicant_id", LABEL, "split", "fold")
