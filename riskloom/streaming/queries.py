"""Queries that backfill each streaming job from the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.credit_models.scoring import Scorer, train_logistic_model
from riskloom.plans.policy import AS_OF, SCORE_DEVELOPMENT_END
from riskloom.plans.scores.monitoring import build_development_baseline
from riskloom.session import make_run_path
from riskloom.sources import files
from riskloom.sources.schemas import TABLES
from riskloom.sources.sinks import join_path
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming.calls import CallDeduplicationJob
from riskloom.streaming.collections import PaymentAttributionJob, PromiseOutcomesJob
from riskloom.streaming.feeds import read_file_stream
from riskloom.streaming.meters import HourlyMeansJob, TrailingDayMeansJob
from riskloom.streaming.scores import ApplicantScoringJob, ScoreDriftJob

# A backfill loads years of data at once, so partition by quarter rather than by day.
REPLAY_DAYS = 91


def stream_applicant_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and score incoming applications with a model trained before the stream starts."""
    job_dir = output_dir or make_run_path(spark, "live_scoring")
    if not files.exists(spark, join_path(job_dir, "progress")):
        train_logistic_model(read_table(spark, data_dir, "applicants"), job_dir)
    job = ApplicantScoringJob(spark, job_dir, Scorer.load(spark, job_dir))
    return job.catch_up(_read_table_stream(spark, data_dir, "applicants"))


def stream_score_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model's daily PSI against its development sample, with a drift alert flag."""
    baseline = build_development_baseline(
        read_table(spark, data_dir, "score_log"), SCORE_DEVELOPMENT_END
    )
    job_dir = output_dir or make_run_path(spark, "drift")
    job = ScoreDriftJob(spark, job_dir, baseline, SCORE_DEVELOPMENT_END)
    return job.catch_up(_read_table_stream(spark, data_dir, "score_log"))


def stream_meter_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly means of meter readings, handling late and duplicate records."""
    job = HourlyMeansJob(
        spark, output_dir or make_run_path(spark, "hourly"), REPLAY_DAYS
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "meter_readings"))


def stream_meter_sliding_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each meter's mean power over a 24-hour window that slides hourly."""
    job = TrailingDayMeansJob(
        spark, output_dir or make_run_path(spark, "trailing_days"), REPLAY_DAYS
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "meter_readings"))


def stream_promise_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the current outcome of each promise to pay."""
    job = PromiseOutcomesJob(
        spark, output_dir or make_run_path(spark, "promises"), as_of, REPLAY_DAYS
    )
    return job.catch_up(*_read_ledger_streams(spark, data_dir))


def stream_payment_attribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each payment with the successful contact it is currently attributed to."""
    job = PaymentAttributionJob(
        spark, output_dir or make_run_path(spark, "credits"), REPLAY_DAYS
    )
    return job.catch_up(*_read_ledger_streams(spark, data_dir))


def stream_crm_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated calls from the CRM stream."""
    job = CallDeduplicationJob(
        spark, output_dir or make_run_path(spark, "calls"), REPLAY_DAYS
    )
    calls = job.catch_up(_read_table_stream(spark, data_dir, "crm_contacts"))
    return calls.drop("outcome_detail", "explanation")


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, table_name), TABLES[table_name])


def _read_ledger_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        _read_table_stream(spark, data_dir, name)
        for name in ("collection_contacts", "loan_payments")
    ]
