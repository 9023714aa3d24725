"""Streaming jobs produce the same results regardless of input order, batching or restarts."""

import os
import random
from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.operators import skew
from riskloom.plans.applicants.features import read_applications, validate
from riskloom.plans.credit_models.scoring import Scorer, train_logistic_model
from riskloom.plans.crm.cleaning import CALL_KEY, clean_calls
from riskloom.plans.policy import AS_OF, SCORE_DEVELOPMENT_END
from riskloom.plans.scores.monitoring import build_development_baseline
from riskloom.session import setting, create_local_df
from riskloom.sources.schemas import TABLES
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming import meters, queries, sql
from riskloom.streaming.calls import CallDeduplicationJob
from riskloom.streaming.collections import PaymentAttributionJob, PromiseOutcomesJob
from riskloom.streaming.feeds import read_file_stream
from riskloom.streaming.job import Journal
from riskloom.streaming.meters import HourlyMeansJob, TrailingDayMeansJob
from riskloom.streaming.scores import (
    ApplicantScoringJob,
    ScoreDriftJob,
    read_application_stream,
)
from tests.counting import counted, capture_stage_task_counts
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    stored,
)

LEDGER_TABLES = "collection_contacts", "loan_payments"


def replay_with_restart(spark, job, data_dir: str, input_dir: Path, *table_names: str):
    """Replay shuffled rows in three micro-batches and return the job's result.

    Inject a failure after the second batch is written, then compact and restart the job.
    """
    for name in table_names:
        table = pq.read_table(table_path(data_dir, name))
        indices = random.Random(name).sample(range(len(table)), len(table))
        (input_dir / name).mkdir(parents=True)
        for file_index, batch_indices in enumerate(
            [indices[::2], indices[1:-10:2], indices[1::2][len(indices[1:-10:2]) :]]
        ):
            pq.write_table(
                table.take(batch_indices), input_dir / name / f"{file_index}.parquet"
            )
    streams = [
        read_file_stream(spark, input_dir / name, TABLES[name], files_per_batch=1)
        for name in table_names
    ]
    original_process, batch_ids = job.process, []

    def process_and_fail_once(batch_df, batch_id):
        original_process(batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise InterruptedError("stopped for the test")

    job.process = process_and_fail_once
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.catch_up(*streams)
    job.compact()
    result_df = job.catch_up(*streams)
    assert batch_ids == [0, 1, 1, 2]
    return result_df


def test_hourly_and_trailing_day_means_match_sql(spark, odd_dir, tmp_path):
    job = TrailingDayMeansJob(spark, tmp_path / "job", days_per_partition=60)
    windows_df = replay_with_restart(spark, job, odd_dir, tmp_path, "meter_readings")
    assert_same_rows(windows_df, run_sql(odd_dir, sql.STREAM_METER_SLIDING_DAY))
    assert_same_rows(
        HourlyMeansJob.result(job), run_sql(odd_dir, sql.STREAM_METER_HOURLY)
    )
    assert job.quarantine.read().count() == 9


def test_promise_outcomes_match_sql(spark, odd_dir, tmp_path):
    job = PromiseOutcomesJob(spark, tmp_path / "job", AS_OF, days_per_partition=4)
    outcomes_df = replay_with_restart(spark, job, odd_dir, tmp_path, *LEDGER_TABLES)
    assert_same_rows(outcomes_df, run_sql(odd_dir, sql.STREAM_PROMISE_OUTCOMES))


def test_payment_attribution_matches_sql(spark, odd_dir, tmp_path):
    job = PaymentAttributionJob(spark, tmp_path / "job", days_per_partition=4)
    attribution_df = replay_with_restart(spark, job, odd_dir, tmp_path, *LEDGER_TABLES)
    assert_same_rows(attribution_df, run_sql(odd_dir, sql.STREAM_PAYMENT_ATTRIBUTION))


def test_score_drift_matches_sql(spark, odd_dir, tmp_path):
    baseline = build_development_baseline(
        read_table(spark, odd_dir, "score_log"), SCORE_DEVELOPMENT_END
    )
    job = ScoreDriftJob(spark, tmp_path / "job", baseline, SCORE_DEVELOPMENT_END)
    drift_df = replay_with_restart(spark, job, odd_dir, tmp_path, "score_log")
    assert_same_rows(drift_df, run_sql(odd_dir, sql.STREAM_SCORE_DRIFT))


def test_calls_are_appended_exactly_once(spark, odd_dir, tmp_path):
    job = CallDeduplicationJob(spark, tmp_path / "job")
    calls_df = replay_with_restart(spark, job, odd_dir, tmp_path, "crm_contacts")
    raw_df = read_table(spark, odd_dir, "crm_contacts")
    assert_same_rows(calls_df.select(*CALL_KEY), clean_calls(raw_df).select(*CALL_KEY))
    assert_same_rows(
        calls_df,
        clean_calls(raw_df.join(calls_df, "row_no", "semi")).select(calls_df.columns),
    )


def test_streaming_call_deduplication_matches_batch(spark, sample_dir):
    calls_df = queries.stream_crm_dedup(spark, sample_dir)
    assert_same_rows(
        calls_df,
        clean_calls(read_table(spark, sample_dir, "crm_contacts")).select(
            calls_df.columns
        ),
    )


def test_streaming_scores_match_batch(spark, tiny_dir, tmp_path):
    applicants_df = read_table(spark, tiny_dir, "applicants")
    train_logistic_model(applicants_df, tmp_path / "model")
    scorer = Scorer.load(spark, tmp_path / "model")
    job = ApplicantScoringJob(spark, tmp_path / "job", scorer)
    streamed_df = replay_with_restart(spark, job, tiny_dir, tmp_path, "applicants")
    validated_df = validate(applicants_df)
    scored_df = scorer.score(validated_df.where("valid")).select(
        "applicant_id", "pd", "score", "decision"
    )
    assert_same_rows(
        streamed_df,
        validated_df.select("applicant_id", "valid").join(
            scored_df, "applicant_id", "left"
        ),
    )
    assert_same_rows(queries.stream_applicant_scoring(spark, tiny_dir), streamed_df)
    assert (
        0
        < job.refused.read().where("errors != ''").count()
        == streamed_df.where("NOT valid").count()
    )


def test_late_arriving_payment_updates_broken_promise_to_kept(spark, tmp_path):
    def ingest_and_get_statuses(as_of: date, name: str, *rows: dict) -> list[tuple]:
        input_path = tmp_path / name / f"{as_of}.parquet"
        pq.write_table(make_arrow_table(name, rows), input_path)
        if rows:
            # Simulate a copied file that retains its much older modification time.
            os.utime(input_path, (1e9, 1e9))
        streams = [
            read_file_stream(spark, tmp_path / table, TABLES[table])
            for table in LEDGER_TABLES
        ]
        return collect_sorted_rows(
            PromiseOutcomesJob(spark, tmp_path / "job", as_of)
            .catch_up(*streams)
            .select("status")
        )

    for name in LEDGER_TABLES:
        (tmp_path / name).mkdir()
    promise = {
        "contact_id": 1,
        "loan_id": 1,
        "contacted_on": date(2025, 1, 30),
        "result": "PROMESA",
    }
    payment = {"payment_id": 1, "loan_id": 1, "paid_on": date(2025, 2, 4)}
    assert ingest_and_get_statuses(
        date(2025, 2, 3), "collection_contacts", promise
    ) == [("open",)]
    assert ingest_and_get_statuses(date(2025, 2, 4), "loan_payments") == [("broken",)]
    assert ingest_and_get_statuses(
        date(2025, 9, 1), "loan_payments", payment, payment
    ) == [("kept",)]
    with pytest.raises(ValueError, match="other days per partition"):
        PromiseOutcomesJob(spark, tmp_path / "job", AS_OF, days_per_partition=7).start()


@pytest.mark.parametrize("suffix", ["csv", "json"])
def test_stream_and_batch_reject_same_malformed_requests(
    spark, tiny_dir, tmp_path, suffix
):
    applicants_df = read_table(spark, tiny_dir, "applicants")
    train_logistic_model(applicants_df, tmp_path / "model")
    # Synthetic requests, one with a deliberately malformed income.
    base_request = dict.fromkeys(applicants_df.columns, 0) | {
        "age": 40,
        "received_at": None,
    }
    incomes = enumerate([5000, "12,5k", None])
    requests_pdf = pd.DataFrame(
        base_request | {"applicant_id": n, "monthly_income": x} for n, x in incomes
    )
    path = tmp_path / f"requests.{suffix}"
    json_lines = requests_pdf.to_json(orient="records", lines=True)
    path.write_text(
        json_lines if suffix == "json" else requests_pdf.to_csv(index=False)
    )
    job = ApplicantScoringJob(
        spark, tmp_path / "job", Scorer.load(spark, tmp_path / "model")
    )
    streamed_df = job.catch_up(read_application_stream(spark, path))
    batch_df = validate(read_applications(spark, path, keep_unreadable=True))
    for result_df in streamed_df, batch_df:
        assert collect_sorted_rows(result_df.select("applicant_id", "valid")) == [
            (0, 1),
            (1, 0),
            (2, 1),
        ]
    assert collect_sorted_rows(job.refused.read().select("errors")) == [
        ("unreadable_record",)
    ]


def test_late_row_is_appended_and_compaction_keeps_latest_version(spark, tmp_path):
    def write_input_file(name: str, file_index: int, *rows: dict) -> None:
        (tmp_path / name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), tmp_path / name / f"{file_index}.parquet"
        )

    day = date(2025, 1, 30)
    outcomes_dir = tmp_path / "job" / "outcomes"
    promise = {"contacted_on": day, "result": "PROMESA"}
    payment = {"payment_id": 1, "paid_on": day}
    write_input_file(
        LEDGER_TABLES[0],
        0,
        *(promise | {"contact_id": n, "loan_id": n} for n in range(50)),
    )
    write_input_file(LEDGER_TABLES[1], 0)
    job = PromiseOutcomesJob(spark, tmp_path / "job", AS_OF, days_per_partition=91)
    streams = [
        read_file_stream(spark, tmp_path / name, TABLES[name]) for name in LEDGER_TABLES
    ]
    job.catch_up(*streams)
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in outcomes_dir.rglob("*.parquet")
    }

    write_input_file(LEDGER_TABLES[1], 1, *[payment | {"loan_id": 7}] * 2)
    result = collect_sorted_rows(job.catch_up(*streams))
    assert [row[0] for row in result if row[-1] == "kept"] == [7] and len(result) == 50
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    assert len(stored(outcomes_dir)) == 51

    job.compact()
    assert (len(stored(outcomes_dir)), len(stored(tmp_path / "job" / "payments"))) == (
        50,
        1,
    )
    assert collect_sorted_rows(job.result()) == result


def test_calls_without_timestamps_are_distributed_across_partitions(spark, tmp_path):
    calls = [
        {"row_no": n, "contact_key": f"D{n % 40}", "contacted_at": "?"}
        for n in range(80)
    ]
    pq.write_table(make_arrow_table("crm_contacts", calls), tmp_path / "calls.parquet")
    stream_df = read_file_stream(
        spark, tmp_path / "calls.parquet", TABLES["crm_contacts"]
    )
    assert (
        CallDeduplicationJob(spark, tmp_path / "job", days_per_partition=7)
        .catch_up(stream_df)
        .count()
        == 40
    )
    assert stored(tmp_path / "job" / "calls").span.value_counts().max() <= 5


def test_readings_and_windows_in_one_partition_are_written_by_multiple_tasks(
    spark, tmp_path
):
    readings = [(1, "1/3/2024", f"{hour:02}:00:00", *["2"] * 7) for hour in range(24)]
    job = TrailingDayMeansJob(spark, str(tmp_path), 91)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        job.process(create_local_df(spark, readings, TABLES["meter_readings"]), 0)
    for name in "lines", "trailing_days":
        partition_dirs = (tmp_path / name).glob("span=*")
        assert max(len(list(path.glob("*.parquet"))) for path in partition_dirs) > 1
    assert stored(tmp_path / "trailing_days").readings.sum() == 24 * 24


def test_task_count_scales_with_reading_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(meters, "LINES_PER_TASK", 5)
    num_rows = 10 * max(spark.sparkContext.defaultParallelism, 16)
    readings = [
        (meter_id, "1/3/2024", "10:00:00", *["2"] * 7) for meter_id in range(num_rows)
    ]
    job = TrailingDayMeansJob(spark, str(tmp_path), 91)
    with capture_stage_task_counts(spark) as task_counts:
        job.process(create_local_df(spark, readings, TABLES["meter_readings"]), 0)
    assert max(task_counts) >= num_rows / 5
    assert stored(tmp_path / "trailing_days").readings.tolist() == [1] * 24 * num_rows


def test_skew_handling_preserves_hourly_means(spark, tmp_path, every_group_is_heavy):
    meter_powers = [(1, power) for power in "1233345"] + [(2, "7"), (2, "7")]
    readings = [
        (meter_id, "1/3/2024", "10:00:00", *[power] * 7)
        for meter_id, power in meter_powers
    ]
    job = TrailingDayMeansJob(spark, str(tmp_path), 91)
    job.process(create_local_df(spark, readings, TABLES["meter_readings"]), 0)
    assert (
        collect_sorted_rows(job.result().drop("window_end"))
        == [(1, 5, 3.0)] * 24 + [(2, 1, 7.0)] * 24
    )


def make_readings_df(spark, readings):
    """Build a DataFrame from (meter ID, date, time, value) tuples, using value for every measure."""
    rows = [(*reading[:3], *[reading[3]] * 7) for reading in readings]
    return create_local_df(spark, rows, TABLES["meter_readings"])


def test_batch_avoids_redundant_journal_scans(spark, tmp_path, monkeypatch):
    original_on = Journal.on
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        Journal,
        "on",
        lambda journal, days: counted(original_on(journal, days), rows_read),
    )
    job = HourlyMeansJob(spark, str(tmp_path))
    num_rows = 100
    job.process(
        make_readings_df(
            spark, [(n, "1/3/2024", "10:00:00", "2") for n in range(num_rows)]
        ),
        0,
    )
    assert rows_read.value == num_rows
    job.process(make_readings_df(spark, [(7, "1/3/2024", "10:30:00", "4")]), 1)
    assert rows_read.value - num_rows <= 3 * (
        num_rows + 1
    ), "for the workload, the changed hours and the means"
    means = collect_sorted_rows(job.result().select("readings", "voltage"))
    assert means == [(1, 2.0)] * (num_rows - 1) + [(2, 3.0)]


def test_detects_hourly_skew_accumulated_across_batches(spark, tmp_path, monkeypatch):
    original_means_by_hour = meters._means_by_hour
    workloads = []

    def spy_means_by_hour(readings_df, max_rows, skewed_groups):
        workloads.append((max_rows, bool(skewed_groups)))
        return original_means_by_hour(readings_df, max_rows, skewed_groups)

    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 3)
    monkeypatch.setattr(meters, "_means_by_hour", spy_means_by_hour)
    job = HourlyMeansJob(spark, str(tmp_path))
    for batch_id, (hour, powers) in enumerate([(10, "123"), (11, "57"), (10, "36")]):
        readings = [(1, "1/3/2024", f"{hour}:00:00", power) for power in powers]
        job.process(make_readings_df(spark, readings), batch_id)
    assert workloads == [(3, False), (5, False), (7, True)]
    assert collect_sorted_rows(job.result().select("readings", "active_power")) == [
        (2, 6.0),
        (4, 3.0),
    ]


def test_empty_invalid_and_duplicate_batches_leave_means_unchanged(spark, tmp_path):
    # Synthetic readings, some deliberately malformed.
    valid_rows = [(1, "1/3/2024", "10:00:00", "2"), (1, "1/3/2024", "10:01:00", None)]
    invalid_rows = [
        (None, "1/3/2024", "10:00:00", "9"),
        (1, None, None, "9"),
        (1, "30/2/2024", "", "9"),
    ]
    job = TrailingDayMeansJob(spark, str(tmp_path))
    for batch_id, readings in enumerate(
        [[], valid_rows * 2, invalid_rows * 2, valid_rows]
    ):
        job.process(make_readings_df(spark, readings), batch_id)
    assert collect_sorted_rows(
        HourlyMeansJob.result(job).select("readings", "active_power")
    ) == [(2, 2.0)]
    assert collect_sorted_rows(job.result().drop("window_end")) == [(1, 1, 2.0)] * 24
    assert_same_rows(
        job.quarantine.read().drop("batch"), make_readings_df(spark, invalid_rows * 2)
    )


def test_batch_is_materialized_before_downstream_jobs_read_it(
    spark, tmp_path, monkeypatch
):
    original_record = Journal.record
    rows_read = spark.sparkContext.accumulator(0)
    counts_before_write = []

    def spy_record(journal, df, batch_id):
        counts_before_write.append(rows_read.value)
        return original_record(journal, df, batch_id)

    monkeypatch.setattr(Journal, "record", spy_record)
    batch_df = make_readings_df(
        spark, [(meter_id, "1/3/2024", "10:00:00", "2") for meter_id in [None, 1, 1, 2]]
    )
    job = HourlyMeansJob(spark, str(tmp_path))
    job.process(counted(batch_df, rows_read), 0)
    assert counts_before_write == [rows_read.value] == [4]
    assert collect_sorted_rows(job.result().select("meter_id", "readings")) == [
        (1, 1),
        (2, 1),
    ]
    assert job.quarantine.read().count() == 1
