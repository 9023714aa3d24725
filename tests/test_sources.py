"""Test extract readers, data mart writers and the monthly ledger store."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import input_file_name, lit

from riskloom.plans.applicants.features import read_applications, validate
from riskloom.plans.crm import queries as crm
from riskloom.plans.crm.marts import build_marts
from riskloom.plans.ledger.store import FACT_TABLES, LedgerStore
from riskloom.plans.meters.lines import read_lines
from riskloom.session import make_run_path, setting, get_shared_dir
from riskloom.sources import partitioned
from riskloom.sources.extracts import read_extract
from riskloom.sources.run_log import log_run, read_run_log
from riskloom.sources.sinks import export_csv, write_table
from riskloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_export,
    collect_sorted_rows,
)

PAYMENT_COLUMNS = "payment_id loan_id paid_on amount"


def test_run_paths_use_configured_shared_directory(spark):
    assert make_run_path(spark, "job").startswith(get_shared_dir(spark) + "/job-")
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/nfs/"}
            )
        )
        == "/nfs"
    )
    with pytest.raises(ValueError, match="all executors share"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_write_table_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain table name"):
        write_table(spark.range(1), tmp_path, name)


def test_reads_applications_in_credit_bureau_format(spark, tmp_path):
    # Synthetic applicant data.
    (tmp_path / "train.csv").write_text(
        ",SeriousDlqin2yrs,RevolvingUtilizationOfUnsecuredLines,age,"
        "NumberOfTime30-59DaysPastDueNotWorse,DebtRatio,MonthlyIncome,"
        "NumberOfOpenCreditLinesAndLoans,NumberOfTimes90DaysLate,NumberRealEstateLoansOrLines,"
        "NumberOfTime60-89DaysPastDueNotWorse,NumberOfDependents\n"
        "1,1,0.5,45,2,0.8,9000,13,0,6,0,2\n"
        "2,0,0.9,40,0,0.1,NA,4,0,0,0,\n"
        "3,0,0.9,17,0,0.1,plenty,4,0,0,0,1\n"
    )
    validated_df = validate(
        read_applications(spark, tmp_path / "train.csv", keep_unreadable=True)
    )
    assert collect_sorted_rows(
        validated_df.select(
            "applicant_id", "defaulted", "monthly_income", "dependents", "errors"
        )
    ) == [
        (1, 1, 9000, 2, ""),
        (2, 0, None, None, ""),
        (3, 0, None, 1, "age,unreadable_record"),
    ]


def test_missing_column_raises_error(spark, tmp_path):
    (tmp_path / "short.csv").write_text("applicant_id,age\n1,30\n")
    with pytest.raises(ValueError, match="lacks the columns.*utilization"):
        read_applications(spark, tmp_path / "short.csv")


def test_each_household_file_maps_to_one_meter_id(spark, tmp_path):
    header = (
        "Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;"
    )
    header += "Sub_metering_1;Sub_metering_2;Sub_metering_3\n"
    for meter_id in 7, 12:
        (tmp_path / f"2024_house_{meter_id}.txt").write_text(
            header + "3/2/2024;17:24:00;1.5;?;234;6;0;1;\n"
        )
    values = "3/2/2024", "17:24:00", "1.5", None, "234", "6", "0", "1", None
    assert collect_sorted_rows(read_lines(spark, tmp_path, "house_([0-9]+)")) == [
        (7, *values),
        (12, *values),
    ]
    assert (
        read_lines(spark, tmp_path / "*.txt").select("meter_id").distinct().count() == 2
    )
    with pytest.raises(PySparkException, match="finds no meter id"):
        read_lines(spark, tmp_path, "flat_([0-9]+)").collect()


def test_reads_directory_of_csv_part_files(spark, tiny_dir, tmp_path):
    applicants = read_table(spark, tiny_dir, "applicants").drop("received_at")
    applicants = applicants.replace(float("nan"), None)
    export_csv(applicants.repartition(3), tmp_path, "parts")
    assert_same_rows(
        read_applications(spark, tmp_path / "parts").drop("received_at"), applicants
    )
    [part_file, *_] = (tmp_path / "parts").glob("*.csv")
    (tmp_path / "unnamed").write_bytes(part_file.read_bytes())
    assert read_applications(spark, tmp_path / "unnamed", file_format="csv").count() > 0


def test_calls_mart_round_trips_through_csv(spark, odd_dir, tmp_path):
    calls = crm.crm_contacts_mart(spark, odd_dir, str(tmp_path))
    export_dir = tmp_path / "clean_calls"
    assert_same_rows(
        read_extract(spark, export_dir / "*.csv", calls.schema, multiLine="true"), calls
    )
    notes = {int(row["row_no"]): row["explanation"] for row in read_export(export_dir)}
    assert notes == {row.row_no: row.explanation or "" for row in calls.collect()}
    assert any("\n" in note and '"' in note for note in notes.values())


def test_builds_marts_from_yearly_csv_extracts(spark, tmp_path):
    # Synthetic extracts. The yearly files differ in column order and have no row numbers.
    extracts = {
        "offers": "offer_month,debtor,product_key,capital,monthly_fee,"
        "agreement_total,agreement_id\n"
        "2024-12,D1,P, 100 ,N/D,90,A1\n2024-12,D1,P,5,,,\n2025-01,D2,P,7,,,\n",
        "calls_2024": "debtor,contacted_at,outcome,outcome_detail,explanation,seller_key\n"
        "D1,2024-12-30 10:00:00,Buzón,,,S1\n"
        'D1,2025-01-01T10:00:00Z,Acepta ,,"dijo ""sí"",\nhoy",\n',
        "calls_2025": "seller_key,debtor,outcome,outcome_detail,explanation,contacted_at\n"
        ",D1,Repetida,,,2025-01-01T05:00:00-05:00\n",
        "sellers": "seller_key,created_at\nS1,2023-07-31 00:00:00\n",
    }
    paths = {name: tmp_path / f"{name}.csv" for name in extracts}
    for name, content in extracts.items():
        paths[name].write_text(content, encoding="utf-8-sig")
    output_dir = tmp_path / "marts"
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("not the job's")
    for _ in range(2):
        call_paths = [paths["calls_2024"], paths["calls_2025"]]
        offers = build_marts(
            spark,
            paths["offers"],
            call_paths,
            paths["sellers"],
            output_dir,
            headers={"debtor": "contact_key"},
        )
    assert collect_sorted_rows(
        offers.drop("offer_month", "product_key", "last_detail")
    ) == [
        (1, "D1", 100, None, 90, 1, 2, "Acepta", 'dijo "sí",\nhoy', 2, 2),
        (3, "D2", 7, None, None, 0, None, None, None, None, None),
    ]
    row_counts = {
        path.name: len(read_export(path))
        for path in output_dir.iterdir()
        if path.is_dir()
    }
    assert row_counts == {
        "enriched_offers": 2,
        "monthly_summary": 2,
        "clean_calls": 2,
        "sellers": 1,
        "extract_audit": 15,
    }
    assert (
        read_export(output_dir / "sellers")[0]["created_at"]
        == "2023-07-31 00:00:00.000"
    )
    assert (output_dir / "notes.txt").exists()


def test_run_log_is_append_only(spark, tmp_path):
    run_ids = [
        log_run(spark, tmp_path, "job", {"weighting": "balanced"}, {"auc": auc})
        for auc in (0.7, None)
    ]
    assert collect_sorted_rows(
        read_run_log(spark, tmp_path)
        .filter("kind = 'metric'")
        .select("number", "run_id")
    ) == [
        (None, run_ids[1]),
        (0.7, run_ids[0]),
    ]


def test_overlapping_batches_are_deduplicated(spark, odd_dir, tmp_path):
    tables = {name: read_table(spark, odd_dir, name) for name in FACT_TABLES}
    store = LedgerStore(spark, str(tmp_path))
    store.load({name: df.filter("loan_id < 40") for name, df in tables.items()})
    store.load(
        {name: df.union(df).filter("loan_id > 20") for name, df in tables.items()}
    )
    for name, df in tables.items():
        assert_same_rows(store.read(name).select(df.columns), df)


def load_payments(store: LedgerStore, *payments: tuple) -> None:
    store.load(
        {
            "loan_payments": make_input_df(
                store.spark, "loan_payments", PAYMENT_COLUMNS, *payments
            )
        }
    )


def test_late_arriving_batch_leaves_other_partitions_unchanged(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path))
    load_payments(store, (1, 1, date(2025, 1, 5), 10), (2, 1, date(2025, 2, 5), 20))
    february_files = sorted((tmp_path / "loan_payments" / "period=202502").iterdir())
    load_payments(store, (3, 1, date(2025, 1, 31), 30), (1, 1, date(2025, 1, 5), 11))
    assert (
        sorted((tmp_path / "loan_payments" / "period=202502").iterdir())
        == february_files
    )
    january_df = store.read("loan_payments", [202501, 209901])
    assert collect_sorted_rows(january_df.select("payment_id", "amount")) == [
        (1, 11),
        (3, 30),
    ]
    assert all("period=202501" in path for path in january_df.inputFiles())


def test_upsert_with_corrected_date_moves_payment_to_new_partition(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path))
    load_payments(
        store,
        (1, 1, date(2025, 1, 5), 10),
        (2, 1, date(2025, 2, 5), 20),
        (3, 1, date(2025, 2, 6), 5),
    )
    load_payments(store, (1, 1, date(2025, 3, 5), 10), (2, 1, date(2025, 3, 5), 20))
    assert collect_sorted_rows(
        store.read("loan_payments").select("payment_id", "period")
    ) == [(1, 202503), (2, 202503), (3, 202502)]


def test_retry_after_interrupted_partition_overwrite_recovers_all_rows(
    spark, tmp_path, monkeypatch
):
    store = LedgerStore(spark, str(tmp_path))
    load_payments(store, (1, 1, date(2025, 1, 5), 10))

    def truncate_partition_and_fail(df, path, *_):
        df.filter(lit(False)).drop("period").write.mode("overwrite").parquet(
            f"{path}/period=202501"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitioned, "replace_partitions", truncate_partition_and_fail)
        load_payments(store, (2, 1, date(2025, 1, 6), 20))
    assert store.read("loan_payments").count() == 0
    load_payments(store, (2, 1, date(2025, 1, 6), 20))
    assert collect_sorted_rows(store.read("loan_payments").select("payment_id")) == [
        (1,),
        (2,),
    ]


def test_append_rebalances_single_partition_across_multiple_files(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "xxhash64(id) AS value", "id div 1000000 AS day"
    )
    table = partitioned.PartitionedTable(
        spark, str(tmp_path / "table"), df.schema, "day"
    )
    with setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
    ):
        with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"):
            table.append(df)
    rows_per_file = [
        count for _, count in table.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 50_000 and max(rows_per_file) < 15_000
