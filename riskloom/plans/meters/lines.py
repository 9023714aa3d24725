"""Read, parse and validate raw meter readings, and aggregate them to hourly means."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from riskloom.functions.dates import hour_start, utc_date
from riskloom.functions.text import parse_day_first_timestamp, parse_number
from riskloom.operators.dedup import first_per_key
from riskloom.operators.reshape import union_by_name
from riskloom.operators.skew import SkewedKeys
from riskloom.session import cached, materialize, get_shuffle_partitions, spread
from riskloom.sources.extracts import read_extract
from riskloom.sources.schemas import METER_READINGS

POWER = "active_power"
MEASURES = [
    POWER,
    "reactive_power",
    "voltage",
    "intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
]

# Maps the headers of the common single-household file format to schema column names.
HOUSEHOLD_COLUMN_MAPPING = {
    "Date": "reading_date",
    "Time": "reading_time",
    "Global_active_power": "active_power",
    "Global_reactive_power": "reactive_power",
    "Voltage": "voltage",
    "Global_intensity": "intensity",
    "Sub_metering_1": "sub_metering_1",
    "Sub_metering_2": "sub_metering_2",
    "Sub_metering_3": "sub_metering_3",
}


def read_lines(
    spark: SparkSession, path: str, id_pattern: str | None = None
) -> DataFrame:
    """Read raw meter readings from Parquet or semicolon-delimited text, where '?' means null.

    A file without a ``meter_id`` column is treated as one meter, identified by a hash of its full
    path. Given an ``id_pattern`` such as 'house_([0-9]+)', the ID is extracted from the path instead.
    """
    file_path = col("_metadata.file_path")
    meter_id = xxhash64(file_path)
    if id_pattern:
        no_match_error = raise_error(
            concat(lit(f"{id_pattern} finds no meter id in "), file_path)
        )
        meter_id = coalesce(
            regexp_extract(file_path, id_pattern, 1).try_cast("long"), no_match_error
        )
    return read_extract(
        spark,
        path,
        METER_READINGS,
        headers=HOUSEHOLD_COLUMN_MAPPING,
        absent={"meter_id": meter_id},
        sep=";",
        nullValue="?",
    )


def read_at() -> Column:
    """Return the reading's timestamp, or null if its date or time is invalid."""
    return parse_day_first_timestamp("reading_date", "reading_time")


def fingerprint() -> Column:
    """Return a 64-bit hash of the raw text, to distinguish rows with the same meter and timestamp."""
    raw_fields = [coalesce(name, lit("\0")) for name in ("reading_date", *MEASURES)]
    return xxhash64(*raw_fields).alias("fingerprint")


def parse(lines: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Parse raw readings into ``meter_id``, ``read_at``, numeric measures and a ``fingerprint``.

    Parsed rows are equal when the raw rows are, and are far cheaper to compare and shuffle.
    """
    with_meter_id_df = spread(lines, "meter_id", "reading_date").filter(
        col("meter_id").isNotNull()
    )
    return with_meter_id_df.select(_parsed_columns(measures))


@contextmanager
def parse_and_validate(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the parsed valid rows and the raw invalid rows from a single scan of the input."""
    with cached(_parse_keeping_invalid(lines)) as parsed_df:
        yield _split_valid_invalid(parsed_df)


def validate_and_aggregate(
    lines: DataFrame, time_slot: Column, lines_per_task: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return per-slot means, raw invalid rows and a partition count from a single input scan.

    Valid rows are aggregated as in ``aggregate_by_slot``. Rows are counted during materialization,
    so larger inputs get more partitions rather than larger ones. The partition count is returned
    for use in downstream stages.
    """
    observation = Observation()
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    parsed_df = materialize(
        _parse_keeping_invalid(lines).observe(observation, count("*").alias("lines"))
    )
    n_partitions = parallelism * (
        observation.get["lines"] // (parallelism * lines_per_task) + 1
    )
    n_partitions = max(n_partitions, get_shuffle_partitions(lines.sparkSession))

    valid_df, invalid_df = _split_valid_invalid(parsed_df)
    with_slot_df = valid_df.select("*", time_slot)
    slot_col = with_slot_df.columns[-1]
    skewed_keys = find_skewed_slots(with_slot_df, slot_col)
    non_skewed_df, *skewed_dfs = (
        skewed_keys.split(with_slot_df) if skewed_keys else [with_slot_df]
    )
    partitioned_dfs = [non_skewed_df.repartition(n_partitions, "meter_id", slot_col)]
    partitioned_dfs += [_repartition_by_content(df, n_partitions) for df in skewed_dfs]
    mean_dfs = (
        _deduplicate(df)
        .groupBy("meter_id", slot_col)
        .agg(*_mean_aggregations(MEASURES))
        for df in partitioned_dfs
    )
    return union_by_name(*mean_dfs), invalid_df, n_partitions


def find_skewed_slots(parsed_df: DataFrame, slot_col: str) -> SkewedKeys:
    """Find (meter, time slot) keys with too many rows for one task, e.g. from a stuck meter clock.

    A skewed slot implies a skewed day for its meter, so the far fewer days are counted first.
    """
    with_day_df = parsed_df.withColumn("day", utc_date("read_at"))
    skewed_days = SkewedKeys.find(with_day_df, ["meter_id", "day"])
    if not skewed_days:
        return SkewedKeys(("meter_id", slot_col), ())
    _, skewed_days_df = skewed_days.split(with_day_df)
    return SkewedKeys.find(skewed_days_df, ["meter_id", slot_col])


def aggregate_by_slot(
    parsed_df: DataFrame, *time_slot: Column, **extra_aggs: Column
) -> DataFrame:
    """Count distinct ``readings`` with a valid time and average each measure, per meter and slot."""
    return (
        parsed_df.distinct()
        .groupBy("meter_id", *time_slot)
        .agg(
            *_mean_aggregations(
                [name for name in MEASURES if name in parsed_df.columns]
            ),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        # A filter on the timestamp would be pushed down to the scan and parse every row twice.
        .filter(col("readings") > 0)
    )


def hour_slot() -> Column:
    """Return the hourly grouping column for ``aggregate_by_slot``."""
    return hour_start("read_at").alias("hour_start")


def compute_hourly_means(
    lines: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Count distinct ``readings`` and average each measure, per meter and clock hour."""
    return aggregate_by_slot(parse(lines, measures), hour_slot())


def build_power_series(lines: DataFrame) -> DataFrame:
    """Return each meter's mean active power per hour, omitting hours without a value."""
    return (
        compute_hourly_means(lines, [POWER])
        .drop("readings")
        .filter(col(POWER).isNotNull())
    )


def _parsed_columns(measures: Sequence[str]) -> list[Column]:
    numeric_cols = [parse_number(name).alias(name) for name in measures]
    return [col("meter_id"), read_at().alias("read_at"), *numeric_cols, fingerprint()]


def _parse_keeping_invalid(lines: DataFrame) -> DataFrame:
    """Parse all rows, keeping the raw fields in ``line`` where the meter ID or timestamp is null."""
    parsed_df = spread(lines, "meter_id", "reading_date").select(
        *_parsed_columns(MEASURES), struct(*METER_READINGS.names).alias("line")
    )
    is_invalid = isnull("meter_id") | isnull("read_at")
    return parsed_df.withColumn("line", when(is_invalid, col("line")))


def _split_valid_invalid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(isnull("line")).drop("line"), df.dropna(subset="line").select(
        "line.*"
    )


def _deduplicate(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate repartitioned rows. A sort buffers them once; ``distinct`` builds two hash maps."""
    return first_per_key(parsed_df, parsed_df.columns, ["read_at"])


def _repartition_by_content(parsed_df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition by row content, deduplicating per input partition first to avoid skew."""
    content_keys = "meter_id", "read_at", "fingerprint"
    salted_df = parsed_df.withColumn("split", spark_partition_id())
    partially_deduped_df = (
        salted_df.repartition(n_partitions, *content_keys, "split")
        .distinct()
        .drop("split")
    )
    return partially_deduped_df.repartition(n_partitions, *content_keys)


def _mean_aggregations(measures: Sequence[str]) -> list[Column]:
    return [
        count("read_at").alias("readings"),
        *(avg(name).alias(name) for name in measures),
    ]
