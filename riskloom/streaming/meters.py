"""Streaming hourly and trailing 24-hour means of meter readings."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

from riskloom.functions.dates import SECONDS_PER_HOUR, utc_date
from riskloom.operators.reshape import union_by_name
from riskloom.operators.skew import SkewedKeys
from riskloom.plans.meters.cleaning import LINES_PER_TASK
from riskloom.plans.meters.lines import (
    MEASURES,
    POWER,
    hour_slot,
    find_skewed_slots,
    aggregate_by_slot,
    parse_and_validate,
)
from riskloom.plans.meters.series import DAY
from riskloom.sources.schemas import DOUBLE, ID, INSTANT, METER_READINGS, table
from riskloom.streaming.job import (
    BATCH,
    SPAN,
    StreamJob,
    filter_affected_rows,
    expand_dates,
)

HOUR = ["meter_id", "hour_start"]
PARSED_LINES = table(
    meter_id=ID, read_at=INSTANT, **dict.fromkeys(MEASURES, DOUBLE), fingerprint=ID
)
HOURLY = table(
    meter_id=ID,
    hour_start=INSTANT,
    readings=ID,
    **dict.fromkeys(MEASURES, DOUBLE),
    power_readings=ID,
)
TRAILING_DAYS = table(meter_id=ID, window_end=INSTANT, readings=ID, mean_power=DOUBLE)


class HourlyMeansJob(StreamJob):
    """Maintains the ``hourly`` table with the mean of each measure per meter and clock hour.

    Hours that receive new lines are recomputed from the journal, deduplicating identical lines.
    Lines with an invalid date or time are written to ``quarantine``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days_per_partition: int = 1
    ) -> None:
        super().__init__(spark, folder, days_per_partition)
        self.lines = self.journal(
            "lines", PARSED_LINES, PARSED_LINES.names, utc_date("read_at")
        )
        self.hourly = self.table("hourly", HOURLY, HOUR)
        self.quarantine = self.log("quarantine", METER_READINGS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.update_hours(batch_df, batch_id)

    def update_hours(self, batch_df: DataFrame, batch_id: int) -> set[date]:
        """Upsert the hourly aggregates affected by a micro-batch and return their dates."""
        with parse_and_validate(batch_df) as (parsed_df, invalid_df):
            # Run this write first to populate the cache. Concurrent jobs would reparse the lines.
            self.quarantine.replace(invalid_df, batch_id)
            days = self.lines.record(parsed_df, batch_id)
            line_count, skewed_keys = self._workload(parsed_df, days, batch_id)
        journal_df = self.lines.on(days).select("*", hour_slot())
        affected_df = filter_affected_rows(
            journal_df, journal_df, HOUR, batch_id, skewed_keys
        )
        hourly_means = _means_by_hour(
            affected_df.select(*PARSED_LINES.names, "hour_start"),
            line_count,
            skewed_keys,
        )
        self.hourly.append(
            hourly_means.withColumn(SPAN, self.spans.of(utc_date("hour_start"))),
            batch_id,
        )
        return days

    def result(self) -> DataFrame:
        return self.hourly.read().select(*HOUR, "readings", *MEASURES)

    def _workload(
        self, parsed_df: DataFrame, days: set[date], batch_id: int
    ) -> tuple[int, SkewedKeys]:
        """Return the line count and the skewed meter-hour keys for a batch's dates.

        The current batch is already cached, so only earlier batches are read from the journal.
        """
        lines = union_by_name(self.lines.before(batch_id, days), parsed_df)
        observation = Observation()
        keys = lines.select("meter_id", "read_at", hour_slot())
        skewed_keys = find_skewed_slots(
            keys.observe(observation, count("*").alias("lines")), "hour_start"
        )
        # Spark prunes an empty stage from the plan, along with its observation.
        return observation.get["lines"] if days else 0, skewed_keys


class TrailingDayMeansJob(HourlyMeansJob):
    """Maintains the ``trailing_days`` table with each meter's trailing 24-hour mean power by hour.

    Sliding windows are built from the hourly aggregates to avoid replicating each line 24 times.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days_per_partition: int = 1
    ) -> None:
        super().__init__(spark, folder, days_per_partition)
        self.windows = self.table(
            "trailing_days", TRAILING_DAYS, ["meter_id", "window_end"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self.update_hours(batch_df, batch_id)
        reading_count = col("power_readings")
        partitions = self.spans.covering(expand_dates(days, before=1, after=1))
        hourly_means = self.hourly.read(partitions).filter(reading_count > 0)
        window_end = timestamp_seconds(
            unix_seconds("hour_start") + col("ahead") * SECONDS_PER_HOUR
        )
        updates = (
            hourly_means.repartition("meter_id", trunc(utc_date("hour_start"), "week"))
            .withColumn("ahead", explode(sequence(lit(1), lit(DAY))))
            .groupBy("meter_id", window_end.alias("window_end"))
            .agg(
                F.sum(reading_count).alias("readings"),
                (F.sum(reading_count * col(POWER)) / F.sum(reading_count)).alias(
                    "mean_power"
                ),
                F.max(BATCH).alias("changed_in"),
            )
            .filter(col("changed_in") == batch_id)
            .withColumn(SPAN, self.spans.of(utc_date("window_end")))
        )
        self.windows.append(updates, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read().select(TRAILING_DAYS.names)


def _means_by_hour(lines: DataFrame, most_lines: int, heavy: SkewedKeys) -> DataFrame:
    """Compute hourly means in one shuffle, scaling the partition count to bound task size.

    The skewed keys in ``heavy`` (e.g. from a meter with a stuck clock) are too large for one task
    and use partial aggregation instead.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * (most_lines // (parallelism * LINES_PER_TASK) + 1)
    non_skewed_df, *skewed_dfs = heavy.split(lines) if heavy else [lines]
    splits = [non_skewed_df.repartition(num_partitions, *HOUR), *skewed_dfs]
    hour = col("hour_start")
    return union_by_name(
        *(aggregate_by_slot(df, hour, power_readings=count(POWER)) for df in splits)
    )
