"""Shared infrastructure for streaming jobs: storage layout, journals and checkpoint recovery.

Tables are merge-on-read: each micro-batch appends only new or updated rows, tagged with its batch
ID, and readers select the latest version per key. A late row therefore adds a small file instead
of rewriting a partition. A separate compaction step later retains one version per key. Spark
replays an interrupted batch with the same rows and ID, which appends identical versions, so
readers see no missing or duplicate rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, datediff, desc, expr, lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.functions.numbers import ColumnOrName, column
from riskloom.operators.dedup import first_per_key
from riskloom.operators.skew import SkewedKeys, skew_aware_join
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.sources.partitioned import PartitionedTable
from riskloom.sources.schemas import DATE, ID, table
from riskloom.sources.sinks import join_path

SPAN, BATCH = "span", "batch"


@dataclass(frozen=True)
class DatePartitioner:
    """Maps dates to partitions of a fixed number of days, each identified by its start date."""

    days: int

    def of(self, date_col: ColumnOrName) -> Column:
        """Return the partition value for a date column."""
        elapsed_days = datediff(date_col, expr(f"DATE '{date.min}'"))
        return date_sub(date_col, pmod(elapsed_days, lit(self.days)))

    def covering(self, dates: Iterable[date]) -> set[date]:
        """Return the partitions that contain the given dates."""
        return {day - timedelta((day - date.min).days % self.days) for day in dates}


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table versioned by batch ID. A ``key`` must never change partition."""

    stored: PartitionedTable
    key: Sequence[str]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's new and updated rows, which must include the partition column."""
        self.stored.append(df.withColumn(BATCH, lit(batch_id).cast(ID)))

    def read(self, partitions: Collection[date] | None = None) -> DataFrame:
        """Return the latest row per key, optionally limited to the given partitions."""
        return first_per_key(self.stored.read(partitions), self.key, [desc(BATCH)])

    def compact(self, since_batch: int = 0) -> None:
        """Compact partitions written from ``since_batch`` on, keeping the latest row per key."""
        self.stored.recover()
        recent_rows = self.stored.read().filter(col(BATCH) >= since_batch)
        if partitions := self.stored.partitions_of(recent_rows):
            self.stored.rewrite(self.read(partitions), partitions)


@dataclass(frozen=True)
class Journal:
    """A log of a job's input rows, partitioned by date range on ``day``."""

    table: VersionedTable
    spans: DatePartitioner
    day: Column

    def record(self, df: DataFrame, batch_id: int) -> set[date]:
        """Append a batch's rows and return their distinct dates."""
        dates, _ = run_concurrently(
            df.sparkSession,
            [lambda: self.days_of(df), lambda: self.write(df, batch_id)],
        )
        return dates

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows. Use instead of ``record`` when their dates are already known."""
        self.table.append(df.withColumn(SPAN, self.spans.of(self.day)), batch_id)

    def days_of(self, df: DataFrame) -> set[date]:
        """Collect the distinct dates in ``df``. The result size is bounded by the date range."""
        return {row[0] for row in df.select(self.day).distinct().collect()}

    def on(self, dates: Collection[date]) -> DataFrame:
        """Read the rows for the given dates from all batches, including duplicates."""
        date_literals = ", ".join(f"DATE '{day}'" for day in dates) or "NULL"
        df = self.table.stored.read(self.spans.covering(dates))
        return (
            df.withColumn("_day", self.day)
            .filter(f"_day IN ({date_literals})")
            .drop("_day")
        )

    def before(self, batch_id: int, dates: Collection[date]) -> DataFrame:
        """Like ``on``, but only for earlier batches. Parquet statistics prune the other files."""
        return self.on(dates if batch_id else ()).filter(col(BATCH) < batch_id)


class StreamJob(ABC):
    """Base streaming job that stores its checkpoint, journals and results in one directory.

    ``days_per_partition`` trades file count against the amount of data read per batch. It cannot
    be changed after the first run in a directory.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, days_per_partition: int = 1
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.spans = DatePartitioner(days_per_partition)
        self._tables: list[VersionedTable] = []

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``process``."""
        return stream

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. With no ``interval``, process the available data and stop."""
        checkpoint_dir = join_path(self.folder, "progress")
        layout_marker = f"{self.folder}/_SPANS_{self.spans.days}"
        if not files.exists(self.spark, checkpoint_dir):
            files.write_flag(self.spark, layout_marker, True)
        elif not files.read_flag(self.spark, layout_marker):
            raise ValueError(f"{self.folder} was begun with other days per partition")
        for tbl in self._tables:
            tbl.stored.recover()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(self.process)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def compact(self, since_batch: int = 0) -> None:
        """Compact the journal and result partitions written from ``since_batch`` on.

        This leaves plain Parquet tables with one row per key. The job must not be running.
        """
        run_concurrently(
            self.spark, [partial(tbl.compact, since_batch) for tbl in self._tables]
        )

    def table(
        self, name: str, columns: StructType, key: Sequence[str]
    ) -> VersionedTable:
        """Register a versioned table with ``columns`` plus the batch ID and partition columns."""
        schema = StructType([*columns, *table(**{BATCH: ID, SPAN: DATE})])
        backing_table = PartitionedTable(
            self.spark, join_path(self.folder, name), schema, SPAN
        )
        self._tables.append(VersionedTable(backing_table, key))
        return self._tables[-1]

    def log(self, name: str, columns: StructType) -> PartitionedTable:
        """Return a table in the job's directory that is partitioned by batch ID."""
        schema = StructType([*columns, *table(**{BATCH: ID})])
        return PartitionedTable(self.spark, join_path(self.folder, name), schema, BATCH)

    def journal(
        self, name: str, columns: StructType, key: Sequence[str], date_col: ColumnOrName
    ) -> Journal:
        """Register a journal that uses ``key`` as its deduplication key."""
        return Journal(self.table(name, columns, key), self.spans, column(date_col))


def expand_dates(dates: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Return each date along with the preceding ``before`` days and following ``after`` days."""
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def filter_affected_rows(
    df: DataFrame,
    journal_df: DataFrame,
    key: Sequence[str],
    batch_id: int,
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``journal_df`` for this batch.

    Pass the ``skewed_keys`` of ``df``, if already known, to avoid an extra scan.
    """
    if batch_id == 0:
        return df
    batch_keys = journal_df.filter(col(BATCH) == batch_id).select(*key).distinct()
    return skew_aware_join(df, batch_keys, key, heavy=skewed_keys)
