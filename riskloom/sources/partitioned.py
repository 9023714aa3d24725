"""Partitioned Parquet tables with incremental, partition-level updates."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from riskloom.session import create_local_df
from riskloom.sources import files

# Spark cannot split one task's shuffle output for a single key, so appended rows are salted.
LOTS_PER_PARTITION = 64


def replace_partitions(rows: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``rows``. Large ones are written in parallel."""
    writer = rows.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table, partitioned by a date or period column of ``schema``."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [self._folder(value) for value in self.stored(partitions)]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def stored(self, partitions: Collection) -> list:
        """Return the subset of ``partitions`` that exist in storage."""
        requested = sorted(set(partitions))
        return [
            value
            for value in requested
            if files.exists(self.spark, self._folder(value))
        ]

    def partitions_of(self, rows: DataFrame) -> set:
        """Collect the distinct partition values in ``rows``, at most one per calendar day."""
        return {row[0] for row in rows.select(self.partition).distinct().collect()}

    def replace(self, rows: DataFrame, partition: object) -> None:
        """Overwrite a single partition with ``rows``."""
        columns = [name for name in self.schema.names if name != self.partition]
        rows.select(columns).write.mode("overwrite").parquet(self._folder(partition))

    def append(self, rows: DataFrame) -> None:
        """Append rows without rewriting existing files. Small salt buckets are coalesced."""
        salt = pmod(xxhash64(*self.schema.names), lit(LOTS_PER_PARTITION))
        salted = rows.select(*self.schema.names, salt.alias("_lot"))
        salted = salted.hint("rebalance", self.partition, "_lot").drop("_lot")
        salted.write.partitionBy(self.partition).mode("append").parquet(self.path)

    def upsert(
        self, changes: DataFrame, key: Sequence[str], affected_partitions: Collection
    ) -> None:
        """Upsert rows by a non-null key, rewriting only ``affected_partitions``.

        These must include the partitions of all new and all replaced rows.
        """
        self.recover()
        changes = changes.select(self.schema.names)
        if existing_partitions := self.stored(affected_partitions):
            unchanged = self.read(existing_partitions).join(
                changes, list(key), "left_anti"
            )
            self.rewrite(unchanged.unionByName(changes), existing_partitions)
        else:
            replace_partitions(changes, self.path, self.partition)

    def rewrite(self, rows: DataFrame, existing_partitions: Collection) -> None:
        """Overwrite partitions with rows that may be derived from those same partitions.

        Partition overwrites are not atomic, so the rows are staged in a hidden directory first. A
        failure at any point leaves either the old partitions or the staged data intact, and
        ``recover`` completes a pending commit.
        """
        # One marker row per rewritten partition lets ``recover`` detect those that become empty.
        markers = create_local_df(
            self.spark,
            zip(existing_partitions),
            StructType([self.schema[self.partition]]),
        )
        staged = rows.select(self.schema.names).withColumn("_is_row", lit(True))
        staged = staged.unionByName(markers, allowMissingColumns=True)
        staged.write.mode("overwrite").parquet(self._merged)
        files.write_flag(self.spark, self._pending, True)
        self.recover()

    def recover(self) -> None:
        """Commit a fully staged merge to the table, if one is pending."""
        if not files.read_flag(self.spark, self._pending):
            return
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("_is_row", "boolean")
        )
        staged = reader.parquet(f"{self._merged}/part-*")
        replace_partitions(
            staged.filter("_is_row").drop("_is_row"), self.path, self.partition
        )
        row_counts = staged.groupBy(self.partition).agg(count("_is_row").alias("rows"))
        for empty_partition, _ in row_counts.filter("rows = 0").collect():
            self.replace(self.read([]), empty_partition)
        files.write_flag(self.spark, self._pending, False)

    @property
    def _merged(self) -> str:
        return f"{self.path}/_merged"

    @property
    def _pending(self) -> str:
        return f"{self.path}/_MERGE_PENDING"

    def _folder(self, value: object) -> str:
        return f"{self.path}/{self.partition}={value}"
