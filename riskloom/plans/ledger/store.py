"""Ledger fact tables, partitioned by month so that reports benefit from partition pruning."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from riskloom.functions.dates import to_period
from riskloom.functions.numbers import sum_money
from riskloom.operators.reshape import union_by_name
from riskloom.session import run_concurrently
from riskloom.sources.partitioned import PartitionedTable
from riskloom.sources.schemas import INT, TABLES
from riskloom.sources.sinks import join_path


@dataclass(frozen=True)
class FactTableSpec:
    """A fact table's primary key, partition date column and amount column for control totals."""

    key: tuple[str, ...]
    dated_by: str | None
    amount: str


FACT_TABLES = {
    "loan_payments": FactTableSpec(("payment_id",), "paid_on", "amount"),
    "monthly_balances": FactTableSpec(("loan_id", "period"), None, "principal_balance"),
    "collection_contacts": FactTableSpec(("contact_id",), "contacted_on", "cost"),
}


@dataclass(frozen=True)
class LedgerStore:
    """A directory holding the three fact tables, each partitioned by ``period``."""

    spark: SparkSession
    folder: str

    def load(self, batches: Mapping[str, DataFrame]) -> None:
        """Upsert a batch into each named table. Replaying or splitting it gives the same result.

        An incoming row replaces the stored row with the same key, even if it arrives late. Only
        partitions with inserted, updated or removed rows are rewritten.
        """
        run_concurrently(
            self.spark, [partial(self._merge, *item) for item in batches.items()]
        )

    def read(self, name: str, periods: Collection[int] | None = None) -> DataFrame:
        """Read a stored table, optionally limited to the given ``periods``."""
        return self._table(name).read(periods)

    def control_totals(self) -> DataFrame:
        """Compute row count, loan count and total amount per table and month from stored files."""
        totals = [
            self.read(name)
            .groupBy(lit(name).alias("source_table"), "period")
            .agg(
                count("*").alias("row_count"),
                count_distinct("loan_id").alias("loans"),
                sum_money(spec.amount).alias("amount"),
            )
            for name, spec in FACT_TABLES.items()
        ]
        return union_by_name(*totals)

    def _merge(self, name: str, batch: DataFrame) -> None:
        spec = FACT_TABLES[name]
        target = self._table(name)
        target.recover()
        matched_periods = set()
        if spec.dated_by:
            batch = batch.withColumn("period", to_period(spec.dated_by))
            matched_periods = _find_periods_with_ids(target, batch, *spec.key)
        # Rows with the same key within a batch are assumed to be exact duplicates.
        deduplicated = batch.dropDuplicates(list(spec.key))
        target.upsert(
            deduplicated, spec.key, matched_periods | target.partitions_of(batch)
        )

    def _table(self, name: str) -> PartitionedTable:
        columns = [field for field in TABLES[name] if field.name != "period"]
        schema = StructType(columns).add("period", INT)
        return PartitionedTable(
            self.spark, join_path(self.folder, name), schema, "period"
        )


def _find_periods_with_ids(
    target: PartitionedTable, batch: DataFrame, id_col: str
) -> set[int]:
    """Return the periods already containing the batch's IDs, whose dates may have been corrected.

    IDs are sequential, so a range filter lets Parquet skip nearly all of the table.
    """
    if not target.exists():
        return set()
    min_id, max_id = batch.agg(F.min(id_col), F.max(id_col)).first()
    candidates = target.read().filter(col(id_col).between(min_id, max_id))
    return target.partitions_of(
        candidates.join(batch.select(id_col).distinct(), id_col)
    )
