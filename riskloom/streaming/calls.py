"""Streaming deduplication of the CRM call feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit, pmod, struct, when

from riskloom.functions.dates import utc_date
from riskloom.plans.crm.cleaning import CALL_KEY, CALL_NOTE_COLUMNS, clean_calls
from riskloom.session import materialize
from riskloom.sources.schemas import ID, INSTANT, TEXT, table
from riskloom.streaming.job import StreamJob

CALLS_SCHEMA = table(
    contact_key=TEXT,
    contacted_at=INSTANT,
    seller_key=TEXT,
    row_no=ID,
    **dict.fromkeys(CALL_NOTE_COLUMNS, TEXT),
)

# Calls within this range are partitioned by date. The rest, including those with unparseable
# timestamps, are hashed by key into UNDATED_PARTITIONS partitions dated before FIRST_DAY.
FIRST_DAY = date(1970, 1, 2)
LAST_DAY = date(2199, 12, 31)
UNDATED_PARTITIONS = 64


class CallDeduplicationJob(StreamJob):
    """Appends each call to ``calls`` exactly once, however late it or its duplicates arrive.

    A duplicate has the same key as the original, so only the batch's dates need to be scanned.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days_per_partition: int = 1
    ) -> None:
        super().__init__(spark, folder, days_per_partition)
        call_date = utc_date("contacted_at")
        bucket = pmod(F.hash(*CALL_KEY), lit(UNDATED_PARTITIONS))
        fallback_date = date_sub(lit(FIRST_DAY), (bucket + 1) * days_per_partition)
        partition_date = when(
            call_date.between(FIRST_DAY, LAST_DAY), call_date
        ).otherwise(fallback_date)
        self.calls = self.journal("calls", CALLS_SCHEMA, CALL_KEY, partition_date)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # A struct key makes the join null-safe. A replayed batch skips the calls it already wrote.
        join_key = struct(*CALL_KEY).alias("call")
        incoming_calls = materialize(clean_calls(batch))
        existing_calls = self.calls.on(self.calls.days_of(incoming_calls))
        new_calls = incoming_calls.select("*", join_key).join(
            existing_calls.select(join_key), "call", "anti"
        )
        self.calls.write(new_calls, batch_id)

    def result(self) -> DataFrame:
        return self.calls.table.stored.read().select(CALLS_SCHEMA.names)
