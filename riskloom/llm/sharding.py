"""Write randomly ordered training shards using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a
uniformly random permutation of the corpus, which is split into shards of equal row counts. Texts
cross the network once and are never sent to Python workers.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from riskloom.llm.tables import stored, text_bytes, unpack_records
from riskloom.operators.running import add_running_totals_by_slice
from riskloom.operators.skew import SkewedKeys
from riskloom.session import get_shuffle_partitions

RECORD_OVERHEAD_BYTES = 16
BUCKETS_PER_TASK = 16
BUCKETS_PER_SLICE = 4096


def record_size() -> Column:
    """Estimate a record's size as the UTF-8 bytes of its text (0 if null) plus a fixed overhead."""
    return length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Write all rows as Parquet under ``path/shard=<n>`` and return them. ``path`` must not exist.

    All columns are preserved, and ``shard`` and ``slot`` are added. Slots are contiguous from 0,
    and sorting a shard by slot gives the shuffled order. Shard row counts differ by at most one.
    The order depends on the rows and the settings, not on the input partitioning. Duplicate texts
    are distributed like any other rows, and rows with a null or duplicate id each get their own slot.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    num_rows, total_bytes = docs.agg(F.count("*"), F.sum(record_size())).first()
    num_buckets = max(shards, math.ceil((total_bytes or 0) / bucket_bytes))
    bucketed = _assign_buckets(docs, num_buckets, seed)
    # Assign buckets to partitions round-robin. Hash partitioning so few, large keys would cause skew.
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(num_buckets / BUCKETS_PER_TASK),
    )
    records, bucket_ranges = (
        df.repartitionById(num_partitions, "bucket")
        for df in (bucketed, _compute_bucket_ranges(bucketed))
    )
    bucket_window = Window.partitionBy("bucket").orderBy(
        "draw", xxhash64("record.text")
    )
    position_in_bucket = _make_shuffle_position_udf(seed)("bucket", "count", "arrival")
    shuffled = (
        records.withColumn("arrival", row_number().over(bucket_window) - 1)
        .join(bucket_ranges, "bucket")
        .withColumn("position", col("first") + position_in_bucket)
    )
    shard_sql = f"(position * {shards} div {max(num_rows, 1)})"
    slot = expr(f"position - ({shard_sql} * {num_rows} + {shards - 1}) div {shards}")
    result = unpack_records(
        shuffled, {"slot": slot, "shard": expr(shard_sql).cast("int")}
    )
    result.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        str(path)
    )
    return docs.sparkSession.read.schema(result.schema).parquet(str(path))


def fisher_yates(count: int, seed: int, bucket: int) -> np.ndarray:
    """Return a uniformly random permutation of ``range(count)``, deterministic on task retries."""
    permutation = list(range(count))
    swap_indices = np.random.default_rng([seed % (1 << 64), bucket]).integers(
        np.arange(count), count
    )
    for i, j in enumerate(swap_indices.tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return np.array(permutation, np.int64)


def _assign_buckets(docs: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    id_hash = xxhash64(lit(seed), col("doc_id").cast("long")).alias("draw")
    hashed = docs.select(struct("*").alias("record"), id_hash)
    if skewed_keys := SkewedKeys.find(hashed, ["draw"]):
        # Salt skewed ids to spread them across buckets. Materialise so the generated salts are stable.
        non_skewed, skewed = skewed_keys.split(hashed)
        salted = skewed.withColumn(
            "draw", xxhash64("draw", monotonically_increasing_id())
        )
        hashed = non_skewed.unionByName(stored(salted, "repeated-ids"))
    return hashed.withColumn("bucket", pmod("draw", lit(num_buckets)).cast("int"))


def _compute_bucket_ranges(bucketed: DataFrame) -> DataFrame:
    """Return each bucket's row ``count`` and ``first`` position in the global order. Reads only ids."""
    counts = stored(
        bucketed.groupBy("bucket").count().withColumn("all", lit(0)), "buckets"
    )
    slice_id = expr(f"bucket div {BUCKETS_PER_SLICE}")
    running_totals = add_running_totals_by_slice(
        counts, ["all"], slice_id, ["bucket"], {"through": "count"}, {}
    )
    return running_totals.select(
        "bucket", "count", (col("through") - col("count")).alias("first")
    )


def _make_shuffle_position_udf(seed: int):
    @pandas_udf("long")
    def shuffle_positions(
        batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        current_bucket, permutation = None, None
        for bucket_ids, bucket_sizes, row_numbers in batches:
            positions = np.empty(len(bucket_ids), np.int64)
            for bucket_id, indices in bucket_ids.groupby(bucket_ids).indices.items():
                if bucket_id != current_bucket:
                    current_bucket = bucket_id
                    permutation = fisher_yates(
                        bucket_sizes.iat[indices[0]], seed, bucket_id
                    )
                positions[indices] = permutation[row_numbers.to_numpy()[indices]]
            yield pd.Series(positions)

    return shuffle_positions
