"""Helpers for converting, aggregating and caching Arrow batches as NumPy arrays on executors."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks are already serialized, so this level only avoids decompressing them on every pass.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Up to this many partitions, partial sums are collected directly, saving one stage per pass.
MAX_COLLECTED_PARTITIONS = 32


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a NumPy matrix."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def sum_over_batches(
    rows: DataFrame,
    statistic_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``statistic_fn`` to each batch and sum the resulting arrays of the given ``shape``.

    Intended for sums of matrix products, which NumPy computes far faster than one Spark aggregate
    per element. Each task emits a partial sum, and Spark adds these element-wise.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (statistic_fn(batch) for batch in batches if len(batch)), np.zeros(shape)
        )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums_df = rows.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


@contextmanager
def cache_blocks(
    rows: DataFrame, pack: Callable[[pa.Table], object], size: int
) -> Iterator[RDD]:
    """Yield a cached RDD of blocks, each built by ``pack`` from up to ``size`` rows of a partition.

    This lets iterative algorithms skip query planning and row conversion on every pass.
    Blocks must hold only arrays and built-in types, so executors can load them without this library.
    """

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= size:
                table = pa.Table.from_batches(buffer)
                yield table.slice(0, size)
                buffer = table.slice(size).to_batches()
        if sum(map(len, buffer)):
            yield pa.Table.from_batches(buffer)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in iter_chunks(batches):
            yield pa.record_batch({"block": [pickle.dumps(pack(table))]})

    blocks = rows.mapInArrow(serialize_partition, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    blocks.persist(BLOCK_STORAGE_LEVEL)
    try:
        yield blocks
    finally:
        blocks.unpersist()
