"""Group near-duplicate documents using SimHash and a pivot distance table.

Each distinct fingerprint is mapped to its Hamming distances to 64 reference fingerprints, the
pivots. By the triangle inequality, the distance between two fingerprints is at least the difference
between their distances to any pivot. Candidate pairs are therefore pruned by their maximum
coordinate difference, and only the remaining pairs are compared bitwise. No match is missed.

The same table partitions fingerprints across tasks. Pivots come in pairs, each differing in its own
two bits, so flipping one fingerprint bit changes the distance difference for exactly one pair.
With k + 1 groups of pivot pairs, fingerprints within k bits have the same differences in at least
one group, and share that *cell*. An oversized cell is split the same way on the remaining pairs.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from riskloom.llm.batches import (
    Batches,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_text_chunks,
    rebatch_by_key,
)
from riskloom.llm.components import connected_components, merge_labels
from riskloom.llm.tables import (
    DOC_KEY_TYPE,
    doc_key,
    pack_records,
    stored,
    text_bytes,
    unpack_records,
)
from riskloom.session import get_shuffle_partitions

HASH_SEED = 42
NUM_PIVOT_PAIRS = 32
PIVOT_SEED = 2002
ROWS_PER_BATCH = 1 << 14
PAIRS_PER_BATCH = 1 << 17


def fingerprint(text: bytes, shingle_size: int = 3) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than
    ``shingle_size`` words forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_size, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_bits: int = 3, max_cell_rows: int = 2048
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``fingerprint`` and ``component_id``.

    The component id is the smallest id reachable through fingerprints at most ``max_bits`` apart,
    ignoring null ids. Null and blank texts have fingerprint zero and are matched like any other.
    Fingerprints are deduplicated before the search, however many documents share them.
    """
    members, representatives = _group_by_fingerprint(
        docs, shingle_size, max_bits, max_cell_rows
    )
    groups = members.join(representatives, "root")
    return groups.select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_bits: int = 3, max_cell_rows: int = 2048
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all columns."""
    _, representatives = _group_by_fingerprint(
        docs, shingle_size, max_bits, max_cell_rows
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    deduplicated = (
        pack_records(docs).withColumn("place", row_number).filter(col("place") == 1)
    )
    return unpack_records(
        deduplicated.join(representatives, col("doc") == col("first"), "left_semi")
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_bits: int, max_cell_rows: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints that span the near-duplicate graph.

    Each task emits a spanning forest of the matches it finds, so a dense cluster produces no more
    edges than it has fingerprints.
    """
    if not 0 <= max_bits < NUM_PIVOT_PAIRS:
        raise ValueError(f"max_bits must be from 0 to {NUM_PIVOT_PAIRS - 1}")
    cells = _assign_cells(fingerprints, max_bits + 1, max_cell_rows)
    partitioned = cells.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "cell"
    )
    search_cells = partial(_search_cells, max_bits=max_bits)
    return partitioned.sortWithinPartitions("cell").mapInArrow(
        search_cells, "a bigint, b bigint"
    )


def generate_pivots() -> np.ndarray:
    """Return two rows of pivots; the pair in column ``i`` differs in bits ``2i`` and ``2i + 1``."""
    base_pivots = np.random.default_rng(PIVOT_SEED).integers(
        1 << 64, size=NUM_PIVOT_PAIRS, dtype=np.uint64
    )
    return np.stack([base_pivots, base_pivots ^ _get_pivot_masks()])


def _get_pivot_masks() -> np.ndarray:
    return np.uint64(3) << 2 * np.arange(NUM_PIVOT_PAIRS, dtype=np.uint64)


def _group_by_fingerprint(
    docs: DataFrame, shingle_size: int, max_bits: int, max_cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return group members (``doc``, ``fingerprint``, ``root``) and each root's ``first`` document."""

    def compute_fingerprints(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            fingerprints = [
                fingerprint(text, shingle_size) for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc": chunk["doc"], "fingerprint": np.array(fingerprints, np.int64)}
            )

    texts = docs.select(doc_key(), text_bytes())
    schema = f"doc {DOC_KEY_TYPE}, fingerprint bigint"
    fingerprints = stored(
        texts.mapInArrow(compute_fingerprints, schema), "fingerprints"
    )
    sort_key = struct(isnull("doc.doc_id").alias("unnamed"), "doc")
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("order")),
        "distinct",
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_bits, max_cell_rows)
    )

    def add_component_root(df: DataFrame) -> DataFrame:
        joined = df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    representatives = (
        add_component_root(distinct_fingerprints)
        .groupBy("root")
        .agg(F.min("order")["doc"].alias("first"))
    )
    return add_component_root(fingerprints), stored(representatives, "group-firsts")


def _compare_pivot_distances() -> Column:
    """Encode the nearer pivot in each pair's two bits: 0 for the first, 1 for a tie, 2 for the second."""

    def build_distance_sql(pivot: int) -> str:
        return f"bit_count(fingerprint ^ {pivot}L)"

    comparisons = (
        f"shiftleft(({build_distance_sql(first)} - {build_distance_sql(second)} + 2) div 2, {2 * pair_index})"
        for pair_index, (first, second) in enumerate(generate_pivots().view(np.int64).T)
    )
    return expr(" | ".join(comparisons))


def _assign_cells(
    fingerprints: DataFrame, num_groups: int, max_cell_rows: int
) -> DataFrame:
    """Assign fingerprints to every ``cell`` to search. ``agreed`` is a cell's pivot pair bitmask."""
    pending, masks, assigned_dfs = (
        fingerprints.withColumn("agreed", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        map_entries = (
            lit(item)
            for mask in masks
            for item in (mask, _extend_pivot_masks(mask, num_groups))
        )
        assignments = (
            pending.withColumn("gaps", _compare_pivot_distances())
            .withColumn("wider", explode(create_map(*map_entries)[col("agreed")]))
            .select(
                "fingerprint",
                col("wider").alias("agreed"),
                xxhash64("wider", col("gaps").bitwiseAND(col("wider"))).alias("cell"),
            )
        )
        assignments = stored(assignments, "cells")
        can_split = bit_count("agreed") <= 2 * (NUM_PIVOT_PAIRS - num_groups)
        cell_sizes = assignments.groupBy("cell", "agreed").count()
        oversized = stored(
            cell_sizes.filter((col("count") > max_cell_rows) & can_split),
            "crowded-cells",
        )
        masks = (
            []
            if oversized.isEmpty()
            else [row[0] for row in oversized[["agreed"]].distinct().collect()]
        )
        assigned_dfs.append(
            assignments.join(oversized, "cell", "left_anti").select(
                "cell", "fingerprint"
            )
        )
        pending = assignments.join(oversized, "cell", "left_semi")
    return reduce(DataFrame.union, assigned_dfs)


def _extend_pivot_masks(cell_mask: int, num_groups: int) -> list[int]:
    """Return a cell's pivot pair mask combined with each group of the remaining pairs."""
    unused_masks = [
        pair_mask
        for pair_mask in _get_pivot_masks().view(np.int64).tolist()
        if not pair_mask & cell_mask
    ]
    return [
        cell_mask | sum(unused_masks[group::num_groups]) for group in range(num_groups)
    ]


def _search_cells(batches: Batches, max_bits: int) -> Batches:
    pivots = generate_pivots().reshape(-1, 1)
    for batch in rebatch_by_key(batches, "cell", ROWS_PER_BATCH):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        cell_ids = np.unique(batch["cell"].to_numpy(), return_inverse=True)[1]

        # Sorting by cell and first pivot distance puts each row's candidates in a short range.
        sort_key = 128 * cell_ids + np.bitwise_count(fingerprints ^ pivots[0])
        order = np.argsort(sort_key)
        sort_key = sort_key[order]
        fingerprints = fingerprints[order]
        row = np.arange(len(order))
        candidate_counts = (
            np.searchsorted(sort_key, sort_key + max_bits, "right") - row - 1
        )
        distance_table = np.bitwise_count(fingerprints ^ pivots[1:]).view(np.int8)

        labels = row.copy()
        for block in np.split(
            row,
            find_run_starts(sizes_to_offsets(candidate_counts)[1:] // PAIRS_PER_BATCH)[
                1:
            ],
        ):
            a = np.repeat(block, candidate_counts[block])
            b = concat_ranges(block + 1, candidate_counts[block])
            candidates = np.flatnonzero(labels[a] != labels[b])
            for distances in distance_table:
                a, b = a[candidates], b[candidates]
                candidates = np.flatnonzero(
                    np.abs(distances[a] - distances[b]) <= max_bits
                )
            a, b = a[candidates], b[candidates]
            is_match = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_bits
            labels = merge_labels(labels, a[is_match], b[is_match])
        signed_fingerprints = fingerprints.view(np.int64)
        is_non_root = labels != row
        yield pa.record_batch(
            {
                "a": signed_fingerprints[is_non_root],
                "b": signed_fingerprints[labels[is_non_root]],
            }
        )
