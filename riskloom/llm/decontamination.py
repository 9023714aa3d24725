"""Detect benchmark contamination in training documents using spaced-seed hashing.

A seed is the hash of a few consecutive words under a mask that ignores some positions, so it
tolerates substitutions there. Training seeds are joined to benchmark seeds, and each hit is then
verified by comparing the surrounding words. Before the join, a fixed-size Bloom filter discards
nearly all training seeds map-side, with no false negatives.

Prompt boilerplate can be shared by thousands of items and millions of documents. Such frequent
(``crowded``) seeds are not used as join keys directly. Both sides extend them to every possible
full window that ignores only the allowed substitutions. One item then represents all items that
share an extended seed, which bounds the join fan-out without missing any overlapping word.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_add,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.batches import Batches, iter_text_chunks
from riskloom.llm.bloom import build_bloom_filter, might_contain
from riskloom.llm.expressions import let
from riskloom.llm.tables import (
    doc_key,
    pack_records,
    stored,
    unpack_records,
    valid_utf8_text,
)
from riskloom.llm.words import HASH_BASE, Words, mixed
from riskloom.operators.arrays import as_lists
from riskloom.operators.skew import broadcast_if_small

HITS_AT_ONCE = 1 << 11

# A seed is frequent if it occurs in more than this many distinct benchmark contexts.
MAX_CONTEXTS = 64


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    Case and punctuation are ignored, and words are compared by 64-bit hash. An item shorter than
    the window must match exactly and in full; one shorter than every mask never matches. In a
    mask, "#" marks a hashed word and "-" an ignored word. The masks must be lossless: for any
    placement of the substitutions, some mask must fit in the window without hashing any of them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = "#-######", "###-####", "####--#--##"

    def __post_init__(self):
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.hashed_offsets
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    @property
    def hashed_offsets(self) -> list[list[int]]:
        """The positions that each mask hashes."""
        return [
            [i for i, char in enumerate(mask.strip("-")) if char == "#"]
            for mask in self.masks
        ]

    @property
    def slack(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - 1 - min(offsets[-1] for offsets in self.hashed_offsets)

    def longer_masks(self, offsets: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the spanned and must-match words for each overlap containing a seed.

        Full windows come first, one per placement of the substitutions, followed by short items.
        """
        patterns = []
        for start in range(offsets[-1] + 1 - self.window, 1):
            window = range(start, start + self.window)
            unhashed = [pos for pos in window if pos not in offsets]
            substitution_sets = combinations(
                unhashed, min(self.substitutions, len(unhashed))
            )
            patterns += [(window, substituted) for substituted in substitution_sets]
        patterns += [(range(size), ()) for size in range(offsets[-1] + 1, self.window)]
        context = np.arange(-self.slack, self.window)
        spanned, ignored = (
            np.column_stack([np.isin(context, pos) for pos in group])
            for group in zip(*patterns)
        )
        return spanned, spanned & ~ignored


def overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the maximal word spans in each document that overlap a benchmark ``item_id``.

    Columns: the key ``doc``, ``item_id``, ``first_word`` and the exclusive ``end_word``. When
    several items share the matched words, the smallest id may represent all of them. The union of
    the spans always covers exactly the words that overlap some item.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    items = benchmark.select(col("item_id").alias("owner"), valid_utf8_text())
    frequent_bloom = broadcast(
        build_bloom_filter(_find_frequent_seeds(items, rule), "seed")
    )
    benchmark_index = _build_benchmark_index(items, rule, frequent_bloom)
    keys = benchmark_index.select(
        explode(array_distinct(array("seed", "key"))).alias("known")
    )
    texts = docs.select(doc_key().alias("owner"), valid_utf8_text())
    hits = _extract_seeds(
        texts, rule, frequent_bloom, broadcast(build_bloom_filter(keys, "known"))
    )
    verified = hits.join(broadcast_if_small(benchmark_index), ["seed", "key"]).select(
        col("owner").alias("doc"), "item_id", inline(_find_matching_windows(rule))
    )
    window_spec = Window.partitionBy("doc", "item_id").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        verified.distinct()
        .withColumn("opens", coalesce(col("first_word") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("doc", "item_id", "run")
        .agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )
        .drop("run")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``contaminated`` flag and ``overlaps``.

    Null and empty texts are never flagged. If the benchmark is empty, no document is flagged.
    """
    spans = sort_array(collect_list(struct("first_word", "end_word", "item_id")))
    doc_overlaps = (
        overlaps(docs, benchmark, rule).groupBy("doc").agg(spans.alias("overlaps"))
    )
    return (
        docs.select(doc_key())
        .join(stored(doc_overlaps, "overlaps"), "doc", "left")
        .select(
            "doc.doc_id",
            col("overlaps").isNotNull().alias("contaminated"),
            coalesce("overlaps", array()).alias("overlaps"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all input columns."""
    flagged = stored(
        overlaps(docs, benchmark, rule).select("doc").distinct(), "contaminated"
    )
    return unpack_records(
        pack_records(docs).join(broadcast_if_small(flagged), "doc", "left_anti")
    )


def _find_frequent_seeds(items: DataFrame, rule: OverlapRule) -> DataFrame:
    contexts = _extract_seeds(items, rule).select("seed", xxhash64("around")).distinct()
    frequent_seeds = (
        contexts.groupBy("seed").count().filter(col("count") > MAX_CONTEXTS)
    )
    return stored(frequent_seeds.select("seed"), "crowded-seeds")


def _build_benchmark_index(
    items: DataFrame, rule: OverlapRule, crowded: Broadcast
) -> DataFrame:
    """Index the benchmark's ``expected`` context words by join ``key``.

    Keeps one item per context for regular seeds, and one item per key for extended seeds. An item
    shorter than the window fits in the context of its first word, where ``short_size`` is set.
    """
    size = F.size(array_remove("around", 0))
    short_size = when((col("word") == 0) & (size < rule.window), size).alias(
        "short_size"
    )
    context = when(col("key") == col("seed"), col("around"))
    item = struct(
        isnull("owner"), col("owner").alias("item_id"), col("around").alias("expected")
    )
    benchmark_index = (
        _extract_seeds(items, rule, crowded)
        .groupBy("seed", "key", short_size, context)
        .agg(F.min(item).alias("item"))
        .select("seed", "key", "short_size", "item.item_id", "item.expected")
    )
    return stored(benchmark_index, "benchmark-seeds")


def _extract_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    crowded: Broadcast | None = None,
    known: Broadcast | None = None,
) -> DataFrame:
    """Extract a ``seed`` per mask and ``word``, with zero-padded context hashes in ``around``.

    The join ``key`` is the seed itself, or each extended seed if it is in the ``crowded`` Bloom
    filter. If a ``known`` Bloom filter is given, seeds and keys missing from it are dropped.
    """
    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = f"owner {owner_type}, word bigint, seed bigint, key bigint, around array<bigint>"
    return texts.mapInArrow(
        partial(_hash_seeds, rule=rule, crowded=crowded, known=known), schema
    )


def _hash_seeds(
    batches: Batches,
    rule: OverlapRule,
    crowded: Broadcast | None,
    known: Broadcast | None,
) -> Batches:
    weights = np.cumprod(np.full(rule.window, HASH_BASE, np.uint64))
    masks = [(offsets, rule.longer_masks(offsets)) for offsets in rule.hashed_offsets]
    for chunk in iter_text_chunks(batches):
        words = Words(chunk["text"])
        hashes = words.hashes() | np.uint64(1)
        for offsets, extended_masks in masks:
            count = max(len(hashes) - offsets[-1], 0)
            seeds = mixed(
                sum(hashes[pos : pos + count] * weights[pos] for pos in offsets)
            )
            same_row = words.row[:count] == words.row[offsets[-1] :]
            hits = np.flatnonzero(same_row & _check_bloom_filter(known, seeds, True))
            for pos in np.split(hits, range(HITS_AT_ONCE, len(hits), HITS_AT_ONCE)):
                row = words.row[pos]
                context_idx = pos[:, None] + np.arange(-rule.slack, rule.window)
                in_bounds = (context_idx >= words.first[row, None]) & (
                    context_idx < words.first[row + 1, None]
                )
                seed = seeds[pos]
                context = hashes.take(context_idx, mode="clip") * in_bounds
                hit_idx, key = _build_join_keys(
                    seed,
                    context,
                    _check_bloom_filter(crowded, seed, False),
                    *extended_masks,
                )
                is_candidate = _check_bloom_filter(known, key, True)
                hit_idx = hit_idx[is_candidate]
                key = key[is_candidate]
                yield pa.record_batch(
                    {
                        "owner": chunk["owner"].take(row[hit_idx]),
                        "word": (pos - words.first[row])[hit_idx],
                        "seed": seed[hit_idx].view(np.int64),
                        "key": key.view(np.int64),
                        "around": as_lists(context[hit_idx].view(np.int64)),
                    }
                )


def _check_bloom_filter(
    bloom: Broadcast | None, hashes: np.ndarray, default: bool
) -> np.ndarray:
    return (
        np.full(len(hashes), default)
        if bloom is None
        else might_contain(bloom.value, hashes)
    )


def _build_join_keys(
    seed: np.ndarray,
    around: np.ndarray,
    crowded: np.ndarray,
    spanned: np.ndarray,
    kept: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return hit indices and their join keys.

    A regular seed is its own key. A frequent seed yields each extended seed that fits in its text.
    """
    regular = np.flatnonzero(~crowded)
    frequent = np.flatnonzero(crowded)
    weights = np.cumprod(np.full(len(kept), HASH_BASE, np.uint64))[:, None] * kept
    # Masks with different spans can hash the same words, so include the mask id in the hash.
    mask_ids = np.arange(kept.shape[1], dtype=np.uint64)
    extended = mixed(around[frequent] @ weights + seed[frequent, None] + mask_ids)
    row, mask = np.nonzero(~((around[frequent] == 0) @ spanned))
    return np.concatenate([regular, frequent[row]]), np.concatenate(
        [seed[regular], extended[row, mask]]
    )


def _find_matching_windows(rule: OverlapRule) -> Column:
    """Return the windows around a hit where the document and item match under ``rule``."""
    actual = col("around")
    expected = col("expected")
    context_start = col("word") - rule.slack

    def make_span(start: Column, size: Column | int) -> Column:
        first_word = context_start + start
        return struct(
            first_word.alias("first_word"), (first_word + size).alias("end_word")
        )

    def match_full_windows(costs: Column) -> Column:
        def is_match(start: Column) -> Column:
            total_cost = aggregate(
                F.slice(costs, start + 1, rule.window), lit(0), try_add
            )
            return total_cost <= rule.substitutions

        starts = F.filter(sequence(lit(0), lit(rule.slack)), is_match)
        return transform(starts, lambda start: make_span(start, rule.window))

    def substitution_cost(word: Column, expected_word: Column) -> Column:
        is_padding = (word == 0) | (expected_word == 0)
        return when(is_padding, rule.window + 1).otherwise(
            (word != expected_word).cast("int")
        )

    size = col("short_size")
    is_exact = F.slice(actual, rule.slack + 1, size) == F.slice(
        expected, rule.slack + 1, size
    )
    short_item_spans = when(is_exact, array(make_span(lit(rule.slack), size)))
    costs = zip_with(actual, expected, substitution_cost)
    return when(size.isNotNull(), short_item_spans).otherwise(
        let(costs, match_full_windows)
    )
