"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the position,
among its first few hundred, with the smallest rolling hash, so equal windows have equal anchors.
Consecutive windows with the same anchor form a *segment*.

1. Count anchors across the corpus. A segment whose anchor occurs once has no duplicate windows.
2. Extract the remaining segments from their texts and bucket them by anchor.
3. In each bucket, sort the suffixes running forwards and backwards from the anchors. Two windows
   are equal if and only if the longest common extensions in both directions together cover them.

An anchor that is too frequent for one bucket is salted across several. The distinct segments of
each salted bucket are re-anchored on longer n-grams and compared in another round.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from riskloom.llm.batches import (
    Batches,
    build_binary_array,
    flatten_to_bytes,
    flatten_struct_lists,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    build_struct_lists,
    iter_text_chunks,
    rebatch_by_key,
)
from riskloom.llm.suffix_sort import SuffixArray, sort_suffixes
from riskloom.llm.tables import (
    DOC_KEY_TYPE,
    doc_key,
    stored,
    materialise_with_shuffle_cleanup,
    text_bytes,
    join_findings,
)
from riskloom.llm.words import SpanHasher
from riskloom.session import get_shuffle_partitions

WINDOWS_PER_TILE = 1 << 16
POSITION_MASK = np.uint64((1 << 24) - 1)
SORT_BATCH_SIZE = 2048
REACH_DIVISOR = 16

SPAN_SCHEMA = f"doc {DOC_KEY_TYPE}, start bigint, end bigint"


class AnchoredSegments(NamedTuple):
    """Segments of a flat text buffer: source row, buffer offsets, anchor position and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 400, bucket_rows: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as byte
    offsets, and the ``kept`` bytes, which are binary because a span may end inside a character.
    All occurrences are removed, including overlapping ones within a document, and matches never
    cross documents. Null, empty and short texts have nothing removed; the entire text of a
    duplicate row counts as duplicated. Anchors with more than ``bucket_rows`` segments are salted.
    """
    if length < 1 or bucket_rows < 2:
        raise ValueError("length must be at least 1 and bucket_rows at least 2")
    texts = docs.select(doc_key(), text_bytes())
    spans = _find_duplicate_spans(texts, length, bucket_rows)
    spans_by_doc = spans.groupBy("doc").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return join_findings(texts, spans_by_doc, "left").mapInArrow(
        _remove_spans,
        "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, "
        "kept binary",
    )


def _find_duplicate_spans(texts: DataFrame, length: int, bucket_rows: int) -> DataFrame:
    reach = max(2 * length // 3, 1)
    find_anchors = partial(_find_anchors, length=length, reach=reach)
    anchors = stored(
        texts.mapInArrow(find_anchors, f"{SPAN_SCHEMA}, lead bigint, key bigint"),
        "anchors",
    )
    span_dfs = [anchors.filter(col("key").isNull())]
    candidates = _filter_duplicate_keys(
        anchors.filter(col("key").isNotNull()), bucket_rows
    ).groupBy("doc")
    candidates = candidates.agg(
        collect_set(struct("start", "end", "lead", "key", "salts")).alias("of")
    )
    segments = join_findings(
        texts, materialise_with_shuffle_cleanup(candidates, "shared-anchors")
    ).mapInArrow(
        _extract_segments,
        f"{SPAN_SCHEMA}, lead bigint, key bigint, salts bigint, text binary",
    )
    while True:
        reach = max(reach // REACH_DIVISOR, 1)
        salt = pmod(xxhash64("doc", "start"), "salts")
        buckets = segments.repartition(
            get_shuffle_partitions(texts.sparkSession), "key", salt
        )
        compare_buckets = partial(
            _compare_buckets, length=length, next_reach=reach, bucket_rows=bucket_rows
        )
        results = buckets.sortWithinPartitions("key", salt, "doc", "start").mapInArrow(
            compare_buckets, f"{SPAN_SCHEMA}, lead bigint, text binary"
        )
        results = materialise_with_shuffle_cleanup(results, "repeats")
        span_dfs.append(results.filter(col("lead").isNull()))
        unresolved = results.filter(col("lead").isNotNull())
        if unresolved.isEmpty():
            return reduce(
                DataFrame.union, (df.select("doc", "start", "end") for df in span_dfs)
            )
        anchor_ngram = substring(
            "text", col("lead").cast("int") + 1, length - reach + 1
        )
        key = xxhash64(lit(len(span_dfs)), anchor_ngram)
        segments = _filter_duplicate_keys(
            unresolved.withColumn("key", key), bucket_rows
        )


def _filter_duplicate_keys(segments: DataFrame, bucket_rows: int) -> DataFrame:
    """Keep segments whose key occurs more than once, adding the number of ``salts`` it needs."""
    key_counts = segments.groupBy("key").count().filter(col("count") > 1)
    salt_counts = key_counts.select(
        "key", ceil(col("count") / bucket_rows).alias("salts")
    )
    return segments.join(
        materialise_with_shuffle_cleanup(salt_counts, "anchor-counts"), "key"
    )


def _find_anchors(batches: Batches, length: int, reach: int) -> Batches:
    """Yield segments with their anchor keys, and spans of periodic text with a null key."""
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_to_bytes(chunk["text"])
        segments = _build_anchored_segments(data, offsets, length, reach)
        period = _detect_periods(segments, data, offsets)
        start = segments.start - offsets[segments.row]
        end = segments.end - offsets[segments.row]
        anchor_offset = segments.anchor - segments.start
        is_periodic = period > 0
        yield _build_span_batch(
            chunk, segments.row, start, end, lead=anchor_offset, key=segments.key
        ).filter(~is_periodic)
        periodic_spans = merge_spans(
            segments.row[is_periodic], (start - period)[is_periodic], end[is_periodic]
        )
        nulls = pa.nulls(len(periodic_spans[0]), pa.int64())
        yield _build_span_batch(chunk, *periodic_spans, lead=nulls, key=nulls)


def _build_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, reach: int
) -> AnchoredSegments:
    """Anchor each window at the minimum-hash n-gram starting in its first ``reach`` bytes."""
    ngram_size = length - reach + 1
    parts = [np.zeros((len(AnchoredSegments._fields), 0), np.int64)]
    text_boundaries = np.concatenate([offsets, offsets - length + 1])
    for tile_start in range(0, len(data) - length + 1, WINDOWS_PER_TILE):
        hasher = SpanHasher(
            data[tile_start : tile_start + WINDOWS_PER_TILE + length - 1]
        )
        hashes = hasher(slice(None, -ngram_size), slice(ngram_size, None))
        minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, reach - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchor_changes = np.flatnonzero(minima[1:] != minima[:-1]) + 1
        boundaries = np.union1d(
            anchor_changes, np.clip(text_boundaries - tile_start, 0, len(minima))
        )
        anchor = (minima[boundaries[:-1]] & POSITION_MASK).astype(np.int64)
        start = tile_start + boundaries[:-1]
        end = tile_start + boundaries[1:] + length - 1
        row = np.searchsorted(offsets, start, "right") - 1
        columns = np.stack(
            [row, start, end, tile_start + anchor, hashes[anchor].view(np.int64)]
        )
        parts.append(columns[:, end <= offsets[row + 1]])
    return AnchoredSegments(*np.hstack(parts))


def _detect_periods(
    found: AnchoredSegments, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the distance to the previous anchor if a segment repeats the text there, else 0.

    Periodic text such as "ababab" produces one segment per period. The first represents them all.
    """
    period = np.diff(found.anchor, prepend=0) * (found.key == np.roll(found.key, 1))
    period[found.start - period < offsets[found.row]] = 0
    for shift in np.unique(period[period > 0]):
        indices = np.flatnonzero(period == shift)
        start = found.start[indices]
        end = found.end[indices]
        is_mismatch = (
            data[start[0] : end[-1]] != data[start[0] - shift : end[-1] - shift]
        )
        cumulative_mismatches = sizes_to_offsets(is_mismatch)
        period[indices] *= (
            cumulative_mismatches[end - start[0]]
            == cumulative_mismatches[start - start[0]]
        )
    return period


def _extract_segments(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_to_bytes(chunk["text"])
        segments = np.stack(
            flatten_struct_lists(chunk["of"], "start", "end", "lead", "key", "salts")
        )
        for batch_start in range(0, segments.shape[1], SORT_BATCH_SIZE):
            row, start, end, anchor_offset, key, num_salts = segments[
                :, batch_start : batch_start + SORT_BATCH_SIZE
            ]
            text = _slice_bytes(data, offsets[row] + start, end - start)
            yield _build_span_batch(
                chunk,
                row,
                start,
                end,
                lead=anchor_offset,
                key=key,
                salts=num_salts,
                text=text,
            )


def _compare_buckets(
    batches: Batches, length: int, next_reach: int, bucket_rows: int
) -> Batches:
    """Yield duplicate spans from sorted buckets, plus unresolved salted segments with their text."""
    for bucket in rebatch_by_key(batches, "key", SORT_BATCH_SIZE, bucket_rows):
        row, start, end = _find_duplicates_in_bucket(bucket, length)
        null_offsets = pa.nulls(len(row), pa.int64())
        null_texts = pa.nulls(len(row), pa.binary())
        yield _build_span_batch(
            bucket, row, start, end, lead=null_offsets, text=null_texts
        )
        if len(
            salted := _deduplicate_segments(
                bucket.filter(bucket["salts"].to_numpy() > 1)
            )
        ):
            data, offsets = flatten_to_bytes(salted["text"])
            row, start, end, anchor, _ = _build_anchored_segments(
                data, offsets, length, next_reach
            )
            shift = (salted["start"].to_numpy() - offsets[:-1])[row]
            text = pa.array(
                [data[a:b].tobytes() for a, b in zip(start, end)], pa.binary()
            )
            anchor_offset = anchor - start
            yield _deduplicate_segments(
                _build_span_batch(
                    salted,
                    row,
                    start + shift,
                    end + shift,
                    lead=anchor_offset,
                    text=text,
                )
            )


def _find_duplicates_in_bucket(
    bucket: pa.RecordBatch, length: int
) -> tuple[np.ndarray, ...]:
    """Return the segments that share a window with another, and the span those windows cover."""
    data, offsets = flatten_to_bytes(bucket["text"])
    key = bucket["key"].to_numpy()
    anchor_offset = bucket["lead"].to_numpy()
    anchor = offsets[:-1] + anchor_offset
    forward = _build_suffix_array(data, anchor, offsets[1:] - anchor, key)
    backward = _build_suffix_array(data[::-1], len(data) - anchor, anchor_offset, key)

    # A window starting ``lookback`` bytes before the anchor must match the same segment both ways.
    lower_bound = length - forward.longest_match()
    upper_bound = backward.longest_match()
    min_lookback = np.full(len(key), length)
    max_lookback = np.full(len(key), -1)
    for lookback in range(upper_bound.max() + 1):
        candidates = np.flatnonzero(
            (lower_bound <= lookback) & (lookback <= upper_bound)
        )
        window_ids = forward.classes(
            length - lookback, candidates
        ) << 32 | backward.classes(lookback, candidates)
        order = np.argsort(window_ids)
        adjacent_matches = np.flatnonzero(np.diff(window_ids[order]) == 0)
        duplicates = candidates[
            order[np.concatenate([adjacent_matches, adjacent_matches + 1])]
        ]
        min_lookback[duplicates], max_lookback[duplicates] = (
            np.minimum(min_lookback[duplicates], lookback),
            lookback,
        )
    row = np.flatnonzero(max_lookback >= 0)
    anchor_in_doc = (bucket["start"].to_numpy() + anchor_offset)[row]
    return (
        row,
        anchor_in_doc - max_lookback[row],
        anchor_in_doc - min_lookback[row] + length,
    )


def _build_suffix_array(
    data: np.ndarray, start: np.ndarray, lengths: np.ndarray, key: np.ndarray
) -> SuffixArray:
    width = int(lengths.max()) + 1
    symbols = sliding_window_view(
        np.pad(data.astype(np.uint16) + 1, (0, width)), width
    )[start]
    return sort_suffixes(symbols * (np.arange(width) < lengths[:, None]), lengths, key)


def _remove_spans(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_to_bytes(chunk["text"])
        row, start, end = merge_spans(
            *flatten_struct_lists(chunk["spans"], "start", "end")
        )
        boundaries = np.column_stack([offsets[row] + start, offsets[row] + end]).ravel()
        sizes = np.diff(boundaries, prepend=0, append=len(data))
        retained_bytes = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
        cumulative_removed = sizes_to_offsets(end - start)[
            np.searchsorted(row, np.arange(len(offsets)))
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc"].field("doc_id"),
                "n_bytes": np.diff(offsets),
                "removed": build_struct_lists(row, len(chunk), start=start, end=end),
                "kept": build_binary_array(
                    retained_bytes, offsets - cumulative_removed
                ),
            }
        )


def _build_span_batch(
    source: pa.RecordBatch,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc": source["doc"].take(row), "start": start, "end": end, **extra_columns}
    )


def _slice_bytes(data: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return build_binary_array(
        data[concat_ranges(start, sizes)], sizes_to_offsets(sizes)
    )


def _deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    codes = segments["text"].dictionary_encode().indices.to_numpy()
    return segments.take(np.unique(codes, return_index=True)[1])
