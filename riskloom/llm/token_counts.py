"""Token counts per document field or section, computed from a single encoding of the full text.

Encoding each section separately gives counts that do not sum to the model's actual input length.
Instead, each token's character span is interval-joined to the sections of its document. The join
runs inside the encoding task, so tokens are never shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.llm.batches import (
    Batches,
    flatten_struct_lists,
    sizes_to_offsets,
    sizes_to_parent_indices,
    get_positions_in_runs,
    concat_ranges,
    find_run_starts,
    iter_text_chunks,
)
from riskloom.llm.expressions import let, prefix_scan
from riskloom.llm.pieces import ENCODE_CHUNK_BYTES, PieceModel, load_model
from riskloom.llm.tables import valid_utf8_text

ATTRIBUTION_RULES = "majority", "first", "last", "proportional"

# Matches the first sentence with its trailing whitespace, or a line with its trailing newlines.
SECTION_PATTERN = r"\A\s*+[^.!?\n]++[.!?]*+\s*+|[^\n]++\n*+|\n++"

TOKEN_COUNTS_SCHEMA = (
    "doc_id bigint, section_no int, section string, start int, end int, "
    "n_tokens double, n_crossing bigint, doc_tokens bigint"
)


def split_lead_and_paragraphs() -> Column:
    """Split all of ``text`` into a "lead" section (the first sentence) and "paragraph" sections."""

    def build_sections(sizes: Column) -> Column:
        names = transform(
            sizes, lambda _, i: when(i == 0, "lead").otherwise("paragraph")
        )
        return _build_section_spans(names, sizes, 0)

    parts = regexp_extract_all(valid_utf8_text(), lit(SECTION_PATTERN), 0)
    return let(transform(parts, lambda part: F.length(part)), build_sections)


def concat_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` (null as empty) and return ``doc_id``, ``text`` and ``sections``."""
    values = [coalesce(records[name].cast("string"), lit("")) for name in fields]
    sizes = array(*map(F.length, values))
    return records.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        _build_section_spans(lit(list(fields)), sizes, len(separator)).alias(
            "sections"
        ),
    )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "majority",
    model_path: str | None = None,
) -> DataFrame:
    """Return one row per section, with ``n_tokens`` summing to the document's ``doc_tokens``.

    ``sections`` is an array of structs with ``name``, ``start`` and ``end``, in code points with
    an exclusive end. Sections are numbered by start and clipped to the text. Overlaps are assigned
    to the earlier section, and sections with a null bound are ignored.

    A token that spans several sections counts towards the ``n_crossing`` of each. ``rule``
    attributes it to the section with most of its characters ("majority", the earlier on a tie),
    the "first", the "last", or all of them in "proportional" shares. Tokens outside every section
    are counted in a row with a null section. A document without sections, such as a null or empty
    one, has only that row. BOS and EOS tokens are not counted.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}, not {rule!r}")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(load_model(model_path))

    def process_partition(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, ENCODE_CHUNK_BYTES):
            yield _attribute_tokens(chunk, broadcast_model.value, rule)

    def cast_section(section: Column) -> Column:
        bounds = (
            section[bound].cast("long").alias(bound) for bound in ("start", "end")
        )
        return struct(*bounds, section["name"].cast("string").alias("name"))

    valid_sections = F.filter(
        sections, lambda s: s["start"].isNotNull() & s["end"].isNotNull()
    )
    sorted_sections = sort_array(transform(valid_sections, cast_section)).alias(
        "sections"
    )
    input_df = docs.select(
        col("doc_id").cast("long"), valid_utf8_text(), sorted_sections
    )
    return input_df.mapInArrow(process_partition, TOKEN_COUNTS_SCHEMA)


def _build_section_spans(names: Column, sizes: Column, gap: int) -> Column:
    cumulative_sizes = prefix_scan(transform(sizes, lambda size: size + gap))
    return transform(
        arrays_zip(
            names.alias("name"), sizes.alias("size"), cumulative_sizes.alias("reach")
        ),
        lambda section: struct(
            section["name"].alias("name"),
            (section["reach"] - gap - section["size"]).alias("start"),
            (section["reach"] - gap).alias("end"),
        ),
    )


def _attribute_tokens(
    chunk: pa.RecordBatch, model: PieceModel, rule: str
) -> pa.RecordBatch:
    ids, token_offsets = model.encode(chunk["text"])
    doc_tokens = np.diff(token_offsets)
    token_start, token_end, doc_start = _compute_token_spans(
        model.characters_begun[ids], token_offsets
    )

    row, start, end = flatten_struct_lists(chunk["sections"], "start", "end")
    length = pc.utf8_length(chunk["text"]).to_numpy()[row]
    start = doc_start[row] + np.clip(start, 0, length)
    end = np.maximum.accumulate(
        np.maximum(start, doc_start[row] + np.clip(end, 0, length))
    )
    start[1:] = np.maximum(start[1:], end[:-1])

    # Both sides are sorted, so the tokens that overlap a section form a contiguous range.
    first_token = np.searchsorted(token_end, start, "right")
    n_overlapping = np.where(
        end > start, np.searchsorted(token_start, end) - first_token, 0
    )
    section = sizes_to_parent_indices(n_overlapping)
    token = concat_ranges(first_token, n_overlapping)
    sections_per_token = np.bincount(token, minlength=len(ids))
    is_crossing = sections_per_token[token] > 1
    section = section[is_crossing]
    token = token[is_crossing]
    overlap = np.minimum(token_end[token], end[section])
    overlap -= np.maximum(token_start[token], start[section])
    n_crossing = np.bincount(section, minlength=len(row))
    n_tokens = (
        n_overlapping
        - n_crossing
        + np.bincount(
            section, _compute_attribution_weights(token, overlap, rule), len(row)
        )
    )

    n_unmatched = np.diff(sizes_to_offsets(sections_per_token == 0)[token_offsets])
    null_section_docs = np.flatnonzero(
        (n_unmatched > 0) | (np.bincount(row, minlength=len(chunk)) == 0)
    )
    doc_idx = np.concatenate([row, null_section_docs])
    section_idx = pa.array(
        np.arange(len(doc_idx)), mask=np.arange(len(doc_idx)) >= len(row)
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "section_no": pa.array(get_positions_in_runs(row), pa.int32()).take(
                section_idx
            ),
            "section": chunk["sections"].flatten().field("name").take(section_idx),
            "start": pa.array(start - doc_start[row], pa.int32()).take(section_idx),
            "end": pa.array(end - doc_start[row], pa.int32()).take(section_idx),
            "n_tokens": np.concatenate(
                [n_tokens, n_unmatched[null_section_docs]], dtype=float
            ),
            "n_crossing": np.pad(n_crossing, (0, len(null_section_docs))),
            "doc_tokens": doc_tokens[doc_idx],
        }
    )


def _compute_token_spans(
    widths: np.ndarray, token_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return token start, token end and document start offsets in the concatenated texts.

    Every byte token of a character spans that whole character. The leading space added during
    encoding counts as part of the text's first character.
    """
    bounds = sizes_to_offsets(widths)
    doc_start = bounds[token_offsets[:-1]] + 1
    start = np.maximum(
        bounds[1:] - np.maximum(widths, 1), np.repeat(doc_start, np.diff(token_offsets))
    )
    return start, np.maximum(bounds[1:], start + 1), doc_start


def _compute_attribution_weights(
    token: np.ndarray, overlap: np.ndarray, rule: str
) -> np.ndarray:
    """Return each section's share of a boundary-crossing token. Inputs must be in section order."""
    if rule == "proportional":
        return overlap / np.bincount(token, overlap)[token]
    position = np.arange(len(token))
    sort_key = {"majority": -overlap, "first": position, "last": -position}[rule]
    order = np.lexsort((sort_key, token))
    weights = np.zeros(len(token))
    weights[order[find_run_starts(token[order])]] = 1
    return weights
