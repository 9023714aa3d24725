"""Convert between Arrow batches and flat numpy arrays, with chunking to bound task memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 19


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Yield row slices with at most ``max_bytes`` of ``text`` each, excluding their first row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        for start, end in pairwise(
            [*find_run_starts(end_offsets // max_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Batches, key: str, target_rows: int, max_group_rows: int | None = None
) -> Batches:
    """Rebatch a stream sorted by ``key`` to about ``target_rows`` rows, split at key boundaries.

    Groups larger than ``max_group_rows`` may be split at any row.
    """
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > target_rows:
            keys = buffer[key].to_numpy()
            split_idx = int(np.searchsorted(keys, keys[target_rows - 1], "right"))
            split_idx = (
                split_idx
                if max_group_rows is None
                else min(split_idx, target_rows + max_group_rows)
            )
            if split_idx == len(buffer):
                break
            yield buffer.slice(0, split_idx)
            buffer = buffer.slice(split_idx)
    if buffer is not None:
        yield buffer


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets in a flat array, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each element of a flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def get_positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values."""
    return concat_ranges(0, np.diff(find_run_starts(values), append=len(values)))


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row and return them in sorted order."""
    order = np.lexsort((starts, row_indices))
    row_indices = row_indices[order]
    starts = starts[order]
    ends = ends[order]
    row_offsets = row_indices * (int(ends.max(initial=0)) + 1)
    is_start = np.ones(len(row_indices), bool)
    is_start[1:] = (starts + row_offsets)[1:] > np.maximum.accumulate(
        ends + row_offsets
    )[:-1]
    group_starts = np.flatnonzero(is_start)
    return (
        row_indices[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into a byte array and offsets. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into a code point array and offsets. The input must not contain nulls."""
    joined = str(flatten_to_bytes(texts)[0], "utf-8")
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_struct_lists(
    row_indices: np.ndarray, num_rows: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build ``num_rows`` lists of structs from field arrays sorted by ``row_indices``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, structs)


def flatten_struct_lists(
    lists: pa.ListArray, *field_names: str
) -> tuple[np.ndarray, ...]:
    """Return each struct's row index and integer fields. Inverse of ``build_struct_lists``."""
    structs = lists.flatten()
    row_indices = sizes_to_parent_indices(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return row_indices, *(
        structs.field(name).to_numpy().astype(np.int64) for name in field_names
    )
