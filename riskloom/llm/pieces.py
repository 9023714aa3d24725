"""SentencePiece encoding and decoding using vectorised BPE merges.

Each task flattens the distinct words from a few megabytes of text into one symbol array. Each
round finds the best-ranked pair in every word with a segmented minimum, merges it in all words at
once, leftmost first, and compacts the array, until no merges remain. No shuffle is required.
"""

import os
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from riskloom.llm.batches import (
    Batches,
    build_binary_array,
    flatten_to_code_points,
    flatten_to_bytes,
    sizes_to_offsets,
    sizes_to_parent_indices,
    get_positions_in_runs,
    concat_ranges,
    iter_text_chunks,
)
from riskloom.llm.tables import valid_utf8_text

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
ENCODE_CHUNK_BYTES = 2 << 20

WORD_END = (1 << 31) - 1
NO_MERGE = (1 << 31) - 1

# Detects unsupported models: any other normalisation or algorithm encodes this text differently.
NORMALISATION_TEST_TEXT = "  Unquestionably  ﬁne Ａ é\tthereafter 1234 \U0001f9ff\n "

# Python escapes each undecodable byte as one of these surrogates.
ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(
    docs: DataFrame, model_path: str | None = None, decoded: bool = False
) -> DataFrame:
    """Tokenise each document into a row of ``doc_id`` and token ``ids``, ending with the EOS id.

    A null or empty text encodes to just the EOS id. With ``decoded``, a column of that name holds
    the round-tripped text. Memory use scales with the longest text, not with the table size.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(load_model(model_path))

    def encode_partition(batches: Batches) -> Batches:
        model = broadcast_model.value
        for chunk in iter_text_chunks(batches, ENCODE_CHUNK_BYTES):
            ids, offsets = model.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], model.end_id)
            offsets = offsets + np.arange(len(offsets))
            id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            extra_cols = {"decoded": model.decode(ids, offsets)} if decoded else {}
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": id_lists, **extra_cols}
            )

    schema = "doc_id bigint, ids array<int>" + (", decoded string" if decoded else "")
    return docs.select(col("doc_id").cast("long"), valid_utf8_text()).mapInArrow(
        encode_partition, schema
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row of ``doc_id`` and ``ids`` into a row of ``doc_id`` and ``text``.

    Null lists decode to empty strings, and null ids are skipped. Out-of-vocabulary ids decode to
    the unknown piece, and each invalid UTF-8 byte to U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        load_model(model_path)
    )

    def decode_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            offsets = sizes_to_offsets(pc.list_value_length(batch["ids"]).to_numpy())
            texts = broadcast_model.value.decode(
                batch["ids"].flatten().to_numpy(), offsets
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids = coalesce(array_compact("ids"), array()).cast("array<long>").alias("ids")
    input_df = encoded.select(col("doc_id").cast("long"), ids)
    return input_df.mapInArrow(decode_partition, "doc_id bigint, text string")


def load_model(path: str | None = None) -> "PieceModel":
    """Load a SentencePiece model, by default from the ``TOKENIZER_DIR`` directory.

    It must be a BPE model with byte fallback that adds a leading space and does no normalisation.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    processor = SentencePieceProcessor(model_file=str(path))
    pieces, surfaces, byte_ids = {}, [], []
    for piece_id, piece in enumerate(
        processor.id_to_piece(list(range(len(processor))))
    ):
        if processor.is_byte(piece_id):
            surfaces.append(bytes([int(piece[1:-1], 16)]))
            byte_ids.append(piece_id)
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            text = piece.replace(SPACE_MARKER, " ")
            pieces[text] = piece_id, processor.get_score(piece_id)
            surfaces.append(text.encode())
    if len(byte_ids) != 256 or any(
        " " in text[1:] and text.strip(" ") for text in pieces
    ):
        raise ValueError(f"{path} has no byte fallback, or has pieces that span words")
    model = PieceModel(
        pieces, surfaces, byte_ids, processor.unk_id(), processor.eos_id()
    )
    if model.encode(pa.array([NORMALISATION_TEST_TEXT]))[
        0
    ].tolist() != processor.encode(NORMALISATION_TEST_TEXT):
        raise ValueError(f"{path} is not a BPE model without normalisation")
    return model


class PieceModel:
    """An array-backed BPE tokeniser. Texts and id lists are flat arrays with offsets."""

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        surfaces: list[bytes],
        byte_ids: list[int],
        unknown_id: int,
        end_id: int,
    ):
        self.size = len(surfaces)
        self.unknown_id = unknown_id
        self.end_id = end_id
        self._surfaces = pa.array(surfaces, pa.binary())
        self._byte_ids = np.array(byte_ids, np.int32)
        word_start_ids = [
            piece_id for text, (piece_id, _) in pieces.items() if text[0] == " "
        ]
        self._opens_word = np.isin(np.arange(self.size), word_start_ids)
        data, offsets = flatten_to_bytes(self._surfaces)
        self.characters_begun = np.diff(sizes_to_offsets(data & 0xC0 != 0x80)[offsets])

        char_ids = {
            ord(text): piece_id
            for text, (piece_id, _) in pieces.items()
            if len(text) == 1
        }
        self._letters = pd.Index(char_ids)
        self._letter_ids = np.array(list(char_ids.values()))
        pairs, merged_ids, scores = zip(
            *(
                (
                    pieces[text[:split]][0] << 32 | pieces[text[split:]][0],
                    piece_id,
                    score,
                )
                for text, (piece_id, score) in pieces.items()
                for split in range(1, len(text))
                if text[:split] in pieces and text[split:] in pieces
            )
        )
        self._pairs = pd.Index(pairs)
        self._made = np.array(merged_ids, np.int32)
        # The last entry is a sentinel for pairs that are not found (index -1).
        ranks = np.unique(-np.array(scores), return_inverse=True)[1]
        self._ranks = np.append(ranks, NO_MERGE).astype(np.int32)
        self._space_step = self._repeating_space_piece(pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into flat ids and offsets, without BOS or EOS ids."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        data, offsets = flatten_to_bytes(pc.binary_join_element_wise(prefix, texts, ""))
        starts = self._word_starts(data, offsets)
        words = build_binary_array(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        ids, bounds = self._encode_words(words.dictionary.cast(pa.string()))
        id_lists = pa.ListArray.from_arrays(bounds.astype(np.int32), ids).take(
            words.indices
        )
        id_offsets = id_lists.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        return id_lists.values.to_numpy(), id_offsets.astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id list to text, removing the leading space added during encoding."""
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown_id)
        data, bounds = flatten_to_bytes(self._surfaces.take(ids))
        starts = bounds[offsets[:-1]]
        sizes = np.diff(bounds[offsets])
        has_prefix = sizes > 0
        has_prefix[has_prefix] = self._opens_word[
            ids[np.searchsorted(bounds, starts[has_prefix], "right") - 1]
        ]
        texts = build_binary_array(
            np.delete(data, starts[has_prefix]), sizes_to_offsets(sizes - has_prefix)
        )
        after_control = bounds[:-1][np.diff(bounds) == 0]
        if not np.any(data[after_control[after_control < len(data)]] & 0xC0 == 0x80):
            try:
                return texts.cast(pa.string())
            except pa.ArrowInvalid:
                pass
        id_lists = np.split(ids, offsets[1:-1])
        return pa.array(
            [
                self._repaired(row_ids)[int(strip) :]
                for row_ids, strip in zip(id_lists, has_prefix)
            ]
        )

    def _repaired(self, ids: np.ndarray) -> str:
        """Decode ids, replacing invalid bytes with U+FFFD. Control ids split byte sequences."""
        runs = groupby(self._surfaces.take(ids).to_pylist(), bool)
        text = "".join(
            b"".join(run).decode(errors="surrogateescape") for _, run in runs
        )
        return text.translate(ESCAPED_BYTES)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find offsets no merge crosses: starts of space runs and piece boundaries in long runs."""
        is_space = np.append(data == ord(" "), False)
        continues_run = np.append(False, is_space[1:] & is_space[:-1])
        continues_run[offsets] = False
        starts = np.flatnonzero(is_space & ~continues_run)
        if not self._space_step:
            return starts
        run_lengths = np.flatnonzero(is_space[:-1] & ~continues_run[1:]) + 1 - starts
        n_segments = np.maximum(run_lengths // self._space_step - 1, 1)
        return np.repeat(starts, n_segments) + self._space_step * concat_ranges(
            0, n_segments
        )

    def _repeating_space_piece(self, pieces: dict[str, tuple[int, float]]) -> int:
        """Return the length of the piece that repeats in long space runs, or 0 if undetermined.

        Space-only pieces tie in rank, so an unsplit run would take one merge round per space.
        """
        space_scores = {
            text: score for text, (_, score) in pieces.items() if text[:2] == "  "
        }
        other_scores = [score for text, (_, score) in pieces.items() if text.strip(" ")]
        if not space_scores or max(space_scores.values()) >= min(other_scores):
            return 0
        longest = max(space_scores, key=len)
        runs = [" " * count for count in range(2 * len(longest) - 1, 3 * len(longest))]
        ids, bounds = self._encode_words(pa.array(runs))
        leading_ids = np.append(ids[bounds[:-1]], ids[bounds[1] + 1])
        return len(longest) if np.all(leading_ids == pieces[longest][0]) else 0

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points, offsets = flatten_to_code_points(words)
        char_idx = self._letters.get_indexer(code_points.astype(np.int64))
        symbols = np.where(char_idx >= 0, self._letter_ids[char_idx], self.unknown_id)
        merged = self._merge_rounds(np.insert(symbols, offsets[1:], WORD_END))
        merged = merged[merged != WORD_END]

        # Byte fallback: encode an out-of-vocabulary character as one piece per UTF-8 byte.
        data, _ = flatten_to_bytes(words)
        byte_widths = np.diff(np.flatnonzero(data & 0xC0 != 0x80), append=len(data))
        counts = np.where(char_idx < 0, byte_widths, merged >= 0)
        ids = np.repeat(merged, counts).astype(np.int32)
        ids[ids == self.unknown_id] = self._byte_ids[
            data[np.repeat(char_idx < 0, byte_widths)]
        ]
        return ids, sizes_to_offsets(counts)[offsets]

    def _merge_rounds(self, symbols: np.ndarray) -> np.ndarray:
        """Apply all merges. Return the piece id starting at each position, or -1 inside a piece."""
        result = np.full(len(symbols), -1)
        original_pos = np.arange(len(symbols))
        pair_idx = self._find(symbols, np.roll(symbols, -1))
        while len(symbols):
            sizes = np.diff(np.flatnonzero(symbols == WORD_END), prepend=-1)
            word_idx = sizes_to_parent_indices(sizes)
            rank = self._ranks[pair_idx]
            best_rank = np.minimum.reduceat(rank, sizes_to_offsets(sizes)[:-1])[
                word_idx
            ]
            active = best_rank != NO_MERGE
            result[original_pos[~active]] = symbols[~active]
            pos = self._leftmost(
                np.flatnonzero(active & (rank == best_rank)),
                word_idx,
                symbols,
                pair_idx,
            )
            symbols[pos] = self._made[pair_idx[pos]]
            active[pos + 1] = False
            active_idx = np.flatnonzero(active)
            symbols = symbols[active_idx]
            original_pos = original_pos[active_idx]
            pair_idx = pair_idx[active_idx]
            pos = np.searchsorted(active_idx, pos)
            for stale in (pos - 1, pos):
                pair_idx[stale] = self._find(symbols[stale], symbols[stale + 1])
        return result

    def _leftmost(
        self,
        pos: np.ndarray,
        word_idx: np.ndarray,
        symbols: np.ndarray,
        pair_idx: np.ndarray,
    ) -> np.ndarray:
        """Select the positions of each word's best pair that sequential BPE would merge next.

        Takes non-overlapping positions from the left, stopping after the first merge that creates
        a pair of equal or better rank, as that pair takes priority over positions further right.
        """
        pos = pos[get_positions_in_runs(pos - np.arange(len(pos))) % 2 == 0]
        merged_ids = self._made[pair_idx[pos]]
        non_final = np.flatnonzero(word_idx[pos[:-1]] == word_idx[pos[1:]])
        current = pos[non_final]
        piece = merged_ids[non_final]
        left = np.where(
            pos[non_final - 1] == current - 2,
            merged_ids[non_final - 1],
            symbols[current - 1],
        )
        new_ranks = self._ranks[
            [self._find(left, piece), self._find(piece, symbols[current + 2])]
        ]
        stops = np.zeros(len(pos), bool)
        stops[non_final + 1] = new_ranks.min(axis=0) <= self._ranks[pair_idx[current]]
        stop_counts = np.cumsum(stops)
        return pos[
            stop_counts
            == stop_counts[np.arange(len(pos)) - get_positions_in_runs(word_idx[pos])]
        ]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
