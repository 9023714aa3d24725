"""Rolling hashes of text spans, and word tokenisation for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.batches import flatten_to_code_points, sizes_to_parent_indices

# An odd 64-bit multiplier (2^64 over the golden ratio), and the first multiplier of SplitMix64.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9

# Scripts written without spaces, where each character is treated as a word: Thai, Lao, kana, Han.
UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0F00),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32400),
)
SEPARATOR, LETTER, SIGN = range(3)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values so that high bits depend on all input bits."""
    return (values ^ (values >> np.uint64(31))) * np.uint64(HASH_MIX_MULTIPLIER)


class SpanHasher:
    """Constant-time rolling hash of any span. Equal spans have the same hash in any sequence."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols) + 1, HASH_BASE, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers[:-1] * symbols, out=self._sums[1:])
        self._falling = powers[::-1]
        self._rescale = np.uint64(pow(HASH_BASE, -len(symbols), 1 << 64))

    def __call__(
        self, start: np.ndarray | slice, end: np.ndarray | slice
    ) -> np.ndarray:
        return mixed(
            (self._sums[end] - self._sums[start]) * self._falling[start] * self._rescale
        )


class Words:
    """The lowercased words (runs of letters and digits) in a batch of texts.

    ``start`` and ``end`` index into ``points``, the concatenated code points of all texts.
    ``offsets`` holds each text's start in ``points``, and ``row`` maps each word to its text.
    """

    def __init__(self, texts: pa.Array):
        self.points, self.offsets = flatten_to_code_points(pc.utf8_lower(texts))
        char_class = _build_character_class_table(int(self.points.max(initial=0)) + 1)[
            self.points
        ]
        is_letter = char_class == LETTER
        in_word = char_class != SEPARATOR
        continues_word = np.zeros(len(char_class) + 1, bool)
        continues_word[1:-1] = is_letter[1:] & is_letter[:-1]
        continues_word[self.offsets] = False
        self.start = np.flatnonzero(in_word & ~continues_word[:-1])
        self.end = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.row = sizes_to_parent_indices(np.diff(self.first))
        self._hasher = SpanHasher(self.points)

    def hashes(self, stem_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_length`` characters."""
        end = (
            self.end
            if stem_length is None
            else np.minimum(self.end, self.start + stem_length)
        )
        return self._hasher(self.start, end)


def _build_character_class_table(size: int) -> np.ndarray:
    characters = np.arange(size, dtype=np.uint32).view("U1")
    char_classes = np.where(np.strings.isalnum(characters), LETTER, SEPARATOR).astype(
        np.uint8
    )
    for start, end in UNSPACED_SCRIPT_RANGES:
        script_classes = char_classes[start:end]
        script_classes[script_classes == LETTER] = SIGN
    return char_classes
