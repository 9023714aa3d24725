"""Tests that encoding and decoding match the sentencepiece library."""

import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskloom.llm import pieces
from riskloom.llm.batches import sizes_to_offsets
from riskloom.llm.queries import sentencepiece_round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    load_sample_texts,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "a",
    "aa",
    "the",
    "=",
    "-",
    "*/",
    "\r",
    "\n",
    "é",
    "漢",
    "🧿",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)
IDS = st.one_of(
    st.integers(0, 300), st.integers(0, 31_999), st.sampled_from([2, 229, 153, 132])
)


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


def encoded(model, texts: list[str]) -> list[list[int]]:
    ids, offsets = model.encode(pa.array(texts, pa.string()))
    return [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(model, library, texts):
    assert encoded(model, texts) == [library.encode(text) for text in texts]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(IDS, max_size=8), min_size=1, max_size=4))
def test_decode_matches_sentencepiece(model, library, sequences):
    ids = np.array(
        [token_id for sequence in sequences for token_id in sequence], np.int64
    )
    texts = model.decode(
        ids, sizes_to_offsets(np.array([len(sequence) for sequence in sequences]))
    )
    assert texts.to_pylist() == [
        library.decode(sequence) if sequence else "" for sequence in sequences
    ]


def test_encodes_repeated_characters_and_long_words(model, library):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=20_000))
    texts = [
        f"x{char * n}{suffix}"
        for char in " a=\r"
        for n in range(90)
        for suffix in ("", "the", "漢")
    ]
    texts += [
        " " * 300_001 + "end",
        "a" * 300_001,
        "ab" * 100_000,
        "-" * 100_003,
        long_word,
    ]
    assert encoded(model, texts) == library.encode(texts)


def test_edge_case_round_trip_matches_sentencepiece(spark, library):
    encoded_df = pieces.encode(documents(spark, EDGE_CASE_TEXTS), decoded=True)
    actual = index_by_doc_id(encoded_df)
    decoded = index_by_doc_id(pieces.decode(encoded_df))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert actual[doc_id].ids == library.encode(text or "", add_eos=True)
        assert (
            actual[doc_id].decoded
            == decoded[doc_id].text
            == library.decode(actual[doc_id].ids)
        )


def test_handles_null_doc_ids_duplicate_rows_and_empty_input(spark):
    rows = pieces.encode(documents(spark, ["a", "a", None], [7, 7, None])).collect()
    assert sorted((row.ids, row.doc_id) for row in rows) == [
        ([2], None),
        *[([264, 2], 7)] * 2,
    ]
    assert pieces.decode(pieces.encode(documents(spark, []))).count() == 0


def test_decodes_null_and_unknown_token_ids(spark):
    rows = [(0, None), (1, [None, 264]), (2, [99_999]), (3, [])]
    actual = index_by_doc_id(
        pieces.decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    )
    assert [actual[doc_id].text for doc_id in range(4)] == ["", "a", " ⁇ ", ""]


def test_sample_digests_match_sentencepiece(spark, tiny_dir, library):
    actual = index_by_doc_id(sentencepiece_round_trip(spark, tiny_dir))
    for doc_id, text in load_sample_texts(tiny_dir).items():
        ids = library.encode(text, add_eos=True)
        payloads = " ".join(map(str, ids)), library.decode(ids)
        digests = (sha256(payload.encode()).hexdigest() for payload in payloads)
        assert actual[doc_id] == (doc_id, len(ids), *digests)
