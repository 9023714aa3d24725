"""Tests for substring deduplication against brute force, and suffix sorting against ``sorted``."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from riskloom.llm import suffix_sort
from riskloom.llm.queries import repeated_strings
from riskloom.llm.repeats import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_text,
    load_sample_texts,
)


def remove_repeats_brute_force(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple], bytes]]:
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    data = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(d[i : i + length]) for d in data for i in range(len(d) - length + 1)
    )
    results = []
    for text in data:
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                removed[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~removed].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), kept_bytes))
    return results


def assert_matches_brute_force(spark, texts, length: int, **options) -> None:
    rows_by_id = index_by_doc_id(
        remove_duplicate_substrings(documents(spark, texts), length, **options)
    )
    actual = [
        (rows_by_id[doc_id].removed, rows_by_id[doc_id].kept)
        for doc_id in range(len(texts))
    ]
    assert actual == remove_repeats_brute_force(texts, length)


@pytest.mark.parametrize("bases", [None, [1, 0, 2, 1_000_003]])
def test_suffix_sort_is_exact_despite_hash_collisions(monkeypatch, bases):
    if bases:
        monkeypatch.setattr(suffix_sort, "hash_bases", lambda: bases)
    rng = random.Random(2)
    texts = [rng.choices([1, 2, 3], k=rng.randint(0, 9)) for _ in range(300)]
    group_ids = np.sort(rng.choices(range(12), range(1, 13), k=300))
    symbols = np.array([text + [0] * (10 - len(text)) for text in texts], np.uint16)
    result = suffix_sort.sort_suffixes(symbols, np.array([*map(len, texts)]), group_ids)
    order = sorted(range(300), key=lambda i: (group_ids[i], texts[i]))
    assert np.argsort(result.rank).tolist() == order
    for _, members in groupby(enumerate(order), lambda entry: group_ids[entry[1]]):
        for rank, i in list(members)[1:]:
            assert result.common[rank] == len(
                commonprefix([texts[order[rank - 1]], texts[i]])
            )


@pytest.mark.parametrize(
    "length, bucket_rows", [(1, 1024), (12, 1024), (14, 6), (40, 5)]
)
def test_small_alphabet_texts_match_brute_force(spark, length, bucket_rows):
    rng = random.Random(length)
    blocks = ["".join(rng.choices("abé", k=rng.randint(1, length))) for _ in range(6)]
    texts = [
        "".join(rng.choices([*blocks, "a", "b"], k=rng.randint(0, 25)))
        for _ in range(50)
    ]
    assert_matches_brute_force(
        spark, texts + EDGE_CASE_TEXTS, length, bucket_rows=bucket_rows
    )


def test_respects_min_length_and_document_boundaries(spark):
    rng = random.Random(4)
    short, exact, split = (generate_text(rng, 200)[:size] for size in (399, 400, 600))
    texts = [
        f"1{short}2",
        f"3{short}4",
        f"5{exact}6",
        exact,
        split[:300],
        split[300:],
        split,
    ]
    actual = index_by_doc_id(
        remove_duplicate_substrings(
            documents(spark, texts + ["z" * 400, "y" * 401]).coalesce(1)
        )
    )
    removed = {doc_id: row.removed for doc_id, row in actual.items() if row.removed}
    assert removed == {2: [(1, 401)], 3: [(0, 400)], 8: [(0, 401)]}


def test_frequent_passage_with_context_shared_by_only_two_documents(spark):
    rng = random.Random(5)
    passage = generate_text(rng, 55)
    suffixes = [generate_text(rng, 30) for _ in range(50)]
    texts = [
        f"{generate_text(rng, 40)} {passage} {suffixes[n % 50]}" for n in range(70)
    ]
    assert_matches_brute_force(spark, texts + [texts[0]] * 30, 400, bucket_rows=8)


def test_long_and_periodic_texts_match_brute_force(spark):
    rng = random.Random(6)
    long_text = generate_text(rng, 40_000)
    periodic = [
        generate_text(rng, 9) + run for run in ("a" * 150_000, "xyz" * 134, "q" * 399)
    ]
    assert_matches_brute_force(
        spark,
        [
            long_text + long_text[70_000:71_000],
            *periodic,
            "yzx" * 134,
            long_text[:170] * 5,
        ],
        400,
    )


def test_handles_null_doc_ids_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, ["abcdef", "abcdef", "ghijkl", "mnopqr"], [1, 1, 1, None])
    actual = Counter(
        (row.doc_id, bytes(row.kept))
        for row in remove_duplicate_substrings(docs, 4).collect()
    )
    assert actual == {(1, b""): 2, (1, b"ghijkl"): 1, (None, b"mnopqr"): 1}
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_sample_digests_match_brute_force(spark, tiny_dir):
    actual = index_by_doc_id(repeated_strings(spark, tiny_dir))
    texts = load_sample_texts(tiny_dir)
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(), remove_repeats_brute_force([*texts.values()], 400)
    ):
        size = len(text.encode())
        assert actual[doc_id] == (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
