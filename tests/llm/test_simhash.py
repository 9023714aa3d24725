"""Tests for SimHash fingerprints, edges and connected components against an all-pairs reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from riskloom.llm.components import connected_components
from riskloom.llm.queries import simhash_components
from riskloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from riskloom.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_text,
    load_sample_texts,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_labels(fingerprints: list[int], max_bits: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_bits
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


@pytest.mark.parametrize(
    "max_bits, cell_rows", [(3, 2048), (3, 40), (1, 30), (6, 2048)]
)
def test_spanning_edges_connect_dense_and_sparse_clusters(spark, max_bits, cell_rows):
    rng = random.Random(max_bits)
    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    for parent in [0] * 200 + [None] * 500:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits + 1))
        )
        fingerprints.append(
            (rng.choice(fingerprints) if parent is None else fingerprints[parent])
            ^ flip_mask
        )
    signed = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    fingerprints_df = create_local_df(spark, zip(signed.tolist()), "fingerprint bigint")
    roots = dict(
        connected_components(
            find_spanning_edges(fingerprints_df, max_bits, cell_rows)
        ).collect()
    )
    expected = signed[reference_component_labels(signed.view(np.uint64), max_bits)]
    assert [roots.get(value, value) for value in signed.tolist()] == expected.tolist()


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 300), 200)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50)), (500, 500)]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(101, 300), 100) | dict.fromkeys(
        [*range(1, 50), 99], 0
    )


def test_edge_case_texts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB\x0b",
        "É a\xa0b\x1cc d",
        generate_text(random.Random(2), 30_000),
    ]
    actual = index_by_doc_id(find_near_duplicate_groups(documents(spark, texts)))
    fingerprints = [reference_simhash(text) for text in texts]
    assert [
        actual[i].fingerprint % (1 << 64) for i in range(len(texts))
    ] == fingerprints
    assert [
        actual[i].component_id for i in range(len(texts))
    ] == reference_component_labels(fingerprints, 3)


def test_keeps_one_row_per_near_duplicate_group(spark):
    first, second, third = (
        generate_text(random.Random(seed), 3000) for seed in range(3)
    )
    texts = [first, first, f"{first} more", second, second.upper(), third, third]
    docs = documents(spark, texts, [5, 5, 8, None, 5, None, None])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(5, first), (5, second.upper()), (None, third)]
    )
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_components_match_reference(spark, tiny_dir):
    actual = index_by_doc_id(simhash_components(spark, tiny_dir))
    texts = load_sample_texts(tiny_dir)
    ids = sorted(texts)
    fingerprints = [reference_simhash(texts[doc_id]) for doc_id in ids]
    for doc_id, fingerprint, root_index in zip(
        ids, fingerprints, reference_component_labels(fingerprints, 3)
    ):
        assert actual[doc_id] == (doc_id, f"{fingerprint:016x}", ids[root_index])
