"""Tests for token-to-section attribution against hand-computed values and per-token brute force."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from riskloom.llm.pieces import MODEL_FILE
from riskloom.llm.queries import section_token_counts
from riskloom.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens,
    concat_fields,
    split_lead_and_paragraphs,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, load_sample_texts

SECTIONED_DOC_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


def map_tokens_to_characters(tokeniser, text: str) -> list[set[int]]:
    """Return the character indices covered by each token, derived from UTF-8 byte offsets."""
    byte_to_char = [0] + [
        index for index, char in enumerate(text) for _ in char.encode()
    ]
    spans, offset = [], 0
    for token_id in tokeniser.encode(text):
        piece = tokeniser.id_to_piece(token_id).replace("▁", " ")
        size = 1 if tokeniser.is_byte(token_id) else len(piece.encode())
        spans.append(set(byte_to_char[offset : offset + size]))
        offset += size
    return spans


def count_tokens_brute_force(
    tokeniser, text: str, sections: list[tuple], rule: str
) -> Counter:
    counts = Counter()
    for token_span in map_tokens_to_characters(tokeniser, text):
        overlaps = {
            name: n
            for name, start, end in sections
            if (n := len(token_span & set(range(start, end))))
        } or {None: 1}
        if rule == "proportional":
            counts.update(
                {name: n / sum(overlaps.values()) for name, n in overlaps.items()}
            )
        else:
            section_by_rule = {
                "majority": max(overlaps, key=overlaps.get),
                "first": [*overlaps][0],
                "last": [*overlaps][-1],
            }
            counts[section_by_rule[rule]] += 1
    return counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_rules_match_brute_force(spark, library, rule):
    rng, rows = random.Random(3), []
    for doc_id in range(60):
        text = "".join(
            rng.choices(["information", " the", "  ", "🧿", "漢", "é", "\n"], k=12)
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=9))
        sections = [
            (f"s{i}", boundaries[i], boundaries[i + 1])
            for i in range(8)
            if rng.random() < 0.8
        ]
        rows.append((doc_id, text, sections))
    actual = count_tokens(
        spark.createDataFrame(rows, SECTIONED_DOC_SCHEMA), col("parts"), rule
    ).collect()
    for doc_id, text, sections in rows:
        section_counts = {
            row.section: row.n_tokens
            for row in actual
            if row.doc_id == doc_id and row.n_tokens
        }
        assert section_counts == pytest.approx(
            count_tokens_brute_force(library, text, sections, rule)
        )


def test_handles_cross_boundary_token_and_overlapping_or_out_of_bounds_sections(spark):
    sections = [("late", 2, 99), ("early", -4, 3), ("open", None, 5), None]
    docs = spark.createDataFrame(
        [(0, "information", sections), (1, "x", None)], SECTIONED_DOC_SCHEMA
    )
    actual = count_tokens(docs, col("parts")).orderBy("doc_id", "section_no").collect()
    assert actual == [
        (0, 0, "early", 0, 3, 0, 1, 1),
        (0, 1, "late", 3, 11, 1, 1, 1),
        (1, None, None, None, None, 1, 0, 1),
    ]


def test_concatenated_field_separators_are_counted_separately(spark):
    schema = "doc_id int, a string, b int, c string"
    records = spark.createDataFrame([(0, "The title", None, "A body")], schema)
    actual = count_tokens(
        concat_fields(records, ["a", "b", "c"]), col("sections")
    ).collect()
    assert {row.section: row.n_tokens for row in actual} == {
        "a": 2,
        "b": 0,
        "c": 2,
        None: 2,
    }


def test_section_counts_sum_to_document_total_for_edge_cases(spark, library):
    texts = [*EDGE_CASE_TEXTS, "Line one. And more\n" * 30_000]
    counts_df = count_tokens(documents(spark, texts), split_lead_and_paragraphs())
    totals = (
        counts_df.groupBy("doc_id", "doc_tokens")
        .sum("n_tokens")
        .orderBy("doc_id")
        .collect()
    )
    expected_counts = [len(library.encode(text or "")) for text in texts]
    assert totals == [
        (doc_id, count, count) for doc_id, count in enumerate(expected_counts)
    ]
    assert (
        count_tokens(
            documents(spark, ["a"] * 2, [None] * 2), split_lead_and_paragraphs()
        ).count()
        == 2
    )
    assert count_tokens(documents(spark, []), split_lead_and_paragraphs()).count() == 0


def test_sample_sections_cover_full_text(spark, tiny_dir, library):
    actual = section_token_counts(spark, tiny_dir).toPandas().sort_values("section_no")
    for doc_id, text in load_sample_texts(tiny_dir).items():
        doc_sections = actual[actual.doc_id == doc_id]
        assert doc_sections.n_tokens.sum() == len(library.encode(text))
        assert [*doc_sections.start, len(text)] == [0, *doc_sections.end]
        assert doc_sections.section.tolist() == ["lead"] + ["paragraph"] * (
            len(doc_sections) - 1
        )
    assert actual.n_crossing.sum() > 0
