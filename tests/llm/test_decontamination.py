"""Test benchmark decontamination using injected overlaps and a brute-force reference."""

import random
import re

import pytest

from riskloom.llm import decontamination
from riskloom.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contamination,
)
from riskloom.llm.queries import benchmark_contamination
from riskloom.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_words,
    generate_text,
    load_sample_texts,
)


def make_benchmark_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "item_id bigint, text string")


def find_contaminated_positions(
    doc_words: list[str], item_words: list[str]
) -> set[int]:
    """Return word positions in document 13-grams within two substitutions of an item 13-gram."""
    return {
        position
        for i in range(len(doc_words) - 12)
        for j in range(len(item_words) - 12)
        if sum(a != b for a, b in zip(doc_words[i : i + 13], item_words[j : j + 13]))
        <= 2
        for position in range(i, i + 13)
    }


@pytest.mark.parametrize("shuffled", [False, True])
def test_overlaps_with_substitutions_match_brute_force(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("every_group_is_heavy")
    rng = random.Random(1)
    items = [generate_words(rng, rng.randint(13, 35)) for _ in range(4)]
    texts = []
    for n in range(150):
        passage = [
            word if rng.random() > n / 400 else "other" for word in rng.choice(items)
        ]
        texts.append(generate_words(rng, n % 4) + passage + generate_words(rng, n % 3))
    docs = documents(spark, map(" ".join, texts))
    benchmark = map(" ".join, items)
    result = index_by_doc_id(
        flag_contamination(docs, make_benchmark_df(spark, benchmark))
    )
    for doc_id, words in enumerate(texts):
        actual = {
            (o.item_id, i) for o in result[doc_id].overlaps for i in range(*o[:2])
        }
        assert actual == {
            (n, i)
            for n, item in enumerate(items)
            for i in find_contaminated_positions(words, item)
        }
        assert result[doc_id].contaminated == bool(actual)
    assert {row.contaminated for row in result.values()} == {False, True}


@pytest.mark.parametrize("max_contexts", [0, 3])
def test_finds_all_overlapping_words_when_seeds_exceed_max_contexts(
    spark, monkeypatch, max_contexts
):
    monkeypatch.setattr(decontamination, "MAX_CONTEXTS", max_contexts)
    rng = random.Random(4)
    prompt = generate_words(rng, 9)
    context_vocab = generate_words(rng, 3)

    def generate_prompt_variant() -> list[str]:
        prefix, suffix = (
            rng.choices(context_vocab, k=rng.randint(0, 5)) for _ in range(2)
        )
        return (
            prefix
            + [word if rng.random() > 0.08 else "other" for word in prompt]
            + suffix
        )

    items = [
        item
        for item in (generate_prompt_variant() for _ in range(30))
        if len(item) >= 13
    ]
    texts = [generate_prompt_variant() for _ in range(300)]
    docs = documents(spark, map(" ".join, texts))
    benchmark = map(" ".join, items)
    result = index_by_doc_id(
        flag_contamination(docs, make_benchmark_df(spark, benchmark))
    )
    for doc_id, words in enumerate(texts):
        actual = {
            (o.item_id, i) for o in result[doc_id].overlaps for i in range(*o[:2])
        }
        expected = {
            (n, i)
            for n, item in enumerate(items)
            for i in find_contaminated_positions(words, item)
        }
        assert actual <= expected and {i for _, i in actual} == {i for _, i in expected}
    assert {row.contaminated for row in result.values()} == {False, True}


def test_shared_prompt_does_not_fan_out_to_every_item(spark):
    rng = random.Random(5)
    prompt = generate_text(rng, 11)
    items = [
        *(f"{prompt} {generate_text(rng, 15)}" for _ in range(200)),
        f"{prompt} briefly",
    ]
    texts = [f"{prompt} {generate_text(rng, 9)}", items[57], items[200], prompt]
    result = index_by_doc_id(
        flag_contamination(documents(spark, texts), make_benchmark_df(spark, items))
    )
    assert result[0].overlaps == [(0, 13, 0)]
    assert result[1].overlaps == [(0, 13, 0), (0, 26, 57)]
    assert result[2].overlaps == [(0, 12, 200)] and not result[3].contaminated


def test_handles_case_punctuation_short_items_and_cjk_text(spark):
    rng = random.Random(2)
    long_item = "É" + generate_text(rng, 15)
    short_item = generate_text(rng, 9)
    cjk_item = "".join(map(chr, range(20000, 20020)))
    texts = [
        f"“{long_item.swapcase().replace(' ', ',\xa0')}”",
        f"before {short_item} after",
        short_item.rsplit(" ", 1)[0],
        "yes it is",
        f"開始{cjk_item}終",
    ]
    benchmark = make_benchmark_df(
        spark, [long_item, short_item, "yes it is", None, "", cjk_item, long_item]
    )
    result = index_by_doc_id(flag_contamination(documents(spark, texts), benchmark))
    overlaps = [result[doc_id].overlaps for doc_id in range(5)]
    assert overlaps == [[(0, 15, 0)], [(1, 10, 1)], [], [], [(2, 22, 5)]]


def test_keeps_edge_case_rows_and_drops_long_text_with_trailing_overlap(spark):
    rng = random.Random(3)
    item = generate_text(rng, 20)
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(rng, 100_000)} {item}", item, item]
    docs = documents(spark, texts, [None, *range(8), 7, 1, None, None])
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, [item]))
    assert clean_docs.columns == docs.columns
    assert sorted((row.text for row in clean_docs.collect()), key=repr) == sorted(
        EDGE_CASE_TEXTS, key=repr
    )
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == len(texts)
    assert (
        flag_contamination(
            documents(spark, []), make_benchmark_df(spark, [item])
        ).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("#######",))


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text) for text in load_sample_texts(sample_dir, "benchmark").values()
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = set(
        index_by_doc_id(
            benchmark_contamination(spark, sample_dir).filter("contaminated")
        )
    )
    assert exact_match_ids and exact_match_ids <= flagged_ids
    for doc_id in flagged_ids - exact_match_ids:
        assert any(
            find_contaminated_positions(texts[doc_id].split(), item.split())
            for item in items
        )
