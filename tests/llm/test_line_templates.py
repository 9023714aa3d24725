"""Tests that boilerplate templates with variable fields are removed and body text is preserved."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from riskloom.llm.line_templates import (
    TemplateTreeSettings,
    drop_recurring_lines,
    find_recurring_templates,
)
from riskloom.llm.queries import boilerplate_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_words,
    generate_text,
    load_sample_texts,
)


def generate_pages(count: int) -> tuple[list[str], list[str]]:
    """Return synthetic pages with boilerplate around two unique lines, and the page bodies."""
    rng, texts, bodies = random.Random(1), [], []
    for n in range(count):
        name, topic, host, location = generate_words(rng, 4)
        bodies.append(f"{generate_text(rng, 12)}\n\nPosted by {generate_text(rng, 5)}")
        lines = [
            f"Posted by {name} in the {topic} forum",
            f"Posted by robots running on {host} today",
            bodies[-1],
            f"  Page {n}\tof  {count * n} \r",
            f"12:{n:02}:07 INFO backup of {location} took {n}s",
        ]
        texts.append("\n".join(lines))
    return texts, bodies


def test_variable_fields_become_wildcards(spark):
    texts, bodies = generate_pages(12)
    docs = documents(spark, texts)
    assert dict(find_recurring_templates(docs).collect()) == {
        "Posted by <*> in the <*> forum": 12,
        "Posted by robots running on <*> today": 12,
        "Page <*> of <*>": 12,
        "<*> INFO backup of <*> took <*>": 12,
    }
    actual = index_by_doc_id(drop_recurring_lines(docs))
    assert [(actual[n].text, actual[n].n_dropped) for n in range(12)] == [
        (body, 4) for body in bodies
    ]


def test_keep_first_preserves_lines_in_first_document(spark):
    texts, bodies = generate_pages(6)
    actual = index_by_doc_id(
        drop_recurring_lines(documents(spark, texts), keep_first=True)
    )
    assert [actual[n].text for n in range(6)] == [texts[0], *bodies[1:]]


def test_line_frequency_counts_distinct_documents(spark):
    texts = [f"in five\nin four\n{n} {n + 1}" for n in range(4)] + ["in five\n7 8"]
    texts += ["only here\n" * 9] + ["a repeated row"] * 6
    actual = drop_recurring_lines(
        documents(spark, texts, [*range(6), *[6] * 6])
    ).collect()
    assert Counter(row.text for row in actual) == Counter(
        t.replace("in five\n", "") for t in texts
    )


def test_lines_cluster_at_similarity_threshold_but_not_below(spark):
    rng = random.Random(2)
    similar = [f"aa bb cc dd ee ff gg {generate_text(rng, 3)}" for _ in range(5)]
    dissimilar = [f"kk ll mm nn oo pp {generate_text(rng, 4)}" for _ in range(5)]
    actual = drop_recurring_lines(
        documents(spark, similar + dissimilar), TemplateTreeSettings(similarity=0.7)
    )
    assert [row.text for row in actual.orderBy("doc_id").collect()] == [
        ""
    ] * 5 + dissimilar


def test_finds_template_when_higher_ranked_lines_cover_its_tokens(spark):
    # Synthetic forum lines.
    rng = random.Random(4)
    posts = [
        f"Posted by {generate_text(rng, 1)} in the {generate_text(rng, 1)} forum"
        for _ in range(8)
    ]
    others = ["Posted by admin in a private thread"] * 2 + [
        "Posted by staff on the help forum"
    ] * 4
    actual = index_by_doc_id(drop_recurring_lines(documents(spark, posts + others)))
    assert [actual[n].text for n in range(10)] == [""] * 8 + others[:2]


def cluster_lines_sequentially(
    ranked_lines: list[str], min_matches: int
) -> dict[str, list[str]]:
    """Group each line under the first matching cluster leader, or start a new cluster."""
    clusters = defaultdict(list)
    for line in ranked_lines:
        for leader in [*clusters, line]:
            matches = [
                a == b for a, b in zip(line.split(), leader.split(), strict=True)
            ]
            if all(matches[:2]) and sum(matches) >= min_matches:
                clusters[leader].append(line)
                break
    return clusters


@pytest.mark.parametrize(
    "letters, similarity, needed", [("abc", 0.6, 6), ("abcdef", 0.7, 7)]
)
def test_overlapping_templates_match_sequential_parser(
    spark, letters, similarity, needed
):
    rng = random.Random(5)
    lines = [
        " ".join(["at", rng.choice("xy"), *rng.choices(letters, k=8)])
        for _ in range(300)
    ]
    texts = [line for line in lines for _ in range(rng.choice([1, 1, 1, 2, 4]))]
    docs = documents(spark, texts)
    counts = Counter(texts)
    hashes = dict(docs.select("text", xxhash64("text")).collect())
    ranked_lines = sorted(
        counts, key=lambda line: (-counts[line].bit_length(), hashes[line] % 2**64)
    )
    expected = []
    for members in cluster_lines_sequentially(ranked_lines, needed).values():
        columns = zip(*map(str.split, members))
        template = " ".join(
            column[0] if len(set(column)) == 1 else "<*>" for column in columns
        )
        expected.append((template, sum(counts[line] for line in members)))
    actual = find_recurring_templates(
        docs, TemplateTreeSettings(similarity=similarity)
    ).collect()
    assert len(actual) > 10
    assert sorted(map(tuple, actual)) == sorted(row for row in expected if row[1] >= 5)


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    body_lines = [generate_text(rng, 3) for _ in range(20_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        "\nfooter\n".join(body_lines),
        generate_text(rng, 100_000),
        *["footer"] * 4,
    ]
    docs = documents(spark, texts, [*range(12), 20, 21, 22, None])
    cleaned_df = drop_recurring_lines(docs)
    actual = index_by_doc_id(cleaned_df)
    assert cleaned_df.columns == [*docs.columns, "n_dropped"]
    assert [actual[n].text for n in range(12)] == [
        *EDGE_CASE_TEXTS,
        "\n".join(body_lines),
        texts[11],
    ]
    assert actual[None].text == "" and actual[None].dropped == "extra"
    assert drop_recurring_lines(documents(spark, [])).count() == 0


def test_removes_frequent_lines_from_sample_with_few_false_positives(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    actual = index_by_doc_id(boilerplate_lines(spark, sample_dir))
    doc_freq = Counter(
        line for text in texts.values() for line in set(text.split("\n"))
    )
    remaining = {line for row in actual.values() for line in row.text.split("\n")}
    frequent = {line for line, count in doc_freq.items() if count >= 5}
    assert frequent and not frequent & remaining
    assert len(doc_freq.keys() - frequent - remaining) < 0.005 * len(doc_freq)
