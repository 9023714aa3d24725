"""Tests for PII spans against Python regexes, and disclosure scores against hand-computed values.

All addresses, numbers and names in these tests are synthetic.
"""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest

from riskloom.llm.queries import personal_data
from riskloom.llm.sanitisation import SanitisationPolicy, find_sensitive_terms, sanitise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_text,
    load_sample_texts,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_valid_card_number(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def entities(row) -> list[tuple[str, int, int]]:
    return [
        (span.kind, span.start, span.end) for span in row.spans if span.kind != "term"
    ]


def test_entities_in_random_fragments_match_reference(spark):
    rng = random.Random(1)
    fragments = "a@b.c _ @ . .. - + +1 ( ) 0 00255 256 1.2 .3.4 4111111111111111 555-0100 é 🧿 x"
    fragments = [
        *fragments.split(),
        " ",
        " ",
        "\n",
        "﻿",
        "4111 1111 ",
        "1111-1111",
        "10.0.0.1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    actual = index_by_doc_id(sanitise(documents(spark, texts + EDGE_CASE_TEXTS)))
    for doc_id, text in enumerate(texts + EDGE_CASE_TEXTS):
        assert entities(actual[doc_id]) == reference_pii_spans(text), text
    assert {kind for row in actual.values() for kind, *_ in entities(row)} == set(
        REFERENCE_PII_RULES
    )


def test_overlapping_entities_are_masked_once(spark):
    texts = [
        "﻿🧿 a.10.0.0.1@example.org, +1 (202) 555-0100;﻿4111-1111-1111-1111 é",
        None,
    ]
    actual = index_by_doc_id(sanitise(documents(spark, texts)))
    assert actual[0].sanitised == "﻿🧿 [EMAIL], [PHONE];﻿[CARD] é"
    assert actual[1][1:] == ([], "")


def test_handles_long_character_runs_and_many_entities(spark):
    runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "x@" + "a." * 100_000 + "z",
    ]
    emails_text = " ".join(f"é user{n}@example.org" for n in range(5000))
    actual = index_by_doc_id(sanitise(documents(spark, [*runs, emails_text])))
    assert [entities(actual[n]) for n in range(4)] == [
        [],
        [],
        [],
        [("email", 0, len(runs[3]))],
    ]
    assert entities(actual[4]) == reference_pii_spans(emails_text)


def make_pii_cooccurrence_corpus() -> list[str]:
    """Build a corpus where a name always co-occurs with an email, and a village 4 times out of 5."""
    rng = random.Random(2)
    texts = [
        f"the {generate_text(rng, 1)} Zorvane of quillby: z@example.org"
        for _ in range(4)
    ]
    texts += ["the road to quillby", *["copied note from c@example.org"] * 5]
    return texts + [f"the {generate_text(rng, 6)} of" for _ in range(90)]


def test_disclosure_is_pmi_divided_by_information_content(spark):
    actual = find_sensitive_terms(
        documents(spark, make_pii_cooccurrence_corpus()),
        SanitisationPolicy(generalise_at=0.5),
    )
    village_disclosure = math.log((4 / 5) / (4 / 100)) / -math.log(4 / 100)
    assert dict(actual.collect()) == pytest.approx(
        {"zorvane": 1.0, "quillby": village_disclosure}
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_sensitive_terms_are_removed_or_generalised_in_all_documents(
    spark, request, shuffled
):
    if shuffled:
        request.getfixturevalue("every_group_is_heavy")
    texts = make_pii_cooccurrence_corpus()
    actual = index_by_doc_id(
        sanitise(documents(spark, texts), SanitisationPolicy(generalise_at=0.9))
    )
    assert actual[0].sanitised == texts[0].split("Zorvane")[0] + " of [WORD]: [EMAIL]"
    assert actual[4].spans == [(12, 19, "term", "[WORD]")]
    assert actual[5].sanitised == "copied note from [EMAIL]"
    assert all(actual[n].sanitised == texts[n] for n in range(10, 100))


def test_redacts_names_in_repeated_passages_and_distant_headings(spark):
    rng, filler = random.Random(3), "and so on " * 30
    passage = f"{filler}ask Zorvane at z@example.org {filler}"
    texts = [f"{generate_text(rng, 3)} {passage}" for _ in range(3)]
    texts += [
        f"Quillby\n{filler}{generate_text(rng, 3)}\nq@example.org" for _ in range(3)
    ]
    texts += [f"ask at {filler}{generate_text(rng, 3)}" for _ in range(30)]
    actual = index_by_doc_id(sanitise(documents(spark, texts)))
    expected = [
        re.sub(r"\S+@\S+", "[EMAIL]", re.sub("Zorvane|Quillby", "", text))
        for text in texts
    ]
    assert [actual[n].sanitised for n in range(len(texts))] == expected


def test_detects_name_from_distinct_contexts_in_one_document(spark):
    filler = "and so on " * 30
    text = filler.join(
        f"{verb} Zorvane z@example.org " for verb in ("ask", "tell", "thank")
    )
    actual = find_sensitive_terms(documents(spark, [text, *[filler] * 9]))
    assert dict(actual.collect()) == {"zorvane": 1.0}


def test_disclosure_scores_match_brute_force_over_entity_term_pairs(spark):
    rng = random.Random(4)
    names = generate_text(rng, 80).split()
    addresses = [f"{name}@example.org" for name in names[:40]]
    texts = [" ".join(rng.sample(names + addresses, k=7)) for _ in range(200)]
    texts += texts[:30]
    doc_freq = Counter(term for text in texts for term in set(re.findall(r"\w+", text)))
    expected = {}
    for address, term in product(addresses, doc_freq):
        entity_texts = [text for text in texts if address in text.split()]
        cooccurrences = [
            text
            for text in entity_texts
            if term in re.findall(r"\w+", text.replace(address, ""))
        ]
        if len(set(cooccurrences)) >= 3:
            prior = len(entity_texts) / len(texts)
            disclosure = math.log(
                len(cooccurrences) / doc_freq[term] / prior
            ) / -math.log(prior)
            if disclosure >= expected.get(term, 0.4):
                expected[term] = disclosure
    actual = find_sensitive_terms(
        documents(spark, texts), SanitisationPolicy(generalise_at=0.4)
    )
    assert len(expected) > 10 and dict(actual.collect()) == pytest.approx(expected)


def test_handles_null_doc_ids_duplicate_rows_and_empty_input(spark):
    rows = sanitise(documents(spark, ["at 10.0.0.1"] * 3, [None, 1, 1])).collect()
    assert [row.sanitised for row in rows] == ["at [IP]"] * 3
    assert sanitise(documents(spark, [])).count() == 0


def test_sample_digests_match_reference(spark, sample_dir):
    actual = index_by_doc_id(personal_data(spark, sample_dir))
    for doc_id, text in load_sample_texts(sample_dir).items():
        spans = reference_pii_spans(text)
        serialised = [":".join(map(str, span)) for span in spans]
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        assert actual[doc_id][:6] == (
            doc_id,
            *counts,
            sha256(",".join(serialised).encode()).hexdigest(),
        )
        assert set(serialised) <= set(actual[doc_id].spans.split(","))
