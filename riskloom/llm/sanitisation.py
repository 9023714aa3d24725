"""Detect and redact PII and the terms that disclose it, using only DataFrame operations.

Regular expressions match the protected entities: e-mail and IP addresses, card and phone numbers.
Masking them is not enough if a name that always co-occurs with one remains. Each term t is
therefore scored against each entity c, as pointwise mutual information over information content:

    disclosure(t, c) = log(p(c | t) / p(c)) / -log p(c)

The score is 0 for an independent term and 1 for one that determines the entity. p(c) is the
fraction of documents that mention c, and p(c | t) is the fraction of documents containing t in
which both occur, with t anywhere in the text except as part of c itself.
"""

import operator
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_add,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.bloom import apply_bloom_filter
from riskloom.llm.expressions import let, matches, prefix_scan, with_text_slicer
from riskloom.llm.tables import (
    doc_key,
    stored,
    materialise_with_shuffle_cleanup,
    valid_utf8_text,
    join_findings,
)
from riskloom.operators.reshape import union_by_name

TERM_KIND = "term"
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
EMAIL_LOCAL_CHARACTER = "[A-Za-z0-9._%+-]"
OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class EntityType(NamedTuple):
    """An entity type with a regex and optional validator. Every match contains one of ``signs``."""

    name: str
    pattern: str
    signs: str
    valid: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return value.rlike(rf"^{OCTET_PATTERN}(\.{OCTET_PATTERN}){{3}}$")


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    def is_valid_number(digits: Column) -> Column:
        weighted_digits = transform(split(reverse(digits), ""), apply_luhn_weight)
        passes_luhn = aggregate(weighted_digits, lit(0), try_add) % 10 == 0
        return when(length(digits).between(14, 19), passes_luhn).otherwise(False)

    return let(_extract_digits(value), is_valid_number)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# Possessive quantifiers and look-behinds keep matching linear and avoid stack overflow on long runs.
ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{EMAIL_LOCAL_CHARACTER})){EMAIL_LOCAL_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        string.digits,
        _is_ip_address,
    ),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", string.digits, _is_card),
    EntityType("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone),
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Disclosure thresholds at which a term is generalised to a placeholder or removed.

    A term and an entity must co-occur in at least ``min_contexts`` distinct texts, or lie within
    ``context_chars`` of each other in as many differently worded contexts. Otherwise every rare
    word in a document with an entity, duplicated or not, would appear to determine that entity.
    """

    generalise_at: float = 0.95
    remove_at: float = 1.0
    context_chars: int = 120
    min_contexts: int = 3
    kinds: tuple[EntityType, ...] = ENTITY_TYPES


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, redacted ``spans`` and ``sanitised`` text.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a
    ``replacement``. Spans are sorted by start, then by the policy's entity type order, with
    sensitive terms last as kind "term". Entities of different types may overlap; a term within an
    entity has no span of its own. A null text is treated as empty and has no spans.
    """
    mentions, occurrences, sensitive_terms = _analyse_disclosure(docs, policy)
    word = col("word")
    placeholder = (
        when(col("disclosure") >= policy.remove_at, "")
        .when(word.rlike(r"\p{N}"), "[NUMBER]")
        .when(word.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    hit = struct("word_no", placeholder.alias("replacement")).alias("hit")
    hits = occurrences.join(sensitive_terms, "term").select("doc", hit)
    findings = (
        union_by_name(mentions.select("doc", "span"), hits)
        .groupBy("doc")
        .agg(collect_set("span").alias("entities"), collect_set("hit").alias("hits"))
    )
    text = col("text")
    term_spans = _find_term_spans(col("text"), col("hits"), len(policy.kinds))
    all_spans = sort_array(concat(coalesce("entities", array()), term_spans))
    return (
        join_findings(docs.select(doc_key(), valid_utf8_text()), findings, "left")
        .withColumn("spans", let(all_spans, _drop_covered_terms))
        .select(
            "doc.doc_id", "spans", _redact_spans(text, col("spans")).alias("sanitised")
        )
    )


def find_sensitive_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each lower-cased ``term`` whose maximum ``disclosure`` meets a policy threshold."""
    return _analyse_disclosure(docs, policy)[2]


def _analyse_disclosure(
    docs: DataFrame, policy: SanitisationPolicy
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return entity mentions, all occurrences of candidate terms, and the sensitive terms.

    A term's frequency among documents with an entity is a lower bound on its document frequency.
    This gives an upper bound on its disclosure, which prunes common words before they are paired
    with entities or searched for in the full corpus.
    """
    texts = docs.select(
        doc_key(), valid_utf8_text(), monotonically_increasing_id().alias("row")
    )
    mentions = stored(
        texts.select("doc", "row", inline(_extract_mentions(policy))), "mentions"
    )
    num_docs = docs.count()
    threshold = min(policy.generalise_at, policy.remove_at)
    nearby_terms = mentions.select(
        "entity", xxhash64("near").alias("wording"), explode("near")
    )
    nearby_pairs = nearby_terms.groupBy("entity", col("col").alias("term"))
    nearby_pairs = nearby_pairs.agg(
        (count_distinct("wording") >= policy.min_contexts).alias("reworded")
    )
    collocations = materialise_with_shuffle_cleanup(
        nearby_pairs.filter("reworded"), "reworded"
    )

    def count_with_min_support(
        df: DataFrame, group_cols: list[str], count_col: str
    ) -> DataFrame:
        counts = df.groupBy(*group_cols).agg(
            F.sum("copies").alias(count_col), count("*").alias("contexts")
        )
        join_keys = [key for key in group_cols if key in collocations.columns]
        counts = counts.join(
            collocations.select(*join_keys, "reworded").distinct(), join_keys, "left"
        )
        supported = counts.filter(
            (col("contexts") >= policy.min_contexts) | col("reworded")
        )
        return materialise_with_shuffle_cleanup(
            supported.select(*group_cols, count_col), "supported"
        )

    def compute_disclosure(cooccurrence_count: Column) -> Column:
        information_content = log(num_docs / col("with_entity"))
        return 1 - try_divide(
            log(col("with_term") / cooccurrence_count), information_content
        )

    context_mentions = mentions.withColumn("context", col("doc.version"))
    context_entities = stored(
        context_mentions.groupBy("context", "entity").agg(_count_copies()),
        "entity-contexts",
    )
    context_entities = stored(
        context_entities.join(
            count_with_min_support(context_entities, ["entity"], "with_entity"),
            "entity",
        ),
        "entities",
    )
    context_terms = _extract_context_terms(
        texts.drop("row"),
        context_mentions.join(context_entities, "context", "left_semi"),
    )
    lower_bound_counts = count_with_min_support(context_terms, ["term"], "with_term")
    cooccurrences = (
        context_terms.join(lower_bound_counts, "term")
        .join(context_entities.drop("copies"), "context")
        .filter(~col("entity").eqNullSafe(col("part_of")))
        .filter(compute_disclosure(least("with_term", "with_entity")) >= threshold)
    )
    pair_counts = count_with_min_support(
        cooccurrences, ["entity", "with_entity", "term"], "together"
    )

    def select_terms_by_disclosure(counts: DataFrame) -> DataFrame:
        scored_pairs = pair_counts.join(counts, "term").withColumn(
            "disclosure", compute_disclosure(col("together"))
        )
        flagged_terms = scored_pairs.filter(col("disclosure") >= threshold).select(
            "term", "disclosure"
        )
        grouped_terms = stored(flagged_terms, "disclosures").groupBy("term")
        return stored(
            grouped_terms.agg(F.max("disclosure").alias("disclosure")), "terms"
        )

    candidate_terms = select_terms_by_disclosure(lower_bound_counts).select("term")
    words = texts.select(
        "doc", "row", posexplode(_split_words(col("text"))).alias("word_no", "word")
    )
    words = words.filter(col("word") != "").withColumn("term", _term(col("word")))
    occurrences = apply_bloom_filter(words, candidate_terms, "term").join(
        candidate_terms, "term"
    )
    occurrences = stored(occurrences, "occurrences")
    term_counts = occurrences.groupBy("term").agg(
        count_distinct("row").alias("with_term")
    )
    return (
        mentions,
        occurrences,
        select_terms_by_disclosure(stored(term_counts, "term-counts")),
    )


def _count_copies() -> Column:
    return count_distinct("row").alias("copies")


def _extract_context_terms(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return every ``term`` of each distinct text (``context``) with a mention, and its ``copies``.

    If a term occurs only inside a single entity in that text, ``part_of`` holds that entity.
    """
    spans = mentions.groupBy("context", "span", "entity").agg(
        F.min("doc").alias("doc"), _count_copies()
    )
    sorted_mentions = sort_array(collect_list(struct("span", "entity"))).alias(
        "mentions"
    )
    contexts = stored(
        spans.groupBy("context", "doc", "copies").agg(sorted_mentions), "contexts"
    )
    text = col("text")
    mentions_col = col("mentions")

    def build_term_group(fragment: Column, entity: Column) -> Column:
        return struct(
            _extract_distinct_terms(_split_words(fragment)).alias("terms"),
            entity.alias("entity"),
        )

    def extract_entity_terms(slice_text: Callable[..., Column]) -> Column:
        return transform(
            mentions_col,
            lambda m: build_term_group(slice_text(m.span.start, m.span.end), m.entity),
        )

    blank_spans = transform(
        mentions_col, lambda m: m.span.withField("replacement", lit(" "))
    )
    non_entity_terms = build_term_group(
        _redact_spans(text, blank_spans), lit(None).cast("long")
    )
    term_groups = concat(
        with_text_slicer(text, extract_entity_terms), array(non_entity_terms)
    )
    in_single_entity = (count("entity") == count("*")) & (
        F.min("entity") == F.max("entity")
    )
    terms = (
        join_findings(apply_bloom_filter(texts, contexts, "doc"), contexts)
        .select("context", "copies", inline(term_groups))
        .select("context", "copies", "entity", explode("terms").alias("term"))
        .groupBy("context", "copies", "term")
        .agg(when(in_single_entity, F.min("entity")).alias("part_of"))
    )
    return materialise_with_shuffle_cleanup(terms, "context-terms")


def _split_words(text: Column) -> Column:
    """Split on every non-word character, so offsets can be recovered by summing token lengths."""
    return split(text, f"[^{WORD_CHARACTERS}]")


def _term(word: Column) -> Column:
    return lower(word)


def _extract_distinct_terms(words: Column) -> Column:
    return array_distinct(transform(array_remove(words, ""), _term))


def _find_term_spans(text: Column, hits: Column, sort_order: int) -> Column:
    """Convert the word indices in ``hits`` to character spans."""

    def build_spans(word_offsets: Column) -> Column:
        def hit_to_span(hit: Column) -> Column:
            start = word_offsets[hit["word_no"]]
            next_start = word_offsets[hit["word_no"] + 1]
            return _build_span(
                start, sort_order, next_start - 1, TERM_KIND, hit["replacement"]
            )

        return transform(hits, hit_to_span)

    offset_deltas = transform(_split_words(text), lambda word: length(word) + 1)
    spans = let(array_prepend(prefix_scan(offset_deltas), 0), build_spans)
    return when(size(hits) > 0, spans).otherwise(array())


def _build_span(
    start: Column, sort_order: int, end: Column, kind: str, replacement: Column
) -> Column:
    return struct(
        start.alias("start"),
        lit(sort_order).alias("order"),
        end.alias("end"),
        lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def _find_entity_spans(text: Column, policy: SanitisationPolicy) -> Column:
    def find_spans_for_type(sort_order: int, entity_type: EntityType) -> Column:
        regex_matches = matches(text, entity_type.pattern)
        placeholder = lit(f"[{entity_type.name.upper()}]")
        if entity_type.valid:
            regex_matches = F.filter(
                regex_matches, lambda match: entity_type.valid(match["value"])
            )
        spans = transform(
            regex_matches,
            lambda m: _build_span(
                m["start"], sort_order, m["end"], entity_type.name, placeholder
            ),
        )
        return apply_prefilter(entity_type.signs, spans)

    def apply_prefilter(trigger_chars: str, spans: Column) -> Column:
        # Checking for a few characters is far cheaper than running a regex, and rules out most texts.
        has_trigger = reduce(
            operator.or_, map(text.contains, sorted(set(trigger_chars)))
        )
        return when(has_trigger, spans).otherwise(array())

    all_spans = concat(
        *(
            find_spans_for_type(sort_order, entity_type)
            for sort_order, entity_type in enumerate(policy.kinds)
        )
    )
    return apply_prefilter(
        "".join(entity_type.signs for entity_type in policy.kinds), all_spans
    )


def _extract_mentions(policy: SanitisationPolicy) -> Column:
    """Extract each ``span``, its ``entity`` hash (ignoring case and separators) and nearby terms."""
    text = col("text")
    window_chars = policy.context_chars + 1

    def build_mention(span: Column, slice_text: Callable[..., Column]) -> Column:
        # Shift offsets for the padding, and drop the outermost context words, which may be truncated.
        start = span["start"] + window_chars
        end = span["end"] + window_chars
        words_before = F.filter(
            _split_words(slice_text(start - window_chars, start)), lambda _, i: i > 0
        )
        words_after = F.filter(
            reverse(_split_words(slice_text(end, end + window_chars))),
            lambda _, i: i > 0,
        )
        normalised_value = lower(regexp_replace(slice_text(start, end), "[ ()-]", ""))
        return struct(
            span.alias("span"),
            xxhash64(span["kind"], normalised_value).alias("entity"),
            _extract_distinct_terms(concat(words_before, words_after)).alias("near"),
        )

    def build_mentions(spans: Column) -> Column:
        padded_text = concat(lit(" " * window_chars), text, lit(" "))
        mentions = with_text_slicer(
            padded_text,
            lambda slice_text: transform(spans, lambda s: build_mention(s, slice_text)),
        )
        return when(size(spans) > 0, mentions)

    return let(_find_entity_spans(text, policy), build_mentions)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each span, then the overall maximum."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _drop_covered_terms(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != TERM_KIND) | (span["end"] > max_ends[i]),
        )

    return transform(
        let(_running_max_end(spans), filter_spans),
        lambda span: span.dropFields("order"),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(slice_text: Callable[..., Column]) -> Column:
        def build_fragment(span: Column, prev_end: Column) -> Column:
            redacted = concat(slice_text(prev_end, span["start"]), span["replacement"])
            trailing_text = when(span.isNull(), slice_text(prev_end, length(text)))
            return trailing_text.when(span["start"] >= prev_end, redacted)

        return array_join(zip_with(spans, _running_max_end(spans), build_fragment), "")

    return when(size(spans) == 0, text).otherwise(
        with_text_slicer(text, build_redacted_text)
    )
