"""Remove boilerplate lines with a log-template parse tree, using only DataFrame operations.

The tree has a fixed depth. Tokens containing digits are masked, and each line is routed to a leaf
by its token count and leading tokens. Within a leaf, a line is assigned to the template of a
representative line (the ``founder`` column) if enough of their tokens match, and the differing
positions become variable fields. Lines are dropped when their template recurs in enough documents.

A sequential parser uses a template's first line as its representative. Here the lines of a leaf
are ranked by frequency instead, so the result is independent of input order. It is equivalent to
parsing in rank order: a line is assigned to the highest-ranked representative it matches, or
becomes a representative if there is none.

Lines are identified by 64-bit hashes. Line text is shuffled only for leaves with multiple lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    log2,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from riskloom.llm.expressions import let
from riskloom.llm.tables import (
    doc_key,
    pack_records,
    materialise_with_shuffle_cleanup,
    unpack_records,
    join_findings,
)
from riskloom.operators.reshape import union_by_name

WILDCARD = "<*>"

# Initial number of candidate representatives per blocking key, and the multiplier applied on each
# later iteration. Affects performance only, not the result.
CANDIDATE_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class TemplateTreeSettings:
    """Settings for the template parse tree.

    Lines are routed by their first ``leading_tokens`` tokens, and ``similarity`` is the minimum
    similarity between a line and its representative. A template is recurring if it appears in at
    least ``min_documents`` distinct documents.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 5


def drop_recurring_lines(
    docs: DataFrame,
    settings: TemplateTreeSettings = TemplateTreeSettings(),
    keep_first: bool = False,
    count_column: str | None = "n_dropped",
) -> DataFrame:
    """Remove lines of recurring templates from each row's ``text`` and count the removed lines.

    Text is split on line feeds, and blank lines are always kept. A null text stays null, and a
    text with every line removed becomes empty. Repeats within a document and duplicate rows count
    as one document. With ``keep_first``, each template's lines are kept in the document with the
    smallest id, so heavily duplicated text is not removed entirely.
    """
    lines, _ = _parse_templates(docs, settings)
    lines_to_drop = lines.join(_filter_recurring(lines, settings), "template")
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            ~col("doc.doc_id").eqNullSafe(col("first_id"))
        )
    dropped_by_doc = lines_to_drop.groupBy("doc").agg(
        collect_set("line_no").alias("dropped")
    )

    def rebuild_text(text_lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), size(text_lines) - 1), "dropped")
        return array_join(
            transform(kept_line_nos, lambda line_no: text_lines[line_no]), "\n"
        )

    text = col("record.text")
    unchanged = col("dropped").isNull()
    outputs = {
        "text": when(unchanged, text).otherwise(let(split(text, "\n"), rebuild_text))
    }
    if count_column:
        outputs[count_column] = when(unchanged, 0).otherwise(size("dropped"))
    dropped_by_doc = materialise_with_shuffle_cleanup(dropped_by_doc, "dropped-lines")
    return unpack_records(
        join_findings(pack_records(docs), dropped_by_doc, "left"), outputs
    )


def find_recurring_templates(
    docs: DataFrame, settings: TemplateTreeSettings = TemplateTreeSettings()
) -> DataFrame:
    """Return each recurring ``template`` as text, with <*> for fields, and its ``n_documents``."""
    lines, members = _parse_templates(docs, settings)
    fields = members.select("template", explode("fields").alias("field")).groupBy(
        "template"
    )
    fields = fields.agg(collect_set("field").alias("fields"))
    examples = lines.join(_filter_recurring(lines, settings), "template").groupBy(
        "template", "n_documents"
    )
    template_tokens = transform(
        "tokens",
        lambda token, i: when(array_contains("fields", i), WILDCARD).otherwise(token),
    )
    return (
        _with_tokens(examples.agg(_first_occurrence()), docs)
        .join(fields, "template", "left")
        .select(array_join(template_tokens, " ").alias("template"), "n_documents")
    )


def _mask_line(line: Column) -> Column:
    """Normalise whitespace, and mask tokens containing digits unless no letters would remain."""

    def mask_numeric_tokens(unmasked: Column) -> Column:
        masked = regexp_replace(unmasked, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)
        return let(
            masked, lambda text: when(text.rlike(r"\p{L}"), text).otherwise(unmasked)
        )

    is_clean = ~(line.contains("  ") | line.rlike(r"[0-9\t\x0B\f\r]"))
    normalised = let(trim(regexp_replace(line, r"\s+", " ")), mask_numeric_tokens)
    return when(is_clean, trim(line)).otherwise(normalised)


def _parse_templates(
    docs: DataFrame, settings: TemplateTreeSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each line's ``template``, and the variable ``fields`` each member line contributes."""
    text = col("masked")
    n_tokens = octet_length(text) - octet_length(replace(text, lit(" "))) + 1
    lines = (
        docs.select(doc_key(), "text")
        .select("doc", posexplode(transform(split("text", "\n"), _mask_line)))
        .toDF("doc", "line_no", "masked")
        .filter(text != "")
        .select(
            "doc",
            "line_no",
            xxhash64(
                n_tokens, substring_index(text, " ", settings.leading_tokens)
            ).alias("leaf"),
            xxhash64(text).alias("form"),
        )
    )
    lines = materialise_with_shuffle_cleanup(lines, "lines")
    members = materialise_with_shuffle_cleanup(
        _assign_to_representatives(
            _rank_line_variants(lines, docs, settings), settings
        ),
        "members",
    )
    template = coalesce("template", "form").alias("template")
    return (
        lines.join(members, "form", "left").select("doc", "line_no", template),
        members,
    )


def _rank_line_variants(
    lines: DataFrame, docs: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    """Rank the distinct lines in leaves where clustering could produce a recurring template."""
    is_eligible = (count("*") >= settings.min_documents) & (
        F.min("form") != F.max("form")
    )
    leaves = (
        lines.groupBy("leaf").agg(is_eligible.alias("worthwhile")).filter("worthwhile")
    )
    # Pack into one sort key: the line's log2 frequency (descending), then its hash.
    log_frequency = log2(count("*")).cast("long")
    rank = shiftleft(63 - log_frequency, 57).bitwiseOR(shiftrightunsigned("form", 7))
    variants = lines.join(
        materialise_with_shuffle_cleanup(leaves, "leaves"), "leaf", "left_semi"
    ).groupBy("form")
    variants = variants.agg(
        F.min("leaf").alias("leaf"), rank.alias("rank"), _first_occurrence()
    )
    return materialise_with_shuffle_cleanup(_with_tokens(variants, docs), "variants")


def _first_occurrence() -> Column:
    return F.min(struct("doc", "line_no")).alias("example")


def _with_tokens(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace the ``example`` column with the masked ``tokens`` of the line it references."""
    other_cols = [name for name in df.columns if name != "example"]
    examples_by_doc = df.groupBy("example.doc").agg(
        collect_list(struct("example.line_no", *other_cols)).alias("wanted")
    )

    def tokenise_examples(text_lines: Column) -> Column:
        def add_tokens(row: Column) -> Column:
            return row.withField(
                "tokens", split(let(text_lines[row["line_no"]], _mask_line), " ")
            )

        return transform("wanted", add_tokens)

    source_docs = join_findings(
        docs.select(doc_key(), "text"),
        materialise_with_shuffle_cleanup(examples_by_doc, "examples"),
    )
    tokenised = source_docs.select(
        inline(let(split("text", "\n"), tokenise_examples))
    ).drop("line_no")
    return tokenised.dropDuplicates(other_cols)


def _assign_to_representatives(
    variants: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    """Assign each non-representative line to a template, with the positions where it differs."""
    min_overlap = greatest(
        ceil(F.round(size("tokens") * settings.similarity, 6)), lit(1)
    )
    variants = variants.withColumn("needed", min_overlap.cast("int"))
    blocking_keys = materialise_with_shuffle_cleanup(
        _select_blocking_keys(variants), "rare-cells"
    )
    variants = variants.join(
        blocking_keys.select("rank").distinct(), "rank", "left_semi"
    )
    variants = materialise_with_shuffle_cleanup(variants, "comparable")
    representatives = _find_representatives(blocking_keys, variants)
    member_keys, representative_keys = (
        blocking_keys.join(representatives, "rank", how)
        for how in ("left_anti", "left_semi")
    )
    best_match = min_by(struct("template", "fields"), "founder").alias("best")
    return (
        _find_matching_lines(member_keys, representative_keys, variants)
        .groupBy("form")
        .agg(best_match)
        .select("form", "best.*")
    )


def _select_blocking_keys(variants: DataFrame) -> DataFrame:
    """Select ``n_cells`` blocking keys per line, such that matching lines share at least one.

    A key (``cell``) is a hash of leaf, position and token. This uses prefix filtering: if two
    lines share k keys, the rarest shared key is not among the k - 1 most frequent keys of either
    line, so those can be pruned.
    """
    keys = variants.select("leaf", "rank", "needed", posexplode("tokens")).select(
        "rank", "needed", xxhash64("leaf", "pos", "col").alias("cell")
    )
    shared_keys = (
        keys.groupBy("cell").agg(count("*").alias("lines")).filter(col("lines") > 1)
    )
    keys_by_frequency = sort_array(collect_list(struct("lines", "cell")))["cell"]
    return (
        keys.join(
            materialise_with_shuffle_cleanup(shared_keys, "shared-tokens"), "cell"
        )
        .groupBy("rank", "needed")
        .agg(keys_by_frequency.alias("cells"))
        .withColumn("n_cells", size("cells") - col("needed") + 1)
        .filter(col("n_cells") > 0)
        .select(
            "rank",
            "n_cells",
            explode(F.slice("cells", 1, col("n_cells"))).alias("cell"),
        )
    )


def _find_representatives(blocking_keys: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the ``rank`` of every line that matches no higher-ranked representative.

    Each iteration compares the pending lines with the top-k candidates for each of their blocking
    keys. A line in the top k for all its keys has been compared with every line it could match,
    and becomes a representative if it matches no higher-ranked one. It is then resolved, along
    with the lines that match it. The highest-ranked pending line always becomes a representative,
    which guarantees termination.
    """
    results = []
    pending = blocking_keys
    top_k = CANDIDATE_GROWTH_FACTOR
    row_number = F.row_number().over(Window.partitionBy("cell").orderBy("rank"))
    while True:
        candidates = pending.withColumn("place", row_number).filter(
            col("place") <= top_k
        )
        candidates = materialise_with_shuffle_cleanup(candidates, "heads")
        matched = _find_matching_lines(pending, candidates, variants).select(
            "rank", "founder"
        )
        matched = materialise_with_shuffle_cleanup(matched, "matches")
        fully_compared = (
            candidates.groupBy("rank", "n_cells")
            .count()
            .filter(col("count") == col("n_cells"))
        )
        representatives = fully_compared.select("rank").join(
            matched, "rank", "left_anti"
        )
        results.append(
            representatives := materialise_with_shuffle_cleanup(
                representatives, "founders"
            )
        )
        members = matched.join(
            representatives.toDF("founder"), "founder", "left_semi"
        ).select("rank")
        pending = pending.join(
            union_by_name(representatives, members), "rank", "left_anti"
        )
        pending = materialise_with_shuffle_cleanup(pending, "undecided")
        if not (n_pending := pending.count()):
            return union_by_name(*results)
        top_k = min(top_k * CANDIDATE_GROWTH_FACTOR, n_pending)


def _find_matching_lines(
    line_keys: DataFrame, candidate_keys: DataFrame, variants: DataFrame
) -> DataFrame:
    """Pair each line in ``line_keys`` with every higher-ranked match in ``candidate_keys``."""
    pairs = line_keys.join(
        candidate_keys.select("cell", col("rank").alias("founder")), "cell"
    )
    pairs = (
        pairs.filter(col("founder") < col("rank")).select("rank", "founder").distinct()
    )
    candidates = variants.select(
        col("rank").alias("founder"),
        col("form").alias("template"),
        col("tokens").alias("model"),
    )
    mismatches = transform("tokens", lambda token, i: when(token != get("model", i), i))
    return (
        variants.join(pairs, "rank")
        .join(candidates, "founder")
        .withColumn("fields", array_compact(mismatches))
        .filter(size("tokens") - size("fields") >= col("needed"))
        .select("rank", "founder", "form", "template", "fields")
    )


def _filter_recurring(lines: DataFrame, settings: TemplateTreeSettings) -> DataFrame:
    doc_freq = lines.select("template", "doc.*").distinct().groupBy("template")
    doc_freq = doc_freq.agg(
        count("*").alias("n_documents"), F.min("doc_id").alias("first_id")
    )
    recurring = doc_freq.filter(col("n_documents") >= settings.min_documents)
    return materialise_with_shuffle_cleanup(recurring, "recurring")
