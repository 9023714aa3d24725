"""Run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from riskloom.llm import pieces, sanitisation, toxicity
from riskloom.llm.decontamination import flag_contamination
from riskloom.llm.line_templates import drop_recurring_lines
from riskloom.llm.repeats import remove_duplicate_substrings
from riskloom.llm.sharding import record_size, write_shards
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.tables import text_bytes
from riskloom.llm.token_counts import count_tokens, split_lead_and_paragraphs
from riskloom.llm.vector_search import VectorIndex
from riskloom.session import make_run_path
from riskloom.sources.tables import table_path

NUM_SHARDS = 40
QUERY_INTERVAL = 20
NUM_NEIGHBOURS = 20
MIN_REPEAT_BYTES = 400
HOLDOUT_INTERVAL = 5
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % HOLDOUT_INTERVAL == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    return toxicity.train(
        docs, read(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token count, ``ids``, and digests of the ids and decoded text."""
    return pieces.encode(docs, decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_with_digests(read(spark, data_dir)).drop("ids")


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as 40 shuffled shards and return a manifest of the written records."""
    path = output_dir or make_run_path(spark, "shards")
    return write_shards(read(spark, data_dir), path, NUM_SHARDS).select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's lead sentence and in each of its paragraphs."""
    counts = count_tokens(
        read(spark, data_dir), split_lead_and_paragraphs(), "majority"
    )
    return counts.withColumn("n_tokens", col("n_tokens").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_INTERVAL == 0)
    return VectorIndex.build(vectors).search(queries, NUM_NEIGHBOURS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and report the overlapping word spans."""
    flags = flag_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return flags.select(
        "doc_id",
        "contaminated",
        size("overlaps").cast("long").alias("n_overlaps"),
        _format_structs(col("overlaps"), "item_id", "first_word", "end_word").alias(
            "overlaps"
        ),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents from each document's text."""
    return drop_recurring_lines(read(spark, data_dir).select("doc_id", "text"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining text."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(read(spark, data_dir), MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document: email and IP addresses, card and phone numbers, sensitive terms."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    entities = F.filter("spans", lambda span: span["kind"] != sanitisation.TERM_KIND)
    return sanitisation.sanitise(read(spark, data_dir)).select(
        "doc_id",
        *(count_spans(entity_type.name) for entity_type in sanitisation.ENTITY_TYPES),
        sha2(_format_structs(entities, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(col("spans"), "kind", "start", "end").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the spans of its offending sentences."""
    docs = read(spark, data_dir)
    return toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        _format_structs(col("offending"), "start", "end").alias("offending_sentences"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string with colon-separated fields."""

    def format_struct(struct: Column) -> Column:
        return concat_ws(":", *(struct[field] for field in fields))

    return array_join(transform(structs, format_struct), ",")
