"""Helpers for document columns and for materialising intermediate tables in shared storage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from riskloom.session import make_run_path, setting

# Must exactly match the key's type when read back, or joins would cast it and shuffle again.
DOC_KEY_TYPE = "struct<doc_id: bigint, version: bigint>"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def valid_utf8_text() -> Column:
    """Return ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def doc_key() -> Column:
    """Build a join key that identifies a document even if its id is null or not unique."""
    return struct("doc_id", xxhash64("text")).cast(DOC_KEY_TYPE).alias("doc")


def pack_records(docs: DataFrame) -> DataFrame:
    """Add the join key ``doc`` and nest all input columns in ``record`` to avoid name clashes."""
    return docs.select(doc_key(), struct("*").alias("record"))


def unpack_records(
    df: DataFrame, outputs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten ``record`` into columns; ``outputs`` replace same-named columns or are appended."""
    field_names = df.schema["record"].dataType.names
    columns = {name.lower(): col("record")[name].alias(name) for name in field_names}
    columns |= {name: value.alias(name) for name, value in (outputs or {}).items()}
    return df.select(*columns.values())


def join_findings(
    texts: DataFrame, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join texts to findings (one row per ``doc``) with a sort-merge join, regardless of size.

    Findings grow with the corpus and contain highly compressible arrays, so a small size on disk
    does not mean they are safe to broadcast.
    """
    return texts.join(findings.hint("merge"), "doc", how)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialise a DataFrame as a new Parquet table in shared storage and read it back.

    This truncates lineage in a way that survives executor loss. It also makes joins safe: Spark
    knows the size of a materialised table before broadcasting it, and adaptive query execution can
    split a skewed key joined to one, which it cannot do against an unmaterialised aggregate.
    """
    spark = df.sparkSession
    path = make_run_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_with_shuffle_cleanup(df: DataFrame, name: str) -> DataFrame:
    """Call ``stored`` with immediate shuffle file cleanup, for steps that shuffle document text."""
    with setting(df.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        return stored(df, name)
