"""Small synthetic corpora for testing the corpus operators."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.session import create_local_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc record bucket draw key count score spans fingerprint template dropped place position "
    "sections word term row ids first a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "\x00",
    "é漢🧿 ﻿",
    "▁x  y\r\n",
    "same",
    "same",
]


def documents(spark: SparkSession, texts: Iterable[str | None], ids=None) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns to test name collisions."""
    texts = list(texts)
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    docs = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random alphabetic words that are unlikely to repeat."""
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int) -> str:
    return " ".join(generate_words(rng, count))


def load_sample_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    """Load a sample table as a mapping from ID to text."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table["text"].to_pylist()))


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
