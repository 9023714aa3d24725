"""Tests that sharding writes each row once, to balanced shards, in a reproducible random order."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.llm.queries import shuffled_shards
from riskloom.llm.sharding import fisher_yates, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    load_sample_texts,
)


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def order(sharded_df) -> list[int]:
    return [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]


def test_fisher_yates_permutations_are_uniform():
    counts = Counter(tuple(fisher_yates(3, 5, bucket)) for bucket in range(6000))
    assert len(counts) == 6 and all(880 < count < 1120 for count in counts.values())


def test_row_order_is_random_and_depends_only_on_seed(spark, tmp_path):
    docs = documents(spark, ["copy"] * 400 + [f"text {n}" for n in range(603)])
    sharded_df = write_shards(docs, tmp_path / "a", 7, seed=1, bucket_bytes=500)
    assert_shards_balanced_and_contiguous(sharded_df.collect(), 7)
    ids = order(sharded_df)
    assert sorted(ids) == list(range(1003))
    assert abs(np.corrcoef(ids, range(1003))[0, 1]) < 0.1
    assert order(write_shards(docs.repartition(5), tmp_path / "b", 7, 1, 500)) == ids
    assert order(write_shards(docs, tmp_path / "c", 7, 2, 500)) != ids


@pytest.mark.parametrize("hot", [False, True])
def test_writes_edge_case_rows_with_all_columns(spark, tmp_path, request, hot):
    if hot:
        request.getfixturevalue("every_group_is_heavy")
    texts = [*EDGE_CASE_TEXTS, "long " * 400_000]
    ids = [None] * 5 + [1, 2, 3, 4, 4, 5]
    docs = documents(spark, texts, ids).withColumnRenamed("key", "slot")
    sharded_df = write_shards(docs, tmp_path / "shards", 3)
    rows = sharded_df.collect()
    assert_shards_balanced_and_contiguous(rows, 3)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(zip(ids, texts))
    assert sharded_df.columns == [*docs.columns, "shard"]
    assert {row["a.b"] for row in rows} == {row.bucket for row in rows} == {"extra"}


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    assert_shards_balanced_and_contiguous(
        write_shards(documents(spark, "abc"), tmp_path / "a", 8).collect(), 8
    )
    assert write_shards(documents(spark, []), tmp_path / "b", 8).count() == 0


def test_manifest_matches_shard_files(spark, tiny_dir, tmp_path):
    manifest = index_by_doc_id(
        shuffled_shards(spark, tiny_dir, str(tmp_path / "shards"))
    )
    assert_shards_balanced_and_contiguous(manifest.values(), 40)
    for doc_id, text in load_sample_texts(tiny_dir).items():
        assert manifest[doc_id][1:4] == (
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
            "rows",
        )
    for row in pq.read_table(tmp_path / "shards").to_pylist():
        assert manifest[row["doc_id"]][4:] == (row["shard"], row["slot"], None)
