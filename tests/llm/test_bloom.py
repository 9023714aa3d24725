"""Test that Bloom filters have no false negatives (even if saturated) and few false positives."""

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from riskloom.llm import bloom


@pytest.mark.parametrize("words, most", [(1 << 20, 1010), (4, 50_000)])
def test_apply_bloom_filter_keeps_all_matches(spark, monkeypatch, words, most):
    monkeypatch.setattr(bloom, "TABLE_WORDS", words)
    filtered_df = bloom.apply_bloom_filter(spark.range(50_000), spark.range(1000), "id")
    assert (
        filtered_df.filter("id < 1000").count() == 1000 and filtered_df.count() <= most
    )


def test_might_contain_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(50_000).withColumn("hash", xxhash64("id"))
    bloom_filter = bloom.build_bloom_filter(hashes.filter("id < 1000"), "hash")
    match_mask = bloom.might_contain(
        bloom_filter, hashes.toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert match_mask[:1000].all() and match_mask.sum() <= 1010
