"""Tests for the learned vector index: partition balance, and recall and scores vs. brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.llm import vector_search
from riskloom.llm.queries import nearest_embeddings
from riskloom.llm.router import partition_graph, normalise_vectors, build_knn_graph
from riskloom.llm.vector_search import VectorIndex
from riskloom.session import create_local_df


def make_vectors_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    return centres[rng.integers(40, size=count)] + 0.2 * rng.normal(size=(count, 16))


def recall(found, points: np.ndarray, k: int) -> float:
    """Check result ordering and scores, then return recall@k against a brute-force search."""
    hits = []
    for query_id, rows in found.sort_values("rank").groupby("query_id"):
        scores = (points * points[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert rows.score.to_numpy() == pytest.approx(scores[rows.vec_id], abs=1e-12)
        assert sorted(zip(-rows.score, rows.vec_id)) == list(
            zip(-rows.score, rows.vec_id)
        )
        hits += np.isin(np.argsort(-scores, kind="stable")[:k], rows.vec_id).tolist()
    return float(np.mean(hits))


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = normalise_vectors(generate_clustered_vectors(1600))
    graph = build_knn_graph(points)
    partition_ids = partition_graph(graph, points, 8, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= 1.05 * 200
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_search_probes_few_partitions_for_clustered_vectors(spark):
    points = normalise_vectors(generate_clustered_vectors(3000))
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    index = VectorIndex.build(vectors, sample_rows=1000)
    results = index.search(
        vectors.where("vec_id % 10 = 0"), 10, trial_queries=60
    ).toPandas()
    assert index.rows.count() == 3000 and results.query_id.nunique() == 300
    assert recall(results, points, 10) >= 0.9
    assert results.probes.max() <= index.rows.select("part").distinct().count() / 4


def test_partition_size_is_bounded_beyond_single_router_capacity(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    points = normalise_vectors(generate_clustered_vectors(6000))
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    VectorIndex.build(vectors, sample_rows=200).save(str(tmp_path / "index"))
    index = VectorIndex.load(spark, str(tmp_path / "index"))
    indexed_rows = index.rows.toPandas()
    partition_sizes = indexed_rows.part.value_counts()
    assert sorted(indexed_rows.vec_id) == list(range(6000))
    assert len(partition_sizes) > 100 and partition_sizes.max() <= 100
    results = index.search(
        vectors.where("vec_id % 10 = 0"), 10, trial_queries=100
    ).toPandas()
    assert results.query_id.nunique() == 600 and recall(results, points, 10) >= 0.9
    assert results.probes.max() <= len(partition_sizes) / 10


def test_recall_with_duplicate_vectors_varying_norms_and_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    points = generate_clustered_vectors(900) * np.random.default_rng(2).uniform(
        0.5, 2, size=(900, 1)
    )
    points[::3] = points[0]
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    results = (
        VectorIndex.build(vectors).search(vectors.where("vec_id % 5 = 0"), 8).toPandas()
    )
    assert results.query_id.nunique() == 180 and recall(results, points, 8) >= 0.9


def test_search_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = make_vectors_df(spark, [*enumerate(invalid, 10), *valid]).selectExpr(
        "*", "0 as part"
    )
    results = (
        VectorIndex.build(vectors)
        .search(vectors, 20)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row[:4] for row in results] == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 3, 4.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 4.0),
        (3, 2, 1, 2.0),
    ]


def test_search_is_empty_for_empty_inputs_or_single_vector(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(0, [1.0])])
    assert VectorIndex.build(empty_df).search(single_df, 3).count() == 0
    index = VectorIndex.build(single_df)
    assert index.search(empty_df, 3).count() == index.search(single_df, 3).count() == 0


def test_recall_on_sample_data(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    results = nearest_embeddings(spark, sample_dir).toPandas()
    assert set(results.query_id) == set(range(0, len(embeddings), 20))
    assert recall(results, np.array(embeddings["embedding"].to_pylist()), 20) >= 0.9
