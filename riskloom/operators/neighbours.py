"""Approximate k-nearest neighbours without an all-pairs comparison.

Points are sorted along a space-filling curve and partitioned into fixed-size blocks, and each point
is compared only within its block. Several randomly shifted curves recover neighbours that a single
curve separates (after Zhang, Li and Jestes, "Efficient parallel kNN joins for large data in
MapReduce", 2012). NN-Descent then checks neighbours of neighbours until convergence (Dong,
Charikar and Li, 2011), which maintains recall as the table grows. The work per point and iteration
is constant, even with many duplicate points.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    inline,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from riskloom.operators.arrays import as_lists, as_matrix
from riskloom.operators.running import add_running_totals
from riskloom.session import materialize, get_shuffle_partitions

BLOCK_POINTS = 4096
CURVES = 4

# Candidates tracked per requested neighbour, to widen the search during refinement.
TRACKED_PER_NEIGHBOUR = 3

# Refinement has converged once an iteration updates at most this fraction of the neighbours.
SETTLED_SHARE = 0.01

# Each curve axis covers [-CURVE_REACH, CURVE_REACH], quantised into 2^CURVE_BITS cells.
CURVE_REACH, CURVE_BITS = 64, 16

# Number of distance matrix rows held in memory at a time.
DISTANCE_ROWS = 256


def nearest_neighbours(
    points: DataFrame, size: int, count: int, seed: int
) -> DataFrame:
    """Return ids of ``count`` approximate ``neighbours`` for each of ``size`` ``(id, point)`` rows.

    Coordinates should be standardised. Neighbours are sorted by ascending distance.
    """
    num_candidates = TRACKED_PER_NEIGHBOUR * count
    num_dims = len(points.first().point)
    graph_df = materialize(
        _find_z_order_candidates(points, size, num_candidates, seed).join(points, "id")
    )
    while True:
        graph_df = materialize(_refine_graph(graph_df, num_dims, num_candidates))
        new_ids, old_ids = (
            F.slice(col(name)["id"], 1, count) for name in ("near", "before")
        )
        num_updates = graph_df.agg(
            F.sum(F.size(array_except(new_ids, old_ids)))
        ).first()[0]
        if (num_updates or 0) <= SETTLED_SHARE * size * count:
            return graph_df.select("id", new_ids.alias("neighbours"))


def _find_z_order_candidates(
    points: DataFrame, size: int, count: int, seed: int
) -> DataFrame:
    """Collect ``(distance, id)`` candidates in ``near`` from each point's block on every curve."""
    num_blocks = -(-size // BLOCK_POINTS)
    sort_keys = array(
        *(_z_order_key("point", [seed, curve]) for curve in range(CURVES))
    )
    keyed_df = materialize(
        points.select("*", posexplode(sort_keys).alias("curve", "position"))
    )
    ranked_df = add_running_totals(
        keyed_df, ["curve"], ["position", "id"], {"place": lit(1)}
    )

    def search_block(block: pa.Table) -> pa.Table:
        return _find_block_neighbours(block.sort_by("id"), count)

    block_id = floor((col("place") - 1) * (num_blocks / size)).alias("block")
    num_partitions = min(
        num_blocks * CURVES, get_shuffle_partitions(points.sparkSession)
    )
    candidates_df = (
        ranked_df.select("curve", block_id, "id", "point")
        .repartition(num_partitions, "curve", "block")
        .groupBy("curve", "block")
        .applyInArrow(
            search_block, "id bigint, distance array<double>, neighbour array<bigint>"
        )
    )
    matches = collect_list(arrays_zip("distance", col("neighbour").alias("id")))
    return candidates_df.groupBy("id").agg(
        _keep_nearest(flatten(matches), count).alias("near")
    )


def _refine_graph(graph_df: DataFrame, num_dims: int, count: int) -> DataFrame:
    """Run one NN-Descent iteration, keeping each point's previous neighbours in ``before``."""
    coordinates_df = graph_df.select(col("id").alias("lead"), col("point").alias("at"))
    adjacency_df = (
        graph_df.select(col("id").alias("via"), explode("near.id").alias("lead"))
        .join(coordinates_df, "lead")
        .groupBy("via")
        .agg(collect_list(struct("lead", "at")).alias("leads"))
    )
    deltas = (f"(point[{dim}] - at[{dim}])" for dim in range(num_dims))
    distance = sqrt(expr(" + ".join(f"{delta} * {delta}" for delta in deltas)))
    updates_df = (
        graph_df.select(
            "id", "point", col("near.id").alias("known"), array_max("near.distance")
        )
        .toDF("id", "point", "known", "farthest")
        .withColumn("via", explode("known"))
        .join(materialize(adjacency_df), "via")
        .select("id", "point", "known", "farthest", inline("leads"))
        .withColumn("distance", distance)
        .where("distance < farthest AND lead != id AND NOT array_contains(known, lead)")
        .groupBy("id")
        .agg(collect_set(struct("distance", col("lead").alias("id"))).alias("closer"))
    )
    nearest = _keep_nearest(concat("near", coalesce("closer", array())), count)
    return graph_df.join(updates_df, "id", "left").select(
        "id", "point", nearest.alias("near"), col("near").alias("before")
    )


def _keep_nearest(candidates: Column, count: int) -> Column:
    return F.slice(sort_array(array_distinct(candidates)), 1, count)


def _z_order_key(point_col: str, seed: list[int]) -> Column:
    """Return a binary sort key for a point's position on a randomly shifted Z-order curve."""

    @pandas_udf("binary")
    def encode_z_order(points: pd.Series) -> pd.Series:
        coordinates = np.stack(points)
        rng = np.random.default_rng(seed)
        num_dims = coordinates.shape[1]
        shifted = coordinates[:, rng.permutation(num_dims)] + rng.uniform(
            -16, 16, num_dims
        )
        cells = np.clip(
            (shifted / CURVE_REACH + 1) * 2 ** (CURVE_BITS - 1), 0, 2**CURVE_BITS - 1
        )
        bit_shifts = np.arange(CURVE_BITS - 1, -1, -1, dtype=np.uint16)[None, :, None]
        bits = (cells.astype(np.uint16)[:, None, :] >> bit_shifts) & 1
        interleaved = np.packbits(bits.reshape(len(bits), -1), axis=1)
        return pd.Series([row.tobytes() for row in interleaved])

    return encode_z_order(point_col)


def _find_block_neighbours(block: pa.Table, count: int) -> pa.Table:
    ids = block["id"].to_numpy()
    points = as_matrix(block["point"])
    count = min(count, len(ids) - 1)
    half_sq_norms = (points**2).sum(axis=1) / 2
    index_batches = []
    for start in range(0, len(ids), DISTANCE_ROWS):
        distance_scores = (
            half_sq_norms - points[start : start + DISTANCE_ROWS] @ points.T
        )
        np.fill_diagonal(distance_scores[:, start:], np.inf)
        index_batches.append(
            np.argpartition(distance_scores, count - 1, axis=1)[:, :count].copy()
        )
    nearest = np.concatenate(index_batches)
    distances = np.linalg.norm(points[:, None] - points[nearest], axis=2)
    return pa.table(
        {
            "id": ids,
            "distance": as_lists(distances),
            "neighbour": as_lists(ids[nearest]),
        }
    )
