"""K-means clustering with restarts, and silhouette scoring using Euclidean distance.

All restarts and values of k share each pass over the data, whereas MLlib would fit each separately.
MLlib's silhouette uses squared distances, so the Euclidean version is estimated here on a grid
whose cell width is independent of the row count. Input DataFrames must contain only feature
columns, scaled to roughly unit standard deviation.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from riskloom.functions.numbers import sum_columns, divide_or_zero
from riskloom.operators.arrays import (
    MAX_COLLECTED_PARTITIONS,
    as_lists,
    as_matrix,
    cache_blocks,
)
from riskloom.session import materialize, get_shuffle_partitions

RESTARTS = 8
MAX_ITERATIONS = 100

# k-means|| initialisation: sampling rounds over all rows, and expected candidates per round.
# Each restart starts from the best of several clusterings of the candidates, weighted by row count.
DRAWS, CANDIDATES_PER_DRAW = 3, 64
TRIES_PER_RESTART = 3

# A run has converged when no centre moves further than this in an iteration.
CONVERGENCE_TOLERANCE = 0.004

# Each iteration runs a job over all partitions, so tiny partitions only add scheduling overhead.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 20_000, 250_000

# Sized so that a block's distance matrix for one restart fits in the CPU cache.
BLOCK_ROWS = 8192

# This grid cell width keeps the silhouette estimate within about 0.01 of the exact value.
CELL_WIDTH = 0.5
CELLS_PER_TILE = 1024

# (points, weights, sampling hashes). Each point is a column vector with a 1 appended.
Block = tuple[np.ndarray, np.ndarray, np.ndarray | None]


def k_means(
    points_df: DataFrame, k_values: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Fit k-means for each k and return the sorted centres of the restart with the lowest inertia.

    Duplicate rows become one weighted point, whose coordinates determine its sampling hash and
    partition.
    """
    if not (row_count := points_df.count()):
        raise ValueError("clustering needs at least one row")
    columns = points_df.columns
    parallelism = points_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        row_count // LEAST_TASK_ROWS + 1,
        max(parallelism, row_count // MOST_TASK_ROWS + 1),
    )
    weighted_df = (
        points_df.groupBy(*columns)
        .count()
        .repartition(num_partitions, *columns)
        .sortWithinPartitions(*columns)
    )
    sampling_hash = xxhash64(lit(seed), *columns).alias("lot")
    vectors_df = weighted_df.select(
        array(*columns, lit(1.0)).alias("point"), "count", sampling_hash
    )
    with cache_blocks(vectors_df, _build_block, BLOCK_ROWS) as blocks:
        rng = np.random.default_rng(seed % 2**64)
        candidates = _sample_candidates(blocks, max(k_values), rng)
        initial_centres = [
            _init_centres(candidates, k, rng) for k in k_values for _ in range(RESTARTS)
        ]
        runs = _run_until_converged(
            partial(_aggregate_cluster_sums, blocks), initial_centres
        )
    best_centres = (
        min(runs[start : start + RESTARTS])[1]
        for start in range(0, len(runs), RESTARTS)
    )
    # If there are fewer distinct points than clusters, pad by repeating the last centre.
    return [
        np.array(centres + centres[-1:] * (k - len(centres)))
        for k, centres in zip(k_values, best_centres)
    ]


def nearest_centre(
    columns: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return a struct of the nearest centre's squared distance (``square``) and ``cluster`` ID."""

    def build_distance_sql(centre: Sequence[float]) -> str:
        diffs = (
            f"(`{name}` - {float(value)!r}D)" for name, value in zip(columns, centre)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    structs = (
        f"struct({build_distance_sql(centre)} AS square, {i} AS cluster)"
        for i, centre in enumerate(centres)
    )
    return expr(f"array_min(array({', '.join(structs)}))")


def evaluate_clusterings(
    points_df: DataFrame, clusterings: Sequence[np.ndarray]
) -> DataFrame:
    """Return exact cluster ``sizes`` and ``inertia``, and an estimated ``silhouette``, per ``k``.

    The exact silhouette requires all pairwise distances. It is estimated without sampling from the
    count, mean and variance of the rows in each grid cell and cluster.
    """
    cells_df = materialize(_aggregate_grid_cells(points_df, clusterings))
    size = col("size")
    cluster = col("cluster")
    is_same_cluster = col("other") == cluster
    intra_distance = F.max(
        when(is_same_cluster, try_divide("distances", col("rows") - 1))
    )
    inter_distance = F.min(when(~is_same_cluster, try_divide("distances", "rows")))
    silhouette = divide_or_zero(
        inter_distance - intra_distance, greatest(inter_distance, intra_distance)
    )
    clusters_df = (
        _sum_cluster_distances(cells_df)
        .groupBy("k", "cluster", "cell")
        .agg(silhouette.alias("width"))
        .join(cells_df, ["k", "cluster", "cell"])
        .groupBy("k", "cluster")
        .agg(
            F.sum(size).alias("size"),
            F.sum("inertia").alias("inertia"),
            F.sum(size * col("width")).alias("widths"),
        )
    )
    return (
        clusters_df.groupBy("k")
        .agg(
            map_from_entries(collect_list(struct(cluster, size))).alias("found"),
            F.sum("inertia").alias("inertia"),
            (F.sum("widths") / F.sum(size)).alias("silhouette"),
        )
        .selectExpr(
            "k",
            "transform(sequence(0, k - 1), no -> coalesce(found[no], 0)) AS sizes",
            *("inertia", "silhouette"),
        )
    )


def _build_block(table: pa.Table) -> Block:
    weights = table["count"].to_numpy()
    hashes = table["lot"].to_numpy()
    return (
        as_matrix(table["point"]).T.copy(),
        weights.astype(float),
        hashes.astype(np.uint64),
    )


def _sample_candidates(blocks: RDD, max_k: int, rng: np.random.Generator) -> Block:
    """Sample candidates with k-means|| and return the mean and weight of the rows nearest each."""

    def sample_block(
        block: Block, candidates: np.ndarray, rate: float, scramble: int
    ) -> np.ndarray:
        points, _, hashes = block
        return points[
            :-1,
            hashes * np.uint64(scramble) / 2.0**64
            < rate * _compute_point_costs(block, candidates),
        ].T

    candidates = blocks.map(lambda block: block[0][:-1, 0].tolist()).min()
    candidates, sample_size = np.array([candidates]), max(
        CANDIDATES_PER_DRAW, 2 * max_k
    )
    for iteration in range(1, MAX_ITERATIONS):
        if not (
            cost := blocks.map(partial(_compute_point_costs, centres=candidates))
            .map(np.sum)
            .sum()
        ):
            break
        sampling_params = {
            "rate": sample_size / cost,
            "scramble": int(rng.integers(2**63)) | 1,
        }
        prev_count = len(candidates)
        sampled = blocks.flatMap(
            partial(sample_block, candidates=candidates, **sampling_params)
        ).collect()
        candidates = np.unique([*candidates, *sampled], axis=0)
        if len(candidates) == prev_count or (
            iteration >= DRAWS and len(candidates) >= max_k
        ):
            break
    sums = _aggregate_cluster_sums(blocks, [candidates])[:, :-1]
    sums = sums[sums[:, -1] > 0].T
    return sums / sums[-1], sums[-1], None


def _init_centres(candidates: Block, k: int, rng: np.random.Generator) -> np.ndarray:
    """Cluster the candidates with k-means++ seeding and return up to ``k`` initial centres."""
    points, weights, _ = candidates

    def sample_centres() -> np.ndarray:
        centres, sampling_weights = [], weights
        while len(centres) < min(k, len(weights)) and sampling_weights.any():
            centres.append(
                rng.choice(points[:-1].T, p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = _compute_point_costs(candidates, np.array(centres))
        return np.array(centres)

    trials = [sample_centres() for _ in range(TRIES_PER_RESTART)]
    return np.array(
        min(_run_until_converged(partial(_compute_cluster_sums, candidates), trials))[1]
    )


def _run_until_converged(
    compute_sums: Callable[[list[np.ndarray]], np.ndarray],
    initial_centres: Sequence[np.ndarray],
) -> list[tuple[float, list]]:
    """Run Lloyd's algorithm and return each run's inertia and sorted centres.

    Each pass updates the centres of all runs that have not yet converged.
    """
    active_runs = dict(enumerate(initial_centres))
    results = {}
    for _ in range(MAX_ITERATIONS):
        sums = compute_sums(list(active_runs.values()))
        end_offsets = np.cumsum([len(centres) for centres in active_runs.values()])
        for (run_id, prev_centres), run_sums in zip(
            list(active_runs.items()), np.split(sums, end_offsets)
        ):
            totals = run_sums[:, :-2]
            weights = run_sums[:, -2:-1]
            inertia = run_sums[:, -1].sum()
            inertia += np.sum(prev_centres * (weights * prev_centres - 2 * totals))
            active_runs[run_id] = np.divide(
                totals, weights, out=prev_centres.copy(), where=weights > 0
            )
            results[run_id] = float(inertia), sorted(active_runs[run_id].tolist())
            if (
                np.linalg.norm(active_runs[run_id] - prev_centres, axis=1).max()
                <= CONVERGENCE_TOLERANCE
            ):
                del active_runs[run_id]
        if not active_runs:
            break
    return list(results.values())


def _aggregate_cluster_sums(blocks: RDD, runs: Sequence[np.ndarray]) -> np.ndarray:
    depth = 1 if blocks.getNumPartitions() <= MAX_COLLECTED_PARTITIONS else 2
    return blocks.map(partial(_compute_cluster_sums, runs=runs)).treeReduce(
        np.add, depth
    )


def _compute_cluster_sums(block: Block, runs: Sequence[np.ndarray]) -> np.ndarray:
    """Return per-cluster weighted sums of coordinates, counts and squared norms."""
    (points, weights, _), sums = block, []
    weighted_terms = (np.vstack([points, (points[:-1] ** 2).sum(axis=0)]) * weights).T
    for centres in runs:
        scores = _compute_centre_scores(points, centres)
        membership = scores == scores.max(axis=0)
        unassigned = np.ones(len(weights), bool)
        for cluster_mask in membership:
            cluster_mask &= unassigned
            unassigned ^= cluster_mask
        sums.append(membership.astype(float) @ weighted_terms)
    return np.vstack(sums)


def _compute_point_costs(block: Block, centres: np.ndarray) -> np.ndarray:
    """Return each point's weighted squared distance to its nearest centre."""
    points, weights, _ = block
    sq_distances = (points[:-1] ** 2).sum(axis=0) - 2 * _compute_centre_scores(
        points, centres
    ).max(axis=0)
    return weights * np.maximum(sq_distances, 0)


def _compute_centre_scores(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return ``(|x|^2 - |x - c|^2) / 2`` for each centre ``c`` and point ``x``; higher is closer."""
    return np.column_stack([centres, (centres**2).sum(axis=1) / -2]) @ points


def _aggregate_grid_cells(
    points_df: DataFrame, clusterings: Sequence[np.ndarray]
) -> DataFrame:
    columns = points_df.columns

    # Use a UDF because one expression for all centre distances would exceed Spark's codegen limits.
    @arrow_udf("cluster array<bigint>, square array<double>")
    def assign_clusters(coordinates: pa.Array) -> pa.Array:
        sq_distances = [
            _compute_squared_distances(as_matrix(coordinates), centres)
            for centres in clusterings
        ]
        nearest = (
            [reduce_fn(matrix, axis=1) for matrix in sq_distances]
            for reduce_fn in (np.argmin, np.min)
        )
        list_arrays = [as_lists(np.column_stack(arrays)) for arrays in nearest]
        return pa.StructArray.from_arrays(list_arrays, ["cluster", "square"])

    k_values = lit([len(centres) for centres in clusterings]).alias("k")
    cell_id = xxhash64(*(floor(col(name) / CELL_WIDTH) for name in columns))
    return (
        points_df.withColumn("nearest", assign_clusters(array(*columns)))
        .select(
            *columns, inline(arrays_zip(k_values, "nearest.cluster", "nearest.square"))
        )
        .groupBy("k", "cluster", cell_id.alias("cell"))
        .agg(
            count("*").alias("size"),
            array(*map(avg, columns)).alias("mean"),
            sum_columns(map(var_pop, columns)).alias("spread"),
            F.sum("square").alias("inertia"),
        )
    )


def _sum_cluster_distances(cells_df: DataFrame) -> DataFrame:
    """Sum the ``distances`` from a row in each cell to all ``rows`` of each cluster (``other``).

    Cells are compared in tiles of bounded size. The distance between rows of two cells is
    approximated by their root mean square distance.
    """

    def compute_tile_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, source, target in zip(
                batch["k"].to_pylist(), batch["near"], batch["far"]
            ):
                source, target = source.values, target.values
                sq_distances = _compute_squared_distances(
                    as_matrix(source.field("mean")), as_matrix(target.field("mean"))
                )
                sq_distances += np.add.outer(
                    source.field("spread"), target.field("spread")
                )
                member_counts = (
                    np.eye(k)[target.field("cluster")]
                    * target.field("size").to_numpy()[:, None]
                )
                columns = {
                    name: source.field(name) for name in ("k", "cluster", "cell")
                }
                columns["distances"] = as_lists(
                    np.sqrt(sq_distances, out=sq_distances) @ member_counts
                )
                columns["rows"] = as_lists(
                    np.tile(member_counts.sum(axis=0), (len(source), 1))
                )
                yield pa.record_batch(columns)

    num_tiles = (
        cells_df.groupBy("k").count().agg(F.max("count")).first()[0] // CELLS_PER_TILE
        + 1
    )
    tiles = cells_df.groupBy("k", pmod("cell", lit(num_tiles)).alias("tile"))
    tiles = tiles.agg(collect_list(struct(*cells_df.columns)).alias("near"))
    schema = "k int, cluster bigint, cell bigint, distances array<double>, rows array<double>"
    return (
        tiles.withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .join(tiles.toDF("k", "partner", "far"), ["k", "partner"])
        .repartition(
            get_shuffle_partitions(cells_df.sparkSession), "k", "tile", "partner"
        )
        .mapInArrow(compute_tile_distances, schema)
        .select("*", posexplode(arrays_zip("distances", "rows")).alias("other", "to"))
        .groupBy("k", "cluster", "cell", "other")
        .agg(F.sum("to.distances").alias("distances"), F.sum("to.rows").alias("rows"))
    )


def _compute_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1)
    )
    return np.maximum(sq_distances, 0)
