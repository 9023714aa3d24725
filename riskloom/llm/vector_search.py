"""Approximate maximum inner product search (MIPS) over learned partitions.

The neighbour graph of a bounded sample is split into balanced partitions, and a small classifier
(the router) is trained to predict them. It assigns each row to its most probable partition and
routes each query to several, whose rows are then ranked exactly. The number of probes is tuned to
the smallest value at which a sample of the queries reaches the target recall over all rows.

Oversized partitions are split recursively, each by its own router, so more data yields more
partitions rather than larger ones. Each is identified by its path in the tree, such as "3/17/".
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    map_from_entries,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.batches import Batches, get_positions_in_runs
from riskloom.llm.router import Router
from riskloom.llm.tables import stored
from riskloom.operators.arrays import as_matrix
from riskloom.operators.reshape import union_by_name
from riskloom.operators.skew import broadcast_if_small
from riskloom.session import get_shuffle_partitions, create_local_df

BLOCK_ROWS = 4096
QUERIES_AT_ONCE = 256
MIN_PARTITIONS = 32
MIN_SAMPLE_PER_PARTITION = 16
EVERY_PARTITION = (1 << 31) - 1

# Split a partition that exceeds MAX_BLOCKS blocks, unless it holds more than MAX_SHARE of its
# parent's rows: those rows are too similar for a router to separate.
MAX_BLOCKS = 2
MAX_SHARE = 0.9

ROOT = ""
ROUTERS = "part string, centre array<double>, weights array<array<double>>, bias array<double>"
ROUTES = "vec_id bigint, part string, log_p double, size bigint"
MATCHES = "query_id bigint, vec_id bigint, score double, part string"

CogroupFunction = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class VectorIndex:
    """Materialised tables of all valid vectors with their ``part``, and each level's ``routers``.

    Input rows have a ``vec_id`` and an ``embedding``. Rows are dropped if the id is null, or if
    the vector is null, zero or has a null or non-finite component. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """

    rows: DataFrame
    routers: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, sample_rows: int = 8192, seed: int = 0) -> Self:
        """Index all rows, fitting each router on a sample of at most ``sample_rows``."""
        spark = vectors.sparkSession
        valid_vectors = stored(_clean_vectors(vectors), "vectors")
        count, width = valid_vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        rows = _resize_vectors(valid_vectors, width or 0).withColumn("part", lit(ROOT))
        if not count:
            return cls(
                rows,
                create_local_df(
                    spark, [], f"{ROUTERS}, sizes array<bigint>, level int"
                ),
            )

        def fit(sample: pa.Table) -> pa.Table:
            return _fit_router(sample.sort_by("vec_id").slice(0, sample_rows), seed)

        size = col("size")
        schema = rows.schema.simpleString()
        leaf_rows = []
        levels = []
        sample = _sample_vectors(rows.withColumn("size", lit(count)), sample_rows, seed)
        routers = spark.createDataFrame(fit(sample), ROUTERS)
        while True:
            rows = stored(
                _apply_routers(rows, routers, _assign_partitions, schema),
                "vector-index",
            )
            parts = stored(_compute_partition_sizes(rows), "partitions")
            levels.append(
                _with_partition_sizes(routers, parts).withColumn(
                    "level", lit(len(levels))
                )
            )
            oversized = parts.filter(
                (size > MAX_BLOCKS * BLOCK_ROWS) & (col("share") <= MAX_SHARE)
            )
            if oversized.isEmpty():
                return cls(
                    union_by_name(*leaf_rows, rows),
                    stored(union_by_name(*levels), "routers"),
                )
            oversized = broadcast_if_small(oversized.select("part", "size", "first"))
            leaf_rows.append(rows.join(oversized, "part", "anti"))
            is_sampled = pmod(xxhash64(lit(seed), "part", "vec_id"), size) < sample_rows
            samples = rows.join(oversized, "part").filter(
                is_sampled | (col("vec_id") == col("first"))
            )
            routers = stored(
                _repartition_and_group(samples, "part").applyInArrow(fit, ROUTERS),
                "fitted",
            )
            rows = rows.join(oversized, "part", "semi")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/routers")
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory for use in later sessions."""
        self.rows.write.parquet(f"{path}/rows")
        self.routers.write.parquet(f"{path}/routers")

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.95, trial_queries: int = 256
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query, excluding its own id.

        Columns: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the inner product in
        double precision. Ties go to the smaller id. The number of partitions to probe is tuned so
        that a sample of ``trial_queries`` queries reaches ``recall`` against brute force. It is
        returned as ``probes``, with the measured recall as ``trial_recall``.
        """
        spark = queries.sparkSession
        matches = create_local_df(spark, [], MATCHES)
        probes = 0
        trial_recall = 1.0
        max_level, width = self.routers.agg(
            F.max("level"), F.max(F.size("centre"))
        ).first()
        if width:
            levels = [
                self.routers.filter(col("level") == level)
                for level in range(max_level + 1)
            ]
            valid_queries = stored(
                _resize_vectors(_clean_vectors(queries), width), "queries"
            )
            query_sample = _sample_vectors(valid_queries, trial_queries, seed=1)
            probes_per_level, trial_recall = self._probes_needed(
                query_sample, levels, k, recall
            )
            routes = _init_root_routes(valid_queries)
            for routers, probes in zip(levels, probes_per_level):
                routes = _route_to_next_level(routes, valid_queries, routers, probes, k)
            routed = routes.select("vec_id", "part").join(valid_queries, "vec_id")
            matches = _cogroup_in_tiles(
                routed, self.rows, partial(_find_top_matches, k=k), MATCHES
            )
        return _keep_top_k(matches, k).select(
            "query_id",
            "rank",
            "vec_id",
            "score",
            lit(probes).alias("probes"),
            lit(trial_recall).alias("trial_recall"),
        )

    def _probes_needed(
        self, query_sample: pa.Table, levels: list[DataFrame], k: int, recall: float
    ) -> tuple[list[int], float]:
        """Return the number of probes per level and the resulting recall on the query sample.

        Each level may lose an equal fraction of the true neighbours.
        """

        def search_brute_force(batches: Batches) -> Batches:
            for batch in _iter_blocks(batches):
                yield from _find_top_matches(
                    query_sample, pa.table(batch), k
                ).to_batches()

        ground_truth = _keep_top_k(self.rows.mapInArrow(search_brute_force, MATCHES), k)
        ground_truth = stored(
            ground_truth.select("query_id", "part").toDF("vec_id", "home"),
            "true-neighbours",
        )
        if not (n_neighbours := ground_truth.count()):
            return [1] * len(levels), 1.0
        queries = self.rows.sparkSession.createDataFrame(query_sample)
        routes = _init_root_routes(queries)
        probes_per_level = []
        for depth, routers in enumerate(levels, start=1):
            routes = _route_to_next_level(routes, queries, routers, EVERY_PARTITION, k)
            hits = routes.join(ground_truth, "vec_id").filter(
                col("home").startswith(col("part"))
            )
            probe_ranks = hits.select("turn").toArrow()["turn"].to_numpy()
            recall_curve = (
                np.cumsum(np.bincount(probe_ranks - 1, minlength=1)) / n_neighbours
            )
            n_below_target = int(
                np.searchsorted(recall_curve, recall ** (depth / len(levels)))
            )
            probes_per_level.append(min(n_below_target + 1, len(recall_curve)))
            routes = routes.filter(col("turn") <= probes_per_level[-1])
        return probes_per_level, float(recall_curve[probes_per_level[-1] - 1])


def _fit_router(sample: pa.Table, seed: int) -> pa.Table:
    """Fit a ``ROUTERS`` row that splits the sample's partition into children of about one block."""
    part = sample["part"][0].as_py()
    size = sample["size"][0].as_py()
    target_partitions = max(
        size // BLOCK_ROWS + 1, MIN_PARTITIONS if part == ROOT else 1
    )
    n_partitions = max(
        min(target_partitions, len(sample) // MIN_SAMPLE_PER_PARTITION), 1
    )
    state = vars(Router.fit(_to_vector_matrix(sample), n_partitions, seed))
    return pa.table(
        {"part": [part], **{name: [array.tolist()] for name, array in state.items()}}
    )


def _compute_partition_sizes(rows: DataFrame) -> DataFrame:
    """Return each partition's ``size``, ``first`` id, ``parent`` and ``share`` of parent rows."""
    return (
        rows.groupBy("part")
        .agg(F.count("*").alias("size"), F.min("vec_id").alias("first"))
        .withColumn("parent", regexp_replace("part", "[0-9]+/$", ""))
        .withColumn(
            "share", col("size") / F.sum("size").over(Window.partitionBy("parent"))
        )
    )


def _with_partition_sizes(routers: DataFrame, parts: DataFrame) -> DataFrame:
    """Add a ``sizes`` column with the row counts of each router's child partitions."""
    size_map = map_from_entries(collect_list(struct("part", "size"))).alias("found")
    children = parts.groupBy("parent").agg(size_map).withColumnRenamed("parent", "part")
    sizes = expr(
        "transform(bias, (_, child) -> coalesce(found[concat(part, child, '/')], 0))"
    )
    return routers.join(children, "part").withColumn("sizes", sizes).drop("found")


def _init_root_routes(queries: DataFrame) -> DataFrame:
    return queries.select("vec_id", lit(ROOT).alias("part"), lit(0.0).alias("log_p"))


def _route_to_next_level(
    routes: DataFrame, queries: DataFrame, routers: DataFrame, probes: int, k: int
) -> DataFrame:
    """Route each query to its ``probes`` most probable partitions at the next level.

    ``turn`` is the probe rank. The top partitions needed to cover more than ``k`` rows all share
    rank 1.
    """
    split_parts = broadcast_if_small(routers.select("part"))
    active_routes = routes.join(split_parts, "part", "semi").join(queries, "vec_id")
    child_routes = _apply_routers(
        active_routes, routers, partial(_route_queries, probes=probes, k=k), ROUTES
    )
    rank_window = Window.partitionBy("vec_id").orderBy(desc("log_p"), "part")
    required_for_k = F.sum("size").over(rank_window) - col("size") <= k
    probe_rank = when(required_for_k, 1).otherwise(row_number().over(rank_window))
    candidates = union_by_name(
        child_routes, routes.join(split_parts, "part", "anti")
    ).withColumn("turn", probe_rank)
    return stored(candidates.filter(col("turn") <= probes), "routes")


def _apply_routers(
    rows: DataFrame, routers: DataFrame, func: CogroupFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to rows and their partition's router, avoiding a shuffle for a single router."""
    head = routers.limit(2).toArrow()
    if len(head) > 1:
        return _cogroup_in_tiles(
            rows, routers.withColumn("vec_id", lit(0)), func, schema
        )

    def process_partition(batches: Batches) -> Batches:
        for batch in _iter_blocks(batches):
            yield from func(pa.table(batch), head).to_batches()

    return rows.mapInArrow(process_partition, schema)


def _cogroup_in_tiles(
    left: DataFrame, right: DataFrame, func: CogroupFunction, schema: str
) -> DataFrame:
    """Cogroup by ``part`` and apply ``func`` in bounded tiles, regardless of partition size."""

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part").agg(ceil(F.count("*") / BLOCK_ROWS).alias(name))

    grid = stored(
        count_blocks(left, "left").join(count_blocks(right, "right"), "part"), "tiles"
    )
    grid = broadcast_if_small(grid)

    def group_by_tile(df: DataFrame, salt_col: str, other_col: str) -> GroupedData:
        salted = df.join(grid, "part").withColumn(
            salt_col, pmod(xxhash64("vec_id"), salt_col)
        )
        replicated = salted.withColumn(
            other_col, explode(sequence(lit(0), col(other_col) - 1))
        )
        return _repartition_and_group(replicated, "part", "left", "right")

    def process_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            func(left_rows, right_rows)
            if len(left_rows) and len(right_rows)
            else pa.table({})
        )

    tiles = group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
    return tiles.applyInArrow(process_tile, schema)


def _repartition_and_group(rows: DataFrame, *by: str) -> GroupedData:
    """Group with a fixed partition count so AQE does not coalesce small but expensive groups."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *by).groupBy(*by)


def _score_partitions(rows: pa.Table, router: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the child partitions of a ``ROUTERS`` row and each vector's log-probability of each."""
    [state] = router.to_pylist()
    names = pa.array(f"{state['part']}{child}/" for child in range(len(state["bias"])))
    model = Router(*(np.array(state[name]) for name in ("centre", "weights", "bias")))
    return names, model.log_probabilities(_to_vector_matrix(rows))


def _assign_partitions(rows: pa.Table, router: pa.Table) -> pa.Table:
    names, log_p = _score_partitions(rows, router)
    return rows.select(["vec_id", "vector"]).append_column(
        "part", names.take(log_p.argmax(axis=1))
    )


def _route_queries(
    queries: pa.Table, router: pa.Table, probes: int, k: int
) -> pa.Table:
    names, log_p = _score_partitions(queries, router)
    sizes = router["sizes"][0].values.to_numpy()
    non_empty = np.flatnonzero(sizes)
    order = non_empty[np.argsort(-log_p[:, non_empty], axis=1, kind="stable")]
    required_for_k = np.cumsum(sizes[order], axis=1) - sizes[order] <= k
    query, probe_rank = np.nonzero(
        (np.arange(len(non_empty)) < probes) | required_for_k
    )
    child = order[query, probe_rank]
    return pa.table(
        {
            "vec_id": queries["vec_id"].take(query),
            "part": names.take(child),
            "log_p": queries["log_p"].to_numpy()[query] + log_p[query, child],
            "size": sizes[child],
        }
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite)
    valid_vectors = valid_vectors.filter(exists("embedding", lambda x: x != 0))
    by_id = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("vector"))


def _resize_vectors(vectors: DataFrame, width: int) -> DataFrame:
    zero = lit(0).cast(vectors.schema["vector"].dataType.elementType)
    padded = concat("vector", array_repeat(zero, width - F.size("vector")))
    return vectors.withColumn("vector", F.slice(padded, 1, width))


def _sample_vectors(vectors: DataFrame, rows: int, seed: int) -> pa.Table:
    sample = vectors.orderBy(xxhash64(lit(seed), "vec_id")).limit(rows)
    return sample.toArrow().sort_by("vec_id")


def _iter_blocks(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(start, BLOCK_ROWS) for start in range(0, len(batch), BLOCK_ROWS)
        )


def _to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return as_matrix(rows["vector"]).astype(float)


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _find_top_matches(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches in ``rows`` for each query.

    A matrix product selects the candidates. Its rounding depends on a row's position in the matrix,
    so candidates are rescored component by component to make equal vectors tie in every task.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(rows):
        query_vectors = _to_vector_matrix(queries)
        vectors = _to_vector_matrix(rows)
        count = min(k, len(rows))
        tolerance = (
            1e-12
            * np.abs(query_vectors).sum(axis=1, keepdims=True)
            * np.abs(vectors).max()
        )
        for start in range(0, len(query_vectors), QUERIES_AT_ONCE):
            block = slice(start, start + QUERIES_AT_ONCE)
            not_self = query_ids[block, None] != ids
            approx_scores = np.where(
                not_self, query_vectors[block] @ vectors.T, -np.inf
            )
            threshold = (
                np.partition(approx_scores, -count, axis=1)[:, [-count]]
                - tolerance[block]
            )
            query, row = np.nonzero(not_self & (approx_scores >= threshold))
            query += start
            score = sum(a[query] * b[row] for a, b in zip(query_vectors.T, vectors.T))
            order = np.lexsort((ids[row], -score, query))
            top_k = order[get_positions_in_runs(query[order]) < k]
            matches.append((query[top_k], row[top_k], score[top_k]))
    query, row, score = map(np.concatenate, zip(*matches))
    columns = query_ids[query], ids[row], score, rows["part"].take(row)
    return pa.table(list(columns), ["query_id", "vec_id", "score", "part"])
