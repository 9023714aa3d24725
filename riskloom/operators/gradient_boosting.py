"""Train multiple gradient-boosted tree classifiers in shared passes over a DataFrame.

The model matches MLlib's: regression trees with 32 bins per feature, fitted to the log-loss
gradient. MLlib makes one pass per model, tree and level. Here one pass adds a tree to every model:
tasks compute partial histograms, and splits are chosen from their totals. To allow this, training
is pipelined, with one in-progress tree per model at each depth. Upper splits therefore use residuals
that are a few trees stale, while a tree's final splits and all its leaf values use current ones.

Sums are integers and sampling is based on row ID hashes, so results are independent of partitioning.
"""

import math
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, floor, lit

from riskloom.functions.numbers import draw, null_to_false
from riskloom.operators.arrays import (
    BLOCK_STORAGE_LEVEL,
    MAX_COLLECTED_PARTITIONS,
    as_matrix,
    cache_blocks,
)
from riskloom.operators.leaf_sums import (
    FeatureBundles,
    bundle_features,
    compute_leaf_histograms,
)
from riskloom.operators.sampling import random_sample
from riskloom.operators.trees import (
    BoostedTrees,
    LeafFinder,
    Split,
    Tree,
    pack_bit_planes,
    assign_bins,
    make_leaf_finder,
)
from riskloom.session import run_concurrently, get_shared_dir

# As in MLlib, bin edges are quantiles of a sample. Training still uses all rows.
MAX_BINS = 32
BINNING_SAMPLE_ROWS = 10_000

# Early stopping applies only once the cumulative learning rate reaches INITIAL_STEP_SIZE. It
# triggers after no improvement for EARLY_STOPPING_ROUNDS trees or the last 10%, whichever is more.
INITIAL_STEP_SIZE = 2.5
EARLY_STOPPING_ROUNDS = 10

# Each row stores its log-odds for every active model, so models are trained in batches of this size.
MAX_CONCURRENT_MODELS = 20

# Each pass runs a job over all partitions, so tiny partitions only add scheduling overhead.
LEAST_TASK_ROWS = 20_000
MOST_TASK_ROWS = 1_000_000

# Small blocks stay in the CPU cache, and their memory is reused by the next block.
BLOCK_ROWS = 2**17

# Each 64-bit sum covers up to BLOCKS_PER_SUM blocks, packing the row count into its high bits and a
# fixed-point total, scaled by UNIT, into its low bits.
BLOCKS_PER_SUM = 2**19 // BLOCK_ROWS
ONE_ROW = 2**43
UNIT = 2**20
MAX_LOG_ODDS = 15.0

# In-progress trees share a joint histogram as long as their leaf combinations fit these limits.
MOST_CELLS, ROWS_PER_CELL = 1024, 200

# Intervals, in passes, for persisting updated log-odds and for checkpointing to truncate lineage.
STORE_EVERY, CHECKPOINT_EVERY = 8, 96


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for one boosted model. Early stopping may produce fewer ``trees``.

    ``subsample`` is the fraction of rows sampled per pass, and ``feature_share`` is the fraction
    of features sampled per split.
    """

    trees: int = 500
    max_depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 40

    def __post_init__(self) -> None:
        fractions = self.learning_rate, self.subsample, self.feature_share
        if not all(0 < fraction <= 1 for fraction in fractions):
            raise ValueError(
                "the learning rate and the shares lie above 0, and at most at 1"
            )
        if self.trees < 1 or self.min_leaf_rows < 1 or self.max_depth < 0:
            raise ValueError(
                "trees and min_leaf_rows are at least 1, max_depth at least 0"
            )


class DataSplit(NamedTuple):
    """Row filters for training (``learned``) and optional early-stopping validation (``watched``)."""

    learned: Column
    watched: Column | None = None


class FitSpec(NamedTuple):
    """A model to train: its data split key, hyperparameters and relative positive-class weight."""

    division: Hashable
    settings: TreeSettings
    weight: float


def fit_boosted_trees(
    df: DataFrame,
    features_col: str,
    label_col: str,
    id_col: str,
    data_splits: Mapping[Hashable, DataSplit],
    fit_specs: Sequence[FitSpec],
    seed: int,
) -> list[BoostedTrees]:
    """Train one model per spec. Requires feature arrays with no missing values and 0/1 labels."""
    spark, row_count = df.sparkSession, df.count()
    get_shared_dir(spark)
    samples = (
        random_sample(
            df.filter(data_split.learned), id_col, BINNING_SAMPLE_ROWS, seed
        ).select(features_col)
        for data_split in data_splits.values()
    )
    cuts = dict(
        zip(
            data_splits,
            run_concurrently(
                spark, [partial(_compute_bin_edges, sample) for sample in samples]
            ),
        )
    )

    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(row_count / LEAST_TASK_ROWS),
        parallelism * math.ceil(row_count / parallelism / MOST_TASK_ROWS),
    )
    validation_filters = (
        lit(data_split.watched).cast("boolean") for data_split in data_splits.values()
    )
    examples_df = df.select(
        col(features_col).alias("features"),
        col(label_col).alias("label"),
        floor(draw("subsample", seed, id_col) * 2**32).alias("lot"),
        array(
            *(null_to_false(data_split.learned) for data_split in data_splits.values())
        ).alias("learned"),
        array(*map(null_to_false, validation_filters)).alias("watched"),
    )
    boosters = [
        _Booster(spec, data_splits[spec.division].watched is not None, seed)
        for spec in fit_specs
    ]
    pack = partial(_build_block, cuts=cuts)
    with cache_blocks(
        examples_df.repartition(num_partitions, "lot"), pack, BLOCK_ROWS
    ) as blocks:
        for batch in batched(boosters, MAX_CONCURRENT_MODELS):
            _train_boosters(blocks, dict(enumerate(batch)))
    return [
        BoostedTrees(cuts[booster.fit.division], booster.trees) for booster in boosters
    ]


# A block's (bins, labels, sampling hashes, feature bundles) for one data split. Training rows come
# first, and only they have hashes and bundles.
_Rows = tuple[np.ndarray, np.ndarray, np.ndarray, FeatureBundles]

# (rows keyed by data split, cached log-odds keyed by model ID).
_Block = tuple[dict[Hashable, _Rows], dict[int, np.ndarray]]


class _PassRequest(NamedTuple):
    """One model's inputs to a pass. The ``finished`` trees are not yet in the cached log-odds."""

    division: Hashable
    finished: list[tuple[list[Split], np.ndarray]]
    growing: list[list[Split]]
    subsample: float
    scramble: int


class _Booster:
    """Driver-side training state for one model."""

    def __init__(self, spec: FitSpec, has_validation: bool, seed: int) -> None:
        self.fit = spec
        self.watches = has_validation
        self.random = np.random.default_rng(seed % 2**64)
        self.trees: list[Tree] = []
        self.losses: list[float] = []
        self.growing: list[tuple[int, list[Split]]] = []
        self.stored, self.done = 0, False

    def request(self) -> _PassRequest:
        """Build the request for the next pass, starting a new tree if needed.

        The first tree has a step size of 1, so it must finish before any other tree starts.
        """
        settings = self.fit.settings
        needs_more_trees = len(self.trees) + len(self.growing) < settings.trees
        if needs_more_trees and (self.trees or not self.growing):
            self.growing.append((0, []))
        return _PassRequest(
            self.fit.division,
            [
                (tree.splits, tree.log_odds.astype(np.float32))
                for tree in self.trees[self.stored :]
            ],
            [splits for _, splits in self.growing],
            settings.subsample,
            int(self.random.integers(2**32)) | 1,
        )

    def advance(self, sums: np.ndarray) -> None:
        """Update the model from a pass's row counts and totals, in ``_compute_histogram`` order."""
        counts, totals = sums[0], sums[1] / UNIT
        if self.watches and len(self.losses) < len(self.trees):
            self._watch(totals[0] + self.fit.weight * totals[1])
        if self.done:
            return
        shape = sum(len(splits) + 1 for _, splits in self.growing), -1, 2, MAX_BINS
        neg_counts, pos_counts = np.moveaxis(counts[2:].reshape(shape), 2, 0)
        neg_prob_sums, pos_prob_sums = np.moveaxis(totals[2:].reshape(shape), 2, 0)
        residuals = self.fit.weight * (pos_counts - pos_prob_sums) - neg_prob_sums
        self._deepen(
            np.stack(
                [
                    neg_counts + pos_counts,
                    neg_counts + self.fit.weight * pos_counts,
                    residuals,
                ]
            )
        )
        self.done = not self.watches and len(self.trees) == self.fit.settings.trees

    def _watch(self, loss: float) -> None:
        self.losses.append(loss)
        settings = self.fit.settings
        num_trees = len(self.losses)
        best_num_trees = np.argmin(self.losses) + 1
        min_trees = max(
            math.ceil(INITIAL_STEP_SIZE / settings.learning_rate),
            2 * EARLY_STOPPING_ROUNDS,
        )
        should_stop = num_trees >= min_trees and best_num_trees <= num_trees - max(
            EARLY_STOPPING_ROUNDS, num_trees // 10
        )
        if should_stop or num_trees == settings.trees:
            self.trees, self.done = self.trees[:best_num_trees], True

    def _deepen(self, histograms: np.ndarray) -> None:
        """Add one level to each in-progress tree.

        ``histograms`` holds row counts, weights and residuals, indexed by leaf, feature and bin.
        """
        cumulative = histograms.cumsum(axis=3)
        leaf_totals = cumulative[:, :, 0, -1]
        best_splits = self._best_splits(cumulative)
        growing, self.growing, offset = self.growing, [], 0
        for depth, prev_splits in growing:
            splits = list(prev_splits)
            leaf_stats = list(leaf_totals.T[offset : offset + len(prev_splits) + 1])
            for leaf in range(len(prev_splits) + 1):
                if split := best_splits.get(offset + leaf):
                    left_stats = cumulative[:, offset + leaf, *split]
                    splits.append((leaf, *split))
                    leaf_stats.append(leaf_stats[leaf] - left_stats)
                    leaf_stats[leaf] = left_stats
            offset += len(prev_splits) + 1
            if depth + 1 < self.fit.settings.max_depth:
                self.growing.append((depth + 1, splits))
            else:
                self._finish(splits, *np.transpose(leaf_stats))

    def _best_splits(self, left_stats: np.ndarray) -> dict[int, tuple[int, int]]:
        """Return the (feature, bin) that most reduces each leaf's variance, where one exists."""
        settings = self.fit.settings
        parent_stats = left_stats[..., -1:]
        right_stats, (num_leaves, num_features) = (
            parent_stats - left_stats,
            left_stats.shape[1:3],
        )
        feature_order = self.random.random((num_leaves, num_features, 1)).argsort(
            axis=1
        )
        is_eligible = (feature_order < settings.feature_share * num_features) & (
            settings.max_depth > 0
        )
        is_eligible = is_eligible & (
            np.minimum(left_stats[0], right_stats[0]) >= settings.min_leaf_rows
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            left_score, right_score, parent_score = (
                stats[2] ** 2 / stats[1]
                for stats in (left_stats, right_stats, parent_stats)
            )
            gains = np.where(
                is_eligible, left_score + right_score - parent_score, 0
            ).reshape(num_leaves, -1)
        best_indices = gains.argmax(axis=1).tolist()
        splittable_leaves = np.flatnonzero(gains.max(axis=1) > 1e-12)
        return {
            leaf: divmod(best_indices[leaf], MAX_BINS)
            for leaf in splittable_leaves.tolist()
        }

    def _finish(
        self,
        splits: list[Split],
        row_counts: np.ndarray,
        weights: np.ndarray,
        residuals: np.ndarray,
    ) -> None:
        """Finalise a tree. The first fits the labels as -1 and 1; later ones fit the loss gradient."""
        scale, step_size = (
            (4, self.fit.settings.learning_rate) if self.trees else (2, 1.0)
        )
        means = np.divide(
            scale * residuals, weights, out=np.zeros(len(row_counts)), where=weights > 0
        )
        self.trees.append(Tree(splits, step_size, row_counts, weights, means))


def _train_boosters(blocks: RDD, boosters: dict[int, _Booster]) -> None:
    """Run training passes over the blocks until every model has finished."""
    cached_rdds = []
    try:
        for iteration in count(1):
            requests = {
                model_id: booster.request()
                for model_id, booster in boosters.items()
                if not booster.done
            }
            if not requests:
                return
            if iteration % STORE_EVERY == 0:
                blocks = blocks.map(partial(_update_block, requests=requests)).persist(
                    BLOCK_STORAGE_LEVEL
                )
                cached_rdds.append(blocks)
                if iteration % CHECKPOINT_EVERY == 0:
                    blocks.checkpoint()
                requests = {
                    model_id: request._replace(finished=[])
                    for model_id, request in requests.items()
                }
                for item in boosters.values():
                    item.stored = len(item.trees)
            histograms = blocks.mapPartitions(
                partial(_compute_sparse_histograms, requests=requests)
            )
            for model_id, sums in _aggregate_histograms(histograms).items():
                boosters[model_id].advance(sums)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for item in cached_rdds:
            item.unpersist()


def _aggregate_histograms(histograms: RDD) -> dict[int, np.ndarray]:
    """Sum each model's histograms, reducing on the executors first if there are many partitions."""
    if histograms.getNumPartitions() <= MAX_COLLECTED_PARTITIONS:
        return _unpack_histograms(histograms.collect())
    return histograms.mapPartitions(
        lambda partition: [_unpack_histograms(partition)]
    ).treeReduce(
        lambda left, right: {
            model_id: left.get(model_id, 0) + right.get(model_id, 0)
            for model_id in left | right
        }
    )


def _unpack_histograms(histograms: Iterable[dict[int, tuple]]) -> dict[int, np.ndarray]:
    sums = {}
    for batch_histograms in histograms:
        for model_id, (size, indices, packed) in batch_histograms.items():
            if model_id not in sums:
                sums[model_id] = np.zeros((2, size), np.int64)
            for acc, values in zip(
                sums[model_id], (packed // ONE_ROW, packed & (ONE_ROW - 1))
            ):
                np.add.at(acc, indices, values)
    return sums


def _compute_bin_edges(sample: DataFrame) -> list[np.ndarray]:
    """Return each feature's bin edges, the midpoints between consecutive distinct values.

    Features with more than ``MAX_BINS`` distinct values keep only the midpoints next to quantiles.
    """
    features, cuts = sample.toArrow().column(0), []
    if not len(features):
        raise ValueError("a model needs rows to learn from")
    for feature in as_matrix(features).T:
        values, counts = np.unique(feature, return_counts=True)
        indices = np.arange(len(values) - 1)
        if len(values) > MAX_BINS:
            indices = np.searchsorted(
                counts.cumsum(), np.arange(1, MAX_BINS) * len(feature) / MAX_BINS
            )
            indices = np.unique(np.minimum(indices, len(values) - 2))
        cuts.append(values[indices] / 2 + values[indices + 1] / 2)
    return cuts


def _build_block(table: pa.Table, cuts: Mapping[Hashable, list[np.ndarray]]) -> _Block:
    features = as_matrix(table["features"])
    labels = table["label"]
    hashes = table["lot"]
    labels = labels.to_numpy().astype(np.uint8)
    hashes = hashes.to_numpy().astype(np.uint32)
    rows_by_split = {}
    split_masks = zip(
        cuts, as_matrix(table["learned"]).T, as_matrix(table["watched"]).T
    )
    for split_key, train_mask, validation_mask in split_masks:
        row_indices = np.concatenate(
            [np.flatnonzero(train_mask), np.flatnonzero(validation_mask)]
        )
        bins = assign_bins(features[row_indices], cuts[split_key])
        bundles = bundle_features(bins[:, : train_mask.sum()], MAX_BINS)
        rows_by_split[split_key] = (
            pack_bit_planes(bins),
            labels[row_indices],
            hashes[train_mask],
            bundles,
        )
    return rows_by_split, {}


def _update_block(block: _Block, requests: Mapping[int, _PassRequest]) -> _Block:
    """Return the block with newly finished trees applied to the log-odds of the active models."""
    return block[0], {
        model_id: log_odds
        for model_id, log_odds, _ in _iter_current_log_odds(block, requests)
    }


def _iter_current_log_odds(
    block: _Block, requests: Mapping[int, _PassRequest]
) -> Iterator[tuple[int, np.ndarray, LeafFinder]]:
    """Yield each model's ID, its per-row log-odds from all finished trees, and the leaf finder."""
    rows_by_split, cached_log_odds = block
    for split_key, (bit_planes, labels, *_) in rows_by_split.items():
        find_leaves = make_leaf_finder(bit_planes, len(labels))
        for model_id in (
            i for i, request in requests.items() if request.division == split_key
        ):
            log_odds = np.full(
                len(labels), cached_log_odds.get(model_id, 0), np.float32
            )
            for splits, leaf_values in requests[model_id].finished:
                log_odds += leaf_values.take(find_leaves(splits))
            yield model_id, log_odds, find_leaves


def _compute_sparse_histograms(
    blocks: Iterable[_Block], requests: Mapping[int, _PassRequest]
) -> Iterator[dict]:
    """Sum ``_compute_histogram`` per model and batch of blocks, as sparse (size, indices, values)."""

    def compute_block_histograms(block: _Block) -> dict[int, np.ndarray]:
        return {
            model_id: _compute_histogram(
                block[0][requests[model_id].division],
                log_odds,
                find_leaves,
                requests[model_id],
            )
            for model_id, log_odds, find_leaves in _iter_current_log_odds(
                block, requests
            )
        }

    for batch in batched(map(compute_block_histograms, blocks), BLOCKS_PER_SUM):
        sparse_histograms = {}
        for model_id in requests:
            packed = sum(histograms[model_id] for histograms in batch)
            indices = np.flatnonzero(packed)
            sparse_histograms[model_id] = (
                len(packed),
                indices.astype(np.uint32),
                packed[indices],
            )
        yield sparse_histograms


def _compute_histogram(
    rows: _Rows, log_odds: np.ndarray, find_leaves: LeafFinder, request: _PassRequest
) -> np.ndarray:
    """Return packed sums: validation loss by label, then probability by leaf, feature, label and bin."""
    (_, labels, hashes, bundles), log_odds = rows, log_odds.clip(
        -MAX_LOG_ODDS, MAX_LOG_ODDS
    )
    num_train = len(hashes)
    losses = np.zeros(2, np.int64)
    validation_labels = labels[num_train:]
    negated_margins = log_odds[num_train:] * (
        1 - 2 * validation_labels.astype(np.float32)
    )
    np.add.at(
        losses,
        validation_labels,
        _pack_fixed_point(np.log(1 + np.exp(negated_margins))),
    )

    packed_probs = _pack_fixed_point(1 / (1 + np.exp(-log_odds[:num_train])))
    packed_probs *= hashes * np.uint32(request.scramble) <= int(
        request.subsample * (2**32 - 1)
    )
    tree_groups = []
    max_cells = min(MOST_CELLS, num_train // ROWS_PER_CELL)
    num_cells = math.inf
    for splits in request.growing:
        if (num_cells := num_cells * (len(splits) + 1)) > max_cells:
            tree_groups.append([])
            num_cells = len(splits) + 1
        tree_groups[-1].append((find_leaves(splits)[:num_train], len(splits) + 1))
    histograms = (
        compute_leaf_histograms(bundles, labels[:num_train], packed_probs, group)
        for group in tree_groups
    )
    return np.concatenate([losses, *histograms], axis=None)


def _pack_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values * UNIT).astype(np.int64) + ONE_ROW
