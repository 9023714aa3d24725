"""Exact SHAP values for a saved gradient-boosted model, used for scoring and explanations.

A feature excluded from a coalition follows both branches of its splits, weighted by training row
count (Lundberg, Erion and Lee, "Consistent individualized feature attribution for tree
ensembles", 2018). Each leaf is then a product of one factor per feature on its path. Its Shapley
values are integrals of low-degree polynomials, which Gaussian quadrature evaluates exactly.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from riskloom.operators.arrays import as_lists, as_matrix
from riskloom.plans.credit_models.boosting import (
    BOOSTED_CALIBRATION,
    BOOSTED_TREES,
    Calibration,
    tree_inputs,
)
from riskloom.sources.sinks import join_path
from riskloom.sources.state import load_state

# Leaf feature indices -> feature ranges -> contributions, indexed by a bitmask of matched ranges.
ContributionTables = dict[
    tuple[int, ...], dict[tuple[tuple[float, float], ...], np.ndarray]
]


class Leaf(NamedTuple):
    """A leaf's log-odds, with the (low, high] range and training row fraction per path feature."""

    value: float
    features: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class BoostedModel:
    """A boosted ensemble represented by its leaves and intercept, in calibrated log-odds."""

    leaves: list[Leaf]
    intercept: float

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the trees from the Parquet files of a saved MLlib model and apply calibration."""
        path = join_path(model_dir, BOOSTED_TREES)
        calibration = load_state(spark, Calibration, model_dir, BOOSTED_CALIBRATION)
        trees: dict[int, dict[int, Row]] = defaultdict(dict)
        for tree_id, node in (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
        ):
            trees[tree_id][node.id] = node
        leaves = []
        for tree_id, _, weight in sorted(
            spark.read.parquet(f"{path}/treesMetadata").collect()
        ):
            # MLlib's margin is half the log-odds.
            leaves += _iter_leaves(
                trees[tree_id], 2 * weight * calibration.slope, at=0, path={}
            )
        return cls(leaves, calibration.intercept)

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``base_value`` and the SHAP array ``impacts``, which together sum to the log-odds."""
        leaves = self.leaves
        expected_value = sum(leaf.value * float(leaf.shares.prod()) for leaf in leaves)
        base_value = lit(self.intercept + expected_value)

        @arrow_udf("array<double>")
        def compute_impacts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tables = _tables(leaves)
            for batch in batches:
                yield as_lists(_compute_contributions(as_matrix(batch), tables))

        return df.withColumns(
            {"base_value": base_value, "impacts": compute_impacts(tree_inputs())}
        )


def _iter_leaves(
    nodes: dict[int, Row], weight: float, at: int, path: dict[int, tuple]
) -> Iterator[Leaf]:
    node = nodes[at]
    if node.leftChild < 0:
        lows, highs, shares = np.array(list(path.values())).reshape(-1, 3).T
        yield Leaf(
            weight * node.prediction,
            np.array(list(path), dtype=int),
            lows,
            highs,
            shares,
        )
        return
    feature = node.split.featureIndex
    threshold = node.split.leftCategoriesOrThreshold[0]
    low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
    branches = {
        node.leftChild: (low, min(high, threshold)),
        node.rightChild: (max(low, threshold), high),
    }
    row_count = sum(nodes[child].impurityStats[0] for child in branches)
    for child, bounds in branches.items():
        child_share = share * nodes[child].impurityStats[0] / row_count
        yield from _iter_leaves(
            nodes, weight, child, path | {feature: (*bounds, child_share)}
        )


def _tables(leaves: list[Leaf]) -> ContributionTables:
    """Precompute contribution lookup tables for the leaves.

    A leaf's contributions depend only on which of its conditions a row satisfies, so each
    combination is computed once.
    """
    degree = max(len(leaf.features) for leaf in leaves)
    nodes, weights = np.polynomial.legendre.leggauss(degree // 2 + 1)
    tables = defaultdict(lambda: defaultdict(float))
    for value, *path in (leaf for leaf in leaves if len(leaf.features)):
        features, lows, highs, shares = (array[path[0].argsort()] for array in path)
        bits = 1 << np.arange(len(features))[::-1]
        deltas = (np.arange(2 ** len(features))[:, None] & bits > 0) - shares
        factors = shares + (nodes[:, None, None] + 1) / 2 * deltas
        leave_one_out_products = factors.prod(axis=2, keepdims=True) / factors
        lookup_table = (
            value * deltas * np.tensordot(weights / 2, leave_one_out_products, 1)
        )
        tables[*features.tolist()][*zip(lows.tolist(), highs.tolist())] += lookup_table
    return tables


def _compute_contributions(
    inputs: np.ndarray, tables: ContributionTables
) -> np.ndarray:
    """Compute SHAP values for a batch. Input and output both have shape (applicants, features)."""
    columns = inputs.T.copy()
    contributions = np.zeros_like(inputs)

    @cache
    def is_in_range(feature: int, low: float, high: float) -> np.ndarray:
        return ((columns[feature] > low) & (columns[feature] <= high)).view(np.uint8)

    for features, tables_by_ranges in tables.items():
        group_contributions = np.zeros((len(inputs), len(features)))
        for ranges, lookup_table in tables_by_ranges.items():
            bitmask = np.zeros(len(inputs), np.min_scalar_type(len(lookup_table) - 1))
            for feature, bounds in zip(features, ranges):
                bitmask += bitmask + is_in_range(feature, *bounds)
            group_contributions += lookup_table.take(bitmask, axis=0)
        contributions[:, features] += group_contributions
    return contributions
