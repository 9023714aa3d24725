"""Gradient-boosted regression trees on binned features: scoring and MLlib model persistence."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from riskloom.functions.numbers import ColumnOrName
from riskloom.operators.arrays import as_lists, as_matrix
from riskloom.session import create_local_df
from riskloom.sources.sinks import join_path

# (leaf, feature, bin). The n-th split moves that leaf's rows above the bin to a new leaf n.
Split = tuple[int, int, int]

LeafFinder = Callable[[Sequence[Split]], np.ndarray]

# Score several Arrow batches together, as NumPy call overhead dominates on a single small batch.
MAX_CONCURRENT_BATCHES = 8

NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


class Tree(NamedTuple):
    """A tree's splits, ensemble weight (``step``), and per-leaf row counts, weights and means."""

    splits: list[Split]
    step: float
    rows: np.ndarray
    weights: np.ndarray
    means: np.ndarray

    @property
    def log_odds(self) -> np.ndarray:
        """Each leaf's contribution to the log-odds, which are twice MLlib's margin."""
        return 2 * self.step * self.means


def assign_bins(values: np.ndarray, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Return each value's bin index (the number of cuts below it), with one row per feature."""
    return np.array(
        [np.searchsorted(*pair) for pair in zip(cuts, values.T)], dtype=np.uint8
    )


def find_leaf_indices(bins: np.ndarray, splits: Sequence[Split]) -> np.ndarray:
    """Return the leaf index for each sample (column) of ``bins``."""
    return make_leaf_finder(pack_bit_planes(bins), bins.shape[1])(splits)


def pack_bit_planes(bins: np.ndarray) -> np.ndarray:
    """Pack bin indices into one row bitmap per feature and bit, least significant bit first."""
    bit_positions = range(int(bins.max(initial=1)).bit_length())
    return np.stack(
        [np.packbits(bins & (1 << bit), axis=1) for bit in bit_positions], axis=1
    )


def make_leaf_finder(bit_planes: np.ndarray, num_rows: int) -> LeafFinder:
    """Build a reusable ``find_leaf_indices`` that caches split comparisons across trees.

    ``bit_planes`` is the output of ``pack_bit_planes``.
    """

    @cache
    def get_right_mask(feature: int, cut: int) -> np.ndarray:
        mask = np.zeros(bit_planes.shape[2], np.uint8)
        cut = min(cut, 2 ** bit_planes.shape[1] - 1)
        for bit, plane in enumerate(bit_planes[feature]):
            (np.bitwise_and if cut >> bit & 1 else np.bitwise_or)(mask, plane, out=mask)
        return mask

    def find_leaves(splits: Sequence[Split]) -> np.ndarray:
        leaf_masks = [np.full((num_rows + 7) // 8, 255, np.uint8)]
        for leaf, feature, cut in splits:
            leaf_masks.append(leaf_masks[leaf] & get_right_mask(feature, cut))
            leaf_masks[leaf] ^= leaf_masks[-1]
        leaf_indices = np.zeros(num_rows, np.min_scalar_type(len(splits)))
        for bit in reversed(range(len(splits).bit_length())):
            masks_with_bit = (
                mask for leaf, mask in enumerate(leaf_masks) if leaf >> bit & 1
            )
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(
                reduce(np.bitwise_or, masks_with_bit), count=num_rows
            )
        return leaf_indices

    return find_leaves


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts the log-odds of label 1, with each feature's bin ``cuts``."""

    cuts: list[np.ndarray]
    trees: list[Tree]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``. Only cuts used as split thresholds are restored."""
        metadata = json.loads(
            spark.read.text(join_path(path, "metadata")).first().value
        )
        tree_metadata = sorted(
            spark.read.parquet(join_path(path, "treesMetadata")).collect()
        )
        node_rows = (
            spark.read.schema(NODE_SCHEMA)
            .parquet(join_path(path, "data"))
            .toArrow()
            .to_pylist()
        )
        nodes = {
            (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in node_rows
        }
        cuts = [set() for _ in range(metadata["numFeatures"])]
        for split in (
            node["split"] for node in nodes.values() if node["leftChild"] >= 0
        ):
            cuts[split["featureIndex"]].update(split["leftCategoriesOrThreshold"])
        cuts = [sorted(c) for c in cuts]

        def build_tree(tree_id: int, step: float) -> Tree:
            splits, leaves = [], [nodes[tree_id, 0]]
            for leaf, node in enumerate(leaves):
                while node["leftChild"] >= 0:
                    feature = node["split"]["featureIndex"]
                    [threshold] = node["split"]["leftCategoriesOrThreshold"]
                    splits.append((leaf, feature, cuts[feature].index(threshold)))
                    leaves.append(nodes[tree_id, node["rightChild"]])
                    leaves[leaf] = node = nodes[tree_id, node["leftChild"]]
            leaf_stats = [
                (n["rawCount"], n["impurityStats"][0], n["prediction"]) for n in leaves
            ]
            return Tree(splits, step, *np.transpose(leaf_stats))

        return cls(
            [np.array(c) for c in cuts],
            [build_tree(i, step) for i, _, step in tree_metadata],
        )

    def log_odds(self, features: ColumnOrName) -> Column:
        """Predict the log-odds from a feature array, which must have no missing values."""

        @arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunks in batched(batches, MAX_CONCURRENT_BATCHES):
                yield pa.array(
                    _predict_log_odds(
                        [self], as_matrix(pa.chunked_array(chunks))
                    ).ravel()
                )

        return predict(features)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model in the directory layout that ``GBTClassificationModel.load`` reads."""

        def build_metadata(class_name: str, **extra: int) -> str:
            metadata = {
                "class": f"org.apache.spark.ml.{class_name}",
                "uid": "trees",
                "timestamp": 0,
            }
            params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
            return json.dumps(
                metadata | params | {"sparkVersion": spark.version} | extra
            )

        counts = {"numFeatures": len(self.cuts), "numTrees": len(self.trees)}
        model_metadata = build_metadata(
            "classification.GBTClassificationModel", **counts
        )
        tree_metadata = build_metadata("regression.DecisionTreeRegressionModel")
        tree_rows = [(i, tree_metadata, tree.step) for i, tree in enumerate(self.trees)]
        node_rows = [
            (i, node) for i, tree in enumerate(self.trees) for node in self._nodes(tree)
        ]
        for name, rows, schema, file_format in (
            ("metadata", [(model_metadata,)], "value string", "text"),
            ("treesMetadata", tree_rows, "_1 int, _2 string, _3 double", "parquet"),
            ("data", node_rows, NODE_SCHEMA, "parquet"),
        ):
            df = create_local_df(spark, rows, schema).coalesce(1)
            df.write.save(join_path(path, name), file_format, "overwrite")

    def _nodes(self, tree: Tree) -> list[dict]:
        """Return nodes in preorder, pruning empty branches. Impurity is between-leaf variance."""
        moments = tree.weights * tree.means ** np.arange(3)[:, None]
        subtrees = [(stats, None) for stats in np.vstack([moments, tree.rows]).T]
        for new_leaf, (leaf, feature, cut) in reversed(
            list(enumerate(tree.splits, start=1))
        ):
            left, right = subtrees[leaf], subtrees[new_leaf]
            if left[0].any() and right[0].any():
                subtrees[leaf] = left[0] + right[0], (
                    feature,
                    self.cuts[feature][cut],
                    left,
                    right,
                )
            elif right[0].any():
                subtrees[leaf] = right
        nodes = []

        def visit(stats: np.ndarray, split_info: tuple | None) -> dict:
            weight, total, sum_squares, num_rows = stats.tolist()
            mean, mean_square = (
                x / weight if weight else 0.0 for x in (total, sum_squares)
            )
            split = {
                "featureIndex": -1,
                "leftCategoriesOrThreshold": [],
                "numCategories": -1,
            }
            node = {
                "id": len(nodes),
                "prediction": mean,
                "impurity": max(mean_square - mean**2, 0),
            }
            node |= {
                "impurityStats": [weight, total, sum_squares],
                "rawCount": int(num_rows),
            }
            node |= {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": split}
            nodes.append(node)
            if split_info:
                feature, threshold, *child_subtrees = split_info
                left, right = children = [visit(*subtree) for subtree in child_subtrees]
                weighted_impurity = sum(
                    c["impurity"] * c["impurityStats"][0] for c in children
                )
                node["gain"] = max(node["impurity"] - weighted_impurity / weight, 0)
                node |= {"leftChild": left["id"], "rightChild": right["id"]}
                split |= {
                    "featureIndex": feature,
                    "leftCategoriesOrThreshold": [float(threshold)],
                }
            return node

        visit(*subtrees[0])
        return nodes


def log_odds_by_group(
    models: Mapping[int, Sequence[BoostedTrees]],
    group: ColumnOrName,
    features: ColumnOrName,
) -> Column:
    """Predict an array of log-odds, one for each model in the row's group.

    All groups must have the same number of models.
    """

    @arrow_udf("array<double>")
    def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for chunks in batched(batches, MAX_CONCURRENT_BATCHES):
            groups, values = map(pa.chunked_array, zip(*chunks))
            groups = groups.to_numpy()
            values = as_matrix(values)
            predictions = np.empty((len(values), max(map(len, models.values()))))
            for key in np.unique(groups).tolist():
                predictions[groups == key] = _predict_log_odds(
                    models[key], values[groups == key]
                )
            yield as_lists(predictions)

    return predict(group, features)


def _predict_log_odds(models: Sequence[BoostedTrees], values: np.ndarray) -> np.ndarray:
    """Return one log-odds column per model. Models sharing a ``cuts`` object reuse comparisons."""
    finders, columns = {}, []
    for model in models:
        if id(model.cuts) not in finders:
            finders[id(model.cuts)] = make_leaf_finder(
                pack_bit_planes(assign_bins(values, model.cuts)), len(values)
            )
        find_leaves = finders[id(model.cuts)]
        columns.append(
            sum(tree.log_odds.take(find_leaves(tree.splits)) for tree in model.trees)
        )
    return np.column_stack(columns)
