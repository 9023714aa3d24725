"""Tests for leaf assignment, leaf histograms and scoring with saved trees."""

import numpy as np
import pytest

from riskloom.operators.leaf_sums import bundle_features, compute_leaf_histograms
from riskloom.operators.trees import find_leaf_indices
from riskloom.plans.credit_models import scoring


def generate_random_splits(
    rng: np.random.Generator, num_splits: int, num_features: int, cuts: int
) -> list:
    return [
        tuple(rng.integers([i + 1, num_features, cuts]).tolist())
        for i in range(num_splits)
    ]


@pytest.mark.parametrize("size, width", [(0, 32), (1, 1), (31, 32), (31, 5), (300, 32)])
def test_leaf_indices_match_applying_splits_sequentially(size, width):
    rng = np.random.default_rng(size)
    bins = rng.integers(0, width, (4, 1003), np.uint8)
    splits = generate_random_splits(rng, size, 4, 9)
    expected = np.zeros(1003, int)
    for new_leaf, (leaf, feature, threshold) in enumerate(splits, start=1):
        expected[(expected == leaf) & (bins[feature] > threshold)] = new_leaf
    assert find_leaf_indices(bins, splits).tolist() == expected.tolist()


@pytest.mark.parametrize("size, additions_per_row", [(0, 5), (7, 5), (60_000, 2)])
def test_feature_bundling_gives_exact_histograms_with_fewer_additions(
    size, additions_per_row
):
    rng = np.random.default_rng(size)
    feature_a, feature_b, low_cardinality, labels, *leaf_indices = rng.integers(
        0, [32, 32, 3, 2, 4, 9], (size, 6), "u1"
    ).T
    bins = np.array(
        [feature_a, low_cardinality, feature_a > 20, feature_b, feature_b // 2],
        np.uint8,
    )
    values = rng.integers(0, 2**44, size)
    expected = np.zeros((13, 5, 2, 32), np.int64)
    for leaf in leaf_indices[0], 4 + leaf_indices[1]:
        for feature, feature_bins in enumerate(bins):
            np.add.at(expected, (leaf, feature, labels, feature_bins), values)
    bundles = bundle_features(bins, 32)
    assert len(bundles[0]) == additions_per_row
    assert np.array_equal(
        compute_leaf_histograms(bundles, labels, values, [*zip(leaf_indices, (4, 9))]),
        expected,
    )
