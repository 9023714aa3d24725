"""Exact histograms by leaf, feature, label and bin, used to find tree splits.

Building one histogram per feature dominates the cost of growing a tree, so features with few
distinct bin combinations are bundled and each combination is encoded as a single code. Each row is
accumulated once per bundle, and the feature histograms are derived from the bundle histograms.
"""

import math
from collections.abc import Sequence

import numpy as np

# Codes must fit in one byte, and bundling only pays off when many rows share each code.
MOST_CODES, ROWS_PER_CODE = 256, 400

# The code matrix (bundles x rows); each bundle's offset in the global code space; the global codes
# sorted by target feature and bin; and the end offset of each (feature, bin) in that sorted array.
FeatureBundles = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def bundle_features(bins: np.ndarray, num_bins: int) -> FeatureBundles:
    """Greedily assign each binned feature to the bundle where it adds the fewest codes."""
    max_codes = min(MOST_CODES, bins.shape[1] // ROWS_PER_CODE)
    codes = []
    bin_maps = []
    used_bins = [np.flatnonzero(np.bincount(feature_bins)) for feature_bins in bins]
    for feature in sorted(range(len(bins)), key=lambda i: -len(used_bins[i])):
        joint_keys = [
            row_codes.astype(np.uint16) * num_bins + bins[feature]
            for row_codes in codes
        ]
        distinct_keys = [np.flatnonzero(np.bincount(keys)) for keys in joint_keys]
        if candidates := [
            i for i, keys in enumerate(distinct_keys) if 0 < len(keys) <= max_codes
        ]:
            best = min(
                candidates,
                key=lambda i: len(distinct_keys[i]) - distinct_keys[i][-1] // num_bins,
            )
            row_keys, used_keys = joint_keys[best], distinct_keys[best]
            prior_map = {
                f: lookup[used_keys // num_bins]
                for f, lookup in bin_maps.pop(best).items()
            }
            del codes[best]
        else:
            row_keys, used_keys, prior_map = bins[feature], used_bins[feature], {}
        key_to_code = np.searchsorted(
            used_keys, np.arange(MOST_CODES * num_bins)
        ).astype(np.uint8)
        codes.append(key_to_code.take(row_keys))
        bin_maps.append(prior_map | {feature: used_keys % num_bins})

    offsets, sources, targets = [0], [], []
    for bin_map in bin_maps:
        for feature, lookup in bin_map.items():
            sources.append(offsets[-1] + np.arange(len(lookup)))
            targets.append(feature * num_bins + lookup)
        offsets.append(offsets[-1] + len(sources[-1]))
    sources = np.concatenate(sources)
    targets = np.concatenate(targets)
    bin_ends = (
        np.bincount(targets, minlength=len(bins) * num_bins)
        .cumsum()
        .reshape(-1, num_bins)
    )
    return np.array(codes), np.array(offsets), sources[targets.argsort()], bin_ends


def compute_leaf_histograms(
    bundles: FeatureBundles,
    labels: np.ndarray,
    values: np.ndarray,
    trees: Sequence[tuple[np.ndarray, int]],
) -> np.ndarray:
    """Sum integer ``values`` by leaf, feature, label and bin, concatenating all trees' leaves.

    Each tree is a pair of per-row leaf indices and its leaf count. All trees share one joint
    histogram over the observed combinations of leaves and label.
    """
    (codes, offsets, sources, bin_ends), dims = bundles, [
        2,
        *(size for _, size in trees),
    ]
    cell_ids = labels.astype(np.min_scalar_type(math.prod(dims)))
    for leaf_ids, size in trees:
        cell_ids *= size
        cell_ids += leaf_ids
    indices = cell_ids.astype(np.intp)
    observed = np.zeros(math.prod(dims), bool)
    observed[indices] = True
    cell_offsets = ((observed.cumsum() - 1) * offsets[-1]).take(indices)
    joint_hist = np.zeros((observed.sum(), offsets[-1]), np.int64)
    for offset, row_codes in zip(offsets, codes):
        np.add.at(
            joint_hist.ravel()[offset:],
            np.add(cell_offsets, row_codes, out=indices),
            values,
        )

    cell_labels, *leaf_ids = np.unravel_index(np.flatnonzero(observed), dims)
    groups = (
        (2 * ids + cell_labels, 2 * size) for ids, size in zip(leaf_ids, dims[1:])
    )
    by_code = np.array(
        [joint_hist[ids == i].sum(axis=0) for ids, size in groups for i in range(size)]
    )
    # The prefix sums may overflow and wrap around, but their differences remain exact.
    prefix_sums = np.zeros((len(by_code), len(sources) + 1), np.int64)
    by_code.take(sources, axis=1).cumsum(axis=1, out=prefix_sums[:, 1:])
    by_bin = np.diff(prefix_sums.take(np.append(0, bin_ends), axis=1))
    return by_bin.reshape(-1, 2, *bin_ends.shape).swapaxes(1, 2)
