"""Tests for the lookup tables used to compute a boosted model's feature contributions."""

import numpy as np
import pytest

from riskloom.plans.credit_models import tree_impacts
from riskloom.plans.credit_models.tree_impacts import Leaf


def test_leaves_with_equal_ranges_share_one_lookup_table():
    path = (
        np.array([0, 2]),
        np.array([0.0, -np.inf]),
        np.array([np.inf, 5]),
        np.array([0.5, 0.25]),
    )
    tables = tree_impacts._tables(
        [Leaf(3.0, *path), Leaf(5.0, *(array[::-1] for array in path))]
    )
    assert [len(entries) for entries in tables.values()] == [1]
    contributions = tree_impacts._compute_contributions(
        np.array([[1.0, 7, 5], [0.0, 7, 5]]), tables
    )
    assert contributions == pytest.approx(np.array([[2.5, 0, 4.5], [-2.5, 0, 1.5]]))
