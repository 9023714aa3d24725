"""Learn a partitioning of vector space from the k-nearest-neighbour (k-NN) graph of a sample."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from riskloom.llm.batches import get_positions_in_runs

GRAPH_NEIGHBOURS = 10
GRAPH_BLOCK_ROWS = 256
REFINEMENT_ROUNDS = 15
MAX_IMBALANCE = 1.05
TRAINING_STEPS = 60


@dataclass(frozen=True)
class Router:
    """A softmax classifier mapping a vector's direction to the partitions holding its neighbours."""

    centre: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int = 0) -> Self:
        """Split the sample's k-NN graph into balanced partitions and train a classifier on them."""
        points = normalise_vectors(sample)
        graph = build_knn_graph(points)
        centre = points.mean(axis=0)
        scale = max(np.sqrt(((points - centre) ** 2).sum(axis=1).mean()), 1e-6)
        features = ((points - centre) / scale).astype(np.float32)
        labels = partition_graph(
            graph, features, num_partitions, np.random.default_rng(seed)
        )
        weights, bias = _fit_softmax(
            features, _compute_soft_labels(graph, labels, num_partitions)
        )
        return cls(centre, weights / scale, bias)

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log-probability of each partition for each vector."""
        logits = (normalise_vectors(vectors) - self.centre) @ self.weights + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit L2 norm."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including itself or a duplicate."""
    k, points = min(GRAPH_NEIGHBOURS + 1, len(points)), points.astype(np.float32)
    blocks = np.split(points, range(GRAPH_BLOCK_ROWS, len(points), GRAPH_BLOCK_ROWS))
    return np.vstack(
        [np.argpartition(block @ points.T, -k)[:, -k:].copy() for block in blocks]
    )


def partition_graph(
    graph: np.ndarray, points: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Find balanced partitions with a small edge cut by capacity-constrained label propagation."""
    capacity = int(np.ceil(MAX_IMBALANCE * len(graph) / num_partitions))
    seed_points = points[rng.choice(len(points), num_partitions, replace=False)]
    labels = _assign_with_capacity(points @ seed_points.T, capacity)
    for _ in range(REFINEMENT_ROUNDS):
        votes = _compute_soft_labels(graph, labels, num_partitions)
        np.add.at(votes, (graph, labels[:, None]), 1 / graph.shape[1])
        # Votes from two-hop neighbours break ties and keep partitions connected.
        labels = _assign_with_capacity(
            votes + sum(votes[neighbours] for neighbours in graph.T), capacity
        )
    return labels


def _assign_with_capacity(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign points to their best partition with spare capacity, highest affinity first."""
    labels = np.full(len(affinity), -1)
    remaining_capacity = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        best_partition = np.where(
            remaining_capacity > 0, affinity[unassigned], -np.inf
        ).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, best_partition], best_partition))
        unassigned = unassigned[order]
        best_partition = best_partition[order]
        within_capacity = (
            get_positions_in_runs(best_partition) < remaining_capacity[best_partition]
        )
        labels[unassigned[within_capacity]] = best_partition[within_capacity]
        remaining_capacity -= np.bincount(
            best_partition[within_capacity], minlength=len(remaining_capacity)
        )
    return labels


def _compute_soft_labels(
    graph: np.ndarray, labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    soft_labels = np.zeros((len(graph), num_partitions), np.float32)
    np.add.at(
        soft_labels, (np.arange(len(graph))[:, None], labels[graph]), 1 / graph.shape[1]
    )
    return soft_labels


def _fit_softmax(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases by minimising cross-entropy with Adam."""
    design_matrix = np.column_stack([features, np.full(len(features), 0.1, np.float32)])
    weights = np.zeros((design_matrix.shape[1], targets.shape[1]), np.float32)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(TRAINING_STEPS):
        logits = design_matrix @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = design_matrix.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights -= (
            0.5
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-6)
        )
    return weights[:-1].astype(float), 0.1 * weights[-1].astype(float)
