"""Random trees for a chosen-path similarity join, and exact Jaccard comparison of blocks of sets.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from dealmill.llm.words import mix64

_BRANCHING_FACTOR = 4
_CELLS_PER_BATCH = 2**17
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest of independent trees, sized to achieve ``recall`` for pairs at the ``threshold``.

    Each node has four branches, each with its own MinHash functions. On each branch, a set is
    routed to the child keyed by the shingles those functions select. The number of shingles is
    chosen so that a pair at the threshold shares one child on average, while less similar pairs
    quickly diverge.
    """

    threshold: Fraction
    recall: float
    depth: int
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.depth >= 1):
            raise ValueError(
                "Expected 0 < threshold <= 1, 0 < recall < 1 and a positive depth"
            )

    @property
    def selected(self) -> int:
        """The number of shingles selected per branch."""
        return max(int(math.log(1 / _BRANCHING_FACTOR, min(self.threshold, 0.95))), 1)

    def survival(self, similarity: float) -> float:
        """Return the probability that two sets share a full-depth path in a single tree."""
        probability = 1.0
        for _ in range(self.depth):
            probability = (
                1 - (1 - similarity**self.selected * probability) ** _BRANCHING_FACTOR
            )
        return probability

    def roots(self) -> np.ndarray:
        """Return the root node ID of each tree."""
        miss_probability = max(1 - self.survival(float(self.threshold)), 1e-18)
        num_trees = math.ceil(math.log(1 - self.recall, miss_probability))
        return np.random.default_rng(self.seed).integers(
            2**63, size=num_trees, dtype=np.uint64
        )

    def hash_functions(self, nodes: np.ndarray) -> np.ndarray:
        """Return the MinHash seeds for ``nodes``, with one row per branch."""
        salts = mix64(np.arange(_BRANCHING_FACTOR * self.selected, dtype=np.uint64))
        return mix64(nodes.view(np.uint64)[:, None] ^ salts).reshape(-1, self.selected)


def children(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the child node ID on each branch for a non-empty set of shingle hashes."""
    multipliers = seeds.ravel().astype(np.uint32) | np.uint32(1)
    values = (shingles.view(np.uint64) >> np.uint64(32)).astype(np.uint32) | np.uint32(
        1
    )
    minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    batch_size = max(_CELLS_PER_BATCH // len(multipliers), 1)
    for start in range(0, len(values), batch_size):
        np.minimum(
            minhashes,
            (values[start : start + batch_size, None] * multipliers).min(axis=0),
            out=minhashes,
        )
    return mix64(seeds + minhashes.reshape(seeds.shape)).sum(axis=1).view(np.int64)


def similar_pairs(
    shingles: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (left, right) set index pairs with Jaccard similarity of at least ``threshold``.

    The sets are concatenated in ``shingles``, with their lengths in ``sizes``.
    """
    _, col_idx, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(frequencies[col_idx] > 1)
    shared = shared[np.argsort(col_idx[shared])]
    row_idx = np.repeat(np.arange(len(sizes)), sizes)[shared]
    col_idx = (np.cumsum(frequencies > 1) - 1)[col_idx[shared]]

    intersection = np.zeros((len(left), len(right)), np.int64)
    num_cols = np.count_nonzero(frequencies > 1)
    for start in range(0, num_cols, _SHINGLES_PER_BATCH):
        chunk = slice(*np.searchsorted(col_idx, [start, start + _SHINGLES_PER_BATCH]))
        incidence = np.zeros(
            (len(sizes), min(num_cols - start, _SHINGLES_PER_BATCH)), np.float32
        )
        incidence[row_idx[chunk], col_idx[chunk] - start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    union = sizes[left, None] + sizes[right] - intersection
    left_idx, right_idx = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return left[left_idx], right[right_idx]


def find_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges linking each non-root node to the root of its connected component.

    The result preserves connectivity and has fewer edges than nodes.
    """
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    parent = np.arange(len(node_ids))
    while (parent[src] != parent[dst]).any():
        low, high = np.sort([parent[src], parent[dst]], axis=0)
        np.minimum.at(parent, high, low)
        while (parent != parent[parent]).any():
            parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(len(node_ids)))
    return node_ids[non_roots], node_ids[parent[non_roots]]
