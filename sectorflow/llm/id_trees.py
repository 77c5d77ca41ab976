"""Per-class Huffman trees over token ids, for hierarchical softmax.

Based on Morin and Bengio, "Hierarchical Probabilistic Neural Network Language Model" (2005). Each
internal node (fork) splits its probability between its two children, so token probabilities sum
to 1 without normalizing over the vocabulary.
"""

import heapq
from typing import NamedTuple

import numpy as np

from sectorflow.llm.batches import lengths_to_offsets


class TreePaths(NamedTuple):
    """One entry per internal node on a target's path: target index, node and branch (1 or -1).

    ``priors`` are the context-independent log odds of taking branch 1.
    """

    places: np.ndarray
    forks: np.ndarray
    sides: np.ndarray
    priors: np.ndarray


EMPTY_PATHS = TreePaths(*np.empty((2, 0), np.intp), *np.empty((2, 0), np.float32))


class IdTrees(NamedTuple):
    """Token paths stored as ``branches`` sliced by ``offsets``. Node f has branches 2f and 2f + 1."""

    branches: np.ndarray
    offsets: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(cls, classes: np.ndarray, log_probs: np.ndarray) -> "IdTrees":
        """Build trees giving frequent tokens short paths. A class of n has n - 1 internal nodes."""
        n_ids = len(classes)
        probs = np.exp(log_probs)
        priors = []
        parent_branch = np.full(2 * n_ids, -1, np.int32)
        for class_id in np.unique(classes):
            members = np.flatnonzero(classes == class_id)
            heap = sorted(zip(probs[members].tolist(), members.tolist()))
            while len(heap) > 1:
                (left_prob, left), (right_prob, right) = heapq.heappop(
                    heap
                ), heapq.heappop(heap)
                parent_branch[left], parent_branch[right] = (
                    2 * len(priors),
                    2 * len(priors) + 1,
                )
                heapq.heappush(heap, (left_prob + right_prob, n_ids + len(priors)))
                priors.append(right_prob / left_prob)
        levels = [parent_branch[:n_ids]]
        while (levels[-1] >= 0).any():
            levels.append(
                np.where(levels[-1] >= 0, parent_branch[n_ids + levels[-1] // 2], -1)
            )
        paths = np.stack(levels, axis=1)
        offsets = lengths_to_offsets((paths >= 0).sum(axis=1))
        return cls(paths[paths >= 0], offsets, np.log(priors).astype(np.float32))

    def turns(self, targets: np.ndarray) -> TreePaths:
        """Return each target's path within its class tree; ``places`` index the flattened targets."""
        starts = self.offsets.take(targets.ravel())
        depths = self.offsets.take(targets.ravel() + 1) - starts
        target_indices = np.repeat(np.arange(targets.size), depths)
        positions = (starts + depths - depths.cumsum()).take(
            target_indices
        ) + np.arange(len(target_indices))
        branches = self.branches.take(positions)
        nodes = (branches >> 1).astype(np.intp)
        signs = (branches & 1) * 2 - 1
        return TreePaths(
            target_indices, nodes, signs.astype(np.float32), self.priors.take(nodes)
        )

    def fork_shares(self, weights: np.ndarray) -> np.ndarray:
        """Sum the token weights in the subtree of each internal node."""
        return np.bincount(
            self.branches >> 1, np.repeat(weights, np.diff(self.offsets))
        )
