"""A segment tree of a document's token counts, so an edit re-encodes only the surrounding text.

Leaves are runs of whole pre-tokens, split only where the tokenizer never merges. Each node stores
its subtree's character and token counts: the former locates the leaf at a position, and the latter
gives the total at the root. Node 1 is the root, and node ``i`` has children ``2i`` and ``2i + 1``.
"""

from dataclasses import dataclass

import numpy as np

from sectorflow.llm.subwords import Encoder

PIECES_PER_LEAF = 32
CHARS, TOKENS = 0, 1


def build_nodes(leaves: np.ndarray) -> np.ndarray:
    """Build the array of (characters, tokens) nodes, padding the leaves to a power of two."""
    level_size = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = np.zeros((2 * level_size, 2), np.int32)
    nodes[level_size : level_size + len(leaves)] = leaves
    while level_size > 1:
        nodes[level_size // 2 : level_size] = (
            nodes[level_size : 2 * level_size : 2]
            + nodes[level_size + 1 : 2 * level_size : 2]
        )
        level_size //= 2
    return nodes


@dataclass
class TokenCountTree:
    """A text and the segment tree of its character and token counts."""

    text: str
    nodes: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The token count of the whole text."""
        return int(self.nodes[1, TOKENS])

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing a character position."""
        node = 1
        start = 0
        char_counts = self.nodes[:, CHARS]
        while 2 * node < len(char_counts):
            node *= 2
            if position >= start + char_counts.item(node):
                start = start + char_counts.item(node)
                node = node + 1
        return node, start

    def replace(self, start: int, end: int, replacement: str, encoder: Encoder) -> int:
        """Replace ``text[start:end]`` and return the number of characters re-encoded.

        Whether two leaves can be encoded independently depends on the character on each side of
        their boundary, so the region also includes the leaves of characters adjacent to the edit.
        """
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, last_leaf_start = self._leaf_at(max(min(end, len(self.text) - 1), 0))
        region_end = last_leaf_start + int(self.nodes[last_leaf, CHARS])
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:start] + replacement + self.text[end:]

        pieces = encoder.pieces(region)
        n_slots = last_leaf - first_leaf + 1
        fits_in_place = len(pieces) <= 2 * PIECES_PER_LEAF * n_slots
        leaf_size = (
            max(PIECES_PER_LEAF, -(-len(pieces) // n_slots))
            if fits_in_place
            else PIECES_PER_LEAF
        )
        leaf_texts = [
            "".join(pieces[i : i + leaf_size]) for i in range(0, len(pieces), leaf_size)
        ]
        leaves = [
            (len(text), len(ids))
            for text, ids in zip(leaf_texts, encoder.encode_each(leaf_texts))
        ]
        if fits_in_place:
            self._overwrite(first_leaf, last_leaf, leaves)
        else:
            before = self.nodes[len(self.nodes) // 2 : first_leaf]
            after = self.nodes[last_leaf + 1 :]
            spliced = np.concatenate([before, leaves, after])
            self.nodes = build_nodes(spliced[spliced[:, CHARS] > 0])
        return len(region)

    def _overwrite(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Overwrite a range of leaf slots and recompute only their ancestors."""
        nodes = self.nodes
        nodes[first : last + 1] = 0
        nodes[first : first + len(leaves)] = leaves
        while first > 1:
            first, last = first // 2, last // 2
            children = nodes[2 * first : 2 * last + 2]
            nodes[first : last + 1] = children[::2] + children[1::2]
