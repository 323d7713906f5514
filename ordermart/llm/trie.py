"""A byte trie stored in two flat arrays for vectorized traversal of many words at once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

NO_NODE, ROOT = 0, 1


def assign_node_ids(entries: Iterable[bytes]) -> dict[bytes, int]:
    """Assign a node ID to every prefix of the entries, in breadth-first order starting at `ROOT`."""
    prefixes = {
        entry[:length] for entry in entries for length in range(1, len(entry) + 1)
    }
    sorted_prefixes = sorted(sorted(prefixes), key=len)
    return {
        prefix: node_id for node_id, prefix in enumerate([b"", *sorted_prefixes], ROOT)
    }


class ByteTrie:
    """Trie with two-level child lookup: a byte's high nibble selects a page and its low nibble selects the child."""

    def __init__(self, node_ids: dict[bytes, int]) -> None:
        edges = [
            (node_ids[prefix[:-1]], prefix[-1], node_id)
            for prefix, node_id in node_ids.items()
            if prefix
        ]
        parents, labels, children = np.array(edges, np.int64).reshape(-1, 3).T
        used_slots, page_indices = np.unique(
            parents * 16 + (labels >> 4), return_inverse=True
        )
        self.size = len(node_ids) + 1
        self._page_starts = np.zeros(self.size * 16, np.int32)
        self._page_starts[used_slots] = np.arange(1, len(used_slots) + 1) * 16
        self._children = np.zeros((len(used_slots) + 1) * 16, np.int32)
        self._children[(page_indices + 1) * 16 + (labels & 15)] = children

    def step(self, nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte label, or `NO_NODE` if there is none."""
        return self._children[
            self._page_starts[nodes * 16 + (labels >> 4)] + (labels & 15)
        ]
