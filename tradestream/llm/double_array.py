"""A double-array trie over byte strings (Aoe, 1989), with vectorised traversal."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np

ROOT = 0


class DoubleArrayTrie:
    """A trie where ``byte`` leads to ``child = base[node] + byte`` if ``check[child] == node``.

    ``value[node]`` is the value of the key ending at that node, or -1 if there is none.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        base, check, value = {}, {}, {}
        occupied, search_start = bytearray([1]), 1
        queue = deque([(ROOT, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                base[node], search_start = _find_free_base(
                    occupied, list(children), search_start
                )
            for byte, group in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, group))

        size = max(base.values(), default=0) + 256
        self.base = _to_dense_array(base, size, missing=0)
        self.check = _to_dense_array(check, size, missing=-1)
        self.value = _to_dense_array(value, size, missing=-1)

    def step(
        self, nodes: np.ndarray, input_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of ``nodes`` with a child for their input byte, and those children."""
        children = self.base[nodes] + input_bytes
        valid_indices = np.flatnonzero(self.check[children] == nodes)
        return valid_indices, children[valid_indices]


def _find_free_base(
    occupied: bytearray, labels: list[int], search_start: int
) -> tuple[int, int]:
    """Return a base with free slots for all ``labels``, and the start index for the next search."""
    slot = max(search_start, labels[0])
    while True:
        occupied.extend(bytes(max(0, occupied.rfind(1) + 513 - len(occupied))))
        slot = occupied.find(0, slot)
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            return base, max(search_start, slot - 256)
        slot += 1


def _to_dense_array(
    values_by_index: dict[int, int], size: int, missing: int
) -> np.ndarray:
    array = np.full(size, missing, np.int32)
    array[list(values_by_index)] = list(values_by_index.values())
    return array
