"""Deep-shallow sorting of byte strings with the lengths of their common prefixes.

Multikey quicksort orders strings by their first bytes, a word of eight at a time. Groups that are
still tied share long prefixes; a blind trie orders each of them, reading every string twice at most.
"""

from __future__ import annotations

import numpy as np

#: Bytes that the quicksort looks at before a blind trie takes over.
SHALLOW = 16


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    apart = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (apart.bit_length() + 7) // 8


class _Node:
    """Where strings first differ: their common length, and a child for each next byte (-1: none)."""

    __slots__ = ("children", "depth")

    def __init__(self, depth: int, children: dict):
        self.depth, self.children = depth, children


def blind_trie_sort(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Order of ``strings``, and each one's common prefix with the one before it in that order.

    Equal strings keep their order; a string comes before those that it begins.
    """
    same: dict[bytes, list[int]] = {}
    for i, s in enumerate(strings):
        same.setdefault(s, []).append(i)
    root: _Node | bytes | None = None
    for s in same:
        if root is None:
            root = s
            continue
        # Blind descent: follow branching bytes only, to some string of the trie.
        node = root
        while isinstance(node, _Node):
            step = node.children.get(s[node.depth] if node.depth < len(s) else -1)
            node = next(iter(node.children.values())) if step is None else step
        split = common_prefix(s, node)
        # One comparison tells where the new string leaves the path.
        above, edge, at = None, None, root
        while isinstance(at, _Node) and at.depth < split:
            above, edge = at, s[at.depth] if at.depth < len(s) else -1
            at = at.children[edge]
        mine = s[split] if split < len(s) else -1
        if isinstance(at, _Node) and at.depth == split:
            at.children[mine] = s
            continue
        made = _Node(split, {mine: s, (node[split] if split < len(node) else -1): at})
        if above is None:
            root = made
        else:
            above.children[edge] = made
    order: list[int] = []
    common: list[int] = []
    stack: list[tuple[int, _Node | bytes]] = [(0, root)] if root is not None else []
    while stack:
        shared, node = stack.pop()
        if isinstance(node, _Node):
            first, *rest = sorted(node.children.items())
            stack.extend((node.depth, child) for _, child in reversed(rest))
            stack.append((shared, first[1]))
        else:
            order += same[node]
            common += [shared] + [len(node)] * (len(same[node]) - 1)
    return order, common


def shallow_groups(strings: list[bytes]) -> list[np.ndarray]:
    """Multikey quicksort: groups of strings with the same first ``SHALLOW`` bytes, in order."""
    heads = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), ">u8").reshape(len(strings), -1)
    heads = heads.astype(np.uint64)
    groups: list[np.ndarray] = []
    stack = [(np.arange(len(strings)), 0)]
    while stack:
        rows, word = stack.pop()
        if len(rows) < 2 or word == heads.shape[1]:
            if len(rows):
                groups.append(rows)
            continue
        values = heads[rows, word]
        pivot = values[len(values) // 2]
        low, high = values < pivot, values > pivot
        stack += [(rows[high], word), (rows[~(low | high)], word + 1), (rows[low], word)]
    return groups
