"""A signature tree over token sets: finds which sets are similar without comparing all pairs.

Leaves are sets, as bitmaps over the tokens that at least two of them share. An inner node holds
the union (OR) of its children's bitmaps and the range of their sizes. Two nodes can only hold a
similar pair if the tokens common to both unions are enough for their smallest sets, so a
traversal of node pairs from the root down skips most pairs of sets. Pairs that other links have
already put in one component are skipped as well.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
#: Node pairs compared at a time; bounds the memory of the comparison.
_WORDS_AT_ONCE = 1 << 21


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    tokens, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.flatnonzero(counts > 1)
    place = np.full(len(tokens), -1)
    place[common] = np.arange(len(common))
    width = max(1, -(-len(common) // 64))
    out = np.zeros((len(sets), width * 8), np.uint8)
    row = np.zeros(width * 64, np.bool_)
    at = 0
    for i, one in enumerate(sets):
        bits = place[inverse[at : at + len(one)]]
        at += len(one)
        row[:] = False
        row[bits[bits >= 0]] = True
        out[i] = np.packbits(row)
    return out.view(np.uint64)


class _Labels:
    """Union-find over row numbers."""

    def __init__(self, labels: np.ndarray):
        _, first, inverse = np.unique(labels, return_index=True, return_inverse=True)
        self._up = first[inverse].tolist()

    def root(self, i: int) -> int:
        up = self._up
        while up[i] != i:
            up[i] = up[up[i]]
            i = up[i]
        return i

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self._up[max(a, b)] = min(a, b)

    def roots(self) -> np.ndarray:
        return np.fromiter(map(self.root, range(len(self._up))), np.int64, len(self._up))


def similar_components(sets: list[np.ndarray], percent: int, labels: np.ndarray | None = None) -> np.ndarray:
    """For each set, the number of a set that stands for its component.

    Two sets of distinct 64-bit tokens link when ``100 * common >= percent * union``. ``labels``
    names components known before; equal labels are one component from the start.
    """
    n = len(sets)
    known = np.arange(n) if labels is None else labels
    found = _Labels(known)
    sizes = np.fromiter(map(len, sets), np.int64, n)
    order = np.argsort(sizes, kind="stable")
    levels = [(_bitmaps([sets[i] for i in order]), sizes[order], sizes[order])]
    while len(levels[-1][0]) > 1:
        bits, low, high = levels[-1]
        cuts = np.arange(0, len(bits), FANOUT)
        levels.append((np.bitwise_or.reduceat(bits, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))

    def possible(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        bits, low, high = levels[level]
        keep = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        a, b = a[keep], b[keep]
        out = np.zeros(len(keep), np.bool_)
        step = max(1, _WORDS_AT_ONCE // bits.shape[1])
        common = np.concatenate(
            [np.bitwise_count(bits[a[i : i + step]] & bits[b[i : i + step]]).sum(1, dtype=np.int64) for i in range(0, len(a), step)]
            or [np.zeros(0, np.int64)]
        )
        # On the leaf level this is the exact test of the two sets.
        out[keep] = common * (100 + percent) >= percent * (low[a] + low[b])
        return out

    def children(level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(levels[level - 1][0])
        x = (a[:, None] * FANOUT + np.repeat(np.arange(FANOUT), FANOUT)).ravel()
        y = (b[:, None] * FANOUT + np.tile(np.arange(FANOUT), FANOUT)).ravel()
        keep = (x < size) & (y < size) & (x <= y if level > 1 else x < y)
        return x[keep], y[keep]

    a = b = np.zeros(1, np.int64)
    for level in range(len(levels) - 1, 1, -1):
        keep = possible(level, a, b)
        a, b = children(level, a[keep], b[keep])
    if len(levels) > 1:
        # Nodes just above the leaves: first each with itself, then the others, nearest first.
        keep = possible(1, a, b)
        a, b = a[keep], b[keep]
        near = np.argsort(b - a, kind="stable")
        a, b = a[near], b[near]
        at, step = 0, max(64, int(np.count_nonzero(a == b)))
        while at < len(a):
            x, y = children(1, a[at : at + step], b[at : at + step])
            at += step
            root = found.roots()[order]
            apart = root[x] != root[y]
            x, y = x[apart], y[apart]
            linked = possible(0, x, y)
            for i, j in zip(order[x[linked]].tolist(), order[y[linked]].tolist(), strict=True):
                found.join(i, j)
    return found.roots()
