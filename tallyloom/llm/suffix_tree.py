"""Longest common extensions of a sequence's places, from its suffix tree."""

from __future__ import annotations

from array import array

import numpy as np


def _tree(text: list[int], width: int) -> tuple[dict[int, int], array, array]:
    """Ukkonen's suffix tree: child of ``node * width + symbol``, and where nodes' edges begin and end.

    The last symbol must occur once.  Then leaves appear in the order of their suffixes.
    """
    n = len(text)
    begin, end, link = array("q", [0]), array("q", [0]), array("q", [0])
    child: dict[int, int] = {}
    node, edge, length, waiting = 0, 0, 0, 0
    for i, symbol in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            key = node * width + (text[edge] if length else symbol)
            below = child.get(key)
            if below is None:
                child[key] = len(begin)
                begin.append(i)
                end.append(n)
                link.append(0)
                joint = node
            else:
                at = begin[below]
                span = min(end[below], i + 1) - at
                if length >= span:
                    node, edge, length = below, edge + span, length - span
                    continue
                if text[at + length] == symbol:
                    if not length:
                        edge = i
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                joint = len(begin)
                child[key] = joint
                begin.extend((at, i))
                end.extend((at + length, n))
                link.extend((0, 0))
                begin[below] = at + length
                child[joint * width + text[at + length]] = below
                child[joint * width + symbol] = joint + 1
            if unlinked:
                link[unlinked] = joint
            unlinked = joint
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return child, begin, end


class Extensions:
    """Common extensions to the right in constant time: lowest common ancestors by a tour of the tree."""

    def __init__(self, symbols: np.ndarray):
        """``symbols`` are integers from 1 up to the sequence's length."""
        n = len(symbols)
        width = n + 2
        child, begin, end = _tree([*symbols.tolist(), 0], width)
        keys = np.fromiter(child.keys(), np.int64, len(child))
        below = np.fromiter(child.values(), np.int64, len(child))
        order = np.argsort(keys)[::-1]  # the tour takes the last child from its stack first
        parents, below = keys[order] // width, below[order]
        nodes = len(begin)
        count = np.bincount(parents, minlength=nodes)
        to = np.cumsum(count[::-1])[::-1]
        first, to, children = (to - count).tolist(), to.tolist(), below.tolist()
        span = (np.frombuffer(end, np.int64) - np.frombuffer(begin, np.int64)).tolist()
        # Every visit of a node adds its depth in symbols; between two leaves, the least is their ancestor's.
        tour, visits, stack = array("i"), array("q"), [(0, 0)]
        leaf = (count == 0).tolist()
        while stack:
            node, depth = stack.pop()
            if node < 0:
                tour.append(depth)
                continue
            depth += span[node]
            if leaf[node]:
                visits.extend((node, len(tour)))
            tour.append(depth)
            for i in range(first[node], to[node]):
                stack.append((-1, depth))
                stack.append((children[i], depth))
        found = np.frombuffer(visits, np.int64).reshape(-1, 2)
        by_suffix = np.argsort(found[:, 0])
        self.place = found[by_suffix, 1]
        self.rank = np.argsort(np.argsort(self.place))
        self.least = [np.frombuffer(tour, np.int32)]
        while 2 << (len(self.least) - 1) <= len(tour):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from places ``a`` on equal those from ``b`` on; ``a`` and ``b`` differ."""
        low, high = np.minimum(self.place[a], self.place[b]), np.maximum(self.place[a], self.place[b])
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = np.flatnonzero(level == k)
            row = self.least[k]
            out[own] = np.minimum(row[low[own]], row[high[own] + 1 - (1 << k)])
        return out
