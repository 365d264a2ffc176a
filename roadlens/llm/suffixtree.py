"""Suffix trees of number sequences and the questions that periodic runs need answered.

A tree is built from left to right (Ukkonen). Its nodes in the order of a walk, with the depth
of each one's parent, turn the lowest common ancestor of two leaves into the smallest depth
between them, which a table of minima over powers of two gives in constant time.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffixes of ``values``, whole numbers from 1 on.

    rank: place of each suffix in dictionary order; reversed_rank: the same with larger numbers
    first. In both, a suffix comes before those that it begins.
    """

    def __init__(self, values: np.ndarray, *, both_orders: bool = True):
        self.n = len(values)
        text = [*values.tolist(), 0]  # the end is smaller than all values
        width = max(text) + 1
        edges, starts, ends = _ukkonen(text, width)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        keys = keys[order]
        children = np.fromiter(edges.values(), np.int64, len(edges))[order]
        parents = keys // width
        first = np.searchsorted(parents, np.arange(len(starts) + 1)).tolist()
        lengths = np.minimum(np.array(ends), len(text)) - np.array(starts)
        self._walk(children.tolist(), first, lengths, parents, children, keys % width == 0, both_orders)

    def _walk(self, children, first, lengths, parents, nodes, closing, both_orders) -> None:
        parent = np.zeros(len(lengths), np.int64)
        parent[nodes] = parents
        visited, stack = [], [0]
        while stack:
            node = stack.pop()
            visited.append(node)
            stack += children[first[node] : first[node + 1]][::-1]
        visited = np.array(visited)
        # A node is visited after its parent, so depths are added up parents first.
        depth = lengths.tolist()
        up = parent.tolist()
        depth[0] = 0
        for node in visited[1:].tolist():
            depth[node] += depth[up[node]]
        depth = np.array(depth)
        counts = np.diff(first)
        leaves = visited[counts[visited] == 0]
        self.place = np.empty(self.n + 1, np.int64)  # of each suffix's leaf in the walk
        at = np.empty(len(lengths), np.int64)
        at[visited] = np.arange(len(visited))
        suffixes = self.n + 1 - depth[leaves]
        self.place[suffixes] = at[leaves]
        self.rank = np.empty(self.n + 1, np.int64)
        self.rank[suffixes] = np.arange(self.n + 1)
        level = depth[parent[visited]].astype(np.int32)
        self.levels, reach = [level], 1
        while len(level) > reach:
            level = np.minimum(level[:-reach], level[reach:])
            self.levels.append(level)
            reach *= 2
        if not both_orders:
            return
        ends_here = dict(zip(parents[closing].tolist(), nodes[closing].tolist(), strict=True))
        found, stack = [], [0]
        while stack:
            node = stack.pop()
            below = children[first[node] : first[node + 1]]
            if not below:
                found.append(node)
            elif node in ends_here:
                stack += below[1:]
                stack.append(below[0])
            else:
                stack += below
        self.reversed_rank = np.empty(self.n + 1, np.int64)
        self.reversed_rank[self.n + 1 - depth[found]] = np.arange(self.n + 1)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values the suffixes at ``a`` and at ``b`` (other places) have in common."""
        x, y = self.place[a], self.place[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        power = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(power):
            of = power == k
            level = self.levels[k]
            out[of] = np.minimum(level[low[of]], level[high[of] - (1 << int(k))])
        return out


def _ukkonen(text: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Edges as node * width + first value -> child, and each node's span of the text."""
    far = len(text)
    edges: dict[int, int] = {}
    starts, ends, links = [0], [0], [0]
    node = edge = length = pending = 0
    for i, value in enumerate(text):
        pending += 1
        last = 0
        while pending:
            if not length:
                edge = i
            child = edges.get(node * width + text[edge])
            if child is None:
                edges[node * width + text[edge]] = len(starts)
                starts.append(i)
                ends.append(far)
                links.append(0)
                if last:
                    links[last] = node
                last = 0
            else:
                span = ends[child] - starts[child]
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if text[starts[child] + length] == value:
                    length += 1
                    if last:
                        links[last] = node
                    break
                middle = len(starts)
                cut = starts[child] + length
                starts += [starts[child], i]
                ends += [cut, far]
                links += [0, 0]
                edges[node * width + text[edge]] = middle
                edges[middle * width + value] = middle + 1
                edges[middle * width + text[cut]] = child
                starts[child] = cut
                if last:
                    links[last] = middle
                last = middle
            pending -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return edges, starts, ends


def _next_smaller(ranks: list[int]) -> list[int]:
    """For each place the next one with a smaller rank."""
    out, open_places = [0] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            out[open_places.pop()] = i
        open_places.append(i)
    return out[:-1]


def periodic_runs(values: np.ndarray, shortest: int) -> np.ndarray:
    """Start, length and period of every maximal stretch of at least ``shortest`` values and two
    periods, ordered by start and period.

    The longest Lyndon word at a place ends where the next smaller suffix begins. Each run has
    one as its root in one of the two orders, so extending the roots to both sides finds all runs.
    """
    n = len(values)
    forward, backward = SuffixTree(values), SuffixTree(values[::-1], both_orders=False)
    found = []
    for ranks in (forward.rank, forward.reversed_rank):
        ends = np.array(_next_smaller(ranks.tolist()), np.int64)
        starts = np.arange(n)
        # Suffix n - i of the reversed values is what stands before place i, read backwards.
        right = forward.common(starts, ends)
        left = backward.common(n - starts, n - ends)
        found.append(np.stack([starts - left, ends - starts + left + right, ends - starts], 1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(shortest, 2 * runs[:, 2])]
    runs = np.unique(runs, axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]
