"""A prefix tree over ordered n-gram sets, searched for sets of high overlap."""

from __future__ import annotations

import numpy as np


class PrefixTree:
    """Sets of ascending 64-bit tokens, stored once per shared prefix.

    A node carries the tokens between its parent and the next branching; nodes
    stand level by level, so a search handles a whole level in a few NumPy calls."""

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        self.tokens = np.unique(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
        labels, self.levels = [], []
        shared = [_shared(sets[a], sets[b]) for a, b in zip(order, order[1:])]
        level = [(0, len(order), 0, -1)] if order else []
        offset = 0
        while level:
            nodes, below = [], []
            for lo, hi, depth, parent in level:
                inner = shared[lo : hi - 1]
                end = min(inner) if inner else len(sets[order[lo]])
                labels.append(sets[order[lo]][depth:end])
                sizes = self.sizes[order[lo:hi]]
                leaf = order[lo] if hi - lo == 1 else -1
                last = sets[order[lo]][end - 1] if end else np.uint64(0)
                nodes.append((parent, offset, offset + end - depth, end, sizes.min(), sizes.max(), leaf, last))
                offset += end - depth
                if hi - lo > 1:
                    cuts = [lo, *(lo + 1 + i for i, s in enumerate(inner) if s == end), hi]
                    below += [(a, b, end, len(nodes) - 1) for a, b in zip(cuts, cuts[1:])]
            columns = [np.array(c) for c in zip(*nodes)]
            self.levels.append(columns)
            level = below
        self.labels = np.searchsorted(self.tokens, np.concatenate(labels)) if labels else np.zeros(0, np.int64)

    def search(self, query: np.ndarray, percent: int, skip: np.ndarray) -> np.ndarray:
        """Stored sets whose intersection with `query` is at least `percent` of the
        union, leaving out those that `skip` marks. A subtree is left as soon as the
        overlap so far and the tokens left on either side can't reach the threshold."""
        member = np.zeros(len(self.tokens) + 1, dtype=np.int64)
        at = np.searchsorted(self.tokens, query)
        at = at[(at < len(self.tokens)) & (self.tokens[np.minimum(at, len(self.tokens) - 1)] == query)]
        member[at] = 1
        found, above = [], np.zeros(1, dtype=np.int64)
        for parent, start, end, depth, least, most, leaf, last in self.levels:
            overlap = above[parent]
            go = np.flatnonzero((overlap >= 0) & ~((leaf >= 0) & skip[leaf]))
            lengths = (end - start)[go]
            total = np.full(len(parent), -1, dtype=np.int64)
            if len(go):
                starts = np.cumsum(lengths) - lengths
                index = np.arange(lengths.sum()) + np.repeat(start[go] - starts, lengths)
                sums = np.concatenate([[0], np.cumsum(member[self.labels[index]])])
                got = overlap[go] + sums[starts + lengths] - sums[starts]
                left = np.minimum(len(query) - np.searchsorted(query, last[go], side="right") * (depth[go] > 0), most[go] - depth[go])
                possible = (100 + percent) * (got + left) >= percent * (len(query) + least[go])
                total[go[possible]] = got[possible]
                ends = go[possible & (leaf[go] >= 0)]
                found.append(leaf[ends])
            above = total
        return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    different = a[:n] != b[:n]
    return int(different.argmax()) if different.any() else n
