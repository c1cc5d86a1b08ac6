"""Trees of bitmaps over sets of 64-bit hashes, to find pairs of similar sets without trying all pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Children of a node.
FAN_OUT = 8
#: Node pairs looked at in one step.
PAIRS = 1 << 15


@dataclass
class Level:
    """Nodes side by side: their OR-combined bitmaps, the range of their sets' sizes, the most hashes of
    a set that share bits with others, and the group that all their sets belong to (-1 if several)."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    shared: np.ndarray
    group: np.ndarray

    def above(self) -> Level:
        """The nodes' parents: up to ``FAN_OUT`` neighbours each."""
        at = np.arange(0, len(self.least), FAN_OUT)
        low, high = np.minimum.reduceat(self.group, at), np.maximum.reduceat(self.group, at)
        return Level(
            np.bitwise_or.reduceat(self.bits, at, axis=0), np.minimum.reduceat(self.least, at),
            np.maximum.reduceat(self.most, at), np.maximum.reduceat(self.shared, at), np.where(low == high, low, -1))


class SignatureTree:
    """A hierarchy over sets of hashes.  ``order`` names the set behind each leaf; neighbours share their least hash."""

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray, words: int):
        self.order = np.lexsort(([len(s) for s in sets], [s[0] for s in sets]))
        sizes = np.array([len(sets[i]) for i in self.order], np.int64)
        bits = np.zeros((len(sets), words), np.uint64)
        hashes = np.concatenate([sets[i] for i in self.order])
        place = hashes % np.uint64(64 * words)
        leaf = np.repeat(np.arange(len(sets)), sizes)
        np.bitwise_or.at(bits, (leaf, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
        shared = sizes - np.bitwise_count(bits).sum(1).astype(np.int64)
        self.levels = [Level(bits, sizes, sizes, shared, np.asarray(groups)[self.order])]
        while len(self.levels[-1].least) > FAN_OUT:
            self.levels.append(self.levels[-1].above())


def may_link(a: Level, i: np.ndarray, b: Level, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether nodes ``i`` and ``j`` can hold sets of different groups with a similarity of ``percent``.

    Two sets share at most the bits that both bitmaps hold, the hashes that
    fall on bits taken already, and never more than the smaller set.
    """
    common = np.bitwise_count(a.bits[i] & b.bits[j]).sum(1).astype(np.int64) + np.minimum(a.shared[i], b.shared[j])
    common = np.minimum(common, np.minimum(a.most[i], b.most[j]))
    enough = common * (100 + percent) >= percent * (a.least[i] + b.least[j])
    sizes = (a.most[i] * 100 >= b.least[j] * percent) & (b.most[j] * 100 >= a.least[i] * percent)
    return enough & sizes & ((a.group[i] != b.group[j]) | (a.group[i] < 0))


def candidate_pairs(a: SignatureTree, b: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (set of ``a``, set of ``b``) that may link, by walking down both trees at once.

    Pairs of nodes wait on a stack and are taken ``PAIRS`` at a time, deepest
    first, so memory stays bounded however many pairs there are.
    """
    i, j = len(a.levels) - 1, len(b.levels) - 1
    tops = np.indices((len(a.levels[i].least), len(b.levels[j].least))).reshape(2, -1)
    stack = [(i, j, *tops)]
    while stack:
        i, j, left, right = stack.pop()
        if len(left) > PAIRS:
            stack.append((i, j, left[PAIRS:], right[PAIRS:]))
            left, right = left[:PAIRS], right[:PAIRS]
        kept = may_link(a.levels[i], left, b.levels[j], right, percent)
        left, right = left[kept], right[kept]
        if not len(left):
            continue
        if i == j == 0:
            yield a.order[left], b.order[right]
        elif i >= j:
            stack.append((i - 1, j, *_children(left, right, len(a.levels[i - 1].least))))
        else:
            stack.append((i, j - 1, *_children(right, left, len(b.levels[j - 1].least))[::-1]))


def _children(parents: np.ndarray, others: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    children = (parents[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
    others = np.repeat(others, FAN_OUT)
    return children[children < count], others[children < count]


def links_between(
    left: list[np.ndarray], left_groups: np.ndarray, right: list[np.ndarray], right_groups: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Pairs of groups that hold sets with a Jaccard similarity of ``percent`` or more, enough to connect
    all groups that such pairs connect.  Sets are sorted, distinct and not empty; groups are numbers from 0."""
    if not left or not right:
        return []
    mean = (sum(map(len, left)) + sum(map(len, right))) / (len(left) + len(right))
    words = int(min(1024, 2 ** np.ceil(np.log2(max(4 * mean / 64, 4)))))
    trees = SignatureTree(left, left_groups, words), SignatureTree(right, right_groups, words)
    root = np.arange(max(left_groups.max(), right_groups.max()) + 1)
    links = []
    for some, others in candidate_pairs(*trees, percent):
        by_left = np.argsort(some, kind="stable")
        some, others = some[by_left], others[by_left]
        cuts = np.flatnonzero(np.diff(some)) + 1
        for i, own in zip(some[np.concatenate([[0], cuts])], np.split(others, cuts), strict=True):
            own = own[root[right_groups[own]] != root[left_groups[i]]]
            if not len(own):
                continue
            sizes = np.array([len(right[j]) for j in own])
            hashes = np.concatenate([right[j] for j in own])
            at = np.minimum(np.searchsorted(left[i], hashes), len(left[i]) - 1)
            common = np.add.reduceat((left[i][at] == hashes).astype(np.int64), np.cumsum(sizes) - sizes)
            for j in own[common * 100 >= (len(left[i]) + sizes - common) * percent]:
                one, other = root[left_groups[i]], root[right_groups[j]]
                if one != other:
                    root[root == other] = one
                    links.append((int(left_groups[i]), int(right_groups[j])))
    return links
