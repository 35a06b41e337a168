"""A burst trie that counts phrases given as arrays of word ids.

A phrase descends by its words' ids, one word a level. Below the few levels that
exist, containers hold whole phrases: tables of word ids and counts, in which equal
phrases are added up whenever the table has doubled. A container that stays
too large bursts into a level of smaller ones. Subtrees can be taken out as sorted
runs, which frees their memory; runs of the same phrases are added up elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Phrases a container holds before it bursts.
CONTAINER = 1 << 16


def sorted_run(ids: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases in the order of their word ids, equal ones added up; a column of ids is a phrase."""
    order = np.lexsort(ids[::-1])
    ids, n = ids[:, order], n[order]
    first = np.ones(len(n), bool)
    first[1:] = (ids[:, 1:] != ids[:, :-1]).any(axis=0)
    starts = np.flatnonzero(first)
    return ids[:, starts], np.add.reduceat(n, starts)


class PhraseTrie:
    def __init__(self, container: int = CONTAINER, level: int = 0):
        self.container, self.level = container, level
        self.children: dict[int, PhraseTrie] | None = None
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self._rows, self._full = 0, container

    def __len__(self) -> int:
        """Phrases held, equal ones counted again until they are added up."""
        return self._rows if self.children is None else sum(map(len, self.children.values()))

    def add(self, ids: np.ndarray, n: np.ndarray) -> None:
        """ids: a row for each word position, a column for each phrase; n: how often each occurs."""
        if not len(n):
            return
        if self.children is not None:
            branch = (ids[self.level] >> np.uint64(56)).astype(np.uint8)
            order = np.argsort(branch, kind="stable")
            ends = np.bincount(branch, minlength=256).cumsum()
            for b in np.unique(branch).tolist():
                at = order[ends[b - 1] if b else 0 : ends[b]]
                child = self.children.setdefault(b, PhraseTrie(self.container, self.level + 1))
                child.add(ids[:, at], n[at])
            return
        self._parts.append((ids, n))
        self._rows += len(n)
        if self._rows > self._full:
            ids, n = self._merged()
            self._parts, self._rows = [(ids, n)], len(n)
            self._full = 2 * len(n) + self.container
            if len(n) > self.container and self.level < len(ids):
                self.children, self._parts, self._rows = {}, [], 0
                self.add(ids, n)

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        return sorted_run(np.concatenate([i for i, _ in self._parts], axis=1), np.concatenate([n for _, n in self._parts]))

    def take(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All phrases as sorted runs, one for each container; the trie is empty afterwards."""
        if self.children is not None:
            for child in self.children.values():
                yield from child.take()
            self.children = {}
        elif self._parts:
            run = self._merged()
            self._parts, self._rows = [], 0
            yield run

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest subtrees until at most `keep` phrases are left."""
        while (held := len(self)) > keep:
            largest = max(self.children.values(), key=len) if self.children else self
            yield from largest.take()
            if len(self) == held:
                return
