"""Suffix arrays by induced sorting, and permuted longest common prefixes."""

from __future__ import annotations

import numpy as np


def _classify(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last suffix counts as smaller."""
    step = np.sign(s[1:] - s[:-1])
    # In a run of equal symbols, the first change after it decides.
    at = np.where(step != 0, np.arange(len(step)), len(step))
    change = np.minimum.accumulate(at[::-1])[::-1]
    return np.append(np.append(step, 1)[change] > 0, True)


def _induce(s: list[int], smaller: list[bool], ends: np.ndarray, leftmost: list[int]) -> list[int]:
    """Sort all suffixes, given the leftmost-smaller ones in order: larger ones forwards, smaller ones backwards."""
    sa = [-1] * len(s)
    tail = ends.tolist()
    for i in reversed(leftmost):
        c = s[i]
        tail[c] -= 1
        sa[tail[c]] = i
    head = [0, *ends[:-1].tolist()]
    for i in sa:
        if i > 0 and not smaller[i - 1]:
            c = s[i - 1]
            sa[head[c]] = i - 1
            head[c] += 1
    tail = ends.tolist()
    for k in range(len(s) - 1, -1, -1):
        i = sa[k]
        if i > 0 and smaller[i - 1]:
            c = s[i - 1]
            tail[c] -= 1
            sa[tail[c]] = i - 1
    return sa


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, in linear time.

    text holds integers from 0 on and ends with a 0 that occurs nowhere else.
    """
    n = len(text)
    smaller = _classify(text)
    first = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(text))
    s, kind = text.tolist(), smaller.tolist()
    if not len(first):
        return np.array(_induce(s, kind, ends, [n - 1]), np.int64)
    # Induced from any order, leftmost-smaller substrings come out sorted; equal ones get the same name.
    order = np.array(_induce(s, kind, ends, first.tolist()), np.int64)
    starts = np.zeros(n, bool)
    starts[first] = True
    order = order[starts[order]]
    length = np.full(n, 1)
    length[first[:-1]] = np.diff(first) + 1
    names = np.cumsum(_differs(text, order, length[order]))
    reduced = np.zeros(n, np.int64)
    reduced[order] = names
    reduced = reduced[first]
    if names[-1] + 1 == len(first):
        ranked = order
    else:
        ranked = first[suffix_array(reduced)]
    return np.array(_induce(s, kind, ends, ranked.tolist()), np.int64)


def _differs(text: np.ndarray, order: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether each substring of a sorted list differs from the one before it."""
    new = np.ones(len(order), bool)
    new[0] = False
    same = np.flatnonzero(length[1:] == length[:-1]) + 1
    k = 0
    while len(same):
        same = same[text[order[same] + k] == text[order[same - 1] + k]]
        k += 1
        done = length[same] == k
        new[same[done]] = False
        same = same[~done]
    return new


def common_prefixes(text: np.ndarray, sa: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position the suffix before it in the suffix array (-1: none) and the length of their common prefix.

    Taken in text order, the length falls by at most one from one position to the
    next, so all of them together take linear time.
    """
    before = np.full(len(text), -1, np.int64)
    before[sa[1:]] = sa[:-1]
    s, out, length = text.tolist(), [0] * len(text), 0
    for i, j in enumerate(before.tolist()):
        if j < 0:
            length = 0
            continue
        while s[i + length] == s[j + length]:
            length += 1
        out[i] = length
        if length:
            length -= 1
    return before, np.array(out, np.int64)
