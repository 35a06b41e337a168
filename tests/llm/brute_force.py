"""Plain single-process statements of what the text operators return."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingles(text: str | None, n: int) -> set[tuple]:
    words = WORD.findall(lower(text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return set(zip(*(words[k:] for k in range(n))))


def near_duplicates(docs: dict[int, str | None], n: int, similarity: float = 0.8) -> dict[int, tuple[int, int]]:
    """id -> (set size, smallest reachable id), comparing all pairs that share a shingle."""
    sets = {doc: shingles(text, n) for doc, text in docs.items()}
    parent = {doc: doc for doc in docs}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders: dict[tuple, list[int]] = {}
    for doc in sorted(docs):
        common: Counter = Counter()
        for s in sets[doc]:
            common.update(holders.get(s, ()))
        for other, k in common.items():
            if 100 * k >= 100 * similarity * (len(sets[doc]) + len(sets[other]) - k):
                a, b = sorted((root(doc), root(other)))
                parent[b] = a
        for s in sets[doc]:
            holders.setdefault(s, []).append(doc)
    return {doc: (len(sets[doc]), root(doc)) for doc in docs}


def leaks(docs: dict[int, str | None], items: dict[int, str], n: int = 5, containment: float = 0.8) -> set[tuple[int, int]]:
    lengths = {item: min(n, len(WORD.findall(text or ""))) for item, text in items.items()}
    sets = {item: shingles(items[item], k) for item, k in lengths.items() if k}
    words = {doc: len(WORD.findall(text or "")) for doc, text in docs.items()}
    return {
        (doc, item)
        for doc, text in docs.items()
        for item, s in sets.items()
        if words[doc] >= lengths[item]
        for held in [shingles(text, lengths[item])]
        if len(s & held) >= containment * len(s) - 1e-9
    }


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    times = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    covered = {k + j for k in range(len(words) - 2) if times[tuple(words[k : k + 3])] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def strict_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of emails, IP addresses, cards and phone numbers."""
    text = text or ""
    count = lambda m: len(re.sub("[^0-9]", "", m[0]))
    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= count(m) <= 19 and _luhn(re.sub("[^0-9]", "", m[0]))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= count(m) <= 15),
    )
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m))


def repeated_bytes(docs: dict[int, str | None], length: int) -> dict[int, tuple[int, int, int, str]]:
    """id -> size, bytes removed, runs removed, and the checksum of what stays."""
    raw = {doc: (text or "").encode() for doc, text in docs.items()}
    starts = Counter(t[k : k + length] for t in raw.values() for k in range(len(t) - length + 1))
    out = {}
    for doc, t in raw.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if starts[t[k : k + length]] > 1:
                gone[k : k + length] = b"\x01" * length
        runs = len(re.findall(b"\x01+", bytes(gone)))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[doc] = (len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out
