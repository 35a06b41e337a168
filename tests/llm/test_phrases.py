"""Phrase mining against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tripmart.llm.phrase_trie import PhraseTrie
from tripmart.llm.phrases import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def best_phrases(docs: list[tuple[str | None, str | None]], least: int, most: int) -> list[tuple]:
    """What `collocations` returns, counted phrase by phrase."""
    found: dict[str, Counter] = {}
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = tuple(re.findall(r"[^ \t]+", piece))
            counts = found.setdefault(lang or "und", Counter())
            counts.update(words[i : i + k] for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        total, rows = sum(n for p, n in f.items() if len(p) == 1), []
        longer = [(p, n) for p, n in f.items() if len(p) > 2 and n >= least]
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            inside = (n for q, n in longer if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * n >= 80 * a for n in inside):
                continue
            cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def made_up_docs() -> list[tuple[str | None, str | None]]:
    pick = random.Random(5)
    vocabulary = ["the", "The", "river", "blue", "straße", "a\xa0b", "of", "stone", "<x>", "ÉTÉ"]
    docs: list[tuple[str | None, str | None]] = [
        (pick.choice(["en", "de", None]), pick.choice([" ", "  ", "\t", ". ", "\n", " , "]).join(pick.choices(vocabulary, k=pick.randrange(60))))
        for _ in range(200)
    ]
    docs += [("en", "New York City council, new york city council")] * 9 + [("fr", "a b c d")] * 5
    return docs + [("en", None), ("en", ""), ("it", " \t\n"), ("en", "?!"), ("en", "one two " * 3000), (None, "word")]


def test_collocations(spark):
    docs = made_up_docs()
    # `word`, `n` and `prefix` are also names that the operator uses inside.
    df = spark.createDataFrame([(*d, 1, "x", 2) for d in docs], "lang string, text string, n int, word string, prefix int")
    for most, memory in ((2000, {}), (7, {"container": 10, "held": 60})):
        found = collocations(df.repartition(5), least=4, most=most, **memory)
        assert found.columns == COLUMNS
        assert sorted(map(tuple, found.collect())) == best_phrases(docs, 4, most)
    assert collocations(df.where("false")).count() == 0


def test_trie_counts_and_spills():
    pick = np.random.default_rng(1)
    ids = pick.integers(0, 1 << 63, 30).astype(np.uint64)[pick.integers(0, 30, (3, 4000))]
    trie, found, taken = PhraseTrie(container=50), Counter(), []
    for at in range(0, 4000, 500):
        trie.add(ids[:, at : at + 500], np.ones(500, np.int64))
        taken += trie.spill(keep=900)
        assert len(trie) <= 900
    for run, n in [*taken, *trie.take()]:
        phrases = list(map(tuple, run.T.tolist()))
        assert phrases == sorted(set(phrases))
        found.update(dict(zip(phrases, n.tolist())))
    assert found == Counter(map(tuple, ids.T.tolist()))
    assert len(trie) == 0
