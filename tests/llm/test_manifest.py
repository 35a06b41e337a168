"""The dataset manifest against a tree built node by node."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tripmart.llm.manifest import fold, leaf_digest, merkle_manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    values = [None if row[f] is None else str(row[f]) for f in FIELDS]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and the neighbours that each first node meets on its way there."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for k, proof in enumerate(proofs):
            proof += [x for j, x in enumerate(runs[at[k] // 2]) if j != at[k] % 2]
            at[k] //= 2
        nodes = [sha(*run) for run in runs]
    return nodes[0], proofs


def manifest(rows: list[dict]) -> list[tuple]:
    groups: dict[str | None, list[dict]] = {}
    for r in rows:
        groups.setdefault(r["lang"], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in names:
        ordered = sorted(groups[g], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        trees[g] = ordered, *tree([leaf(r) for r in ordered])
    root, last = tree([trees[g][1] for g in names])
    out = []
    for g, way in zip(names, last):
        ordered, subroot, proofs = trees[g]
        out += [(r["doc_id"], leaf(r), subroot, root, "".join(p + way)) for r, p in zip(ordered, proofs)]
    return sorted(out, key=repr)


def made_up_rows() -> list[dict]:
    pick = random.Random(2)
    ids = [*pick.sample(range(-200, 9000), 2600), -(2**63), 2**63 - 1, 2**62, -1, 0, 63, 64, None, None, 7000, 7000, 7000]
    rows = [
        {"doc_id": k, "source": pick.choice(["web", None]), "lang": pick.choice(["en"] * 9 + ["de", "fr"]), "n_chars": k and k % 99, "text": f"té {k}"}
        for k in dict.fromkeys(ids)
    ]
    rows += [rows[5], rows[5], rows[6] | {"text": None}, rows[7] | {"text": ""}, rows[8] | {"doc_id": None}, rows[9] | {"lang": None}]
    return rows + [rows[10] | {"lang": "", "doc_id": k} for k in range(3)]


def test_manifest(spark):
    rows = made_up_rows()
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    df = spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in rows], schema).repartition(7)
    # `part`, `slot` and `row` are also names that the operator uses inside.
    df = df.withColumns({"part": F.lit(1), "slot": F.lit("x"), "row": F.lit(None)})
    siblings = F.array_join(F.transform("path", lambda p: F.concat(p["left"], p["right"])), "")
    for settings in ({}, {"directory_rows": 3}):
        found = merkle_manifest(df, **settings).select("doc_id", "leaf", "subroot", "root", siblings, fold(F.col("leaf"), F.col("path")))
        found = found.collect()
        assert sorted((tuple(r)[:5] for r in found), key=repr) == manifest(rows)
        assert all(r[5] == r["root"] for r in found)


def test_changed_rows_fail_and_small_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    df = spark.createDataFrame([(k, "a", "en" if k else "de", k, "same") for k in range(6)], schema)
    changed = leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") + (F.col("doc_id") % 2), F.col("text"))
    rows = merkle_manifest(df, carry={"changed": changed})
    verified = rows.select("doc_id", fold(F.col("changed"), F.col("path")) == F.col("root")).collect()
    assert sorted(map(tuple, verified)) == [(k, k % 2 == 0) for k in range(6)]
    assert merkle_manifest(df.where("false")).count() == 0
    [single] = merkle_manifest(df.where("doc_id = 3")).collect()
    assert single["leaf"] == single["subroot"] == single["root"] and single["path"] == []
