"""The tree of hashes against a plain version."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from bedwatch.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, tree int, proof string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The top of ``nodes``, and for each the (left, right) of every level."""
    proofs, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for proof, i in zip(proofs, at):
            run = i // 3 * 3
            proof.append(("".join(level[run:i]), "".join(level[i + 1:run + 3])))
        at = [i // 3 for i in at]
        level = [sha(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def plain_manifest(rows):
    def leaf(row):
        return sha(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]])

    first = lambda x: (x is not None, x if x is not None else 0)
    source = lambda r: (r[1] is not None, (r[1] or "").encode())
    ordered = sorted(rows, key=lambda r: (source(r), first(r[0]), leaf(r)))
    groups = [list(g) for _, g in groupby(ordered, key=source)]
    trees = [plain_tree([leaf(r) for r in g]) for g in groups]
    root, upper = plain_tree([top for top, _ in trees])
    return [(r[0], r[1], leaf(r), top, root, proof + above) for g, (top, proofs), above in zip(groups, trees, upper) for r, proof in zip(g, proofs)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"b": 4, None: 3, "é": 1, "": 28}, {"big": 800, "x": 243, "y": 244, "z": 82}])
def test_leaves_subroots_root_and_proofs(spark, sizes, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 2)  # small blocks, so that few rows take several rounds
    monkeypatch.setattr(manifest, "BLOCK", 9)
    # Made up: null and shared ids, repeated rows, null fields, clashing column names.
    rows = [(None if i % 40 == 7 else i // 2, s, None if i % 3 else "ko", None if i % 5 == 0 else i, None if i % 11 == 3 else f"글 {i // 4}\n", 1, "x") for s, n in sizes.items() for i in range(n)]
    found = manifest.build(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    got = [(r.doc_id, r.source, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in found]
    assert sorted(got, key=str) == sorted(plain_manifest([r[:5] for r in rows]), key=str)


def test_proofs_lead_to_the_root_unless_a_field_changed(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"), F.lit(3).alias("n_chars"), F.concat(F.lit("t"), "id").alias("text"))
    changed = docs.withColumn("later", manifest.leaf("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text"))))
    built = manifest.build(changed, keep=("later",))
    wrong = built.filter(manifest.fold(F.col("later"), F.col("proof")) != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [5]


def test_an_empty_table_has_an_empty_manifest(spark):
    assert manifest.build(spark.createDataFrame([], SCHEMA)).collect() == []
