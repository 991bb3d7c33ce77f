"""Keeping one of each group of near copies moves no texts but those that have a copy."""

from __future__ import annotations

from pyspark.sql import Row

from bedwatch.llm import near_copies


def test_texts_without_a_copy_stay_where_they_are(spark, monkeypatch):
    texts = [" ".join(f"d{i}w{j}" for j in range(30)) for i in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (200, texts[1]), (201, texts[2] + " more"), (202, None), (203, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    moved, drop = [], type(docs).dropDuplicates
    monkeypatch.setattr(type(docs), "dropDuplicates", lambda self, subset=None: moved.append(self.count()) or drop(self, subset))
    kept = near_copies.keep_one(docs).collect()
    assert moved and moved[0] < 10
    assert len(kept) == len({r.doc_id for r in kept}) == 202
    by_text = sorted((r.text or "").removesuffix(" more") for r in kept)
    assert by_text == sorted(["", "", *texts])
    assert all(r in [Row(doc_id=i, text=t) for i, t in rows] for r in kept)
