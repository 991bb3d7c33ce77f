"""Documents that share a passage by chance are not taken for a cluster of near copies."""

from __future__ import annotations

import random

import pyarrow as pa

from bedwatch.llm import near_copies as nc


def test_a_shared_passage_alone_links_nothing(spark, monkeypatch):
    random.seed(1)
    passages = [" ".join(f"p{i}w{j}" for j in range(nc.WORDS)) for i in range(41)]
    rows = [(i, " ".join([passages[i], *(f"{random.random()}" for _ in range(60)), passages[i + 1]])) for i in range(40)]
    rows.append((40, rows[0][1] + " more"))  # a true near copy
    seen, components = [], nc.components
    monkeypatch.setattr(nc, "components", lambda links, shelf: seen.append(links.distinct().count()) or components(links, shelf))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1).repartition(len(rows))  # no task sees a passage twice
    found = {r.doc_id: r.component_id for r in nc.near_copies(docs).collect()}
    assert found == {i: i % 40 for i in range(41)}
    assert seen[0] == 1


def _met(rows, size):
    """Pairs that meet, from rows (shingle, n, place, node) that arrive a few at a time."""
    schema = pa.schema([("shingle", pa.int64()), ("n", pa.int32()), ("place", pa.int32()), ("node", pa.int64())])
    batches = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema).to_batches(max_chunksize=size)
    return {(r["a"], r["b"], r["few"]) for batch in nc._meetings(iter(batches)) for r in batch.to_pylist()}


def test_meetings_do_not_depend_on_how_rows_arrive():
    many = nc.PAIRED + 9
    rows = [(1, 100, 0, i) for i in range(4)] + [(2, 100 + i, 0, 10 + i) for i in range(many)] + [(3, 100, 0, 0), (3, 100, 90, 9), (3, 200, 0, 8)]
    pairs = {(a, b, True) for a in range(4) for b in range(a + 1, 4)}
    star = {(10, 10 + i, False) for i in range(1, many)}
    assert _met(rows, 1_000) == pairs | star  # the sets of the last shingle differ too much in place or size
    for size in (1, 3, nc.PAIRED, nc.PAIRED + 5):
        found = _met(rows, size)
        assert {p for p in found if p[2]} == pairs and {p for p in found if not p[2]} == star
