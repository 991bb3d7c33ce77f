"""Vector searches against brute force, and archives against what was put in."""

from __future__ import annotations

import hashlib
import io
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedwatch.llm import archives, exact_search, nearest


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(12, 8))[rng.integers(0, 12, 900)] + rng.normal(scale=0.4, size=(900, 8))
    points[300:500] = points[300]  # one common vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (920, [1.0, None]), (940, [float("nan")] * 8), (960, [0.0] * 8)]
    return spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), points


def _best(points, i, k=20):
    scores = points @ points[i]
    scores[i] = -np.inf
    return [(int(j), scores[j]) for j in np.lexsort((np.arange(len(points)), -scores))[:k]]


def test_exact_search(vectors):
    df, points = vectors
    whole = np.vstack([np.floor(64 * points), np.zeros((61, 8))])  # the zero vector takes part here
    ids = [*range(900), 960]
    rows = exact_search.top_products(df, F.col("vec_id") % 100 == 0, shard_rows=300).collect()
    for i in range(0, 900, 100):
        scores = whole[ids] @ whole[i]
        scores[i] = -np.inf
        want = [(ids[j], int(scores[j])) for j in np.lexsort((ids, -scores))[:20]]
        assert [(r.vec_id, r.score) for r in sorted((r for r in rows if r.query_id == i), key=lambda r: r.rank)] == want


def test_nearest_recall_and_scores(vectors):
    df, points = vectors
    rows, hits = nearest.nearest(df, F.col("vec_id") % 20 == 0).collect(), 0
    for i in range(0, 900, 20):
        own = {r.vec_id: r.score for r in rows if r.query_id == i}
        want = _best(points, i)
        assert len(own) == 20 and all(abs(s - points[j] @ points[i]) < 1e-9 for j, s in own.items())
        hits += sum(s >= want[-1][1] - 1e-9 for s in own.values())
    assert hits / (45 * 20) >= 0.9
    assert nearest.nearest(df.limit(0), F.lit(True)).count() == 0
    assert nearest.nearest(df.filter("vec_id < 5"), F.col("vec_id") == 0).count() == 4


def test_archives_round_trip(spark):
    rows = [(i, None if i == 3 else f"http://a.example/{i}\r\n", text) for i, text in enumerate(["é" * 80, "é" * 80, None, "", "short", "short", "x" * 99, "x" * 99, "y\r\n\r\n" * 9000])]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = f"{spark.sparkContext.getCheckpointDir()}/archives-test"
    found = archives.read_packages(archives.write_packages(pages, folder), folder).orderBy("page_id").collect()
    for (i, _, html), r in zip(rows, found):
        payload = (html or "").encode()
        assert (r.page_id, r.payload_bytes, r.payload_digest) == (i, len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", 0, None) if i == 1 else ("response", None, payload))


def test_members_of_packages_with_wide_records():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for i in range(70_000):  # beyond the 65,535 of the plain directory
            package.writestr(zipfile.ZipInfo(str(i)), b"")
        package.writestr(zipfile.ZipInfo("last"), b"found")

    class Source(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    source = Source(out.getvalue())
    at, size = archives.members(source)["last"]
    assert source.getvalue()[at:at + size] == b"found"
