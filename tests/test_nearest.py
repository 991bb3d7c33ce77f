"""Nearest open ER: the grid search equals a brute-force search over all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

from bedwatch.operators.dashboard import EARTH_RADIUS_KM, nearest_open_er


def haversine(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_grid_search_equals_brute_force(spark):
    # Made-up hospitals: a dense cluster, a sparse spread and a few far away, so that
    # the search has to widen over several grid levels.
    rnd = random.Random(7)
    points = [(37.5 + rnd.uniform(-0.05, 0.05), 127.0 + rnd.uniform(-0.05, 0.05)) for _ in range(120)]
    points += [(rnd.uniform(33.5, 38.5), rnd.uniform(125.0, 130.0)) for _ in range(60)]
    points += [(10.0, 100.0), (-20.0, 150.0), (60.0, 20.0)]
    hospitals, readings = [], []
    t = dt.datetime(2026, 4, 6, 12, 0)
    for i, (lat, lon) in enumerate(points):
        hpid = f"H{i:04d}"
        hvec = rnd.choice([-3, -1, 0, 1, 5, 12]) if i < len(points) - 3 else -2
        hospitals.append((hpid, f"병원{i}", round(lat, 7), round(lon, 7)))
        readings.append((i, hpid, hvec, t))
    hdf = spark.createDataFrame(
        [(h, n, str(la), str(lo)) for h, n, la, lo in hospitals], "hpid string, hpname string, lat string, lon string"
    ).selectExpr("hpid", "hpname", "CAST(lat AS DECIMAL(10,7)) AS wgs84_lat", "CAST(lon AS DECIMAL(10,7)) AS wgs84_lon")
    rdf = spark.createDataFrame(readings, "id long, hpid string, hvec int, created_at timestamp_ntz")
    got = {r.hpid: (r.nearest_hpid, round(r.distance_km, 6), r.nearest_hvec) for r in nearest_open_er(rdf, hdf).collect()}

    coords = {h: (float(round(la, 7)), float(round(lo, 7))) for h, _, la, lo in hospitals}
    beds = {r[1]: r[2] for r in readings}
    want = {}
    for h, v in beds.items():
        if v >= 0:
            continue
        best = min(((haversine(coords[h], coords[o]), o) for o, w in beds.items() if w >= 1 and o != h), default=None)
        if best:
            want[h] = (best[1], round(best[0], 6), beds[best[1]])
    assert got == want
