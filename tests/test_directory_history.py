"""Versions of directory entries and the log of loads, against plain walks over the landed responses."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest

from bedwatch import datasets as ds
from bedwatch.plans import directory as plan
from bedwatch.plans import directory_history as history
from bedwatch.sources.conform import HOSPITAL_LIMITS
from bedwatch.sources.landed import Landed


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def loads(spark, folder):
    """All loads in order: (time, page, copy), accepted, reason and the last row of each hospital."""
    responses = plan.in_load_order(Landed(spark, folder).responses())
    found = {(r.fetched_at, r.page_no, r.copy): [r.accepted, r.reason, 0, {}] for r in history.gate_responses(responses, keep=("copy",)).collect()}
    for r in sorted(history.normalize_hospitals(responses, keep=("copy",)).collect(), key=lambda r: r.pos):
        load = found[r.fetched_at, r.page_no, r.copy]
        load[2] += 1
        load[3][r.hpid] = tuple(r[c] for c in plan.ATTRIBUTES)
    return sorted(found.items())


def stored(spark, folder):
    return {r.hpid: tuple(r[c] for c in plan.ATTRIBUTES) for r in Landed(spark, folder).hospitals().collect()}


def test_load_log(spark, folder):
    directory, want = stored(spark, folder), []
    limits = [("hpid", HOSPITAL_LIMITS["hpid"])] + [(c, HOSPITAL_LIMITS.get(c)) for c in plan.ATTRIBUTES]
    for (fetched_at, page_no, _), (accepted, reason, items, rows) in loads(spark, folder):
        kinds = ["added" if h not in directory else "unchanged" if directory[h] == row else "changed" for h, row in rows.items()]
        long = sum(any(n and len(v) > n for v, (_, n) in zip((h, *row), limits)) for h, row in rows.items())
        directory |= rows
        want.append((fetched_at, page_no, accepted, reason, items, len(rows), *map(kinds.count, ("added", "changed", "unchanged")), long))
    assert sorted(map(tuple, ds.directory_load_log(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_history(spark, folder):
    versions = {h: [(None, row)] for h, row in stored(spark, folder).items()}
    by_time = {}
    for (fetched_at, *_), (*_, rows) in loads(spark, folder):
        by_time.setdefault(fetched_at, {}).update(rows)
    for fetched_at, rows in sorted(by_time.items()):
        since = fetched_at.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Asia/Seoul")).replace(tzinfo=None)
        for h, row in rows.items():
            if h not in versions or versions[h][-1][1] != row:
                versions.setdefault(h, []).append((since, row))
    want = [(h, i + 1, since, own[i + 1][0] if i + 1 < len(own) else None, *row) for h, own in versions.items() for i, (since, row) in enumerate(own)]
    found = ds.directory_history(spark, folder)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    latest = found.filter("valid_to is null").select("hpid", *plan.ATTRIBUTES).collect()
    assert sorted(latest, key=str) == sorted(ds.directory_load(spark, folder).select("hpid", *plan.ATTRIBUTES).collect(), key=str)


def test_landing_responses_twice_changes_no_version(spark, sf0001):
    t = Landed(spark, sf0001)
    once, twice = (history.directory_history(t.hospitals(), r).collect() for r in (t.responses(), t.responses().union(t.responses())))
    assert sorted(once, key=str) == sorted(twice, key=str)
