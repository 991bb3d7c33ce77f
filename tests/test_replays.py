"""Replay copies on small readings made up for the tests."""

from __future__ import annotations

import datetime as dt

from bedwatch.operators.readings import VALUE_COLUMNS, dedupe_readings, replay_origins, replayed_batches

NOON = dt.datetime(2026, 4, 1, 12)


def _readings(spark, rows):
    """Rows (id, minutes after noon or None, hpid); all other columns are null, as in malformed messages."""
    types = {c: "int" if c in ("hvec", "hvoc", "hvgc") else "string" for c in VALUE_COLUMNS}
    schema = ", ".join(["id bigint", "created_at timestamp_ntz", *[f"{c} {t}" for c, t in types.items()]])
    full = [(i, None if m is None else NOON + dt.timedelta(minutes=m), h, *[None] * (len(VALUE_COLUMNS) - 1)) for i, m, h in rows]
    return spark.createDataFrame(full, schema)


def test_copies_are_later_rows_within_the_hour(spark):
    rows = _readings(spark, [
        (1, 50, "A"), (2, 50, "A"),  # one instant: no copies of each other
        (3, 110, "A"), (4, 111, "A"),  # an hour after the first; the next one only repeats the third
        (5, 0, None), (6, 5, None), (7, 5, None), (8, 66, None),
        (10, 0, "B"), (9, 10, "B"),  # stored before the row that it repeats
        (11, None, "A"), (12, None, "A"),
    ])
    found = {r.id: r.original_id for r in replayed_batches(rows).collect()}
    assert found == {3: 1, 4: 3, 6: 5, 7: 5}
    kept = dedupe_readings(rows)
    assert kept.columns == rows.columns
    assert {r.id for r in kept.collect()} == {1, 2, 5, 8, 9, 10, 11, 12}


def test_no_readings_have_no_copies(spark):
    assert replayed_batches(_readings(spark, [])).count() == 0


def test_content_is_compared_by_numbers_of_fixed_width(spark):
    """Texts would make grouping, sorting and joining many readings slow; a value and NULL must not change places unseen."""
    rows = _readings(spark, [(1, 0, "A"), (2, 5, None), (3, 9, "A")])
    assert {kind for _, kind in replay_origins(rows).dtypes} == {"bigint", "timestamp_ntz"}
    moved = rows.selectExpr("id", "created_at", "if(id = 3, null, hpid) as hpid", "if(id = 3, hpid, null) as hpname", *VALUE_COLUMNS[2:])
    assert [r.id for r in replayed_batches(rows).collect()] == [3]
    assert replayed_batches(moved).count() == 0
