"""Maintaining the hospital directory (``er_hospitals``) from landed directory responses.

An upsert replaces every column of a hospital it carries (NULLs included),
adds new hospitals and deletes none. Applying several responses in time
order therefore leaves, for each hospital, the row of the latest response
that carried it; that is computed in one aggregation rather than one pass
per response. The result is written as a new directory version and
published last, so a reader never sees a half-written directory and the
version being read is never overwritten.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedwatch.functions.time import LOCAL_TZ, instant_to_local
from bedwatch.operators.dimension import bounded_broadcast
from bedwatch.operators.feeds import normalize_hospitals
from bedwatch.sources import responses as rsp
from bedwatch.sources.conform import HOSPITAL_LIMITS, enforce_limits
from bedwatch.sources.landed import DIRECTORY_ENDPOINT, HOSPITAL_COLUMNS
from bedwatch.sources.storage import VersionedTable

ATTRIBUTES = (
    "hpname", "duty_addr", "duty_tel", "duty_eryn", "wgs84_lat", "wgs84_lon", "hpbdn",
    "mk_stroke", "mk_cardiac", "mk_trauma", "mk_pediatric", "region",
)


class DirectoryLoadError(RuntimeError):
    """A directory response was rejected (bad result code or unparsable XML)."""


def load_clock(tz: str = LOCAL_TZ) -> Column:
    """Local time of the load, stamped on every row it touches."""
    return instant_to_local(F.current_timestamp(), tz)


LOAD = ("fetched_at", "page_no", "copy")


def in_load_order(responses: DataFrame) -> DataFrame:
    """The directory responses with ``copy``, which tells apart those of one time and page, in order of their text.

    Loads apply in the order of LOAD.
    """
    same = Window.partitionBy("fetched_at", "page_no").orderBy("xml")
    return responses.filter(F.col("endpoint") == DIRECTORY_ENDPOINT).withColumn("copy", F.row_number().over(same))


def incoming_rows(normalized: DataFrame) -> DataFrame:
    """One row per ``hpid``: the latest response's row, the last item of that response
    winning (the empty key is a key like any other)."""
    order = [c for c in (*LOAD, "pos") if c in normalized.columns]
    win = normalized.groupBy("hpid").agg(F.max_by(F.struct(*ATTRIBUTES), F.struct(*order)).alias("r"))
    return win.select("hpid", *[F.col(f"r.{c}").alias(c) for c in ATTRIBUTES])


def upsert(current: DataFrame, incoming: DataFrame, updated_at: Column) -> DataFrame:
    """Insert new hospitals, replace existing ones whole, keep the rest untouched."""
    kept = current.select(*HOSPITAL_COLUMNS).join(incoming.select("hpid"), "hpid", "left_anti")
    fresh = incoming.withColumn("updated_at", updated_at).select(*HOSPITAL_COLUMNS)
    return kept.unionByName(fresh)


def require_accepted(responses: DataFrame) -> None:
    """Raise :class:`DirectoryLoadError` naming the first rejected directory response."""
    gated = rsp.gate_responses(responses.filter(F.col("endpoint") == DIRECTORY_ENDPOINT))
    bad = gated.filter(~F.col("accepted")).orderBy("fetched_at", "page_no").limit(1).collect()
    if bad:
        r = bad[0]
        raise DirectoryLoadError(
            f"directory response of {r['fetched_at']} page {r['page_no']} rejected: {r['reason']} (code {r['result_code']})"
        )


def upsert_response(
    current: DataFrame, responses: DataFrame, fetched_at: _dt.datetime, page_no: int, updated_at: Column, strict: bool = False
) -> DataFrame:
    """Merge one accepted directory response into ``current``.

    With ``strict``, writing the result fails if the response carries a value longer than the directory declares, and
    names its hospital. Rows that are stored already are not checked. Without it, such values are stored as they are.
    """
    one = responses.filter(
        (F.col("endpoint") == DIRECTORY_ENDPOINT)
        & (F.col("fetched_at") == F.lit(fetched_at).cast("timestamp"))
        & (F.col("page_no") == page_no)
    )
    require_accepted(one)
    incoming = incoming_rows(normalize_hospitals(one))
    return upsert(current, enforce_limits(incoming, HOSPITAL_LIMITS, "er_hospitals", "hpid") if strict else incoming, updated_at)


def directory_load(current: DataFrame, responses: DataFrame, updated_at: Column) -> DataFrame:
    """Apply every landed directory response in time order.

    Rejected responses fail their own load and change nothing; they are left
    out here and reported by :func:`failed_loads`.
    """
    return upsert(current, incoming_rows(normalize_hospitals(in_load_order(responses), keep=("copy",))), updated_at)


def failed_loads(responses: DataFrame) -> DataFrame:
    """Directory responses whose load fails, with the reason."""
    gated = rsp.gate_responses(responses.filter(F.col("endpoint") == DIRECTORY_ENDPOINT))
    return gated.filter(~F.col("accepted"))


def publish(spark: SparkSession, directory: DataFrame, path: str) -> DataFrame:
    """Write ``directory`` as a new version under ``path``, publish it, and return it."""
    table = VersionedTable(spark, path)
    table.publish(directory.select(*HOSPITAL_COLUMNS))
    return table.read()


def latest_incoming(responses: DataFrame) -> DataFrame:
    """Rows of the latest accepted directory response of each page; one without items gives none."""
    norm = normalize_hospitals(responses)
    gated = rsp.gate_responses(responses.filter(F.col("endpoint") == DIRECTORY_ENDPOINT))
    latest = gated.groupBy("page_no").agg(F.max(F.when(F.col("accepted"), F.col("fetched_at"))).alias("_latest"))
    return norm.join(bounded_broadcast(latest), "page_no").filter(F.col("fetched_at") == F.col("_latest")).drop("_latest")


def directory_changes(current: DataFrame, responses: DataFrame) -> DataFrame:
    """How the latest landed directory differs from the stored one, per ``hpid``."""
    inc = incoming_rows(latest_incoming(responses)).select("hpid", *[F.col(c).alias(f"i_{c}") for c in ATTRIBUTES], F.lit(True).alias("_in"))
    cur = current.select("hpid", *[F.col(c).alias(f"c_{c}") for c in ATTRIBUTES], F.lit(True).alias("_cur"))
    both = inc.join(cur, "hpid", "full")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"i_{c}").eqNullSafe(F.col(f"c_{c}")), F.lit(c)) for c in ATTRIBUTES
    ]))
    change = (
        F.when(F.col("_cur").isNull(), "added")
        .when(F.col("_in").isNull(), "absent")
        .when(F.size(diffs) > 0, "changed")
        .otherwise("unchanged")
    )
    return both.select(
        "hpid", change.alias("change_type"),
        F.when(change == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
