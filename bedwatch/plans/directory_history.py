"""What the directory's loads did: every version of an entry, and a log of the loads.

A load overwrites the entries that it carries, so the directory alone shows only their latest state. Here all landed
responses are looked at together: each hospital's rows in order of their loads, each compared with the one before.
That takes one pass however many loads there are. A window holds one row per load of a hospital.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedwatch.functions.time import LOCAL_TZ, instant_to_local
from bedwatch.operators.feeds import normalize_hospitals
from bedwatch.plans.directory import ATTRIBUTES, LOAD, in_load_order
from bedwatch.sources.conform import HOSPITAL_LIMITS, length_violations
from bedwatch.sources.responses import gate_responses


def directory_history(current: DataFrame, responses: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Every version of each hospital's entry with its period of validity, from ``current`` through all accepted loads.

    An entry that a load repeats as it is starts no version, so landing a response twice changes nothing. Of several
    rows for a hospital at one time the last counts. The versions without an end are the directory after all loads.
    """
    landed = normalize_hospitals(in_load_order(responses), keep=("copy",)).groupBy("hpid", "fetched_at").agg(
        F.max_by(F.struct(*ATTRIBUTES), F.struct("page_no", "copy", "pos")).alias("entry"))
    stored = current.select("hpid", F.lit(None).cast("timestamp").alias("fetched_at"), F.struct(*ATTRIBUTES).alias("entry"))
    order = Window.partitionBy("hpid").orderBy(F.col("fetched_at").asc_nulls_first())
    before = stored.unionByName(landed).withColumn("before", F.lag("entry").over(order))
    versions = before.filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("entry")))
    since = instant_to_local(F.col("fetched_at"), tz)
    return versions.select(
        "hpid", F.row_number().over(order).alias("version"), since.alias("valid_from"), F.lead(since).over(order).alias("valid_to"), "entry.*")


def load_rows(responses: DataFrame) -> DataFrame:
    """The row of each hospital in each accepted load (keys LOAD, hpid), its last item winning, with the number of its items."""
    rows = normalize_hospitals(in_load_order(responses), keep=("copy",)).groupBy(*LOAD, "hpid").agg(
        F.max_by(F.struct(*ATTRIBUTES), "pos").alias("entry"), F.count("*").alias("items"))
    return rows.select(*LOAD, "hpid", "items", "entry.*")


def load_log(current: DataFrame, rows: DataFrame, gated: DataFrame) -> DataFrame:
    """A row per load of ``gated`` (LOAD, accepted, reason): what the hospitals in its ``rows`` did to the directory."""
    stored = current.select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in LOAD], "hpid", F.struct(*ATTRIBUTES).alias("entry"))
    too_long = reduce(or_, [F.length(c) > n for c, n in HOSPITAL_LIMITS.items()])
    carried = rows.select(*LOAD, "hpid", F.struct(*ATTRIBUTES).alias("entry"), "items", F.coalesce(too_long, F.lit(False)).alias("too_long"))
    order = Window.partitionBy("hpid").orderBy(*[F.col(c).asc_nulls_first() for c in LOAD])
    seen = stored.unionByName(carried, allowMissingColumns=True).withColumn("before", F.lag("entry").over(order)).filter("items is not null")
    same = F.col("before").eqNullSafe(F.col("entry"))
    counts = {
        "items": F.sum("items"), "hospitals": F.count("*"), "added": F.count_if(F.col("before").isNull()),
        "changed": F.count_if(F.col("before").isNotNull() & ~same), "unchanged": F.count_if(same), "over_limit": F.count_if("too_long"),
    }
    per_load = seen.groupBy(*LOAD).agg(*[n.alias(c) for c, n in counts.items()])
    return gated.join(per_load, list(LOAD), "left").select(
        "fetched_at", "page_no", "accepted", "reason", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def log_loads(spark: SparkSession, current: DataFrame, responses: DataFrame, folder: str) -> DataFrame:
    """Log every directory load of ``responses`` under ``folder`` and return the log.

    Beside the log lie the rejected responses (``failed_loads``) and each value that is longer than the directory
    declares, with its load, hospital and column (``over_long``).
    """
    load_rows(responses).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    gate_responses(in_load_order(responses), keep=("copy",)).write.parquet(f"{folder}/gated")
    gated = spark.read.parquet(f"{folder}/gated")
    gated.filter("not accepted").write.parquet(f"{folder}/failed_loads")
    length_violations(rows, "er_hospitals", F.col("hpid"), HOSPITAL_LIMITS, keep=LOAD).write.parquet(f"{folder}/over_long")
    load_log(current, rows, gated).write.parquet(f"{folder}/log")
    return spark.read.parquet(f"{folder}/log")
