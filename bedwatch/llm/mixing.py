"""Mix sources to target sizes along a curriculum.

Each source has a weight that changes over the course of training. The integral of its schedule over
the whole course is its target; the integral up to time t is the number of words that it must have
delivered by then. A document that stands at word u of its source's stream is therefore needed at the
time at which that cumulative demand reaches u, and the documents sorted by this time are the mix.

A source streams its documents in a fixed pseudo-random order, again from the start once all are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedwatch.llm.places import KEY, row_key
from bedwatch.sources.landed import read_table

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)  # of the sources in code-point order, repeated
RAMPS = (1.5, 0.5, 1.0)  # weight at the start of training against its mean, likewise: some fade out, some come in
SHARE = 1.5
MAX_REPEATS = 2
BUCKETS = 4_096


def source_targets(sizes: DataFrame, share: float = SHARE, max_repeats: float = MAX_REPEATS, weights: tuple = WEIGHTS,
                   ramps: tuple = RAMPS) -> DataFrame:
    """Target words of each source; ``sizes`` has one row per source: source, source_size.

    The sources share ``share`` times the sum of sizes by weight. A target stops at ``max_repeats``
    times its source's size and the excess goes to the others by weight, until none is above. Sources
    are full in the order of size by weight, so the level at which the rest shares is a running sum:
    that of the first source that does not fill up, after which levels only fall.
    """
    by_name, by_size = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("room_per_weight", F.col("source").asc_nulls_last())
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.col("place") % len(values) + 1).cast("int"))
    full_before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", pick(weights)).withColumn("ramp", pick(ramps))
        .withColumn("room", max_repeats * F.col("source_size").cast("double"))
        .withColumn("room_per_weight", F.col("room") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(full_before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full_before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("weight_left"))
        .withColumn("final", F.max(F.when(F.col("level") < F.col("room_per_weight"), F.col("level"))).over(everything))
    )
    return ranked.select("source", "source_size", "ramp", F.least("room", F.coalesce(F.col("final") * F.col("weight"), F.col("room"))).alias("target"))


def _time_of(share_delivered: Column, ramp: Column) -> Column:
    """When a source has delivered this share of its target, if its weight runs from ``ramp`` to 2 - ``ramp``
    times its mean: the root in [0, 1] of ramp * t + (1 - ramp) * t * t = share, in a form safe at ramp 1."""
    return 2 * share_delivered / (ramp + F.sqrt(F.greatest(F.lit(0.0), ramp * ramp + 4 * (1 - ramp) * share_delivered)))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0,
        buckets: int = BUCKETS, **targets) -> DataFrame:
    """One row per document: id, source, size, source_size, target, taken (words, repeats counted), copies and
    positions (training time in [0, 1] of each copy).

    Size is the number of words; a null text has none, and a document without words is never taken. A
    null source is a source of its own. The last document before a source's target is reached is taken
    in part: ``taken`` counts what fits, so the words taken of a source equal its target within one. Repeated
    rows are documents of their own. No word is taken more than ``max_repeats`` (whole) times.

    A source may hold most of all rows: places in its stream come from sums by ``buckets`` slices of its
    order, and a window within each slice.
    """
    order = F.xxhash64(F.col(id_col), F.lit(seed))
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), order.alias("order"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("bigint").alias("size"),
    ).withColumn("bucket", F.shiftrightunsigned("order", 40) % buckets)
    slices = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    per_source = source_targets(slices.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), **targets)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slices.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
        .join(per_source.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .select(F.col("source").alias("s"), F.col("bucket").alias("b"), "bucket_start", "source_size", "ramp", "target")
    )
    within = Window.partitionBy("source", "bucket").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("start", F.col("before") + F.col("bucket_start"))
    )
    whole = F.round("target").cast("bigint")
    passes = F.sequence(F.lit(0), F.lit(int(-(-targets.get("max_repeats", MAX_REPEATS) // 1)) - 1))
    begins = F.transform(passes, lambda k: F.col("start") + k * F.col("source_size"))
    used = F.filter(begins, lambda u: (u < whole) & (F.col("size") > 0))
    taken = F.aggregate(used, F.lit(0).cast("bigint"), lambda n, u: n + F.least(F.col("size"), whole - u))
    return placed.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", taken.alias("taken"),
        F.size(used).alias("copies"), F.transform(used, lambda u: _time_of(u / F.col("target"), F.col("ramp"))).alias("positions"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each of the ``documents``, in the order of training (documents left out last)."""
    mixed = mix(read_table(spark, folder, "documents"))
    return (
        mixed.withColumn("position", F.element_at(F.concat("positions", F.array(F.lit(2.0))), 1))
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "position").orderBy("position", "doc_id")
    )


def arrange(docs: DataFrame, with_places: bool = False, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` as training reads them: a row per copy taken, in the order of position, then id.

    Columns are those of ``docs``, which has text and source. With ``with_places``, the columns copy (from 0 for each
    document) and position follow, in place of any that ``docs`` has under these names. Documents are told apart by
    their whole content, with or without an id. Rows that are equal throughout are taken at the same positions.
    """
    keyed = docs.withColumn(KEY, row_key(docs))
    places = mix(keyed, id_col=KEY, **options).filter("copies > 0").groupBy(F.col(KEY).alias("_mixed")).agg(F.max("positions").alias("_positions"))
    joined = keyed.join(places.select("_mixed", F.posexplode("_positions").alias("_copy", "_position")), F.col(KEY) == F.col("_mixed"))
    added = {"copy": F.col("_copy"), "position": F.col("_position")} if with_places else {}
    return joined.orderBy("_position", docs[id_col], KEY).select(*[docs[c] for c in docs.columns if c not in added], *[column.alias(name) for name, column in added.items()])
