"""The prefix trie of conversations: which openings they share, and how many words a shared prefix saves.

A node stands for a distinct sequence of first turns. Turns are cut into blocks of fixed length, and conversations are
grouped by the digests of successive blocks, so copies and shared openings collapse into one row early. Where all
conversations that come to a place go on with the same block, its turns are nodes as they are. Only where siblings
diverge are their blocks opened and grouped turn by turn.

What a node tells about its subtree needs no walk down the tree. Each node is owned by its smallest member, so
sums over the subtree are sums over the members, of the words and childless nodes that each of them owns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwatch.llm.components import Shelf
from bedwatch.llm.places import numbered

BLOCK_TURNS = 8
ROOT = ""  # key of the node without turns
IDS_AT_A_TIME = 10_000
WORDS = r"[^\x20\x09-\x0D]+"


def _blocks(turns: DataFrame, shelf: Shelf) -> DataFrame:
    """A row per conversation and block: conv, k, last, turns (digest, words) and digest."""
    told = lambda c: F.coalesce(F.col(c), F.lit(""))
    hashed = turns.select(
        F.col("conv_id").alias("conv"), "turn", F.coalesce(F.regexp_count(F.col("text"), F.lit(WORDS)), F.lit(0)).cast("bigint").alias("words"),
        F.md5(F.concat(F.octet_length(told("role")).cast("string"), F.lit(":"), told("role"), told("text")).cast("binary")).alias("digest"))
    placed = numbered(shelf.keep(hashed), ["conv"], ["turn", "digest"], shelf)
    blocks = placed.groupBy("conv", F.floor(F.col("place") / BLOCK_TURNS).alias("k")).agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", "words"))).alias("turns"), F.first("among").alias("among"))
    return shelf.keep(blocks.select(
        "conv", "k", (F.col("among") <= (F.col("k") + 1) * BLOCK_TURNS).alias("last"), "turns", F.md5(F.array_join("turns.digest", "").cast("binary")).alias("digest")))


def _with_starts(blocks: DataFrame, shelf: Shelf) -> DataFrame:
    """``blocks`` with ``start``, a key for all that comes before, ``end``, for all up to here, and ``before``, the words before.

    Keys cover one block first, then two, four and so on, so a conversation of any length takes few steps.
    """
    sizes = F.aggregate("turns", F.lit(0).cast("bigint"), lambda n, t: n + t["words"])
    keys, reach, most = shelf.keep(blocks.select("conv", "k", F.col("digest").alias("end"), sizes.alias("words"))), 1, blocks.agg(F.max("k")).first()[0] or 0

    def shifted(by: int) -> DataFrame:
        return keys.select(F.col("conv").alias("c"), (F.col("k") + by).alias("j"), F.col("end").alias("start"), F.col("words").alias("before"))

    on = (F.col("conv") == F.col("c")) & (F.col("k") == F.col("j"))
    while reach <= most:
        both = F.when(F.col("start").isNull(), F.col("end")).otherwise(F.md5(F.concat("start", "end").cast("binary")))
        keys = shelf.keep(keys.join(shifted(reach), on, "left").select("conv", "k", both.alias("end"), (F.col("words") + F.coalesce("before", F.lit(0))).alias("words")))
        reach *= 2
    ends = keys.select(F.col("conv").alias("c2"), F.col("k").alias("k2"), "end")
    joined = blocks.join(ends, (F.col("conv") == F.col("c2")) & (F.col("k") == F.col("k2"))).join(shifted(1), on, "left")
    return shelf.keep(joined.select("conv", "k", "last", "turns", "digest", "end", F.coalesce("start", F.lit(ROOT)).alias("start"), F.coalesce("before", F.lit(0)).cast("bigint").alias("before")))


def _turn_keys() -> Column:
    """The key of the node at each turn of a block. That of a full block is the key at which the next one starts."""
    def key(turn: Column, i: Column) -> Column:
        inside = F.md5(F.concat("start", F.array_join(F.slice(F.col("turns.digest"), 1, i + 1), "")).cast("binary"))
        return F.when(i == BLOCK_TURNS - 1, F.col("end")).otherwise(inside)

    return F.transform("turns", key)


def _nodes(blocks: DataFrame, shelf: Shelf, totals: tuple[str, ...] = ()) -> DataFrame:
    """All nodes but the root: key, parent, depth, words (of the last turn), before (words before it), n_convs, first
    (the smallest member, with its ``totals``) and the sums of ``totals`` over the members."""
    sums = [F.sum(c).alias(c) for c in totals]
    distinct = shelf.keep(blocks.groupBy("start", "digest").agg(
        F.count("*").alias("n_convs"), F.min(F.struct("conv", *totals)).alias("first"), *sums,
        *[F.first(c).alias(c) for c in ("k", "turns", "end", "before")]))
    siblings = distinct.groupBy(F.col("start").alias("s")).agg((F.count("*") > 1).alias("diverge"))
    keyed = distinct.join(siblings, F.col("start") == F.col("s")).withColumn("keys", _turn_keys())
    earlier = lambda i: F.aggregate(F.slice("turns", 1, i), F.lit(0).cast("bigint"), lambda n, t: n + t["words"])
    opened = F.transform("turns", lambda t, i: F.struct(
        F.element_at("keys", i + 1).alias("key"), F.when(i == 0, F.col("start")).otherwise(F.element_at("keys", F.greatest(i, F.lit(1)))).alias("parent"),
        (F.col("k") * BLOCK_TURNS + i + 1).alias("depth"), t["words"].alias("words"), (F.col("before") + F.when(i > 0, earlier(i)).otherwise(0)).alias("before")))
    rows = keyed.select("diverge", "n_convs", "first", *totals, F.explode(opened).alias("t")).select("diverge", "t.*", "n_convs", "first", *totals)
    rows = shelf.keep(rows)
    plain = ["parent", "depth", "words", "before"]
    refined = rows.filter("diverge").groupBy("key").agg(*[F.first(c).alias(c) for c in plain], F.sum("n_convs").alias("n_convs"), F.min("first").alias("first"), *sums)
    return rows.filter("not diverge").drop("diverge").unionByName(refined)


def _end_digests(ends: DataFrame, shelf: Shelf) -> DataFrame:
    """SHA-256 of the ascending ids ``conv``, joined by commas, of each ``key``.

    Ids are joined in parts of bounded size. The parts of a key are hashed one after the other as they arrive.
    """
    parts = numbered(ends, ["key"], ["conv"], shelf).groupBy("key", F.floor(F.col("place") / IDS_AT_A_TIME).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for next_key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if next_key == key:
                    state.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = next_key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([{"key": k, "ends_sha256": d} for k, d in done], _HASHED)
        if key is not None:
            yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": state.hexdigest()}], _HASHED)

    return parts.repartition("key").sortWithinPartitions("key", "part").select("key", "ids").mapInArrow(hashed, "key string, ends_sha256 string")


_HASHED = pa.schema([("key", pa.string()), ("ends_sha256", pa.string())])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per node of the trie of ``turns`` (conv_id, turn, role, text):

    conv_id, the smallest member, that is, conversation that starts with the node; depth, its turns (0: the root);
    parent_conv_id; n_convs, its members; n_children; n_leaves, nodes without children in its subtree; saved_tokens, the
    words that need not be read again if each node of the subtree is read once for all its members; ends_sha256, the
    hash of the ascending ids of the members that end here, joined by commas.

    Turns are taken in ascending order, those without a number first, equal numbers in an order of their content. A null
    role or text is empty. Ids are whole numbers; turns without conv_id belong to no conversation. ``conversations``
    (conv_id) names conversations that exist even if they have no turns. Other columns are ignored. Without any
    conversation there is no node.
    """
    shelf = Shelf(turns, "prefix-trie")
    turns = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text").filter("conv_id is not null")
    blocks = _with_starts(_blocks(turns, shelf), shelf)
    known = blocks.select("conv").distinct()
    if conversations is not None:
        known = known.union(conversations.select(F.col("conv_id").cast("bigint")).filter("conv_id is not null")).distinct()
    known = shelf.keep(known)

    counted = shelf.keep(_nodes(blocks, shelf))
    children = shelf.keep(counted.groupBy(F.col("parent").alias("p")).agg(F.count("*").alias("n_children")))
    owned = counted.join(children, F.col("key") == F.col("p"), "left").groupBy(F.col("first.conv").alias("owner")).agg(
        F.sum("words").alias("own_words"), F.count_if(F.col("n_children").isNull()).alias("own_leaves"))
    spoken = blocks.filter("last").select(F.col("conv").alias("c"), (F.col("before") + F.aggregate("turns", F.lit(0).cast("bigint"), lambda n, t: n + t["words"])).alias("all_words"))
    per_conv = shelf.keep(spoken.join(owned, F.col("c") == F.col("owner"), "left").select("c", "all_words", *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("own_words", "own_leaves")]))
    nodes = shelf.keep(_nodes(blocks.join(per_conv, F.col("conv") == F.col("c")).drop("c"), shelf, ("all_words", "own_words", "own_leaves")))

    read_once = F.col("own_words") - F.col("first.own_words") + F.col("first.all_words") - F.col("before")
    inner = nodes.select("key", "parent", F.col("first.conv").alias("conv_id"), "depth", "n_convs", F.col("own_leaves").alias("n_leaves"),
                         (F.col("all_words") - F.col("n_convs") * F.col("before") - read_once).alias("saved_tokens"))
    least, n_convs = known.agg(F.min("conv"), F.count("*")).first()
    leaves, saved = per_conv.agg(F.sum("own_leaves")).first()[0], nodes.agg(F.sum((F.col("n_convs") - 1) * F.col("words"))).first()[0]
    root = [(ROOT, None, least, 0, n_convs, leaves or 1, saved or 0)] if n_convs else []
    every = shelf.keep(inner.unionByName(turns.sparkSession.createDataFrame(root, inner.schema)))

    silent = known.join(blocks.select("conv"), "conv", "left_anti").select(F.lit(ROOT).alias("key"), "conv")
    ends = blocks.filter("last").select(F.element_at(_turn_keys(), -1).alias("key"), "conv").unionByName(silent)
    digests = _end_digests(shelf.keep(ends), shelf).withColumnRenamed("key", "e")
    parents = every.select(F.col("key").alias("q"), F.col("conv_id").alias("parent_conv_id"))
    return (
        every.join(children, F.col("key") == F.col("p"), "left").join(digests, F.col("key") == F.col("e"), "left").join(parents, F.col("parent") == F.col("q"), "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
    )
