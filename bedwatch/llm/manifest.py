"""A manifest of a dataset as a tree of hashes, with a short proof for each document.

Each document is a leaf. The leaves of a source stand in order of id; every three neighbours are hashed together,
and so on until one hash is left, the subroot of the source. The subroots are hashed together in the same way, which
gives the root. Whoever has the root can check a document alone: :func:`fold` hashes its leaf with the hashes that
stood beside it on each level, and the result equals the root only if nothing has changed.

Aligned blocks of 3^5 neighbours keep each level as one string of hashes, 64 characters apart. Parents are hashes of
substrings of fixed width, and what flanks a node in its run of three is its part of the proof. The tops of the blocks
are the leaves of the next round, so a source of any size takes few rounds and no task sees more than a block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwatch.llm.components import Shelf
from bedwatch.llm.places import numbered

ARITY = 3
LEVELS = 5
BLOCK = ARITY**LEVELS
WIDTH = 64  # characters of a SHA-256 in hexadecimal
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of concatenated strings, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(*fields: Column | str) -> Column:
    """The leaf of a document: each field as ``-`` if it is null, else its bytes in UTF-8, ``:`` and its value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(start: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, start, lambda node, step: digest(step["left"], node, step["right"]))


def _parents(level: Column) -> Column:
    """The next level of a block: a hash of every ARITY neighbours, the last ones being fewer."""
    runs = F.sequence(F.lit(0), (F.ceil(F.length(level) / (ARITY * WIDTH)) - 1).cast("int"))
    return F.array_join(F.transform(runs, lambda i: digest(F.substr(level, i * ARITY * WIDTH + 1, F.lit(ARITY * WIDTH)))), "")


def _beside(place: Column) -> Column:
    """What stands left and right of a node of a block in its run, level by level up to the top of the block."""
    steps = []
    for k in range(LEVELS):
        own = F.floor(place / ARITY**k).cast("int")
        run = F.floor(place / ARITY**(k + 1)).cast("int") * ARITY
        level = F.col(f"level{k}")
        left = F.substr(level, run * WIDTH + 1, (own - run) * WIDTH)
        right = F.substr(level, (own + 1) * WIDTH + 1, (run + ARITY - 1 - own) * WIDTH)
        steps.append(F.when(F.col(f"level{k + 1}").isNotNull(), F.struct(left.alias("left"), right.alias("right"))))
    return F.array_compact(F.array(*steps))


def _rounds(nodes: DataFrame, shelf: Shelf) -> list[DataFrame]:
    """The blocks of all trees, from the leaves up. ``nodes``: tree, place, among, digest and maybe more."""
    rounds, most = [], nodes.agg(F.max("among")).first()[0] or 0
    while most:
        more = F.struct("place", "digest", *[c for c in nodes.columns if c not in ("tree", "place", "among", "digest")])
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.first("among").alias("among"), F.array_sort(F.collect_list(more)).alias("nodes"))
        blocks = blocks.withColumn("level0", F.array_join(F.col("nodes.digest"), ""))
        for k in range(LEVELS):
            blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("among") > ARITY**k, _parents(F.col(f"level{k}"))))
        rounds.append(shelf.keep(blocks.withColumn("top", F.coalesce(*[f"level{k}" for k in range(LEVELS, -1, -1)]))))
        nodes = rounds[-1].filter(F.col("among") > BLOCK).select("tree", F.col("block").alias("place"), F.ceil(F.col("among") / BLOCK).alias("among"), F.col("top").alias("digest"))
        most = -(-most // BLOCK) if most > BLOCK else 0
    return rounds


def _proofs(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """All nodes of the first round with the proof up to the top of their tree, and on with that of ``tops`` (tree, proof, more)."""
    more = [c for c in tops.columns if c not in ("tree", "proof")]
    tops = tops.withColumnRenamed("tree", "t").withColumnRenamed("proof", "above")
    opened = None
    for blocks in reversed(rounds):
        last = blocks.filter(F.col("among") <= BLOCK).join(tops, F.col("tree").eqNullSafe(F.col("t"))).drop("t")
        if opened is not None:
            upper = opened.select(F.col("tree").alias("t"), F.col("place").alias("p"), F.col("proof").alias("above"), *more)
            inner = blocks.filter(F.col("among") > BLOCK).join(upper, F.col("tree").eqNullSafe(F.col("t")) & (F.col("block") == F.col("p"))).drop("t", "p")
            last = last.unionByName(inner)
        placed = F.transform("nodes", lambda n: F.struct(n.alias("node"), F.concat(_beside((n["place"] - F.col("block") * BLOCK).cast("int")), F.col("above")).alias("proof")))
        opened = last.select("tree", *more, F.explode(placed).alias("n")).select("tree", *more, "n.node.*", "n.proof")
    return opened


def build(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", fields: tuple[str, ...] = FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs``: id, source, leaf, subroot, root, proof (array of left and right) and the columns ``keep``.

    The leaf covers ``fields``. Rows without a source are a source of their own, and come first. Rows of a source that
    share an id, or have none, stand in order of their leaf; equal rows are leaves of their own. Columns other than
    these play no part. An empty table gives an empty manifest.
    """
    shelf, ids = Shelf(docs, "manifest"), "id"
    kept = [F.col(c).alias(f"keep_{c}") for c in keep]
    leaves = shelf.keep(docs.select(F.col(source_col).alias("tree"), F.col(id_col).alias(ids), leaf(*fields).alias("digest"), *kept))
    rounds = _rounds(shelf.keep(numbered(leaves, ["tree"], [ids, "digest"], shelf)), shelf)
    if not rounds:
        empty = leaves.withColumn("subroot", F.col("digest")).withColumn("root", F.col("digest"))
        return _named(empty.withColumn("proof", F.array(F.struct(F.lit("").alias("left"), F.lit("").alias("right")))), id_col, source_col, keep)
    subroots = reduce(DataFrame.unionByName, [r.filter(F.col("among") <= BLOCK).select(F.col("tree").alias("source"), F.col("top").alias("digest")) for r in rounds])
    upper = _rounds(numbered(subroots, [], ["source"], shelf).withColumn("tree", F.lit(0)), shelf)
    root = upper[-1].filter(F.col("among") <= BLOCK).select("tree", F.col("top").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    tops = shelf.keep(_proofs(upper, root).select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"))
    return _named(_proofs(rounds, tops), id_col, source_col, keep)


def _named(rows: DataFrame, id_col: str, source_col: str, keep: tuple[str, ...]) -> DataFrame:
    return rows.select(
        F.col("id").alias(id_col), F.col("tree").alias(source_col), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        *[F.col(f"keep_{c}").alias(c) for c in keep])
