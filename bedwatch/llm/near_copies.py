"""Group documents whose sets of word shingles overlap by 75 % or more.

1. Sets that may be similar are brought together: two sets with a Jaccard similarity of s share one of the first
   n - ceil(s * n) + 1 shingles of each, in any order common to all. The order here starts with shingles of rare
   words and ends with those that many documents hold, so a passage that is quoted everywhere brings none together.
   Chance still does, the more often the larger the corpus: where few sets meet at a shingle, each pair must pass
   the test of bitmaps of the next step before it counts. Documents that meet form clusters.
2. Clusters are compared in tiles: bands of similar size, cut into blocks where a cluster is large. Each set has a
   bitmap of the parity of its hashed shingles. Bits that differ between two bitmaps are shingles that differ, which
   bounds the overlap from above. Pairs that can still reach s by this bound make smaller clusters.
3. Only these are compared again by the sorted arrays themselves, in tiles as before. Links are joined to components.
   Their texts are read again for it; a bit table of fixed size keeps most others out of the shuffle.

Equal sets count as one from the start. Sets are known by 64-bit hashes, shingles by 56 bits below a byte for their
place in the order, so a sorted set is in that order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwatch.llm.components import Shelf, components
from bedwatch.llm.places import KEY, row_key
from bedwatch.sources.landed import read_table

WORDS = 5
PERCENT = 75
TILE_ROWS = 1_024
PAIRED = 32  # sets at a shingle that are looked at pair by pair; where more meet, all meet the first
COMMON = 500_000  # shingles and words that the order knows
COUNTED = 4_000_000  # shingles that a task counts at a time
KNOWN = 200_000  # sets or pairs that a task remembers, so as to name them once
SEEN_OFTEN = 2  # times in so many shingles, for a shingle to be common
WORD_SLOTS, SHINGLE_SLOTS = 2**20, 2**22  # sizes of the two tables of the order, whatever the corpus
MARKS = 2**25  # bits that tell which texts to read again, whatever the corpus
_SLICE = 200

_random = np.random.default_rng(5)
_BYTES = _random.integers(1, 2**63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # case does not matter in ASCII
_PLACES = _random.integers(1, 2**63, WORDS + 1, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 2**18
_POWERS = np.cumprod(np.array([[1] + [_BASE] * (_BLOCK - 1), [1] + [pow(_BASE, -1, 2**64)] * (_BLOCK - 1)], np.uint64), axis=1, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word: a polynomial over its bytes, as a difference of running sums divided by the
    power at its start (every odd number has an inverse modulo 2^64). Sums are taken a block of bytes at a time."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    before, after, inverse = (np.zeros(len(starts), np.uint64) for _ in range(3))
    total = np.zeros(1, np.uint64)
    for low in range(0, len(data), _BLOCK):
        own = data[low:low + _BLOCK]
        sums = np.concatenate([total, total + np.cumsum(_BYTES[own] * _POWERS[0, :len(own)], dtype=np.uint64) * np.uint64(pow(_BASE, low, 2**64))])
        begun = slice(*np.searchsorted(starts, (low, low + _BLOCK)))
        before[begun] = sums[starts[begun] - low]
        inverse[begun] = _POWERS[1, starts[begun] - low] * np.uint64(pow(_BASE, -low, 2**64))
        ended = slice(*np.searchsorted(ends, (low, low + _BLOCK), side="right"))
        after[ended] = sums[ends[ended] - low]
        total = sums[-1:]
    return starts, _mixed((after - before) * inverse)


@dataclass
class Order:
    """Which shingles come last: a number for words and for shingles, found by hash and larger for frequent ones.

    Hashes that share a slot share its number. That costs a little time and no result: any order serves.
    """

    words: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, words: pa.Table, shingles: pa.Table) -> Order:
        tables = []
        for found, slots in ((words, WORD_SLOTS), (shingles, SHINGLE_SLOTS)):
            table = np.zeros(slots, np.uint8)
            size = np.log2(found.column("n").to_numpy().astype(float)) if found.num_rows else np.zeros(0)
            np.maximum.at(table, found.column("hash").to_numpy() & (slots - 1), np.minimum(size, 40).astype(np.uint8))
            tables.append(table)
        return cls(*tables)


def shingle_sets(texts: list[bytes], order: Order | None = None, size: int = WORDS) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct shingles of ``size`` words of each text, sorted, and the hashes of all words.

    A text of fewer words is one shingle, one without words has none.
    """
    data = np.frombuffer(b" ".join(texts), np.uint8)
    starts, words = _word_hashes(data)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(starts, begins)
    full = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        full += words[i:len(full) + i] * _PLACES[i]
    full = _mixed(full) >> np.uint64(8)
    if order:
        each = order.words[(words & np.uint64(WORD_SLOTS - 1)).astype(np.int64)]
        place = np.zeros(len(full), np.uint8)
        for i in range(size):
            place += each[i:len(full) + i]  # at most 5 * 40
        often = order.shingles[(full & np.uint64(SHINGLE_SLOTS - 1)).astype(np.int64)]
        place = np.where(often > 0, 200 + often, place)
        full |= place.astype(np.uint64) << np.uint64(56)
    out = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low >= size:
            out.append(np.unique(full[low:high - size + 1]))
        elif high > low:
            out.append(_mixed((words[low:high] * _PLACES[:high - low]).sum(keepdims=True, dtype=np.uint64) + _PLACES[size:] * np.array([high - low], np.uint64)) >> np.uint64(8))
        else:
            out.append(np.zeros(0, np.uint64))
    return out, words


def _node(shingles: np.ndarray) -> int | None:
    """A number that stands for a set of shingles; none for the empty set."""
    if not len(shingles):
        return None
    return int(_mixed(np.array([(_mixed(shingles + np.uint64(_BASE))).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _slices(batches: Iterator[pa.RecordBatch], order: Order | None = None) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _SLICE):
            part = batch.slice(at, _SLICE)
            yield part, *shingle_sets([t or b"" for t in part.column("text").to_pylist()], order)


def _repeated(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """Values that occur at least twice, how often, and the number of all; sorted in place, as there are many."""
    every = np.concatenate([*parts, np.zeros(0, np.uint64)])
    every.sort()
    edges = np.diff(np.concatenate([[False], every[1:] == every[:-1], [False]]).astype(np.int8))
    starts = np.flatnonzero(edges == 1)
    return every[starts], np.flatnonzero(edges == -1) - starts + 1, len(every)


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, and shingles that several different sets hold, that are frequent in a part of the task, with their number."""
    held: dict[int | None, np.ndarray] = {}
    words: list[np.ndarray] = []
    size = spoken = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for is_word, parts in ((True, words), (False, list(held.values()))):
            found, n, total = _repeated(parts)
            often = n >= (max(SEEN_OFTEN, total / 200_000) if is_word else SEEN_OFTEN)
            columns = [pa.array(np.full(often.sum(), is_word)), pa.array(found[often].view(np.int64)), pa.array(n[often].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["is_word", "hash", "n"])

    for _, sets, own in _slices(batches):
        words.append(own)
        spoken += len(own)
        for shingles in sets:
            node = _node(shingles)
            if node not in held:
                held[node] = shingles
                size += len(shingles)
        if max(size, spoken) >= COUNTED:
            yield from counted()
            held, words, size, spoken = {}, [], 0, 0
    yield from counted()


def _enough(both: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Whether ``both`` shared shingles are enough for a link of two sets of ``total`` shingles."""
    return 100 * both >= PERCENT * (total - both)


def _pairs_of_few(few: np.ndarray, shingle: np.ndarray, n: np.ndarray, place: np.ndarray, node: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets at the same shingle, from the rows ``few``, that can be links if this is the first they share."""
    for away in range(1, PAIRED):
        few = few[few + away < len(shingle)]
        few = few[shingle[few] == shingle[few + away]]
        if not len(few):
            return
        later = few + away
        meet = _enough(np.minimum(n[few] - place[few], n[later] - place[later]), n[few] + n[later])
        yield node[few[meet]], node[later[meet]]


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of sets that meet at a shingle, from rows sorted by shingle, n and node.

    Up to PAIRED sets of one shingle give pairs that are still to be tested (``few``). Of more, all meet the first in
    each run of sets whose sizes leave no gap that a link could not bridge.
    """
    names = ("shingle", "n", "place", "node")
    rest = [np.zeros(0, np.int64)] * 4  # rows of the last shingle, which may go on; of a long run only the end, as its first node
    long = False
    known: set[tuple[int, int, bool]] = set()
    for batch in chain(batches, [None]):
        if batch is not None:
            rest = [np.concatenate([x, batch.column(c).to_numpy().astype(np.int64)]) for x, c in zip(rest, names)]
        shingle, n, place, node = rest
        if not len(node):
            continue
        starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        many = np.diff(np.append(starts, len(node))) > PAIRED
        many[0] |= long
        end = len(node) if batch is None or many[-1] else starts[-1]
        in_many = np.repeat(many, np.diff(np.append(starts, len(node))))
        new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (100 * n[:-1] < PERCENT * n[1:])])
        first = node[np.maximum.accumulate(np.where(new, np.arange(len(node)), 0))]
        meet = in_many & (first != node)
        fresh = set(zip(first[meet].tolist(), node[meet].tolist(), repeat(False)))
        for a, b in _pairs_of_few(np.flatnonzero(~in_many[:end]), shingle[:end], n, place, node):
            fresh.update(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist(), repeat(True)))
        long = bool(many[-1])
        rest = [x[-1:] for x in (shingle, n, place, first)] if long else [x[end:] for x in rest]
        fresh -= known
        known = fresh if len(known) > 1_000_000 else known | fresh
        if fresh:
            a, b, few = zip(*fresh)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(few)], ["a", "b", "few"])


def linked(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two sorted sets overlap by PERCENT of their union or more."""
    small, large = (left, right) if len(left) < len(right) else (right, left)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    both = int((large[at] == small).sum())
    return 100 * both >= PERCENT * (len(left) + len(right) - both)


def _bitmap(shingles: np.ndarray) -> bytes:
    """Parities of the numbers of shingles by their last bits, about a bit for each shingle, 64 to 8,192 in all."""
    bits = 1 << min(13, max(6, len(shingles).bit_length()))
    return np.packbits((np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def _aligned(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of equal length: halves of longer ones are folded together, which keeps their parities."""
    shortest, out = min(map(len, bitmaps)), []
    for bitmap in bitmaps:
        out.append(np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, shortest // 8), axis=0))
    return np.stack(out)


def _most(n: np.ndarray, others: np.ndarray, differ: np.ndarray) -> np.ndarray:
    """The most shingles that sets of these sizes can share if their bitmaps differ in so many bits."""
    return (n + others - np.maximum(differ, abs(others - n))) // 2


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) whose sizes and bitmaps leave a link possible."""
    for batch in batches:
        n, others = (batch.column(c).to_numpy().astype(np.int64) for c in ("n", "other_n"))
        bitmaps = [batch.column(c) for c in ("bits", "other_bits")]
        widths, differ = np.stack([pc.binary_length(b).to_numpy() for b in bitmaps], axis=1), np.zeros(len(n), np.int64)
        for pair in np.unique(widths, axis=0):
            at = np.flatnonzero((widths == pair).all(axis=1))
            rows = [np.frombuffer(b"".join(b.take(pa.array(at)).to_pylist()), np.uint64).reshape(len(at), -1, pair.min() // 8) for b in bitmaps]
            differ[at] = np.bitwise_count(np.bitwise_xor(*(np.bitwise_xor.reduce(r, axis=1) for r in rows))).sum(axis=1)
        yield batch.select(["a", "b"]).filter(pa.array(_enough(_most(n, others, differ), n + others)))


def _tile_links(tile: pa.Table) -> pa.Table:
    """Pairs (a, b) that join all sets of a tile that are similar or, without their shingles, can be.

    Pairs that are joined already are not compared.
    """
    tile = tile.sort_by([("n", "ascending"), ("node", "ascending")])
    nodes, n, found = tile.column("node").to_numpy(), tile.column("n").to_numpy().astype(np.int64), []
    bits, group = tile.column("bits").to_pylist(), np.arange(len(nodes))
    sets = [np.frombuffer(s, np.uint64) for s in tile.column("shingles").to_pylist()] if "shingles" in tile.column_names else None
    ends = np.searchsorted(n, 100 * n // PERCENT, side="right")  # sets beyond are too large to be similar
    for low in range(0, len(nodes), 64):  # rows of near sizes share the width of their bitmaps
        high = min(len(nodes), low + 64)
        rows = _aligned(bits[low:ends[high - 1]])
        for i in range(low, high):
            later = np.flatnonzero(group[i + 1:ends[i]] != group[i]) + i + 1
            differ = np.bitwise_count(rows[later - low] ^ rows[i - low]).sum(axis=1, dtype=np.int64)
            for j in later[_enough(_most(n[i], n[later], differ), n[i] + n[later])]:
                if group[j] != group[i] and (sets is None or linked(sets[i], sets[j])):
                    found.append((nodes[i], nodes[j]))
                    group[group == group[j]] = group[i]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _placed(sets: DataFrame, clusters: DataFrame, shelf: Shelf) -> DataFrame:
    """Those of the ``sets`` (node and more) that are in ``clusters``, with the root of theirs and its number of blocks."""
    members = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    blocks = shelf.keep(members.groupBy("root").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks")))
    return sets.join(shelf.keep(members.join(blocks, "root")), "node")


def _compared(placed: DataFrame, shelf: Shelf) -> DataFrame:
    """Components by :func:`_tile_links` of sets (root, blocks, node, n, bits and maybe shingles) within each cluster."""
    band = F.when(F.col("blocks") > 1, F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / PERCENT)) + 1e-9)).otherwise(0).cast("int")
    tiles = (
        placed.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("band", F.explode(F.when(F.col("blocks") > 1, F.array(band, band - 1)).otherwise(F.array(band))))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), *[c for c in placed.columns if c not in ("root", "blocks")])
    )
    return components(tiles.groupBy("root", "band", "low", "high").applyInArrow(_tile_links, "a bigint, b bigint"), shelf)


def _told(rows: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """``rows`` with ``_listed``: true where the id is one of ``ids``, and for a few others that share a bit with one.

    The table has MARKS / 64 rows at most, so it can be broadcast whatever the number of ids.
    """
    slot = F.floor(F.pmod(F.xxhash64(id_col), F.lit(MARKS)) / 64).cast("int")
    mark = F.expr(f"shiftleft(1L, cast(pmod(xxhash64({id_col}), {MARKS}) % 64 as int))")
    table = ids.select(slot.alias("_slot"), mark.alias("mark")).groupBy("_slot").agg(F.bit_or("mark").alias("_marks"))
    listed = F.coalesce(F.col("_marks").bitwiseAND(mark) != 0, F.lit(False))
    return rows.withColumn("_slot", slot).join(F.broadcast(table), "_slot", "left").select(*rows.columns, listed.alias("_listed"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_shingles and component_id, the smallest id reachable by links, its own included.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text of fewer than five
    words is a single shingle. Texts that are null or without words have none and link with nothing. Ids are whole
    numbers; rows that share an id are looked at one by one. Other columns are ignored.
    """
    spark, shelf = docs.sparkSession, Shelf(docs, "near-copies")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    common = shelf.keep(texts.select("text").mapInArrow(_common, "is_word boolean, hash bigint, n bigint").groupBy("is_word", "hash").agg(F.sum("n").alias("n")))
    most = [common.filter(F.col("is_word") == w).orderBy(F.desc("n"), "hash").limit(COMMON).select("hash", "n").toArrow() for w in (True, False)]
    shared = spark.sparkContext.broadcast(Order.of(*most))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets, _ in _slices(batches, shared.value):
            made = [pa.array([len(s) for s in sets], pa.int32()), pa.array([_node(s) for s in sets], pa.int64()), pa.array([_bitmap(s) if len(s) else None for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays([part.column("id"), *made], ["id", "n", "node", "bits"])

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first shingles of each new set."""
        known: set[int] = set()
        for _, sets, _ in _slices(batches, shared.value):
            firsts, of = [], []
            for shingles in sets:
                node = _node(shingles)
                if node is not None and node not in known:
                    known.add(node)
                    firsts.append(shingles[:len(shingles) - -(-PERCENT * len(shingles) // 100) + 1])
                    of.append((node, len(shingles)))
            if len(known) > KNOWN:
                known.clear()
            if firsts:
                node, n = (np.repeat(np.array(x, np.int64), [len(f) for f in firsts]) for x in zip(*of))
                place = np.concatenate([np.arange(len(f), dtype=np.int32) for f in firsts])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(firsts).view(np.int64)), pa.array(n.astype(np.int32)), pa.array(place), pa.array(node)], ["shingle", "n", "place", "node"])

    own = shelf.keep(texts.mapInArrow(described, "id bigint, n int, node bigint, bits binary"))
    first = shelf.keep(own.filter("node is not null").groupBy("node").agg(*[F.min(c).alias(c) for c in ("id", "n", "bits")]))
    # First shingles would take half the room of the texts as a table, so texts are read once more for them.
    met = texts.select("text").mapInArrow(prefixes, "shingle bigint, n int, place int, node bigint").repartition("shingle").sortWithinPartitions("shingle", "n", "node")
    meetings = shelf.keep(met.mapInArrow(_meetings, "a bigint, b bigint, few boolean").distinct())
    left, right = first.select(F.col("node").alias("a"), "n", "bits"), first.select(F.col("node").alias("b"), F.col("n").alias("other_n"), F.col("bits").alias("other_bits"))
    tested = meetings.filter("few").select("a", "b").join(left, "a").join(right, "b").mapInArrow(_possible, "a bigint, b bigint")
    clusters = components(meetings.filter("not few").select("a", "b").unionByName(tested), shelf)
    possible = _compared(_placed(first.select("node", "n", "bits"), clusters, shelf), shelf)
    chosen = shelf.keep(_placed(first.select("node", "id"), possible, shelf))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets of texts, which go straight to their tiles: sets take more room than texts, so they move once."""
        for part, sets, _ in _slices(batches, shared.value):
            own = [i for i, node in enumerate(part.column("node").to_pylist()) if _node(sets[i]) == node]  # rows may share an id
            if own:
                sets = [sets[i] for i in own]
                known = part.select(["root", "blocks", "node"]).take(pa.array(own))
                made = [pa.array([len(s) for s in sets], pa.int32()), pa.array([_bitmap(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays([*known.columns, *made], ["root", "blocks", "node", "n", "bits", "shingles"])

    read = _told(texts, chosen).filter("_listed").join(chosen, "id").select("root", "blocks", "node", "text")
    sets = read.mapInArrow(with_sets, "root bigint, blocks int, node bigint, n int, bits binary, shingles binary")  # copies of a set do no harm
    joined = first.select("node", "id").join(_compared(sets, shelf), "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    lowest = shelf.keep(joined.groupBy("root").agg(F.min("id").alias("component_id")))
    labels = shelf.keep(joined.join(lowest, "root").select("node", "component_id"))
    return own.join(labels, "node", "left").select(F.col("id").alias(id_col), F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all ``documents``."""
    return near_copies(read_table(spark, folder, "documents"))


def keep_one(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each group of near copies, always the same one.

    Rows are told apart by their whole content, so documents without an id, and different ones that share an id, are
    documents like any other. Texts without words are no copies of each other; rows that are equal throughout are.
    """
    keyed, shelf = docs.withColumn(KEY, row_key(docs)), Shelf(docs, "kept-copies")
    kept = F.max(F.col(KEY) == F.col("component_id"))
    # Most rows are the only one of their key and stay. Texts take much room, so only those of other rows are shuffled.
    others = shelf.keep(near_copies(keyed, KEY).groupBy(KEY).agg(kept.alias("kept"), F.count("*").alias("n")).filter("not kept or n > 1"))
    told = _told(keyed, others, KEY)
    looked_at = told.filter("_listed").join(others.filter("not kept"), KEY, "left_anti").dropDuplicates([KEY, id_col])
    return told.filter("not _listed").unionByName(looked_at).select(docs.columns)
