"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is good or bad. What speaks for either is its own look and that of the lines before
and after it (shares of capitals, marks and digits, repeated words, length), and what its neighbours are.
The marginal probabilities of all lines, weighted by their length, give the quality of the document.

Labels are known for documents only. All lines start with their document's label; after a first fit, lines of
bad documents that the model finds good become so, and the field is fitted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwatch.sources.landed import read_table

SAMPLE_DOCUMENTS = 3_000
KEEP_FROM = 0.3
STEPS = 150
_SLICE = 100


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[bounds])


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of each line, and the number of lines of each text. An empty text is one empty line."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10) + 1
    bounds = np.concatenate([[0], ends])
    lines = np.diff(np.concatenate([[0], np.searchsorted(ends, np.cumsum([len(t) + 1 for t in texts]), side="right")]))
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digit, blank = (data >= 48) & (data <= 57), (data <= 32)
    stop = (data == 44) | (data == 46)
    mark = (data > 32) & (data < 127) & ~(upper | lower | digit | stop)
    begins = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    finish = np.flatnonzero(~blank & np.concatenate([blank[1:], [True]])) + 1
    # Two words are taken for equal if their length, sum of bytes and sum of squares are.
    wide = data.astype(np.int64)
    plain, square = (np.concatenate([[0], np.cumsum(x)]) for x in (wide, wide * wide))
    sign = (plain[finish] - plain[begins]) * 1_000_003 + (square[finish] - square[begins]) * 31 + (finish - begins)
    again = np.zeros(len(data), bool)
    again[begins[1:][sign[1:] == sign[:-1]]] = True
    first = np.zeros(len(data), bool)
    first[begins] = True
    alone = np.zeros(len(data), bool)  # words that are a single mark
    alone[begins[(finish - begins == 1) & mark[begins]]] = True
    size = np.diff(bounds) - 1
    seen, words = np.maximum(size, 1), np.maximum(_sums(first, bounds), 1)
    capitals = _sums(upper, bounds) / np.maximum(_sums(upper, bounds) + _sums(lower, bounds), 1)
    per_size = [_sums(x, bounds) / seen for x in (mark, digit, stop)]
    per_word = [_sums(x, bounds) / words for x in (again, alone, mark)]
    own = np.stack([capitals, *per_size, *per_word[:2], np.minimum(per_word[2], 3), np.log1p(size) / 5, size == 0], axis=1)
    own = np.concatenate([own, np.sqrt(own[:, :7])], axis=1)
    begin = np.zeros(len(own), bool)
    begin[np.cumsum(lines) - lines] = True
    before = np.where(begin[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(np.roll(begin, -1)[:, None], 0, np.roll(own, -1, axis=0))
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), size, lines


@dataclass
class LineField:
    """Weights for "good" against "bad" (state 1 against 0), log potentials between neighbours, and the map to a score."""

    weights: np.ndarray
    between: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, features: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of "good" for each line, and the expected number of each pair of neighbouring states.

        Forward and backward sums run over all documents at once: step t takes the t-th line of each that has one.
        """
        first = np.cumsum(lines) - lines
        order = np.argsort(-lines, kind="stable")
        first, longest = first[order], int(lines.max())
        active = np.searchsorted(-lines[order], -np.arange(longest), side="left")  # documents with more than t lines
        odds = np.clip(features @ self.weights, -30, 30)
        local = np.stack([np.exp(-np.maximum(odds, 0)), np.exp(np.minimum(odds, 0))], axis=1)
        move = np.exp(self.between)
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[first] = local[first]
        for t in range(1, longest):
            at = first[:active[t]] + t
            ahead[at] = ahead[at - 1] / ahead[at - 1].sum(axis=1, keepdims=True) @ move * local[at]
        for t in range(longest - 1, 0, -1):
            at = first[:active[t]] + t
            x = (back[at] * local[at]) @ move.T
            back[at - 1] = x / x.sum(axis=1, keepdims=True)
        both = ahead * back
        later = np.ones(len(local), bool)
        later[first] = False
        at = np.flatnonzero(later)
        pairs = ahead[at - 1][:, :, None] * move * (local[at] * back[at])[:, None, :]
        return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def goodness(self, features: np.ndarray, sizes: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Mean marginal of each document's lines, weighted by their length."""
        good, _ = self.marginals(features, lines)
        starts, weight = np.cumsum(lines) - lines, sizes + 1.0
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.goodness(*line_features(texts)) + self.offset)))


def _climb(params: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    """Ascend with a step size for each parameter that follows its past gradients (Adam)."""
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, steps + 1):
        g = gradient(params)
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        params = params + rate * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return params


def fit(texts: list[bytes], labels: list[int], steps: int = STEPS) -> LineField:
    """The field for documents labelled 1 (good) or 0. Without any, every score is a half."""
    if not texts:
        return LineField(np.zeros(line_features([b""])[0].shape[1]), np.zeros((2, 2)), 0.0, 0.0)
    parts = [line_features(texts[at:at + 50]) for at in range(0, len(texts), 50)]  # the sums over bytes take far more room than the features
    features, sizes, lines = map(np.concatenate, zip(*parts))
    label = np.asarray(labels)
    own, width = np.repeat(label, lines), features.shape[1]
    inner = np.ones(len(own), bool)
    inner[np.cumsum(lines) - lines] = False
    at = np.flatnonzero(inner)
    params = np.zeros(width + 4)
    for _ in range(2):
        pairs = np.bincount(own[at - 1] * 2 + own[at], minlength=4)

        def gradient(p: np.ndarray, own=own, pairs=pairs) -> np.ndarray:
            good, expected = LineField(p[:width], p[width:].reshape(2, 2)).marginals(features, lines)
            return np.concatenate([features.T @ (own - good), pairs - expected.ravel()]) / len(own) - 1e-4 * p

        params = _climb(params, gradient, steps, 0.1)
        field = LineField(params[:width], params[width:].reshape(2, 2))
        own = np.where(np.repeat(label, lines) == 1, 1, field.marginals(features, lines)[0] > 0.9).astype(int)
    x = field.goodness(features, sizes, lines)

    def fitted(p: np.ndarray) -> np.ndarray:
        rest = label - 1 / (1 + np.exp(-(p[0] * x + p[1])))
        return np.array([(rest * x).mean(), rest.mean()]) - 1e-4 * p

    field.slope, field.offset = map(float, _climb(np.zeros(2), fitted, 1000, 0.1))
    return field


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept from training: a fifth of all, by the crc32 of the id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LineField:
    """Fit on at most ``sample_documents`` labelled documents, taken by hash of their id, whole texts each."""
    known = labels.filter(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_quality"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id", "_quality").limit(sample_documents)
    rows = docs.join(F.broadcast(chosen), docs["doc_id"] == F.col("_id")).select("_id", "_quality", F.coalesce(docs["text"], F.lit("")).cast("binary").alias("_text"))
    found = rows.toArrow().sort_by([("_id", "ascending"), ("_text", "ascending"), ("_quality", "ascending")])
    return fit(found.column("_text").to_pylist(), found.column("_quality").to_pylist())


def score(docs: DataFrame, field: LineField) -> DataFrame:
    """``docs`` with column quality_score (0 to 1, higher is better), from the text alone; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    fields = docs.drop("quality_score")
    text = fields.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                texts = [t or b"" for t in part.column(text).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.score(texts), pa.float64())], schema=pa.schema([*part.schema, pa.field("quality_score", pa.float64())]))

    schema = type(fields.schema)([*fields.schema.fields]).add("quality_score", "double")
    return fields.mapInArrow(scored, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, from labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = score(docs, train(docs, read_table(spark, folder, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, field: LineField, threshold: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more."""
    kept = score(docs.withColumnRenamed("quality_score", "_own_score"), field).filter(F.col("quality_score") >= threshold)
    return kept.drop("quality_score").withColumnRenamed("_own_score", "quality_score")
