"""Token counts of whole texts in one pass, without shuffling a single text or word.

Most words of a corpus are a few thousand frequent ones, and these are what a tokenizer's vocabulary was
made of. So their token counts are worked out from the vocabulary, before any text is read, and broadcast
as one hash table, whose size depends on the vocabulary alone. Every word of every text is looked up there;
the others are encoded through a table that each worker keeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bedwatch.llm import vocab
from bedwatch.sources.landed import read_table

CONTEXT_LIMIT = 2_048
_SLICE = 500  # texts that are held as words at a time

_tables: dict[int, vocab.WordTable] = {}


def _word_lists(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    for at in range(0, batch.num_rows, _SLICE):
        part = batch.slice(at, _SLICE)
        yield part, [(x or b"").split() for x in part.column("text").to_pylist()]


def frequent_words(tokenizer: Tokenizer) -> set[bytes]:
    """Words that the vocabulary has as one token, also with a capital letter and before a comma or full stop."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    whole = {t.removesuffix(suffix) for t in tokenizer.get_vocab(with_added_tokens=False) if t.endswith(suffix)}
    return {form.encode() for w in whole if w.isascii() and w.isalpha() for form in (w, w.capitalize(), w + ",", w + ".")}


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = CONTEXT_LIMIT) -> DataFrame:
    """Per row of ``docs``: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows are counted each; other columns are
    ignored. ``tokenizer_file`` is a ``tokenizers`` JSON file whose tokens never span white space.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    content = vocab.broadcast_file(spark, tokenizer_file)
    table = vocab.WordTable(vocab.load(content.value), len)
    table.cover(frequent_words(table.tokenizer))
    frequent = spark.sparkContext.broadcast(dict(table))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, key = frequent.value, hash(content.value)
        own = _tables.setdefault(key, vocab.WordTable(vocab.load(content.value), len))
        for batch in batches:
            for part, texts in _word_lists(batch):
                rare = set().union(*texts).difference(known)
                new = own.cover(rare)
                n = [sum([known[w] if w in known else own[w] for w in words]) for words in texts]
                own.forget_long(new)
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"),
                    "n_bytes": pa.array([len(x or b"") for x in part.column("text").to_pylist()], pa.int64()),
                    "n_tokens": pa.array(n, pa.int64()),
                })

    id_type = texts.schema["id"].dataType.simpleString()
    out = texts.mapInArrow(counted, f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return out.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents`` under the word-level vocabulary."""
    return count_tokens(read_table(spark, folder, "documents"), vocab.tokenizer_path(vocab.WORD_TOKENIZER))
