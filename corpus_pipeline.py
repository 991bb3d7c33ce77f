"""From raw documents to training ids: drop bad texts, keep one of each group of near copies, mask personal
data, mix the sources, and encode.

Each stage takes the documents that the stage before it kept and returns them with the same columns; the mix adds
the copy and position of each row, and the last stage returns ids and position. Stages are written to the shared
folder in between, so each can be looked at and run again alone. Files are not always read back in the order in
which they were written, so the order of training is that of position and doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwatch.llm import line_quality, mixing, near_copies, personal_data, pieces, vocab
from bedwatch.sources.landed import read_table
from bedwatch.sources.storage import new_work_dir


def drop_bad_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly good, as learnt from the table ``labels``."""
    return line_quality.keep_good(docs, line_quality.train(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind; n_chars follows the new text."""
    masked = personal_data.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of training; a document that is taken twice has two rows, one not taken has none."""
    return mixing.arrange(docs, with_places=True)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_ids, ids and position of each row; copies of a document are cut in different ways."""
    return pieces.encode(docs, vocab.tokenizer_path(pieces.PIECE_MODEL), copy_col="copy", keep=("position",))


STAGES = [
    ("quality", drop_bad_texts),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; the ids come in the order of training."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs.orderBy("position", "doc_id")
