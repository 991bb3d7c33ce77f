"""Text operators against plain versions on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from bedwatch.llm import id_files, line_quality, mixing, near_copies, personal_data, pieces, token_counts, vocab

SCHEMA = "doc_id bigint, text string, source string, n int"
# Made up: a null, empty and blank texts, one of a single long word, repeated rows, and data that only looks personal.
ROWS = [
    (1, "Ab, cd. write to a@b.com_x@d.org or +1 (314) 555-6532", "s1", 1), (2, None, "s1", None), (3, "", None, 2), (4, " \n\t ", "s2", 3),
    (5, "x" * 30_000, "s2", 4), (6, "one two three four", "s3", 5), (7, "One two THREE four", "s3", 5), (8, "1.2.3.4.5.6.7.8 0001.2.3.256 4111 1111 1111 1111", "s1", 6),
    (9, "▁ é 日本 <|endoftext|> \x1c\x85 it's", "s1", 7),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_token_counts_match_the_library(docs):
    own = Tokenizer.from_file(vocab.tokenizer_path(vocab.WORD_TOKENIZER))
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, vocab.tokenizer_path(vocab.WORD_TOKENIZER), limit=100).collect()}
    for i, text, *_ in ROWS:
        want = len(own.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (want, len((text or "").encode()), want > 100)


def test_id_files_return_all_ids_in_order(spark, docs):
    own = Tokenizer.from_file(vocab.tokenizer_path(vocab.WORD_TOKENIZER))
    folder = f"{spark.sparkContext.getCheckpointDir()}/ids-{os.getpid()}"
    manifest = id_files.write_id_files(docs, folder, vocab.tokenizer_path(vocab.WORD_TOKENIZER))
    start = 0
    for (_, text, *_), row in zip(ROWS, id_files.read_id_files(manifest, folder).orderBy("doc_id").collect()):
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_pieces_without_dropout_match_the_library_and_all_decode(spark, docs):
    path = vocab.tokenizer_path(pieces.PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = {r.doc_id: r.ids for r in pieces.encode(docs, path, dropout=0.0).collect()}
    assert all(plain[i] == library.encode(text or "") for i, text, *_ in ROWS if "▁" not in (text or ""))
    cut = pieces.encode(docs, path, dropout=0.3, seed=7)
    assert {r.doc_id: r.text for r in pieces.decode(cut, path).collect()} == {i: text or "" for i, text, *_ in ROWS}
    ids = {r.doc_id: r.ids for r in cut.collect()}
    assert ids != plain and ids == {r.doc_id: r.ids for r in pieces.encode(docs, path, dropout=0.3, seed=7).collect()}


def test_pieces_vary_between_documents_and_copies(spark):
    path = vocab.tokenizer_path(pieces.PIECE_MODEL)
    text = "internationalization of characteristically uncomfortable misunderstandings"
    rows = spark.range(64).selectExpr("id as doc_id", f"'{text}' as text", "explode(array(0, 1)) as copy")
    cut = pieces.encode(rows, path, dropout=0.3, copy_col="copy").collect()
    assert len({tuple(r.ids) for r in cut}) >= 4
    assert all(len({tuple(r.ids) for r in cut if r.doc_id == i}) == 2 for i in range(64))


def test_fixed_spans_and_masking(spark, docs):
    found = {(r.id, r.kind, r.start, r.end) for r in personal_data.find(docs).filter("fixed").collect()}
    assert found == {(1, "email", 17, 24), (1, "email", 24, 32), (1, "phone", 36, 53), (8, "ip", 0, 7), (8, "ip", 8, 15)}
    masked = {r.doc_id: r.text for r in personal_data.mask(docs).collect()}
    assert masked[1] == "Ab, cd. write to [EMAIL][EMAIL] or [PHONE]" and masked[2] is None and masked[5] == "x" * 30_000
    assert personal_data.mask(docs.limit(0)).count() == 0


def test_mix_reaches_its_targets(docs):
    rows = mixing.mix(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in ROWS}
    assert all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and all(0 <= p <= 1 for r in own for p in r.positions)
    assert mixing.arrange(docs).columns == docs.columns


def test_ids_can_be_put_in_the_order_of_training(spark, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, "").checkpoint()
    order = [(r.doc_id, r.position) for r in mixed.collect()]
    cut = corpus_pipeline.encode(spark, mixed.orderBy(F.desc("position")), "")
    assert len(order) > 1 and [(r.doc_id, r.position) for r in cut.orderBy("position", "doc_id").collect()] == order


def test_quality_learns_lines(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    good = lambda: " ".join(word() for _ in range(12)) + "."
    bad = lambda: " ".join(word().upper() + "!!" for _ in range(12))
    texts = [("\n".join((good if i % 3 else bad)() for _ in range(rng.randint(1, 6)))).encode() for i in range(300)]
    field = line_quality.fit(texts[:200], [int(i % 3 > 0) for i in range(200)], steps=60)
    right = (field.score(texts[200:]) >= 0.3) == np.array([i % 3 > 0 for i in range(200, 300)])
    assert right.mean() > 0.95
    assert 0 <= field.score([b""])[0] <= 1 and line_quality.fit([], []).score([b"a"])[0] == 0.5
    rows = spark.createDataFrame([(1, None, 0.5)], "doc_id int, text string, quality_score double")
    assert line_quality.keep_good(rows, line_quality.fit([], [])).collect() == rows.collect()


def _plain_groups(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE_ROWS", 50)  # several tiles for the large group
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    base, quote = rng.choices(words, k=110), rng.choices(words, k=50)
    rows = [(i * 3 + 1, t) for i, t in enumerate([None, "", "a b", "A  b", "a b c"])]
    for i in range(5, 350):
        text = list(base) if i % 2 else quote + rng.choices(words, k=rng.randint(0, 90))
        for _ in range(rng.randint(0, 8)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i * 3 + 1, " ".join(text)))
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _plain_groups(rows)


def test_frequent_words_come_from_the_vocabulary_and_no_word_is_shuffled(docs):
    path = vocab.tokenizer_path(vocab.WORD_TOKENIZER)
    with open(path, "rb") as f:
        words = token_counts.frequent_words(vocab.load(f.read()))
    assert {b"the", b"The", b"world,", b"world."} <= words and len(words) < 4 * 49_408
    assert "Exchange" not in token_counts.count_tokens(docs, path)._jdf.queryExecution().executedPlan().toString()
