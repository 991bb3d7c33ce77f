"""Byte-level BPE against the public library, and back to the text."""

from __future__ import annotations

import hashlib
import random
import time

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bedwatch.llm import byte_pairs, vocab


@pytest.fixture(scope="module")
def coder():
    with open(vocab.tokenizer_path(byte_pairs.RANK_FILE), "rb") as f:
        return byte_pairs.ByteCoder.of(f.read())


@pytest.fixture(scope="module")
def library(coder):
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=coder.ranks, special_tokens={})


def ids_of(coder, text):
    return list(memoryview(coder.encode([text])[0]).cast("i"))


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("aeinst  \n한국어のéß's1")), max_size=60))
def test_any_text_gets_the_ids_of_the_library(coder, library, text):
    ids = ids_of(coder, text)
    assert ids == library.encode_ordinary(text)
    assert coder.decode(ids) == text.encode()


def test_long_runs_without_a_split_take_linear_time(coder, library):
    rng = random.Random(3)
    made_up = "".join(rng.choices("abcdeilnorstu", k=300_000))  # made up: letters without a space
    began = time.monotonic()
    ids = ids_of(coder, made_up)
    assert time.monotonic() - began < 60
    assert coder.decode(ids) == made_up.encode()
    assert ids_of(coder, made_up[:3_000]) == library.encode_ordinary(made_up[:3_000])
    assert ids_of(coder, "a" * 50_000) == library.encode_ordinary("a" * 50_000)


def test_a_full_table_of_pieces_changes_no_ids(coder, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MAX_KEPT", 4)
    for text in ("one two three four", "two five six one", "seven two eight", "one two three four"):
        assert ids_of(coder, text) == library.encode_ordinary(text)


def test_rows_keep_their_ids_and_null_texts_have_no_tokens(spark, library):
    # Made up: a null text, a special string, rows that share an id or lack one, repeated rows, a clashing column.
    rows = [(1, "Hello  wörld\r\n", 1), (2, None, 2), (2, "<|endoftext|>", 3), (None, "", 4), (None, "x", 5), (None, "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    ranks = vocab.tokenizer_path(byte_pairs.RANK_FILE)
    encoded = byte_pairs.encode(docs, ranks)
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.ids) for r in encoded.collect()), key=key) == sorted(((i, library.encode_ordinary(t or "")) for i, t, _ in rows), key=key)
    decoded = [(r.doc_id, bytes(r.text).decode()) for r in byte_pairs.decode(encoded, ranks).collect()]
    assert sorted(decoded, key=key) == sorted(((i, t or "") for i, t, _ in rows), key=key)
    assert byte_pairs.decode(byte_pairs.encode(docs.limit(0), ranks), ranks).count() == 0


def test_documents_have_the_checksums_of_the_library(spark, sf0001, library):
    found = {r.doc_id: r for r in byte_pairs.document_byte_pairs(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    assert len(found) == len(docs)
    for d in docs:
        ids, row = library.encode_ordinary(d.text or ""), found[d.doc_id]
        want = [hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), (d.text or "").encode())]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *want]
