"""Documents with missing or shared ids and clashing columns lose nothing on their way through the pipeline."""

from __future__ import annotations

import hashlib
import re

from bedwatch.llm import mixing, near_copies, personal_data

SCHEMA = "doc_id bigint, text string, source string, copy int, position string"
LONG = "one two three four five six seven eight nine ten eleven twelve"
# Made up: documents without an id, different ones that share an id, a near copy, an equal row, texts without words.
ROWS = [
    (None, "alpha beta gamma delta epsilon zeta", "s", 1, "x"), (None, "write to a@b.com now or never please", "s", 1, "x"), (None, None, "s", 1, "x"),
    (7, LONG, "s", 1, "x"), (7, "something quite different from the other text", "s", 1, "x"), (7, "", "s", 1, "x"),
    (8, LONG.upper(), "s", 1, "x"), (9, "call +1 (314) 555-6532 for more of this", "s", 2, "y"), (9, "call +1 (314) 555-6532 for more of this", "s", 2, "y"),
]


def key(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_each_document_that_is_no_copy_is_kept(spark):
    kept = near_copies.keep_one(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert key(r for r in kept if r.text and r.text.lower() == LONG) in (key([ROWS[3]]), key([ROWS[6]]))
    assert key(r for r in kept if not r.text or r.text.lower() != LONG) == key([*ROWS[:3], ROWS[4], ROWS[5], ROWS[7]])


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    want = [(i, t and t.replace("a@b.com", "[EMAIL]").replace("+1 (314) 555-6532", "[PHONE]"), *more) for i, t, *more in ROWS]
    masked = personal_data.mask(docs)
    assert masked.columns == docs.columns and key(masked.collect()) == key(want)


def test_the_mix_takes_documents_with_missing_and_shared_ids(spark):
    mixed = mixing.arrange(spark.createDataFrame(ROWS[:8], SCHEMA), with_places=True)
    assert mixed.columns == ["doc_id", "text", "source", "copy", "position"]
    assert {(r.doc_id, r.text) for r in mixed.collect()} == {(i, t) for i, t, *_ in ROWS[:8] if t}


def luhn(digits):
    each = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in each) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found, digits: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found, digits: all(int(p) <= 255 for p in found.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda found, digits: 16 <= len(digits) <= 19 and luhn(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda found, digits: 8 <= len(digits) <= 15),
}


def test_fixed_rules_match_a_plain_version(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    want = {}
    for doc_id, text in docs:
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, (rule, valid) in RULES.items() for m in re.finditer(rule, text or "") if valid(m[0], re.sub("[^0-9]", "", m[0]))]
        want[doc_id] = (*[sum(s.startswith(kind) for s in spans) for kind in RULES], hashlib.sha256(",".join(spans).encode()).hexdigest())
    found = personal_data.document_personal_data(spark, odd).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in found} == want
