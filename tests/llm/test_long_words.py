"""Long words without a space take the same merges as short ones, and all merges follow the plain rule."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bedwatch.llm import pieces, vocab


@pytest.fixture(scope="module", params=[0.0, 0.3])
def codec(request):
    with open(vocab.tokenizer_path(pieces.PIECE_MODEL), "rb") as f:
        return pieces.PieceCodec(f.read(), request.param, seed=3)


def made_up_word(length, seed):
    return " " + "".join(random.Random(seed).choices("etaoinshrdlu한국어☃\U0001f600", [9] * 12 + [1] * 5, k=length))


def merged_step_by_step(codec, word, key):
    """Merge the best pair of all, the leftmost of equals, until none is left."""
    found = [(int(codec.chars[ord(c)]), at) for at, c in enumerate(word)]
    while len(found) > 1:
        left, right, start = (np.array(x, np.int32) for x in ([p for p, _ in found[:-1]], [p for p, _ in found[1:]], [s for _, s in found[:-1]]))
        ranks = codec._rank(left, right, start, np.full(len(left), key, np.uint64)).tolist()
        if min(ranks) == pieces._NEVER:
            break
        at = ranks.index(min(ranks))
        found[at:at + 2] = [(int(codec.by_rank[ranks[at]]), found[at][1])]
    return codec._with_bytes(word, np.array([p for p, _ in found]), np.array([s for _, s in found]))


def test_both_ways_match_merging_step_by_step(codec):
    words = [made_up_word(n, n) for n in (1, 2, 3, 40, 41, 300)]
    keys = [codec._key(w.encode(), 0) for w in words]
    plain = [merged_step_by_step(codec, w, k) for w, k in zip(words, keys)]
    assert codec._segment(words, np.array(keys, np.uint64)) == plain
    assert [codec._segment_long(w, k) for w, k in zip(words, keys)] == plain


def test_a_very_long_word_comes_back(codec):
    text = made_up_word(1_000_000, 1)[1:].encode()
    ids = np.frombuffer(codec.encode([text], [0])[0], "<i4").tolist()
    assert codec.decode(ids) == text and len(ids) < len(text)
