"""Target sizes of mixed sources."""

from __future__ import annotations

import pytest

from bedwatch.llm import mixing


def test_sources_that_fill_up_at_the_same_level_share_all_words(spark):
    sizes = spark.createDataFrame([("a", 300), ("b", 100), ("c", 200)], "source string, source_size bigint")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, share=1.5, max_repeats=2, weights=(3, 1, 2)).collect()}
    assert targets == pytest.approx({"a": 450, "b": 150, "c": 300})
