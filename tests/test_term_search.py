"""Many terms at once against plain substring tests, on texts made up for the tests."""

from __future__ import annotations

import pytest

from fieldwork.operators.search import join_containing

LONG = "".join(chr(97 + k * k % 23) for k in range(20_000)) + "𝒜é\n.*"
TEXTS = [LONG, LONG, "", "a", "ab", "ABC def", "x\ty", "İ", None, "𝒜𝒜"]


@pytest.mark.parametrize("terms", [["", "a", "ab", "bc ", ".*", "𝒜é\n.", "𝒜", None, "ab", LONG[5000:9000], "zzz"], ["abc d"], [""], [None], []])
@pytest.mark.parametrize("ignore_case", [False, True])
def test_pairs_match_plain_tests(spark, terms, ignore_case):
    texts = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    needles = spark.createDataFrame(list(enumerate(terms)), "term int, needle string")
    got = {(r.id, r.term) for r in join_containing(texts, "text", needles, "needle", ignore_case).collect()}
    fold = str.lower if ignore_case else str
    assert got == {(i, k) for i, t in enumerate(TEXTS) for k, n in enumerate(terms) if t is not None and n is not None and fold(n) in fold(t)}
