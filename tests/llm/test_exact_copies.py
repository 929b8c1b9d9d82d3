"""Exact copies against plain grouping, with tries large and small."""

from hashlib import sha256

import numpy as np
import pytest

from fieldwork.llm.exact_copies import Trie, exact_copies

# Made up for the tests: nulls, prefixes of each other, case, copies, one very long text.
TEXTS = [None, "", "A", "a", "ab", "abc", "ÄB", "äb", "Äb", "\x00", " a", "word " * 30_000, "WORD " * 30_000] + ["copy"] * 40 + \
    [f"shared beginning {'x' * (k % 7)} {k % 23}" for k in range(200)]


def plainly(rows, largest):
    groups = {}
    for key, text in rows:
        groups.setdefault("".join(c.lower() if c < "\x80" else c for c in text or ""), []).append(key)
    out = {}
    for text, keys in groups.items():
        best = (max if largest else min)((k for k in keys if k is not None), default=None)
        for key in keys:
            out[key] = best, len(keys), key == best, sha256(text.encode()).hexdigest()
    return out


@pytest.mark.parametrize("largest, trie_bytes", [(False, 1 << 30), (True, 1 << 30), (True, 3000)])
def test_copies_match_plain_groups(spark, largest, trie_bytes):
    rows = [(1000 - k, text) for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([(*r, True, "x") for r in rows], "doc_id long, text string, kept boolean, digest string").repartition(5)
    got = exact_copies(docs, largest=largest, trie_bytes=trie_bytes).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == plainly(rows, largest)


def test_one_row_stays_of_repeated_keys_and_none_is_lost(spark):
    rows = [(1, "x"), (1, "x"), (2, "x"), (None, "x"), (2, "y"), (None, "z"), (None, "z")]
    got = exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id is None, r.doc_id or 0, r.group_size) for r in got if r.kept)
    assert len(got) == 7 and kept == [(False, 1, 4), (False, 2, 1), (True, 0, 2)]
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trie_holds_what_was_added_and_spills_whole_texts():
    draw = np.random.default_rng(5)
    texts = {bytes(draw.integers(97, 100, draw.integers(0, 12)).tolist()) for _ in range(500)}
    trie = Trie()
    for number, text in enumerate(sorted(texts) * 2):
        trie.add(text, (False, number, number, number), 1, [number])
    assert {t: n.count for t, n in trie.texts()} == dict.fromkeys(texts, 2)
    spilled = {t for t, _ in trie.spill()}
    assert spilled and spilled.isdisjoint(t for t, _ in trie.texts()) and spilled | {t for t, _ in trie.texts()} == texts
    for text in texts:
        assert (trie.terminal(text) is None) == (text in spilled)
    while trie.terminals > 1:
        assert trie.spill()
