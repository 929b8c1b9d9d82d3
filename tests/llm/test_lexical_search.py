"""Ranked search against scores computed for every pair."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fieldwork.llm import lexical_search
from fieldwork.llm.lexical_search import ranked_documents


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plainly(docs, queries, most):
    counts = {key: Counter(terms(text)) for key, text in docs}
    held = Counter(t for c in counts.values() for t in c)
    n, total = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    out = set()
    for item, text in queries:
        scores = []
        for key, c in counts.items():
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)))
            if score > 0:
                scores.append((-score, key))
        out |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:most], 1)}
    return out


@pytest.mark.parametrize("block_words, leaf_rows", [(1 << 14, 4), (20, 128)])
def test_ranking_matches_all_pairs(spark, monkeypatch, block_words, leaf_rows):
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(lexical_search, "LEAF_ROWS", leaf_rows)
    draw = np.random.default_rng(4)
    word = lambda: f"{'wW'[draw.integers(2)]}é{int(draw.pareto(0.7)) % 300}"
    texts = [" ".join(word() for _ in range(draw.integers(1, 60))) for _ in range(400)]
    docs = list(enumerate(texts + texts[:50] + [None, "", "... !", "wé1 " * 5000]))  # copies tie
    queries = [(k, " ".join(word() for _ in range(12))) for k in range(10)] + [(10, None), (11, ""), (12, "never-seen"), (13, texts[7])]
    got = ranked_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(queries, "item_id long, text string"), most=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == plainly(docs, queries, 7)


def test_empty_tables_and_rows_without_keys(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "one two"), (6, "three")], "doc_id long, text string")
    queries = spark.createDataFrame([(None, "one"), (1, "one")], "item_id long, text string")
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in ranked_documents(docs, queries).collect()) == [(0, 1, 5), (0, 2, None), (1, 1, 5), (1, 2, None)]
    assert ranked_documents(docs.limit(0), queries).count() == 0
    assert ranked_documents(docs, queries.limit(0)).count() == 0
