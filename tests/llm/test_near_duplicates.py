"""Near-duplicate classes against the similarity of every pair, on texts made up for the tests."""

import numpy as np
import pyarrow as pa

from fieldwork.llm import near_duplicates as nd
from fieldwork.llm.components import reached


def changed(words, places, mark):
    out = list(words)
    for k in places:
        out[k] = f"{mark}{k}"
    return out


def texts_about_the_limit(groups=25, copies=12):
    """Groups whose texts differ in so many places that some pairs are just similar enough and others just not."""
    draw, out = np.random.default_rng(8), []
    for g in range(groups):
        base = [f"g{g}w{k}" for k in range(150)]
        out += [" ".join(changed(base, draw.choice(150, draw.integers(0, 7), replace=False), f"c{c}x")) for c in range(copies)]
    return out


def by_key(df):
    return {r.doc_id: r for r in df.collect()}


def test_classes_match_all_pairs(spark):
    texts = texts_about_the_limit()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weigh = nd.document_frequencies(table)
    linked = nd.similar_texts(pa.array(texts), weigh, 0.8)
    left, right = np.triu_indices(len(texts), 1)
    near = np.flatnonzero(left // 12 == right // 12)
    plain = nd.weighted_jaccard(pa.array([texts[k] for k in left[near]]), pa.array([texts[k] for k in right[near]]), weigh)
    assert (linked[left[near], right[near]] == (plain >= 0.8)).all() and linked.sum() == 2 * (plain >= 0.8).sum() + len(texts)
    assert 0.1 < (plain >= 0.8).mean() < 0.9  # neither case is rare
    got = by_key(nd.near_duplicate_classes(table))
    wrong = [k for k, first in enumerate(reached(linked)) if got[k].class_id != first]
    assert len(wrong) <= len(texts) // 100  # bands miss a pair at the limit now and then


def test_bands_of_many_texts_are_compared_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(nd, "PART", 5)
    texts = texts_about_the_limit(4, 30)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    linked = nd.similar_texts(pa.array(texts), nd.document_frequencies(table), 0.8)
    got = by_key(nd.near_duplicate_classes(table))
    assert sum(got[k].class_id != first for k, first in enumerate(reached(linked))) <= 2


def test_repeated_and_missing_keys_neither_lose_nor_keep_texts(spark):
    one, two, three = (" ".join(f"{t}{k}" for k in range(40)) for t in "abc")
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, two), (None, None), (4, ""), (None, "d e f")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    left = nd.drop_near_duplicates(table)
    assert left.columns == table.columns
    assert sorted(map(str, left.select("doc_id", "text").collect())) == sorted(
        map(str, spark.createDataFrame([(1, one), (2, two), (3, three), (None, None), (4, ""), (None, "d e f")], table.schema[:2]).collect()))
    assert nd.near_duplicate_classes(table).filter("kept").count() == 6
