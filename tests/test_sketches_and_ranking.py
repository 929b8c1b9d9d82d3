"""Approximate jobs against exact answers, ranks and term joins against brute force."""

from __future__ import annotations

import collections

from fieldwork.operators import ranking, search, sketches
from fieldwork.plans.text import jobs as text
from fieldwork.plans.weather import jobs as weather

from .conftest import data_dir


def test_approx_distinct_words_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = text.corpus_profile(spark, folder).first().n_distinct_words
    est = text.approx_distinct_words(spark, folder).first().n_distinct_words_est
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_tokens_by_file_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = dict(text.word_count_by_file(spark, folder).groupBy("file_name").count().collect())
    est = dict(text.approx_distinct_tokens_by_file(spark, folder).collect())
    assert est.keys() == exact.keys()
    for f, d in exact.items():
        assert abs(est[f] - d) <= 0.05 * d


def check_heavy_hitters(exact: dict, got: dict, k: int):
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[k - 1]
    assert len(got) <= k
    for tok, n_est in got.items():
        assert abs(n_est - exact[tok]) <= 0.001 * total
        assert exact[tok] >= kth - 0.002 * total
    for tok, c in exact.items():
        if c > kth + 0.002 * total:
            assert tok in got


def test_approx_top_tokens_meets_error_bounds(spark):
    folder = data_dir("sf0.01")
    exact = dict(text.word_count(spark, folder).collect())
    got = dict(text.approx_top_tokens(spark, folder, k=20).collect())
    check_heavy_hitters(exact, got, 20)


def test_frequent_items_with_tiny_capacity_still_bounded(spark):
    # Zipf-like made-up items: item i occurs about 2000 / i times.
    items = [f"t{i}" for i in range(1, 400) for _ in range(max(1, 2000 // i))]
    df = spark.createDataFrame([(t,) for t in items], "token string").repartition(4)
    got = dict(sketches.frequent_items(df, "token", k=5, capacity=50).collect())
    exact = collections.Counter(items)
    total = len(items)
    for tok, n_est in got.items():
        assert 0 <= exact[tok] - n_est <= total / 51


def test_approx_percentiles_rank_error(spark):
    folder = data_dir("sf0.01")
    valid = weather.valid_weather_readings(spark, folder)
    temps = collections.defaultdict(list)
    for r in valid.select("year", "temp_tenths").collect():
        temps[r.year].append(r.temp_tenths)
    for r in weather.approx_temperature_percentiles(spark, folder).collect():
        values = sorted(temps[r.year])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= max(0.01 * n, 1)


def test_with_rank_matches_brute_force(spark):
    values = [5, 3, 5, 1, 3, 3, 9, 1]
    df = spark.createDataFrame([(f"k{i}", v) for i, v in enumerate(values)], "key string, n long")
    got = {r.key: r.rank for r in ranking.with_rank(df).collect()}
    want = {f"k{i}": 1 + sum(1 for w in values if w > v) for i, v in enumerate(values)}
    assert got == want
    top = {r.key for r in ranking.with_rank(df, k=2).collect()}
    assert top == {k for k, r in want.items() if r <= 2}


def test_term_join_plans_agree(spark):
    texts = spark.createDataFrame([(t,) for t in ["Fun", "defunct", "a.b", "ab", "", "é", "x"]], "token string")
    terms = spark.createDataFrame([(1, "fun"), (2, ""), (3, "."), (4, "ab"), (5, None), (6, "É"), (7, "zzzz")],
                                  "term_id long, needle string")
    for ignore_case in (True, False):
        pairs = sorted((r.term_id, r.token)
                       for r in search.join_containing(texts, "token", terms, "needle", ignore_case).collect())
        brute = sorted((i, t) for (t,) in texts.collect() for i, n in terms.collect()
                       if n is not None and (n.lower() in t.lower() if ignore_case else n in t))
        assert pairs == brute
