"""Set phrases, misprints, filled gaps and places against plain computations on rows made up for the tests."""

from __future__ import annotations

import collections
import math
import statistics

import numpy as np
import pytest

from fieldwork.operators import places, vocabulary, weather


def test_pairs_have_only_spaces_between_their_words(spark):
    lines = ["a b  c", "don't stop", "a\tb c", "a, b", "", "x", " q 7 r s ", "\xe9a b", "w" * 30_000 + " z" + " " * 30_000]
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [tuple(r) for r in vocabulary.word_pairs(table).collect()]
    assert got == [("a", "b"), ("b", "c"), ("t", "stop"), ("b", "c"), ("r", "s"), ("a", "b"), ("w" * 30_000, "z")]


def test_collocation_scores_match_the_two_by_two_table(spark):
    draw = np.random.default_rng(5)
    pairs = [(f"a{x}", f"b{y}") for x, y in zip(draw.integers(0, 6, 900), draw.integers(0, 6, 900))]
    pairs += [("New", "York")] * 40 + [("a0", "b0")] * 60 + [("rare", "pair")] * 4
    n, first, second = collections.Counter(pairs), collections.Counter(a for a, _ in pairs), collections.Counter(b for _, b in pairs)
    want = {}
    for (a, b), k in n.items():
        cells = [(k, first[a], second[b]), (first[a] - k, first[a], len(pairs) - second[b]), (second[b] - k, len(pairs) - first[a], second[b]),
                 (len(pairs) - first[a] - second[b] + k, len(pairs) - first[a], len(pairs) - second[b])]
        score = 2 * sum(o * math.log(o * len(pairs) / (r * c)) for o, r, c in cells if o)
        if k >= 5 and k * len(pairs) > first[a] * second[b] and score > 10.83:
            want[a, b] = (k, first[a], second[b], pytest.approx(score, abs=1e-7))
    table = spark.createDataFrame(pairs, "first_word string, second_word string")
    assert {(r[0], r[1]): tuple(r)[2:] for r in vocabulary.collocations(table).collect()} == want and len(want) >= 2
    assert vocabulary.collocations(table.limit(0)).count() == 0


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misprints_match_a_comparison_of_all_words(spark):
    draw = np.random.default_rng(11)
    counts = {"".join(draw.choice(list("abc"), size)): int(10 ** draw.uniform(0, 5)) for size in draw.integers(1, 6, 300)}
    counts |= {"k" * 40: 900, "k" * 39: 9, "k" * 41: 2, "k" * 20 + "j" + "k" * 19: 1, "k" * 43: 1, "ab" * 400: 1, "zq": 500, "qz": 1}
    want = set()
    for word, n in counts.items():
        found = [(-m, other) for other, m in counts.items() if m >= 100 * n and one_letter_apart(word, other)]
        if found:
            want.add((word, n, min(found)[1], -min(found)[0]))
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in vocabulary.likely_misprints(table).collect()} == want and len(want) > 20
    assert vocabulary.likely_misprints(table.limit(0)).count() == 0


@pytest.mark.parametrize("block", [7, 1_000_000])
def test_gaps_are_filled_alike_in_blocks_of_any_length(spark, block):
    draw = np.random.default_rng(2)
    rows = [(k, str(station), int(minute), bool(kind == 0), int(draw.integers(-300, 300)) if kind == 1 else None)
            for k, (station, minute, kind) in enumerate(zip(draw.choice(["s", "t"], 160), draw.integers(-150, 150, 160), draw.integers(0, 3, 160)))]
    rows += [(900, "u", 5, True, None), (901, "u", 60, True, None), (902, "v", 1, True, None), (903, "v", 1, False, 4), (904, "v", 1, False, 7)]
    valid = collections.defaultdict(list)
    for _, station, minute, _, tenths in rows:
        if tenths is not None:
            valid[station, minute].append(tenths)
    want = {}
    for key, station, minute, missing, _ in rows:
        if missing:
            before = max((m for s, m in valid if s == station and m <= minute), default=None)
            after = min((m for s, m in valid if s == station and m >= minute), default=None)
            want[key] = (station, None, None)
            if before is not None and after is not None:
                a, b = statistics.fmean(valid[station, before]), statistics.fmean(valid[station, after])
                share = (minute - before) / (after - before) if after > before else 0
                want[key] = (station, pytest.approx(a + (b - a) * share), after - before)
    table = spark.createDataFrame(rows, "record_id long, station string, minute long, is_missing boolean, tenths int")
    got = weather.missing_estimates(table, block).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_unplaced_reports_take_the_median_of_their_address(spark):
    rows = [(1, "a", 1.0, 9.0), (2, "a", 3.0, 5.0), (3, "a", 3.0, 5.0), (4, "a", 8.0, 0.0), (5, "a", None, 4.0), (6, "a", 0.0, 0.0),
            (7, "b", None, None), (8, "", 5.0, 5.0), (9, "", None, 1.0), (10, "c", 2.0, 2.0), (11, None, None, None)]
    got = places.located_by_address(spark.createDataFrame(rows, "row_id long, address string, x double, y double")).collect()
    assert {tuple(r) for r in got} == {(5, "a", 4, 3.0, 5.0), (6, "a", 4, 3.0, 5.0), (7, "b", 0, None, None), (9, "", 0, None, None), (11, None, 0, None, None)}


def test_watch_sites_match_a_plain_greedy_choice(spark):
    draw = np.random.default_rng(8)
    points = [(float(x), float(y)) for x, y in draw.normal(2000, 500, (150, 2)).round(1)] + [(30.0, 40.0)] * 9
    covers = {(sx, sy): {k for k, (x, y) in enumerate(points) if math.sqrt((x - sx) ** 2 + (y - sy) ** 2) * 0.3048 < 100.0}
              for sx in range(-400, 4500, 100) for sy in range(-400, 4500, 100)}
    want, seen = [], set()
    for rank in range(1, 7):
        site = min(covers, key=lambda s: (-len(covers[s] - seen), s))
        want.append((rank, *site, len(covers[site] - seen), len(covers[site])))
        seen |= covers[site]
    table = spark.createDataFrame(points, "x double, y double")
    assert [tuple(r) for r in places.watch_sites(table, 6).collect()] == want
    assert places.watch_sites(table.limit(0)).count() == 0
    assert [tuple(r)[3:] for r in places.watch_sites(table.filter("x = 30")).collect()] == [(9, 9)]
