"""Each operator against a plain computation of the same result, on small tables with odd rows."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldwork.llm import (graded_quality, language_model, licenses, mixing, near_duplicates, quality_rules, sharding,
                           subwords, token_sections, vectors)
from fieldwork.llm.flat import SLICE_BYTES, small_batches

# Texts made up for the tests.
ODD = [None, "", " \n\t", "one", "Ünïcode\x1cwörds — don't 123 <|endoftext|> x", "a a a a\na a a a\na a a a",
       "Σίσυφος ΟΔΟΣ ǅ ﬁ é", "word " * 3000]


def words(n: int, seed: int) -> list[str]:
    draw = np.random.default_rng(seed).integers(0, 100_000, n)
    return [f"w{x}" for x in draw]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [" ".join(words(120, k)) for k in range(30)]
    texts += [texts[10]] * 5  # exact copies
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, kept string")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_key(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_subwords_match_the_tokenizers_library(docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    got = by_key(subwords.decode_ids(subwords.encode_texts(docs, vocabulary), vocabulary))
    for row in docs.collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert got[row.doc_id].ids == want
        assert got[row.doc_id].decoded == library.decode(want, skip_special_tokens=False)


def test_shards_are_stable_and_slots_gapless(docs):
    rows = sharding.shard_documents(docs, [1.0, 1.0, 2.0]).collect()
    assert len(rows) == docs.count()
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(docs.limit(0), [1.0]).count() == 0


def test_heavier_shards_get_more_rows(spark):
    keys = spark.range(30_000).select(sharding.rendezvous_shard("id", [1.0, 2.0, 0.0]).alias("shard"))
    counts = {r.shard: r["count"] for r in keys.groupBy("shard").count().collect()}
    assert set(counts) == {0, 1} and 1.9 < counts[1] / counts[0] < 2.1


def test_mixture_meets_its_targets(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("abcdefghi").alias("text"),
                                      F.when(F.col("id") % 10 > 0, "big").alias("source"))
    mixed = mixing.mix_sources(rows, {"big": 3.0}, power=0.0)
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] / 15_000 - 1) < 0.05 and abs(counts[None] / 5_000 - 1) < 0.05
    times = Counter(r["count"] for r in mixed.filter("source is null").groupBy("doc_id").count().collect())
    assert abs(times[2] / 2_000 - math.exp(-2.5) * 2.5 ** 2 / 2) < 0.04
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def plain_rules(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
    repeated = {i + k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_rules_count_as_a_plain_scan(docs):
    got = by_key(quality_rules.quality_table(docs, quality_rules.fit_quality(_design([], []))))
    for row in docs.collect():
        r = got[row.doc_id]
        want = plain_rules(row.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed)  # nothing learnt: the rules alone decide


def _design(buckets, grades):
    from fieldwork.llm.hashed_text import Design
    n = len(grades)
    return Design(np.array(buckets, np.int32), np.ones(n, np.float32), np.arange(n + 1), np.array(grades, np.int64))


def test_models_learn_held_out_labels(spark):
    # Made-up texts: good ones, ones with symbols behind the words, and ones with a few insults.
    rows = []
    for i in range(900):
        w = [f"{a}{b}" for a, b in zip(np.random.default_rng(i).choice(["ba", "do", "ki", "mu"], 80), np.random.default_rng(i + 1000).choice(["la", "re", "so"], 80))]
        kind = i % 3
        if kind == 1:
            w = [x + "$$$" for x in w]
        if kind == 2:
            w[5:60:10] = ["nitwit"] * 6
        rows.append((i, " ".join(w), int(kind != 1), int(kind == 2)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    known, rest = table.filter("doc_id < 600"), table.filter("doc_id >= 600")
    quality = by_key(quality_rules.quality_table(rest, quality_rules.learn_quality(table, known.select("doc_id", "quality"))))
    grades = by_key(graded_quality.grade_table(rest, graded_quality.learn_grades(table, known.select("doc_id", "quality", "toxic"))))
    assert np.mean([quality[i].kept == (i % 3 != 1) or quality[i].base_failed for i in quality]) > 0.97
    assert np.mean([grades[i].kept == (i % 3 == 0) for i in grades]) > 0.97


def test_near_copies_share_a_class(spark, docs):
    base = words(200, 77)
    near = [(100 + k, " ".join(base[:50 + k] + ["changed"] + base[51 + k:])) for k in range(6)]
    half = [(200, " ".join(base[:100] + words(100, 78)))]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(near + half, "doc_id long, text string"))
    got = by_key(near_duplicates.near_duplicate_classes(table))
    assert {got[i].class_id for i in range(100, 106)} == {100} and got[200].class_id == 200
    assert {got[i].class_id for i in (10, *range(38, 43))} == {10}
    assert all(got[i].kept for i in range(10)) and got[10].kept and not got[38].kept
    assert near_duplicates.drop_near_duplicates(table).count() == table.count() - 10
    assert near_duplicates.near_duplicate_classes(table.limit(0)).count() == 0


def test_one_link_among_many_likely_ones_joins_two_groups(spark):
    texts = []
    for seed in range(12):
        left = words(400, seed)
        for k in range(20):
            for base in (left, left[:359] + words(41, seed + 1000)):
                change = [f"x{len(texts)}"] if k else []  # only the two unchanged texts are similar enough
                at = 10 * k + 3
                texts.append(" ".join(base[:at] + change + base[at + len(change):]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_key(near_duplicates.near_duplicate_classes(table))
    assert [got[i].class_id for i in range(len(texts))] == [i - i % 40 for i in range(len(texts))]


def test_samples_agree_as_often_as_texts_are_similar():
    weigh = near_duplicates.ShingleWeights(np.ones(near_duplicates.FREQUENCY_BUCKETS, np.float32))
    left = [" ".join(words(150, k)) for k in range(100)]
    right = [" ".join(words(150, k)[: 120] + words(30, k + 500)) for k in range(100)]
    exact = near_duplicates.weighted_jaccard(pa.array(left), pa.array(right), weigh)
    a, b = (near_duplicates.signatures(near_duplicates.Texts(pa.array(x)), weigh) for x in (left, right))
    assert abs(exact.mean() - 116 / 176) < 0.01 and abs((a == b).mean() - exact.mean()) < 0.02


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(60, 8))
    rows = np.concatenate([rows, rows[:20] + draw.normal(scale=0.15, size=(20, 8)), rows[:5], 3 * rows[:5]])
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0] + [None] * 7, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate([r.tolist() for r in rows] + odd)), "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(linked.astype(float), 64) > 0
    got = by_key(vectors.similar_vectors(table), "vec_id")
    for i in range(len(rows)):
        assert (got[i].n_links, got[i].component_id) == (linked[i].sum() - 1, np.flatnonzero(reach[i])[0])
    assert all(got[len(rows) + k].n_links == 0 and got[len(rows) + k].kept for k in range(len(odd)))
    assert vectors.similar_vectors(table.limit(0)).count() == 0


def test_license_phrases_and_templates(spark):
    texts = ["Released under the MIT License. under the mit license", "Apache License, Version 2.0 or CC BY-NC 4.0", None,
             "licensed under the GNU General Public License, version 3.", "under the mit", "mit license under the"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {k: [(s.label, s.phrase, s.first) for s in r.spans] for k, r in by_key(licenses.license_spans(table)).items()}
    assert got[0] == [("mit", True, 1), ("mit", True, 5)]
    assert [x for x in got[1] if x[1]] == [("apache-2", True, 0), ("cc-by-nc", True, 6)]
    assert got[3] == [("gpl-3", False, 0)] and got[2] == got[4] == got[5] == []


def test_licenses_with_like_notices_are_told_apart():
    # Notices made up for the test.
    cc, gnu = "Licensed under a Creative Commons Attribution{} 4.0 International License", "licensed under the GNU {}General Public License version {}"
    long = "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; {}version {} of the License"
    want = {gnu.format("", 2): "gpl-2", gnu.format("", 3): "gpl-3", gnu.format("Lesser ", 3): "lgpl-3", gnu.format("", 4): None,
            cc.format(""): "cc-by", cc.format("-NonCommercial"): "cc-by-nc", cc.format("-ShareAlike"): "cc-by-sa",
            cc.format("-NoDerivatives"): "cc-by-nd", cc.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa",
            long.format("either ", 2): "gpl-2", long.format("", 2): "gpl-2", long.format("either ", 3): "gpl-3"}
    spans = licenses.LicenseScanner().scan(pa.array(list(want)))["spans"].to_pylist()
    got = {text: {s["label"] for s in found} for text, found in zip(want, spans)}
    assert got == {text: {label} if label else set() for text, label in want.items()}


def test_section_tokens_add_up(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, _ = token_sections.encoder(ranks)
    got = token_sections.line_tokens(docs, ranks).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.sum("n_chars").alias("c"), F.count("*").alias("s"))
    got = by_key(got)
    for row in docs.collect():
        text = row.text or ""
        assert (got[row.doc_id].n, got[row.doc_id].c) == (len(encoding.encode_ordinary(text)), len(text))
    own, crossing = token_sections.attribute(np.array([2, 7, 9]), np.array([3, 9]), "most")
    assert own.tolist() == [1, 2] and crossing.tolist() == [0, 1]
    assert token_sections.attribute(np.array([2, 7, 9]), np.array([3, 9]), "first")[0].tolist() == [2, 1]


def test_unigram_scores_and_probabilities(docs, vocabulary):
    got = by_key(language_model.score_documents(docs, vocabulary, F.col("doc_id") % 5 == 0))
    split = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + ["\n"] for r in docs.collect()}
    counts = Counter(w for i, ws in split.items() if i % 5 for w in ws)
    for i, ws in split.items():
        want = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in ws)
        assert got[i].base_score == pytest.approx(want) and got[i].n_tokens == len(ws)
        assert got[i].n_known == sum(counts[w] > 0 for w in ws) and got[i].score < 0


def test_attention_gradient_is_the_slope_of_the_loss():
    lm, draw = language_model, np.random.default_rng(1)
    p = lm.unpack(lm.start_parameters(np.ones((lm.SYMBOLS, lm.SYMBOLS))))
    p["out"][:] = draw.normal(size=p["out"].shape)
    seen, after = draw.integers(0, lm.SYMBOLS, (8, lm.WINDOW, 3)), draw.integers(0, lm.SYMBOLS, (8, lm.SCORED))
    slopes = lm.gradient(p, seen, after, np.ones(after.shape))
    for name, slope in slopes.items():
        at = np.unravel_index(np.argmax(abs(slope)), slope.shape)
        losses = []
        for step in (0.01, -0.02):
            p[name][at] += step
            losses.append(-lm._log_chances(p, seen, after).mean())
        p[name][at] += 0.01
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slope[at], rel=0.05)


def test_tasks_that_read_packed_ids_let_go_of_the_encoder(vocabulary):
    lm = language_model
    subwords.subwords(vocabulary)
    batch = pa.record_batch([lm._packed(np.arange(9), np.array([0, 4, 4, 9])), pa.array([1, 2, 3])], ["ids", "of"])
    got = [(b["ids"].to_pylist(), lm._flat_ids(b["ids"])[0].tolist()) for b in lm._unpacked([batch, batch.slice(1), batch.slice(0, 0)])]
    assert got == [([[0, 1, 2, 3], [], [4, 5, 6, 7, 8]], list(range(9))), ([[], [4, 5, 6, 7, 8]], [4, 5, 6, 7, 8])]
    assert subwords.subwords.cache_info().currsize == 0


def test_long_texts_reach_python_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["n"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, texts = spark.conf.get(setting), spark.range(0, 1000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    with small_batches(spark):
        most = texts.mapInArrow(sizes, "n long").agg(F.max("n")).first()[0]
    assert most < SLICE_BYTES + 20_000 and spark.conf.get(setting) == before


def test_parts_do_not_depend_on_how_batches_were_cut():
    sizes = [3, 0, 4, 25, 0, 0, 9, 1, 2, 2, 10, 0, 5]
    whole = pa.record_batch([pa.array([[k] * n for k, n in enumerate(sizes)], pa.list_(pa.int32()))], ["ids"])
    for rows in (1, 2, 5, len(sizes)):
        parts = language_model._id_slices((whole.slice(k, rows) for k in range(0, len(sizes), rows)), 10)
        assert [[len(x) for x in part["ids"].to_pylist()] for part in parts] == [[3, 0, 4], [25], [0, 0, 9], [1, 2, 2], [10], [0, 5]]


def test_scoring_has_ended_when_scores_are_joined(docs, vocabulary, capsys):
    language_model.score_documents(docs, vocabulary, F.col("doc_id") % 5 == 0).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "MapInArrow" not in plan


def test_attention_is_trained_on_every_window():
    lm, draw = language_model, np.random.default_rng(3)
    sizes = [0, 5, lm.SCORED, 3 * lm.SCORED] * 50
    ids = pa.array([draw.integers(0, lm.SYMBOLS, n).tolist() for n in sizes], pa.list_(pa.int32()))
    start = lm.start_parameters(np.ones((lm.SYMBOLS, lm.SYMBOLS)))
    end = lm.descended(start, [pa.record_batch([ids], ["ids"])], np.arange(lm.SYMBOLS), 0)
    assert end[-1] == sum(n // lm.SCORED + 1 for n in sizes) and np.isfinite(end).all()


def test_attention_learns_what_the_last_subword_does_not_tell():
    # Texts that repeat three subwords of their own: the one to come stands three places back.
    lm, draw = language_model, np.random.default_rng(4)
    ids = np.concatenate([np.tile(draw.choice(12, 3, replace=False) + 1, 21) for _ in range(1200)])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(ids) + 1, 63), pa.int32()), pa.array(ids, pa.int32()))
    learn, rest = (pa.record_batch([part], ["ids"]) for part in (lists[:1000], lists[1000:]))
    symbol, follows = np.arange(lm.SYMBOLS), np.zeros((lm.SYMBOLS, lm.SYMBOLS))
    np.add.at(follows, (ids[:-1], ids[1:]), 1)
    start = parameters = lm.start_parameters(follows)
    for seed in range(25):
        total = lm.descended(parameters, [learn], symbol, seed)
        parameters = (total[:-1] / total[-1]).astype(np.float32)
    share = np.zeros((lm.SYMBOLS, lm.SYMBOLS), np.float32)
    before, after = (lm.SubwordModel(p, symbol, share).score(*lm._flat_ids(rest["ids"])).mean() for p in (start, parameters))
    assert after > 0.7 * before
