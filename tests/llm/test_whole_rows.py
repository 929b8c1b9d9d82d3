"""Every column of the operators against a plain computation, with odd rows."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fieldwork.llm import graded_quality, language_model, licenses, mixing, quality_rules, sharding, subwords, token_sections
from fieldwork.llm.hashed_text import Design

# Rows made up for the tests: nulls, empty texts, a repeated row and a repeated key.
ROWS = [(0, None, None), (1, "", "a"), (2, "one\n\n two  three\n", "a"), (2, "one\n\n two  three\n", "a"), (3, "é\n— x\r\n\t\n", None),
        (3, "another text", "b"), (None, "no key", "b"), (4, "\n\n\n   \n  word", "b"), (5, "ab\ncd " * 400, "a")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string")


def chained_hash(*values) -> int:
    """Hash of (value, bytes) pairs, each seeding the next; a null changes nothing."""
    seed = 42
    for value, size in values:
        if value is not None:
            seed = xxhash.xxh64_intdigest(value.to_bytes(size, "little", signed=True), seed=seed)
    return seed


def uniform(*values) -> float:
    return ((chained_hash(*values) >> 11) + 0.5) / (1 << 53)


def test_shards_are_those_of_the_largest_draw(docs):
    weights = [1.0, 2.0, 0.5, 1.0]

    def winner(key, weights):
        return max(range(len(weights)), key=lambda s: -weights[s] / math.log(uniform((s, 4), (key, 8))))

    got = Counter((r.doc_id, r.size, r.text_crc32, r.shard, r.grown_shard) for r in sharding.shard_documents(docs, weights).collect())
    want = Counter()
    for key, text, _ in ROWS:
        data = (text or "").encode()
        want[key, len(data) + 1, zlib.crc32(data), winner(key, weights), winner(key, [*weights, 1.0])] += 1
    assert got == want


def test_mixture_repeats_each_row_as_its_draw_says(docs):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len((text or "").encode()) + 1
    targets = {source: (3.0 if source == "b" else 1.0) * size ** 0.5 for source, size in sizes.items()}
    want = Counter()
    for key, text, source in ROWS:
        rate = targets[source] / sum(targets.values()) * sum(sizes.values()) / sizes[source]
        draws = max(1, math.ceil(rate / mixing.LARGEST_MEAN))
        times = 0
        for draw in range(1, draws + 1):
            u, k, p = uniform((7, 4), (draw, 4), (key, 8)), 0, math.exp(-rate / draws)
            total = p
            while total < u:
                k += 1
                p *= rate / draws / k
                total += p
            times += k
        want.update((key, text, source, copy) for copy in range(times))
    got = Counter(tuple(r) for r in mixing.mix_sources(docs, {"b": 3.0}, seed=7).collect())
    assert got == want and len(got) > 0


def test_each_token_counts_for_the_line_of_its_first_byte(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, _ = token_sections.encoder(ranks)
    want = Counter()
    for key, text, _ in ROWS:
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+$", text) or [""]
        line_of = [k for k, line in enumerate(lines) for _ in line.encode()]
        tokens, crossing, at = Counter(), Counter(), 0
        for token in encoding.encode_ordinary(text):
            end = at + len(encoding.decode_single_token_bytes(token))
            tokens[line_of[at]] += 1
            crossing[line_of[at]] += line_of[at] != line_of[end - 1]
            at = end
        want.update((key, k, len(line), tokens[k], crossing[k]) for k, line in enumerate(lines))
    assert Counter(tuple(r) for r in token_sections.line_tokens(docs, ranks).collect()) == want


def test_grades_follow_from_the_thresholds(docs):
    design = Design(np.zeros(4, np.int32), np.zeros(4, np.float32), np.arange(5), np.array([0, 1, 2, 2]))
    model = graded_quality.fit_grades(design)  # no text tells anything: all have the shares of the grades
    rows = graded_quality.grade_table(docs, model).collect()
    above = 1 / (1 + np.exp(model.thresholds))
    assert len(rows) == len(ROWS)
    for r in rows:
        assert r.expected_grade == pytest.approx(above.sum(), abs=1e-5) and r.p_good == pytest.approx(above[1], abs=1e-5)
        assert r.kept == (r.p_good >= 0.5)


def test_empty_tables_give_no_rows(docs):
    none, folder = docs.limit(0), os.environ["TOKENIZER_DIR"]
    nothing = Design(np.zeros(0, np.int32), np.zeros(0, np.float32), np.zeros(1, np.int64), np.zeros(0, np.int64))
    vocabulary = os.path.join(folder, "word_bpe_49k.json")
    for result in (token_sections.line_tokens(none, os.path.join(folder, "byte_bpe_50k.tiktoken")), licenses.license_spans(none),
                   graded_quality.grade_table(none, graded_quality.fit_grades(nothing)), subwords.encode_texts(none, vocabulary),
                   quality_rules.quality_table(none, quality_rules.fit_quality(nothing)), mixing.mix_sources(none),
                   language_model.score_documents(none, vocabulary, none.doc_id == 0)):
        assert result.count() == 0
