"""Rules on repeated and too short text, and a calibrated quality classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldwork.llm.flat import NOT_NEWLINE, NOT_SPACE, Texts, byte_class, keep_texts, map_texts, windows, within_text
from fieldwork.llm.hashed_text import BUCKETS, SAMPLE_ROWS, Design, descend, labelled_design, linear_scores, sigmoid

SYMBOLS = byte_class(lambda b: chr(b) in "#*$%&|<>")
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_PROBABILITY = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Weights of hashed features; ``slope`` and ``shift`` turn scores into probabilities."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.slope * linear_scores(texts, self.weights) + self.shift)


def fit_quality(design: Design, penalty: float = 1e-3) -> QualityModel:
    """Logistic regression on three quarters of the rows, calibrated on the rest.

    Calibration fits slope and shift of the held-out scores (Platt scaling,
    with targets kept off 0 and 1).  Without labels of both kinds nothing can
    be learnt, and every text gets the probability 1.
    """
    good = design.grades > 0
    fitting = np.arange(len(good)) % 4 > 0
    if len(np.unique(good[fitting])) < 2:
        return QualityModel(np.zeros(2 * BUCKETS, np.float32), 0.0, 40.0)
    part, target = design.rows(fitting), good[fitting]

    def slope(x: np.ndarray) -> np.ndarray:
        wrong = (sigmoid(part.dot(x[1:]) + x[0]) - target) / len(target)
        return np.concatenate([[wrong.sum()], part.gradient(wrong) + penalty * x[1:]])

    weights = descend(slope, np.zeros(1 + 2 * BUCKETS))[1:]
    held = design.rows(~fitting)
    scores, target = held.dot(weights), good[~fitting]
    target = np.where(target, (target.sum() + 1) / (target.sum() + 2), 1 / ((~target).sum() + 2))
    spread = scores.std() or 1.0

    def calibration(x: np.ndarray) -> np.ndarray:
        wrong = sigmoid(x[0] * scores / spread + x[1]) - target
        return np.array([np.mean(wrong * scores / spread), wrong.mean()])

    a, b = descend(calibration, np.array([1.0, 0.0]), 2000)
    return QualityModel(weights.astype(np.float32), a / spread, b)


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS // 4) -> QualityModel:
    """A model from ``labels`` (``doc_id``, ``quality`` 0 or 1) of at most ``rows`` documents."""
    return fit_quality(labelled_design(docs, labels.withColumnRenamed("quality", "grade"), rows=rows))


def text_rules(column: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    """The measures of :func:`quality_table` for an Arrow array of texts."""
    texts = Texts(column)
    words = texts.runs(NOT_SPACE)
    n = words.counts
    begins_character = (texts.data & 0xC0) != 0x80

    lines = texts.runs(NOT_NEWLINE)
    in_word = np.concatenate([[0], np.cumsum(NOT_SPACE[texts.data])])
    full = in_word[lines.end] > in_word[lines.start]
    keys = np.unique(within_text(lines.text[full], texts.hashes(lines)[full]))
    all_lines = np.bincount(lines.text[full], minlength=len(texts))
    distinct = np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=len(texts))

    found, at = windows(texts.hashes(words), words.first, 3)
    owner = words.text
    keys = within_text(owner[at], found)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    repeated = np.zeros(len(owner), bool)
    for k in range(3):
        repeated[twice + k] = True
    n_repeat = np.bincount(owner[repeated], minlength=len(texts))

    failed = (n < FEWEST_WORDS) | (100 * n_repeat > MOST_REPEATED_PERCENT * n)
    probability = model.probability(texts)
    return {"n_words": n, "word_chars": texts.count(NOT_SPACE[texts.data] & begins_character),
            "n_symbols": texts.count(SYMBOLS[texts.data]), "n_dup_lines": all_lines - distinct,
            "n_repeat_words": n_repeat, "base_failed": failed,
            "kept": ~failed & (probability >= LEAST_PROBABILITY), "p_good": probability}


def quality_table(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict for every document, over its whole text.

    Words stand between ASCII white space.  ``word_chars``: characters in
    words; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines
    with a word that equal an earlier line; ``n_repeat_words``: words in
    three-word windows that occur twice or more in the text.  ``base_failed``:
    under 50 words, or over half of them in such windows.  ``p_good`` is the
    model's calibrated probability; ``kept`` needs it to reach a half and the
    rules not to fail.  A null or empty text has no words and fails.  Repeated
    rows are judged each; an empty table gives no rows.
    """
    return map_texts(docs, key, text, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, base_failed boolean, kept boolean, p_good double",
                     lambda column: text_rules(column, model))


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The documents, with all their columns, that :func:`quality_table` keeps."""
    return keep_texts(docs, text, lambda column: text_rules(column, model)["kept"])
