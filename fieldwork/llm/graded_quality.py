"""Ordinal regression of text quality on graded ratings (cumulative logits)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.flat import Texts, keep_texts, map_texts
from fieldwork.llm.hashed_text import BUCKETS, SAMPLE_ROWS, Design, descend, labelled_design, linear_scores, sigmoid

#: Grades: 0 toxic, 1 poor, 2 good.
GOOD = 2
LEAST_PROBABILITY = 0.5


@dataclass(frozen=True)
class GradeModel:
    """P(grade > k) = sigmoid(score - thresholds[k]); one set of weights serves all grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: Texts) -> np.ndarray:
        """P(grade > k) for each text (row) and threshold (column)."""
        return sigmoid(linear_scores(texts, self.weights, fold=True)[:, None] - self.thresholds)


def fit_grades(design: Design, grades: int = 3, penalty: float = 3e-3) -> GradeModel:
    """Maximum likelihood with ordered thresholds (a first one and positive steps).

    With fewer than two grades among the rows nothing can be learnt, and every
    text gets the highest grade.
    """
    y = np.clip(design.grades, 0, grades - 1).astype(np.int64)
    if len(np.unique(y)) < 2:
        return GradeModel(np.zeros(2 * BUCKETS, np.float32), np.full(grades - 1, -40.0))
    balance = (len(y) / np.maximum(np.bincount(y, minlength=grades), 1)) ** 0.25
    share = balance[y] / balance[y].sum()

    def thresholds(x: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([x[:1], np.exp(x[1: grades - 1])]))

    def slope(x: np.ndarray) -> np.ndarray:
        cuts = np.concatenate([[-np.inf], thresholds(x), [np.inf]])
        score = design.dot(x[grades - 1:])
        low, high = sigmoid(score - cuts[y]), sigmoid(score - cuts[y + 1])  # P(grade >= y), P(grade > y)
        by_low, by_high = low * (1 - low), high * (1 - high)
        p = np.maximum(low - high, 1e-12)
        by_score = -(by_low - by_high) / p * share
        by_cut = (np.bincount(y, by_low / p * share, grades + 1) +
                  np.bincount(y + 1, -by_high / p * share, grades + 1))[1:grades]
        steps = np.cumsum(by_cut[::-1])[::-1] * np.concatenate([[1.0], np.exp(x[1: grades - 1])])
        return np.concatenate([steps, design.gradient(by_score) + penalty * x[grades - 1:]])

    start = np.concatenate([[-2.0], np.zeros(grades - 2), np.zeros(2 * BUCKETS)])
    x = descend(slope, start)
    return GradeModel(x[grades - 1:].astype(np.float32), thresholds(x))


def learn_grades(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> GradeModel:
    """A model from ``labels`` (``doc_id``, ``quality``, ``toxic``) of at most ``rows`` documents.

    Toxic documents have the lowest grade, whatever their quality.
    """
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    return fit_grades(labelled_design(docs, labels.withColumn("grade", grade), fold=True, rows=rows))


def grade(column: pa.Array, model: GradeModel) -> dict[str, np.ndarray]:
    """Expected grade, probability of the highest one and verdict for an array of texts."""
    above = model.above(Texts(column))
    return {"expected_grade": above.sum(axis=1), "p_good": above[:, -1], "kept": above[:, -1] >= LEAST_PROBABILITY}


def grade_table(docs: DataFrame, model: GradeModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``expected_grade``, ``p_good`` and ``kept`` for every whole document.

    A null or empty text has no features and gets what the thresholds alone
    say.  Repeated rows are graded each; an empty table gives no rows.
    """
    return map_texts(docs, key, text, "expected_grade double, p_good double, kept boolean",
                     lambda column: grade(column, model))


def keep_high_grades(docs: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """The documents, with all their columns, that :func:`grade_table` keeps."""
    return keep_texts(docs, text, lambda column: grade(column, model)["kept"])
