"""Vector links over several blocks, and for vectors with few dimensions, against all pairs."""

import numpy as np
import pytest

from fieldwork.llm import vectors
from fieldwork.llm.components import reached


@pytest.mark.parametrize("dimensions, block", [(4, 4096), (12, 16)])
def test_links_match_all_pairs(spark, monkeypatch, dimensions, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    draw = np.random.default_rng(dimensions)
    centres = draw.normal(size=(12, dimensions))
    rows = np.concatenate([centres + draw.normal(scale=0.12, size=centres.shape) for _ in range(20)])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(table).collect()}
    first = reached(linked)
    assert got == {k: (linked[k].sum() - 1, first[k]) for k in range(len(rows))}
