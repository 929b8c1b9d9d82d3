"""Hot spots: every point belongs to its nearest centre."""

from __future__ import annotations

import math
import random

from fieldwork.operators import clustering


def test_points_are_assigned_to_nearest_centre(spark):
    rnd = random.Random(3)
    sites = [(0.0, 0.0), (5000.0, 0.0), (0.0, 7000.0)]
    pts = [(i, sx + rnd.gauss(0, 200), sy + rnd.gauss(0, 200))
           for i, (sx, sy) in enumerate(sites * 60)]
    df = spark.createDataFrame(pts, "row_id long, x double, y double")
    assigned = clustering.assign_clusters(df, k=3).collect()
    centres = {r.cluster: (r.center_x, r.center_y) for r in assigned}
    assert len(centres) == 3
    for r in assigned:
        d = {c: math.dist((r.x, r.y), xy) for c, xy in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-6
    summary = clustering.hotspots(df, k=3).collect()
    assert sorted(r.n for r in summary) == [60, 60, 60]


def test_no_points_give_no_hot_spots(spark):
    assert clustering.hotspots(spark.createDataFrame([], "row_id long, x double, y double")).collect() == []
