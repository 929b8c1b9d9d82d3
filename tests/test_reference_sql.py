"""Every job with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from fieldwork.plans.incidents import jobs as incidents
from fieldwork.plans.sql import available, reference_sql
from fieldwork.plans.text import jobs as text
from fieldwork.plans.weather import jobs as weather

from .conftest import data_dir, duck, rounded

MODULES = {"text": text, "weather": weather, "incidents": incidents}
JOBS = sorted(available().items())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,domain", JOBS)
def test_job_matches_reference_sql(spark, folder, name, domain):
    where = data_dir(folder)
    expected = duck(where).sql(reference_sql(domain, name)).fetchall()
    result = getattr(MODULES[domain], name)(spark, where)
    assert rounded(result.collect()) == rounded(expected)


def test_every_sql_has_a_job():
    for name, domain in JOBS:
        assert callable(getattr(MODULES[domain], name))
