"""Every query that ships reference SQL must return the same rows as that SQL."""

from __future__ import annotations

import os

import pytest

from reelscope import jobs
from reelscope.plans.reference import reference_sql
from tests.conftest import duck, same_rows

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    want = duck(folder).execute(SQL[name]).fetchall()
    ok, why = same_rows(got, want)
    assert ok, f"{name}: {why}"
