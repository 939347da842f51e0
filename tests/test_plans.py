"""Physical-plan properties and ANSI-mode independence of the four reports."""

from __future__ import annotations

import os

import pytest

from reelscope.plans import catalog_io
from reelscope.sources.catalog import load_catalog


@pytest.fixture(scope="module")
def catalog(spark, data_root):
    return load_catalog(spark, os.path.join(data_root, "sf0.1"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_never_form_cartesian_products(catalog):
    for report in catalog_io.four_reports(catalog):
        plan = _plan(report)
        assert "EvalPython" not in plan and "CartesianProduct" not in plan, plan


def test_scans_read_only_the_needed_columns(catalog):
    report = catalog_io.four_reports(catalog)[0]
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "primaryTitle" not in plan and "runtimeMinutes" not in plan


def test_reports_do_not_depend_on_ansi_mode(spark, catalog):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = [sorted(r.collect()) for r in catalog_io.four_reports(catalog)]
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = [sorted(r.collect()) for r in catalog_io.four_reports(catalog)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off
