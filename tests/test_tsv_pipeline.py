"""The four reports run from tab-separated dumps to CSV files and back."""

from __future__ import annotations

import os
import tempfile

from reelscope.plans import catalog_io
from reelscope.sources.catalog import load_catalog
from reelscope.sources.reports import report_csv, report_scan
from reelscope.sources.schemas import REPORT_SCHEMAS, TSV_FILE_NAMES
from reelscope.sources.tsv import tsv_write


def test_reports_from_tsv_dumps_equal_parquet(spark, data_root):
    folder = os.path.join(data_root, "odd")
    cat = load_catalog(spark, folder)
    dumps = tempfile.mkdtemp(prefix="dumps-")
    for name, df in cat.tables().items():
        tsv_write(df, os.path.join(dumps, TSV_FILE_NAMES[name]))
    from_tsv = load_catalog(spark, dumps, fmt="tsv")
    for name, df in cat.tables().items():
        assert df.exceptAll(from_tsv.tables()[name]).count() == 0
    out = tempfile.mkdtemp(prefix="reports-")
    names = ("top_genre_trends", "top_directors", "top_tv_series", "localization_summary")
    for name, a, b in zip(names, catalog_io.four_reports(cat), catalog_io.four_reports(from_tsv)):
        assert sorted(a.collect()) == sorted(b.collect())
    for name, df in zip(names, catalog_io.four_reports(from_tsv)):
        if name == "localization_summary":
            from reelscope.operators.relational import unpivot_metrics
            df = unpivot_metrics(df, df.columns)
        report_csv(df, os.path.join(out, name))
        back = report_scan(spark, os.path.join(out, name), REPORT_SCHEMAS[name])
        assert sorted(back.collect()) == sorted(df.collect())
