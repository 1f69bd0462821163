"""The files of a single run hold exactly the report rows, as any reader of the files sees them."""

from __future__ import annotations

import os
import tempfile

from citylens.operators import demographics as demo
from citylens.operators import extremes as ext
from citylens.operators import price_stats as ps
from citylens.plans import jobs
from citylens.sources.reports import read_report
from tests.conftest import bag, data_dir, duck


def _trimmed(rows):
    def clean(v):
        if isinstance(v, str):
            v = v.strip(" ")
            return v or None
        return v
    return [tuple(clean(v) for v in r) for r in rows]


def test_single_run_files_hold_the_reports(spark):
    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="citylens-files-")
    jobs.all_reports_single_run(spark, base, out_dir=out)
    con = duck(base)
    for folder, report, sql in (("price_stat", "price_stat", ps.PRICE_STAT_SQL),
                                ("ok_dem", "ok_dem", demo.CITY_DEMOGRAPHY_SQL),
                                ("product_stat", "product_stat", ext.PRODUCT_STAT_SQL)):
        path = os.path.join(out, folder)
        assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
        got = read_report(spark, path, report)
        want = con.sql(f"SELECT {', '.join(got.columns)} FROM ({sql})").fetchall()
        assert bag(got.collect()) == bag(_trimmed(want)), folder
    rows = read_report(spark, os.path.join(out, "ok_dem"), "ok_dem").collect()
    counts = [r.user_cnt for r in rows]
    assert counts == sorted(counts, reverse=True)
