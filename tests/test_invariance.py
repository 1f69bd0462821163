"""The reports do not depend on session settings, and their plans keep the intended shape."""

from __future__ import annotations

import io
from contextlib import contextmanager, redirect_stdout

from citylens.operators.demographics import city_demographics, map_cities
from citylens.operators.price_stats import cities_below_average, price_stat
from citylens.plans.reports import build_reports
from citylens.sources.tables import Tables
from tests.conftest import bag, data_dir


@contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _all(spark, base):
    r = build_reports(Tables.from_dir(spark, base), materialize=False)
    return [bag(r.price_stat.collect()), bag(r.ok_dem.collect()), bag(r.product_stat.collect())]


def test_reports_ignore_ansi_time_zone_and_partitions(spark):
    base = data_dir("odd")
    want = _all(spark, base)
    with settings(spark, **{"spark.sql.ansi.enabled": "false"}):
        assert _all(spark, base) == want
    with settings(spark, **{"spark.sql.session.timeZone": "Asia/Vladivostok"}):
        assert _all(spark, base) == want
    with settings(spark, **{"spark.sql.shuffle.partitions": "3",
                            "spark.sql.adaptive.enabled": "false"}):
        assert _all(spark, base) == want


def test_report1_means_do_not_depend_on_partitioning(spark):
    base = data_dir("sf0.01")
    t = Tables.from_dir(spark, base)
    want = bag(price_stat(t.price, t.watchlist).collect())
    for n in (1, 7, 31):
        got = bag(price_stat(t.price.repartition(n), t.watchlist).collect())
        assert got == want


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_report2_scans_profiles_once_without_python(spark):
    base = data_dir("sf0.001")
    t = Tables.from_dir(spark, base)
    r1 = price_stat(t.price, t.watchlist)
    r2 = city_demographics(map_cities(cities_below_average(t.price, r1), t.crosswalk, t.city), t.users)
    physical = _plan(r2)
    assert physical.count("demography.parquet") == 1
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    assert "PushedFilters: [IsNotNull(product_id)" in _plan(r1)


def test_price_scan_reads_only_needed_columns(spark):
    base = data_dir("sf0.001")
    t = Tables.from_dir(spark, base)
    plan = _plan(price_stat(t.price, t.watchlist))
    assert "ReadSchema: struct<product_id:bigint,price:double>" in plan
