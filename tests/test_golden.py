"""The three reports on the hand-worked dataset, read from delivered text files."""

from __future__ import annotations

import os
import tempfile

import pytest

from citylens.operators.demographics import city_demographics, map_cities
from citylens.operators.extremes import product_stat
from citylens.operators.price_stats import cities_below_average, price_stat
from citylens.plans.reports import build_reports, run_all_reports, run_staged_reports
from citylens.sources.tables import Tables, read_delimited
from tests import golden


@pytest.fixture(scope="module")
def text_dir() -> str:
    d = tempfile.mkdtemp(prefix="citylens-golden-")
    for name, body in golden.FILES.items():
        with open(os.path.join(d, f"{name}.txt"), "w", encoding="utf-8") as f:
            f.write(body)
    return d


@pytest.fixture(scope="module")
def tables(spark, text_dir) -> Tables:
    def r(name):
        return read_delimited(spark, os.path.join(text_dir, f"{name}.txt"), name)
    return Tables(price=r("price"), watchlist=r("products_for_stat"), city=r("city"),
                  product=r("product"), crosswalk=r("rs_city"), users=r("demography"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_price_stat(tables):
    assert set(_rows(price_stat(tables.price, tables.watchlist))) == golden.EXPECTED_PRICE_STAT


def test_below_average_cities(tables):
    r1 = price_stat(tables.price, tables.watchlist)
    got = {r[0] for r in _rows(cities_below_average(tables.price, r1))}
    assert got == {1, 2, 3, 5, 6, 7}


def test_city_demographics(tables):
    r1 = price_stat(tables.price, tables.watchlist)
    chosen = cities_below_average(tables.price, r1)
    r2 = city_demographics(map_cities(chosen, tables.crosswalk, tables.city), tables.users)
    assert sorted(_rows(r2), key=repr) == sorted(golden.EXPECTED_OK_DEM, key=repr)


def test_product_stat(tables):
    reports = build_reports(tables, materialize=False)
    assert sorted(_rows(reports.product_stat), key=repr) == golden.EXPECTED_PRODUCT_STAT


def _single_part(path: str) -> str:
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1, parts
    with open(os.path.join(path, parts[0]), encoding="utf-8") as f:
        return f.read()


def test_single_run_writes_three_files(spark, tables):
    out = tempfile.mkdtemp(prefix="citylens-out-")
    reports = run_all_reports(tables, out)
    ok_dem = _single_part(os.path.join(out, "ok_dem")).splitlines()
    assert ok_dem[0] == "city_name;user_cnt;age_avg;men_cnt;women_cnt;men_share;women_share"
    assert ok_dem[1:] == ["Alpha;4;30.33;2;1;0.5;0.25", "Жук;3;40.0;1;1;0.33;0.33",
                          "Beta;2;55.0;0;2;0.0;1.0", "Epsilon;1;;0;0;0.0;0.0",
                          "Gamma;1;;0;0;0.0;0.0", ";0;45.0;1;0;;"]
    price_lines = _single_part(os.path.join(out, "price_stat")).splitlines()
    assert price_lines[0] == "product_id;min_price;max_price;price_avg"
    assert sorted(price_lines[1:]) == ["10;9.0;30.0;15.0", "11;40.0;50.0;45.0", "99;;;"]
    assert sorted(_rows(reports.product_stat), key=repr) == golden.EXPECTED_PRODUCT_STAT
    # A second run overwrites instead of failing or appending.
    run_all_reports(tables, out)
    assert len(_single_part(os.path.join(out, "product_stat")).splitlines()) == 6


def test_staged_run_resumes(spark, tables):
    out = tempfile.mkdtemp(prefix="citylens-staged-")
    run_staged_reports(spark, tables, out, stop_after=1)
    assert os.path.exists(os.path.join(out, "price_stat", "_SUCCESS"))
    assert not os.path.exists(os.path.join(out, "ok_dem"))
    first = os.listdir(os.path.join(out, "price_stat"))
    result = run_staged_reports(spark, tables, out)
    # Stage 1 was not rerun: its part file is the same one.
    assert os.listdir(os.path.join(out, "price_stat")) == first
    assert sorted(_rows(result), key=repr) == golden.EXPECTED_PRODUCT_STAT
    forced = run_staged_reports(spark, tables, out, force=True)
    assert sorted(_rows(forced), key=repr) == golden.EXPECTED_PRODUCT_STAT
    assert os.listdir(os.path.join(out, "price_stat")) != first


def test_padded_name_drops_out_after_file_handover(spark, tables):
    city = tables.city.sparkSession.createDataFrame(
        [(" Alpha ", 1), ("Beta", 2), ("Gamma", 3), ("Delta", 4), ("Epsilon", 5), ("Жук", 6)],
        "city_name string, city_id long")
    padded = Tables(tables.price, tables.watchlist, city, tables.product, tables.crosswalk, tables.users)
    in_memory = {r[0] for r in _rows(build_reports(padded, materialize=False).product_stat)}
    assert " Alpha " in in_memory
    out = tempfile.mkdtemp(prefix="citylens-staged-")
    staged = {r[0] for r in _rows(run_staged_reports(spark, padded, out))}
    assert "Alpha" not in staged and " Alpha " not in staged


def test_text_files_and_parquet_give_the_same_reports(spark):
    """Tables written out in the delivered text formats give the reports the Parquet tables give."""
    from citylens.sources.schemas import SEPARATORS
    from tests.conftest import bag, data_dir
    base = data_dir("sf0.001")
    parquet = Tables.from_dir(spark, base)
    out = tempfile.mkdtemp(prefix="citylens-text-")
    frames = {"price": parquet.price, "products_for_stat": parquet.watchlist, "city": parquet.city,
              "product": parquet.product, "rs_city": parquet.crosswalk, "demography": parquet.users}
    for name, df in frames.items():
        # Quoting keeps names with the separator intact; the spaces around names
        # are trimmed by the writer, so the city and product names come back trimmed.
        df.write.option("sep", SEPARATORS[name]).option("header", "false").csv(f"{out}/{name}")
    text = Tables.from_delimited(spark, {name: f"{out}/{name}" for name in frames})
    a = build_reports(parquet, materialize=False)
    b = build_reports(text, materialize=False)
    # A NULL watchlist id is written as a blank line, which text readers skip,
    # so its all-NULL row exists only on the Parquet side.
    from_parquet = [r for r in a.price_stat.collect() if r.product_id is not None]
    assert bag(from_parquet) == bag(b.price_stat.collect())
    assert {r.user_cnt for r in a.ok_dem.collect()} == {r.user_cnt for r in b.ok_dem.collect()}


def test_staged_run_resumes_at_stage_three(spark, tables):
    out = tempfile.mkdtemp(prefix="citylens-staged-")
    run_staged_reports(spark, tables, out, stop_after=2)
    assert os.path.exists(os.path.join(out, "ok_dem", "_SUCCESS"))
    assert not os.path.exists(os.path.join(out, "product_stat"))
    before = {d: sorted(os.listdir(os.path.join(out, d))) for d in ("price_stat", "ok_dem")}
    result = run_staged_reports(spark, tables, out)
    assert {d: sorted(os.listdir(os.path.join(out, d))) for d in before} == before
    assert sorted(_rows(result), key=repr) == golden.EXPECTED_PRODUCT_STAT
