"""Changes to the hand-worked dataset, each pinning one rule of the reports."""

from __future__ import annotations

import os
import tempfile

import pytest

from citylens.operators.extremes import extreme_cities
from citylens.plans.reports import build_reports
from citylens.sources.reports import read_report, write_report
from citylens.sources.tables import Tables, read_delimited
from tests import golden


def _tables(spark, **changes) -> Tables:
    d = tempfile.mkdtemp(prefix="citylens-edge-")
    files = dict(golden.FILES)
    for name, extra in changes.items():
        files[name] = extra(files[name])
    for name, body in files.items():
        with open(os.path.join(d, f"{name}.txt"), "w", encoding="utf-8") as f:
            f.write(body)

    def r(name):
        return read_delimited(spark, os.path.join(d, f"{name}.txt"), name)
    return Tables(price=r("price"), watchlist=r("products_for_stat"), city=r("city"),
                  product=r("product"), crosswalk=r("rs_city"), users=r("demography"))


def _add(line: str):
    return lambda body: body + "\n" + line


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _reports(spark, **changes):
    return build_reports(_tables(spark, **changes), materialize=False)


def test_unparsable_watchlist_line_gives_a_null_row(spark):
    r = _reports(spark, products_for_stat=_add("abc"))
    rows = _rows(r.price_stat)
    assert (None, None, None, None) in rows and len(rows) == 4


def test_mean_is_exact(spark):
    r = _reports(spark, price=_add("5;16;1.00\n5;16;1.01"), products_for_stat=_add("16"))
    assert (16, 1.0, 1.01, 1.01) in _rows(r.price_stat)


def test_three_decimal_price_below_its_own_rounded_mean(spark):
    r = _reports(spark, price=_add("4;17;10.006"), products_for_stat=_add("17"))
    assert (17, 10.01, 10.01, 10.01) in _rows(r.price_stat)
    assert "Delta" in {row[0] for row in _rows(r.ok_dem)}


def test_repeated_crosswalk_row_multiplies_users_not_genders(spark):
    r = _reports(spark, rs_city=_add("101\t1"))
    assert ("Alpha", 8, 30.33, 2, 1, 0.25, 0.13) in _rows(r.ok_dem)
    assert ("Жук", "bread", "bread", 0.0) in _rows(r.product_stat)


def test_second_crosswalk_id_gives_a_second_row(spark):
    r = _reports(spark, rs_city=_add("999\t1"))
    alpha = [row for row in _rows(r.ok_dem) if row[0] == "Alpha"]
    assert ("Alpha", 1, 20.0, 0, 1, 0.0, 1.0) in alpha and len(alpha) == 2


def test_extremes_keep_ties_and_each_row_once(spark):
    d = spark.createDataFrame(
        [("A", 60.0, 0.5, 0.5), ("B", 20.0, 0.5, 0.5), ("C", 40.0, 0.9, 0.1),
         ("D", 40.0, 0.1, 0.9), ("E", 40.0, 0.9, 0.1), ("F", 40.0, 0.5, 0.5)],
        "city_name string, age_avg double, men_share double, women_share double")
    assert sorted(r.city_name for r in extreme_cities(d).collect()) == ["A", "B", "C", "D", "E"]
    assert extreme_cities(d.limit(0)).count() == 0


def test_empty_watchlist_gives_empty_reports(spark):
    r = _reports(spark, products_for_stat=lambda body: "")
    assert r.price_stat.count() == 0 and r.ok_dem.count() == 0 and r.product_stat.count() == 0


def test_second_city_with_a_known_name(spark):
    r = _reports(spark, city=_add("Alpha;4"))
    assert ("Alpha", "salt", "milk", 44.0) in _rows(r.product_stat)


def test_null_product_rows_match_the_bounds_but_do_not_set_them(spark):
    twice = _reports(spark, price=_add("2;;0.50"))
    assert [row for row in _rows(twice.product_stat) if row[0] == "Beta"] == [
        ("Beta", None, "coat", 999.49), ("Beta", None, "coat", 999.49)]
    cheaper = _reports(spark, price=_add("2;;0.10"))
    assert _rows(cheaper.product_stat) == golden.EXPECTED_PRODUCT_STAT


def test_repeated_product_id_repeats_rows(spark):
    r = _reports(spark, product=_add("jacket;14"))
    assert ("Beta", None, "jacket", 999.49) in _rows(r.product_stat)


def test_nan_price_changes_nothing(spark):
    r = _reports(spark, price=_add("1;10;NaN"))
    assert set(_rows(r.price_stat)) == golden.EXPECTED_PRICE_STAT
    assert _rows(r.product_stat) == golden.EXPECTED_PRODUCT_STAT


@pytest.mark.parametrize("name, back", [("a;b", "a;b"), (" x ", "x"), ("", None)])
def test_report_file_round_trip_of_names(spark, name, back):
    out = tempfile.mkdtemp(prefix="citylens-names-") + "/r"
    df = spark.createDataFrame([(name, "p", "q", 1.0)],
                               "city_name string, cheapest_product_name string, "
                               "most_expensive_product_name string, price_difference double")
    write_report(df, out)
    assert read_report(spark, out, "product_stat").first().city_name == back


def test_nameless_oldest_city_vanishes_without_runner_up(spark):
    def edit(body: str) -> str:
        lines = body.split("\n")
        lines[9] = "10\t0\t-9909\t1\t10000000001\t107\t1"
        lines[4] = "5\t0\t-2609\t0\t10000000001\t102\t1"
        lines[8] = "9\t0\t4691\t2\t10000000001\t106\t1"
        return "\n".join(lines)

    r = _reports(spark, demography=edit)
    rows = _rows(r.product_stat)
    assert ("Жук", "bread", "bread", 0.0) in rows
    assert not [row for row in rows if row[0] == "Beta"]
