"""Prices over time, on small made-up deliveries worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest

from citylens.operators import price_history as hist
from citylens.plans import jobs
from citylens.plans.reports import Reports, report_drift
from tests.conftest import data_dir

LINES = "line_id long, file_name string, line string"


def delivered(spark, *rows: tuple[int, str, str]):
    return spark.createDataFrame([(i, f"rs_price_{day}_0000001.csv", line) for i, day, line in rows], LINES)


def day(text: str) -> dt.date:
    return dt.datetime.strptime(text, "%Y%m%d").date()


def test_a_late_delivery_corrects_the_periods(spark):
    store = tempfile.mkdtemp(prefix="citylens-history-")
    first = delivered(spark, (1, "20220101", "1;2;10"), (2, "20220101", "1;2;11"), (3, "20220110", "1;2;11"), (4, "20220120", "1;2;12"))
    for _ in range(2):
        got = hist.update_price_history(spark, first, store)
        assert {(r.valid_from, r.valid_to, r.price, r.delivery_cnt) for r in got.collect()} == {
            (day("20220101"), day("20220119"), 11.0, 2), (day("20220120"), None, 12.0, 1)}
    late = delivered(spark, (5, "20220105", "1;2;9"), (6, "20229999", "1;2;1"), (7, "20220105", "junk"))
    hist.update_price_history(spark, late, store)
    assert {(r.valid_from, r.valid_to, r.price, r.delivery_cnt) for r in hist.read_price_history(spark, store).collect()} == {
        (day("20220101"), day("20220104"), 11.0, 1), (day("20220105"), day("20220109"), 9.0, 1),
        (day("20220110"), day("20220119"), 11.0, 1), (day("20220120"), None, 12.0, 1)}


def test_inflation_compares_equal_pairs_and_chains(spark):
    lines = delivered(spark, (1, "20220101", "1;2;10"), (2, "20220201", "1;2;20"), (3, "20220201", "1;3;5"),
                      (4, "20220401", "1;3;10"), (5, "20220401", "1;4;1"), (6, "20220501", "9;3;10"))
    watchlist = spark.createDataFrame([(2,), (2,), (3,), (None,)], "product_id long")
    got = [(r.month.month, r.matched_cnt, r.price_change, r.price_index)
           for r in hist.watchlist_inflation(lines, watchlist).orderBy("month").collect()]
    assert got == [(1, 0, None, 100.0), (2, 1, pytest.approx(2), pytest.approx(200)),
                   (4, 1, pytest.approx(2), pytest.approx(400)), (5, 0, None, pytest.approx(400))]


def test_monthly_index_separates_place_from_product(spark):
    level = {(1, "202201"): 1.0, (1, "202202"): 2.0, (2, "202201"): 4.0}
    rows = [(f"{month}15", f"{city};{p};{p * b}") for (city, month), b in level.items() for p in (10, 20, 30)]
    lines = delivered(spark, *[(i, d, line) for i, (d, line) in enumerate([*rows, ("20220115", "7;99;5")])])
    got = {(r.city_id, r.month.strftime("%Y%m")): r.price_index for r in hist.city_price_index_by_month(lines).collect()}
    mean = math.prod(level.values()) ** (1 / 3)
    assert got == pytest.approx({k: b / mean for k, b in level.items()})


def test_drift_counts_rows_and_a_run_equals_itself(spark):
    one = spark.createDataFrame([("A", 1), ("A", 1), (None, 2)], "city_name string, user_cnt long")
    two = spark.createDataFrame([("A", 1), (None, 2), ("a", 1)], "city_name string, user_cnt long")
    same = spark.createDataFrame([(1, 0.5)], "product_id long, min_price double")
    assert report_drift(Reports(same, one, one), Reports(same, one, one)).count() == 0
    got = report_drift(Reports(same, one, one), Reports(same, two, one))
    assert {tuple(r) for r in got.collect()} == {(2, None, None, "A", 1, 2, 1), (2, None, None, "a", 1, 0, 1)}


def test_only_names_changed_by_the_files_drift_between_runs(spark):
    rows = jobs.single_and_staged_drift(spark, data_dir("sf0.001")).collect()
    assert all(r.single_cnt != r.staged_cnt and r.report in (2, 3) for r in rows)
