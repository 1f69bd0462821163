"""Prices beyond decimals, long chains of ids, stopped deliveries, and the command line."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from citylens.__main__ import main
from citylens.functions.numeric import decimal_difference, exact_mean, price_total
from citylens.operators.graph import city_id_components, component_labels
from citylens.operators.models import price_anomaly_scores, price_imputation
from citylens.operators.price_lines import ingest_price_lines
from citylens.operators.price_stats import city_basket_cost
from tests.conftest import data_dir

PRICE = "city_id long, product_id long, price double"


@pytest.mark.parametrize(("prices", "mean"), [([2e17], 2e17), ([10.0, 1e33], 5e32), ([0.01, 0.02], 0.02), ([1e15, 3.0], 500000000000001.5)])
def test_means_of_all_finite_prices(spark, prices, mean):
    df = spark.createDataFrame([(p,) for p in prices], "price double")
    got = df.agg(price_total("price").alias("t"), F.count("*").alias("n")).select(exact_mean(F.col("t"), F.col("n"))).first()[0]
    assert got == mean


def test_difference_and_basket_of_large_prices(spark):
    df = spark.createDataFrame([(1e33, 1.0)], "a double, b double")
    assert df.select(decimal_difference(F.col("a"), F.col("b"))).first()[0] == 1e33
    price = spark.createDataFrame([(1, 1, 2e18), (2, 1, 1.005), (3, 1, 9e15), (3, 1, 9e15)] + [(4, 1, 9e15)] * 200, PRICE)
    got = {r.city_id: r.basket_cost for r in city_basket_cost(price, spark.createDataFrame([(1,)], "product_id long")).collect()}
    assert got == {1: 2e18, 2: 1.01, 3: 9e15, 4: 9e15}


def test_a_chain_of_500_ids_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(10, 510)], "a long, b long")
    assert {(r.id, r.component_id) for r in component_labels(chain, "a", "b").collect()} == {(i, 10) for i in range(10, 511)}
    links = spark.createDataFrame([x for i in range(60) for x in ((i, i), (i, i + 1))], "ok_city_id long, rs_city_id long")
    assert {r.component_id for r in city_id_components(links).collect()} == {0}


def test_lines_of_a_delivery_without_marker_are_not_stored_twice(spark):
    lines = spark.createDataFrame([(i, "rs_price_20220101_0000001.csv", i, f"1;2;{i}") for i in range(6)],
                                  "line_id long, file_name string, line_no int, line string")
    store = tempfile.mkdtemp(prefix="citylens-store-")
    unmarked = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set(unmarked, "false")
    try:
        ingest_price_lines(spark, lines.limit(3), store)
    finally:
        hadoop.unset(unmarked)
    assert ingest_price_lines(spark, lines, store).count() == 6


def test_a_single_observed_price_is_what_imputation_returns(spark):
    price = spark.createDataFrame([(1, p, 10.0 * p) for p in range(1, 60)] + [(1, p, None) for p in range(1, 60)], PRICE)
    got = {r.product_id: r.imputed_price for r in price_imputation(price).predictions.collect()}
    assert got == pytest.approx({p: 10.0 * p for p in range(1, 60)})


def test_typing_errors_outrank_ordinary_prices_of_rare_products(spark):
    common = [(c, p, 100.0 + (c * 7 + p) % 11) for c in range(20) for p in range(20)]
    rare = [(1, 100 + i, 50.0) for i in range(30)] + [(2, 100 + i, 52.0) for i in range(30)]
    wrong = [(3, 5, 10_000.0), (4, 6, 10_500.0)]
    top = price_anomaly_scores(spark.createDataFrame(common + rare + wrong, PRICE)).orderBy(F.desc("score")).limit(2).collect()
    assert {r.price for r in top} == {10_000.0, 10_500.0}


def test_command_line_writes_reports_to_the_folder_and_resumes(spark, capsys):
    out = tempfile.mkdtemp(prefix="citylens-out-")
    for _ in range(2):
        main(["staged_reports_with_restart", data_dir("sf0.001"), "--out", f"{out}/reports", "--as-of", "2022-10-26"])
    assert "price_difference" in capsys.readouterr().out or spark.read.text(f"{out}/reports/*").count() > 0
