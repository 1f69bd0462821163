"""Learned and iterative queries: held-out quality, agreement with numpy, and shape."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from citylens.operators import models
from citylens.operators.price_index import city_price_index, price_level_correlation_with_age
from citylens.plans import jobs
from citylens.sources.tables import load_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base() -> str:
    return data_dir("sf0.01")


def test_price_index_matches_least_squares(spark):
    base = data_dir("sf0.001")
    got = {r.city_id: (r.price_index, r.obs_cnt)
           for r in city_price_index(load_table(spark, base, "price")).collect()}
    rows = duckdb.sql(
        f"SELECT city_id, product_id, count(*) n, sum(ln(price)) s FROM '{base}/price.parquet' "
        "WHERE city_id IS NOT NULL AND product_id IS NOT NULL AND price > 0 "
        "AND NOT isinf(price) AND NOT isnan(price) GROUP BY 1, 2").fetchall()
    rows = [r for r in rows if r[0] in got]
    cities = sorted(got)
    products = sorted({r[1] for r in rows})
    ci = {c: i for i, c in enumerate(cities)}
    pi = {p: len(cities) + i for i, p in enumerate(products)}
    size = len(cities) + len(products)
    a = np.zeros((size, size))
    y = np.zeros(size)
    for c, p, n, s in rows:
        i, j = ci[c], pi[p]
        a[i, i] += n
        a[j, j] += n
        a[i, j] += n
        a[j, i] += n
        y[i] += s
        y[j] += s
    b = np.linalg.lstsq(a, y, rcond=None)[0][:len(cities)]
    b -= b.mean()
    for c in cities:
        assert got[c][0] == pytest.approx(math.exp(b[ci[c]]), rel=1e-9)
    assert sum(v[1] for v in got.values()) == sum(r[2] for r in rows)


def test_correlation_is_pearson_of_age_and_log_index(spark):
    left = spark.createDataFrame([(1, 30.0), (2, 40.0), (3, 50.0), (4, None)], "city_id long, age_avg double")
    right = spark.createDataFrame([(1, 1.0), (2, math.e), (3, math.e ** 3), (4, 2.0)],
                                  "city_id long, price_index double")
    row = price_level_correlation_with_age(left, right).first()
    assert row.city_cnt == 3
    assert row.correlation == pytest.approx(np.corrcoef([30, 40, 50], [0, 1, 3])[0, 1])
    flat = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 1.0)], "city_id long, price_index double")
    assert price_level_correlation_with_age(left, flat).first().correlation is None


def test_gender_classifier_beats_majority(spark, base):
    users = load_table(spark, base, "demography")
    result = models.gender_classifier(users)
    m = result.metrics
    assert m["holdout_accuracy"] >= m["majority_share"] - 0.02
    preds = result.predictions
    unknown = users.where("gender IS NULL OR gender NOT IN (1, 2)").count()
    assert preds.count() == unknown
    bad = preds.where("p_male < 0 OR p_male > 1 OR (predicted_gender = 1) <> (p_male >= 0.5)").count()
    assert bad == 0


def test_imputation_beats_product_median(spark, base):
    price = load_table(spark, base, "price")
    result = models.price_imputation(price)
    m = result.metrics
    assert m["holdout_median_abs_log_error"] <= m["baseline_median_abs_log_error"]
    missing = price.where("city_id IS NOT NULL AND product_id IS NOT NULL AND "
                          "(price IS NULL OR isnan(price) OR abs(price) = double('inf'))").count()
    assert result.predictions.count() == missing
    assert result.predictions.where("NOT (imputed_price > 0)").count() == 0


def test_anomaly_scores_cover_every_row(spark, base):
    scores = jobs.price_anomaly_scores(spark, base)
    assert scores.count() == load_table(spark, base, "price").count()
    assert scores.where("price > 0 AND NOT isnan(price) AND abs(price) < double('inf') AND "
                        "city_id IS NOT NULL AND product_id IS NOT NULL AND score IS NULL").count() == 0
    top = scores.orderBy(scores.score.desc_nulls_last()).first()
    assert top.score > 5


def test_city_clusters_shape(spark, base):
    clusters = jobs.city_price_clusters(spark, base)
    rows = clusters.collect()
    assert len({r.city_id for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= set(range(4))


def test_classifier_job_writes_its_figures(spark):
    import tempfile
    out = tempfile.mkdtemp(prefix="citylens-metrics-") + "/m"
    jobs.gender_classifier(spark, data_dir("sf0.001"), metrics_dir=out)
    row = spark.read.json(out).first()
    assert 0.0 <= row.holdout_accuracy <= 1.0 and row.holdout_rows > 0
