"""Stored summaries and as-of joins, against plain Python on small made-up rows."""

from __future__ import annotations

import bisect
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from citylens.operators import price_history as hist
from citylens.operators import price_summaries as summ
from citylens.operators.asof import asof_join
from citylens.operators.sketches import city_assortment_overlap
from citylens.sources import updates
from tests.test_price_history import delivered


def numbered(spark, *rows):
    return delivered(spark, *rows).withColumn("line_no", F.lit(1))


def test_asof_join_matches_looking_up_each_row(spark):
    rng = random.Random(1)
    keys = [1] * 6 + [2, 3, None]
    left = [(i, rng.choice(keys), rng.choice([None, *range(60)])) for i in range(3000)]
    right = list({(k, t): (k, t, rng.random()) for k, t in [(rng.choice([1, 2, 4, None]), rng.choice([None, *range(5, 50)])) for _ in range(60)]}.values())
    times = defaultdict(list)
    for k, t, v in right:
        if k is not None and t is not None:
            times[k].append((t, v))
    joined = asof_join(spark.createDataFrame(left, "id long, k long, t long"), spark.createDataFrame(right, "k long, t long, v double"), "k", "t")
    got = {r.id: r.last and r.last.v for r in joined.collect()}
    for i, k, t in left:
        at = bisect.bisect_right(sorted(times[k]), (t, 2.0)) if t is not None else 0
        assert got[i] == (sorted(times[k])[at - 1][1] if at else None)


def test_history_goes_on_after_a_stopped_update(spark, monkeypatch):
    store = tempfile.mkdtemp(prefix="citylens-stopped-")
    hist.update_price_history(spark, delivered(spark, (1, "20220101", "1;2;10")), store)

    # Stopped after the prices were written, and once more in the middle of a write.
    with monkeypatch.context() as m:
        m.setattr(hist, "price_periods", lambda prices: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            hist.update_price_history(spark, delivered(spark, (2, "20220103", "1;2;11")), store)
    spark.range(1).write.parquet(f"{store}/periods/rows/update=00000002-half")
    assert [r.price for r in hist.read_price_history(spark, store).collect()] == [10.0]

    got = hist.update_price_history(spark, delivered(spark, (3, "20220105", "5;6;7")), store)
    assert {(r.city_id, r.valid_from.day, r.price) for r in got.collect()} == {(1, 1, 10.0), (1, 3, 11.0), (5, 5, 7.0)}


def test_only_touched_buckets_are_written_again(spark):
    store = tempfile.mkdtemp(prefix="citylens-buckets-")
    first = [(i, "20220101", f"{i};2;10") for i in range(200)]
    hist.update_price_history(spark, delivered(spark, *first), store)
    hist.update_price_history(spark, delivered(spark, (900, "20220102", "1;2;11")), store)
    rows = updates.read_updates(spark, f"{store}/periods", f"{hist._PERIODS}, bucket INT")
    sizes = [r["count"] for r in rows.groupBy("update").count().orderBy("update").collect()]
    assert sizes[0] == 200 and sizes[1] < 30
    assert hist.read_price_history(spark, store).count() == 201


def test_refreshes_in_any_order_end_in_one_run(spark):
    rng = random.Random(3)
    rows = [(i, f"2022{rng.choice(['0101', '0115', '0131', '0302'])}", f"{rng.randrange(3)};{rng.randrange(4)};{rng.randrange(1, 99)}.5") for i in range(300)]
    watchlist = spark.createDataFrame([(0,), (1,), (1,), (9,), (None,)], "product_id long")
    whole = summ.rolling_price_stat(spark, numbered(spark, *rows), watchlist, tempfile.mkdtemp(prefix="citylens-rolling-"))
    store = tempfile.mkdtemp(prefix="citylens-rolling-")
    rng.shuffle(rows)
    for part in (rows[:120], rows[100:200], rows[200:], rows[:50]):
        last = summ.rolling_price_stat(spark, numbered(spark, *part), watchlist, store)
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, whole.collect()))
    # The last delivery brought nothing new, so nothing was written.
    assert len(updates.finished_updates(spark, f"{store}/daily_stat")) == 3


def test_merged_sketches_keep_their_rank_error(spark):
    rng = random.Random(4)
    prices = {m: [round(rng.lognormvariate(4, 1), 2) for _ in range(6000)] for m in ("01", "02", "03", "04")}
    rows = [(f"2022{m}10", f"1;7;{p}") for m, values in prices.items() for p in values]
    lines = numbered(spark, *[(i, d, line) for i, (d, line) in enumerate(rows)])
    sketches = summ.refresh_monthly_sketches(spark, lines, tempfile.mkdtemp(prefix="citylens-sketches-"))
    for months in (["01"], ["02", "03"], list(prices)):
        found = summ.price_quartiles(sketches.where(F.date_format("month", "MM").isin(months))).first()
        values = sorted(p for m in months for p in prices[m])
        assert found.obs_cnt == len(values)
        for q, price in zip((0.25, 0.5, 0.75), (found.q1, found.q2, found.q3), strict=True):
            assert price in values and abs(bisect.bisect_left(values, price) - q * len(values)) < 0.01 * len(values)


def test_overlap_counts_each_product_once(spark):
    rows = [(1, 10, 1.0), (1, 10, None), (1, 11, 1.0), (2, 11, 2.0), (2, None, 1.0), (3, None, 1.0), (None, 10, 1.0)]
    got = city_assortment_overlap(spark.createDataFrame(rows, "city_id long, product_id long, price double")).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, 2), (1, 3, 0, 2), (2, 3, 0, 1)]
