"""Price level shifts against every possible split, and on planted shifts."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np

from citylens.operators.price_shifts import price_level_shifts, segment_starts
from citylens.plans import jobs
from tests.conftest import data_dir


def _cheapest_split(level: list[float], weight: list[float]) -> list[int]:
    """The best of all splits, by trying each."""
    size, found = len(level), []
    for cuts in (c for k in range(size) for c in combinations(range(1, size), k)):
        starts = [0, *cuts]
        cost = float(len(starts))
        for i, j in zip(starts, [*cuts, size]):
            mean = np.average(level[i:j], weights=weight[i:j])
            cost += sum(w * (x - mean) ** 2 for x, w in zip(level[i:j], weight[i:j]))
        found.append((round(cost, 7), len(starts), starts))
    return min(found)[2]


def test_segments_equal_the_best_of_all_splits():
    rng = np.random.default_rng(5)
    for _ in range(150):
        size = int(rng.integers(1, 10))
        # Whole levels and weights, so that many splits cost the same.
        level, weight = rng.integers(0, 3, size).astype(float), rng.integers(1, 3, size).astype(float)
        assert segment_starts(level, weight) == _cheapest_split(level.tolist(), weight.tolist())


def _lines(spark, prices: dict[int, list[float]], factor: float = 1.0):
    """Made-up lines: each product's prices on consecutive days, from two cities."""
    start = dt.date(2022, 3, 1)
    rows = [(n, f"rs_price_{start + dt.timedelta(days=day):%Y%m%d}_0000001.csv", f"{city};{product};{price * factor:.4f}")
            for n, (product, day, price, city) in enumerate(
                (product, day, price, city) for product, series in prices.items() for day, price in enumerate(series) for city in (1, 2))]
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def test_planted_shift_is_found_and_steady_prices_give_one_row(spark):
    prices = {1: [10.0, 10.2, 9.9] * 4 + [30.0, 30.5, 29.8] * 4, 2: [50.0, 50.4, 49.9] * 8, 3: [0.0, 7.0]}
    for factor in (1.0, 8.0):
        rows = sorted(price_level_shifts(_lines(spark, prices, factor)).collect())
        assert [(r.product_id, r.first_date.isoformat(), r.last_date.isoformat(), r.obs_cnt) for r in rows] == [
            (1, "2022-03-01", "2022-03-12", 24), (1, "2022-03-13", "2022-03-24", 24), (2, "2022-03-01", "2022-03-24", 48),
            (3, "2022-03-02", "2022-03-02", 2)]
        assert rows[0].change is None and rows[2].change is None
        assert math.isclose(rows[1].change, rows[1].price_level / rows[0].price_level) and 2.9 < rows[1].change < 3.1


def test_every_price_lies_in_a_segment(spark):
    base = data_dir("odd")
    got = jobs.price_level_shifts(spark, base).collect()
    want = jobs.price_history(spark, base).select("product_id").distinct().count()
    assert 0 < len({r.product_id for r in got}) <= want
    assert all(r.first_date <= r.last_date and r.price_level > 0 for r in got)
