"""Dates on which the price level of a product shifts, told apart from day-to-day noise."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylens.operators.price_history import dated_prices

# Costs that differ by less are equal but for the rounding of sums.
_SAME_COST = 1e-9


def segment_starts(level: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> list[int]:
    """Where the segments start that split a series at the least cost.

    The cost is the weighted squared distance of each value from the mean of its
    segment, plus ``penalty`` per segment.  Of equally cheap splits the one with fewest segments
    is taken, then the one whose segments start earliest.  The time taken grows with the square of
    the length of the series, the memory with the length.
    """
    size = len(level)
    centred = level - np.average(level, weights=weight)
    w, s, q = (np.concatenate(([0.0], np.cumsum(x))) for x in (weight, weight * centred, weight * centred**2))
    cost, count, following = np.zeros(size + 1), np.zeros(size + 1, dtype=int), np.full(size + 1, size)
    for i in range(size - 1, -1, -1):
        # The segment from i may end before any later value; what follows is split already.
        n, total, squares = w[i + 1:] - w[i], s[i + 1:] - s[i], q[i + 1:] - q[i]
        costs = np.maximum(squares - total**2 / n, 0.0) + penalty + cost[i + 1:]
        cheapest = np.flatnonzero(costs <= costs.min() + _SAME_COST)
        end = cheapest[np.argmin(count[i + 1 + cheapest])]
        cost[i], count[i], following[i] = costs[end], count[i + 1 + end] + 1, i + 1 + end
    starts, i = [], 0
    while i < size:
        starts.append(i)
        i = int(following[i])
    return starts


def _number_segments(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("delivery_date", ignore_index=True)
    new = np.zeros(len(days), dtype=np.int32)
    new[segment_starts(days["level"].to_numpy(), days["n"].to_numpy(dtype=float))] = 1
    return days.assign(segment=np.cumsum(new, dtype=np.int32))


def price_level_shifts(lines: DataFrame) -> DataFrame:
    """Each product's delivery dates in segments of a steady price level, with the change from one to the next.

    Prices of all cities count, on a logarithmic scale, so a shift is relative.  They
    are summed up by date first: a task splits one row per date of a product, however many
    prices it has.  Squared distances within a date are the same in every split and left out.
    """
    days = (dated_prices(lines).where("price > 0").groupBy("product_id", "delivery_date")
            .agg(F.count("*").alias("n"), F.avg(F.log("price")).alias("level")))
    numbered = days.groupBy("product_id").applyInPandas(
        _number_segments, "product_id long, delivery_date date, n long, level double, segment int")
    segments = numbered.groupBy("product_id", "segment").agg(
        F.min("delivery_date").alias("first_date"), F.max("delivery_date").alias("last_date"), F.sum("n").alias("obs_cnt"),
        (F.sum(F.col("n") * F.col("level")) / F.sum("n")).alias("level"))
    before = F.lag("level").over(Window.partitionBy("product_id").orderBy("segment"))
    return segments.select("product_id", "first_date", "last_date", "obs_cnt", F.exp("level").alias("price_level"),
                           F.exp(F.col("level") - before).alias("change"))
