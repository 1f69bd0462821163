"""Top-k with ties kept, without a global sort of all keys.

The threshold is the k-th largest value, found with a distributed top-k
(``orderBy(...).limit(k)`` runs as a per-partition take-ordered).  Every key
whose value reaches it has rank at most k, since at most k - 1 keys can be
strictly above it.  Ranks are then computed from the handful of distinct values
that pass, so no task ever sees all keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(counts: DataFrame, value: str, k: int, rank_col: str) -> DataFrame:
    """Rows of ``counts`` whose rank by ``value`` (descending) is at most ``k``.

    ``rank`` is 1 plus the number of rows with a strictly greater value, so ties
    at the k-th place may give more than k rows.
    """
    # The counts are small (one row per key) and used three times below, so
    # they are saved once instead of recounting the fact table each time.
    counts = counts.checkpoint()
    threshold = counts.orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()
    top = counts.where(F.col(value) >= threshold)
    levels = top.groupBy(value).agg(F.count("*").alias("_n"))
    ordered = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        value, (F.coalesce(F.sum("_n").over(ordered), F.lit(0)) + 1).cast("int").alias(rank_col))
    return top.join(F.broadcast(ranks), value).select(*counts.columns, rank_col)
