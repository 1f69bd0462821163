"""As-of join: each row with the last row of another table at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, time: str) -> DataFrame:
    """``left`` with the struct ``last``: the row of ``right`` with the same ``key`` and the greatest ``time`` up to its own.

    ``last`` is NULL where there is none, and where ``key`` or ``time`` is NULL.  Of
    rows of ``right`` with equal key and time any one is taken.

    Both tables are sorted together by key and time, in ranges: a key with very
    many rows lies in several of them, each searched by a task of its own.  What a
    range needs from those before it, the last row of each key, is a small table
    with one row per range and key.
    """
    own, other = F.struct(*[F.col(f"`{c}`") for c in left.columns]), F.struct(*[F.col(f"`{c}`") for c in right.columns])
    events = left.select(F.col(key).alias("key"), F.col(time).alias("time"), own.alias("row")).unionByName(
        right.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .select(F.col(key).alias("key"), F.col(time).alias("time"), other.alias("found")), allowMissingColumns=True)
    # Saved, so that a task that is repeated sees the same ranges.
    ranged = events.repartitionByRange("key", "time").withColumn("range", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy("range", "key").orderBy("time", F.col("found").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranged.groupBy("key", "range").agg(F.max_by("found", F.when(F.col("found").isNotNull(), F.col("time"))).alias("found"))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("key", "range", F.last("found", ignorenulls=True).over(before).alias("carried"))
    return (ranged.withColumn("found", F.last("found", ignorenulls=True).over(so_far)).where("row IS NOT NULL")
            .join(carried.where("carried IS NOT NULL"), ["key", "range"], "left")
            .select("row.*", F.when(F.col("time").isNotNull(), F.coalesce("found", "carried")).alias("last")))
