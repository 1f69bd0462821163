"""Tables that grow by updates, each written to a folder of its own.

An update counts once it is whole and its name stands in the table's log, so a write
that was stopped is never read and never in the way of the next one.  Rows belong to parts
(a month, a bucket of keys); an update holds the parts that it changed, whole, and
readers take every part from its last update.  Superseded folders are left alone:
readers at work may still need them, and whoever owns the store may delete them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.operators.joins import sized_broadcast


def finished_updates(spark: SparkSession, folder: str) -> list[str]:
    """The names of the finished updates in order; there are as many as there were deliveries."""
    try:
        return [r["name"] for r in spark.read.schema("name STRING").parquet(f"{folder}/log").distinct().orderBy("name").collect()]
    except AnalysisException:
        return []


def write_update(df: DataFrame, folder: str, part: str | None = None, name: str | None = None) -> str:
    """Write ``df`` as the next update, in folders by ``part`` where that is given; returns its ``name``."""
    name = name or f"{len(finished_updates(df.sparkSession, folder)) + 1:08d}-{uuid.uuid4().hex}"
    writer = (df.hint("rebalance", part) if part else df.hint("rebalance")).write
    (writer.partitionBy(part) if part else writer).parquet(f"{folder}/rows/update={name}")
    df.sparkSession.range(1).select(F.lit(name).alias("name")).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return name


def read_updates(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all finished updates with the name of each in ``update``; none where there is no update yet."""
    paths = [f"{folder}/rows/update={name}" for name in finished_updates(spark, folder)]
    schema = f"{schema}, update STRING"
    return spark.read.schema(schema).option("basePath", f"{folder}/rows").parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, folder: str, schema: str, part: str) -> DataFrame:
    """The rows of each ``part`` as its last update wrote them."""
    rows = read_updates(spark, folder, schema)
    latest = rows.groupBy(part).agg(F.max("update").alias("update"))
    return rows.join(sized_broadcast(latest), [part, "update"], "left_semi").drop("update")
