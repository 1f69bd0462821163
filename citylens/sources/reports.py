"""Writing reports as one headed ';'-separated file, and reading them back.

A report folder holds a single part file so that it can be handed over as one
file.  The data is gathered with ``repartition(1)`` after the report is computed,
so the stages before it keep their parallelism (``coalesce(1)`` would pull the
single-task restriction into the computation itself).  Reports 1 and 2 have at
most about one row per watchlist product or city.  Report 3 pairs all cheapest
with all dearest observations of a city, so ties can make it longer; its rows
pass through the single writing task as a stream.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from citylens.sources.schemas import REPORT_SCHEMAS


def write_report(df: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Overwrite ``path`` with one headed ';'-separated part file.

    NULL is written as an empty field; strings lose leading and trailing white
    space, as the CSV writer trims them.  With ``order``, rows are sorted inside
    the single partition so the file lists them in that order.
    """
    out = df.repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    (out.write
        .mode("overwrite")
        .option("header", "true")
        .option("sep", ";")
        .csv(path))


def read_report(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Read a report written by :func:`write_report`, binding columns by position.

    ``report`` is one of ``price_stat``, ``ok_dem`` or ``product_stat``.  Empty
    fields read back as NULL.
    """
    return (spark.read
            .schema(REPORT_SCHEMAS[report])
            .option("header", "true")
            .option("sep", ";")
            .csv(path))


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the session's checkpoint directory.

    The checkpoint directory is the shared storage the cluster names in
    ``spark.checkpoint.dir``; jobs that must hand files between stages or cut
    lineage write there, never to a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    return f"{base.rstrip('/')}/citylens-{label}-{uuid.uuid4().hex}"


def path_has_output(spark: SparkSession, path: str) -> bool:
    """True when a finished write (its ``_SUCCESS`` marker) exists at ``path``, on any file system."""
    try:
        spark.read.format("text").load(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def scan_price_stat(spark: SparkSession, path: str) -> DataFrame:
    """Report 1 read back from its file."""
    return read_report(spark, path, "price_stat")


def scan_ok_dem(spark: SparkSession, path: str) -> DataFrame:
    """Report 2 read back from its file."""
    return read_report(spark, path, "ok_dem")
