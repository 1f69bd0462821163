"""The three reports as whole runs.

``run_all_reports`` chains them in memory: reports 1 and 2 are small and reused
by the later steps, so each is materialised once with ``checkpoint()`` into the
session's checkpoint directory.  That fixes its rows for every later use and
cuts the lineage, so a lost executor recomputes from the saved report instead
of from the raw tables.

``run_staged_reports`` runs them as three stages that hand over through written
report files.  A stage whose output already holds a finished write is skipped,
so a stopped run resumes at the next stage; ``force=True`` recomputes all.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.people import REPORT_DATE
from citylens.operators.demographics import report2_order, city_demographics, map_cities
from citylens.operators.extremes import product_stat
from citylens.operators.price_stats import cities_below_average, price_stat
from citylens.sources.reports import path_has_output, read_report, write_report
from citylens.sources.tables import Tables


@dataclass(frozen=True)
class Reports:
    price_stat: DataFrame
    ok_dem: DataFrame
    product_stat: DataFrame


def build_reports(t: Tables, as_of: dt.date | str = REPORT_DATE,
                  materialize: bool = True) -> Reports:
    """Reports 1, 2 and 3 from the input tables, each feeding the next in memory."""
    r1 = price_stat(t.price, t.watchlist)
    if materialize:
        r1 = r1.checkpoint()
    chosen = cities_below_average(t.price, r1)
    r2 = city_demographics(map_cities(chosen, t.crosswalk, t.city), t.users, as_of)
    if materialize:
        r2 = r2.checkpoint()
    r3 = product_stat(r2, t.city, t.price, t.product)
    return Reports(r1, r2, r3)


def run_all_reports(t: Tables, out_dir: str, as_of: dt.date | str = REPORT_DATE) -> Reports:
    """Compute and write all three reports under ``out_dir`` (``price_stat``, ``ok_dem``, ``product_stat``).

    Report 2's file lists rows by ``user_cnt`` descending, ties broken by name
    and then the other columns, NULLs last.
    """
    reports = build_reports(t, as_of)
    base = out_dir.rstrip("/")
    write_report(reports.price_stat, f"{base}/price_stat")
    write_report(reports.ok_dem, f"{base}/ok_dem", order=report2_order())
    write_report(reports.product_stat, f"{base}/product_stat")
    return reports


def report_drift(one: Reports, other: Reports) -> DataFrame:
    """Rows that occur a different number of times in two runs of the reports, with both counts.

    ``report`` is 1, 2 or 3; columns that a report does not have are NULL.  NULLs
    equal each other, strings compare exactly, and the order of rows does not matter.
    """
    columns, parts = {}, []
    for number, (a, b) in enumerate(((one.price_stat, other.price_stat), (one.ok_dem, other.ok_dem),
                                     (one.product_stat, other.product_stat)), 1):
        columns |= dict.fromkeys(a.columns)
        counted = (a.withColumns({"single_cnt": F.lit(1), "staged_cnt": F.lit(0)})
                   .unionByName(b.withColumns({"single_cnt": F.lit(0), "staged_cnt": F.lit(1)})))
        parts.append(counted.groupBy(*a.columns).agg(F.sum("single_cnt").alias("single_cnt"), F.sum("staged_cnt").alias("staged_cnt"))
                     .where("single_cnt != staged_cnt").withColumn("report", F.lit(number)))
    drift = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    return drift.select("report", *columns, "single_cnt", "staged_cnt")


def run_staged_reports(spark: SparkSession, t: Tables, out_dir: str,
                       as_of: dt.date | str = REPORT_DATE, force: bool = False,
                       stop_after: int | None = None) -> DataFrame:
    """Run the reports as three stages handing over through files; return report 3 as read back.

    Each later stage reads the previous report file with its declared schema,
    so names lose surrounding white space and empty strings become NULL, as
    any consumer of the files sees them.  ``stop_after`` ends the run after
    that stage (1 or 2), as an interrupted run would.
    """
    base = out_dir.rstrip("/")
    p1, p2, p3 = f"{base}/price_stat", f"{base}/ok_dem", f"{base}/product_stat"
    if force or not path_has_output(spark, p1):
        write_report(price_stat(t.price, t.watchlist), p1)
    if stop_after == 1:
        return read_report(spark, p1, "price_stat")
    if force or not path_has_output(spark, p2):
        r1 = read_report(spark, p1, "price_stat")
        chosen = cities_below_average(t.price, r1)
        r2 = city_demographics(map_cities(chosen, t.crosswalk, t.city), t.users, as_of)
        write_report(r2, p2, order=report2_order())
    if stop_after == 2:
        return read_report(spark, p2, "ok_dem")
    if force or not path_has_output(spark, p3):
        r2 = read_report(spark, p2, "ok_dem")
        write_report(product_stat(r2, t.city, t.price, t.product), p3)
    return read_report(spark, p3, "product_stat")
