"""The three reports for every month of price deliveries.

Each month is a staged run of its own over the price files delivered in it, so
a stopped backfill goes on at the first report that is not finished, and one
month can be run again without the others.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Collection
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.lines import file_date
from citylens.plans.reports import run_staged_reports
from citylens.sources.schemas import REPORT_SCHEMAS
from citylens.sources.tables import Tables, scan_prices


def price_files_by_month(spark: SparkSession, folder: str) -> dict[dt.date, list[str]]:
    """The price files below ``folder`` by the first day of their delivery month; files without a date are left out.

    The date stands in the name of a file or of the folder that holds its parts.
    Only the list of files is read, not what is in them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    name = F.element_at(F.split("path", "/(?=[^/]*rs_price_)"), -1)
    dated = files.select("path", F.trunc(file_date(name), "month").alias("month")).where("month IS NOT NULL")
    months: dict[dt.date, list[str]] = {}
    for row in dated.orderBy("month", "path").toLocalIterator():
        months.setdefault(row.month, []).append(row.path)
    return months


def monthly_reports(spark: SparkSession, paths: dict[str, str], out_dir: str, rerun: Collection[dt.date] = ()) -> DataFrame:
    """Report 3 of every delivery month, with ``month``, its first day; all three reports are files in ``out_dir/<YYYY-MM>``.

    ``paths`` names the delivered text of each table as in :meth:`Tables.from_delimited`.
    Ages are those of the month's last day, and only users registered by its end
    (UTC) count; those without a registration date never do.  Finished reports are
    kept, except those of the months in ``rerun`` (first days), which are written anew.
    """
    tables = Tables.from_delimited(spark, paths)
    results = [spark.createDataFrame([], REPORT_SCHEMAS["product_stat"]).select(F.lit(None).cast("date").alias("month"), "*")]
    for month, files in price_files_by_month(spark, paths["price"]).items():
        last = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        end_ms = (last + dt.timedelta(days=1) - dt.date(1970, 1, 1)).days * 86_400_000
        own = replace(tables, price=scan_prices(spark, files), users=tables.users.where(F.col("create_date") < end_ms))
        report = run_staged_reports(spark, own, f"{out_dir.rstrip('/')}/{month:%Y-%m}", last, force=month in rerun)
        results.append(report.select(F.lit(month).alias("month"), "*"))
    return reduce(DataFrame.unionByName, results)
