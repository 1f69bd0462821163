"""Raw price lines: parsing, quarantine, lateness, per-file summaries and merging.

Parsing is a per-row projection of built-in expressions, so it streams through
whole-stage generated code with no shuffle.  Merging deliveries into the stored
observations is keyed by ``line_id``: a delivery applied twice, or a rerun after
a stop, adds no line twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.functions.lines import file_date, is_valid_line, parsed_columns, utc_date
from citylens.functions.numeric import exact_mean, price_total
from citylens.operators.joins import sized_broadcast
from citylens.operators.price_stats import price_stat_sql, price_summary, rounded_stats

_LINE_FIELDS = "line_id BIGINT, city_id BIGINT, product_id BIGINT, price DOUBLE"


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as typed observations ``(line_id, city_id, product_id, price)``."""
    return (lines.where(is_valid_line("line"))
            .select("line_id", *parsed_columns("line")))


def quarantine_price_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines with ``line_id``, ``file_name``, ``line_no`` and the text unchanged."""
    return (lines.where(~is_valid_line("line"))
            .select("line_id", "file_name", "line_no", "line"))


def late_price_lines(lines: DataFrame, min_days: int = 1) -> DataFrame:
    """Lines that landed at least ``min_days`` UTC days after the date in their file name."""
    dated = lines.select("line_id", "file_name", file_date("file_name").alias("file_date"),
                         "received_at")
    late = F.datediff(utc_date("received_at"), F.col("file_date"))
    return (dated.where(F.col("file_date").isNotNull())
            .select("*", late.cast("int").alias("days_late"))
            .where(F.col("days_late") >= min_days))


def price_lines_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, valid lines, first and last landing time, greatest line number."""
    return lines.groupBy("file_name").agg(
        F.count("*").alias("line_cnt"),
        F.count_if(is_valid_line("line")).alias("valid_cnt"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.max("line_no").alias("max_line_no"))


def ingest_price_lines(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Append new valid lines to ``store_dir/price`` and invalid ones to ``store_dir/quarantine``.

    Lines whose ``line_id`` is already stored are skipped, so rerunning after a
    stop (or delivering the same lines again) writes each line once.  Both tables
    are partitioned by the delivery date in the file name, and a delivery is
    compared only with the stored lines of its own dates.  The price table keeps
    ``line_id`` beside ``(city_id, product_id, price)`` so that the check and the
    rows are written in one append.  Returns the stored observations
    ``(line_id, city_id, product_id, price)``.
    """
    price_path, quarantine_path = f"{store_dir}/price", f"{store_dir}/quarantine"
    dated = lines.withColumn("delivery_date", file_date("file_name"))
    dates = [r["delivery_date"] for r in dated.select("delivery_date").distinct().collect()]
    valid = dated.where(is_valid_line("line")).select("line_id", *parsed_columns("line"), "delivery_date")
    invalid = dated.where(~is_valid_line("line")).select("line_id", "file_name", "line_no", "line", "delivery_date")
    _append_new(spark, valid, price_path, dates)
    _append_new(spark, invalid, quarantine_path, dates)
    return spark.read.schema(f"{_LINE_FIELDS}, delivery_date DATE").parquet(price_path).drop("delivery_date")


def _append_new(spark: SparkSession, rows: DataFrame, path: str, dates: list[dt.date | None]) -> None:
    # A stopped delivery may leave files without the marker of a finished write: they count as stored.
    try:
        stored = spark.read.schema("line_id BIGINT, delivery_date DATE").parquet(path)
    except AnalysisException:
        stored = None
    if stored is not None:
        same_dates = F.col("delivery_date").isin([d for d in dates if d is not None])
        if None in dates:
            same_dates = same_dates | F.col("delivery_date").isNull()
        rows = rows.join(stored.where(same_dates).select("line_id"), "line_id", "left_anti")
    # Gathers each date's rows into few files, and splits a date that has very many.
    rows.hint("rebalance", "delivery_date").write.mode("append").partitionBy("delivery_date").parquet(path)


def merged_observations(price: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """The bag union of the price table and the stored parsed lines, which hold each line once."""
    columns = ["city_id", "product_id", "price"]
    return price.select(columns).unionByName(stored_lines.select(columns))


# DuckDB SQL of the raw-line queries, for the tests: the validity rule
# restated with DuckDB's own string functions.
LINE_CHECK_SQL = r"""
SELECT *, coalesce(
    len(parts) = 3
    AND regexp_full_match(trim(parts[1], ' '), '-?[0-9]{1,18}')
    AND regexp_full_match(trim(parts[2], ' '), '-?[0-9]{1,18}')
    AND regexp_full_match(trim(parts[3], ' '), '[0-9]+\.?[0-9]*|\.[0-9]+')
    AND length(ltrim(split_part(trim(parts[3], ' '), '.', 1), '0')) <= 15, false) AS valid
FROM (SELECT *, regexp_replace(line, '^\x{FEFF}', '') AS text,
             string_split(regexp_replace(line, '^\x{FEFF}', ''), ';') AS parts
      FROM price_lines)
"""

INGEST_PRICE_LINES_SQL = f"""
SELECT line_id, TRY_CAST(trim(parts[1], ' ') AS BIGINT) AS city_id,
       TRY_CAST(trim(parts[2], ' ') AS BIGINT) AS product_id,
       TRY_CAST(trim(parts[3], ' ') AS DOUBLE) AS price
FROM ({LINE_CHECK_SQL}) WHERE valid
"""

QUARANTINE_PRICE_LINES_SQL = f"""
SELECT line_id, file_name, line_no, line FROM ({LINE_CHECK_SQL}) WHERE NOT valid
"""

PRICE_LINES_FILE_SUMMARY_SQL = f"""
SELECT file_name, count(*)::BIGINT AS line_cnt, count(*) FILTER (WHERE valid)::BIGINT AS valid_cnt,
       min(timezone('UTC', received_at)) AS first_received,
       max(timezone('UTC', received_at)) AS last_received, max(line_no) AS max_line_no
FROM ({LINE_CHECK_SQL}) GROUP BY file_name
"""

LATE_PRICE_LINES_SQL = r"""
WITH d AS (
  SELECT line_id, file_name, timezone('UTC', received_at) AS received_at,
         try_strptime(regexp_extract(file_name, 'rs_price_([0-9]{8})', 1), '%Y%m%d')::DATE AS file_date
  FROM price_lines
)
SELECT line_id, file_name, file_date, received_at,
       (CAST(received_at AS DATE) - file_date)::INT AS days_late
FROM d WHERE file_date IS NOT NULL AND CAST(received_at AS DATE) - file_date >= 1
"""

DISTINCT_VALID_LINES_SQL = f"""
SELECT min(line_id) AS line_id, text AS line FROM ({LINE_CHECK_SQL}) WHERE valid GROUP BY text
"""

REFRESH_PRICE_STAT_SQL = price_stat_sql(
    f"(SELECT city_id, product_id, price FROM price UNION ALL "
    f"SELECT city_id, product_id, price FROM ({INGEST_PRICE_LINES_SQL}))")

WATCHLIST_MONTHLY_PRICES_SQL = f"""
WITH p AS (
  SELECT TRY_CAST(trim(parts[2], ' ') AS BIGINT) AS product_id,
         TRY_CAST(trim(parts[3], ' ') AS DOUBLE) AS price,
         date_trunc('month', try_strptime(regexp_extract(file_name, 'rs_price_([0-9]{{8}})', 1),
                                          '%Y%m%d'))::DATE AS delivery_month
  FROM ({LINE_CHECK_SQL}) WHERE valid
),
w AS (SELECT DISTINCT product_id FROM products_for_stat WHERE product_id IS NOT NULL),
s AS (
  SELECT product_id, delivery_month, count(*) AS n, min(price) AS lo, max(price) AS hi,
         CAST(sum(CAST(price AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS units
  FROM p WHERE delivery_month IS NOT NULL AND product_id IN (SELECT product_id FROM w)
  GROUP BY 1, 2
)
SELECT product_id, delivery_month, n::BIGINT AS obs_cnt,
       round(CAST(lo AS DECIMAL(38,6)), 2)::DOUBLE AS min_price,
       round(CAST(hi AS DECIMAL(38,6)), 2)::DOUBLE AS max_price,
       (sign(units) * ((abs(units) * 2 + n * 10000) // (2 * n * 10000)) / 100.0)::DOUBLE AS price_avg
FROM s
"""


def watchlist_monthly_prices(lines: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watchlist product and delivery month: observations and report-1 statistics.

    Observations are the valid raw lines; the month is that of the delivery
    date in the file name (lines of files without one are left out).  The
    price table carries no dates, so this is how prices are followed over time.
    Statistics follow report 1: finite prices, exact mean, half-away rounding.
    """
    ids = sized_broadcast(watchlist.where(F.col("product_id").isNotNull()).select("product_id").distinct())
    parsed = (lines.where(is_valid_line("line"))
              .select(*parsed_columns("line"),
                      F.trunc(file_date("file_name"), "month").alias("delivery_month"))
              .where(F.col("delivery_month").isNotNull())
              .join(ids, "product_id", "left_semi"))
    summary = price_summary(parsed, ["product_id", "delivery_month"])
    return rounded_stats(summary, ["product_id", "delivery_month"], with_count=True)


REPORT_SETTLING_TIME_SQL = f"""
WITH o AS (
  SELECT TRY_CAST(trim(parts[2], ' ') AS BIGINT) AS product_id, CAST(TRY_CAST(trim(parts[3], ' ') AS DOUBLE) AS DECIMAL(38,6)) AS price,
         try_strptime(regexp_extract(file_name, 'rs_price_([0-9]{{8}})', 1), '%Y%m%d')::DATE AS file_date,
         CAST(timezone('UTC', received_at) AS DATE) - file_date AS days_late
  FROM ({LINE_CHECK_SQL}) WHERE valid AND file_date IS NOT NULL AND product_id IN (SELECT product_id FROM products_for_stat)),
w AS (SELECT DISTINCT days_late AS wait_days FROM o),
f AS (
  SELECT wait_days, product_id, date_trunc('month', file_date) AS month, count(*) AS n_all, count(*) FILTER (WHERE days_late <= wait_days) AS n,
         CAST(sum(price) * 1000000 AS HUGEINT) AS units_all,
         CAST(coalesce(sum(price) FILTER (WHERE days_late <= wait_days), 0) * 1000000 AS HUGEINT) AS units
  FROM w CROSS JOIN o GROUP BY 1, 2, 3),
m AS (SELECT *, (2 * units_all + n_all * 10000) // (2 * n_all * 10000) AS final,
             CASE WHEN n > 0 THEN (2 * units + n * 10000) // (2 * n * 10000) END AS landed FROM f)
SELECT wait_days::INT AS wait_days, sum(n)::BIGINT AS landed_cnt, sum(n) / sum(n_all) AS landed_share,
       count(*) FILTER (WHERE landed = final)::BIGINT AS settled_cnt, (max(abs(landed - final)) / 100.0)::DOUBLE AS largest_change
FROM m GROUP BY 1
"""


def report_settling_time(lines: DataFrame, watchlist: DataFrame) -> DataFrame:
    """For each number of days to wait for late lines: how many watchlist prices have landed, and how final the means are.

    A figure is the mean price of a watchlist product over a month of delivery dates,
    rounded as in report 1.  ``settled_cnt`` counts the figures that later lines leave as they are, and
    ``largest_change`` is the most that one of the others still moves.

    The lines are summed up once per figure and days late.  What follows works on that table, which
    is bounded by the watchlist, the months and the days late.
    """
    ids = sized_broadcast(watchlist.where(F.col("product_id").isNotNull()).select("product_id").distinct())
    date = file_date("file_name")
    figure = ["product_id", "month"]
    parts = (lines.where(is_valid_line("line")).where(date.isNotNull())
             .select(*parsed_columns("line"), F.trunc(date, "month").alias("month"),
                     F.datediff(utc_date("received_at"), date).alias("wait_days"))
             .join(ids, "product_id", "left_semi").groupBy(*figure, "wait_days")
             .agg(F.count("*").alias("n"), price_total("price").alias("total")).checkpoint())
    by_wait = Window.orderBy("wait_days")
    waits = (parts.groupBy("wait_days").agg(F.sum("n").alias("n"))
             .select("wait_days", F.row_number().over(by_wait).alias("step"), F.sum("n").over(by_wait).alias("landed_cnt"),
                     F.sum("n").over(Window.partitionBy()).alias("all_cnt")).checkpoint())
    so_far = Window.partitionBy(*figure).orderBy("wait_days").rowsBetween(Window.unboundedPreceding, 0)
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    landed = F.struct(*[F.sum(f"total.{c}").over(so_far).alias(c) for c in ("exact", "exact_cnt", "approx")])
    means = (parts.select(*figure, "wait_days", landed.alias("landed"), F.sum("n").over(so_far).alias("landed_n"))
             .select(*figure, "wait_days", exact_mean(F.col("landed"), F.col("landed_n")).alias("mean"))
             .withColumn("change", F.round(F.abs(F.col("mean") - F.last("mean").over(whole)), 2)))
    # A mean holds from its own step up to the one at which more lines of its figure land.
    steps = means.join(F.broadcast(waits.select("wait_days", "step")), "wait_days")
    until = F.coalesce(F.lead("step").over(Window.partitionBy(*figure).orderBy("step")) - 1, F.lit(waits.count()))
    held = steps.withColumn("until", until).select("change", F.explode(F.sequence("step", "until")).alias("step")).groupBy("step").agg(
        F.count_if(F.col("change") == 0).alias("settled_cnt"), F.max("change").alias("largest_change"))
    return waits.join(held, "step").select("wait_days", "landed_cnt", (F.col("landed_cnt") / F.col("all_cnt")).alias("landed_share"),
                                           "settled_cnt", "largest_change")
