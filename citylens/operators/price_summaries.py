"""Stored summaries of delivered prices, and reports that are answered from them.

Delivered lines are kept once each, by delivery date.  A summary holds statistics for
each day or month and product, and a refresh reads again only the lines of those
days or months that have other lines than their summary counts.  That covers
late and repeated deliveries as well as refreshes that were stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.operators.joins import sized_broadcast
from citylens.operators.price_history import DATED_PRICES_SQL
from citylens.operators.price_lines import ingest_price_lines
from citylens.operators.price_stats import price_summary, rounded_stats
from citylens.sources.updates import read_latest, write_update

# Size of the quantile sketches: the rank of a quartile is off by some 0.15 percent of the prices, 1 percent is never reached.
SKETCH_SIZE = 800

_STORED_LINES = "line_id BIGINT, city_id BIGINT, product_id BIGINT, price DOUBLE, delivery_date DATE"
_DAILY = ("product_id BIGINT, obs_cnt BIGINT, lo DOUBLE, hi DOUBLE, "
          "total STRUCT<exact: DECIMAL(38,6), exact_cnt: BIGINT, approx: DOUBLE>, day DATE")
_MONTHLY = "product_id BIGINT, obs_cnt BIGINT, sketch BINARY, month DATE"

ROLLING_PRICE_STAT_SQL = f"""
WITH o AS (SELECT * FROM ({DATED_PRICES_SQL}) WHERE product_id IN (SELECT product_id FROM products_for_stat)),
d AS (SELECT DISTINCT delivery_date AS day FROM ({DATED_PRICES_SQL})),
s AS (SELECT day, product_id, count(*) AS n, min(price) AS lo, max(price) AS hi,
             CAST(sum(CAST(price AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS units
      FROM d JOIN o ON delivery_date BETWEEN day - 29 AND day GROUP BY 1, 2)
SELECT day AS delivery_date, product_id, n::BIGINT AS obs_cnt, round(CAST(lo AS DECIMAL(38,6)), 2)::DOUBLE AS min_price,
       round(CAST(hi AS DECIMAL(38,6)), 2)::DOUBLE AS max_price, ((units * 2 + n * 10000) // (2 * n * 10000) / 100.0)::DOUBLE AS price_avg
FROM s
"""


def _refresh(spark: SparkSession, store_dir: str, name: str, schema: str, part: str, part_of: Column,
             summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The summary ``name``, brought up to date with the stored lines for each ``part`` whose number of lines has changed."""
    folder = f"{store_dir}/{name}"
    lines = (spark.read.schema(_STORED_LINES).parquet(f"{store_dir}/price").where("delivery_date IS NOT NULL")
             .withColumn(part, part_of))
    counted = read_latest(spark, folder, schema, part).groupBy(part).agg(F.sum("obs_cnt").alias("counted"))
    stale = lines.groupBy(part).agg(F.count("*").alias("n")).join(counted, part, "left").where("NOT n <=> counted")
    # As many values as there are days or months in a delivery.
    changed = [r[part] for r in stale.select(part).collect()]
    if changed:
        write_update(summarise(lines.where(part_of.isin(changed))), folder)
    return read_latest(spark, folder, schema, part)


def rolling_price_stat(spark: SparkSession, lines: DataFrame, watchlist: DataFrame, store_dir: str, days: int = 30) -> DataFrame:
    """Take ``lines`` into the store and return report 1 over the ``days`` up to each delivery date.

    Count, least, greatest and exact mean price of each watchlist product follow from
    one stored row per day and product, so a refresh reads the delivered days only.
    Lines already stored count once, and the order of deliveries does not matter.
    """
    ingest_price_lines(spark, lines, store_dir)
    daily = _refresh(spark, store_dir, "daily_stat", _DAILY, "day", F.col("delivery_date"),
                     lambda found: price_summary(found, ["day", "product_id"]))
    wanted = sized_broadcast(watchlist.where("product_id IS NOT NULL").select("product_id").distinct())
    dates = sized_broadcast(daily.select(F.col("day").alias("delivery_date")).distinct())
    # Each day counts for the delivery dates that follow within the period.
    reached = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1)))
    total = F.struct(*[F.sum(f"total.{c}").alias(c) for c in ("exact", "exact_cnt", "approx")])
    summed = (daily.join(wanted, "product_id", "left_semi").withColumn("delivery_date", reached)
              .join(dates, "delivery_date", "left_semi").groupBy("delivery_date", "product_id")
              .agg(F.sum("obs_cnt").alias("obs_cnt"), F.min("lo").alias("lo"), F.max("hi").alias("hi"), total.alias("total")))
    return rounded_stats(summed, ["delivery_date", "product_id"], with_count=True)


def refresh_monthly_sketches(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Take ``lines`` into the store; return ``product_id``, ``month``, ``obs_cnt`` and a quantile ``sketch`` of the prices."""
    def sketch(found: DataFrame) -> DataFrame:
        return found.groupBy("month", "product_id").agg(
            F.count("*").alias("obs_cnt"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch"))

    ingest_price_lines(spark, lines, store_dir)
    return _refresh(spark, store_dir, "monthly_sketches", _MONTHLY, "month", F.trunc("delivery_date", "month").cast("date"), sketch)


def price_quartiles(sketches: DataFrame, *keys: str | Column) -> DataFrame:
    """Observations and approximate price quartiles of each product by ``keys``, from monthly sketches alone.

    Months may be grouped or filtered at will.  Each quartile is one of the prices.
    """
    merged = sketches.groupBy("product_id", *keys).agg(F.sum("obs_cnt").alias("obs_cnt"),
                                                       F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q / 4)).alias(f"q{q}") for q in (1, 2, 3)]
    return merged.select(*[c for c in merged.columns if c != "sketch"], *quartiles)


def price_quartiles_by_period(sketches: DataFrame) -> DataFrame:
    """:func:`price_quartiles` for every month, quarter and year with a price: ``period_type`` and its first day."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("month", p).cast("date").alias("period_start"))
                                  for p in ("month", "quarter", "year")]))
    return price_quartiles(sketches.select("*", periods.alias("period")).select("*", "period.*"), "period_type", "period_start").select(
        "product_id", "period_type", "period_start", "obs_cnt", "q1", "q2", "q3")
