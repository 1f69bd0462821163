"""Price statistics: report 1 and the aggregates built on the same rules.

Prices are used only when finite: NaN and infinities count as NULL.  Means are
exact (summed in decimal) and every statistic is rounded half away from zero to
two decimals.  All aggregations run as partial (map-side) aggregates, so a hot
product or city is combined inside each task before the shuffle and skew never
concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.numeric import exact_mean, finite, price_total, round_money
from citylens.operators.joins import sized_broadcast

# DuckDB SQL over the tables as named on disk, used by the tests as an
# independent statement of each result.  Finite prices only; exact means from
# decimal sums rounded in integer arithmetic.
def finite_price_sql(source: str = "price") -> str:
    """Rows of ``source`` (a relation with city_id, product_id, price) with a finite price."""
    return f"""
SELECT city_id, product_id, price FROM {source}
WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
"""


def price_stat_sql(source: str = "price") -> str:
    """Report 1 over the price rows of ``source``."""
    return f"""
WITH w AS (SELECT DISTINCT product_id FROM products_for_stat),
fp AS ({finite_price_sql(source)}),
s AS (
  SELECT product_id, min(price) AS lo, max(price) AS hi, count(*) AS n,
         CAST(sum(CAST(price AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS units
  FROM fp WHERE product_id IN (SELECT product_id FROM w) GROUP BY product_id
)
SELECT w.product_id,
       round(CAST(s.lo AS DECIMAL(38,6)), 2)::DOUBLE AS min_price,
       round(CAST(s.hi AS DECIMAL(38,6)), 2)::DOUBLE AS max_price,
       (sign(s.units) * ((abs(s.units) * 2 + s.n * 10000) // (2 * s.n * 10000)) / 100.0)::DOUBLE
         AS price_avg
FROM w LEFT JOIN s ON w.product_id = s.product_id
"""


FINITE_PRICE_SQL = finite_price_sql()
PRICE_STAT_SQL = price_stat_sql()

CITIES_BELOW_AVERAGE_SQL = f"""
WITH ps AS ({PRICE_STAT_SQL}), fp AS ({FINITE_PRICE_SQL})
SELECT DISTINCT fp.city_id FROM fp JOIN ps ON fp.product_id = ps.product_id
WHERE ps.price_avg IS NOT NULL AND fp.price < ps.price_avg
"""

_MEAN_SQL = "(sign(units) * ((abs(units) * 2 + n * 10000) // (2 * n * 10000)) / 100.0)::DOUBLE"
_UNITS_SQL = "CAST(sum(CAST(price AS DECIMAL(38,6))) * 1000000 AS HUGEINT)"

PRICE_STAT_ALL_PRODUCTS_SQL = f"""
WITH a AS (SELECT product_id,
                  count(price) FILTER (WHERE NOT isnan(price) AND NOT isinf(price)) AS n,
                  min(price) FILTER (WHERE NOT isnan(price) AND NOT isinf(price)) AS lo,
                  max(price) FILTER (WHERE NOT isnan(price) AND NOT isinf(price)) AS hi,
                  CAST(sum(CAST(CASE WHEN NOT isnan(price) AND NOT isinf(price) THEN price END
                                AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS units
           FROM price WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, n::BIGINT AS obs_cnt,
       round(CAST(lo AS DECIMAL(38,6)), 2)::DOUBLE AS min_price,
       round(CAST(hi AS DECIMAL(38,6)), 2)::DOUBLE AS max_price,
       CASE WHEN n > 0 THEN {_MEAN_SQL} END AS price_avg
FROM a
"""

PRODUCT_CITY_PRICE_STAT_SQL = f"""
WITH a AS (SELECT product_id, city_id, count(*) AS n, min(price) AS lo, max(price) AS hi,
                  {_UNITS_SQL} AS units
           FROM ({FINITE_PRICE_SQL}) WHERE product_id IS NOT NULL AND city_id IS NOT NULL
           GROUP BY product_id, city_id)
SELECT product_id, city_id, n::BIGINT AS obs_cnt,
       round(CAST(lo AS DECIMAL(38,6)), 2)::DOUBLE AS min_price,
       round(CAST(hi AS DECIMAL(38,6)), 2)::DOUBLE AS max_price,
       {_MEAN_SQL} AS price_avg
FROM a
"""

CITY_CHEAP_PRODUCT_COUNTS_SQL = f"""
WITH ps AS ({PRICE_STAT_SQL}),
fp AS (SELECT * FROM ({FINITE_PRICE_SQL}) WHERE city_id IS NOT NULL
       AND product_id IN (SELECT product_id FROM products_for_stat)),
c AS (SELECT fp.city_id, count(DISTINCT fp.product_id) FILTER (WHERE fp.price < ps.price_avg) AS cheap,
             count(DISTINCT fp.product_id) AS priced
      FROM fp LEFT JOIN ps ON ps.product_id = fp.product_id GROUP BY fp.city_id)
SELECT city_id, cheap::BIGINT AS cheap_product_cnt, priced::BIGINT AS priced_product_cnt
FROM c WHERE cheap > 0
"""

CHEAPEST_CITIES_PER_PRODUCT_SQL = f"""
WITH fp AS (SELECT * FROM ({FINITE_PRICE_SQL}) WHERE city_id IS NOT NULL
            AND product_id IN (SELECT product_id FROM products_for_stat)),
m AS (SELECT product_id, min(price) AS min_price FROM fp GROUP BY product_id)
SELECT DISTINCT fp.product_id, fp.city_id, m.min_price
FROM fp JOIN m ON fp.product_id = m.product_id AND fp.price = m.min_price
"""

PRODUCT_PRICE_DISPERSION_SQL = f"""
SELECT product_id, count(*)::BIGINT AS obs_cnt, avg(price) AS mean_price,
       CASE WHEN count(*) > 1 THEN stddev_samp(price) END AS std_price,
       CASE WHEN count(*) > 1 AND avg(price) <> 0 THEN stddev_samp(price) / avg(price) END AS cv
FROM ({FINITE_PRICE_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id
"""

CITY_BASKET_COST_SQL = f"""
WITH fp AS (SELECT * FROM ({FINITE_PRICE_SQL}) WHERE city_id IS NOT NULL
            AND product_id IN (SELECT product_id FROM products_for_stat)),
u AS (SELECT city_id, product_id, count(*) AS n, {_UNITS_SQL} AS units FROM fp GROUP BY 1, 2),
m AS (SELECT city_id, sign(units) * ((abs(units) * 10000000000000) // n) AS mean19 FROM u),
s AS (SELECT city_id, count(*) AS priced, sum(mean19) AS total FROM m GROUP BY city_id),
r AS (SELECT city_id, priced, sign(total) * ((abs(total) * 2 + 10000000) // 20000000) AS total12 FROM s),
w AS (SELECT count(DISTINCT product_id) AS k FROM products_for_stat)
SELECT city_id, priced::BIGINT AS priced_cnt,
       (sign(total12) * ((abs(total12) * 2 + 10000000000) // 20000000000) / 100.0)::DOUBLE AS basket_cost,
       priced = (SELECT k FROM w) AS complete
FROM r
"""

WATCHLIST_COVERAGE_SQL = f"""
WITH w AS (SELECT DISTINCT product_id FROM products_for_stat WHERE product_id IS NOT NULL),
fp AS ({FINITE_PRICE_SQL})
SELECT w.product_id, count(fp.price)::BIGINT AS obs_cnt, count(DISTINCT fp.city_id)::BIGINT AS city_cnt,
       w.product_id IN (SELECT product_id FROM product WHERE product_id IS NOT NULL) AS in_catalogue
FROM w LEFT JOIN fp ON fp.product_id = w.product_id GROUP BY w.product_id
"""


def price_summary(price: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: count, min, max and exact decimal sum of finite prices.

    Rows with a NULL key form their own group; callers drop them where needed.
    Columns: ``keys``, ``obs_cnt``, ``lo``, ``hi``, ``total`` (decimal).
    """
    p = price.select(*keys, finite("price").alias("price"))
    return (p.groupBy(*keys)
             .agg(F.count("price").alias("obs_cnt"),
                  F.min("price").alias("lo"),
                  F.max("price").alias("hi"),
                  price_total("price").alias("total")))


def rounded_stats(summary: DataFrame, keys: list[str], with_count: bool = False) -> DataFrame:
    """Report-1 columns from :func:`price_summary`: rounded min and max and the exact mean."""
    cols = [F.col(k) for k in keys]
    if with_count:
        cols.append(F.coalesce(F.col("obs_cnt"), F.lit(0)).cast("long").alias("obs_cnt"))
    cols += [round_money("lo").alias("min_price"),
             round_money("hi").alias("max_price"),
             exact_mean(F.col("total"), F.col("obs_cnt")).alias("price_avg")]
    return summary.select(*cols)


def price_stat(price: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Report 1: rounded minimum, maximum and exact mean price of each watchlist product.

    One row per distinct watchlist id; a NULL id gives one all-NULL row, and a
    product without finite prices gets NULL statistics.  Repeated price rows all
    count, zero and negative prices included.

    Plan: the watchlist (a small, size-checked dimension) is broadcast into a
    semi join that filters the price scan, the survivors are aggregated with a
    map-side combine, and the watchlist is left-joined to that small aggregate.
    """
    ids = watchlist.select("product_id").distinct()
    wanted = sized_broadcast(ids.where(F.col("product_id").isNotNull()))
    priced = price.where(F.col("product_id").isNotNull()).join(wanted, "product_id", "left_semi")
    summary = price_summary(priced, ["product_id"])
    stats = rounded_stats(summary, ["product_id"])
    return ids.join(stats, "product_id", "left").select(
        "product_id", "min_price", "max_price", "price_avg")


def price_stat_all_products(price: DataFrame) -> DataFrame:
    """Report-1 statistics for every non-NULL product id that has price rows, with counts.

    ``obs_cnt`` counts finite prices (0 allowed); the statistics are NULL then.
    """
    summary = price_summary(price.where(F.col("product_id").isNotNull()), ["product_id"])
    return rounded_stats(summary, ["product_id"], with_count=True)


def product_city_price_stat(price: DataFrame) -> DataFrame:
    """Rounded min, max and exact mean price per (product, city) with a finite price."""
    p = price.where(F.col("product_id").isNotNull() & F.col("city_id").isNotNull()
                    & finite("price").isNotNull())
    summary = price_summary(p, ["product_id", "city_id"])
    return rounded_stats(summary, ["product_id", "city_id"], with_count=True)


def cities_below_average(price: DataFrame, stats: DataFrame) -> DataFrame:
    """Distinct ``city_id`` (NULL included) with a finite price strictly below its product's mean.

    ``stats`` is report 1; its rounded ``price_avg`` is the threshold, so a lone
    price of 10.006 qualifies against its own mean of 10.01 and a price equal
    to the mean does not.  ``stats`` has one row per watchlist id, so it is
    broadcast into a join whose inequality is checked per price row; the
    distinct city ids come out of a partial aggregate.
    """
    means = stats.where(F.col("price_avg").isNotNull()).select("product_id", "price_avg").checkpoint()
    below = (price.select("city_id", "product_id", finite("price").alias("price"))
             .where(F.col("price").isNotNull() & F.col("product_id").isNotNull())
             .join(sized_broadcast(means), "product_id")
             .where(F.col("price") < F.col("price_avg")))
    return below.select("city_id").distinct()


def city_cheap_product_counts(price: DataFrame, watchlist: DataFrame, stats: DataFrame) -> DataFrame:
    """Per below-average city: watchlist products sold below their mean, and watchlist products priced."""
    ids = sized_broadcast(watchlist.where(F.col("product_id").isNotNull()).select("product_id").distinct())
    means = stats.where(F.col("price_avg").isNotNull()).select("product_id", "price_avg").checkpoint()
    p = (price.select("city_id", "product_id", finite("price").alias("price"))
         .where(F.col("city_id").isNotNull() & F.col("price").isNotNull())
         .join(ids, "product_id", "left_semi")
         .join(sized_broadcast(means), "product_id", "left"))
    per_product = (p.groupBy("city_id", "product_id")
                    .agg(F.max(F.col("price") < F.col("price_avg")).alias("cheap")))
    counts = (per_product.groupBy("city_id")
              .agg(F.count_if(F.col("cheap")).alias("cheap_product_cnt"),
                   F.count("*").alias("priced_product_cnt")))
    return counts.where(F.col("cheap_product_cnt") > 0).select(
        "city_id", "cheap_product_cnt", "priced_product_cnt")


def cheapest_cities_per_product(price: DataFrame, watchlist: DataFrame) -> DataFrame:
    """For each watchlist product, the cities where it reaches its lowest finite price, ties kept.

    One pass reduces the price rows to each (product, city) minimum, a partial
    aggregate bounded by watchlist products times cities; the per-product
    minimum and the cities reaching it come from that small table, saved once.
    """
    ids = sized_broadcast(watchlist.where(F.col("product_id").isNotNull()).select("product_id").distinct())
    per_city = (price.select("city_id", "product_id", finite("price").alias("price"))
                .where(F.col("city_id").isNotNull() & F.col("price").isNotNull())
                .join(ids, "product_id", "left_semi")
                .groupBy("product_id", "city_id").agg(F.min("price").alias("city_min"))
                .checkpoint())
    lows = per_city.groupBy("product_id").agg(F.min("city_min").alias("min_price"))
    return (per_city.join(lows, "product_id")
            .where(F.col("city_min") == F.col("min_price"))
            .select("product_id", "city_id", "min_price"))


def product_price_dispersion(price: DataFrame) -> DataFrame:
    """Per product: count, mean, sample standard deviation and coefficient of variation of finite prices."""
    p = price.select("product_id", finite("price").alias("price")).where(
        F.col("product_id").isNotNull() & F.col("price").isNotNull())
    agg = p.groupBy("product_id").agg(
        F.count("*").alias("obs_cnt"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("std_price"))
    std = F.when(F.col("obs_cnt") > 1, F.col("std_price"))
    return agg.select(
        "product_id", "obs_cnt", "mean_price", std.alias("std_price"),
        F.when(std.isNotNull() & (F.col("mean_price") != 0),
               std / F.col("mean_price")).alias("cv"))


def city_basket_cost(price: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Cost of the watchlist basket per city from the city's exact mean price of each product.

    ``basket_cost`` sums the per-product means, each a decimal quotient with 19
    places, rounds the sum to 12 places (which restores a sum that is exactly
    on a half cent, as three-decimal prices often give) and then half away from
    zero to 2 decimals.
    A city with a total of 1e18 or more for some product has its means summed as doubles.
    ``complete`` tells whether every distinct watchlist id is priced there.
    """
    ids_all = watchlist.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    ids = sized_broadcast(ids_all)
    p = (price.select("city_id", "product_id", finite("price").alias("price"))
         .where(F.col("city_id").isNotNull() & F.col("price").isNotNull())
         .join(ids, "product_id", "left_semi"))
    means = (p.groupBy("city_id", "product_id")
              .agg(price_total("price").alias("total"), F.count("*").alias("n"))
              .select("city_id", (F.col("total.approx") / F.col("n")).alias("approx"),
                      F.when(F.col("total.exact_cnt") == F.col("n"), F.col("total.exact")).try_cast("decimal(24,6)").alias("exact"),
                      F.col("n").cast("decimal(12,0)").alias("n"))
              .select("city_id", "approx", (F.col("exact") / F.col("n")).alias("mean")))
    basket = means.groupBy("city_id").agg(
        F.count("*").alias("priced_cnt"),
        F.when(F.count("mean") == F.count("*"), F.round(F.round(F.sum("mean"), 12), 2).cast("double"))
        .otherwise(F.round(F.sum("approx"), 2)).alias("basket_cost"))
    n_ids = ids_all.agg(F.count("*").alias("n_ids"))
    return basket.select(
        "city_id", "priced_cnt", "basket_cost",
        (F.col("priced_cnt") == n_ids.scalar()).alias("complete"))


def watchlist_coverage(price: DataFrame, watchlist: DataFrame, product: DataFrame) -> DataFrame:
    """Per watchlist product: finite-price observations, distinct cities, and catalogue presence."""
    ids = watchlist.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    p = (price.select("city_id", "product_id", finite("price").alias("price"))
         .where(F.col("price").isNotNull())
         .join(sized_broadcast(ids), "product_id", "left_semi"))
    obs = p.groupBy("product_id").agg(
        F.count("*").alias("obs_cnt"),
        F.count_distinct("city_id").alias("city_cnt"))
    known = product.where(F.col("product_id").isNotNull()).select("product_id").distinct() \
        .withColumn("in_catalogue", F.lit(True))
    return (ids.join(obs, "product_id", "left")
               .join(known, "product_id", "left")
               .select("product_id",
                       F.coalesce("obs_cnt", F.lit(0)).cast("long").alias("obs_cnt"),
                       F.coalesce("city_cnt", F.lit(0)).cast("long").alias("city_cnt"),
                       F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue")))
