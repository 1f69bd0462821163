"""Exact ranks, medians and outliers within a group, safe under skew.

A window partitioned by product puts all of a product's rows in one task; with
one product holding a third of the rows that task would hold a third of the
table.  Ranks are computed instead from a global range partitioning:

1. Collapse rows to distinct ``(key, value)`` with their multiplicity.
2. Range-partition those by ``(key, value)`` and tag each row with its
   partition; a hot key is spread over many consecutive partitions.  The
   tagged table is checkpointed so every later use sees the same assignment.
3. Per ``(key, partition)`` total the multiplicities; a running sum over the
   partitions of each key (at most one row per partition) gives each
   partition's offset within the key.
4. Inside each ``(partition, key)`` slice, a running sum gives the local rank.

No task ever holds more than one range partition of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylens.functions.numeric import exact_mean, finite, price_total
from citylens.operators.joins import sized_broadcast

PRODUCT_PRICE_MEDIAN_SQL = """
SELECT product_id, count(*)::BIGINT AS obs_cnt, median(price)::DOUBLE AS median_price
FROM price
WHERE product_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
GROUP BY product_id
"""

PRICE_PERCENT_RANK_SQL = """
SELECT city_id, product_id, price,
       (CASE WHEN count(*) OVER (PARTITION BY product_id) = 1 THEN 0.0
        ELSE (rank() OVER (PARTITION BY product_id ORDER BY price) - 1)::DOUBLE
             / (count(*) OVER (PARTITION BY product_id) - 1) END) AS pct_rank
FROM price
WHERE product_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
"""

PRICE_OUTLIERS_SQL = f"""
WITH m AS ({PRODUCT_PRICE_MEDIAN_SQL})
SELECT p.city_id, p.product_id, p.price, m.median_price
FROM price p JOIN m ON p.product_id = m.product_id
WHERE p.price IS NOT NULL AND NOT isnan(p.price) AND NOT isinf(p.price)
  AND (p.price > 10 * m.median_price OR (m.median_price > 0 AND p.price < m.median_price / 10))
"""

PRODUCT_PRICE_RANK_IN_CITY_SQL = """
WITH fp AS (SELECT city_id, product_id, price FROM price
            WHERE city_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
              AND NOT isnan(price) AND NOT isinf(price)),
a AS (SELECT city_id, product_id, count(*) AS n,
             CAST(sum(CAST(price AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS units
      FROM fp GROUP BY 1, 2),
r AS (SELECT city_id, product_id,
             (sign(units) * ((abs(units) * 2 + n * 10000) // (2 * n * 10000)) / 100.0)::DOUBLE AS avg_price
      FROM a)
SELECT city_id, product_id, avg_price,
       (dense_rank() OVER (PARTITION BY city_id ORDER BY avg_price))::INT AS price_rank
FROM r
"""


def value_ranks(df: DataFrame, key: str, value: str, *also: str) -> DataFrame:
    """Per distinct ``(key, value)``: ``cnt`` rows, ``below`` rows of the key with a smaller value, ``n`` rows of the key.

    With further columns ``also`` there is a row per distinct combination of all of
    them, and equal values still share ``below``.  A NULL key is a group of its own;
    NULL values should be removed by the caller.
    """
    distinct = df.groupBy(key, value, *also).agg(F.count("*").alias("cnt"))
    tagged = (distinct.repartitionByRange(key, value)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    parts = tagged.groupBy(key, "_part").agg(F.sum("cnt").alias("_part_cnt"))
    by_part = Window.partitionBy(key).orderBy("_part")
    offsets = parts.select(
        F.col(key).alias("_key"), F.col("_part").alias("_opart"),
        (F.sum("_part_cnt").over(by_part) - F.col("_part_cnt")).alias("_before"),
        F.sum("_part_cnt").over(Window.partitionBy(key)).alias("n"))
    # The running sum takes in all rows of the same value, which are then taken off again.
    upto = F.sum("cnt").over(Window.partitionBy("_part", key).orderBy(value))
    same_value = F.sum("cnt").over(Window.partitionBy("_part", key, value)) if also else F.col("cnt")
    ranked = tagged.withColumn("_local", upto - same_value)
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_opart"))
    return (ranked.join(offsets, same)
            .select(key, value, *also, "cnt", (F.col("_before") + F.col("_local")).alias("below"), "n"))


def repeated(df: DataFrame, count: str, at_once: int = 100_000) -> DataFrame:
    """Each row of ``df`` as often as its column ``count`` says, without that column.

    Rows are repeated in two steps, so that no array holds more than ``at_once``
    elements or the number of such steps.
    """
    left = F.col(count) - F.col("_step") * at_once
    return (df.withColumn("_step", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(count) - 1) / at_once))))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least(left, F.lit(at_once)))))
            .drop("_step", "_copy", count))


def _finite_prices(price: DataFrame) -> DataFrame:
    return (price.select("city_id", "product_id", finite("price").alias("price"))
            .where(F.col("product_id").isNotNull() & F.col("price").isNotNull()))


def product_price_median(price: DataFrame) -> DataFrame:
    """Exact median of each product's finite prices: the middle value, or the mean of the two middle ones."""
    ranks = value_ranks(_finite_prices(price), "product_id", "price")
    k1 = F.floor((F.col("n") - 1) / 2)
    k2 = F.floor(F.col("n") / 2)

    def covers(k):
        return (F.col("below") <= k) & (k < F.col("below") + F.col("cnt"))

    middle = ranks.where(covers(k1) | covers(k2))
    return (middle.groupBy("product_id")
            .agg(F.max("n").alias("obs_cnt"),
                 F.max(F.when(covers(k1), F.col("price"))).alias("_lo"),
                 F.max(F.when(covers(k2), F.col("price"))).alias("_hi"))
            .select("product_id", "obs_cnt",
                    ((F.col("_lo") + F.col("_hi")) / 2).alias("median_price")))


def price_percent_rank(price: DataFrame) -> DataFrame:
    """Every finite price row with its percent rank inside its product (0 cheapest, 1 dearest).

    The table is read once: equal rows are counted, ranked and then repeated as
    often as they were counted, so nothing is joined back to the single rows.
    """
    ranks = value_ranks(_finite_prices(price), "product_id", "price", "city_id")
    pct = F.when(F.col("n") > 1, F.col("below") / (F.col("n") - 1)).otherwise(F.lit(0.0))
    return repeated(ranks.select("city_id", "product_id", "price", pct.cast("double").alias("pct_rank"), "cnt"), "cnt")


def price_outliers(price: DataFrame, factor: float = 10.0) -> DataFrame:
    """Finite price rows more than ``factor`` times above or below their product's median.

    With a median at or below zero only the upper test applies.  The medians
    (one row per product) are saved once and broadcast after a size check, so
    the rows of a hot product are never shuffled to one task.
    """
    medians = sized_broadcast(product_price_median(price)
                              .select("product_id", "median_price").checkpoint())
    m = F.col("median_price")
    p = F.col("price")
    return (_finite_prices(price).join(medians, "product_id")
            .where((p > m * factor) | ((m > 0) & (p < m / factor)))
            .select("city_id", "product_id", "price", "median_price"))


def product_price_rank_in_city(price: DataFrame) -> DataFrame:
    """Dense rank of products by rounded exact mean price within each city, cheapest first.

    The window runs over one row per (city, product) after aggregation, so its
    partitions hold at most the number of distinct products, not raw rows.
    """
    p = (price.select("city_id", "product_id", finite("price").alias("price"))
         .where(F.col("city_id").isNotNull() & F.col("product_id").isNotNull()
                & F.col("price").isNotNull()))
    means = (p.groupBy("city_id", "product_id")
             .agg(price_total("price").alias("total"), F.count("*").alias("n"))
             .select("city_id", "product_id", exact_mean(F.col("total"), F.col("n")).alias("avg_price")))
    w = Window.partitionBy("city_id").orderBy("avg_price")
    return means.select("city_id", "product_id", "avg_price",
                        F.dense_rank().over(w).cast("int").alias("price_rank"))
