"""Approximate statistics, histograms and samples of the fact tables.

Quantiles and distinct counts use Spark's mergeable sketches (the
Greenwald-Khanna summary behind ``percentile_approx`` and HyperLogLog++ behind
``approx_count_distinct``).  Each task builds a partial sketch and only the
sketches are shuffled, so a key holding a third of all rows costs one sketch,
not one task full of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.numeric import finite
from citylens.functions.people import REPORT_DATE, age_years
from citylens.operators.joins import sized_broadcast
from citylens.operators.topk import top_k_with_ties

# Relative rank error of the quantile sketches: 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01

PRICE_HISTOGRAM_BY_PRODUCT_SQL = """
SELECT product_id, floor(log10(price))::INT AS bucket, count(*)::BIGINT AS obs_cnt
FROM price
WHERE product_id IS NOT NULL AND price > 0 AND NOT isinf(price) AND NOT isnan(price)
GROUP BY ALL
"""

FREQUENT_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS n FROM price WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, n::BIGINT AS approx_cnt FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

TOP_PRODUCTS_BY_OBSERVATIONS_SQL = """
WITH c AS (SELECT product_id, count(*) AS row_cnt FROM price WHERE product_id IS NOT NULL
           GROUP BY product_id),
r AS (SELECT product_id, row_cnt::BIGINT AS row_cnt,
             (rank() OVER (ORDER BY row_cnt DESC))::INT AS obs_rank FROM c)
SELECT * FROM r WHERE obs_rank <= 20
"""


def approx_price_quartiles(price: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of each product's finite prices, with the exact count.

    Each quartile is one of the product's prices, within ``1 / accuracy`` of its
    target rank.
    """
    p = price.select("product_id", finite("price").alias("price")).where(
        F.col("product_id").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = p.groupBy("product_id").agg(F.count("*").alias("obs_cnt"), q.alias("q"))
    return agg.select("product_id", "obs_cnt", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"))


def approx_distinct_users_per_city(users: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct user ids per profile city."""
    return (users.where(F.col("city_id").isNotNull())
            .groupBy("city_id")
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_user_cnt")))


def approx_distinct_products_per_city(price: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct product ids observed per survey city, whatever the price."""
    return (price.where(F.col("city_id").isNotNull())
            .groupBy("city_id")
            .agg(F.approx_count_distinct("product_id", rsd).alias("approx_product_cnt")))


def approx_median_age_by_city(users: DataFrame, as_of: dt.date | str = REPORT_DATE,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median age per profile city over non-NULL ages, with the exact count."""
    ages = (users.select("city_id", age_years("birth_date", as_of).alias("age"))
            .where(F.col("city_id").isNotNull() & F.col("age").isNotNull()))
    return ages.groupBy("city_id").agg(
        F.count("*").alias("age_cnt"),
        F.percentile_approx("age", 0.5, accuracy).cast("int").alias("median_age"))


def frequent_products(price: DataFrame, share: float = 0.01) -> DataFrame:
    """Products making up at least ``share`` of the price rows with a product id.

    Counting per product is one pass with a map-side combine, whose shuffle
    carries one partial count per product and task; the saved counts give the
    total too, so the table is read once.  The counts reported are exact, which
    is within any approximation bound.
    """
    counts = (price.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count("*").alias("approx_cnt"))).checkpoint()
    total = counts.agg(F.sum("approx_cnt")).scalar()
    return counts.where(F.col("approx_cnt") >= total * F.lit(share))


def top_products_by_observations(price: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most observed products (all rows, whatever the price), ties at the edge kept."""
    counts = (price.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count("*").alias("row_cnt")))
    return top_k_with_ties(counts, "row_cnt", k, "obs_rank")


def price_sample_by_city(price: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A random sample of the price rows, drawn within each survey city (NULL a city).

    Every row is kept with probability ``fraction``, independently of all others.
    The draw of a city of ``n`` rows counts if the number kept lies within four
    standard deviations and one row of ``fraction * n``.  The few cities beyond
    that are drawn afresh, all their rows, until they lie within it.  Output rows
    are input rows unchanged.
    """
    same_city = F.col("city_id").eqNullSafe(F.col("_city"))
    expected = F.lit(fraction) * F.col("_n")
    bound = 4 * F.sqrt(F.lit(fraction * (1 - fraction)) * F.col("_n")) + 1
    sizes = price.groupBy(F.col("city_id").alias("_city")).agg(F.count("*").alias("_n")).checkpoint()
    kept = price.where(F.rand(seed) < fraction).checkpoint()
    while True:
        drawn = kept.groupBy("city_id").agg(F.count("*").alias("_k"))
        void = (sizes.join(drawn, same_city, "left")
                .where(F.abs(F.coalesce("_k", F.lit(0)) - expected) > bound).select("_city").checkpoint())
        if void.isEmpty():
            return kept
        # Seeds of neighbouring partitions differ by one, so the next draw takes one far from all of them.
        seed += 1_000_003
        void = sized_broadcast(void)
        redrawn = price.join(void, same_city, "left_semi").where(F.rand(seed) < fraction)
        kept = kept.join(void, same_city, "left_anti").unionByName(redrawn).checkpoint()


def price_histogram_by_product(price: DataFrame) -> DataFrame:
    """Rows per product and order of magnitude of positive finite prices.

    ``bucket = floor(log10(price))``, corrected by one where floating-point
    ``log10`` lands on the wrong side of a power of ten, so exact powers of ten
    open their bucket.
    """
    p = finite("price")
    raw = F.floor(F.log10(p))
    bucket = (F.when(F.pow(F.lit(10.0), raw) > p, raw - 1)
              .when(F.pow(F.lit(10.0), raw + 1) <= p, raw + 1)
              .otherwise(raw)).cast("int")
    return (price.where(F.col("product_id").isNotNull() & (p > 0))
            .select("product_id", bucket.alias("bucket"))
            .groupBy("product_id", "bucket").agg(F.count("*").alias("obs_cnt")))


def city_assortment_overlap(price: DataFrame) -> DataFrame:
    """About how many products any two survey cities share, and how many at least one of them has.

    One set sketch per city stands for its products, whatever their prices; two of
    them give both numbers, exactly up to 16,384 products and within about two
    percent beyond.  The result has a row for every two cities, so their number has to
    be that of a dimension.
    """
    sketches = (price.where("city_id IS NOT NULL").groupBy("city_id")
                .agg(F.theta_sketch_agg("product_id", 14).alias("products")).checkpoint())
    a, b = (sketches.select(F.col("city_id").alias(f"city_id_{x}"), F.col("products").alias(x)) for x in "ab")
    return a.join(sized_broadcast(b, 5_000), F.col("city_id_a") < F.col("city_id_b")).select(
        "city_id_a", "city_id_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared_cnt"),
        F.theta_sketch_estimate(F.theta_union("a", "b", 14)).alias("either_cnt"))
