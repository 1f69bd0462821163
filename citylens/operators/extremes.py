"""Report 3: cheapest and dearest products in the demographically extreme cities.

The extremes of report 2 are scalar subqueries (``DataFrame.scalar()``), planned
by Spark as one small aggregate whose values feed the filter, so nothing is
pulled to Python and no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.numeric import decimal_difference, finite
from citylens.operators.demographics import CITY_DEMOGRAPHY_SQL
from citylens.operators.joins import sized_broadcast
from citylens.operators.price_stats import FINITE_PRICE_SQL

# DuckDB SQL of the extreme cities, the price-bound pairs and report 3, as
# plain joins over the rows (m x n pairs by a self join), for the tests.
EXTREME_CITIES_SQL = f"""
WITH r2 AS ({CITY_DEMOGRAPHY_SQL}),
e AS (SELECT max(age_avg) AS mx, min(age_avg) AS mn, max(men_share) AS mm, max(women_share) AS mw
      FROM r2),
f AS (SELECT r2.city_name, r2.age_avg, r2.men_share, r2.women_share,
             coalesce(r2.age_avg = e.mx, false) AS is_oldest,
             coalesce(r2.age_avg = e.mn, false) AS is_youngest,
             coalesce(r2.men_share = e.mm, false) AS most_male,
             coalesce(r2.women_share = e.mw, false) AS most_female
      FROM r2, e)
SELECT * FROM f WHERE is_oldest OR is_youngest OR most_male OR most_female
"""

CITY_PRICE_EXTREMES_SQL = f"""
WITH x AS ({EXTREME_CITIES_SQL}),
pairs AS (SELECT DISTINCT c.city_name, c.city_id FROM city c
          JOIN (SELECT DISTINCT city_name FROM x WHERE city_name IS NOT NULL) n
            ON c.city_name = n.city_name
          WHERE c.city_id IS NOT NULL),
fp AS ({FINITE_PRICE_SQL}),
b AS (SELECT pairs.city_name, pairs.city_id, min(fp.price) AS lo, max(fp.price) AS hi
      FROM pairs JOIN fp ON fp.city_id = pairs.city_id
      WHERE fp.product_id IS NOT NULL GROUP BY 1, 2)
SELECT b.city_name, b.city_id, l.product_id AS min_product_id, h.product_id AS max_product_id,
       b.lo AS min_price, b.hi AS max_price
FROM b JOIN fp l ON l.city_id = b.city_id AND l.price = b.lo
       JOIN fp h ON h.city_id = b.city_id AND h.price = b.hi
"""

PRODUCT_STAT_SQL = f"""
WITH x AS ({CITY_PRICE_EXTREMES_SQL})
SELECT x.city_name, pl.product_name AS cheapest_product_name,
       ph.product_name AS most_expensive_product_name,
       round(CAST(x.max_price AS DECIMAL(38,6)) - CAST(x.min_price AS DECIMAL(38,6)), 2)::DOUBLE
         AS price_difference
FROM x LEFT JOIN product pl ON pl.product_id = x.min_product_id
       LEFT JOIN product ph ON ph.product_id = x.max_product_id
"""


# Report 3 as the staged run returns it: report 2 handed over through its file
# (names trimmed, empty names NULL) and report 3 read back from its own file.
STAGED_PRODUCT_STAT_SQL = f"""
WITH r2f AS (SELECT NULLIF(trim(city_name), '') AS city_name, age_avg, men_share, women_share
             FROM ({CITY_DEMOGRAPHY_SQL})),
e AS (SELECT max(age_avg) AS mx, min(age_avg) AS mn, max(men_share) AS mm, max(women_share) AS mw
      FROM r2f),
names AS (SELECT DISTINCT r2f.city_name FROM r2f, e
          WHERE r2f.city_name IS NOT NULL
            AND (r2f.age_avg = e.mx OR r2f.age_avg = e.mn OR r2f.men_share = e.mm
                 OR r2f.women_share = e.mw)),
pairs AS (SELECT DISTINCT c.city_name, c.city_id FROM city c JOIN names n ON c.city_name = n.city_name
          WHERE c.city_id IS NOT NULL),
fp AS ({FINITE_PRICE_SQL}),
b AS (SELECT pairs.city_name, pairs.city_id, min(fp.price) AS lo, max(fp.price) AS hi
      FROM pairs JOIN fp ON fp.city_id = pairs.city_id
      WHERE fp.product_id IS NOT NULL GROUP BY 1, 2),
x AS (SELECT b.city_name, l.product_id AS min_product_id, h.product_id AS max_product_id,
             b.lo AS min_price, b.hi AS max_price
      FROM b JOIN fp l ON l.city_id = b.city_id AND l.price = b.lo
             JOIN fp h ON h.city_id = b.city_id AND h.price = b.hi)
SELECT NULLIF(trim(x.city_name), '') AS city_name,
       NULLIF(trim(pl.product_name), '') AS cheapest_product_name,
       NULLIF(trim(ph.product_name), '') AS most_expensive_product_name,
       round(CAST(x.max_price AS DECIMAL(38,6)) - CAST(x.min_price AS DECIMAL(38,6)), 2)::DOUBLE
         AS price_difference
FROM x LEFT JOIN product pl ON pl.product_id = x.min_product_id
       LEFT JOIN product ph ON ph.product_id = x.max_product_id
"""

def extreme_cities(demographics: DataFrame) -> DataFrame:
    """Report-2 rows holding the oldest, youngest, most male or most female city, with flags.

    Extremes are taken on the rounded values, ignoring NULLs.  Ties are all kept,
    a row meeting several extremes appears once, and a NULL name is kept.  Empty
    input gives empty output.
    """
    d = demographics
    top = d.agg(F.struct(F.max("age_avg").alias("oldest"), F.min("age_avg").alias("youngest"),
                         F.max("men_share").alias("male"),
                         F.max("women_share").alias("female"))).scalar()
    oldest, youngest, male, female = (top.getField(k) for k in ("oldest", "youngest", "male", "female"))
    flags = d.select(
        "city_name", "age_avg", "men_share", "women_share",
        F.coalesce(F.col("age_avg") == oldest, F.lit(False)).alias("is_oldest"),
        F.coalesce(F.col("age_avg") == youngest, F.lit(False)).alias("is_youngest"),
        F.coalesce(F.col("men_share") == male, F.lit(False)).alias("most_male"),
        F.coalesce(F.col("women_share") == female, F.lit(False)).alias("most_female"))
    return flags.where(F.col("is_oldest") | F.col("is_youngest")
                       | F.col("most_male") | F.col("most_female"))


def city_price_extremes(names: DataFrame, city: DataFrame, price: DataFrame) -> DataFrame:
    """Every (cheapest, dearest) product-id pair per chosen city, with both prices, ties kept.

    ``names`` holds chosen ``city_name`` values.  Each city row with exactly that
    name gives a (name, city_id) pair; repeats collapse.  Bounds range over the
    city's price rows with a product id and a finite price, over all products.
    With m rows at the low bound and n at the high bound a city gives m x n
    rows, product ids possibly NULL (such rows do not set bounds but can match
    them).

    Plan: the pairs are saved and, when few, broadcast into
    a semi join that filters the price scan.  The chosen cities' prices are
    collapsed once into distinct (city, product, price) values with their
    multiplicity, a partial aggregate, so a hot city is combined map-side; that
    table is saved, and the bounds and the values at either bound both come
    from it, so the price table is read once.  Each side is kept as (product id, multiplicity)
    and the multiplicities are expanded only in the output.
    """
    chosen = names.where(F.col("city_name").isNotNull()).select("city_name").distinct()
    pairs = (sized_broadcast(city.select("city_name", "city_id").where(F.col("city_id").isNotNull()))
             .join(chosen, "city_name")
             .distinct().checkpoint())
    ids = pairs.select("city_id").distinct()
    values = (price.where(F.col("city_id").isNotNull())
              .select("city_id", "product_id", finite("price").alias("price"))
              .where(F.col("price").isNotNull())
              .join(sized_broadcast(ids), "city_id", "left_semi")
              .groupBy("city_id", "product_id", "price").agg(F.count("*").alias("cnt"))
              .checkpoint())
    bounds = (values.where(F.col("product_id").isNotNull())
              .groupBy("city_id")
              .agg(F.min("price").alias("lo"), F.max("price").alias("hi")))
    sides = (values.join(bounds, "city_id")
             .where((F.col("price") == F.col("lo")) | (F.col("price") == F.col("hi")))
             .select("city_id", "product_id", "lo", "hi",
                     F.when(F.col("price") == F.col("lo"), F.col("cnt")).otherwise(0).alias("lo_n"),
                     F.when(F.col("price") == F.col("hi"), F.col("cnt")).otherwise(0).alias("hi_n")))
    low = sides.where(F.col("lo_n") > 0).select(
        "city_id", "lo", "hi", F.col("product_id").alias("min_product_id"), "lo_n")
    high = sides.where(F.col("hi_n") > 0).select(
        "city_id", F.col("product_id").alias("max_product_id"), "hi_n")
    # Expand each side's multiplicity separately, so no array is larger than
    # the number of rows at one bound.
    low_rows = low.withColumn("rep", F.explode(F.array_repeat(F.lit(1), F.col("lo_n").cast("int"))))
    paired = (low_rows.join(high, "city_id")
              .withColumn("rep", F.explode(F.array_repeat(F.lit(1), F.col("hi_n").cast("int"))))
              .drop("rep", "lo_n", "hi_n"))
    return (sized_broadcast(pairs).join(paired, "city_id")
            .select("city_name", "city_id", "min_product_id", "max_product_id",
                    F.col("lo").alias("min_price"), F.col("hi").alias("max_price")))


def product_stat(demographics: DataFrame, city: DataFrame, price: DataFrame,
                 product: DataFrame) -> DataFrame:
    """Report 3: product names at both price bounds of each extreme city, and the gap.

    An id without a product row gives one NULL name; an id listed twice gives
    two rows.  ``price_difference`` is ``hi - lo`` on the decimal values,
    rounded half away from zero to 2 places.
    """
    chosen = extreme_cities(demographics).select("city_name")
    pairs = city_price_extremes(chosen, city, price)
    names = sized_broadcast(product.select("product_id", "product_name")
                            .where(F.col("product_id").isNotNull()))
    cheap = names.select(F.col("product_id").alias("min_product_id"),
                         F.col("product_name").alias("cheapest_product_name"))
    dear = names.select(F.col("product_id").alias("max_product_id"),
                        F.col("product_name").alias("most_expensive_product_name"))
    return (pairs.join(cheap, "min_product_id", "left")
            .join(dear, "max_product_id", "left")
            .select("city_name", "cheapest_product_name", "most_expensive_product_name",
                    decimal_difference("max_price", "min_price").alias("price_difference")))
