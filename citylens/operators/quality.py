"""Data-quality profiles, id conflicts and name cleaning.

The one-row profiles read their fact table once: rows are collapsed to
distinct rows with multiplicities (a partial aggregate), and every count,
including the repeats, is a sum over that.  Known-id lookups are size-checked
broadcast joins that mark rows instead of filtering them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.numeric import finite
from citylens.functions.people import epoch_day, REPORT_DATE
from citylens.functions.text import canonical_name
from citylens.operators.joins import sized_broadcast

# DuckDB SQL of the quality queries, for the tests.
PRICE_QUALITY_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS row_cnt,
  count(*) FILTER (WHERE city_id IS NULL)::BIGINT AS null_city_cnt,
  count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_product_cnt,
  count(*) FILTER (WHERE price IS NULL)::BIGINT AS null_price_cnt,
  count(*) FILTER (WHERE isnan(price))::BIGINT AS nan_cnt,
  count(*) FILTER (WHERE isinf(price))::BIGINT AS infinite_cnt,
  count(*) FILTER (WHERE NOT isnan(price) AND NOT isinf(price) AND price <= 0)::BIGINT AS nonpositive_cnt,
  count(*) FILTER (WHERE city_id IS NOT NULL
                   AND city_id NOT IN (SELECT city_id FROM city WHERE city_id IS NOT NULL))::BIGINT
    AS unknown_city_cnt,
  count(*) FILTER (WHERE product_id IS NOT NULL
                   AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL))::BIGINT
    AS unknown_product_cnt,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT city_id, product_id, price FROM price)))::BIGINT
    AS repeated_row_cnt
FROM price
"""

DEMOGRAPHY_QUALITY_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS row_cnt,
  count(DISTINCT user_id)::BIGINT AS distinct_user_cnt,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM demography)))::BIGINT AS repeated_row_cnt,
  count(*) FILTER (WHERE birth_date IS NULL)::BIGINT AS null_birth_cnt,
  count(*) FILTER (WHERE birth_date > 19291)::BIGINT AS future_birth_cnt,
  count(*) FILTER (WHERE birth_date = -25567)::BIGINT AS placeholder_birth_cnt,
  count(*) FILTER (WHERE create_date >= 1666828800000)::BIGINT AS late_registration_cnt,
  count(*) FILTER (WHERE city_id IS NULL)::BIGINT AS null_city_cnt,
  count(*) FILTER (WHERE city_id IS NOT NULL
                   AND city_id NOT IN (SELECT ok_city_id FROM rs_city WHERE ok_city_id IS NOT NULL))::BIGINT
    AS unmapped_city_cnt,
  count(*) FILTER (WHERE gender IS NULL OR gender NOT IN (1, 2))::BIGINT AS unknown_gender_cnt
FROM demography
"""

CROSSWALK_CONFLICTS_SQL = """
WITH e AS (SELECT DISTINCT ok_city_id, rs_city_id FROM rs_city
           WHERE ok_city_id IS NOT NULL AND rs_city_id IS NOT NULL)
SELECT 'ok' AS side, ok_city_id AS id, count(*)::BIGINT AS partner_cnt FROM e
GROUP BY ok_city_id HAVING count(*) >= 2
UNION ALL
SELECT 'rs', rs_city_id, count(*)::BIGINT FROM e GROUP BY rs_city_id HAVING count(*) >= 2
"""

ORPHAN_PRICE_IDS_SQL = """
SELECT 'city' AS kind, city_id AS id, count(*)::BIGINT AS row_cnt FROM price
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city WHERE city_id IS NOT NULL)
GROUP BY city_id
UNION ALL
SELECT 'product', product_id, count(*)::BIGINT FROM price
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
GROUP BY product_id
"""

PRODUCT_ID_CONFLICTS_SQL = """
SELECT product_id, count(*)::BIGINT AS row_cnt,
       list_sort(list_distinct(list(product_name) FILTER (WHERE product_name IS NOT NULL))) AS names,
       bool_or(product_name IS NULL) AS null_name
FROM product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
"""

ENRICHED_PRICE_OBSERVATIONS_SQL = """
SELECT p.city_id, c.city_name, p.product_id, d.product_name, p.price
FROM price p LEFT JOIN city c ON c.city_id = p.city_id
LEFT JOIN product d ON d.product_id = p.product_id
"""


NORMALIZED_CITY_NAMES_SQL = r"""
WITH n AS (SELECT city_id, city_name AS original,
                  NULLIF(regexp_replace(regexp_replace(nfc_normalize(city_name), '^\s+|\s+$', '', 'g'),
                                        '\s+', ' ', 'g'), '') AS city_name
           FROM city)
SELECT city_id, city_name, original IS DISTINCT FROM city_name AS changed FROM n
"""

CITY_NAME_COLLISIONS_SQL = f"""
WITH n AS ({NORMALIZED_CITY_NAMES_SQL})
SELECT city_name, count(DISTINCT city_id)::BIGINT AS id_cnt, list_sort(list_distinct(list(city_id))) AS city_ids
FROM n WHERE city_name IS NOT NULL AND city_id IS NOT NULL
GROUP BY city_name HAVING count(DISTINCT city_id) >= 2
"""

def _known(ids: DataFrame, col: str, flag: str) -> DataFrame:
    return sized_broadcast(ids.where(F.col(col).isNotNull()).select(col).distinct()
                           .withColumn(flag, F.lit(True)))


def price_quality_summary(price: DataFrame, city: DataFrame, product: DataFrame) -> DataFrame:
    """One-row quality profile of the price observations, from one scan.

    Rows are first collapsed to distinct rows with their multiplicity (NULLs
    equal NULLs and NaN equals NaN, as Spark normalises NaN in grouping keys);
    every count is then a sum of multiplicities, and repeated rows are the
    multiplicities beyond the first.  Known-id flags come from size-checked
    broadcast joins on the collapsed rows.
    """
    rows = price.groupBy("city_id", "product_id", "price").agg(F.count("*").alias("_c"))
    flagged = (rows
               .join(_known(city, "city_id", "_city_known"), "city_id", "left")
               .join(_known(product, "product_id", "_product_known"), "product_id", "left"))
    p = F.col("price")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_c"))), F.lit(0)).cast("long")

    return flagged.agg(
        rows_where(F.lit(True)).alias("row_cnt"),
        rows_where(F.col("city_id").isNull()).alias("null_city_cnt"),
        rows_where(F.col("product_id").isNull()).alias("null_product_cnt"),
        rows_where(p.isNull()).alias("null_price_cnt"),
        rows_where(F.isnan(p)).alias("nan_cnt"),
        rows_where(F.abs(p) == F.lit(float("inf"))).alias("infinite_cnt"),
        rows_where(finite(p) <= 0).alias("nonpositive_cnt"),
        rows_where(F.col("city_id").isNotNull() & F.col("_city_known").isNull()).alias("unknown_city_cnt"),
        rows_where(F.col("product_id").isNotNull() & F.col("_product_known").isNull())
        .alias("unknown_product_cnt"),
        (rows_where(F.lit(True)) - F.count("*")).alias("repeated_row_cnt"))


def demography_quality_summary(users: DataFrame, crosswalk: DataFrame,
                               as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """One-row quality profile of the profile rows as of ``as_of``, from one scan.

    As for prices, rows are collapsed to distinct rows with multiplicities
    first; the distinct user count is taken over the collapsed rows.
    """
    day = epoch_day(as_of)
    late_ms = (day + 1) * 86_400_000
    rows = users.groupBy(*users.columns).agg(F.count("*").alias("_c"))
    known = _known(crosswalk.select(F.col("ok_city_id").alias("city_id")), "city_id", "_mapped")
    flagged = rows.join(known, "city_id", "left")
    g = F.col("gender")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_c"))), F.lit(0)).cast("long")

    return flagged.agg(
        rows_where(F.lit(True)).alias("row_cnt"),
        F.count_distinct("user_id").alias("distinct_user_cnt"),
        (rows_where(F.lit(True)) - F.count("*")).alias("repeated_row_cnt"),
        rows_where(F.col("birth_date").isNull()).alias("null_birth_cnt"),
        rows_where(F.col("birth_date") > day).alias("future_birth_cnt"),
        rows_where(F.col("birth_date") == -25567).alias("placeholder_birth_cnt"),
        rows_where(F.col("create_date") >= late_ms).alias("late_registration_cnt"),
        rows_where(F.col("city_id").isNull()).alias("null_city_cnt"),
        rows_where(F.col("city_id").isNotNull() & F.col("_mapped").isNull()).alias("unmapped_city_cnt"),
        rows_where(g.isNull() | ~g.isin(1, 2)).alias("unknown_gender_cnt"))


def crosswalk_conflicts(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk ids mapped to two or more distinct counterparts, on either side."""
    edges = (crosswalk.where(F.col("ok_city_id").isNotNull() & F.col("rs_city_id").isNotNull())
             .select("ok_city_id", "rs_city_id").distinct())
    ok = (edges.groupBy("ok_city_id").agg(F.count("*").alias("partner_cnt"))
          .select(F.lit("ok").alias("side"), F.col("ok_city_id").alias("id"), "partner_cnt"))
    rs = (edges.groupBy("rs_city_id").agg(F.count("*").alias("partner_cnt"))
          .select(F.lit("rs").alias("side"), F.col("rs_city_id").alias("id"), "partner_cnt"))
    return ok.unionByName(rs).where(F.col("partner_cnt") >= 2)


def orphan_price_ids(price: DataFrame, city: DataFrame, product: DataFrame) -> DataFrame:
    """City and product ids in price rows that the dimensions do not know, with row counts."""
    cities = sized_broadcast(city.where(F.col("city_id").isNotNull()).select("city_id").distinct())
    products = sized_broadcast(product.where(F.col("product_id").isNotNull()).select("product_id").distinct())
    # One pass: rows per (city, product) pair, saved and read by both halves.
    pairs = price.groupBy("city_id", "product_id").agg(F.count("*").alias("n")).checkpoint()
    c = (pairs.where(F.col("city_id").isNotNull()).join(cities, "city_id", "left_anti")
         .groupBy("city_id").agg(F.sum("n").alias("row_cnt"))
         .select(F.lit("city").alias("kind"), F.col("city_id").alias("id"), "row_cnt"))
    p = (pairs.where(F.col("product_id").isNotNull()).join(products, "product_id", "left_anti")
         .groupBy("product_id").agg(F.sum("n").alias("row_cnt"))
         .select(F.lit("product").alias("kind"), F.col("product_id").alias("id"), "row_cnt"))
    return c.unionByName(p)


def product_id_conflicts(product: DataFrame) -> DataFrame:
    """Catalogue ids listed on two or more rows, with their distinct names in code-point order."""
    return (product.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count("*").alias("row_cnt"),
                 F.array_sort(F.collect_set("product_name")).alias("names"),
                 F.max(F.col("product_name").isNull()).alias("null_name"))
            .where(F.col("row_cnt") >= 2))


def enriched_price_observations(price: DataFrame, city: DataFrame, product: DataFrame) -> DataFrame:
    """Every price row with its city and product names; repeated dimension rows multiply rows.

    Both dimensions are size-checked broadcasts, so the price table is streamed
    once with no shuffle.
    """
    cities = sized_broadcast(city.where(F.col("city_id").isNotNull()).select("city_id", "city_name"))
    products = sized_broadcast(product.where(F.col("product_id").isNotNull())
                               .select("product_id", "product_name"))
    return (price.join(cities, "city_id", "left").join(products, "product_id", "left")
            .select("city_id", "city_name", "product_id", "product_name", "price"))


def normalized_city_names(city: DataFrame) -> DataFrame:
    """Every city row with its canonical name and whether cleaning changed it."""
    clean = canonical_name("city_name")
    return city.select(
        "city_id", clean.alias("city_name"),
        (~F.col("city_name").eqNullSafe(clean)).alias("changed"))


def city_name_collisions(city: DataFrame) -> DataFrame:
    """Canonical city names held by two or more distinct city ids, with those ids ascending."""
    named = normalized_city_names(city).where(
        F.col("city_name").isNotNull() & F.col("city_id").isNotNull())
    return (named.groupBy("city_name")
            .agg(F.array_sort(F.collect_set("city_id")).alias("city_ids"))
            .select("city_name", F.size("city_ids").cast("long").alias("id_cnt"), "city_ids")
            .where(F.col("id_cnt") >= 2))
