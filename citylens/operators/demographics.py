"""City demographics: report 2, its building blocks, and the all-cities profile.

The profile table is the large one.  It is scanned once and aggregated per
social-network city id before any join: row count, age sum and count, men and
women.  Everything after that works on per-city rows, whose number is bounded by
the city dimensions, so a city that holds a third of all users costs no more
than any other (its rows are combined inside each task by the partial
aggregate).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.functions.numeric import finite, mean_of, price_total, round_ratio
from citylens.functions.people import REPORT_DATE, age_band, age_years, epoch_day, share
from citylens.operators.joins import sized_broadcast
from citylens.operators.price_stats import CITIES_BELOW_AVERAGE_SQL

# DuckDB SQL of the mapped cities and of report 2, written as the plain joins
# the rules describe (three passes over the profiles), for the tests.
SURVEY_CITY_MAPPING_SQL = f"""
WITH chosen AS ({CITIES_BELOW_AVERAGE_SQL})
SELECT c.city_id, r.ok_city_id, ci.city_name FROM chosen c
LEFT JOIN rs_city r ON r.rs_city_id = c.city_id
LEFT JOIN city ci ON ci.city_id = c.city_id
"""

AGE_SQL = "sign(19291 - birth_date) * ((abs(19291 - birth_date) * 2 + 365) // 730)"


def _ratio_sql(num: str, den: str) -> str:
    return (f"CASE WHEN {den} > 0 THEN (sign({num}) * ((abs({num}) * 200 + {den}) // (2 * {den}))"
            f" / 100.0)::DOUBLE END")


CITY_DEMOGRAPHY_SQL = f"""
WITH pairs AS ({SURVEY_CITY_MAPPING_SQL}),
j AS (
  SELECT pairs.city_name, d.city_id AS matched, {AGE_SQL} AS age
  FROM pairs LEFT JOIN demography d ON d.city_id = pairs.ok_city_id
),
g AS (SELECT city_name, matched, count(city_name) AS user_cnt, sum(age) AS s, count(age) AS n
      FROM j GROUP BY city_name, matched),
men AS (SELECT g.city_name, g.matched, count(d.gender) AS c FROM g
        LEFT JOIN demography d ON d.city_id = g.matched AND d.gender = 1 GROUP BY 1, 2),
women AS (SELECT g.city_name, g.matched, count(d.gender) AS c FROM g
          LEFT JOIN demography d ON d.city_id = g.matched AND d.gender = 2 GROUP BY 1, 2)
SELECT g.city_name, g.user_cnt::BIGINT AS user_cnt, {_ratio_sql("g.s", "g.n")} AS age_avg,
       men.c::BIGINT AS men_cnt, women.c::BIGINT AS women_cnt,
       {_ratio_sql("men.c", "g.user_cnt")} AS men_share,
       {_ratio_sql("women.c", "g.user_cnt")} AS women_share
FROM g
JOIN men ON men.city_name IS NOT DISTINCT FROM g.city_name AND men.matched IS NOT DISTINCT FROM g.matched
JOIN women ON women.city_name IS NOT DISTINCT FROM g.city_name
          AND women.matched IS NOT DISTINCT FROM g.matched
"""

USER_AGES_SQL = f"SELECT user_id, city_id, ({AGE_SQL})::INT AS age FROM demography"

CITY_DEMOGRAPHY_ALL_CITIES_SQL = f"""
WITH ids AS (SELECT DISTINCT city_id FROM city WHERE city_id IS NOT NULL),
l AS (SELECT DISTINCT rs_city_id, ok_city_id FROM rs_city
      WHERE rs_city_id IS NOT NULL AND ok_city_id IS NOT NULL),
u AS (SELECT l.rs_city_id, {AGE_SQL} AS age, d.gender FROM l JOIN demography d ON d.city_id = l.ok_city_id),
g AS (SELECT ids.city_id, count(u.rs_city_id) AS n, sum(u.age) AS s, count(u.age) AS a,
             count(*) FILTER (WHERE u.gender = 1) AS men, count(*) FILTER (WHERE u.gender = 2) AS women
      FROM ids LEFT JOIN u ON u.rs_city_id = ids.city_id GROUP BY ids.city_id)
SELECT city_id, n::BIGINT AS user_cnt, {_ratio_sql("s", "a")} AS age_avg,
       men::BIGINT AS men_cnt, women::BIGINT AS women_cnt,
       {_ratio_sql("men", "n")} AS men_share, {_ratio_sql("women", "n")} AS women_share
FROM g
"""


def user_ages(users: DataFrame, as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Every profile row with its user id, city id and age in years as of ``as_of``."""
    return users.select("user_id", "city_id", age_years("birth_date", as_of).alias("age"))


def users_per_city(users: DataFrame, as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Per profile ``city_id`` (NULL is a group): rows, age sum and count, men, women."""
    age = age_years("birth_date", as_of)
    return (users.select("city_id", age.alias("age"), "gender")
            .groupBy("city_id")
            .agg(F.count("*").alias("n"),
                 F.sum("age").alias("age_sum"),
                 F.count("age").alias("age_n"),
                 F.count_if(F.col("gender") == 1).alias("men"),
                 F.count_if(F.col("gender") == 2).alias("women")))


def map_cities(city_ids: DataFrame, crosswalk: DataFrame, city: DataFrame) -> DataFrame:
    """Translate survey city ids to ``(city_id, ok_city_id, city_name)``, keeping unmapped ones.

    One row per combination of a crosswalk row and a city row with the same
    survey id; a missing side gives one NULL.  Repeated crosswalk or city rows
    repeat rows.  A NULL id matches nothing.  Both dimensions are size-checked
    broadcasts.
    """
    cw = sized_broadcast(crosswalk.select("ok_city_id", F.col("rs_city_id").alias("city_id"))
                         .where(F.col("city_id").isNotNull()))
    names = sized_broadcast(city.select("city_name", "city_id").where(F.col("city_id").isNotNull()))
    return (city_ids.select("city_id")
            .join(cw, "city_id", "left")
            .join(names, "city_id", "left")
            .select("city_id", "ok_city_id", "city_name"))


def city_demographics(mapped: DataFrame, users: DataFrame,
                      as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Report 2 from mapped cities ``(ok_city_id, city_name)`` and the profile rows.

    One row per ``(city_name, matched profile city id)``; the id is then dropped.
    The rules follow the report as it has always been computed:

    * ``user_cnt`` counts joined profile rows whose city name is not NULL.  A
      named city without users (or without a crosswalk row) therefore reports
      one phantom user, a NULL age and zero gender counts; a nameless city
      reports 0 users while its ages and gender counts are real.
    * ``age_avg`` is the mean of integer ages (NULL ages skipped), to 2 places.
    * ``men_cnt`` and ``women_cnt`` count profile rows of the matched city with
      gender 1 and 2, not multiplied by repeated crosswalk rows.
    * Shares divide by ``user_cnt`` and are NULL when it is 0.

    Plan: profiles are scanned once and aggregated per city id (a map-side
    combine, so the shuffle carries one row per city and task); the small
    mapping is left-joined to that aggregate and a final group merges pairs
    that share a name and a matched id.  Aggregating every city costs the same
    scan as filtering first and keeps the mapping's plan from being computed
    twice.
    """
    per_city = users_per_city(users, as_of).withColumnRenamed("city_id", "matched_id")
    pairs = mapped.select("ok_city_id", "city_name")
    joined = pairs.join(per_city, pairs["ok_city_id"] == per_city["matched_id"], "left")
    named = F.col("city_name").isNotNull()
    grouped = (joined.groupBy("city_name", "matched_id")
               .agg(F.sum(F.when(named, F.coalesce("n", F.lit(1))).otherwise(0)).alias("user_cnt"),
                    F.sum("age_sum").alias("age_sum"),
                    F.sum("age_n").alias("age_n"),
                    F.max("men").alias("men"),
                    F.max("women").alias("women")))
    men = F.coalesce("men", F.lit(0)).cast("long")
    women = F.coalesce("women", F.lit(0)).cast("long")
    user_cnt = F.col("user_cnt").cast("long")
    return grouped.select(
        "city_name",
        user_cnt.alias("user_cnt"),
        round_ratio(F.col("age_sum"), F.col("age_n")).alias("age_avg"),
        men.alias("men_cnt"),
        women.alias("women_cnt"),
        share(men, user_cnt).alias("men_share"),
        share(women, user_cnt).alias("women_share"))


def report2_order() -> list:
    """Row order of report 2's file: ``user_cnt`` descending, then name and the rest, NULLs last."""
    rest = ["city_name", "age_avg", "men_cnt", "women_cnt", "men_share", "women_share"]
    return [F.col("user_cnt").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def city_links(crosswalk: DataFrame) -> DataFrame:
    """Distinct pairs of a survey ``city_id`` and a social-network ``ok_city_id``, both known."""
    return (crosswalk.where(F.col("ok_city_id").isNotNull() & F.col("rs_city_id").isNotNull())
            .select(F.col("rs_city_id").alias("city_id"), "ok_city_id").distinct())


def _profile() -> list[Column]:
    """Users, mean age and gender mix from sums per city, which are NULL for a city without users."""
    user_cnt, men, women = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n", "men", "women"))
    return [user_cnt.alias("user_cnt"), round_ratio(F.col("age_sum"), F.col("age_n")).alias("age_avg"),
            men.alias("men_cnt"), women.alias("women_cnt"),
            share(men, user_cnt).alias("men_share"), share(women, user_cnt).alias("women_share")]


def city_demography_all_cities(city: DataFrame, crosswalk: DataFrame, users: DataFrame,
                               as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Users, mean age and gender mix for every survey city, without phantom users.

    A city's users are the profile rows of the distinct social-network ids the
    crosswalk maps to it; repeated crosswalk rows do not repeat users.
    """
    ids = city.where(F.col("city_id").isNotNull()).select("city_id").distinct()
    links = city_links(crosswalk)
    needed = sized_broadcast(links.select(F.col("ok_city_id").alias("city_id")).distinct())
    per_ok = (users_per_city(users.join(needed, "city_id", "left_semi"), as_of)
              .withColumnRenamed("city_id", "ok_city_id"))
    per_rs = (links.join(per_ok, "ok_city_id")
              .groupBy("city_id")
              .agg(F.sum("n").alias("n"), F.sum("age_sum").alias("age_sum"),
                   F.sum("age_n").alias("age_n"), F.sum("men").alias("men"),
                   F.sum("women").alias("women")))
    out = ids.join(per_rs, "city_id", "left")
    return out.select("city_id", *_profile())


def city_mean_age_unrounded(city: DataFrame, crosswalk: DataFrame, users: DataFrame,
                            as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Per survey city id: the unrounded mean age of its users, as in the all-cities profile."""
    ids = city.where(F.col("city_id").isNotNull()).select("city_id").distinct()
    links = city_links(crosswalk)
    needed = sized_broadcast(links.select(F.col("ok_city_id").alias("city_id")).distinct())
    per_ok = (users_per_city(users.join(needed, "city_id", "left_semi"), as_of)
              .withColumnRenamed("city_id", "ok_city_id"))
    per_rs = (links.join(per_ok, "ok_city_id").groupBy("city_id")
              .agg((F.sum("age_sum") / F.sum("age_n")).alias("age_avg")))
    return ids.join(per_rs, "city_id")


CITY_DEMOGRAPHY_HISTORY_SQL = f"""
WITH days AS (SELECT make_date(y::INT, 10, 26) AS as_of FROM range(2006, 2023) t(y)),
ids AS (SELECT DISTINCT city_id, as_of FROM city, days WHERE city_id IS NOT NULL),
l AS (SELECT DISTINCT rs_city_id, ok_city_id FROM rs_city
      WHERE rs_city_id IS NOT NULL AND ok_city_id IS NOT NULL),
u AS (SELECT l.rs_city_id, as_of, (as_of - DATE '1970-01-01') - birth_date AS lived, d.gender
      FROM l JOIN demography d ON d.city_id = l.ok_city_id
      JOIN days ON d.create_date < (as_of - DATE '1970-01-01' + 1) * 86400000),
a AS (SELECT *, sign(lived) * ((abs(lived) * 2 + 365) // 730) AS age FROM u),
g AS (SELECT ids.city_id, ids.as_of, count(a.rs_city_id) AS n, sum(a.age) AS s, count(a.age) AS a,
             count(*) FILTER (WHERE a.gender = 1) AS men, count(*) FILTER (WHERE a.gender = 2) AS women
      FROM ids LEFT JOIN a ON a.rs_city_id = ids.city_id AND a.as_of = ids.as_of GROUP BY ALL)
SELECT as_of, city_id, n::BIGINT AS user_cnt, {_ratio_sql("s", "a")} AS age_avg,
       men::BIGINT AS men_cnt, women::BIGINT AS women_cnt,
       {_ratio_sql("men", "n")} AS men_share, {_ratio_sql("women", "n")} AS women_share
FROM g
"""


def city_demography_history(city: DataFrame, crosswalk: DataFrame, users: DataFrame,
                            days: list[dt.date]) -> DataFrame:
    """The profile of every survey city as of each of ``days``, from the users registered by its end (UTC).

    Users are first counted by city, birth date, gender and the number of days
    they appear in, and only these counts are repeated for each day.
    """
    all_days = F.array(*[F.lit(epoch_day(d)) for d in sorted(days)])
    links = city_links(crosswalk)
    needed = sized_broadcast(links.select(F.col("ok_city_id").alias("city_id")).distinct())
    registered = F.floor(F.col("create_date") / F.lit(86_400_000))
    people = (users.join(needed, "city_id", "left_semi")
              .select(F.col("city_id").alias("ok_city_id"), "birth_date", "gender",
                      F.filter(all_days, lambda d: d >= registered).alias("seen_on"))
              .groupBy("ok_city_id", "birth_date", "gender", "seen_on").agg(F.count("*").alias("cnt"))
              .withColumn("day", F.explode("seen_on"))
              .withColumn("age", age_years("birth_date", F.col("day"))))
    cnt = F.col("cnt")
    per_ok = people.groupBy("ok_city_id", "day").agg(
        F.sum(cnt).alias("n"), F.sum(F.col("age") * cnt).alias("age_sum"),
        F.sum(F.when(F.col("age").isNotNull(), cnt)).alias("age_n"),
        F.sum(F.when(F.col("gender") == 1, cnt)).alias("men"), F.sum(F.when(F.col("gender") == 2, cnt)).alias("women"))
    sums = ("n", "age_sum", "age_n", "men", "women")
    per_city = links.join(per_ok, "ok_city_id").groupBy("city_id", "day").agg(*[F.sum(c).alias(c) for c in sums])
    grid = city.where(F.col("city_id").isNotNull()).select("city_id").distinct().withColumn("day", F.explode(all_days))
    return (grid.join(per_city, ["city_id", "day"], "left")
            .select(F.date_from_unix_date("day").alias("as_of"), "city_id", *_profile()))


WATCHLIST_PRICES_BY_AGE_BAND_SQL = f"""
WITH w AS (SELECT DISTINCT product_id FROM products_for_stat WHERE product_id IS NOT NULL),
p AS (SELECT city_id, product_id, (sum(CAST(price AS DECIMAL(38,6))))::DOUBLE / count(*) AS mean_price
      FROM price WHERE product_id IN (FROM w) AND city_id IS NOT NULL AND isfinite(price) GROUP BY 1, 2),
l AS (SELECT DISTINCT rs_city_id, ok_city_id FROM rs_city),
u AS (SELECT l.rs_city_id AS city_id, (floor(({AGE_SQL}) / 10) * 10)::INT AS age_band
      FROM demography d JOIN l ON d.city_id = l.ok_city_id)
SELECT product_id, age_band, count(*)::BIGINT AS user_cnt, avg(mean_price) AS price_faced
FROM u JOIN p USING (city_id) GROUP BY 1, 2
"""


def watchlist_prices_by_age_band(price: DataFrame, watchlist: DataFrame, crosswalk: DataFrame, users: DataFrame,
                                 as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Mean price of each watchlist product over the users of an age band, each facing the price of its city.

    Users and prices are reduced to one row per city and band or product before
    they meet.  A user whose city maps to several survey cities counts in each.
    """
    wanted = sized_broadcast(watchlist.where(F.col("product_id").isNotNull()).select("product_id").distinct())
    prices = (price.join(wanted, "product_id", "left_semi").select("city_id", "product_id", finite("price").alias("price"))
              .where(F.col("city_id").isNotNull() & F.col("price").isNotNull())
              .groupBy("city_id", "product_id").agg(price_total("price").alias("total"), F.count("*").alias("n"))
              .select("city_id", "product_id", mean_of(F.col("total"), F.col("n")).alias("mean_price")))
    bands = (users.select(F.col("city_id").alias("ok_city_id"), age_band(age_years("birth_date", as_of)).alias("age_band"))
             .groupBy("ok_city_id", "age_band").agg(F.count("*").alias("cnt"))
             .join(city_links(crosswalk), "ok_city_id")
             .groupBy("city_id", "age_band").agg(F.sum("cnt").alias("cnt")))
    return (bands.join(prices, "city_id").groupBy("product_id", "age_band")
            .agg(F.sum("cnt").alias("user_cnt"), (F.sum(F.col("mean_price") * F.col("cnt")) / F.sum("cnt")).alias("price_faced")))
