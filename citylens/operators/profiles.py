"""Aggregations over user profile rows.

Every count here is a grouped aggregate with a map-side combine: a city or
region holding a third of all profiles is reduced inside each task before the
shuffle.  Small dimensions (crosswalk, countries, cities) are size-checked
broadcasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.people import REPORT_DATE, age_band, age_years, millis_to_utc_date
from citylens.functions.text import strip_space
from citylens.operators.joins import sized_broadcast
from citylens.operators.topk import top_k_with_ties

# DuckDB SQL of the simpler profile queries, for the tests.
USERS_BY_REGION_GENDER_SQL = """
SELECT login_region, count(*)::BIGINT AS user_cnt,
       count(*) FILTER (WHERE gender = 1)::BIGINT AS men_cnt,
       count(*) FILTER (WHERE gender = 2)::BIGINT AS women_cnt,
       count(*) FILTER (WHERE gender IS NULL OR gender NOT IN (1, 2))::BIGINT AS other_cnt
FROM demography GROUP BY login_region
"""

USER_AGE_HISTOGRAM_BY_CITY_SQL = """
SELECT city_id,
       (sign(19291 - birth_date) * ((abs(19291 - birth_date) * 2 + 365) // 730))::INT AS age,
       count(*)::BIGINT AS user_cnt
FROM demography GROUP BY ALL
"""

REGISTRATIONS_BY_MONTH_SQL = """
SELECT date_trunc('month', make_timestamp(create_date * 1000))::DATE AS reg_month,
       count(*)::BIGINT AS user_cnt, count(DISTINCT user_id)::BIGINT AS distinct_user_cnt
FROM demography WHERE create_date IS NOT NULL GROUP BY 1
"""

UNMAPPED_USER_CITIES_SQL = """
SELECT city_id, count(*)::BIGINT AS user_cnt FROM demography
WHERE city_id IS NOT NULL
  AND city_id NOT IN (SELECT ok_city_id FROM rs_city WHERE ok_city_id IS NOT NULL)
GROUP BY city_id
"""

DUPLICATE_USER_IDS_SQL = """
WITH d AS (SELECT user_id, city_id, count(*) AS c FROM demography WHERE user_id IS NOT NULL
           GROUP BY user_id, create_date, birth_date, gender, country_id, city_id, login_region)
SELECT user_id, sum(c)::BIGINT AS row_cnt, count(*)::BIGINT AS distinct_row_cnt,
       count(DISTINCT city_id)::BIGINT AS city_cnt
FROM d GROUP BY user_id HAVING sum(c) >= 2
"""

USERS_WITH_SURVEY_CITY_SQL = """
SELECT d.user_id, d.city_id AS ok_city_id, r.rs_city_id, c.city_name
FROM demography d
LEFT JOIN rs_city r ON r.ok_city_id = d.city_id
LEFT JOIN city c ON c.city_id = r.rs_city_id
"""

TOP_CITIES_BY_USERS_SQL = """
WITH c AS (SELECT city_id, count(*) AS user_cnt FROM demography WHERE city_id IS NOT NULL
           GROUP BY city_id),
r AS (SELECT city_id, user_cnt::BIGINT AS user_cnt,
             (rank() OVER (ORDER BY user_cnt DESC))::INT AS user_rank FROM c)
SELECT * FROM r WHERE user_rank <= 10
"""

AGE_BAND_GENDER_ROLLUP_SQL = """
WITH a AS (SELECT (floor((sign(19291 - birth_date) * ((abs(19291 - birth_date) * 2 + 365) // 730))
                         / 10) * 10)::INT AS age_band, gender FROM demography)
SELECT 'band_gender' AS grouping_level, age_band, gender, count(*)::BIGINT AS user_cnt
FROM a GROUP BY age_band, gender
UNION ALL
SELECT 'band', age_band, NULL::TINYINT, count(*)::BIGINT FROM a GROUP BY age_band
UNION ALL
SELECT 'all', NULL::INT, NULL::TINYINT, count(*)::BIGINT FROM a
"""


USERS_BY_COUNTRY_SQL = r"""
WITH n AS (SELECT country_id, min(regexp_replace(country_name, '^\s+|\s+$', '', 'g')) AS country_name
           FROM countries WHERE country_id IS NOT NULL GROUP BY country_id)
SELECT d.country_id, n.country_name, count(*)::BIGINT AS user_cnt
FROM demography d LEFT JOIN n ON n.country_id = d.country_id GROUP BY d.country_id, n.country_name
"""

COUNTRY_NAME_LOOKUP_SQL = r"""
WITH t AS (SELECT country_id, NULLIF(regexp_replace(country_name, '^\s+|\s+$', '', 'g'), '') AS name
           FROM countries WHERE country_id IS NOT NULL)
SELECT country_id, min(name) AS country_name, count(DISTINCT name)::BIGINT AS name_cnt
FROM t GROUP BY country_id
"""

DISTINCT_USER_PROFILES_SQL = "SELECT DISTINCT * FROM demography"

STREAMING_USER_COUNTS_BY_CITY_SQL = """
SELECT city_id, count(*)::BIGINT AS user_cnt, count(*) FILTER (WHERE gender = 1)::BIGINT AS men_cnt,
       count(*) FILTER (WHERE gender = 2)::BIGINT AS women_cnt
FROM demography GROUP BY city_id
"""

STREAMING_REGISTRATIONS_BY_DAY_SQL = """
SELECT (DATE '1970-01-01' + CAST(floor(create_date / 86400000) AS INTEGER)) AS reg_day,
       count(*)::BIGINT AS user_cnt
FROM demography WHERE create_date IS NOT NULL GROUP BY 1
"""

def city_users_and_prices_sql(all_cities_sql: str, basket_sql: str) -> str:
    """SQL of the per-city profile summary beside the basket cost, from the two parts' SQL."""
    return f"""
SELECT a.city_id, a.user_cnt, a.age_avg, a.men_share, a.women_share, b.priced_cnt, b.basket_cost
FROM ({all_cities_sql}) a LEFT JOIN ({basket_sql}) b ON a.city_id = b.city_id
"""

def users_by_region_gender(users: DataFrame) -> DataFrame:
    """Profile rows per login region (NULL a region), split into men, women and others."""
    agg = users.groupBy("login_region").agg(
        F.count("*").alias("user_cnt"),
        F.count_if(F.col("gender") == 1).alias("men_cnt"),
        F.count_if(F.col("gender") == 2).alias("women_cnt"))
    return agg.select("login_region", "user_cnt", "men_cnt", "women_cnt",
                      (F.col("user_cnt") - F.col("men_cnt") - F.col("women_cnt")).alias("other_cnt"))


def user_age_histogram_by_city(users: DataFrame, as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Profile rows per (city id, age in years); NULLs form their own groups."""
    return (users.select("city_id", age_years("birth_date", as_of).alias("age"))
            .groupBy("city_id", "age").agg(F.count("*").alias("user_cnt")))


def registrations_by_month(users: DataFrame) -> DataFrame:
    """Registrations per UTC calendar month, rows and distinct users, after the report date too.

    The distinct count is planned by Spark as a two-level aggregate keyed on
    (month, user), so a busy month is spread over many tasks.
    """
    month = F.trunc(millis_to_utc_date("create_date"), "month")
    return (users.where(F.col("create_date").isNotNull())
            .select(month.alias("reg_month"), "user_id")
            .groupBy("reg_month")
            .agg(F.count("*").alias("user_cnt"),
                 F.count_distinct("user_id").alias("distinct_user_cnt")))


def age_band_gender_rollup(users: DataFrame, as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Profile rows by ten-year age band and gender, with band subtotals and a grand total.

    One ``rollup`` computes all three levels in one aggregation; ``grouping_id``
    tells a subtotal's NULL from a NULL band or gender in the data.
    """
    bands = users.select(age_band(age_years("birth_date", as_of)).alias("age_band"), "gender")
    rolled = (bands.rollup("age_band", "gender")
              .agg(F.count("*").alias("user_cnt"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "band_gender")
             .when(F.col("gid") == 1, "band").otherwise("all"))
    return rolled.select(level.alias("grouping_level"), "age_band", "gender", "user_cnt")


def top_cities_by_users(users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` social-network cities with the most profile rows, ties at the edge kept."""
    counts = (users.where(F.col("city_id").isNotNull())
              .groupBy("city_id").agg(F.count("*").alias("user_cnt")))
    return top_k_with_ties(counts, "user_cnt", k, "user_rank")


def distinct_user_profiles(users: DataFrame) -> DataFrame:
    """Profile rows with exact repeats removed (NULLs equal); differing versions of a user stay.

    Repeats are dropped by a partial aggregate, so a row copied many times is
    collapsed inside each task before the shuffle.
    """
    return users.distinct()


def duplicate_user_ids(users: DataFrame) -> DataFrame:
    """User ids with two or more profile rows: rows, distinct rows and distinct cities.

    Exact repeats are collapsed first (one row per distinct profile with its
    multiplicity), then grouped per user.
    """
    cols = users.columns
    distinct_rows = (users.where(F.col("user_id").isNotNull())
                     .groupBy(*cols).agg(F.count("*").alias("c")))
    per_user = distinct_rows.groupBy("user_id").agg(
        F.sum("c").alias("row_cnt"),
        F.count("*").alias("distinct_row_cnt"),
        F.count_distinct("city_id").alias("city_cnt"))
    return per_user.where(F.col("row_cnt") >= 2).select(
        "user_id", F.col("row_cnt").cast("long"), "distinct_row_cnt", "city_cnt")


def unmapped_user_cities(users: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Profile city ids missing from the crosswalk, with the number of profile rows each."""
    known = sized_broadcast(crosswalk.where(F.col("ok_city_id").isNotNull())
                            .select(F.col("ok_city_id").alias("city_id")).distinct())
    return (users.where(F.col("city_id").isNotNull())
            .join(known, "city_id", "left_anti")
            .groupBy("city_id").agg(F.count("*").alias("user_cnt")))


def users_with_survey_city(users: DataFrame, crosswalk: DataFrame, city: DataFrame) -> DataFrame:
    """Every profile row with the survey city id and name reached through the crosswalk.

    Unmatched rows keep one row with NULLs; repeated crosswalk or city rows
    multiply rows.  Both dimensions are broadcast after a size check, so the
    profile table is streamed once without a shuffle.
    """
    cw = sized_broadcast(crosswalk.where(F.col("ok_city_id").isNotNull()))
    names = sized_broadcast(city.where(F.col("city_id").isNotNull())
                            .select(F.col("city_id").alias("rs_city_id"), "city_name"))
    return (users.select("user_id", F.col("city_id").alias("ok_city_id"))
            .join(cw, "ok_city_id", "left")
            .join(names, "rs_city_id", "left")
            .select("user_id", "ok_city_id", "rs_city_id", "city_name"))


def country_names(countries: DataFrame, empty_as_null: bool = True) -> DataFrame:
    """One clean name per non-NULL country id: the least trimmed name, and the number of names.

    Names lose surrounding white space; with ``empty_as_null`` an empty result
    counts as no name.  String order is code-point order.
    """
    name = strip_space("country_name")
    if empty_as_null:
        name = F.when(name != "", name)
    return (countries.where(F.col("country_id").isNotNull())
            .select("country_id", name.alias("name"))
            .groupBy("country_id")
            .agg(F.min("name").alias("country_name"),
                 F.count_distinct("name").alias("name_cnt")))


def users_by_country(users: DataFrame, countries: DataFrame) -> DataFrame:
    """Profile rows per country id (NULL included), with the country's clean name."""
    counts = users.groupBy("country_id").agg(F.count("*").alias("user_cnt"))
    names = sized_broadcast(country_names(countries, empty_as_null=False)
                            .select("country_id", "country_name"))
    return counts.join(names, "country_id", "left").select("country_id", "country_name", "user_cnt")


def merge_profiles(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a profile snapshot into a stored one: one current row per non-NULL user id.

    A user's row from ``updates`` replaces the stored one; within one side the
    row with the latest ``create_date`` wins, and remaining ties go to the
    greatest of the other columns, so the result does not depend on row order.
    The choice is a grouped ``max`` over a struct, combined map-side, so a user
    with many versions never gathers them in one place.
    """
    cols = [c for c in users_columns() if c != "user_id"]
    tagged = (stored.select(F.lit(0).alias("_side"), *users_columns())
              .unionByName(updates.select(F.lit(1).alias("_side"), *users_columns())))
    best = (tagged.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max(F.struct("_side", "create_date", *[c for c in cols if c != "create_date"]))
                 .alias("_row")))
    return best.select("user_id", *[F.col(f"_row.{c}").alias(c) for c in cols]) \
        .select(*users_columns())


def users_columns() -> list[str]:
    """Profile columns in table order."""
    return ["user_id", "create_date", "birth_date", "gender", "country_id", "city_id", "login_region"]


def city_users_and_prices(city_profile: DataFrame, basket: DataFrame) -> DataFrame:
    """Per survey city: its user profile summary beside its watchlist basket cost."""
    return (city_profile.select("city_id", "user_cnt", "age_avg", "men_share", "women_share")
            .join(basket.select("city_id", "priced_cnt", "basket_cost"), "city_id", "left"))
