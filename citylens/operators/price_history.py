"""Prices over time, from the delivery dates in the file names of raw price lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.functions.lines import file_date, is_valid_line, parsed_columns
from citylens.functions.numeric import as_decimal
from citylens.functions.people import millis_to_utc_date
from citylens.operators.asof import asof_join
from citylens.operators.joins import sized_broadcast
from citylens.operators.price_index import fit_city_levels, largest_component
from citylens.operators.price_lines import LINE_CHECK_SQL
from citylens.sources.updates import finished_updates, read_latest, read_updates, write_update

DATED_PRICES_SQL = f"""
SELECT line_id, TRY_CAST(trim(parts[1], ' ') AS BIGINT) AS city_id, TRY_CAST(trim(parts[2], ' ') AS BIGINT) AS product_id,
       TRY_CAST(trim(parts[3], ' ') AS DOUBLE) AS price,
       try_strptime(regexp_extract(file_name, 'rs_price_([0-9]{{8}})', 1), '%Y%m%d')::DATE AS delivery_date
FROM ({LINE_CHECK_SQL}) WHERE valid AND delivery_date IS NOT NULL
"""

PRICE_HISTORY_SQL = f"""
WITH d AS (SELECT city_id, product_id, delivery_date, arg_max(price, line_id) AS price FROM ({DATED_PRICES_SQL}) GROUP BY 1, 2, 3),
c AS (SELECT *, price IS DISTINCT FROM lag(price) OVER w AS changed FROM d
      WINDOW w AS (PARTITION BY city_id, product_id ORDER BY delivery_date)),
r AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY city_id, product_id ORDER BY delivery_date) AS run FROM c),
p AS (SELECT city_id, product_id, min(delivery_date) AS valid_from, any_value(price) AS price, count(*)::BIGINT AS delivery_cnt
      FROM r GROUP BY city_id, product_id, run)
SELECT city_id, product_id, valid_from,
       (lead(valid_from) OVER (PARTITION BY city_id, product_id ORDER BY valid_from) - 1)::DATE AS valid_to, price, delivery_cnt
FROM p
"""

WATCHLIST_INFLATION_SQL = f"""
WITH m AS (SELECT date_trunc('month', delivery_date)::DATE AS month, city_id, product_id, avg(ln(price)) AS level
           FROM ({DATED_PRICES_SQL}) WHERE price > 0 AND product_id IN (SELECT product_id FROM products_for_stat) GROUP BY 1, 2, 3),
o AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM m)),
c AS (SELECT o.month, count(b.level)::BIGINT AS matched_cnt, exp(avg(m.level - b.level)) AS price_change
      FROM o JOIN m USING (month)
      LEFT JOIN m b ON b.month = o.before AND b.city_id = m.city_id AND b.product_id = m.product_id GROUP BY 1)
SELECT month, matched_cnt, price_change,
       100 * exp(sum(coalesce(ln(price_change), 0)) OVER (ORDER BY month)) AS price_index
FROM c
"""

PRICE_DURATION_CURVE_SQL = f"""
WITH p AS ({PRICE_HISTORY_SQL}),
d AS (SELECT product_id, valid_to IS NOT NULL AS ended,
             coalesce(valid_to - valid_from + 1, (SELECT max(delivery_date) FROM ({DATED_PRICES_SQL})) - valid_from)::INT AS days FROM p),
e AS (SELECT product_id, days, count(*)::BIGINT AS ended_cnt FROM d WHERE ended GROUP BY 1, 2),
r AS (SELECT e.*, (SELECT count(*) FROM d WHERE d.product_id = e.product_id AND d.days >= e.days)::BIGINT AS at_risk_cnt FROM e)
SELECT product_id, days, at_risk_cnt, ended_cnt,
       product(1 - ended_cnt / at_risk_cnt) OVER (PARTITION BY product_id ORDER BY days) AS share_lasting
FROM r
"""

BASKET_COST_AT_REGISTRATION_SQL = f"""
WITH p AS (SELECT * FROM ({PRICE_HISTORY_SQL}) WHERE product_id IN (SELECT product_id FROM products_for_stat)),
m AS (SELECT DISTINCT ok_city_id, rs_city_id FROM rs_city WHERE rs_city_id IS NOT NULL),
u AS (SELECT row_number() OVER () AS i, user_id, create_date, rs_city_id,
             (DATE '1970-01-01' + CAST(floor(create_date / 86400000) AS INT)) AS day
      FROM demography LEFT JOIN m ON ok_city_id = city_id)
SELECT any_value(user_id) AS user_id, any_value(create_date) AS create_date, any_value(rs_city_id) AS city_id,
       count(price)::BIGINT AS priced_cnt, sum(price) AS basket_cost
FROM u LEFT JOIN p ON p.city_id = rs_city_id AND valid_from <= day AND (valid_to IS NULL OR day <= valid_to) GROUP BY i
"""

# Parts of the history that are rewritten on their own.
BUCKETS = 32

_PERIODS = "city_id BIGINT, product_id BIGINT, valid_from DATE, valid_to DATE, price DOUBLE, delivery_cnt BIGINT"
_DAILY = "city_id BIGINT, product_id BIGINT, delivery_date DATE, line_id BIGINT, price DOUBLE"


def dated_prices(lines: DataFrame) -> DataFrame:
    """Valid lines with the date of their delivery; lines of files without a date are left out."""
    return (lines.where(is_valid_line("line"))
            .select("line_id", *parsed_columns("line"), file_date("file_name").alias("delivery_date"))
            .where(F.col("delivery_date").isNotNull()))


def last_of_day(prices: DataFrame) -> DataFrame:
    """The line with the greatest id of each city, product and delivery date."""
    last = F.max(F.struct("line_id", "price")).alias("last")
    return prices.groupBy("city_id", "product_id", "delivery_date").agg(last).select(
        "city_id", "product_id", "delivery_date", "last.line_id", "last.price")


def price_periods(prices: DataFrame) -> DataFrame:
    """Periods in which a product's price in a city held: from a delivery to the day before the next other price.

    Windows run over one row per delivery date of a city and product, however
    many lines were delivered.  ``valid_to`` of the last period is NULL.
    """
    pair = ["city_id", "product_id"]
    by_date = Window.partitionBy(*pair).orderBy("delivery_date")
    changed = F.when(F.lag("price").over(by_date) == F.col("price"), 0).otherwise(1)
    runs = (last_of_day(prices).withColumn("changed", changed)
            .withColumn("run", F.sum("changed").over(by_date))
            .groupBy(*pair, "run").agg(F.min("delivery_date").alias("valid_from"), F.min("price").alias("price"),
                                       F.count("*").alias("delivery_cnt")))
    following = F.lead("valid_from").over(Window.partitionBy(*pair).orderBy("valid_from"))
    return runs.select(*pair, "valid_from", F.date_sub(following, 1).alias("valid_to"), "price", "delivery_cnt")


def update_price_history(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Take a delivery into the price history under ``store_dir`` and return all periods.

    ``store_dir/daily`` collects one price per city, product, date and delivery.  The
    periods follow from it by buckets of cities and products, and only the buckets
    that a delivery touches are read and written again.  So a late delivery corrects
    earlier periods, and one applied twice changes nothing.  An update that was
    stopped is made up for by the next one; until then readers see the state before.
    """
    daily, periods = f"{store_dir}/daily", f"{store_dir}/periods"
    bucket = F.pmod(F.xxhash64("city_id", "product_id"), F.lit(BUCKETS)).cast("int")
    name = write_update(last_of_day(dated_prices(lines)).withColumn("bucket", bucket), daily, "bucket")
    prices = read_updates(spark, daily, f"{_DAILY}, bucket INT")
    # The periods have the name of the last delivery in them: after a stop there are later ones.
    done = finished_updates(spark, periods)
    new = prices.where(F.col("update") > done[-1]) if done else prices
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    found = price_periods(prices.where(F.col("bucket").isin(touched))).withColumn("bucket", bucket)
    write_update(found, periods, "bucket", name)
    return read_price_history(spark, store_dir)


def read_price_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """The periods as of the last finished update."""
    return read_latest(spark, f"{store_dir}/periods", f"{_PERIODS}, bucket INT", "bucket").drop("bucket")


def price_duration_curve(periods: DataFrame, last_date: Column) -> DataFrame:
    """How long prices last: for each product the share of prices still the same after a number of days.

    A period that has not ended by ``last_date``, the date of the latest delivery,
    counts as long as it is known to have lasted (Kaplan-Meier estimate).  There is
    a row for each number of days after which a price of the product changed.  The
    windows hold one row per product and number of days.
    """
    ended = F.col("valid_to").isNotNull()
    days = F.when(ended, F.datediff("valid_to", "valid_from") + 1).otherwise(F.datediff(last_date, F.col("valid_from")))
    by_days = periods.groupBy("product_id", days.alias("days")).agg(F.count("*").alias("n"), F.count_if(ended).alias("ended_cnt"))
    longer = Window.partitionBy("product_id").orderBy(F.desc("days"))
    shorter = Window.partitionBy("product_id").orderBy("days")
    at_risk = by_days.withColumn("at_risk_cnt", F.sum("n").over(longer)).where("ended_cnt > 0")
    # A product of shares, of which the last may be 0.
    share = F.exp(F.sum(F.when(F.col("ended_cnt") < F.col("at_risk_cnt"), F.log1p(-F.col("ended_cnt") / F.col("at_risk_cnt")))
                        .otherwise(float("-inf"))).over(shorter))
    return at_risk.select("product_id", "days", "at_risk_cnt", "ended_cnt", share.alias("share_lasting"))


def basket_by_day(periods: DataFrame, watchlist: DataFrame) -> DataFrame:
    """What the watchlist costs in each city from each day on which a price of it changes: ``priced_cnt``, ``basket_cost``.

    Only changes are added up, so the running sums take one row per city and day.
    """
    wanted = sized_broadcast(watchlist.where(F.col("product_id").isNotNull()).select("product_id").distinct())
    price = as_decimal("price")
    before = F.lag(price).over(Window.partitionBy("city_id", "product_id").orderBy("valid_from"))
    changes = (periods.join(wanted, "product_id", "left_semi").withColumn("before", before)
               .groupBy("city_id", F.col("valid_from").alias("day"))
               .agg(F.count_if(F.col("before").isNull()).alias("added"), F.sum(price - F.coalesce("before", F.lit(0))).alias("change")))
    so_far = Window.partitionBy("city_id").orderBy("day")
    return changes.select("city_id", "day", F.sum("added").over(so_far).alias("priced_cnt"),
                          F.sum("change").over(so_far).cast("double").alias("basket_cost"))


def basket_cost_at_registration(periods: DataFrame, watchlist: DataFrame, crosswalk: DataFrame, users: DataFrame) -> DataFrame:
    """Each profile row and survey city of its user with what the watchlist cost there on the day of registration."""
    cities = sized_broadcast(crosswalk.where("rs_city_id IS NOT NULL").select(F.col("ok_city_id"), F.col("rs_city_id")).distinct())
    registered = (users.select("user_id", "create_date", F.col("city_id").alias("ok_city_id")).join(cities, "ok_city_id", "left")
                  .select("user_id", "create_date", F.col("rs_city_id").alias("city_id"), millis_to_utc_date("create_date").alias("day")))
    return asof_join(registered, basket_by_day(periods, watchlist), "city_id", "day").select(
        "user_id", "create_date", "city_id", F.coalesce(F.col("last.priced_cnt"), F.lit(0)).alias("priced_cnt"), "last.basket_cost")


def watchlist_inflation(lines: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Monthly price change of the watchlist over the same products in the same cities, chained into an index.

    A pair's price in a month is the geometric mean of its prices above 0.  The
    index is 100 in the first month and stays where no pair was priced in both months.
    """
    wanted = sized_broadcast(watchlist.where(F.col("product_id").isNotNull()).select("product_id").distinct())
    monthly = (dated_prices(lines).where("price > 0").join(wanted, "product_id", "left_semi")
               .groupBy(F.trunc("delivery_date", "month").alias("month"), "city_id", "product_id")
               .agg(F.avg(F.log("price")).alias("level")).checkpoint())
    # These windows hold one row per month.
    by_month = Window.orderBy("month")
    months = monthly.select("month").distinct().withColumn("before", F.lag("month").over(by_month))
    earlier = monthly.select(F.col("month").alias("before"), "city_id", "product_id", F.col("level").alias("level_before"))
    changes = (monthly.join(months, "month").join(earlier, ["before", "city_id", "product_id"], "left")
               .groupBy("month").agg(F.count("level_before").alias("matched_cnt"),
                                     F.avg(F.col("level") - F.col("level_before")).alias("change")))
    return changes.select("month", "matched_cnt", F.exp("change").alias("price_change"),
                          (100 * F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(by_month))).alias("price_index"))


def city_price_index_by_month(lines: DataFrame) -> DataFrame:
    """Price level of each survey city and month, apart from which products were observed.

    The fit is that of the city price index, with a city's month in place of the
    city, over the connected part with the most observations.
    """
    cells = (dated_prices(lines).where("price > 0")
             .groupBy(F.col("city_id").alias("city"), F.trunc("delivery_date", "month").alias("month"), "product_id")
             .agg(F.count("*").alias("n"), F.sum(F.log("price")).alias("s")).checkpoint())
    places = (cells.select("city", "month").distinct()
              .withColumn("city_id", F.monotonically_increasing_id()).checkpoint())
    kept = largest_component(cells.join(places, ["city", "month"]).select("city_id", "product_id", "n", "s"), "product_id")
    return (fit_city_levels(kept).join(places, "city_id")
            .select(F.col("city").alias("city_id"), "month", F.exp("b").alias("price_index"), "obs_cnt"))
