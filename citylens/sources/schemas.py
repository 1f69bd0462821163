"""Declared schemas of every input table and report.

Columns are bound by position when reading delimited text, so the order here is
the file order.  Every field is nullable and no key is enforced.
"""

from pyspark.sql import types as T

WATCHLIST = T.StructType([T.StructField("product_id", T.LongType())])

PRICE = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
])

CITY = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

PRODUCT = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("product_id", T.LongType()),
])

CROSSWALK = T.StructType([
    T.StructField("ok_city_id", T.LongType()),
    T.StructField("rs_city_id", T.LongType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("create_date", T.LongType()),
    T.StructField("birth_date", T.LongType()),
    T.StructField("gender", T.ByteType()),
    T.StructField("country_id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("login_region", T.ShortType()),
])

COUNTRY = T.StructType([
    T.StructField("country_id", T.LongType()),
    T.StructField("country_name", T.StringType()),
])

PRICE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

PRICE_STAT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("price_avg", T.DoubleType()),
])

CITY_DEMOGRAPHY = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("user_cnt", T.LongType()),
    T.StructField("age_avg", T.DoubleType()),
    T.StructField("men_cnt", T.LongType()),
    T.StructField("women_cnt", T.LongType()),
    T.StructField("men_share", T.DoubleType()),
    T.StructField("women_share", T.DoubleType()),
])

PRODUCT_STAT = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("cheapest_product_name", T.StringType()),
    T.StructField("most_expensive_product_name", T.StringType()),
    T.StructField("price_difference", T.DoubleType()),
])

# Table name -> schema.  The names are the ones the tables carry on disk.
SCHEMAS = {
    "products_for_stat": WATCHLIST,
    "price": PRICE,
    "city": CITY,
    "product": PRODUCT,
    "rs_city": CROSSWALK,
    "demography": USERS,
    "countries": COUNTRY,
    "price_lines": PRICE_LINES,
}

REPORT_SCHEMAS = {
    "price_stat": PRICE_STAT,
    "ok_dem": CITY_DEMOGRAPHY,
    "product_stat": PRODUCT_STAT,
}

# Field separators of the delivered text files: watchlist, crosswalk and
# profiles are tab separated, the survey files use ';', countries use ','.
SEPARATORS = {
    "products_for_stat": "\t",
    "price": ";",
    "city": ";",
    "product": ";",
    "rs_city": "\t",
    "demography": "\t",
    "countries": ",",
}
