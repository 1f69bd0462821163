"""Loading the input tables with their declared schemas.

Tables are read from Parquet (``<base>/<name>.parquet``) or from the delivered
delimited text files.  Either way the columns are cast to the declared types so
that every operator sees one schema.  Reads are lazy: column pruning and filters
reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.lines import text_fields, typed_fields
from citylens.sources.schemas import SCHEMAS, SEPARATORS


def conform(df: DataFrame, name: str, *also: Column) -> DataFrame:
    """Select and cast ``df``'s columns to the declared schema of table ``name``, followed by ``also``."""
    schema = SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *also)


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir/name.parquet`` with its declared schema."""
    return conform(spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet"), name)


def read_delimited(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a delivered headerless text file (or folder of part files) of table ``name``.

    Columns are bound by position.  Parsing is permissive: a field that does not
    parse as its type (``12,5`` for a price, an empty field, an overflow) becomes
    NULL, extra fields are ignored and missing trailing fields are NULL.
    """
    return (spark.read
            .schema(SCHEMAS[name])
            .option("sep", SEPARATORS[name])
            .option("header", "false")
            .option("mode", "PERMISSIVE")
            .option("encoding", "UTF-8")
            .csv(path))


@dataclass(frozen=True)
class Tables:
    """The input tables of one run, as DataFrames."""

    price: DataFrame
    watchlist: DataFrame
    city: DataFrame
    product: DataFrame
    crosswalk: DataFrame
    users: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "Tables":
        """The tables stored as ``<base_dir>/<name>.parquet``."""
        return cls(
            price=load_table(spark, base_dir, "price"),
            watchlist=load_table(spark, base_dir, "products_for_stat"),
            city=load_table(spark, base_dir, "city"),
            product=load_table(spark, base_dir, "product"),
            crosswalk=load_table(spark, base_dir, "rs_city"),
            users=load_table(spark, base_dir, "demography"),
        )

    @classmethod
    def from_delimited(cls, spark: SparkSession, paths: dict[str, str]) -> "Tables":
        """The tables from delivered text files, ``paths`` keyed by table name.

        Keys: ``price``, ``products_for_stat``, ``city``, ``product``, ``rs_city``
        and ``demography``; each path is a file or a folder of part files.
        """
        def r(name: str) -> DataFrame:
            return read_delimited(spark, paths[name], name)
        return cls(price=scan_prices(spark, paths["price"]), watchlist=r("products_for_stat"), city=r("city"),
                   product=r("product"), crosswalk=r("rs_city"), users=r("demography"))


def scan_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated watchlist of product ids to report on."""
    return read_delimited(spark, path, "products_for_stat")


def scan_prices(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """';'-separated price observations ``city_id;product_id;price`` from files or all files below a folder.

    A field that is missing or no number is NULL and the line's other fields still
    count.  A byte-order mark that opens a line is dropped, and so are further fields.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(text_fields("value").alias("fields")).select(*typed_fields("fields"))


def scan_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated crosswalk ``ok_city_id, rs_city_id`` between the two city-id spaces."""
    return read_delimited(spark, path, "rs_city")


def scan_cities(spark: SparkSession, path: str) -> DataFrame:
    """';'-separated survey city names ``city_name;city_id``."""
    return read_delimited(spark, path, "city")


def scan_users(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated user profiles."""
    return read_delimited(spark, path, "demography")


def scan_products(spark: SparkSession, path: str) -> DataFrame:
    """';'-separated product names ``product_name;product_id``."""
    return read_delimited(spark, path, "product")


def scan_countries(spark: SparkSession, path: str) -> DataFrame:
    """','-separated country names ``country_id,country_name``."""
    return read_delimited(spark, path, "countries")
