"""Catalogue entries whose names are nearly the same, by the pieces of three characters that they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.functions.text import canonical_name

# Every two ids are compared, which the job itself avoids.
SIMILAR_PRODUCT_NAMES_SQL = r"""
WITH n AS (
  SELECT DISTINCT product_id, lower(trim(regexp_replace(nfc_normalize(product_name), '\s+', ' ', 'g'))) AS name
  FROM product WHERE product_id IS NOT NULL AND product_name IS NOT NULL),
g AS (
  SELECT product_id, list_distinct([name[i:i + 2] FOR i IN range(1, greatest(length(name) - 1, 2))]) AS pieces
  FROM n WHERE name != ''),
p AS (
  SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, len(list_intersect(a.pieces, b.pieces)) AS common,
         len(a.pieces) + len(b.pieces) AS total
  FROM g a JOIN g b ON a.product_id < b.product_id)
SELECT product_id_a, product_id_b, max(common / (total - common)) AS similarity
FROM p WHERE 10 * common >= 7 * (total - common) GROUP BY 1, 2
"""


def name_pieces(name: Column) -> Column:
    """The distinct runs of three characters of a name; a shorter name is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(3))))


def similar_product_names(product: DataFrame, min_percent: int = 70) -> DataFrame:
    """Pairs of product ids with names of which at least ``min_percent`` of all pieces are common to both.

    Names are compared whatever their case, padding and Unicode form; an id with several
    names takes part with each, and the greatest similarity counts.  Rows without an id or
    a name are left out.

    A name is looked up only by its rarest pieces: two names that are similar enough
    have one of those in common, as they can differ in no more pieces than that.  Each
    pair is compared once, at the rarest piece that both look up, so that no pairs have to be
    made distinct.
    """
    names = (product.select("product_id", F.lower(canonical_name("product_name")).alias("name"))
             .where("product_id IS NOT NULL AND name IS NOT NULL").distinct().checkpoint())
    pieces = names.select("name").distinct().select("name", F.explode(name_pieces(F.col("name"))).alias("piece"))
    ranked = pieces.join(pieces.groupBy("piece").agg(F.count("*").alias("n")), "piece")
    size = F.size("pieces")
    needed = F.ceil(size * min_percent / 100).cast("int")
    sets = (ranked.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("n", "piece")))["piece"].alias("pieces"))
            .withColumn("rarest", F.slice("pieces", F.lit(1), size - needed + 1)).checkpoint())
    a, b = (sets.select(F.explode("rarest").alias("piece"), F.struct("name", "pieces", "rarest").alias(side)) for side in "ab")
    common = F.size(F.array_intersect("a.pieces", "b.pieces"))
    met = (a.join(b, "piece").where("a.name <= b.name")
           .where(F.size("a.pieces") * 100 >= F.size("b.pieces") * min_percent)
           .where(F.size("b.pieces") * 100 >= F.size("a.pieces") * min_percent)
           .where(F.col("piece") == F.get(F.array_intersect("a.rarest", "b.rarest"), F.lit(0)))
           .select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), common.alias("common"),
                   (F.size("a.pieces") + F.size("b.pieces") - common).alias("all"))
           .where(F.col("common") * 100 >= F.col("all") * min_percent))
    ids_a, ids_b = (names.select(F.col("product_id").alias(f"id_{s}"), F.col("name").alias(f"name_{s}")) for s in "ab")
    return (met.join(ids_a, "name_a").join(ids_b, "name_b").where("id_a != id_b")
            .groupBy(F.least("id_a", "id_b").alias("product_id_a"), F.greatest("id_a", "id_b").alias("product_id_b"))
            .agg(F.max(F.col("common") / F.col("all")).alias("similarity")))
