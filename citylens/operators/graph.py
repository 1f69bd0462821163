"""Connected components of graphs whose edges are a DataFrame.

Each round links every node's neighbours to the least of them, first among the
larger neighbours and then among the smaller ones.  That halves the length of
chains, so the number of rounds grows with the logarithm of the longest chain.
Least neighbours are grouped minimums, combined inside each task.  They are joined
back to all neighbours of a node; where a node has very many, adaptive execution
splits them over several tasks (``spark.sql.adaptive.skewJoin.enabled``).  The edges are checkpointed after each
round, which cuts lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# DuckDB SQL of the crosswalk components, for the tests: the transitive
# closure of "same component" between the two sides (fine for a dimension).
CITY_ID_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT ok_city_id AS ok, rs_city_id AS rs FROM rs_city
  WHERE ok_city_id IS NOT NULL AND rs_city_id IS NOT NULL
),
reach(ok, rs) AS (
  SELECT ok, rs FROM e
  UNION
  SELECT r.ok, e2.rs FROM reach r JOIN e e1 ON e1.rs = r.rs JOIN e e2 ON e2.ok = e1.ok
),
ok_comp AS (SELECT ok, min(rs) AS component_id FROM reach GROUP BY ok),
rs_comp AS (SELECT r.rs, min(o.component_id) AS component_id
            FROM reach r JOIN ok_comp o ON o.ok = r.ok GROUP BY r.rs)
SELECT 'ok' AS side, ok AS id, component_id FROM ok_comp
UNION ALL
SELECT 'rs', rs, component_id FROM rs_comp
"""


def component_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has an edge: ``id`` and ``component_id``, the least id in it.

    ``edges`` links ids of one orderable type; their direction does not matter.
    Edges with a NULL end add nothing.
    """
    e = (edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
         .where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct().checkpoint())
    state = None
    while True:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where(F.col("v") >= F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # A node without a smaller neighbour is the least of its own.
        larger = larger.where(F.col("u") != F.col("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        e = smaller.where(F.col("u") != F.col("v")).distinct().checkpoint()
        before, state = state, tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            break
    return e.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        e.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Component label of every node of a bipartite graph, as the least ``right`` id reachable.

    ``edges`` holds ``(left, right)`` pairs with both ids non-NULL; repeats add
    nothing.  Returns ``(left labels, right labels)`` with columns
    ``(left, component_id)`` and ``(right, component_id)``.
    """
    def node(side: int, column: str) -> Column:
        return F.struct(F.lit(side).alias("side"), F.col(column).cast("long").alias("id"))

    # Right ids sort before left ones, so the least node of a component is its least right id.
    labels = component_labels(edges.select(node(1, left).alias("a"), node(0, right).alias("b")), "a", "b").checkpoint()

    def of(side: int, column: str) -> DataFrame:
        return labels.where(F.col("id.side") == side).select(F.col("id.id").alias(column),
                                                             F.col("component_id.id").alias("component_id"))

    return of(1, left), of(0, right)


def city_id_components(crosswalk: DataFrame) -> DataFrame:
    """Social-network and survey city ids linked by the crosswalk, grouped into components.

    One row per node: ``side`` ('ok' or 'rs'), ``id``, and ``component_id``, the
    least survey id reachable from it.
    """
    edges = crosswalk.where(F.col("ok_city_id").isNotNull() & F.col("rs_city_id").isNotNull())
    ok, rs = bipartite_components(edges, "ok_city_id", "rs_city_id")
    return (ok.select(F.lit("ok").alias("side"), F.col("ok_city_id").alias("id"), "component_id")
            .unionByName(rs.select(F.lit("rs").alias("side"), F.col("rs_city_id").alias("id"),
                                   "component_id")))
