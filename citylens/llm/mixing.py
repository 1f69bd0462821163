"""Mixing of document sources to target weights by systematic sampling.

Every document of a source is expected to appear ``target / source size`` times.
The documents of a source are laid end to end with these expected copies as
lengths; a document is emitted once for each point of a unit grid with one
random offset that falls on it.  Laid out in order of size, the sample's words
stay within about one document of the target.  Where documents are few that is
still much, so each source draws several offsets and keeps the one that comes
nearest.

A source may hold most of the corpus, so no task orders a whole source: ranks
are counted inside (source, size class, hash bucket) cells, and a small table
of cell counts gives each cell its first rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.llm.columns import read_table, words

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
# Offsets that each source tries.
DRAWS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    the total size by weight.  No target exceeds ``max_copies`` times its source;
    what that cuts off is shared by the others.  With sources ordered by size per
    weight, those cut off come first, and the others share the rest evenly.
    """
    name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), F.pmod(F.row_number().over(name) - 1, F.lit(len(weights))) + 1)
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_copies))
    up = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("cap").over(up.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(up.rowsBetween(0, Window.unboundedFollowing)))
    levelled = ranked.withColumn("level", level)
    # The first source that its share does not fill sets the level for all after it.
    shared = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    return levelled.select("source", "source_size",
                           F.least(F.coalesce(shared["level"], F.lit(float("inf"))) * F.col("weight"), F.col("cap")).cast("double").alias("target"))


def crossed(offset: Column, each: Column, before: Column, n: Column) -> Column:
    """Grid points on the ``n`` documents of ``each`` expected copies that follow the first ``before``."""
    return F.floor(offset + each * (before + n)) - F.floor(offset + each * before)


def nearest_offsets(cells: DataFrame, seed: int) -> DataFrame:
    """For each source the offset, of ``DRAWS`` from a random one on, whose sample comes nearest its target.

    Documents of a cell differ by about two percent in size, so the counts and
    sizes of ``cells`` tell the size of a sample without another look at them.
    """
    drawn = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    offsets = [(drawn + i / DRAWS) % 1 for i in range(DRAWS)]
    taken = [F.sum(F.col("_words") / F.col("_n") * crossed(o, F.col("_each"), F.col("_start"), F.col("_n"))) for o in offsets]
    tried = cells.groupBy("source").agg(F.first("target").alias("target"), *[t.alias(f"_taken{i}") for i, t in enumerate(taken)])
    missed = [F.struct(F.abs(F.col(f"_taken{i}") - F.col("target")).alias("by"), o.alias("offset")) for i, o in enumerate(offsets)]
    return tried.select("source", F.array_min(F.array(*missed))["offset"].alias("_offset"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 1,
                buckets: int = 64) -> DataFrame:
    """``docs`` with the number of ``copies`` that the mix takes of each row (0 for none).

    ``docs`` has ``doc_id``, ``text`` and ``source``; adds ``size`` (words),
    ``source_size``, ``target`` and ``copies``, replacing columns of those names.
    Sources without a word have target 0 and give no copies.  Rows that repeat
    are documents of their own.  The same rows and seed give the same mix.
    """
    sized = docs.withColumn("size", F.size(words(F.col("text"))).cast("long"))
    cell = F.struct("source", F.floor(F.log2(F.col("size") + 1) * 32).alias("size_class"),
                    F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket"))
    cells = sized.groupBy(cell.alias("_cell")).agg(F.count("*").alias("_n"), F.sum("size").alias("size")).checkpoint()
    targets = source_targets(cells.select("_cell.source", "size"), weights, max_copies)
    earlier = Window.partitionBy("_cell.source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    laid_out = (cells.select("_cell", "_n", F.col("size").alias("_words"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
                .join(targets, F.col("_cell.source").eqNullSafe(F.col("source"))).withColumn("_each", each))
    offsets = nearest_offsets(laid_out, seed).withColumnRenamed("source", "_source")
    starts = (laid_out.join(offsets, F.col("source").eqNullSafe(F.col("_source")))
              .select("_cell", "_start", "_each", "_offset", "source_size", "target"))
    placed = (sized.drop("source_size", "target", "copies").withColumn("_cell", cell)
              .withColumn("_rank", F.row_number().over(Window.partitionBy("_cell").orderBy("size", "doc_id"))))
    copies = crossed(F.col("_offset"), F.col("_each"), F.col("_start") + F.col("_rank") - 1, F.lit(1))
    return (placed.join(starts, "_cell")
            .withColumn("copies", F.least(copies, F.lit(max_copies)).cast("int"))
            .drop("_cell", "_rank", "_start", "_each", "_offset"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix_sources``, each as often as the mix takes it."""
    return (mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("_copy", "size", "source_size", "target", "copies"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the standard mix takes of each document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return (mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                     (F.col("size") * F.col("copies")).alias("taken")))
