"""City price level from all observations: ``log(price) = a_product + b_city``, least squares.

The fit separates a city's price level from its product mix.  It only depends
on the per-(city, product) observation counts ``n`` and sums of log prices
``s``, so the price table is reduced once to that cell table and every later
step works on cells.

Eliminating the product effects leaves the city system ``M b = r`` with

    M v = n_c * v_c - sum_p n_pc * (sum_c' n_pc' v_c') / n_p
    r_c = S_c - sum_p n_pc * S_p / n_p

``M`` is symmetric positive semi-definite with the constant vector as its null
space on a connected component, and ``r`` is orthogonal to it, so a
Jacobi-preconditioned conjugate gradient started at zero converges to the
least-squares solution; ``b`` is then centred to mean zero.  Each iteration is
two grouped aggregates over the cells plus two scalar reductions; per-city
vectors stay in DataFrames (checkpointed each iteration) and only scalars
reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.numeric import finite
from citylens.operators.graph import bipartite_components


def price_cells(price: DataFrame) -> DataFrame:
    """Per (city, product): observations ``n`` and sum of log prices ``s`` over positive finite prices."""
    p = finite("price")
    obs = price.where(F.col("city_id").isNotNull() & F.col("product_id").isNotNull() & (p > 0))
    return (obs.groupBy("city_id", "product_id")
            .agg(F.count("*").alias("n"), F.sum(F.log(p)).alias("s")))


def largest_component(cells: DataFrame, tie: str = "city_id") -> DataFrame:
    """The cells of the connected part of the city-product graph holding the most observations.

    Ties between equally large parts go to the one with the least ``tie``.
    """
    _, cities = bipartite_components(cells, "product_id", "city_id")
    labelled = cells.join(cities, "city_id")
    sizes = labelled.groupBy("component_id").agg(F.sum("n").alias("obs"), F.min(tie).alias("least"))
    best = sizes.orderBy(F.col("obs").desc(), F.col("least")).limit(1) \
        .select("component_id").scalar()
    return labelled.where(F.col("component_id") == best).drop("component_id")


def _matvec(cells: DataFrame, products: DataFrame, cities: DataFrame, v: DataFrame) -> DataFrame:
    """``(city_id, mv)`` = M v for ``v`` given as ``(city_id, v)``."""
    t = (cells.join(v, "city_id")
         .groupBy("product_id").agg(F.sum(F.col("n") * F.col("v")).alias("nv"))
         .join(products, "product_id")
         .select("product_id", (F.col("nv") / F.col("n_p")).alias("t")))
    u = (cells.join(t, "product_id")
         .groupBy("city_id").agg(F.sum(F.col("n") * F.col("t")).alias("u")))
    return (cities.join(v, "city_id").join(u, "city_id", "left")
            .select("city_id", (F.col("n_c") * F.col("v") - F.coalesce("u", F.lit(0.0))).alias("mv")))


def fit_city_levels(cells: DataFrame, tol: float = 1e-12, max_iter: int = 1000) -> DataFrame:
    """Least-squares city effects ``(city_id, b, obs_cnt)`` on connected ``cells``, centred to mean 0."""
    cells = cells.select("city_id", "product_id", F.col("n").cast("double").alias("n"), "s").checkpoint()
    products = cells.groupBy("product_id").agg(F.sum("n").alias("n_p"), F.sum("s").alias("s_p"))
    p_stats = products.select("product_id", (F.col("s_p") / F.col("n_p")).alias("mean_p"),
                              (F.lit(1.0) / F.col("n_p")).alias("inv_np"))
    per_city = (cells.join(p_stats, "product_id")
                .groupBy("city_id")
                .agg(F.sum("n").alias("n_c"), F.sum("s").alias("s_c"),
                     F.sum(F.col("n") * F.col("mean_p")).alias("pull"),
                     F.sum(F.col("n") * F.col("n") * F.col("inv_np")).alias("self")))
    cities = per_city.select("city_id", "n_c").checkpoint()
    products = products.select("product_id", "n_p")
    diag = F.greatest(F.col("n_c") - F.col("self"), F.lit(1e-300))
    state = per_city.select(
        "city_id", F.lit(0.0).alias("x"), (F.col("s_c") - F.col("pull")).alias("r"),
        diag.alias("d")).withColumn("p", F.col("r") / F.col("d")).checkpoint()
    start = state.agg(F.sum(F.col("r") * F.col("r") / F.col("d")).alias("rz"),
                      F.sum(F.col("r") * F.col("r")).alias("rr")).first()
    rz, rr0 = start["rz"] or 0.0, start["rr"] or 0.0
    rr = rr0
    for _ in range(max_iter):
        if rr <= (tol ** 2) * rr0 or rr0 == 0.0:
            break
        q = _matvec(cells, products, cities, state.select("city_id", F.col("p").alias("v")))
        step = state.join(q, "city_id")
        pq = step.agg(F.sum(F.col("p") * F.col("mv")).alias("pq")).first()["pq"]
        if not pq or pq <= 0 or math.isnan(pq):
            break
        alpha = rz / pq
        state = step.select("city_id", (F.col("x") + alpha * F.col("p")).alias("x"),
                            (F.col("r") - alpha * F.col("mv")).alias("r"), "p", "d").checkpoint()
        sums = state.agg(F.sum(F.col("r") * F.col("r") / F.col("d")).alias("rz"),
                         F.sum(F.col("r") * F.col("r")).alias("rr")).first()
        rz_new, rr = sums["rz"], sums["rr"]
        beta = rz_new / rz if rz else 0.0
        rz = rz_new
        state = state.select("city_id", "x", "r", "d",
                             (F.col("r") / F.col("d") + beta * F.col("p")).alias("p"))
    if rr > max(tol, 1e-8) ** 2 * rr0:
        raise RuntimeError(f"the fit of city price levels did not converge within {max_iter} steps")
    centred = state.select("city_id", "x").checkpoint()
    mean_b = centred.agg(F.avg("x")).scalar()
    return (centred.join(cities, "city_id")
            .select("city_id", (F.col("x") - mean_b).alias("b"), F.col("n_c").cast("long").alias("obs_cnt")))


def city_price_index(price: DataFrame) -> DataFrame:
    """Price level per survey city: ``exp(b_city)`` of the two-way fit, with its observations.

    Only cities of the largest connected part of the city-product graph get a
    level, since levels of disconnected parts are not comparable.
    """
    cells = largest_component(price_cells(price))
    return fit_city_levels(cells).select("city_id", F.exp("b").alias("price_index"), "obs_cnt")


def price_level_correlation_with_age(city_ages: DataFrame, index: DataFrame) -> DataFrame:
    """Pearson correlation of city mean age with ``log(price_index)``, with the number of cities.

    NULL when fewer than two cities have both, or when either variance is 0.
    """
    both = (city_ages.join(index, "city_id")
            .where(F.col("age_avg").isNotNull() & F.col("price_index").isNotNull())
            .select(F.col("age_avg").cast("double").alias("x"), F.log("price_index").alias("y")))
    agg = both.agg(F.count("*").alias("city_cnt"), F.covar_samp("x", "y").alias("cov"),
                   F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"))
    ok = (F.col("city_cnt") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    corr = F.try_divide(F.col("cov"), F.sqrt(F.col("vx") * F.col("vy")))
    return agg.select("city_cnt", F.when(ok, corr).alias("correlation"))
