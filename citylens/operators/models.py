"""Learned models over prices and profiles, trained and applied with Spark.

* ``gender_classifier``: logistic regression (Spark ML) on age, registration
  year and one-hot region, city and country, for profiles without a gender.
* ``price_imputation``: a robust additive model of log prices -- a product's
  median plus a city offset (the median residual of the city) -- chosen
  against the product median alone on a validation split of the training rows.
* ``price_anomaly_scores``: the residual of the same model, scaled by the
  product's median absolute residual.
* ``city_price_clusters``: k-means over each city's watchlist price profile.

Medians come from ``percentile_approx`` sketches, which are built per task and
merged, so a product holding a third of all rows costs one sketch.  Every
random split takes an explicit seed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.functions.numeric import finite
from citylens.functions.people import REPORT_DATE, age_years
from citylens.operators.joins import sized_broadcast

MEDIAN_ACCURACY = 10_000


@dataclass(frozen=True)
class Evaluated:
    """A model's output with its held-out quality figures."""

    predictions: DataFrame
    metrics: dict


# ---------------------------------------------------------------- gender

def _profile_features(users: DataFrame, as_of: dt.date | str) -> DataFrame:
    age = age_years("birth_date", as_of)
    clean_age = F.when(age.between(0, 110), age)
    year = F.year(F.date_from_unix_date(F.floor(F.col("create_date") / 86_400_000).cast("int")))
    return users.select(
        "user_id", "gender",
        F.coalesce(clean_age, F.lit(-1)).cast("double").alias("age"),
        clean_age.isNull().cast("double").alias("age_missing"),
        F.coalesce(year, F.lit(0)).cast("double").alias("reg_year"),
        F.coalesce(F.col("login_region").cast("string"), F.lit("none")).alias("region_key"),
        F.coalesce(F.col("city_id").cast("string"), F.lit("none")).alias("city_key"),
        F.coalesce(F.col("country_id").cast("string"), F.lit("none")).alias("country_key"))


def gender_classifier(users: DataFrame, as_of: dt.date | str = REPORT_DATE,
                      seed: int = 7) -> Evaluated:
    """Predict gender (1 male, 2 female) for profile rows whose gender is NULL or another code.

    Trained on rows with gender 1 or 2; a random fifth of them is held out to
    report accuracy next to the share of the commoner gender in that fifth.
    Returns ``(user_id, predicted_gender, p_male)`` per unlabelled row,
    predicting 1 exactly when ``p_male >= 0.5``.
    """
    feats = _profile_features(users, as_of)
    labelled = (feats.where(F.col("gender").isin(1, 2))
                .withColumn("label", (F.col("gender") == 1).cast("double")))
    train, held = labelled.randomSplit([0.8, 0.2], seed)
    keys = ["region_key", "city_key", "country_key"]
    stages = [StringIndexer(inputCol=k, outputCol=f"{k}_ix", handleInvalid="keep") for k in keys]
    stages.append(OneHotEncoder(inputCols=[f"{k}_ix" for k in keys],
                                outputCols=[f"{k}_vec" for k in keys], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=["age", "age_missing", "reg_year"]
                                  + [f"{k}_vec" for k in keys], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label",
                                     regParam=0.01, maxIter=50))
    model = Pipeline(stages=stages).fit(train)

    p_male = vector_to_array("probability")[1]
    scored = model.transform(held).select("label", p_male.alias("p"))
    m = scored.agg(F.avg(((F.col("p") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("acc"),
                   F.avg("label").alias("male_share"), F.count("*").alias("n")).first()
    metrics = {"holdout_rows": m["n"], "holdout_accuracy": m["acc"],
               "majority_share": max(m["male_share"] or 0.0, 1 - (m["male_share"] or 0.0))}
    unknown = feats.where(F.col("gender").isNull() | ~F.col("gender").isin(1, 2))
    out = model.transform(unknown).select(
        "user_id",
        F.when(p_male >= 0.5, 1).otherwise(2).cast("tinyint").alias("predicted_gender"),
        p_male.alias("p_male"))
    return Evaluated(out, metrics)


# ---------------------------------------------------------------- prices

def _log_prices(price: DataFrame) -> DataFrame:
    p = finite("price")
    return (price.where(F.col("city_id").isNotNull() & F.col("product_id").isNotNull() & (p > 0))
            .select("city_id", "product_id", F.log(p).alias("y")))


def _median(col: str) -> Column:
    return F.percentile_approx(col, 0.5, MEDIAN_ACCURACY)


@dataclass(frozen=True)
class PriceModel:
    """Product medians, city offsets and the overall median of log prices."""

    product: DataFrame
    city: DataFrame
    overall: Column
    use_city: bool

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``y_hat``, the predicted log price.

        The parameter tables (one row per product, one per city) are saved and
        broadcast after a size check, so scoring never shuffles the rows of a
        hot product or city together.
        """
        base = F.coalesce(F.col("m_p"), self.overall)
        offset = F.coalesce(F.col("off_c"), F.lit(0.0)) if self.use_city else F.lit(0.0)
        return (rows.join(sized_broadcast(self.product), "product_id", "left")
                .join(sized_broadcast(self.city), "city_id", "left")
                .withColumn("y_hat", base + offset).drop("m_p", "off_c"))


def fit_price_model(train: DataFrame, use_city: bool = True) -> PriceModel:
    """Fit product medians and city offsets (median residual per city) on log prices ``y``."""
    product = train.groupBy("product_id").agg(_median("y").alias("m_p")).checkpoint()
    overall = F.lit(train.agg(_median("y")).first()[0]).cast("double")
    city = (train.join(sized_broadcast(product), "product_id")
            .groupBy("city_id").agg(_median(F.col("y") - F.col("m_p")).alias("off_c"))).checkpoint()
    return PriceModel(product, city, overall, use_city)


def _median_abs_error(model: PriceModel, rows: DataFrame) -> float:
    return (model.predict(rows).agg(_median(F.abs(F.col("y") - F.col("y_hat")))).first()[0])


def price_imputation(price: DataFrame, seed: int = 11) -> Evaluated:
    """Fill NULL, NaN or infinite prices of rows with both ids, from the same product and city.

    A random tenth of the training rows is held out.  The model with city
    offsets is kept only if it does at least as well as the product median on
    a validation tenth of the remaining rows; the held-out errors of the kept
    model and of the product-median baseline are reported.
    """
    rows = _log_prices(price)
    # Equal rows share a draw, which the scans of the table repeat without sorting it.
    draw = F.pmod(F.xxhash64("city_id", "product_id", "y", F.lit(seed)), F.lit(100))
    train, held = rows.where(draw >= 10), rows.where(draw < 10)
    fit_part, valid = train.where(draw >= 19), train.where(draw < 19)
    # The product-median baseline is the same fit with the city offsets off.
    with_city = fit_price_model(fit_part, True)
    baseline_fit = replace(with_city, use_city=False)
    use_city = _median_abs_error(with_city, valid) <= _median_abs_error(baseline_fit, valid)
    measured = fit_price_model(train, True)
    model, baseline = replace(measured, use_city=use_city), replace(measured, use_city=False)
    metrics = {"use_city_offsets": use_city,
               "holdout_median_abs_log_error": _median_abs_error(model, held),
               "baseline_median_abs_log_error": _median_abs_error(baseline, held)}
    # Held-out rows only measure; what is delivered rests on every observed price.
    final = replace(fit_price_model(rows, True), use_city=use_city)
    p = finite("price")
    missing = price.where(F.col("city_id").isNotNull() & F.col("product_id").isNotNull() & p.isNull())
    out = final.predict(missing.select("city_id", "product_id")).select(
        "city_id", "product_id", F.exp("y_hat").alias("imputed_price"))
    return Evaluated(out, metrics)


# The usual spread counts like that of so many prices in the spread of a product.
SPREAD_WEIGHT = 10


def price_anomaly_scores(price: DataFrame) -> DataFrame:
    """Every price row with its expected price and a robust anomaly score.

    ``score = |log(price) - log(expected)| / (1.4826 * MAD_product)``, where the
    expected price comes from the product-median-plus-city-offset model fitted
    on all usable rows and MAD is the product's median absolute residual, drawn towards the usual one
    for products with few prices.
    Rows without a positive finite price, or without both ids, get a NULL score.
    """
    model = fit_price_model(_log_prices(price), True)
    usable = _log_prices(price)
    spread = (model.predict(usable).groupBy("product_id")
              .agg(_median(F.abs(F.col("y") - F.col("y_hat"))).alias("mad"), F.count("*").alias("n"))).checkpoint()
    usual = F.lit(spread.agg(_median("mad")).first()[0]).cast("double")
    p = finite("price")
    rows = price.select("city_id", "product_id", "price",
                        F.when(p > 0, F.log(p)).alias("y"))
    scored = model.predict(rows).join(spread, "product_id", "left")
    # Few prices say little about their spread, so it is drawn towards that of most products.
    mad = (F.col("n") * F.col("mad") + SPREAD_WEIGHT * usual) / (F.col("n") + SPREAD_WEIGHT)
    scale = F.greatest(mad * 1.4826, F.lit(1e-6))
    ok = F.col("y").isNotNull() & F.col("city_id").isNotNull() & F.col("product_id").isNotNull()
    return scored.select(
        "city_id", "product_id", "price",
        F.when(F.col("product_id").isNotNull(), F.exp("y_hat")).alias("expected_price"),
        F.when(ok, F.abs(F.col("y") - F.col("y_hat")) / scale).alias("score"))


def city_price_clusters(price: DataFrame, watchlist: DataFrame, k: int = 4,
                        seed: int = 5) -> DataFrame:
    """Cluster cities by their watchlist price profile with k-means.

    A city's profile has one coordinate per watchlist product: the log ratio
    of the city's mean price to the product's mean over all cities, 0 where the
    city has no price.  Profiles are built as arrays from grouped rows (no
    pivot through the driver) and turned into vectors with ``array_to_vector``.
    """
    ids = watchlist.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    ranked = ids.select("product_id", (F.dense_rank().over(Window.orderBy("product_id")) - 1)
                        .alias("slot"))
    width = ids.agg(F.count("*")).scalar()
    p = finite("price")
    cells = (price.where(F.col("city_id").isNotNull() & (p > 0))
             .join(sized_broadcast(ranked), "product_id")
             .groupBy("city_id", "slot").agg(F.avg(F.log(p)).alias("y")))
    centred = cells.withColumn("v", F.col("y") - F.avg("y").over(Window.partitionBy("slot")))
    profiles = (centred.groupBy("city_id")
                .agg(F.map_from_entries(F.collect_list(F.struct("slot", "v"))).alias("m"),
                     F.count("*").alias("priced_cnt")))
    slots = F.sequence(F.lit(0), (F.col("width") - 1).cast("int"))
    dense = F.transform(slots, lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    # The width is its own column: a subquery may not sit inside the lambda.
    vectors = (profiles.withColumn("width", width)
               .select("city_id", "priced_cnt", array_to_vector(dense).alias("features")))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("city_id", F.col("cluster").cast("int"), "priced_cnt")
