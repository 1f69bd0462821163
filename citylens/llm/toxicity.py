"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

Features are hits and density of two lexicons, insults next to a second person,
capitals, punctuation and disguised words.  One lexicon is given; the other holds
word stems that labelled texts show to be toxic, in whatever language they are.  Isotonic regression on rows that the
trees did not see turns the trees' margin into a probability.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.columns import read_table

# Insults in English, German, French and Spanish.
INSULTS = (
    "idiot", "idiots", "moron", "morons", "stupid", "dumb", "loser", "losers", "clown", "trash", "garbage", "scum",
    "worthless", "pathetic", "disgusting", "filthy", "ugly", "imbecile", "retard", "bastard", "bitch", "asshole",
    "fuck", "fucking", "shit", "crap", "pig", "vermin", "parasite", "jerk",
    "dummkopf", "trottel", "arschloch", "scheisse", "scheiße", "abschaum", "widerlich", "wertlos",
    "imbécile", "crétin", "connard", "salope", "merde", "ordure", "débile", "dégoûtant",
    "idiota", "imbécil", "estúpido", "estúpida", "basura", "mierda", "asqueroso", "inútil", "gilipollas",
)
SECOND_PERSON = ("you", "your", "you're", "u", "du", "dich", "dein", "ihr", "tu", "toi", "vous", "tú", "ti", "usted")
FEATURES = ("hits", "density", "stems", "stem_density", "near_person", "capitals", "punctuation", "disguised", "log_words")


EDGE, NO_LETTER = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"


def any_of(entries: list[tuple[str, ...]]) -> str:
    """A pattern for one of ``entries`` (each a sequence of patterns) that tries a common start only once."""
    rest = defaultdict(list)
    for first, *others in sorted(set(entries)):
        rest[first].append(tuple(others))
    ways = [first + (any_of([o for o in others if o]) if any(others) else "") for first, others in rest.items()]
    return f"(?:{'|'.join(ways)})"


def whole_words(words: tuple[str, ...]) -> str:
    return EDGE + any_of([(*map(re.escape, w), NO_LETTER) for w in words])


def toxicity_features(text: Column, stems: tuple[str, ...] = ()) -> dict[str, Column]:
    """The features of a text by name; all 0 for a NULL or empty one."""
    body = F.coalesce(text, F.lit(""))
    low = F.lower(body)
    insult, person = whole_words(INSULTS), whole_words(SECOND_PERSON)
    near = r"(?:[^\p{L}\p{N}]+[\p{L}\p{N}]+){0,3}[^\p{L}\p{N}]+"
    size = F.greatest(F.length(body), F.lit(1))
    n_words = F.length(F.regexp_replace(body, r"[^ \n]+", "")) + 1
    hits = F.regexp_count(low, F.lit(insult))
    # Without a hit there is nothing to find nearby, which spares most texts that search.
    near_person = F.when(hits > 0, F.regexp_count(low, F.lit(f"{person}{near}{insult}"))
                         + F.regexp_count(low, F.lit(f"{insult}{near}{person}"))).otherwise(0)
    found = F.regexp_count(low, F.lit(EDGE + any_of([(*map(re.escape, x.rstrip("+")), r"\p{L}" if x[-1] == "+" else NO_LETTER) for x in stems]))) if stems else F.lit(0)
    return {"hits": hits, "density": hits / n_words, "stems": found, "stem_density": found / n_words, "near_person": near_person,
            "capitals": F.length(F.regexp_replace(body, r"\P{Lu}+", "")) / size,
            "punctuation": F.length(F.regexp_replace(body, r"[^!?*#$%&@]+", "")) / size,
            "disguised": F.regexp_count(low, F.lit(r"\p{L}[0-9@$*!]+\p{L}")) / n_words,
            "log_words": F.log1p(n_words)}


@dataclass
class ToxicityModel:
    """Fitted trees and the calibration of their margin; without either, a constant ``rate``."""

    rate: float
    stems: tuple[str, ...] = ()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _starts(words: Column, n: int) -> Column:
    """The first ``n`` letters, and ``+``, of the words that have more."""
    return F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.left(w, F.lit(n)), F.lit("+")))


def toxic_stems(labelled: DataFrame, max_stems: int = 300, least: float = 30.0) -> tuple[str, ...]:
    """Words, and starts of longer words, that are far more frequent in toxic texts of ``labelled``.

    Starts have 4 to 8 letters and end in ``+`` here.  An entry counts once a text
    and repeated texts count once.  It is taken when most texts that have it are
    toxic and the likelihood-ratio statistic is at least ``least``; what a shorter
    start covers is left out.  The ``max_stems`` clearest are looked at.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    texts = labelled.groupBy("text").agg(F.max("toxic").alias("toxic")).select("toxic", words.alias("words"))
    longer = [_starts(F.col("words"), n) for n in range(4, 9)]
    starts = F.array_distinct(F.flatten(F.array("words", *longer)))
    rate = F.lit(min(max(texts.agg(F.avg("toxic")).first()[0] or 0.5, 1e-6), 1 - 1e-6))
    share = F.col("toxic") / F.col("n")
    clean = F.when(share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    clear = (texts.select("toxic", F.explode(starts).alias("stem")).groupBy("stem")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where(share > 0.7)
             .withColumn("clear", 2 * (F.col("toxic") * F.log(share / rate) + clean)).where(F.col("clear") >= least)
             .orderBy(F.desc("clear"), "stem").limit(max_stems))
    found = {r["stem"] for r in clear.collect()}
    return tuple(sorted(x for x in found if not any(f"{x[:n]}+" in found for n in range(4, len(x.rstrip("+"))))))


def _vectors(docs: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="_features").transform(docs)


def fit_toxicity(labelled: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """A model from ``labelled`` (``text``, ``toxic`` 0 or 1), by at most about ``max_rows`` rows.

    The sample takes the rows whose text hashes lowest, a fifth of it calibrates.
    Rows with a NULL label are left out.  With no or only one label in the sample,
    the model is the constant share of toxic rows.
    """
    rows = labelled.where("toxic IS NOT NULL").select("text", "toxic")
    total = rows.count()
    draw = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 20))
    sample = rows.where(draw < (1 << 20) * min(1.0, max_rows / max(total, 1)))
    text = F.coalesce("text", F.lit(""))
    parted = sample.select("text", "toxic", (F.pmod(F.xxhash64(text, F.lit(1)), F.lit(5)) == 0).alias("_calibrates")).checkpoint()
    stems = toxic_stems(parted.where(~F.col("_calibrates")))
    features = toxicity_features(F.col("text"), stems)
    measured = _vectors(parted.select(F.col("toxic").cast("double").alias("_label"), "_calibrates",
                                      *[features[f].cast("double").alias(f"_{f}") for f in FEATURES])).checkpoint()
    seen = {r["_calibrates"]: r for r in measured.groupBy("_calibrates").agg(
        F.avg("_label").alias("rate"), F.count_distinct("_label").alias("labels")).collect()}
    if any(k not in seen or seen[k]["labels"] < 2 for k in (True, False)):
        return ToxicityModel(rate=measured.agg(F.avg("_label")).first()[0] or 0.0)
    gbt = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=trees, maxDepth=depth, seed=1,
                        predictionCol="_prediction").setRawPredictionCol("_raw").setProbabilityCol("_probability")
    model = gbt.fit(measured.where(~F.col("_calibrates")).coalesce(4))
    margins = model.transform(measured.where("_calibrates")).withColumn("_margin", vector_to_array("_raw")[1])
    isotonic = IsotonicRegression(featuresCol="_margin", labelCol="_label", predictionCol="_score")
    return ToxicityModel(seen[False]["rate"], stems, model, isotonic.fit(margins))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of ``text``.

    Empty and NULL texts are scored like texts without any feature.  Every row is
    scored whole and on its own; columns of the two names are replaced.
    """
    if model.trees is None:
        scored = docs.withColumn("_score", F.lit(model.rate))
    else:
        features = toxicity_features(F.col(text), model.stems)
        vectors = _vectors(docs.withColumns({f"_{f}": features[f].cast("double") for f in FEATURES}))
        margins = model.trees.transform(vectors).withColumn("_margin", vector_to_array("_raw")[1])
        scored = model.calibration.transform(margins)
    score = F.least(F.greatest(F.col("_score"), F.lit(0.0)), F.lit(1.0))
    return (scored.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})
            .drop("_score", "_margin", "_features", "_raw", "_probability", "_prediction", *[f"_{f}" for f in FEATURES]))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labels of all documents but the fifth that is held out by id."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return fit_toxicity(docs.select("doc_id", "text").join(known, "doc_id"))


def held_out(doc_id: Column) -> Column:
    """The fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, base_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
