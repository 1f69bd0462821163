"""From crawled documents to training tokens: the stages of a language-model corpus, each written and read again.

``run`` applies all stages to the documents of a folder.  A stage takes the
documents that its predecessor kept; all but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.bpe_trie import encode_documents, vocabulary_path
from citylens.llm.columns import read_table
from citylens.llm.mixing import emit_copies, mix_sources
from citylens.llm.near_duplicates import drop_near_duplicates
from citylens.llm.personal_data import redact_documents
from citylens.llm.toxicity import fit_on_labels, score_toxicity
from citylens.sources.reports import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model of the labelled ones does not call toxic."""
    scored = score_toxicity(docs, fit_on_labels(docs, read_table(spark, sf_dir, "labels")))
    return scored.where("predicted = 0").select(*[f"`{c}`" for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data in their texts replaced by its kind."""
    return redact_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the target weights of their sources ask for."""
    return emit_copies(mix_sources(docs)).select(*[f"`{c}`" for c in docs.columns])


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, as little-endian unsigned 32-bit integers, and their number."""
    encoded = encode_documents(docs, vocabulary_path())
    return encoded.select("doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("personal_data", hide_personal_data),
    ("mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages; each is written to the session's shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
