"""Language identification by unigram pieces summed over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary.
A word's likelihood is the sum over all ways to cut it into pieces, computed by
the forward algorithm, so no single segmentation has to be right.  The
probabilities come from expectation-maximisation: forward and backward sums give
the expected use of each piece in a bounded sample of labelled documents.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.batches import portions
from citylens.llm.columns import read_table

UNKNOWN = "und"
MAX_PIECE, MAX_WORD = 8, 40
FLOOR = 1e-7
MAX_KEPT_WORDS = 300_000

# Runs of letters; a run longer than MAX_WORD is read in stretches of that length.
WORD = regex.compile(rf"[\p{{L}}\p{{M}}]{{1,{MAX_WORD}}}")
LETTER = regex.compile(r"\p{L}")


def vocabulary_pieces(path: str) -> dict[str, int]:
    """The lower-case pieces of letters in a byte-level rank file, numbered from 1.

    A piece that starts a word keeps its leading space.
    """
    pieces: dict[str, int] = {}
    with open(path, "rb") as f:
        for line in f:
            piece = base64.b64decode(line.split()[0]).decode("utf-8", "replace").lower()
            if len(piece) <= MAX_PIECE and regex.fullmatch(r" ?[\p{L}\p{M}]+| ", piece):
                pieces.setdefault(piece, len(pieces) + 1)
    return pieces


class PieceModel:
    """Piece probabilities by language: row 0 for what is no piece, then the vocabulary's rows."""

    def __init__(self, pieces: dict[str, int], languages: list[str], p: np.ndarray | None = None) -> None:
        self.pieces, self.languages = pieces, languages
        if p is None:
            p = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
            p[0] = 0
        self.p = p
        self.known: dict[str, np.ndarray] = {}

    def _forward(self, words: list[str], n: int) -> tuple[np.ndarray, dict[tuple[int, int], np.ndarray]]:
        """Likelihoods of all prefixes of words of length ``n``, and the piece at each place."""
        at = {}
        alpha = np.zeros((n + 1, len(words), len(self.languages)))
        alpha[0] = 1
        for end in range(1, n + 1):
            for start in range(max(0, end - MAX_PIECE), end):
                ids = np.fromiter((self.pieces.get(w[start:end], 0) for w in words), np.int64, len(words))
                if ids.any():
                    at[start, end] = ids
                    alpha[end] += alpha[start] * self.p[ids]
            # A character outside the vocabulary is as unlikely in one language as in another.
            alpha[end] += alpha[end - 1] * FLOOR
        return alpha, at

    def log_likelihoods(self, words: set[str]) -> None:
        """Put the log-likelihood by language of ``words`` among the known ones."""
        by_length = defaultdict(list)
        for w in words:
            by_length[len(w) + 1].append(w)
        for n, group in by_length.items():
            for i in range(0, len(group), 20_000):
                part = group[i:i + 20_000]
                self.known.update(zip(part, np.log(self._forward([f" {w}" for w in part], n)[0][n]), strict=True))

    def expected_counts(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each language is expected to use each piece in ``words``, which it has ``weights`` times."""
        counts = np.zeros_like(self.p)
        lengths = np.array([len(w) + 1 for w in words])
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            alpha, at = self._forward([f" {words[i]}" for i in rows], n)
            beta = np.zeros_like(alpha)
            beta[n] = 1
            for start in range(n - 1, -1, -1):
                for end in range(start + 1, min(n, start + MAX_PIECE) + 1):
                    if (start, end) in at:
                        beta[start] += self.p[at[start, end]] * beta[end]
                beta[start] += beta[start + 1] * FLOOR
            share = weights[rows] / alpha[n]
            for (start, end), ids in at.items():
                np.add.at(counts, ids, alpha[start] * self.p[ids] * beta[end] * share)
        counts[0] = 0
        return counts

    def classify(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and its posterior probability for each text; UNKNOWN and 0 without letters."""
        if len(self.known) > MAX_KEPT_WORDS:
            self.known.clear()
        found = [WORD.findall(t.lower()) for t in texts]
        self.log_likelihoods({w for ws in found for w in ws} - self.known.keys())
        out = []
        for text, ws in zip(texts, found, strict=True):
            if not ws or not self.languages or not LETTER.search(text):
                out.append((UNKNOWN, 0.0))
                continue
            total = np.sum([self.known[w] for w in ws], axis=0)
            best = int(total.argmax())
            out.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def fit_pieces(labelled: DataFrame, path: str, max_docs: int = 500, rounds: int = 2) -> PieceModel:
    """Piece probabilities from ``labelled`` (``text``, ``lang``), by at most about ``max_docs`` documents a language.

    The sample takes the documents whose text hashes lowest.  Words are counted by
    language in Spark, and each round sums the expected piece counts there; only
    sums of the size of the vocabulary reach the driver.  Without labels the model
    knows no language.
    """
    pieces = vocabulary_pieces(path)
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return PieceModel(pieces, [])
    share = F.element_at(F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(min(1.0, max_docs / sizes[k])))]), F.col("lang"))
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"[\p{{L}}\p{{M}}]{{1,{MAX_WORD}}}"), F.lit(0))).alias("word")
    counts = (sample.select("lang", word).groupBy("word")
              .agg(*[F.count(F.when(F.col("lang") == k, 1)).cast("double").alias(f"n{i}") for i, k in enumerate(languages)])
              .checkpoint())
    model = PieceModel(pieces, languages)
    for _ in range(rounds):
        current = model.p

        def expect(batches: Iterator[pd.DataFrame], current: np.ndarray = current) -> Iterator[pd.DataFrame]:
            worker, total = PieceModel(pieces, languages, current), np.zeros_like(current)
            for batch in batches:
                total += worker.expected_counts(batch["word"].tolist(), batch.drop(columns="word").to_numpy())
            piece, lang = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "lang": lang, "n": total[piece, lang]})

        sums = counts.mapInPandas(expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
        n = np.zeros_like(current)
        n[sums["piece"], sums["lang"]] = sums["n"]
        n[1:] += 0.01
        model = PieceModel(pieces, languages, n / n.sum(axis=0))
    return model


def identify_languages(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language of ``text`` and its posterior probability.

    NULL texts and texts without letters get ``und`` and 0.  Every row is read
    whole and on its own; columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.pieces, model.languages, model.p))

    @F.pandas_udf("lang string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        worker = PieceModel(*shared.value)
        for batch in batches:
            yield pd.DataFrame([r for part in portions(batch) for r in worker.classify(part)], columns=["lang", "score"])

    return (docs.withColumn("_language", classify(F.col(text)))
            .withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw the held-out quarter."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_pieces(docs.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
