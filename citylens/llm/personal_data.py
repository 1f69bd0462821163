"""Personal data in texts: exact patterns, and a classifier trained from votes instead of labels.

Emails, IP addresses, card and phone numbers are found by their patterns and
always stay.  Other strings with digits or ``@`` are candidates: three labelers (a
pattern of private formats, a word list around the candidate, its shape) vote on
each.  Expectation-maximisation estimates how reliable each labeler is from how
they agree over the whole corpus, and a logistic classifier of the candidate's
features learns the resulting probabilities.  Only counts of the few distinct
combinations of votes and features reach Spark's driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.columns import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, and looking only there keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    start, at = 0, text.find("@")
    while at >= 0:
        before = text[start:at]
        local = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield "email", at - local, domain.end()
        start = domain.end() if domain else at + 1
        at = text.find("@", start)


def base_spans(text: str) -> list[Span]:
    """Emails, IP addresses, card and phone numbers by pattern: (kind, start, end), by kind and start."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


MARK = re.compile(r"[0-9@]")
STOPS = re.compile(r"[\s\"'<>\[\]{},;|=*#$%&!]")
PRIVATE_FORMAT = re.compile(r"[0-9a-fA-F]{24,}|(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{24,}|[0-9]{12,19}|[0-9]{3}-[0-9]{2}-[0-9]{4}")
# Words near private values, and words near public numbers, in the languages of the corpus.
PRIVATE_WORDS = re.compile(r"token|key|secret|passw|mail|phone|tel|card|account|konto|karte|carte|tarjeta|cuenta|login|user", re.IGNORECASE)
PUBLIC_WORDS = re.compile(r"version|licen[sc]e|cc by|page|seite|chapter|kapitel|figure|year|jahr|http|www", re.IGNORECASE)
CONTEXT = 20


def has_private_format(value: str) -> bool:
    """Whether ``value`` looks like a key, a number of an account or person, or an address with ``@`` and a dot after it."""
    at = value.find("@", 1)
    return PRIVATE_FORMAT.fullmatch(value) is not None or (at > 0 and value.find(".", at + 2, len(value) - 1) > 0)


def candidates(text: str) -> Iterator[tuple[int, int, tuple[int, ...], tuple[int, ...]]]:
    """Strings with digits or ``@`` between blanks, quotes and signs: start, end, votes and features.

    Votes are 1 (private), -1 (not) or 0 (no opinion).
    """
    at, done = MARK.search(text), 0
    while at:
        start = at.start()
        while start > done and not STOPS.match(text[start - 1]):
            start -= 1
        stop = STOPS.search(text, at.end())
        end = done = stop.start() if stop else len(text)
        while text[end - 1] in ".:)":
            end -= 1
        value, around = text[start:end], text[max(0, start - CONTEXT):start]
        digits = sum(c.isdigit() for c in value)
        votes = (1 if has_private_format(value) else -1 if len(value) < 8 else 0,
                 1 if PRIVATE_WORDS.search(around) else -1 if PUBLIC_WORDS.search(around) else 0,
                 1 if digits >= 9 else -1 if digits <= 4 else 0)
        features = (min(digits, 20) // 4, min(len(value), 48) // 8, int("@" in value), int(any(c.isalpha() for c in value)),
                    int("." in value), votes[1])
        yield start, end, votes, features
        at = MARK.search(text, done)


@dataclass
class SpanClassifier:
    """Logistic weights over one-hot features; without any, no candidate is private."""

    weights: dict[tuple[int, int], float] = field(default_factory=dict)
    bias: float = -1.0
    reliability: list[float] = field(default_factory=list)

    def is_private(self, features: tuple[int, ...]) -> bool:
        return self.bias + sum(self.weights.get(x, 0.0) for x in enumerate(features)) > 0


def _agree(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, list[float]]:
    """Probability that each combination of votes is private, and each labeler's share of right votes."""
    p = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(rounds):
        right = np.array([((n * np.where(v > 0, p, 1 - p))[v != 0].sum() + 4) / (n[v != 0].sum() + 5) for v in votes.T])
        prior = (n @ p + 1) / (n.sum() + 2)
        right = right.clip(0.55, 0.99)
        p = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + votes @ np.log(right / (1 - right)))))
    return p, right.tolist()


def fit_span_classifier(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """A classifier from the votes on all candidates in ``docs``; one that finds nothing if there are none."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter((v, f) for batch in batches for t in batch["text"] if t for _, _, v, f in candidates(t))
        yield pd.DataFrame([(list(v), list(f), n) for (v, f), n in seen.items()], columns=["votes", "features", "n"])

    table = (docs.select(F.col(text).alias("text")).mapInPandas(count, "votes array<int>, features array<int>, n long")
             .groupBy("votes", "features").agg(F.sum("n").alias("n")).orderBy("votes", "features").collect())
    if not table:
        return SpanClassifier()
    n = np.array([r["n"] for r in table], float)
    p, reliability = _agree(np.array([r["votes"] for r in table], float), n)
    names = sorted({x for r in table for x in enumerate(r["features"])})
    x = np.array([[1.0] + [float(r["features"][i] == v) for i, v in names] for r in table])
    weight, w = n / n.sum(), np.zeros(len(names) + 1)
    for _ in range(30):
        q = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (q - p)) + 1e-4 * w
        w -= np.linalg.solve((x.T * (weight * q * (1 - q))) @ x + 1e-4 * np.eye(len(w)), slope)
    return SpanClassifier(dict(zip(names, w[1:].tolist(), strict=True)), float(w[0]), reliability)


def all_spans(text: str, base: list[Span], model: SpanClassifier) -> list[Span]:
    """``base`` and the private candidates apart from it, as kinds ``secret`` (with letters) and ``number``."""
    # Candidates come in order, so those of the base spans that end before one are passed for good.
    taken, first = sorted((e, s) for _, s, e in base), 0
    starts = np.minimum.accumulate([s for _, s in reversed(taken)])[::-1] if taken else []
    found = []
    for start, end, _, features in candidates(text):
        while first < len(taken) and taken[first][0] <= start:
            first += 1
        if (first == len(taken) or starts[first] >= end) and model.is_private(features):
            found.append(("secret" if any(c.isalpha() for c in text[start:end]) else "number", start, end))
    return base + sorted(found)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind; of overlapping spans the first names them all."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def find_personal_data(docs: DataFrame, model: SpanClassifier, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``found``: counts by kind, ``base`` and ``spans`` as text, and the ``redacted`` text.

    Spans read ``kind:start:end`` in code points, joined by commas.  A NULL text
    counts as an empty one, and stays NULL when redacted.  Rows are searched
    whole and on their own; a column of that name is replaced.
    """
    joined = ",".join
    fields = ", ".join(f"n_{k} long" for k in KINDS)

    @F.pandas_udf(f"{fields}, base string, spans string, redacted string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch:
                t = value or ""
                base = base_spans(t)
                spans = all_spans(t, base, model)
                kinds = Counter(k for k, _, _ in base)
                rows.append([kinds[k] for k in KINDS] + [joined(f"{k}:{s}:{e}" for k, s, e in x) for x in (base, spans)]
                            + [redact(t, spans) if value is not None else None])
            yield pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base", "spans", "redacted"])

    return docs.withColumn("found", search(F.col(text)))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind."""
    found = find_personal_data(docs, fit_span_classifier(docs))
    return found.withColumn("text", F.col("found.redacted")).select(*[f"`{c}`" for c in docs.columns])


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_span_classifier(docs))
    return found.select("doc_id", *[f"found.n_{k}" for k in KINDS], F.sha2("found.base", 256).alias("base_sha256"), "found.spans")
