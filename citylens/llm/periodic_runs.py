"""Periodic runs: stretches in which a phrase repeats over and over, found exactly and collapsed to one phrase.

A word inside a run recurs at least ``MIN_REPEATS`` times in it.  So a word that is
rarer than that in its segment of a text splits the segment, which makes other
words rare in turn.  What is left when nothing splits any more is short in ordinary
text.  There, equal blocks of words give the lags worth scanning: in a run, a block
as long as the period recurs after exactly one period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.llm.batches import portions

MIN_WORDS, MIN_REPEATS = 6, 4
# Splitting stops here at the latest; longer segments take more time, and give the same runs.
MAX_SPLITS = 50

RUN = "start long, length long, period long"


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct key, and for each place the next place with the same key (-1 if none)."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    rank, following = np.empty(len(keys), np.int64), np.full(len(keys), -1)
    rank[order] = np.cumsum(new) - 1
    following[order[:-1][~new[1:]]] = order[1:][~new[1:]]
    return rank, following


def _segments(place: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The number of the stretch of neighbouring places of one text that each place belongs to."""
    return np.cumsum(np.concatenate(([0], (np.diff(place) != 1) | (np.diff(text) != 0)))) if len(place) else place


def split_by_rare_words(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose words may belong to runs, ascending, and the segment of each.

    ``words`` are numbers of words, ``text`` is the text of each.
    """
    place, done = np.arange(len(words)), [np.zeros(0, np.int64)]
    for _ in range(MAX_SPLITS):
        segment = _segments(place, text[place])
        rank, _ = _ranks(segment * (words.max(initial=0) + 1) + words[place])
        keep = (np.bincount(rank)[rank] >= MIN_REPEATS) & (np.bincount(segment)[segment] >= MIN_WORDS)
        whole = np.bincount(segment[~keep], minlength=segment.max(initial=-1) + 1)[segment] == 0
        done.append(place[whole])
        place = place[keep & ~whole]
        if not len(place):
            break
    # A rare word lies between any two segments of a text, so they stay apart.
    found = np.sort(np.concatenate([*done, place]))
    return found, _segments(found, text[found])


def periodic_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Place, length and period of every run, by place and period.

    A run is a stretch of at least ``MIN_WORDS`` words and ``MIN_REPEATS`` times its
    smallest period that neither neighbouring word continues.
    """
    place, segment = split_by_rare_words(words, text)
    size = np.bincount(segment)[segment] if len(segment) else segment
    left = size - (np.arange(len(segment)) - np.searchsorted(segment, segment))
    block, _ = _ranks(segment * (words.max(initial=0) + 1) + words[place])
    runs, lag = [np.zeros((0, 3), np.int64)], 1
    while True:
        # Blocks of twice ``lag`` words find the periods from ``lag`` on and below twice that.
        held = size >= max(MIN_WORDS, MIN_REPEATS * lag)
        place, segment, size, left, block = (x[held] for x in (place, segment, size, left, block))
        if not len(place):
            found = np.concatenate(runs)
            return found[np.lexsort((found[:, 2], found[:, 0]))]
        at = np.flatnonzero(left >= 2 * lag)
        rank, following = _ranks(block[at] * (block.max() + 1) + block[at + lag])
        block = np.full(len(place), -1)
        block[at] = rank
        distance = np.where(following >= 0, at[following] - at, 0)
        hit = (distance >= lag) & (distance < 2 * lag)
        at, distance = at[hit], distance[hit]
        first = np.ones(len(at), bool)
        first[1:] = (np.diff(at) != 1) | (np.diff(distance) != 0) | (np.diff(segment[at]) != 0)
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(at)) - 1
        if len(starts):
            period = distance[starts]
            length = at[ends] - at[starts] + 2 * lag + period
            long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
            runs.append(np.column_stack((place[at[starts]], length, period))[long])
        lag *= 2


def find_runs(texts: list[str]) -> Iterator[tuple[list[dict[str, int]], str]]:
    """The runs of each text, and its words without the repeats of any run, joined by one space."""
    split = [t.encode("utf-8", "replace").split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    first = np.cumsum(counts) - counts
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in split for w in t), np.int64, counts.sum())
    text = np.repeat(np.arange(len(texts)), counts)
    runs = periodic_runs(words, text)
    bounds = np.searchsorted(runs[:, 0], np.append(first, len(words)))
    for i, own in enumerate(split):
        found = runs[bounds[i]:bounds[i + 1]] - [first[i], 0, 0]
        if len(found):
            repeated = np.zeros(len(own) + 1, np.int64)
            np.add.at(repeated, found[:, 0] + found[:, 2], 1)
            np.add.at(repeated, found[:, 0] + found[:, 1], -1)
            own = [w for w, r in zip(own, np.cumsum(repeated)[:-1], strict=True) if not r]
        yield [dict(zip(("start", "length", "period"), r, strict=True)) for r in found.tolist()], b" ".join(own).decode("utf-8")


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of ``text``, and ``collapsed``, its words without their repeats.

    Words lie between ASCII white space and are numbered from 0; a run has the
    number of its first word, its length and its period in words.  Of each run
    the first period stays in ``collapsed``, where one space joins the words.
    NULL and empty texts have no runs and an empty ``collapsed``.  Texts are read
    whole, each on its own, and columns of these names are replaced.
    """
    @F.pandas_udf(f"runs array<struct<{RUN.replace(' long', ': long')}>>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([row for part in portions(batch) for row in find_runs(part)], columns=["runs", "collapsed"], dtype=object)

    others = [f"`{c}`" for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*others, search(F.col(text)).alias("runs")).select(*others, "runs.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of ``runs``, the one of most repeats, and digests of all runs and of ``collapsed``.

    The run of most repeats has the greatest length by period, compared exactly; of
    equal ones the first.  Without runs it is NULL.
    """
    more = F.reduce("runs", F.get("runs", F.lit(0)),
                    lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (docs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), more.alias("most"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "most.*", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
