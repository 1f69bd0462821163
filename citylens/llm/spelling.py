"""Spelling variants: words that differ by one letter, found through k-d trees over their letter counts.

One inserted, deleted or replaced letter changes the counts of a word's letters
by two in all at most.  A tree for each word length splits its words by how often
a letter occurs, and a word is looked for only in boxes that are no farther off
than two.  What is found there counts after a comparison letter by letter.

The upper splits deal the words to tasks of bounded size and come from a bounded
sample of them; each task splits its own words further.  Boxes are exact
wherever the splits lie, so the sample decides the balance and never a result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that the upper splits are taken from, words of one task, and words compared with each other at once.
SAMPLE_WORDS = 40_000
TASK_WORDS = 20_000
LEAF_WORDS = 64
# Distinct words that a task counts before it hands their numbers on.
MAX_COUNTED = 200_000

RADIUS = 2
LETTERS, MOST = 32, 3
WORD = re.compile("[a-zÀ-ÿ]+")

Tree = int | tuple[int, int, "Tree", "Tree"]


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and every other character as it is."""
    return text.encode("utf-8", "replace").lower().decode("utf-8")


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word`` and ``n`` of the texts in the first column of ``batches``, in parts that repeat words.

    Texts leave a batch one at a time, so that it is not held twice.
    """
    def table(seen: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    seen: Counter[str] = Counter()
    for batch in batches:
        for value in batch.column(0):
            seen.update(WORD.findall(lower_ascii(value.as_py() or "")))
            if len(seen) > MAX_COUNTED:
                yield table(seen)
                seen.clear()
    yield table(seen)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of the letters A-Z, a-z and U+00C0 to U+00FF occurs, with A-Z as a-z."""
    return (docs.select(F.col(text).alias("text")).mapInArrow(count_batches, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter occurs in each word, up to ``MOST``; accented letters share the last few columns.

    Neither the limit nor the sharing takes two words farther apart.
    """
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
    column = np.where(codes < 128, codes - 97, 26 + codes % (LETTERS - 26))
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(word * LETTERS + column, minlength=len(words) * LETTERS)
    return np.minimum(counts, MOST).astype(np.int8).reshape(-1, LETTERS)


def build_tree(points: np.ndarray, rows: float) -> tuple[Tree, int]:
    """A tree whose leaves hold at most ``rows`` points unless they are all the same, and the number of its leaves.

    A node is (column, cut, tree of the points up to the cut, tree of those above it), a leaf its number.
    """
    leaves = 0

    def split(at: np.ndarray) -> Tree:
        nonlocal leaves
        spread = at.var(axis=0) if len(at) > rows else np.zeros(1)
        if not spread.any():
            leaves += 1
            return leaves - 1
        column = int(spread.argmax())
        cut = int(min(np.median(at[:, column]), at[:, column].max() - 1))
        below = at[:, column] <= cut
        return column, cut, split(at[below]), split(at[~below])

    return split(points), leaves


def within(tree: Tree, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the numbers of the points that lie within ``radius`` of its box, by the sum of differences."""
    def outside(x: np.ndarray, low: int, high: int) -> np.ndarray:
        return np.maximum(low - x, 0) + np.maximum(x - high, 0)

    stack = [(tree, np.arange(len(points)), np.zeros(len(points), np.int64), {})]
    while stack:
        node, rows, far, box = stack.pop()
        if isinstance(node, int):
            yield node, rows
            continue
        column, cut, below, above = node
        x = points[rows, column].astype(np.int64)
        low, high = box.get(column, (0, MOST))
        for child, side in ((below, (low, cut)), (above, (cut + 1, high))):
            distance = far + outside(x, *side) - outside(x, low, high)
            near = distance <= radius
            if near.any():
                stack.append((child, rows[near], distance[near], box | {column: side}))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one replaced letter, or ``b`` by one more letter than ``a``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= a.shape[1]


def near_pairs(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` and ``others`` of all pairs one edit apart; all ``words`` are as long as ``others`` or one shorter."""
    def letters(of: list[str]) -> np.ndarray:
        return np.frombuffer("".join(of).encode("latin-1"), np.uint8).reshape(len(of), -1)

    def steps(of: np.ndarray) -> np.ndarray:
        return np.concatenate([of > i for i in range(MOST)], axis=1).astype(np.float32)

    a, b, x, y = letters(words), letters(others), letter_counts(words), letter_counts(others)
    tree, leaves = build_tree(y, LEAF_WORDS)
    inside = dict(within(tree, y, 0))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for leaf, rows in within(tree, x, RADIUS):
        held = inside[leaf]
        right = steps(y[held])
        for at in range(0, len(rows), 4096):
            part = rows[at:at + 4096]
            left = steps(x[part])
            # The sum of differences is both sums less twice what the two have in common.
            distance = left.sum(axis=1)[:, None] + right.sum(axis=1)[None, :] - 2 * (left @ right.T)
            i, j = np.nonzero(distance <= RADIUS)
            i, j = part[i], held[j]
            same = one_edit_apart(a[i], b[j])
            found.append((i[same], j[same]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``minus_n``, ``word``) of each word with near ones in ``vocabulary`` (``word``, ``n``).

    ``best`` is the near word of largest ``n``, of equal ones the first in code-point order.
    """
    share = SAMPLE_WORDS / max(vocabulary.count(), SAMPLE_WORDS)
    sample = [r["word"] for r in vocabulary.orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).select("word").collect()]
    trees = {size: build_tree(letter_counts([w for w in sample if len(w) == size]), TASK_WORDS * share)[0]
             for size in {len(w) for w in sample}}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["word"].str.len()):
                words, n = rows["word"].to_numpy(object), rows["n"].to_numpy()
                points = letter_counts(words.tolist())
                # A word is stored in one leaf of its length, and looked for among words as long or one longer.
                for length, radius, stored in ((size, 0, True), (size, RADIUS, False), (size + 1, RADIUS, False)):
                    for leaf, at in within(trees.get(length, 0), points, radius):
                        yield pd.DataFrame({"word": words[at], "n": n[at], "length": length, "leaf": leaf, "stored": stored}, dtype=object)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        words, n, sizes = rows["word"].to_numpy(object), rows["n"].to_numpy(), rows["word"].str.len().to_numpy()
        stored = np.flatnonzero(rows["stored"])
        pairs = [np.zeros((0, 2), np.int64)]
        for size in np.unique(sizes) if len(stored) else ():
            wanted = np.flatnonzero(~rows["stored"] & (sizes == size))
            i, j = near_pairs(words[wanted].tolist(), words[stored].tolist())
            pairs.append(np.column_stack((wanted[i], stored[j])))
            if size < sizes[stored[0]]:
                pairs.append(pairs[-1][:, ::-1])
        one, other = np.concatenate(pairs).T
        found = pd.DataFrame({"word": words[one], "minus_n": -n[other], "near": words[other]}, dtype=object)
        found = found.sort_values(["word", "minus_n", "near"])
        first = found.drop_duplicates("word")
        return first.assign(n_near=found.groupby("word").size().reindex(first["word"]).to_numpy())[["word", "n_near", "minus_n", "near"]]

    dealt = vocabulary.select("word", "n").mapInPandas(deal, "word string, n long, length int, leaf int, stored boolean")
    found = dealt.groupBy("length", "leaf").applyInPandas(search, "word string, n_near long, minus_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", F.col("near").alias("word"))).alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``forms`` (``word``, ``form``) with ``root``, where following forms from a word ends; the word itself without a form.

    Each step doubles the distance, so chains take the logarithm of their length in steps.
    """
    at = forms.select("word", F.coalesce("form", "word").alias("root")).checkpoint()
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        at = at.join(further, "root").select("word", F.col("next").alias("root"), (F.col("root") != F.col("next")).alias("moved")).checkpoint()
        if at.where("moved").isEmpty():
            return forms.join(at.drop("moved"), "word")
        at = at.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = 6, occurrences: int = 5, ratio: int = 5) -> DataFrame:
    """The frequent words of ``docs`` with the more common word that each is a variant of.

    Words are those of :func:`count_words` with at least so many ``letters`` and
    ``occurrences``.  Two are near if one inserted, deleted or replaced letter
    makes them equal.  ``form`` is a word's near word of largest ``n``, if that
    is at least ``ratio`` times the word's own, ``form_n`` its ``n``, ``n_near`` the
    number of near words and ``root`` where the forms lead.  NULL and empty texts
    have no words, and texts that repeat count each time.
    """
    words = count_words(docs, text).where((F.length("word") >= letters) & (F.col("n") >= occurrences)).checkpoint()
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    forms = (words.join(near_words(words), "word", "left")
             .select("word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                     F.when(is_form, -F.col("best.minus_n")).alias("form_n")).checkpoint())
    return follow_forms(forms).select("word", "form", "root", "n", "n_near", "form_n")
