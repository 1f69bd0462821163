import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from citylens.llm import spelling
from tests.llm.rows import documents, odd_documents


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` and ``b`` equal, tried letter by letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts):
    """Every two words compared."""
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    rows = {}
    for w, n in words.items():
        around = sorted((x for x in words if near(w, x)), key=lambda x: (-words[x], x))
        form = around[0] if around and words[around[0]] >= 5 * n else None
        rows[w] = (form, n, len(around), words.get(form))
    found = set()
    for w, (form, *counts) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        found.add((w, form, root, *counts))
    return found


@pytest.mark.parametrize("task_words", [20_000, 10])
def test_variants_match_comparing_every_pair(spark, monkeypatch, task_words):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    rng, texts = random.Random(1), []
    words = ["".join(rng.choice("abÀéxy") for _ in range(rng.choice([6, 7, 7, 8]))) for _ in range(60)]
    for w in words:
        texts += [f"{w}, {w.upper()} 1{w}"] * rng.choice([2, 10, 60])
        for _ in range(3):
            at = rng.randrange(len(w))
            texts += [w[:at] + rng.choice(["", "b", "é"]) + w[at + rng.randrange(2):]] * rng.choice([4, 5, 9])
    assert {tuple(r) for r in spelling.spelling_variants(documents(spark, *texts)).collect()} == variants(texts)


def test_chains_of_forms_end_at_one_root(spark):
    # Made-up words: each differs from the next by one letter and is five times rarer.
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb"]
    texts = [w for i, w in enumerate(chain) for _ in range(5 ** (4 - i))]
    got = {r.word: r.root for r in spelling.spelling_variants(documents(spark, *texts)).collect()}
    assert got == dict.fromkeys(chain, "aaaaaa")


def test_boxes_hold_every_point_near_them():
    rng = np.random.default_rng(1)
    points = rng.integers(0, spelling.MOST + 1, (500, spelling.LETTERS)).astype(np.int8) * (rng.random((500, spelling.LETTERS)) < 0.1)
    tree, leaves = spelling.build_tree(points, 20)
    held = {leaf: set(rows) for leaf, rows in spelling.within(tree, points, 0)}
    assert len(held) == leaves and sorted(x for rows in held.values() for x in rows) == list(range(500))
    seen = {(leaf, x) for leaf, rows in spelling.within(tree, points, 2) for x in rows}
    far = np.abs(points[:, None].astype(int) - points[None]).sum(axis=2)
    assert all((leaf, x) in seen for leaf, rows in held.items() for y in rows for x in np.flatnonzero(far[y] <= 2))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    # The only word of six letters and more in them stands once in each copy of the sentence.
    assert [tuple(r) for r in spelling.spelling_variants(docs, letters=5, occurrences=2003).collect() if r.word == "quick"] == [
        ("quick", None, "quick", 2003, 0, None)]
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_counting_holds_one_text_of_a_batch_at_a_time():
    batch = pa.RecordBatch.from_pydict({"text": ["straw berry " * 40_000] * 60})
    tracemalloc.start()
    parts = list(spelling.count_batches(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [p.to_pydict() for p in parts] == [{"word": ["straw", "berry"], "n": [2_400_000] * 2}]
    assert peak < batch.nbytes / 2
