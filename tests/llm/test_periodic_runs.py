import hashlib
import random

import pytest

from citylens.llm import periodic_runs as pr
from tests.llm.rows import SENTENCE, documents, odd_documents


def runs(words):
    """Every period tried at every place."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            part = words[start:start + length]
            smallest = all(part[r:] != part[:-r] for r in range(1, q))
            if i > start and length >= max(6, 4 * q) and smallest:
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words):
    dropped = {i for s, length, q in runs(words) for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("splits", [50, 1])
def test_runs_match_trying_every_period(monkeypatch, splits):
    monkeypatch.setattr(pr, "MAX_SPLITS", splits)
    rng = random.Random(splits)
    for _ in range(500):
        texts = []
        for _ in range(3):
            phrase = [rng.choice("abc") for _ in range(rng.randrange(12))]
            texts.append([rng.choice("abxyz") for _ in range(rng.randrange(9))] + phrase * rng.randrange(7) + phrase[:3]
                         + [rng.choice("ab") for _ in range(rng.randrange(12))])
        got = [([tuple(r.values()) for r in found], text) for found, text in pr.find_runs([" ".join(t) for t in texts])]
        assert got == [(runs(t), collapsed(t)) for t in texts]


def test_digests_name_the_run_of_most_repeats(spark):
    texts = ["so on " * 5 + "then " + "a b c " * 8, SENTENCE, "ha ha\tha\nha ha ha ho"]
    rows = {r.doc_id: r for r in pr.run_digests(pr.collapse_runs(documents(spark, *texts))).collect()}
    assert tuple(rows[0])[1:6] == (2, 11, 24, 3, 8000) and tuple(rows[1])[1:6] == (0, None, None, None, None)
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,10,2\n11,24,3\n").hexdigest()
    assert rows[2].collapsed_sha256 == hashlib.sha256(b"ha ho").hexdigest() and rows[1].runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = pr.collapse_runs(docs)
    assert found.columns == [*docs.columns, "runs", "collapsed"]
    rows = found.collect()
    assert len(rows) == docs.count() and {r.collapsed for r in rows if r.doc_id in (2, 3, 4)} == {""}
    assert [r.collapsed for r in rows if r.doc_id == 5] == [SENTENCE]
    assert pr.run_digests(pr.collapse_runs(docs.limit(0))).count() == 0
