import random

import numpy as np
import pytest

from citylens.llm import near_duplicates as nd
from tests.llm.rows import SENTENCE, documents, odd_documents


def shingles(text, size):
    w = (text or "").lower().split()
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def groups(texts, size, percent):
    """Every pair compared on whole sets."""
    sets = [shingles(t, size) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def variants(seed, n):
    """Made-up texts of 3 to 200 words, most of them with a few words of an earlier one changed."""
    rng, texts = random.Random(seed), []
    for _ in range(n):
        if texts and rng.random() < 0.75:
            w = rng.choice(texts).split()
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                w[rng.randrange(len(w))] = f"n{rng.randrange(10**6)}"
        else:
            w = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 8, 20, 60, 200]))]
        texts.append(" ".join(w))
    return texts


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_match_comparing_every_pair(spark, size, percent):
    texts = variants(size, 250)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(documents(spark, *texts), size, percent).collect()}
    assert got == {i: (len(shingles(t, size)), g) for i, (t, g) in enumerate(zip(texts, groups(texts, size, percent), strict=True))}


def test_large_groups_are_compared_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(nd, "GROUP_ROWS", 10)
    monkeypatch.setattr(nd, "BAND_ROWS", 10)
    base = SENTENCE.split() * 3
    texts = [" ".join([*base[:i], f"x{i}", *base[i:]]) for i in range(45)]
    got = {r.doc_id: r.component_id for r in nd.near_duplicates(documents(spark, *texts), 3, 85).collect()}
    assert list(dict(sorted(got.items())).values()) == groups(texts, 3, 85)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = nd.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {r.component_id for r in got if r.doc_id in (2, 3, 4)} == {2, 3, 4}
    assert nd.near_duplicates(docs.limit(0)).count() == 0
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 7
    assert {(r.doc_id, r.text) for r in kept.collect()} >= {(1, SENTENCE), (1, "another text"), (2, None)}


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [(1, "one two three four five six"), (1, "seven eight nine ten eleven twelve"), (None, "red green blue black white grey"),
             (2, "north south east west up down")]
    docs = spark.createDataFrame(texts + texts[:1], "doc_id long, text string")
    assert sorted(nd.drop_near_duplicates(docs).collect(), key=str) == sorted(map(tuple, texts), key=str)


@pytest.mark.parametrize("large", [1000, 20])
def test_copies_inside_a_large_family_meet(spark, monkeypatch, large):
    monkeypatch.setattr(nd, "LARGE_BAND", large)
    # Made-up texts: all share the words of one long passage, and pairs of them differ in one word.
    rng, common = random.Random(4), [f"c{i}" for i in range(120)]
    texts = []
    for i in range(1500):
        own = [f"o{rng.randrange(10**9)}" for _ in range(120)]
        texts += [" ".join(common + own), " ".join(common + own[:-1] + ["end"])]
    got = {r.doc_id: r.component_id for r in nd.near_duplicates(documents(spark, *texts), 3, 85).collect()}
    assert all(got[i] == i - i % 2 for i in range(len(texts)))


def test_sets_that_share_only_one_large_band_meet(spark, monkeypatch):
    monkeypatch.setattr(nd, "LARGE_BAND", 20)
    rng, rows = np.random.default_rng(3), []
    # Made-up registers: those of each pair differ in few places, and all sets share one band.
    for i in range(0, 60, 2):
        regs = rng.integers(1, 2**16, nd.REGISTERS).astype(np.uint16)
        near = np.where(np.arange(nd.REGISTERS) < 10, regs ^ 1, regs)
        rows += [(i, 100 + 50 * i, regs.tobytes(), [7]), (i + 1, 90 + 45 * i, near.tobytes(), [7])]
    links = nd._possible_links(spark.createDataFrame(rows, "id long, n long, registers binary, bands array<long>"), 85)
    assert {tuple(sorted(r)) for r in links.collect()} == {(i, i + 1) for i in range(0, 60, 2)}


def test_registers_estimate_similarity():
    texts = [" ".join(f"w{i}" for i in range(a, a + 1000)) for a in (0, 250)]
    hashes, counts = nd.shingle_sets(texts, 1)
    regs = nd.registers(hashes, counts)
    assert nd.similarity(regs[:1], regs[1:])[0][0] == pytest.approx(0.6, abs=0.15)
    assert np.all(counts == 1000)


def test_long_texts_are_hashed_piece_by_piece(monkeypatch):
    text = f"{SENTENCE} \n" * 50 + "x" * 500
    whole = nd.shingle_sets([text], 3)
    monkeypatch.setattr(nd, "PIECE_CHARS", 37)
    assert all(np.array_equal(a, b) for a, b in zip(whole, nd.shingle_sets([text], 3), strict=True))
