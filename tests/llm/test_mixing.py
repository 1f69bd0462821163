from fractions import Fraction

import pytest

from citylens.llm.mixing import emit_copies, mix_sources, source_targets
from tests.llm.rows import odd_documents


def shared_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, cut at the most, share again until nothing is above."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        rest = Fraction(sum(sizes.values()) - sum(target.values()))
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return target | share
        target |= {s: Fraction(most * sizes[s]) for s in over}
        open_ -= over
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 5, "c": 1, None: 20}, {"a": 7}, {"a": 0, "b": 3},
                                   {"a": 1, "b": 2, "c": 3, "d": 400, "é": 5, "z": 6}])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx({s: float(t) for s, t in shared_targets(sizes).items()})


def test_taken_words_are_near_the_targets_and_reruns_agree(spark):
    rows = [(i, "w " * (i * i % 50), f"s{min(i % 9, 3)}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).collect()
    taken = {}
    for r in mixed:
        assert 0 <= r.copies <= 3
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    target = {r.source: r.target for r in mixed}
    assert all(abs(taken[s] - target[s]) <= 25 for s in target)
    again = mix_sources(docs.repartition(7))
    assert {(r.doc_id, r.copies) for r in again.collect()} == {(r.doc_id, r.copies) for r in mixed}
    assert emit_copies(again).count() == sum(r.copies for r in mixed)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert mix_sources(docs).count() == docs.count()
    assert mix_sources(docs.limit(0)).count() == 0
