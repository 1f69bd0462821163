import random

import numpy as np

from citylens.llm import order_minhash as om
from tests.llm.rows import SENTENCE, documents, odd_documents


def entries(text):
    """The stretches that each hash function selects, numbered and sorted one by one."""
    hashes = om.numbered_stretches(text)
    chosen = []
    for factor in om._FACTORS[:, 0]:
        two = sorted(range(len(hashes)), key=lambda i: (int(hashes[i]) * int(factor) % 2**32, i))[:2]
        chosen.append(tuple(hashes[sorted(two)]))
    return chosen


def agreement(a, b):
    return sum(x == y for x, y in zip(a, b, strict=True)) / om.TUPLES


def test_fingerprints_agree_where_the_selected_stretches_do(spark):
    rng = random.Random(1)
    base = "".join(rng.choice("abcdefgh ") for _ in range(6000))
    texts = [base, base[:5500] + "zz" + base[5500:], base[3000:] + base[:3000], base[:40], "ab"]
    rows = {r.doc_id: r.fingerprint for r in om.with_fingerprint(documents(spark, *texts)).collect()}
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            got = spark.range(1).select(om.likeness(om.F.lit(rows[i]), om.F.lit(rows[j]))).first()[0]
            assert got == agreement(entries(a), entries(b))


def test_small_edits_stay_near_and_moved_halves_do_not():
    rng = random.Random(2)
    base = " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(400))
    half = len(base) // 2
    own, edited, moved = (entries(t) for t in (base, base[:900] + "new words" + base[909:], base[half:] + base[:half]))
    assert agreement(own, edited) > 0.9 > 0.7 > agreement(own, moved) > 0.3


def test_equal_stretches_are_numbered_in_order():
    stretches = om.numbered_stretches("abcdefgh" * 3)
    assert len(np.unique(stretches)) == len(stretches) == 17
    assert list(stretches[:8]) == list(om.numbered_stretches("abcdefgh" * 2)[:8])


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = om.with_fingerprint(docs, name="score").collect()
    assert len(rows) == docs.count() and {r.score for r in rows if r.doc_id in (2, 3)} == {""}
    assert len({r.score for r in rows if r.text == SENTENCE}) == 1 and {len(r.score) for r in rows} == {0, om.TUPLES * om.DIGITS}
    assert om.with_fingerprint(docs.limit(0)).count() == 0
