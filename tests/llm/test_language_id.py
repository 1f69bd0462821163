import itertools
import os

import numpy as np
import pytest

from citylens.llm.language_id import FLOOR, PieceModel, fit_pieces, identify_languages
from tests.llm.rows import odd_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = {"en": "the house is near the river and the children are playing with their friends",
         "de": "das haus ist nahe dem fluss und die kinder spielen mit ihren freunden",
         "fr": "la maison est près de la rivière et les enfants jouent avec leurs amis"}


def test_a_word_is_summed_over_all_segmentations():
    p = np.array([[0.0], [0.2], [0.1], [0.3], [0.4]])
    pieces = {" ": 1, "a": 2, "b": 3, "ab": 4}
    model = PieceModel(pieces, ["x"], p)
    model.log_likelihoods({"abab"})
    total, word = 0.0, " abab"
    for cuts in itertools.product([0, 1], repeat=4):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [5]
        parts = [word[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        total += np.prod([p[pieces.get(x, 0), 0] + (FLOOR if len(x) == 1 else 0) for x in parts])
    assert np.exp(model.known["abab"][0]) == pytest.approx(total)


def test_languages_and_odd_rows(spark):
    rows = [(" ".join(t.split()[i % 4:]), lang) for lang, t in TEXTS.items() for i in range(8)] + [(None, "en"), ("x", None)]
    model = fit_pieces(spark.createDataFrame(rows, "text string, lang string"), PATH)
    new = spark.createDataFrame([("the friends are near", "en"), ("die freunde spielen", "de"), ("les amis jouent", "fr"), ("12 !?", "und"), (None, "und")],
                                "text string, want string")
    for r in identify_languages(new, model).collect():
        assert r.lang_pred == r.want and 0 <= r.score <= 1
    docs = odd_documents(spark)
    assert identify_languages(docs, model).count() == docs.count()
    assert identify_languages(docs.limit(0), model).count() == 0


def test_without_labels_every_language_is_unknown(spark):
    model = fit_pieces(spark.createDataFrame([], "text string, lang string"), PATH)
    assert {r.lang_pred for r in identify_languages(odd_documents(spark), model).collect()} == {"und"}
