"""Small documents with the cases that every text operator must stand: made up for the tests."""

from __future__ import annotations

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, _words string"

SENTENCE = "the quick brown fox jumps over the lazy dog while seven small birds watch from an old oak tree"


def documents(spark, *texts):
    """A document per text; the last two columns clash with names that operators add or use."""
    rows = [(i, t, "en", f"s{i % 3}", 0, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def odd_documents(spark):
    """NULLs in every column, empty and very long texts, repeated rows and repeated ids."""
    rows = [(1, SENTENCE, "en", "a", 1, None, None), (1, SENTENCE, "en", "a", 1, None, None), (2, None, None, None, None, None, None),
            (3, "", "en", "", 0, "x", "y"), (None, SENTENCE, "en", "b", 1, "x", "y"), (4, " \n\t ", None, "b", 3, "x", "y"),
            (5, f"{SENTENCE} " * 2000, "en", "b", 1, "x", "y"), (6, "x" * 100_000, "en", None, 1, "x", "y"), (1, "another text", "de", "a", 1, "x", "y")]
    return spark.createDataFrame(rows, DOC_SCHEMA)
