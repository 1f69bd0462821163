from collections import Counter

from citylens.llm.quality_rules import BASE, STANDARD, Policy, document_quality, only_rule, passes, rule_ablations, rule_ledger
from tests.conftest import data_dir
from tests.llm.rows import SENTENCE, documents, odd_documents


def repeated_words(text, size=8):
    w = text.split()
    windows = [tuple(w[i:i + size]) for i in range(len(w) - size + 1)]
    n = Counter(windows)
    return len({j for i, x in enumerate(windows) if n[x] > 1 for j in range(i, i + size)})


def test_repeated_windows_match_a_direct_count(spark):
    texts = [SENTENCE, f"{SENTENCE} {SENTENCE}", "a " * 9, "a " * 8, "a b " * 20, f"{SENTENCE} x {SENTENCE[:60]} y {SENTENCE}", "one two"]
    got = {r.doc_id: r.n_repeat_words for r in rule_ledger(documents(spark, *texts)).collect()}
    assert got == {i: repeated_words(t) for i, t in enumerate(texts)}


def test_measures(spark):
    r = rule_ledger(documents(spark, "é #a\n\nb|\né #a\n \n")).first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines) == (5, 8, 3, 3, 1)


def test_odd_rows_keep_their_number_and_columns(spark):
    docs = odd_documents(spark)
    ledger = rule_ledger(docs)
    rows = ledger.where(~passes(BASE)).collect()
    assert ledger.count() == docs.count() and {2, 3, 4, 5, 6} <= {r.doc_id for r in rows}
    assert rule_ledger(docs.limit(0)).count() == 0


def test_ablations_count_what_only_one_rule_rejects(spark):
    ledger = rule_ledger(documents(spark, SENTENCE + " again and again", "few words", "# # # few", SENTENCE + " a b c"))
    got = {r.rule: (r.n_failed, r.n_only) for r in rule_ablations(ledger, STANDARD).collect()}
    assert got["too_few_words"] == (2, 1) and got["symbols"] == (1, 0)
    assert rule_ablations(ledger, Policy("symbols", ("symbols",))).first().n_only == 1


def test_each_document_names_the_only_rule_that_rejects_it(spark):
    ledger = rule_ledger(documents(spark, SENTENCE + " again and again", "few words", "# # # few"))
    assert {r.doc_id: r.rule for r in ledger.select("doc_id", only_rule(STANDARD).alias("rule")).collect()} == {0: None, 1: "too_few_words", 2: None}
    assert "only_rule" in document_quality(spark, data_dir("sf0.001")).columns
