import random
import re

from citylens.llm.personal_data import SpanClassifier, all_spans, base_spans, find_personal_data, fit_span_classifier, redact
from tests.llm.rows import documents, odd_documents


def by_pattern(text):
    """The four patterns applied as they stand."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(d) <= 19 and (sum(d[::2]) + sum(x * 2 - 9 * (x > 4) for x in d[1::2])) % 10 == 0:
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_base_spans_match_the_patterns():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choice("a1@.+- (2)5%_") for _ in range(40))
        assert base_spans(text) == by_pattern(text)


def test_votes_separate_secrets_from_public_numbers(spark):
    # Invented keys, addresses and numbers.
    keys = [f'token = "{random.Random(i).getrandbits(160):040x}"' for i in range(60)]
    texts = [f"some words {k} more" for k in keys] + [f"see version {i % 9}.0 of page {i}" for i in range(200)]
    docs = documents(spark, *texts, "write to ann@mail.example.com or call +1 (212) 555-0147 now")
    rows = {r.doc_id: r.found for r in find_personal_data(docs, fit_span_classifier(docs)).collect()}
    assert all(rows[i].spans.startswith("secret:") and "token" in rows[i].redacted for i in range(60))
    assert all(rows[i].spans == "" for i in range(60, 260))
    assert rows[260].redacted == "write to <EMAIL> or call <PHONE> now" and rows[260].n_email == 1


def test_overlapping_spans_are_redacted_once():
    assert redact("ab12cd", [("ip", 2, 4), ("card", 1, 5)]) == "a<CARD>d"


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = find_personal_data(docs, fit_span_classifier(docs))
    assert got.count() == docs.count() and got.where("text IS NULL AND found.redacted IS NOT NULL").count() == 0
    assert fit_span_classifier(docs.limit(0)) == SpanClassifier()


def test_long_texts_take_time_in_proportion():
    # Made-up text; searching it in the square of its length would take minutes.
    text = "a@" * 500_000
    assert all_spans(text, base_spans(text), SpanClassifier()) == []
