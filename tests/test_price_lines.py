"""Raw price-line parsing against a plain-Python statement of the rule, and the ingest ledger."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pyarrow.parquet as pq

from citylens.operators import price_lines as pl
from citylens.plans import jobs
from tests.conftest import data_dir

_ID = re.compile(r"-?[0-9]{1,18}")
_PRICE = re.compile(r"[0-9]+\.?[0-9]*|\.[0-9]+")


def python_parse(line: str):
    """The validity rule written directly in Python; returns (city, product, price) or None."""
    if line.startswith("\ufeff"):
        line = line[1:]
    fields = line.split(";")
    if len(fields) != 3:
        return None
    a, b, c = (f.strip(" ") for f in fields)
    if not (_ID.fullmatch(a) and _ID.fullmatch(b) and _PRICE.fullmatch(c)):
        return None
    if len(c.split(".")[0].lstrip("0")) > 15:
        return None
    return int(a), int(b), float(c)


# Made-up lines for the test, covering each way a line can fail or pass.
ODD_LINES = [
    "1;2;3.5", "\ufeff1;2;3.5", "\ufeff\ufeff1;2;3.5", " 1 ; 2 ; 3.50 ", "1;2;12,50", "1;2;", ";2;3",
    "1;2;3;4", "1;2", "", "city_id;product_id;price", "1;2;NaN", "1;2;-3", "1;2;3 руб.",
    "1;2;1e39", "1\t2\t3", "1;2;3\x00", "-5;-6;0.5", "1;2;.5", "1;2;5.", "1;2;.", "1;2;1.2.3",
    "1;2;999999999999999.99", "1;2;1000000000000000", "1;2;0001000000000000000.5",
    "1234567890123456789;2;3", "123456789012345678;2;3", "1;2;3\n", "1;2; 3", "1;2;+3",
]


def test_parser_matches_python_rule_on_odd_lines(spark):
    rows = [(i, "rs_price_20220101_0000000.csv", i + 1, s, dt.datetime(2022, 1, 1))
            for i, s in enumerate(ODD_LINES)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string, "
                                        "received_at timestamp")
    got = {r.line_id: (r.city_id, r.product_id, r.price) for r in pl.parse_price_lines(lines).collect()}
    want = {i: python_parse(s) for i, s in enumerate(ODD_LINES) if python_parse(s) is not None}
    assert got == want
    bad = {r.line_id for r in pl.quarantine_price_lines(lines).collect()}
    assert bad == set(range(len(ODD_LINES))) - set(want)


def test_parser_matches_python_rule_on_delivered_lines(spark):
    for scale in ("sf0.01", "odd"):
        base = data_dir(scale)
        table = pq.read_table(f"{base}/price_lines.parquet").to_pylist()
        want = {r["line_id"]: python_parse(r["line"]) for r in table}
        want = {k: v for k, v in want.items() if v is not None}
        parsed = pl.parse_price_lines(spark.read.parquet(f"{base}/price_lines.parquet"))
        got = {r.line_id: (r.city_id, r.product_id, r.price) for r in parsed.collect()}
        assert got == want


def test_ingest_is_idempotent(spark):
    base = data_dir("sf0.001")
    store = tempfile.mkdtemp(prefix="citylens-ingest-")
    first = jobs.ingest_price_lines(spark, base, store).count()
    again = jobs.ingest_price_lines(spark, base, store)
    assert again.count() == first
    assert again.select("line_id").distinct().count() == first
    quarantine = spark.read.parquet(f"{store}/quarantine")
    assert quarantine.count() + first == spark.read.parquet(f"{base}/price_lines.parquet").count()


def test_late_lines_use_utc_dates(spark):
    rows = [(1, "rs_price_20220105_0000001.csv", 1, "1;2;3", dt.datetime(2022, 1, 5, 23, 59)),
            (2, "rs_price_20220105_0000001.csv", 2, "1;2;3", dt.datetime(2022, 1, 6, 0, 1)),
            (3, "rs_price_2022_0000001.csv", 1, "x", dt.datetime(2022, 3, 1)),
            (4, "rs_price_20221340_0000001.csv", 1, "x", dt.datetime(2023, 3, 1))]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string, "
                                        "received_at timestamp")
    got = [(r.line_id, r.days_late) for r in pl.late_price_lines(lines).collect()]
    assert got == [(2, 1)]


def test_file_summary_matches_python(spark):
    base = data_dir("odd")
    rows = pq.read_table(f"{base}/price_lines.parquet").to_pylist()
    want = {}
    for r in rows:
        w = want.setdefault(r["file_name"], [0, 0, r["received_at"], r["received_at"], r["line_no"]])
        w[0] += 1
        w[1] += python_parse(r["line"]) is not None
        w[2] = min(w[2], r["received_at"])
        w[3] = max(w[3], r["received_at"])
        w[4] = max(w[4], r["line_no"])
    got = {r.file_name: [r.line_cnt, r.valid_cnt, r.max_line_no]
           for r in jobs.price_lines_file_summary(spark, base).collect()}
    assert got == {k: [v[0], v[1], v[4]] for k, v in want.items()}
