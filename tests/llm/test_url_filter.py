import re

from citylens.llm.url_filter import RULES, judge_urls

URLS = [None, "", "no scheme", "http://", "http://a.NET/x", "https://a.example.net/en/1?x#y", "https://example.net/en", "http://notexample.com/de/1",
        "http://x.example.com/de/1", "http://EXAMPLE.com/DE/1", "http://b.org/fr/", "http://b.org/fr", "http://b.org?u=http://c.net/", "http://a.net",
        "http://www.casino-win.example.org/en/1", "http://mycasino-winner.example.org/", "http://é.org/fr/\nx", "http://a.net:80/", "x://y://z.net/"]


def expected(url):
    """All rules tried on the address, one after the other."""
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if re.search(r.pattern, host + path)]
    best = max(fits, key=lambda r: (r.priority, r.name), default=None)
    return host, path, best.name if best and best.listed else None, best.verdict if best else "allow"


def test_verdicts_match_trying_every_rule(spark):
    rows = [(i, u, "clash") for i, u in enumerate(URLS)] + [(4, URLS[4], None), (None, URLS[4], None)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == expected(r.url)


def test_word_rules_cover_whole_families():
    blocked = ["http://www.casino-bonus.org/", "http://online-bets.org/a", "http://bets-online.org", "http://freebets.org/", "http://casino-win.org/",
               "http://free-bets.org/", "http://cheap-pills.org/", "http://spam-farm.org/", "http://ads-track.org/", "http://adult-x.org/", "http://a.org/online-casino/1"]
    allowed = ["http://adult-education.org/", "http://free.bets-museum.org/", "http://a.org/news/casino", "http://sussex.org/", "http://online.org/pills"]
    assert [expected(u)[3] for u in blocked] == ["block"] * len(blocked)
    assert [expected(u)[3] for u in allowed] == ["allow"] * len(allowed)
    assert len({r.name for r in RULES}) == len(RULES)


def test_site_rules(spark):
    urls = ["http://a.example.net/en/1", "http://a.example.net/de/1", "http://net/", "http://planet/", "http://example.com/de/"]
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert {r.url: r.rule for r in got} == dict(zip(urls, ["example.net/en/", "net/", "net/", None, "example.com/de/"], strict=True))


def test_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
