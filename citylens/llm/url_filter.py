"""Allow and block verdicts for web addresses from a list of pattern rules.

Each rule is filed under the rarest of the literal tokens that any address it
matches must contain.  An address looks its tokens up in that index and runs
the regular expressions of the few rules found there, not those of the list.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.columns import ascii_lower, read_table
from citylens.operators.joins import sized_broadcast


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` runs on host and path joined; every address it fits contains all ``tokens``.

    Among the rules that fit an address the one of the highest ``priority`` decides.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    priority: int
    listed: bool = False


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with all its subdomains and the paths that start with the rest of ``site``.

    ``site`` reads ``host/path``.  Longer rules win over shorter ones and all of
    them over pattern rules.
    """
    host, _, path = site.partition("/")
    whole = re.findall(r"[a-z0-9]+", host) + re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", path)
    return UrlRule(site, verdict, rf"^([^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(whole), 1000 + len(site), True)


def host_word_rule(*words: str) -> UrlRule:
    """A rule that blocks hosts with all these words, in any order, in one of their labels."""
    label = "".join(rf"(?=[^./]*\b{re.escape(w)}\b)" for w in words)
    return UrlRule("host " + " ".join(words), "block", rf"^([^/]*\.)?{label}", words, len("".join(words)))


def folder_rule(folder: str) -> UrlRule:
    """A rule that blocks what lies in a folder of this name; a page of that name may be an article about it."""
    return UrlRule(f"folder {folder}", "block", rf"^[^/]*/(.*/)?{re.escape(folder)}/", tuple(folder.split("-")), len(folder))


# Words that name what a site offers, and pairs of words that do so only together.
WORDS = {
    "gambling": "casino casinos betting sportsbook gambling roulette blackjack baccarat poker jackpot jackpots",
    "medicines": "viagra cialis levitra tramadol xanax",
    "tracking": "adserver adservers adservice adtracker clicktracker popunder popunders",
    "adult": "porn porno pornos xxx hentai camgirls sexcam sexcams",
}
PAIRS = {
    "gambling": ("free online best live win bonus sports", "bet bets slot slots casino casinos poker bingo lotto wager"),
    "medicines": ("cheap discount buy online generic diet", "pills meds viagra cialis pharmacy steroids"),
    "spam": ("spam seo link links", "farm farms blast bot bots"),
    "tracking": ("ad ads click clicks banner pixel", "track tracker tracking server serve serving exchange"),
    "adult": ("adult adults sexy nude sex", "x cam cams chat dating tube video videos pics movies"),
}


def word_rules() -> list[UrlRule]:
    """Rules for all words and pairs, the pairs also written as one word, in hosts and folders."""
    pairs = [(a, b) for left, right in PAIRS.values() for a in left.split() for b in right.split()]
    single = {w for words in WORDS.values() for w in words.split()} | {x for a, b in pairs for x in (a + b, b + a)}
    folders = single | {x for a, b in pairs for x in (f"{a}-{b}", f"{b}-{a}")}
    return [*[host_word_rule(w) for w in sorted(single)], *[host_word_rule(a, b) for a, b in pairs],
            *[folder_rule(f) for f in sorted(folders)]]


RULES = (
    site_rule("block", "net/"), site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"), site_rule("allow", "org/fr/"),
    *word_rules(),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def url_tokens(address: Column) -> Column:
    """The distinct runs of ASCII letters and digits."""
    return F.array_distinct(F.regexp_extract_all(address, F.lit("[A-Za-z0-9]+"), F.lit(0)))


def rule_index(spark: SparkSession, addresses: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """``rules`` with the ``token`` of each that is the rarest in ``addresses`` (ties: the first by name)."""
    table = spark.createDataFrame(
        [(r.name, r.verdict, r.pattern, list(r.tokens), r.priority, r.listed) for r in rules],
        "name string, verdict string, pattern string, tokens array<string>, priority int, listed boolean")
    asked = table.select("*", F.explode("tokens").alias("token")).drop("tokens")
    counts = (addresses.select(F.explode(url_tokens(F.col("address"))).alias("token"))
              .join(sized_broadcast(asked.select("token").distinct()), "token", "left_semi")
              .groupBy("token").agg(F.count("*").alias("n")))
    best = F.min_by(F.struct("token", "verdict", "pattern", "priority", "listed"),
                    F.struct(F.coalesce("n", F.lit(0)), "token")).alias("r")
    return asked.join(counts, "token", "left").groupBy("name").agg(best).select("name", "r.*")


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    ``rule`` names the site rule that decided, or is NULL when a pattern rule or
    ``default`` did.  Addresses that are NULL or have no ``://`` have an empty host
    and path and get ``default``.  Columns of the four names are replaced.  Every
    row is judged on its own, so repeated rows and ids stay apart.
    """
    spark = pages.sparkSession
    parts = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    address = F.concat("host", "path")
    index = rule_index(spark, parts.select(address.alias("address")), rules).checkpoint()
    # A row is carried once through the lookup: its candidates meet again inside the task that split them.
    row = F.struct(*[F.col(f"`{c}`") for c in parts.columns if c not in ("rule", "verdict")]).alias("row")
    numbered = parts.select(F.monotonically_increasing_id().alias("id"), row, address.alias("address"))
    split = numbered.withColumn("token", F.explode_outer(url_tokens(F.col("address"))))
    fits = F.col("address").isNotNull() & F.expr("rlike(address, pattern)")
    found = split.join(sized_broadcast(index), "token", "left")
    best = F.max(F.when(fits, F.struct("priority", "name", "verdict", "listed"))).alias("best")
    judged = found.groupBy("id").agg(F.first("row").alias("row"), best)
    return judged.select("row.*", F.when(F.col("best.listed"), F.col("best.name")).alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path and verdict of every page's address."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
