"""Rule ledger for document quality: measure once, decide as often as needed.

``rule_ledger`` evaluates every rule on every document once and keeps the
measurements together with one bit per failed rule.  A policy is a version name
and the rules that count in it, so changing a policy is a bitwise AND over the
ledger instead of another pass over the texts, and ``rule_ablations`` says from
the same bits what each rule rejects, alone and together with others.

All of it is column expressions: a document is one row in, one row out, with no
shuffle.  Sorting the windows of a text costs n log n in its own length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.columns import WHITE_SPACE, count_chars, let, read_table, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Bit i of a ledger's ``failed`` belongs to the i-th rule: the condition under which a document fails.
# New rules go at the end, so that stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "symbols": "10 * n_symbols > 3 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named choice of rules; a document is kept when it fails none of them."""

    version: str
    rules: tuple[str, ...]

    def mask(self) -> int:
        return sum(1 << i for i, name in enumerate(RULES) if name in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_windows"))
STANDARD = Policy("standard", tuple(RULES))


def window_hashes(tokens: Column, size: int) -> Column:
    """64-bit hashes of all windows of ``size`` words; none for texts of fewer words.

    Hashes of windows of 1, 2, 4, ... words are each made from two of the size
    before, so a window costs a few operations whatever its size.
    """
    def widened(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    hashes, span = F.transform(tokens, lambda w: F.xxhash64(w)), 1
    while span < size:
        step = min(span, size - span)
        hashes, span = widened(hashes, step), span + step
    return F.slice(hashes, F.lit(1), F.greatest(F.size(tokens) - (size - 1), F.lit(0)))


def covered_words(hashes: Column, size: int) -> Column:
    """Number of words inside windows whose hash occurs twice or more, from all windows in text order.

    Equal windows meet by sorting, and the union of their spans is summed over
    their sorted positions.
    """
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = let(placed, lambda p: F.transform(
        F.filter(p, lambda x, i: F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))),
        lambda x: x["i"]))
    start = F.struct(F.lit(0).alias("total"), F.lit(-size).alias("last"))
    return F.aggregate(
        F.sort_array(twins), start,
        lambda a, i: F.struct((a["total"] + F.least(F.lit(size), i - a["last"])).alias("total"), i.alias("last")),
        lambda a: a["total"])


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with measurements of ``text`` and the bitmask ``failed`` of the rules it breaks.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``,
    ``n_repeat_words`` and ``failed`` (all bigint), replacing columns of those
    names.  A NULL text counts as an empty one, which fails ``too_few_words``.
    Repeated rows are judged alike, each on its own.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({
        "_words": words(body),
        "_lines": F.filter(F.split(body, "\n"), lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0),
        "word_chars": F.length(F.translate(body, WHITE_SPACE, "")).cast("long"),
        "n_symbols": count_chars(body, SYMBOLS).cast("long")})
    hashed = split.withColumns({
        "_windows": window_hashes(F.col("_words"), WINDOW),
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
    # Most texts repeat no window, which the distinct count tells without sorting.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    measured = (hashed.withColumn("n_repeat_words", F.when(repeats, covered_words(F.col("_windows"), WINDOW))
                                  .otherwise(0).cast("long"))
                .drop("_words", "_lines", "_windows"))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]))


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a ledger row breaks none of the rules of ``policy``."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask()).cast("long")) == 0


def only_rule(policy: Policy, failed: str = "failed") -> Column:
    """The one rule of ``policy`` that a ledger row breaks, without which it would be kept; NULL if none or several."""
    bits = F.col(failed).bitwiseAND(F.lit(policy.mask()).cast("long"))
    return F.coalesce(*[F.when(bits == (1 << i), F.lit(name)) for i, name in enumerate(RULES)])


def rule_ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """What each rule of ``policy`` rejects: one row per rule.

    ``n_failed`` documents break the rule and ``n_only`` break no other rule of
    the policy, so they would return if the rule were dropped.  The ledger is
    first counted by bitmask, which leaves at most 2^rules rows.
    """
    masks = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask()).cast("long")).alias("bits"))
             .agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                                for i, name in enumerate(RULES) if name in policy.rules]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (masks.select("bits", "n", rules.alias("r")).groupBy("r.rule")
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"))
            .withColumn("policy", F.lit(policy.version)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and verdicts of the base and the standard policy for every document."""
    ledger = rule_ledger(read_table(spark, base_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"), "failed",
                         only_rule(STANDARD).alias("only_rule"))
