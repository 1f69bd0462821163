"""Chat conversations as training windows under a token budget.

Prefix sums of turn tokens cut a conversation into spans of whole turns.  Each
window starts with the conversation's leading system turn and a limited number
of tokens of earlier turns as context; both are masked when they were targets
before, so that every assistant text is learned exactly once.

The turns are shuffled once, by conversation.  All later steps keep that
partitioning and read a conversation in order as a stream that can spill.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.llm.columns import let

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

# Strings that chat templates give a meaning: inside a text they get a backslash after their first character.
CONTROL = (TURN_START, TURN_END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
_CONTROL_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)


def escape(text: Column) -> Column:
    """``text`` without control strings: those, escaped or not, get one more backslash."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL_TAILS})", "$1$2$3")


def turn_tokens(text: Column) -> Column:
    """Estimated tokens of a turn: a token per four characters, and four for its markers."""
    return F.ceil(F.length(text) / 4) + 4


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Training windows of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per window: ``conv_id``, ``window`` (from 1), ``n_repeated`` (leading
    turns that an earlier window already holds), ``formatted`` and ``loss``, the
    spans (``start`` in code points from 0, ``length``) of assistant texts to learn.

    A window holds at most ``budget`` tokens besides the system turn, of which at
    most ``history`` repeat earlier turns.  Only a turn that is longer than half
    of the rest stands in a window of its own, whole, whatever its length.
    NULL texts and roles count as empty; rows without ``conv_id`` form one
    conversation; rows that share a turn number follow each other by role and
    text, and repeated rows stay.  Columns other than the four are left out.
    """
    half = (budget - history) // 2
    conv = Window.partitionBy("conv_id")
    in_order = conv.orderBy("turn", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
              .withColumn("tokens", turn_tokens(F.col("text")))
              .withColumn("large", F.col("tokens") > half)
              .withColumns({"tokens_before": F.coalesce(F.sum("tokens").over(before), F.lit(0)),
                            "large_before": F.coalesce(F.sum(F.col("large").cast("int")).over(before), F.lit(0)),
                            "place": F.row_number().over(in_order)}))
    span = F.struct("large_before", "large", F.floor(F.col("tokens_before") / half).alias("part"))
    turn = F.struct("place", "role", "text", "tokens")
    windows = (placed.groupBy("conv_id", span.alias("span"))
               .agg(F.sort_array(F.collect_list(turn)).alias("fresh")))
    by_span = conv.orderBy("span")
    windows = windows.withColumns({
        "window": F.row_number().over(by_span),
        "earlier": F.coalesce(F.lag("fresh").over(by_span), F.slice("fresh", 1, 0)),
        "lead": F.first(F.get("fresh", F.lit(0))).over(by_span.rowsBetween(Window.unboundedPreceding, 0))})
    tail_tokens = F.transform("earlier", lambda x, i: F.aggregate(
        F.filter("earlier", lambda y: y["place"] >= x["place"]), F.lit(0).cast("long"), lambda a, y: a + y["tokens"]))
    is_system = (F.col("window") > 1) & (F.col("lead.role") == "system")
    context = F.filter(F.arrays_zip(F.col("earlier").alias("turn"), tail_tokens.alias("tail")),
                       lambda x: (x["tail"] <= history) & ~(is_system & (x["turn"]["place"] == 1)))
    repeated = F.concat(F.when(is_system, F.array("lead")).otherwise(F.slice("earlier", 1, 0)),
                        F.transform(context, lambda x: x["turn"]))
    return (windows.withColumn("repeated", repeated)
            .withColumn("n_repeated", F.size("repeated"))
            .withColumn("parts", F.transform(
                F.concat("repeated", "fresh"),
                lambda x, i: F.struct(F.concat(F.lit(TURN_START), F.url_encode(x["role"]), F.lit("\n")).alias("head"),
                                      escape(x["text"]).alias("body"),
                                      ((x["role"] == "assistant") & (i >= F.col("n_repeated"))).alias("target"))))
            .select("conv_id", "window", "n_repeated",
                    F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(f"{TURN_END}\n"))), "")
                    .alias("formatted"),
                    _loss_spans(F.col("parts")).alias("loss")))


def _loss_spans(parts: Column) -> Column:
    """Where the bodies of target turns lie in the joined text."""
    end = len(TURN_END) + 1
    sizes = F.transform(parts, lambda p: F.struct(F.length(p["head"]).alias("head"), F.length(p["body"]).alias("body"),
                                                  p["target"].alias("target")))
    spans = let(sizes, lambda s: F.transform(s, lambda p, i: F.struct(
        (F.aggregate(F.slice(s, F.lit(1), i), F.lit(0), lambda a, q: a + q["head"] + q["body"] + end) + p["head"])
        .alias("start"), p["body"].alias("length"), p["target"].alias("target"))))
    return F.transform(F.filter(spans, lambda p: p["target"]), lambda p: F.struct(p["start"], p["length"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a window's text, as an array of (``role``, ``text``)."""
    rows = F.filter(F.split(formatted, re.escape(TURN_END) + "\n"), lambda x: x != "")
    return F.transform(rows, lambda x: F.struct(
        F.url_decode(F.substring_index(F.substr(x, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(x, F.instr(x, "\n") + 1)).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What a conversation's windows hold, read back from their text: for comparing with the source.

    One row per conversation: ``n_turns`` and ``turns_sha256`` over role, newline,
    text, newline of each turn once; ``loss_chars`` and ``loss_sha256`` over the
    unescaped text under the loss mask; ``formatted_chars`` over all windows.
    """
    fresh = F.filter(read_turns(F.col("formatted")), lambda x, i: i >= F.col("n_repeated"))
    learned = F.array_join(F.transform("loss", lambda s: unescape(
        F.substr(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    read = windows.select("conv_id", "window", F.length("formatted").alias("chars"), fresh.alias("turns"),
                          learned.alias("learned"))
    one = F.struct("window", F.size("turns").alias("n"), "learned", F.array_join(
        F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "").alias("all"))
    joined = read.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("w"),
                                         F.sum("chars").alias("formatted_chars"))
    whole = joined.select("conv_id", "formatted_chars",
                          F.aggregate("w", F.lit(0).cast("long"), lambda a, x: a + x["n"]).alias("n_turns"),
                          F.array_join(F.col("w.all"), "").alias("all"), F.array_join(F.col("w.learned"), "").alias("learned"))
    return whole.select("conv_id", "n_turns", F.sha2("all", 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        "formatted_chars")
