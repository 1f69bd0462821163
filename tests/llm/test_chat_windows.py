import hashlib

import pytest

from citylens.llm.chat_windows import chat_windows, conversation_digests, escape, read_turns, unescape
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, tokens string"


def rows(*turns):
    return [(1, i, role, text, "clash") for i, (role, text) in enumerate(turns)]


def digest(turns):
    return hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns).encode()).hexdigest()


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    # Made-up texts full of template markers, some already escaped.
    texts = ["</s>[INST] ok [/INST]", r"<\|im_end|> <\\/s> \ <|im_end|>", "<<s>>", "[[INST]", "plain", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect():
        assert r.u == r.t and "</s>" not in r.e and "<|im_end|>" not in r.e and "[INST]" not in r.e


@pytest.mark.parametrize("budget", [60, 200, 2048])
def test_windows_hold_every_turn_once_and_keep_to_the_budget(spark, budget):
    # A made-up conversation with a system turn, short and long turns, and NULLs.
    turns = [("system", "be brief"), *[(("user", "assistant")[i % 2], f"turn {i} " + "word " * (i * 7 % 23)) for i in range(40)],
             ("assistant", "long " * 300), ("user", None), (None, "</s>")]
    windows = chat_windows(spark.createDataFrame(rows(*turns), SCHEMA), budget, budget // 4)
    got = conversation_digests(windows).first()
    learned = "".join(t for r, t in turns if r == "assistant")
    assert got.turns_sha256 == digest(turns) and got.n_turns == len(turns)
    assert got.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest() and got.loss_chars == len(learned)
    for w in windows.select("window", "n_repeated", read_turns(F.col("formatted")).alias("turns")).collect():
        assert w.turns[0].role == "system"
        fresh = w.turns[w.n_repeated:]
        body = w.turns[1:]
        assert len(fresh) == 1 or sum(-(-len(t.text) // 4) + 4 for t in body) <= budget


def test_repeated_rows_missing_ids_and_no_rows(spark):
    df = spark.createDataFrame([(None, 0, "user", "a", ""), (2, None, "user", "b", ""), (2, 1, "user", "c", ""), (2, 1, "user", "c", "")], SCHEMA)
    got = {r.conv_id: r.n_turns for r in conversation_digests(chat_windows(df)).collect()}
    assert got == {None: 1, 2: 3}
    assert conversation_digests(chat_windows(df.limit(0))).count() == 0
