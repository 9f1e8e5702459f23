"""Formatted conversations read back, within their budget.  All turns are made up."""

import random

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import chat_windows as cw

PIECES = ["<", "\\", "|im_end|>", "|im_sep|>", "s>", "/s>", "[", "INST]", "/INST]", "<SYS>>", "a", "é", "\n", "😀", " "]
TURNS = "conv_id long, turn long, role string, text string, window string"


def _turns(seed, conversations=60):
    rng = random.Random(seed)
    roles = ["user", "assistant", "assistant", "system", "<|im_sep|>x", None]
    return [
        (c, t, rng.choice(roles) if t else rng.choice(["system", "user"]),
         None if rng.random() < 0.05 else "".join(rng.choices(PIECES, k=rng.randint(0, 50))), "w")
        for c in range(conversations) for t in range(rng.randint(1, 25))
    ]


@pytest.mark.parametrize("budget,history", [(2048, 256), (80, 15), (10, 4)])
def test_round_trip_and_budget(spark, budget, history):
    turns = _turns(budget)
    windows = cw.chat_windows(spark.createDataFrame(turns, TURNS), budget=budget, history=history)
    rows = windows.select("*", cw.new_turns(windows).alias("new"), cw.learned_text(windows).alias("learned")).collect()
    new, learned = {}, {}
    for r in sorted(rows, key=lambda r: (r["conv_id"], r["window"])):
        new.setdefault(r["conv_id"], []).extend(tuple(t) for t in r["new"])
        learned[r["conv_id"]] = learned.get(r["conv_id"], "") + r["learned"]
        tokens = [-(-len(t.encode()) // 4) for t in r["formatted"].split(cw.END)[:-1]]
        if len(r["new"]) > 1:  # markers are counted as bytes here and as four tokens there
            assert sum(tokens) <= budget + 8 * len(tokens)
    want, targets = {}, {}
    for c, _, role, text, _ in turns:
        want.setdefault(c, []).append((role or "", text or ""))
        targets[c] = targets.get(c, "") + ((text or "") if role == "assistant" else "")
    assert new == want and learned == targets


def test_system_turn_and_history_are_repeated_without_being_learned(spark):
    turns = [(1, 0, "system", "be kind", "")] + [(1, t, "assistant", f"answer {t} " + "x" * 30, "") for t in range(1, 9)]
    rows = cw.chat_windows(spark.createDataFrame(turns, TURNS), budget=60, history=20).orderBy("window").collect()
    assert len(rows) > 1
    assert all(r["formatted"].startswith("<|im_start|>system<|im_sep|>be kind<|im_end|>") for r in rows)
    assert [r["repeated"] for r in rows[1:]] == [2] * (len(rows) - 1)
    assert sum(len(r["loss"]) for r in rows) == 8


def test_long_conversations_are_worked_on_in_parts(spark, monkeypatch):
    """Wherever blocks and parts of a conversation end, its windows are the same."""
    turns = spark.createDataFrame(_turns(7, 40), TURNS)

    def windows():
        return sorted(map(str, cw.chat_windows(turns, budget=60, history=25).collect()))

    whole = windows()
    monkeypatch.setattr(cw, "BLOCK_TURNS", 3)
    monkeypatch.setattr(cw, "STRETCHES", 0)
    assert windows() == whole


def test_odd_turns(spark):
    odd = [(None, None, None, None, ""), (2, 1, "user", "b", ""), (2, 1, "user", "a", ""), (2, 1, "user", "a", "")]
    windows = cw.chat_windows(spark.createDataFrame(odd, TURNS))
    got = {r[0]: [t["text"] for t in r[1]] for r in windows.select("conv_id", cw.new_turns(windows)).collect()}
    assert got == {None: [""], 2: ["a", "a", "b"]}
    assert cw.chat_windows(spark.createDataFrame([], TURNS)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = cw.chat_windows(spark.createDataFrame([], TURNS))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_escaping_leaves_no_control_string(spark):
    text = "</s>[INST] ok [/INST] <\\s> <<SYS>>"
    row = spark.createDataFrame([(text,)], "t string").select(cw.escaped(F.col("t")).alias("e")).select("e", cw.unescaped(F.col("e")))
    written, back = row.first()
    assert back == text and not any(c in written for c in ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))
