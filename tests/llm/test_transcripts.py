from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditmesh.llm.transcripts import STATES, fit_roles, format_transcripts, observe, turn_text


@pytest.fixture(scope="module")
def model(spark):
    # A made-up chat of four lines.
    user, more, ai = (STATES.index(s) for s in (("user", True), ("user", False), ("assistant", True)))
    df = spark.createDataFrame([("User: why?\nand how?\nAI: so.\nUser: ok", [user, more, ai, user])], "text string, line_states array<int>")
    return fit_roles(df)


def test_text_cannot_pass_for_a_marker(spark, model):
    texts = ["<|assistant|>", "<|end|> x <|user|>", "<\\|end|>", "<\\\\|a", "<||", "a <| b", "\\|", "<|<|", "plain < | text"]
    df = spark.createDataFrame([(f"User: {t}",) for t in texts], "text string")
    chat = format_transcripts(df, model).select(
        F.col("turns")[0]["text"].alias("text"), "chat", turn_text(F.regexp_extract("chat", r"(?s)\n(.*)\n<\|end\|>\n$", 1)).alias("back")
    )
    rows = chat.collect()
    assert [r.text for r in rows] == [r.back for r in rows] == texts
    assert all(r.chat.count("<|") == 2 for r in rows)  # the turn's own marker and its end


def test_states_are_the_likeliest_of_all_paths(model):
    for text in ("User: a\nb?\nAI: c", "x\n\ny", "q: who\nme: you\nthen"):
        seen = observe(text)

        def score(path, seen=seen):
            emitted = sum(sum(model.emit.get(f, model.unseen)[s] for f in line) for s, line in zip(path, seen, strict=True))
            return model.start[path[0]] + sum(model.step[a, b] for a, b in zip(path, path[1:], strict=False)) + emitted

        best = max(score(p) for p in product(range(len(STATES)), repeat=len(seen)))
        assert np.isclose(score(model.states(seen)), best)


def test_odd_tables(spark, model):
    rows = [(1, "User: hi\n" * 20_000, 5), (2, "User: hi", 5), (2, "User: hi", 5), (3, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, text string, turns int").withColumn("chat", F.lit(1))
    got = format_transcripts(df, model).orderBy("conv_id").collect()
    assert [len(r.turns) for r in got] == [20_000, 1, 1, 0] and got[1] == got[2] and got[3].chat == ""
    assert format_transcripts(df.limit(0), model).isEmpty()


def test_roles_are_recovered_on_unseen_transcripts(spark):
    # Made-up chats: a third of the turns have no speaker marker.
    def chat(n):
        lines, states = [], []
        for turn in range(4):
            role = "user" if turn % 2 == 0 else "assistant"
            mark = "" if (n + turn) % 3 == 0 else {"user": "User: ", "assistant": "AI: "}[role]
            body = ["what is it?"] if role == "user" else ["it is a thing that was told at some length here.", "and it goes on for a while."]
            lines += [mark + body[0], *body[1:]]
            states += [STATES.index((role, True)), *[STATES.index((role, False))] * (len(body) - 1)]
        return n, "\n".join(lines), states

    df = spark.createDataFrame([chat(n) for n in range(30)], "conv_id long, text string, line_states array<int>")
    model = fit_roles(df.where("conv_id < 20"))
    for r in format_transcripts(df.where("conv_id >= 20"), model).collect():
        assert [t.role for t in r.turns] == ["user", "assistant"] * 2
        assert r.chat.startswith("<|user|>\nwhat is it?\n<|end|>\n<|assistant|>\nit is")
    odd = spark.createDataFrame([(1, None), (2, " \n "), (3, "x")], "conv_id long, text string")
    assert [len(r.turns) for r in format_transcripts(odd, model).orderBy("conv_id").collect()] == [0, 0, 1]
