import re
from functools import lru_cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditmesh.llm import turn_repair


@lru_cache(maxsize=None)
def brute_force(turns: str, roles: str = "") -> tuple[int, str] | None:
    """The cheapest edits found by trying all of them, with at most two roles more than turns."""
    if len(roles) > 8 or not re.fullmatch("s?(ua)*u?", roles):
        return None
    found = [(0, "")] if not turns and re.fullmatch("(s?(ua)+)?", roles) else []
    steps = [("I", 2, turns, r) for r in "ua"]
    if turns:
        cut = int(turns[0].isupper())
        steps.append(("D", 3, turns[1:], ""))
        if turns[0] != "-":
            steps += [("K", cut, turns[1:], turns[0].lower()), *[("R", 2 + cut, turns[1:], r) for r in "ua"]]
    for edit, cost, rest, role in steps:
        best = brute_force(rest, roles + role)
        if best:
            found.append((cost + best[0], edit + best[1]))
    return min(found, default=None)


@settings(max_examples=300, deadline=None)
@given(st.text("suaxSUAX-", max_size=5))
def test_cheapest_repair_equals_all_edits_tried(turns):
    assert turn_repair.cheapest_repair(turns) == brute_force(turns)


def test_long_conversations_and_grammar():
    assert turn_repair.cheapest_repair("s" + "ua" * 500) == (0, "K" * 1001)
    cost, audit = turn_repair.cheapest_repair("ua" * 300 + "u" * 60)
    assert cost == 60 and len(audit) == 660  # every second one becomes an assistant's turn
    assert [turn_repair.grammar_roles(n) for n in (0, 2, 3, 4)] == ["", "ua", "sua", "uaua"]


@pytest.fixture(scope="module")
def turns(spark):
    # Made-up chats with faults: blank, repeated and cut-off turns, nulls, ties, and a clashing column.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "assistant", "So it"),
        (3, None, None, None), (3, 0, "system", " \t\n"), (3, 1, "tool", "x."), (4, 5, "assistant", "é" * 50000 + "!"),
        (4, 5, "assistant", "é" * 50000 + "!"), (6, 2, "user", "Is\nit?"), (6, 1, "system", "Be good. "),
    ]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit(1))


def test_audits(spark, turns):
    every = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 5, 6, 6)], "conv_id long")
    audits = turn_repair.audit_conversations(turns, every)
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 2, 0, 0, 2, 9, "DDD"),
        4: (0, 0, 1, 0, 1, 5, "IKD"),
        5: (0, 0, 0, 0, 0, 0, ""),
        6: (0, 0, 0, 1, 0, 3, "KKI"),
    }
    assert turn_repair.audit_conversations(turns.limit(0)).count() == 0


def test_repaired_turns_and_digest(spark, turns):
    audits = turn_repair.audit_conversations(turns)
    repaired = turn_repair.repaired_turns(turns, audits)
    got = {(r.conv_id, r.turn): (r.edit, r.role, r.text) for r in repaired.collect()}
    assert got[(6, 0)] == ("K", "system", "Be good. ") and got[(6, 2)] == ("I", "assistant", "")
    assert got[(2, 1)] == ("K", "assistant", "So it") and got[(4, 0)] == ("I", "user", "")
    lines = repaired.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", F.concat("role", F.lit(":"), "text").alias("line")))).alias("lines"))
    want = lines.select("conv_id", F.sha2(F.array_join("lines.line", "\n"), 256).alias("want"))
    digests = turn_repair.repair_digests(turns, audits).join(want, "conv_id", "left")
    assert digests.where("repaired_sha256 != coalesce(want, sha2('', 256))").isEmpty() and digests.count() == 5
