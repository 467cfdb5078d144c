"""Conversation repair: align the turns to an alternating grammar at the least cost.

A sound conversation is empty, or an optional system turn followed by user and assistant
turns in strict alternation. Edits keep a turn, give it another role, delete it, or insert
an empty one. The Wagner-Fischer table aligns the turns to the grammar's string of every
feasible length at once: strings of different lengths share their ends, so column k of the
table holds the cost of reaching the last k roles. A first, narrow band around the diagonal
gives an incumbent cost, which bounds the band that can hold any alignment as cheap
(Ukkonen). The edits of all lengths that reach the least cost are traced and compared.

Turns stream through the tasks in order. A task holds a few bytes for each turn of one
conversation while it aligns, and no texts: the texts stream past a second time to be edited.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmesh.llm.columns import BLANKS
from creditmesh.llm.streams import content_digest, map_groups, plain_turns

RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
NEVER = 1 << 40
FULL_NAME = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def grammar_roles(length: int) -> str:
    """The initials of the sound conversation with this many turns."""
    return "s" * (length % 2) + "ua" * (length // 2)


class _Table:
    """Least costs of aligning the turns from each one on to the last k roles of the grammar.

    ``turns`` leaves out those that must go. Row i is stored around its diagonal: place p is
    k = p + left - width, where ``left`` turns remain. ``opening`` is the same with a system
    turn still to come before the last k roles, which only a kept system turn can be.
    """

    def __init__(self, turns: str, width: int):
        self.turns, self.width = turns, width
        places = np.arange(2 * width + 1)
        plain = np.where(places >= width, INSERT * (places - width), NEVER)
        opening = np.full_like(plain, NEVER)
        self.plain, self.opening = [plain], [opening]
        for left, turn in enumerate(reversed(turns), 1):
            k = places + left - width
            cut, role = CUT_OFF * turn.isupper(), turn.lower()
            change = np.where((k % 2 == 1) == (role == "a"), 0, RENAME) if role in "ua" else RENAME
            deleted = np.append(plain[1:], NEVER) + DELETE
            matched = np.where(k >= 1, plain + change + cut, NEVER)
            best = np.where(k >= 0, np.minimum(deleted, matched), NEVER) - INSERT * places
            begun = np.where((k >= 3) & (k % 2 == 1), plain + cut, NEVER) if role == "s" else NEVER
            opening = np.minimum(np.minimum(np.append(opening[1:], NEVER) + DELETE, begun), NEVER)
            plain = np.minimum(np.minimum.accumulate(best) + INSERT * places, NEVER)
            self.plain.append(plain)
            self.opening.append(opening)

    def lengths(self) -> list[tuple[int, int]]:
        """(cost, length) of every feasible length within the band."""
        shift = len(self.turns) - self.width
        rows = ((self.opening if (p + shift) % 2 else self.plain)[-1][p] for p in range(2 * self.width + 1))
        return [(int(c), p + shift) for p, c in enumerate(rows) if c < NEVER]

    def trace(self, length: int) -> str:
        """The alphabetically first among the cheapest edits to this length."""
        edits, i, k, n = [], 0, length, len(self.turns)
        opening = length % 2 == 1

        def cost(table: list[np.ndarray], i: int, k: int) -> int:
            place = k - (n - i) + self.width
            return int(table[n - i][place]) if 0 <= place <= 2 * self.width else NEVER

        while i < n:
            table = self.opening if opening else self.plain
            here = cost(table, i, k)
            if cost(table, i + 1, k) + DELETE == here:
                edits.append("D")
                i += 1
            elif not opening and cost(table, i, k - 1) + INSERT == here:
                edits.append("I")
                k -= 1
            else:
                kept = self.turns[i].lower() == ("s" if opening else "ua"[k % 2])
                edits.append("K" if kept else "R")
                i, k, opening = i + 1, k - 1, False
        return "".join(edits) + "I" * k


def cheapest_repair(turns: str) -> tuple[int, str]:
    """The least cost of a sound conversation, and its edits, one letter each.

    ``turns`` has a letter for each turn: the role's initial (``x`` for roles outside the
    grammar), in upper case if the turn is cut off, or ``-`` if it must be deleted.
    The edits are K(eep), R(ename), D(elete) and I(nsert); of equally cheap ones the
    alphabetically first are taken.
    """
    left = turns.replace("-", "")
    needed = CUT_OFF * sum(t.isupper() for t in left)
    width = 2
    while True:
        table = _Table(left, width)
        found = table.lengths()
        cost = min(found)[0]
        # An edit that leaves the diagonal costs 2 at least, beyond what every repair costs.
        enough = (cost - needed) // min(INSERT, DELETE - CUT_OFF)
        if enough <= width:
            break
        width = enough
    forced = turns.count("-")
    return cost + DELETE * forced, min(_with_forced(table.trace(n), turns) for c, n in found if c == cost)


def _with_forced(edits: str, turns: str) -> str:
    """Put the forced deletions among the other edits, each as early as it can stand."""
    out, rest = [], iter(turns)

    def forced() -> str | None:
        for turn in rest:
            if turn != "-":
                return turn
            out.append("D")
        return None

    following = forced()
    for edit in edits:
        out.append(edit)
        if edit != "I" and following:
            following = forced()
    return "".join(out)


_cached_repair = lru_cache(maxsize=1 << 16)(cheapest_repair)


def _report(rows: Iterator[tuple]) -> tuple:
    turns, seen, numbers = [], set(), set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal, before = 0, None
    for _, turn, initial, content, fault in rows:
        if initial is None:
            continue  # only names the conversation
        if fault != "blank" and content in seen:
            fault = "duplicate"
        seen.add(content)
        if fault:
            faults[fault] += 1
        if turn is not None:
            numbers.add(turn)
        illegal += before is not None and before + initial not in LEGAL_PAIRS
        before = initial
        role = initial if initial in ("s", "u", "a") else "x"
        turns.append("-" if fault in ("blank", "duplicate") else role.upper() if fault else role)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    text = "".join(turns)
    return gaps, *faults.values(), illegal, *(_cached_repair if len(text) <= 64 else cheapest_repair)(text)


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conv_id: its faults, the least cost of a repair and the edits that make it.

    ``turns`` has conv_id, turn, role and text; turns are taken by number, those without one
    first, ties by a digest of role and text. Null roles and texts count as empty.
    ``conversations`` may name, in conv_id, conversations that have no turns: they have no
    faults and no edits. Other columns are ignored.

    A turn's first fault counts: ``blank``, ``duplicate`` (role and text seen before),
    ``truncated`` (does not end with ``.``, ``!`` or ``?``). ``gaps`` counts missing turn
    numbers, ``illegal`` neighbours whose roles may not follow each other.
    """
    text = F.btrim("text", F.lit(BLANKS))
    fault = F.when(text == "", "blank").when(~F.substring(text, -1, 1).isin(".", "!", "?"), "truncated").otherwise("")
    rows = plain_turns(turns).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"),
        content_digest(F.col("role"), F.col("text")).alias("content"), fault.alias("fault"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    return map_groups(rows, ["conv_id"], ["turn", "content"], lambda _, found: [_report(found)], REPORT)


def _edited(edits: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of each turn that a repair leaves."""
    roles = iter(grammar_roles(len(edits) - edits.count("D")))
    for edit in edits:
        role, text = next(rows)[-2:] if edit != "I" else ("", "")
        if edit != "D":
            wanted = next(roles)
            yield edit, role if edit == "K" else FULL_NAME[wanted], text


def _with_texts(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The audit of each conversation as a row before its turns."""
    plain = plain_turns(turns)
    report = F.struct(*[c for c in audits.columns if c != "conv_id"])
    texts = plain.select("conv_id", "turn", content_digest(F.col("role"), F.col("text")).alias("content"), "role", "text")
    return audits.select("conv_id", report.alias("report")).unionByName(texts, allowMissingColumns=True).select(
        "conv_id", F.col("report").isNull().alias("is_turn"), "turn", "content", "report", "role", "text"
    )


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after repair: conv_id, turn (from 0), edit, role, text. Inserted texts are empty."""

    def work(_, rows):
        edits = next(rows)[4]["audit"]
        return ((i, *turn) for i, turn in enumerate(_edited(edits, rows)))

    schema = "turn long, edit string, role string, text string"
    return map_groups(_with_texts(turns, audits), ["conv_id"], ["is_turn", "turn", "content"], work, schema)


def repair_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The audits with ``repaired_sha256``, the digest of the repaired lines ``role:text``."""

    def work(_, rows):
        report = next(rows)[4]
        digest, between = hashlib.sha256(), b""
        for _, role, text in _edited(report["audit"], rows):
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        return [(*report.values(), digest.hexdigest())]

    schema = f"{REPORT}, repaired_sha256 string"
    return map_groups(_with_texts(turns, audits), ["conv_id"], ["is_turn", "turn", "content"], work, schema)
