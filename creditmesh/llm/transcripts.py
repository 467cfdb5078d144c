"""Chat transcripts to turns: a hidden Markov model recovers who speaks in each line.

A raw transcript is plain text in which some turns start with a speaker marker such as
``User:`` and others do not. Every line gives features: its marker, whether it asks, its
length and whether a blank line stands before it. Hidden states are a role together with
whether the line opens a turn. Start, transition and feature frequencies are counted over
all labelled lines with Spark and have a fixed number of entries. Viterbi's algorithm
then finds the likeliest states of a whole transcript, and the turns are rendered in
one form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: A line's state: its role, and whether it opens a turn or goes on with it.
STATES = tuple((role, opens) for role in ROLES for opens in (True, False))
#: Words that mark a speaker at the start of a line.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "customer", "prompt", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "answer", "agent", "response", "a"),
}
ROLE_OF = {word: role for role, words in MARKERS.items() for word in words}
MARKER = re.compile(r"\s*[\[(<*#]*\s*(" + "|".join(sorted(ROLE_OF, key=len, reverse=True)) + r")\s*[\])>*]*\s*[:>\-\]]+\s*", re.I)


def features(line: str, after_blank: bool) -> tuple[str, ...]:
    """The observed features of a line; each has few values."""
    found = MARKER.match(line)
    text = line[found.end() :] if found else line
    return (
        "marker=" + (ROLE_OF[found[1].lower()] if found else "none"),
        "asks" if text.rstrip().endswith("?") else "tells",
        f"length={min(len(text).bit_length(), 12)}",
        "after_blank" if after_blank else "after_text",
    )


def observe(text: str) -> list[tuple[str, ...]]:
    lines = text.split("\n")
    return [features(line, i == 0 or not lines[i - 1].strip()) for i, line in enumerate(lines)]


@dataclass
class RoleModel:
    """Log probabilities of the hidden Markov model over STATES."""

    start: np.ndarray
    step: np.ndarray
    emit: dict[str, np.ndarray]
    unseen: np.ndarray

    def states(self, observed: list[tuple[str, ...]]) -> list[int]:
        """The likeliest states of the lines (Viterbi)."""
        score, back = self.start, []
        for i, line in enumerate(observed):
            if i:
                paths = score[:, None] + self.step
                back.append(paths.argmax(axis=0))
                score = paths.max(axis=0)
            score = score + sum(self.emit.get(f, self.unseen) for f in line)
        state = int(score.argmax())
        path = [state]
        for best in reversed(back):
            state = int(best[state])
            path.append(state)
        return path[::-1]


def fit_roles(labelled: DataFrame, text: str = "text", line_states: str = "line_states") -> RoleModel:
    """Fit the model to labelled transcripts: per line, the index of its state in STATES.

    All lines count. The driver gets one number per state and feature value, a fixed
    number of rows. Rows whose labels do not match their lines are ignored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for body, states in zip(batch[text], batch[line_states], strict=True):
                lines = observe(body) if body is not None else []
                if states is None or len(states) != len(lines):
                    continue
                seen[("start", int(states[0]), "")] += 1
                seen.update(("step", int(a), str(b)) for a, b in zip(states, states[1:], strict=False))
                seen.update(("emit", int(s), f) for s, line in zip(states, lines, strict=True) for f in line)
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["kind", "state", "what", "n"])

    counts = labelled.select(text, line_states).mapInPandas(count, "kind string, state int, what string, n long")
    rows = counts.groupBy("kind", "state", "what").agg(F.sum("n").alias("n")).collect()
    size = len(STATES)
    start, step = np.full(size, 0.5), np.full((size, size), 0.5)
    emit: dict[str, np.ndarray] = {}
    lines = np.full(size, 1.0)
    for kind, state, what, n in rows:
        if kind == "start":
            start[state] += n
        elif kind == "step":
            step[state, int(what)] += n
        else:
            emit.setdefault(what, np.full(size, 0.1))[state] += n
            lines[state] += n / 4
    for a, (role, _) in enumerate(STATES):
        for b, (following, opens) in enumerate(STATES):
            if not opens and following != role:
                step[a, b] = 0  # only its own role can go on with a turn
        if not STATES[a][1]:
            start[a] = 0
    with np.errstate(divide="ignore"):
        return RoleModel(
            np.log(start / start.sum()), np.log(step / step.sum(axis=1, keepdims=True)),
            {f: np.log(n / lines) for f, n in emit.items()}, np.log(0.1 / lines),
        )


def parse_turns(text: str, model: RoleModel) -> list[tuple[str, str]]:
    """The turns (role, text) of a transcript, without speaker markers; blank turns are dropped."""
    turns: list[tuple[str, list[str]]] = []
    if not text.strip():
        return []
    for line, state in zip(text.split("\n"), model.states(observe(text)), strict=True):
        role, opens = STATES[state]
        if opens or not turns:
            found = MARKER.match(line)
            turns.append((role, [line[found.end() :] if found else line]))
        else:
            turns[-1][1].append(line)
    joined = [(role, "\n".join(lines).strip()) for role, lines in turns]
    return [t for t in joined if t[1]]


def turn_text(rendered: Column) -> Column:
    """The original text of a turn taken from a chat."""
    return F.regexp_replace(rendered, r"<(\\*)\\\|", "<$1|")


def format_transcripts(df: DataFrame, model: RoleModel, text: str = "text") -> DataFrame:
    """Add ``turns`` (role and text of each turn) and ``chat``, the turns in one rendering.

    A turn is rendered as ``<|role|>``, its text and ``<|end|>``, each on its own line. In
    the chat, a backslash is put before the bar of every ``<|`` in a text, also where
    backslashes stand in between already: no text can pass for a marker, and ``turn_text``
    restores it. A null
    or blank transcript has no turns and an empty chat. Input columns of these names are
    replaced.
    """

    @F.pandas_udf("array<struct<role: string, text: string>>")
    def turns(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"role": r, "text": t} for r, t in parse_turns(x or "", model)] for x in texts], dtype=object)

    def render(t: Column) -> Column:
        text = F.regexp_replace(t["text"], r"<(\\*)\|", r"<$1\\|")
        return F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), text, F.lit("\n<|end|>\n"))

    rendered = F.transform("turns", render)
    return df.withColumn("turns", turns(F.col(text))).withColumn("chat", F.array_join(rendered, ""))
