"""Roles and turns from plain chat transcripts, by a hidden Markov model.

A transcript is text whose lines may open with a speaker marker such as
``User:`` or ``### Assistant``. Markers vary and some are missing, so each line
is observed as a kind of marker plus coarse features of the line. Hidden behind
it are the role and whether the line opens a turn: most opening lines have a
marker and few others do, so a long answer does not change sides halfway.
Counts from transcripts with known turns give the chances of observations and
of changes; Viterbi's algorithm finds the likeliest course of all lines
together, and the turns are rendered in one form.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ROLES = ("system", "user", "assistant")
#: Names that open a turn, by the kind of speaker that they suggest.
MARKERS = {
    "user": "user|human|customer|client|question|prompter|q|you",
    "assistant": "assistant|ai|bot|chatbot|agent|answer|model|gpt|a",
    "system": "system|instruction|instructions|context|setup",
}
_MARKER = re.compile(
    r"^\s*(?:#{1,4}\s*|\*\*|<\|?|\[)?(?:" + "|".join(f"(?P<{k}>{v})" for k, v in MARKERS.items())
    + r")\s*(?:\|?>|\]|:?\*\*:?|[:>]|-\s|$)\s*:?\s*", re.I)


def observe(line: str) -> tuple[str, str]:
    """What a line shows (marker kind, length, question or list) and the line without its marker."""
    found = _MARKER.match(line)
    rest = line[found.end():] if found else line
    size = sum(len(rest) > n for n in (0, 80, 300))
    return f"{found.lastgroup if found else '-'} {size} {'?' if rest.rstrip().endswith('?') else ''}", rest


@dataclass
class RoleModel:
    """Log-chances over states; state ``2 * role + 1`` opens a turn of that role, ``2 * role`` continues one."""
    first: np.ndarray
    change: np.ndarray
    shows: dict[str, np.ndarray]
    unseen: np.ndarray

    def seen(self, shown: str) -> np.ndarray:
        if shown in self.shows:
            return self.shows[shown]
        kind = shown.split(" ")[0]  # an unseen mixture counts by its marker alone
        return self.shows.get(kind, self.unseen)

    def states(self, shown: list[str]) -> list[int]:
        """The likeliest states of a transcript's lines; ties go to the smaller state."""
        best, back = self.first + self.seen(shown[0]), []
        for line in shown[1:]:
            via = best[:, None] + self.change
            back.append(via.argmax(0))
            best = via.max(0) + self.seen(line)
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def fit(lines: DataFrame) -> RoleModel:
    """Count from lines with known turns: ``line``, ``role``, ``opens`` (it is the first line of its turn) and
    ``previous`` (the role one line before, or null).

    All lines are read; only the counts, a few hundred rows, reach the driver.
    Rows with a role outside ``ROLES`` are left out. One is added to each possible count.
    """
    def tally(batches):
        for batch in batches:
            shown = batch["line"].map(lambda t: observe(t or "")[0])
            yield (pd.DataFrame({"shown": shown, "role": batch["role"], "opens": batch["opens"].astype(bool),
                                 "previous": batch["previous"].fillna("")})
                   .value_counts().rename("n").reset_index())

    counts = (lines.where(F.col("role").isin(*ROLES))
              .select("line", "role", F.coalesce("opens", F.lit(False)).alias("opens"), "previous")
              .mapInPandas(tally, "shown string, role string, opens boolean, previous string, n long")
              .groupBy("shown", "role", "opens", "previous").agg(F.sum("n").alias("n")).toPandas())
    number = {r: i for i, r in enumerate(ROLES)}
    opening = np.tile([0.0, 1.0], len(ROLES))
    first, shows = opening.copy(), {}
    change = np.array([opening + (np.arange(len(opening)) == 2 * r) for r in range(len(ROLES))])
    for shown, role, opens, previous, n in counts.itertuples(index=False):
        state = 2 * number[role] + opens
        for key in (shown, shown.split(" ")[0]):
            shows.setdefault(key, np.ones(len(opening)))[state] += n
        if previous in number and (opens or previous == role):
            change[number[previous], state] += n
        elif not previous and opens:
            first[state] += n
    total = sum((v for k, v in shows.items() if " " in k), np.ones(len(opening)))
    with np.errstate(divide="ignore"):  # a turn can't be continued by another role
        return RoleModel(np.log(first / first.sum()), np.log(change / change.sum(1, keepdims=True)).repeat(2, 0),
                         {k: np.log(v / total) for k, v in shows.items()}, np.log(1 / total))


def turns_of(text: str | None, model: RoleModel) -> list[tuple[str, str]]:
    """Role and text of each turn. Only lines that open a turn lose their marker."""
    if not text or not text.strip():
        return []
    lines = text.split("\n")
    seen = [observe(line) for line in lines]
    turns: list[tuple[str, list[str]]] = []
    for line, (_, rest), state in zip(lines, seen, model.states([s for s, _ in seen])):
        if state % 2:
            turns.append((ROLES[state // 2], []))
        turns[-1][1].append(rest if state % 2 else line)
    return [(role, "\n".join(own).strip()) for role, own in turns]


def format_chats(df: DataFrame, model: RoleModel, text: str = "transcript") -> DataFrame:
    """Add ``turns`` (role and text) and ``rendered`` (``<|role|>`` lines, each turn closed by ``<|end|>``).

    Null and blank transcripts have no turns and render as an empty text.
    Columns of these names are replaced; all others stay.
    """
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([[{"role": r, "text": t} for r, t in turns_of(value, model)] for value in texts.to_pylist()], kind)

    turn = lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>"))
    return df.withColumn("turns", run(F.col(f"`{text}`"))).withColumn("rendered", F.array_join(F.transform("turns", turn), "\n"))
