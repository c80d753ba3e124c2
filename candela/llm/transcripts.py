"""Recover the turns of raw chat transcripts and render them in one canonical form.

A hidden Markov model runs over the lines of a transcript. Its states are a role and whether the line
opens a turn; it sees the kind of speaker marker at the line's start and a few features of the line.
How roles follow each other, how long turns are and what their lines look like is counted in turns
whose roles are known; how markers relate to roles is given. The likeliest states of all
lines (Viterbi) give the turns, also where markers are missing or name persons.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.words import slices

ROLES = ("system", "user", "assistant")
#: Speaker names that say their role.
NAMES = {
    "system": ("system", "instruction", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "prompter", "me"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model", "response"),
}
#: Chances that an opening line has a marker, and that a marker of a known name tells the truth.
MARKED, TRUE = 0.8, 0.98
FEATURES = 4
_MARKER = re.compile(r"^\s*(?:[#*<\[|]+\s*)?([^\W\d_][\w .-]{0,30}?)\s*(?:[*>\]|]+\s*)?:[*>\]|]*(?:\s+|$)")
_ROLE_OF = {name: role for role, names in enumerate(NAMES.values()) for name in names}


def _features(line: str) -> int:
    """Kind of line: whether it is long and whether it asks something."""
    return 2 * (len(line) > 200) + line.rstrip().endswith("?")


@dataclass
class TurnModel:
    """Log-probabilities by state: ``2 * role`` opens a turn, ``2 * role + 1`` continues it."""

    start: np.ndarray
    follow: np.ndarray
    looks: np.ndarray

    @classmethod
    def fit(cls, turns: DataFrame) -> TurnModel:
        """Count roles, turn lengths and line features in ``conv_id``, ``turn``, ``role``, ``text``."""
        turns = turns.where(F.col("role").isin(*ROLES) & F.col("text").isNotNull())
        lines = turns.select("role", F.posexplode(F.split("text", "\n")).alias("place", "line")).select(
            "role",
            F.least("place", F.lit(1)).alias("place"),
            (2 * (F.length("line") > 200).cast("int") + F.rtrim("line").endswith("?").cast("int")).alias("look"),
        )
        looks = np.ones((2 * len(ROLES), FEATURES))
        for role, place, look, n in lines.groupBy("role", "place", "look").count().collect():
            looks[2 * ROLES.index(role) + place, look] += n
        before = turns.select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("role").alias("before"))
        pairs = turns.join(before, ["conv_id", "turn"], "left").groupBy("before", "role").count().collect()
        start, change = np.full(len(ROLES), 0.5), np.full((len(ROLES), len(ROLES)), 0.5)
        for before_role, role, n in pairs:
            if before_role is None:
                start[ROLES.index(role)] += n
            else:
                change[ROLES.index(before_role), ROLES.index(role)] += n
        size, follow = looks.sum(1), np.zeros((2 * len(ROLES), 2 * len(ROLES)))
        for role in range(len(ROLES)):
            stay = size[2 * role + 1] / (size[2 * role] + size[2 * role + 1])
            for state in (2 * role, 2 * role + 1):
                follow[state, 2 * role + 1] = stay
                # In a chat of several persons two turns in a row can have one role, even if no training turns do.
                follow[state, ::2] = (1 - stay) * (0.97 * change[role] / change[role].sum() + 0.01)
        with np.errstate(divide="ignore"):
            first = np.full(2 * len(ROLES), -np.inf)
            first[::2] = np.log(start / start.sum())
            return cls(first, np.log(follow), np.log(looks / size[:, None]))

    def __post_init__(self):
        """Tabulate the chance of a line in each state, by its marker (a role, a person, none) and features."""
        self.reached = np.ascontiguousarray(self.follow.T)
        marks = np.empty((len(ROLES) + 3, 2 * len(ROLES)))
        marks[: len(ROLES)], marks[len(ROLES) : -1], marks[-1] = np.log(1e-4), np.log(1e-3), 0
        marks[: len(ROLES), ::2] = np.log(MARKED * (1 - TRUE) / 2)
        for role in range(len(ROLES)):
            marks[role, 2 * role] = np.log(MARKED * TRUE)
        for person in range(2):
            marks[len(ROLES) + person, 2 * (1 + person)] = np.log(MARKED)
        marks[-1, ::2] = np.log(1 - MARKED)
        self.lines = marks[:, None] + self.looks.T[None]

    def likeliest(self, chances: np.ndarray) -> tuple[float, list[int]]:
        """Score and states of the best path, from the chances of each line in each state."""
        score, back = self.start + chances[0], []
        for own in chances[1:]:
            total = score + self.reached
            back.append(total.argmax(1))
            score = total.max(1) + own
        states = [int(score.argmax())]
        for step in reversed(back):
            states.append(int(step[states[-1]]))
        return float(score.max()), states[::-1]

    def turns(self, text: str) -> list[tuple[str, str]]:
        """Role and text of each turn; markers are taken off, blank turns stay."""
        lines = text.split("\n")
        seen: list[tuple[int | str | None, str]] = []
        count: dict[str, int] = {}
        for line in lines:
            found = _MARKER.match(line)
            name = found[1].lower() if found else None
            if name is not None and name not in _ROLE_OF:
                count[name] = count.get(name, 0) + 1
            seen.append((_ROLE_OF.get(name, name), line[found.end() :] if found else line))
        persons = [name for name, n in count.items() if n > 1 or name == seen[0][0]]
        looks = [_features(line) for _, line in seen]
        kind: dict[str, int] = {}

        def with_roles(roles: dict[str, int]) -> tuple[float, list[int]]:
            kinds = [mark if isinstance(mark, int) else roles.get(mark, len(ROLES) + 2) for mark, _ in seen]
            return self.likeliest(self.lines[kinds, looks])

        # The first two persons ask and answer. Each further one gets the role that makes the whole transcript likelier.
        for k, name in enumerate(persons):
            options = [{**kind, name: len(ROLES) + role} for role in ((k,) if k < 2 else (0, 1))]
            kind = options[0] if len(options) == 1 else max(options, key=lambda roles: with_roles(roles)[0])
        states = with_roles(kind)[1]
        out: list[tuple[str, list[str]]] = []
        for state, (mark, rest), line in zip(states, seen, lines):
            opens = state % 2 == 0
            known = isinstance(mark, int) or mark in persons
            if opens:
                out.append((ROLES[state // 2], []))
            out[-1][1].append(rest if opens and known else line)
        return [(role, "\n".join(own)) for role, own in out]


def render(role: str, text: str) -> str:
    """One turn in canonical form."""
    return f"<|{role}|>\n{text.strip()}\n<|end|>\n"


def parse_transcripts(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """The turns of each transcript, rendered.

    ``transcripts`` has ``conv_id`` and ``text``. Returns ``conv_id``, ``turn`` (from 0), ``role``, ``text`` and
    ``rendered``. Null and blank transcripts have no turns; a repeated row gives its turns again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [
                (conv, k, role, text, render(role, text))
                for conv, raw in zip(batch.column("conv_id").to_pylist(), batch.column("text").to_pylist())
                if raw and raw.strip()
                for k, (role, text) in enumerate(model.turns(raw))
            ]
            if rows:
                columns = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "role", "text", "rendered"])

    schema = T.StructType.fromDDL("conv_id long, turn long, role string, text string, rendered string")
    return transcripts.select(F.col("conv_id").cast("long").alias("conv_id"), "text").mapInArrow(run, schema)
