"""Chat transcripts as plain lines: who speaks, by a hidden Markov model, and canonical turns.

Transcripts mark speakers in many ways ("User:", "### Assistant", "[system]") and sometimes
not at all. A state is a role together with whether a turn begins. A line is seen through its
speaker marker and a few features; how likely they are in each state, and which state follows
which, is counted in labelled lines. The Viterbi algorithm then finds the likeliest states.

Long conversations are cut into blocks of lines. For a block, the best score between every
pair of entry and exit states is all that its neighbours need to know, so blocks are worked
on in parallel and the result is the same as for the whole conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.tables import Workspace, running_total

ROLES = ("system", "user", "assistant")
BLOCK_LINES = 2_000
TRAINING_CONVERSATIONS = 2_000
#: Words that mark a speaker at the start of a line, by role.
SPEAKERS = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "question"),
    "assistant": ("assistant", "ai", "bot", "answer"),
}
_ROLE_OF = {word: role for role, words in SPEAKERS.items() for word in words}
_MARKER = re.compile(rf"\s*(?:[#*\[<|]+\s*)?({'|'.join(_ROLE_OF)})\s*(?:[:\]>|*]+|$)\s*", re.IGNORECASE)
_STATES = 2 * len(ROLES)  # role, and role + len(ROLES) where a turn begins


def marker(line: str) -> tuple[str | None, str]:
    """The role that a line's marker names, and the line without it."""
    found = _MARKER.match(line)
    return (_ROLE_OF[found[1].lower()], line[found.end() :]) if found else (None, line)


def features(line: str) -> tuple[int, ...]:
    """What the model sees of a line: its marker, question mark, length and indentation."""
    role, rest = marker(line)
    length = int(np.searchsorted([1, 40, 200], len(rest), side="right"))
    return (ROLES.index(role) if role else 3, int(rest.rstrip().endswith("?")), length, int(rest[:1].isspace()))


_SIZES = (4, 2, 4, 2)


@dataclass(frozen=True)
class Model:
    start: np.ndarray
    follow: np.ndarray
    seen: tuple[np.ndarray, ...]

    def scores(self, lines: list[str]) -> np.ndarray:
        """Log probability of each line in each state."""
        found = np.array([features(line or "") for line in lines])
        return sum(table[:, found[:, i]].T for i, table in enumerate(self.seen))


def learn(lines: pd.DataFrame) -> Model:
    """Count the model in labelled ``lines`` (``conv_id``, ``line``, ``role``, ``begins``, in order)."""
    state = lines.role.map({r: i for i, r in enumerate(ROLES)}).to_numpy(dtype=int) + len(ROLES) * lines.begins.to_numpy(dtype=int)
    start, follow = np.ones(_STATES), np.full((_STATES, _STATES), 0.1)
    seen = [np.full((_STATES, size), 0.1) for size in _SIZES]
    same = (lines.conv_id.to_numpy()[1:] == lines.conv_id.to_numpy()[:-1]) if len(lines) else np.empty(0, dtype=bool)
    np.add.at(follow, (state[:-1][same], state[1:][same]), 1)
    np.add.at(start, state[np.concatenate([[True], ~same])[: len(state)]], 1)
    for line, s in zip(lines.line, state):
        for table, value in zip(seen, features(line or "")):
            table[s, value] += 1
    # A turn's role can only change where a turn begins, and a conversation begins with one.
    inside = np.arange(len(ROLES))
    follow[:, inside] = np.where(np.arange(_STATES)[:, None] % len(ROLES) == inside, follow[:, inside], 0)
    start[inside] = 0
    with np.errstate(divide="ignore"):
        logs = lambda table: np.log(table / table.sum(axis=-1, keepdims=True))
        return Model(logs(start), logs(follow), tuple(map(logs, seen)))


def fit(lines: DataFrame, conversations: int = TRAINING_CONVERSATIONS) -> Model:
    """Learn from a sample of labelled ``lines`` (``conv_id``, ``position``, ``line``, ``role``, ``begins``).

    The sample holds the lines of at most ``conversations`` conversations, chosen by hash, and at most 50 times as
    many lines. Lines of other roles than ``ROLES`` are left out.
    """
    chosen = lines.select("conv_id").distinct().orderBy(F.xxhash64("conv_id")).limit(conversations)
    sample = lines.where(F.col("role").isin(*ROLES)).join(F.broadcast(chosen), "conv_id")
    sample = sample.orderBy(F.xxhash64("conv_id"), "conv_id", "position").limit(50 * conversations)
    return learn(sample.toPandas())


def _entry(model: Model, first: bool) -> np.ndarray:
    """Scores of entering a block's first line from each state before it; one row for a first block."""
    return np.broadcast_to(model.start, (1, _STATES)) if first else model.follow


def block_scores(model: Model, lines: list[str], first: bool) -> np.ndarray:
    """Best score of a block for every state before it (rows) and at its end (columns)."""
    seen = model.scores(lines)
    best = _entry(model, first) + seen[0]
    for line in seen[1:]:
        best = (best[:, :, None] + model.follow).max(axis=1) + line
    return best


def block_states(model: Model, lines: list[str], before: int | None, end: int) -> np.ndarray:
    """The likeliest states of a block's lines, given the state before it and its last one."""
    seen = model.scores(lines)
    best = _entry(model, before is None)[before or 0] + seen[0]
    choices = []
    for line in seen[1:]:
        ways = best[:, None] + model.follow
        choices.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + line
    states = [end]
    for choice in reversed(choices):
        states.append(int(choice[states[-1]]))
    return np.array(states[::-1])


def _blocks(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Whole blocks from sorted rows, also where a block spans two frames."""
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        values = frame[keys].to_numpy()
        change = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist()] if len(frame) else []
        for a, b in zip(change, change[1:]):
            yield tuple(frame[keys].iloc[a]), frame.iloc[a:b]
        held = frame.iloc[change[-1] :] if change else frame
    if held is not None and len(held):
        yield tuple(held[keys].iloc[0]), held


def render(lines: DataFrame, model: Model, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Canonical turns of transcripts given as ``lines`` (``conv_id``, ``position``, ``line``).

    One row for each block of a conversation: ``conv_id``, ``part`` from 0, ``roles`` of the
    turns that begin in it, ``n_lines`` and ``text``. The texts of a conversation's parts, put
    together, read "<|role|>" on a line of its own before each turn. Lines are ordered by
    position, ties by their text; null lines are empty. A null conv_id is a conversation too.
    """
    work = Workspace(lines.sparkSession, "transcripts")
    key = F.coalesce("conv_id", F.lit(-(1 << 63))).alias("conv")
    rows = lines.select("conv_id", key, "position", F.coalesce("line", F.lit("")).alias("line"), F.lit(1).alias("one"))
    rows = running_total(work, rows, "conv", [F.col("position"), F.col("line")], "one", "number")
    part = F.floor((F.col("number") - 1) / block_lines).cast("int")
    rows = work.keep(rows.select("conv_id", "conv", part.alias("part"), "number", "line"))

    def dealt(df: DataFrame) -> DataFrame:
        return df.repartition("conv", "part").sortWithinPartitions("conv", "part", "number")

    def score(frames):
        for (conv, part), block in _blocks(frames, ["conv", "part"]):
            found = block_scores(model, block.line.tolist(), part == 0)
            yield pd.DataFrame({"conv": [conv], "part": [part], "scores": [found.ravel().tolist()]})

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        """States at the ends of a conversation's blocks, from the scores of all."""
        group = group.sort_values("part")
        best, choices = None, []
        for scores in group.scores:
            table = np.array(scores).reshape(-1, _STATES)
            ways = table if best is None else best[:, None] + table
            choices.append(ways.argmax(axis=0))
            best = ways.max(axis=0)
        ends = [int(best.argmax())]
        for choice in choices[:0:-1]:
            ends.append(int(choice[ends[-1]]))
        ends = ends[::-1]
        return pd.DataFrame({"conv": group.conv, "part": group.part, "before": [-1, *ends[:-1]], "end": ends})

    scored = work.keep(dealt(rows).mapInPandas(score, "conv long, part int, scores array<double>"))
    # Only conversations of several blocks have neighbours to agree with.
    long = scored.where("part > 0").select("conv").distinct()
    best = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    alone = scored.join(long, "conv", "left_anti").select("conv", "part", F.lit(-1).alias("before"), best.alias("end"))
    ends = scored.join(long, "conv", "left_semi").groupBy("conv").applyInPandas(choose, alone.schema).unionByName(alone)

    def write(frames):
        for (_, part), block in _blocks(frames, ["conv", "part"]):
            before, text = int(block.before.iloc[0]), block.line.tolist()
            states = block_states(model, text, None if before < 0 else before, int(block.end.iloc[0]))
            out, roles = [], []
            for line, state in zip(text, states.tolist()):
                if state >= len(ROLES):
                    roles.append(ROLES[state - len(ROLES)])
                    out.append(f"<|{roles[-1]}|>\n{marker(line)[1]}\n")
                else:
                    out.append(f"{line}\n")
            row = {"conv_id": block.conv_id.iloc[:1], "part": part, "roles": [roles], "n_lines": len(text), "text": "".join(out)}
            yield pd.DataFrame(row)

    joined = rows.join(ends, ["conv", "part"])
    return dealt(joined).mapInPandas(write, "conv_id long, part int, roles array<string>, n_lines int, text string")
