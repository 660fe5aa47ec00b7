"""Chat transcripts: who says what, and the same turns in one canonical form.

A hidden Markov model reads a transcript line by line. Its states are the roles, each either
beginning a turn or going on with it; what it sees of a line is its speaker marker, its length
and how it ends. The probabilities are counted on transcripts with known roles, and the most
likely sequence of states gives the turns. Markers that are missing or unknown are filled in
by what surrounds them. What one role was never seen doing is judged by what the others do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Markers seen once, or in a smaller share of all lines, count together as the unknown marker.
MARKER_SHARE = 1e-5
# Share of steps between states that may go as they do for other roles, however much was counted.
_OTHER_STEPS = 0.02
# Share of lines whose length and ending say nothing about who speaks, so that these never outweigh a marker.
_ODD_LINES = 0.1

# A few words at the start of a line that a colon or an angle bracket ends, a heading, or words in brackets.
_MARKER = re.compile(r"^\s*(?:#+\s*([^\s:#][^:\n]{0,30}?)\s*:?\s*$|[\[<(*]{1,2}([^\]>)*\n]{1,30})[\]>)*]{1,2}\s*:?|([^\s:>][^:>\n]{0,30}?)\s*[:>](?=\s|$))")
_TURNS = "conv_id long, turn int, role string, text string"


def split_marker(line: str) -> tuple[str, str]:
    """A line's speaker marker in lower case, empty if it has none, and the text behind it."""
    found = _MARKER.match(line)
    if not found:
        return "", line
    return next(g for g in found.groups() if g is not None).strip().lower(), line[found.end() :].lstrip()


def _seen(line: str) -> tuple[str, int, str]:
    marker, rest = split_marker(line)
    last = rest.rstrip()[-1:]
    return marker, min(len(rest).bit_length(), 12), last if last in ("?", ".", ":") else ""


@dataclass(frozen=True)
class SpeakerModel:
    """Log probabilities: first state, state after state, and for each feature its values by state.

    ``speakers`` are the markers that name a role; other words before a colon belong to the text.
    """

    first: np.ndarray
    following: np.ndarray
    features: tuple[dict, ...]
    speakers: frozenset[str]

    def states(self, lines: list[str]) -> list[int]:
        """The most likely states of the lines; state ``2 * role`` begins a turn and the next one goes on with it.

        Among equally likely states the lowest is taken, from the last line backwards.
        """
        seen = np.zeros((len(lines), len(self.first)))
        for number, line in enumerate(lines):
            for values, value in zip(self.features, _seen(line), strict=True):
                seen[number] += values.get(value, values[None])
        best = self.first + seen[0]
        came = np.zeros(seen.shape, dtype=np.int64)
        for number in range(1, len(lines)):
            through = best[:, None] + self.following
            came[number] = through.argmax(axis=0)
            best = through.max(axis=0) + seen[number]
        path = [int(best.argmax())]
        for number in range(len(lines) - 1, 0, -1):
            path.append(int(came[number, path[-1]]))
        return path[::-1]


def fit_speakers(labelled: DataFrame) -> SpeakerModel:
    """Count the model's probabilities on transcripts with known states.

    ``labelled`` has ``text`` and ``states``, one number per line of the text (see ``SpeakerModel.states``).
    Rows where either is null or their lengths differ are ignored, and so are single lines whose state is null.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, states in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                lines = (text or "").split("\n")
                if not states or len(states) != len(lines):
                    continue
                if states[0] is not None:
                    counts["first", "", states[0]] += 1
                following = zip(states, states[1:], strict=False)
                counts.update(("after", str(a), b) for a, b in following if a is not None and b is not None)
                for line, state in zip(lines, states, strict=True):
                    if state is not None:
                        counts.update((str(k), str(v), state) for k, v in enumerate(_seen(line)))
        rows = [(*key, n) for key, n in counts.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("kind", "value", "state", "n"), r, strict=True)) for r in rows], _COUNTS_SCHEMA)

    counted = labelled.select("text", "states").mapInArrow(count, _COUNTS).groupBy("kind", "value", "state").agg(F.sum("n").alias("n"))
    markers = counted.where("kind = '0'").groupBy("value").agg(F.sum("n").alias("all"))
    lines = markers.agg(F.sum("all")).first()[0] or 0
    known = markers.where((F.col("value") == "") | (F.col("all") >= max(2.0, MARKER_SHARE * lines)))
    known = known.select(F.lit("0").alias("kind"), "value", F.lit(True).alias("known"))
    value = F.when((F.col("kind") != "0") | F.col("known"), F.col("value"))
    kept = counted.join(F.broadcast(known), ["kind", "value"], "left").groupBy("kind", value.alias("value"), "state").agg(F.sum("n").alias("n"))
    size = 2 * len(ROLES)
    first, following = np.zeros(size), np.zeros((size, size))
    tables: list[dict] = [{None: np.zeros(size)} for _ in range(3)]
    for row in kept.collect():
        if row["kind"] == "first":
            first[row["state"]] += row["n"]
        elif row["kind"] == "after":
            following[int(row["value"]), row["state"]] += row["n"]
        else:
            kind = int(row["kind"])
            value = int(row["value"]) if kind == 1 else row["value"]
            tables[kind].setdefault(value, np.zeros(size))[row["state"]] += row["n"]
    # A marker names a speaker if most of its lines begin turns of one role, three more lines without a role included.
    speakers = frozenset(m for m, n in tables[0].items() if m and 2 * n[::2].max() >= n.sum() + 3)
    first[1::2] = 0
    first[::2] += 0.1
    with np.errstate(divide="ignore"):
        return SpeakerModel(np.log(first / first.sum()), np.log(_steps(following)), tuple(_log_shares(t, k) for t, k in zip(tables, (0, _ODD_LINES, _ODD_LINES), strict=True)), speakers)


def _steps(counts: np.ndarray) -> np.ndarray:
    """Probabilities of state after state: a turn goes on, or any role begins the next one."""
    steps = np.zeros(counts.shape)
    for state in range(len(counts)):
        own = np.zeros(len(counts))
        own[::2] = counts[state, ::2]
        own[state | 1] = counts[state, state | 1]
        alike = range(state % 2, len(counts), 2)
        others = np.zeros(len(counts))
        others[::2] = counts[alike, ::2].sum(axis=0) + 1
        others[state | 1] = sum(counts[k, k | 1] for k in alike) + 1
        others /= others.sum()
        steps[state] = (1 - _OTHER_STEPS) * (own + 0.1 * others) / (own.sum() + 0.1) + _OTHER_STEPS * others
    return steps


def _log_shares(table: dict, odd: float) -> dict:
    """Log probabilities of a feature's values by state; the share ``odd`` of lines is like all lines.

    A tenth of a line is shared out as in the other roles' lines.
    """
    counts = np.array(list(table.values()))
    overall = counts.sum(axis=1) + 0.5
    overall /= overall.sum()
    shares = np.zeros(counts.shape)
    for state in range(counts.shape[1]):
        alike = counts[:, state % 2 :: 2].sum(axis=1)
        alike = (alike + 0.1 * overall) / (alike.sum() + 0.1)
        own = (counts[:, state] + 0.1 * alike) / (counts[:, state].sum() + 0.1)
        shares[:, state] = (1 - odd) * own + odd * overall
    return dict(zip(table, np.log(shares), strict=True))


_COUNTS = "kind string, value string, state int, n long"
_COUNTS_SCHEMA = pa.schema([("kind", pa.string()), ("value", pa.string()), ("state", pa.int32()), ("n", pa.int64())])


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """The turns of every transcript (``conv_id``, ``text``): conv_id, turn (from 0), role, text without markers.

    A null or empty text has no turns. Repeated rows are parsed each on their own. Only markers of known
    speakers are taken off; all other words stay.
    """

    def turns_of(text: str) -> list[tuple[str, str]]:
        lines = text.split("\n")
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, model.states(lines), strict=True):
            role = ROLES[state // 2]
            if state % 2 == 0 or not turns or turns[-1][0] != role:
                marker, rest = split_marker(line)
                turns.append((role, [rest if marker in model.speakers else line]))
            else:
                turns[-1][1].append(line)
        return [(role, "\n".join(said).strip()) for role, said in turns]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (conv_id, turn, role, said)
                for conv_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                if text
                for turn, (role, said) in enumerate(turns_of(text))
            ]
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            types = (pa.int64(), pa.int32(), pa.string(), pa.string())
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", "turn", "role", "text"])

    return transcripts.select(F.col("conv_id").cast("long").alias("conv_id"), "text").mapInArrow(parse, _TURNS)


def canonical_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``rendered``, the turn between a line that names its role and an end mark."""
    return turns.withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n")))
