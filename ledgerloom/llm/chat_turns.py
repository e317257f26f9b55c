"""Chat formatting: who speaks in each line of a transcript, and one way to write it down."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
MARKERS = {"system": "system", "instruction": "system", "user": "user", "human": "user", "question": "user", "q": "user", "assistant": "assistant", "ai": "assistant", "bot": "assistant", "answer": "assistant", "a": "assistant"}
MARKER = re.compile(r"[ \t]*(?:#+[ \t]*|<\|?|\[)?(" + "|".join(sorted(MARKERS, key=len, reverse=True)) + r")(?:\|?>|\])?[ \t]*:[ \t]*", re.I | re.A)
SIZES = np.array([20, 60, 120, 200, 320, 500, 1000])  # bounds of the classes of a message's length
FEATURES = (len(SIZES) + 1) * 4
STRETCH = 10_000  # messages of one conversation after which those whose role is settled are written
MARKED = 0.98  # chance that a line with a speaker's marker is that speaker's


def feature(message: str) -> int:
    """Class of a message by its length, whether it asks, and whether it has several lines."""
    return int(np.searchsorted(SIZES, len(message))) * 4 + 2 * ("?" in message) + ("\n" in message.strip())


class Speakers:
    """Hidden Markov model of roles: first, next and message-class chances as logarithms."""

    def __init__(self, counts: dict[tuple[int, int, int], int]) -> None:
        """``counts`` by previous role (-1 at the start), role and message class."""
        first, after, shown = np.ones(3), np.ones((3, 3)), np.ones((3, FEATURES))
        for (previous, role, kind), n in counts.items():
            shown[role, kind] += n
            if previous < 0:
                first[role] += n
            else:
                after[previous, role] += n
        self.first, self.after = np.log(first / first.sum()), np.log(after / after.sum(axis=1, keepdims=True))
        self.shown = np.log(shown / shown.sum(axis=1, keepdims=True))

    def step(self, score: np.ndarray | None, kind: int, marked: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Best score of each role after one more message, and the role before it."""
        ways = self.after + (np.zeros((3, 1)) if score is None else score[:, None])
        before = ways.argmax(axis=0)
        best = (self.first if score is None else ways.max(axis=0)) + self.shown[:, kind]
        if marked is not None:
            best = best + np.where(np.arange(3) == marked, np.log(MARKED), np.log((1 - MARKED) / 2))
        return best - best.max(), before

    def roles(self, kinds: list[int], marked: list[int | None], previous: int | None = None, ended: bool = True) -> list[int]:
        """The likeliest roles of a transcript's messages (Viterbi), after ``previous`` if given. If the
        transcript has not ``ended``, those of the first messages that no later one can change: where
        the best ways to each last role have come together."""
        score, back = None if previous is None else np.where(np.arange(3) == previous, 0.0, -np.inf), np.empty((len(kinds), 3), np.int8)
        for at, (kind, mark) in enumerate(zip(kinds, marked)):
            score, back[at] = self.step(score, kind, mark)
        ends, last = np.arange(3), len(kinds)
        while not ended and last and len(set(ends)) > 1:
            last -= 1
            ends = back[last, ends]
        out = [int(score.argmax() if last == len(kinds) else ends[0])] if last else []
        for at in range(last - 1, 0, -1):
            out.append(int(back[at, out[-1]]))
        return out[::-1]


def messages(text: str) -> list[tuple[int | None, str]]:
    """A text cut before each line that a speaker's marker opens: that role, if any, and the rest."""
    out: list[tuple[int | None, list[str]]] = [(None, [])]
    for line in text.split("\n"):
        if found := MARKER.match(line):
            out.append((ROLES.index(MARKERS[found[1].lower()]), [line[found.end() :]]))
        else:
            out[-1][1].append(line)
    parts = [(role, "\n".join(lines).strip()) for role, lines in out]
    return [part for part in parts if part[1] or part[0] is not None] or [(None, "")]


def learn(turns: DataFrame) -> Speakers:
    """The model of ``turns`` whose role is known, counted over all of them."""
    from pyspark.sql import Window

    known = F.when(F.col("role").isin(*ROLES), F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")).cast("int") - 1)
    text = F.coalesce("text", F.lit(""))
    size = sum((F.length(text) > int(bound)).cast("int") for bound in SIZES)
    kind = size * 4 + 2 * text.contains("?").cast("int") + F.trim(text, F.lit(" \t\n")).contains("\n").cast("int")
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", known.alias("role"), kind.alias("kind"))
    previous = F.lag("role", 1, -1).over(Window.partitionBy("conv_id").orderBy("turn", "role", "kind"))
    counted = rows.withColumn("previous", previous).filter("role IS NOT NULL AND previous IS NOT NULL").groupBy("previous", "role", "kind").count()
    return Speakers({(r.previous, r.role, r.kind): r["count"] for r in counted.collect()})


def chat_turns(turns: DataFrame, trust_roles: bool = True, model: Speakers | None = None) -> DataFrame:
    """Conversations as chat messages with a role each.

    Texts are cut where a line opens with a speaker's marker ("User:", "### Assistant:"). A
    hidden Markov model, counted over all turns of known role unless given, finds the likeliest
    roles of a conversation's messages from markers, lengths, questions and the roles around
    them. With ``trust_roles`` a known role stands for a marker in texts that have none.

    Returns conv_id, position (from 0), turn, role, text (without marker) and rendered: the
    message between <|role|> and <|end|>. NULL texts are empty messages; a NULL turn comes first;
    rows without conv_id are one conversation each; turns of one number follow by their text.
    Other columns are not read. A conversation is read as a stream, and messages are written once no
    later one can change their roles.
    """
    model = model or learn(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, held, start, previous, full = None, [], 0, None, STRETCH

        def written(ended: bool = True) -> pa.RecordBatch:
            nonlocal previous
            roles = model.roles([feature(text) for _, _, text in held], [mark for _, mark, _ in held], previous, ended)
            count = len(roles)
            previous, some = roles[-1] if roles else previous, held[:count]
            names = [ROLES[role] for role in roles]
            columns = [[conv[0]] * count, range(start, start + count), [turn for turn, _, _ in some], names, [text for _, _, text in some], [f"<|{name}|>\n{text}\n<|end|>" for name, (_, _, text) in zip(names, some)]]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))], ["conv_id", "position", "turn", "role", "text", "rendered"])

        for batch in batches:
            for row in batch.to_pylist():
                if (row["conv_id"], row["own"]) != conv:
                    if held:
                        yield written()
                    conv, held, start, previous, full = (row["conv_id"], row["own"]), [], 0, None, STRETCH
                parts = messages(row["text"] or "")
                if trust_roles and row["role"] in ROLES and parts[0][0] is None:
                    parts[0] = (ROLES.index(row["role"]), parts[0][1])
                held += [(row["turn"], mark, text) for mark, text in parts]
                if len(held) > full:
                    settled = written(ended=False)
                    yield settled
                    held, start = held[settled.num_rows :], start + settled.num_rows
                    full = max(STRETCH, 2 * len(held))
        if held:
            yield written()

    own = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    ordered = turns.select("conv_id", own.alias("own"), "turn", "role", "text").repartition("conv_id", "own").sortWithinPartitions("conv_id", "own", "turn", "text", "role")
    return ordered.mapInArrow(run, "conv_id long, position long, turn long, role string, text string, rendered string")
