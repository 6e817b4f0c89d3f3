"""Chat turns as marked-up training text that a strict parser reads back unchanged."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from encore.llm.frames import other_columns, slices

# The template: a turn is its opening mark, a role if the mark names none, its text and its closing mark.
MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("[OUT] ", "</s>")}
OTHER_ROLE = ("[ROLE] ", " [AS] ", " [/ROLE]")
# A control string, with the backslashes that tell its escaped forms from the mark itself.
CONTROL = re.compile(r"([\[<])(\\*)(/?(?:SYS|INST|OUT|ROLE|AS)\]|/?s>)")
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?(?:SYS|INST|OUT|ROLE|AS)\]|/?s>)")
MARK = re.compile(r"[\[<](?:/?(?:SYS|INST|OUT|ROLE|AS)\]|/?s>)")

FORMATTED = T.StructType([T.StructField("formatted", T.StringType()), T.StructField("loss_start", T.LongType()),
                          T.StructField("loss_length", T.LongType())])
DIGESTS = T.StructType([
    T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
    T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
    T.StructField("formatted_chars", T.LongType())])


def escape(text: str) -> str:
    """Add one backslash inside every control string, so that none is left as a mark."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Take one backslash out of every escaped control string."""
    return ESCAPED.sub(r"\1\2\3", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text; text that breaks the grammar is an error."""
    turns, at = [], 0
    openings = {mark: role for role, (mark, _) in MARKS.items()}
    while at < len(formatted):
        mark = formatted[at:formatted.find("]", at) + 2]
        at += len(mark)
        if mark == OTHER_ROLE[0]:
            role, at = _field(formatted, at, OTHER_ROLE[1])
            closing = OTHER_ROLE[2]
        elif mark in openings:
            role, closing = openings[mark], MARKS[openings[mark]][1]
        else:
            raise ValueError(f"no turn begins at {at - len(mark)}")
        text, at = _field(formatted, at, closing)
        turns.append((role, text))
    return turns


def _field(formatted: str, at: int, closing: str) -> tuple[str, int]:
    mark = MARK.search(formatted, at)
    start = mark.end() - len(closing.rstrip()) if mark else -1
    if start < at or not formatted.startswith(closing, start):
        raise ValueError(f"{closing.strip()} is missing after {at}")
    return unescape(formatted[at:start]), start + len(closing)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """One formatted turn, and where its text starts and how long it is there.

    The turn is written plainly, parsed again and compared.  Only if that does not
    give back the same role and text are control strings escaped.
    """
    for write in (str, escape):
        opening, closing = MARKS.get(role) or (OTHER_ROLE[0] + write(role) + OTHER_ROLE[1], OTHER_ROLE[2])
        body = write(text)
        formatted = opening + body + closing
        try:
            if parse(formatted) == [(role, text)]:
                return formatted, len(opening), len(body)
        except ValueError:
            pass
    raise ValueError("a turn that cannot be written reversibly")


def format_turns(turns: DataFrame, role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Add the formatted text of each turn and the span on which a model is trained.

    A conversation's formatted text is that of its turns, in order, one after the
    other.  Adds ``formatted``, ``loss_start`` and ``loss_length`` (code points in
    ``formatted``; length 0 unless the role is assistant).  A null role or text is an
    empty one.  Columns that have the name of an added one are replaced.
    """
    kept = other_columns(turns, FORMATTED.names)
    source = turns.select(*kept, turns[role_col].cast("string").alias("__role"), turns[text_col].cast("string").alias("__text"))
    schema = T.StructType([*source.schema.fields[:-2], *FORMATTED.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                roles, texts = (part.column(len(kept) + i).to_pylist() for i in (0, 1))
                made = [format_turn(r or "", t or "") for r, t in zip(roles, texts, strict=True)]
                trained = [length if r == "assistant" else 0 for r, (_, _, length) in zip(roles, made, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-2], pa.array([m[0] for m in made], pa.string()),
                     pa.array([m[1] for m in made], pa.int64()), pa.array(trained, pa.int64())], names=schema.names)

    return source.mapInArrow(run, schema)


class _Digest:
    """What has been read of one conversation."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, start: int, length: int) -> None:
        for role, text in parse(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        trained = unescape(formatted[start:start + length])
        self.loss.update(trained.encode())
        self.loss_chars += len(trained)
        self.formatted_chars += len(formatted)

    def values(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """One row per conversation with digests of what is read back from its formatted turns.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss spans.
    Turns are hashed one at a time as they arrive in order, so a conversation of any
    length takes no more memory than a batch.  Turns with equal or null numbers are
    ordered by their formatted text, null numbers first.  Rows with a null id are one
    conversation.
    """
    source = formatted.select(id_col, turn_col, *FORMATTED.names)
    source = source.repartition(id_col).sortWithinPartitions(id_col, turn_col, "formatted")
    schema = T.StructType([source.schema[id_col], *DIGESTS.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            ids, _, *spans = batch.to_pydict().values()
            for conversation, *span in zip(ids, *spans, strict=True):
                if digest is None or conversation != current:
                    if digest:
                        done.append((current, *digest.values()))
                    current, digest = conversation, _Digest()
                digest.add(*span)
            if done:
                yield rows(done, batch.schema)
            kind = batch.schema
        if digest:
            yield rows([(current, *digest.values())], kind)

    def rows(done: list[tuple], read: pa.Schema) -> pa.RecordBatch:
        types = [read.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*done, strict=True), types, strict=True)],
                                          names=schema.names)

    return source.mapInArrow(run, schema)
