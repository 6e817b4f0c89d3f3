"""Token sequences of fixed capacity, filled by hierarchical best-fit packing."""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.frames import arrow_type, learn, other_columns, slices
from encore.session import ensure_checkpoint_dir

CACHED_WORDS = 600_000
# A round that leaves more than this share of its open sequences is the last.
HARDLY_ANY = 0.98
# A word of Latin letters, with or without one mark after it.
PLAIN_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f]+[.,]?").fullmatch
# Byte-level vocabularies write visible Latin-1 bytes as themselves and the others as the characters from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}

PIECES = T.StructType([T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                       T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])


class WordEncoder:
    """Little-endian unsigned 32-bit ids of whole texts.

    The tokenizer must write small letters, drop white space and never join words across
    it.  Then the ids of a text are those of its parts between spaces, so each part is
    encoded once and remembered.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [t.replace("\n", " ").split(" ") for t in texts]
        learn(self.known, parts, lambda new: map(self._encode, new), CACHED_WORDS)
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]

    def _encode(self, part: str) -> bytes:
        if not PLAIN_WORD(part):
            return array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()
        # Nothing for the tokenizer to normalise or split but the mark; the word itself is often known already.
        word, mark = (part[:-1], part[-1]) if part[-1] in ".," else (part, "")
        word = word.lower()
        ids = self.known.get(word) or self._merge(word.encode().decode("latin-1").translate(BYTE_CHARACTERS))
        return ids + (self.known.get(mark) or self._merge(mark)) if mark else ids

    def _merge(self, word: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One memory of words for all tasks of a Python worker."""
    return WordEncoder(tokenizer_json)


def token_pieces(df: DataFrame, text_col: str, tokenizer_json: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens of each document, in place of its text.

    A document is its text's ids followed by ``end_id``.  Only documents longer than
    ``capacity`` are cut, into full pieces and one last piece.  Adds ``piece`` (from
    0), ``start`` (ids before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit).  A null text is an empty one, which gives one piece of one token.
    Columns that have the name of an added one are replaced.
    """
    kept = [c for c in other_columns(df, PIECES.names) if c != text_col]
    source = df.select(*[df[c] for c in kept], df[text_col].cast("string").alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *PIECES.fields])
    types = [arrow_type(f.dataType) for f in PIECES.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, size = word_encoder(tokenizer_json).encode, np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            for part in slices(batch):
                rows, pieces = [], []
                for row, ids in enumerate(encode([t or "" for t in part.column(len(kept)).to_pylist()])):
                    ids += end
                    for at in range(0, len(ids), size):
                        rows.append(row)
                        pieces.append((at // size, at // 4, len(ids[at:at + size]) // 4, ids[at:at + size]))
                made = [pa.array(v, t) for v, t in zip(zip(*pieces, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.select(range(len(kept))).take(pa.array(rows)).columns, *made],
                                                 names=schema.names)

    return source.mapInArrow(run, schema)


def pack_best_fit(pieces: DataFrame, length_col: str = "length", capacity: int = 4096, slack: int = 8,
                  block: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: which sequence holds a piece, and how many tokens precede it there.

    Pieces are spread over the tasks at random, so that each has long and short ones to
    combine, however the table is ordered.  Every task packs ``block`` pieces at a time by best fit, longest
    first.  Sequences with at most ``slack`` free tokens are final; the others go on as single items
    to the next round, in one task for every ``block`` of them.  Rounds end in a single task, or once a
    round joins hardly any sequences, since what is left does not fit together.

    No piece is dropped or cut.  Pieces longer than ``capacity`` get a sequence of their
    own; a null length counts as 0.  Columns named ``sequence_id`` or ``offset`` are
    replaced; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    kept = other_columns(pieces, ["sequence_id", "offset"])
    item = T.StructType([T.StructField("row", pieces.select(*kept).schema), T.StructField("offset", T.LongType())])
    bins = pieces.select(
        F.coalesce(pieces[length_col].cast("long"), F.lit(0)).alias("used"),
        F.array(F.struct(F.struct(*[pieces[c] for c in kept]).alias("row"), F.lit(0).cast("long").alias("offset")))
        .cast(T.ArrayType(item)).alias("items"))
    schema = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("final", T.BooleanType()),
                           *bins.schema.fields])
    mixed_up, done, before, last = _at_random(bins), [], None, False
    while True:
        packed = mixed_up.mapInArrow(_packer(capacity, slack, block, len(done)), schema).checkpoint()
        left = packed.where("not final").count()
        if last or not left or before and left > HARDLY_ANY * before:
            done.append(packed)
            break
        done.append(packed.where("final"))
        before, last = left, left <= block
        mixed_up = _at_random(packed.where("not final").select("used", "items"), -(-left // block))
    packed = functools.reduce(DataFrame.unionAll, done)
    return packed.select("sequence_id", F.explode("items").alias("item")).select("item.row.*", "sequence_id", "item.offset")


def _at_random(bins: DataFrame, *tasks: int) -> DataFrame:
    """Rows spread over the tasks, and ordered in each, at random."""
    return bins.withColumn("draw", F.rand(42)).repartition(*tasks, "draw").sortWithinPartitions("draw").drop("draw")


def _packer(capacity: int, slack: int, block: int, level: int):
    """A task of one round: reads bins as items, best-fits a block at a time and yields the new bins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = (level << 56) | (TaskContext.get().partitionId() << 32)
        for table in _blocks(batches, block):
            used = table.column("used").to_numpy()
            filled = best_fit(used, capacity)
            final = capacity - np.array([used[members].sum() for members in filled]) <= slack
            items = table.column("items").combine_chunks()
            for start in range(0, len(filled), 2_000):
                yield _merged(filled[start:start + 2_000], used, items, final[start:start + 2_000], next_id + start)
            next_id += len(filled)

    return run


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``rows`` rows; the last may have fewer."""
    held, n = [], 0
    for batch in batches:
        while n + batch.num_rows >= rows:
            yield pa.Table.from_batches([*held, batch.slice(0, rows - n)]).combine_chunks()
            batch = batch.slice(rows - n)
            held, n = [], 0
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _merged(filled: list[list[int]], used: np.ndarray, items: pa.ListArray, final: np.ndarray,
            first_id: int) -> pa.RecordBatch:
    """Bins as rows: the items of each bin's members in order, their offsets moved to where the member lies."""
    members = np.concatenate([np.array(m, "i8") for m in filled])
    counts = np.array([len(m) for m in filled])
    taken = items.take(pa.array(members))
    ends = np.cumsum(used[members])
    bin_start = np.repeat((ends - used[members])[np.cumsum(counts) - counts], counts)
    shift = ends - used[members] - bin_start
    sizes = np.diff(taken.offsets.to_numpy())
    flat = taken.flatten()
    offset = flat.field("offset").to_numpy() + np.repeat(shift, sizes)
    flat = pa.StructArray.from_arrays([flat.field("row"), pa.array(offset, pa.int64())],
                                      fields=[flat.type.field("row"), flat.type.field("offset")])
    bounds = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(first_id, first_id + len(filled)), pa.int64()), pa.array(final),
         pa.array(np.add.reduceat(used[members], np.cumsum(counts) - counts), pa.int64()),
         pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat, type=items.type)],
        names=["sequence_id", "final", "used", "items"])


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Item numbers per bin: longest item first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_sizes = 0  # bit f is set while a bin with f free tokens exists
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_sizes >> length if length <= capacity else 0
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            at = by_free[free].pop()
            if not by_free[free]:
                open_sizes ^= 1 << free
            bins[at].append(i)
        else:
            free, at = max(capacity, length), len(bins)
            bins.append([i])
        if free > length:
            by_free[free - length].append(at)
            open_sizes |= 1 << (free - length)
    return bins
