"""Tokens of whole documents, counted for the fields and sections that their characters belong to."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.byte_bpe import read_ranks
from encore.llm.frames import arrow_type, other_columns, slices

SECTIONS = T.StructType([
    T.StructField("field", T.StringType()), T.StructField("section", T.IntegerType()),
    T.StructField("start_char", T.LongType()), T.StructField("end_char", T.LongType()),
    T.StructField("n_tokens", T.LongType())])


@functools.lru_cache(maxsize=1)
def _tokenizer(rank_file: str, pattern: str):
    """The tokenizer and the number of bytes of each of its tokens."""
    import tiktoken

    tokens = read_ranks(rank_file)
    ranks = {t: i for i, t in enumerate(tokens)}
    return (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}),
            np.array([len(t) for t in tokens], "i8"))


def section_spans(texts: list[str]) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The document made of several fields, and (field, section, start, end) of each line in it.

    Every field but the last is followed by a line feed.  A section is a line with the
    line feed that ends it, so sections cover the document without gaps.
    """
    spans, at = [], 0
    for field, text in enumerate(texts):
        lines = (text + "\n" * (field < len(texts) - 1)).split("\n")
        if len(lines) > 1 and not lines[-1]:
            del lines[-1]
            ends = [len(x) + 1 for x in lines]
        else:
            ends = [len(x) + 1 for x in lines[:-1]] + [len(lines[-1])]
        for section, length in enumerate(ends):
            spans.append((field, section, at, at + length))
            at += length
    return "\n".join(texts), spans


def tokens_per_section(token_bytes: np.ndarray, text: str, ends: np.ndarray) -> np.ndarray:
    """Number of tokens per section, given the bytes of each token and where sections end.

    A token belongs to the section that holds its last character: tokens carry the
    white space before a word, so one that crosses a boundary goes with its word.
    """
    last_byte = np.cumsum(token_bytes) - 1
    if len(last_byte) and last_byte[-1] + 1 != len(text):  # some characters take several bytes
        starts = (np.frombuffer(text.encode(), "u1") & 0xC0) != 0x80
        last_char = np.cumsum(starts)[last_byte] - 1
    else:
        last_char = last_byte
    return np.bincount(np.searchsorted(ends, last_char, side="right"), minlength=len(ends))


def count_tokens(df: DataFrame, fields: list[str], rank_file: str, pattern: str, keep: list[str] | None = None) -> DataFrame:
    """One row per section of each document with the number of its tokens.

    The ``fields`` of a row are one document, which is encoded once as a whole;
    sections are its lines.  The character spans of the tokens are then joined to
    those of the sections, and a token over a boundary counts where its last character
    lies, so the counts of a document add up to its tokens.

    Adds ``field``, ``section`` (from 0 in each field), ``start_char`` and ``end_char``
    (code points in the document) and ``n_tokens``.  A null field is an empty one; an
    empty field has one section.  ``keep`` names the columns to carry, by default all
    but the fields; those that have the name of an added one are replaced.
    """
    kept = [c for c in other_columns(df, SECTIONS.names) if c not in fields] if keep is None else keep
    source = df.select(*kept, F.array(*[F.coalesce(df[f].cast("string"), F.lit("")) for f in fields]).alias("__texts"))
    schema = T.StructType([*source.schema.fields[:-1], *SECTIONS.fields])
    types = [arrow_type(f.dataType) for f in SECTIONS.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sizes = _tokenizer(rank_file, pattern)
        for batch in batches:
            for part in slices(batch):
                rows, made = [], []
                for row, texts in enumerate(part.column(len(kept)).to_pylist()):
                    text, spans = section_spans(texts)
                    spans = np.array(spans)
                    counts = tokens_per_section(sizes[tokenizer.encode_to_numpy(text, disallowed_special=())], text, spans[:, 3])
                    rows.append(np.full(len(spans), row))
                    made.append(np.column_stack([spans, counts]))
                if made:
                    field, *numbers = np.concatenate(made).T
                    names = pa.array(fields, pa.string()).take(pa.array(field))
                    yield pa.RecordBatch.from_arrays(
                        [*part.select(range(len(kept))).take(pa.array(np.concatenate(rows))).columns, names,
                         *[pa.array(v).cast(t) for v, t in zip(numbers, types[1:], strict=True)]], names=schema.names)

    return source.mapInArrow(run, schema)
