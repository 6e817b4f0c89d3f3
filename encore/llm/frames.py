"""Small helpers for operators that add columns to a caller's table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def other_columns(df: DataFrame, added: Iterable[str]) -> list[str]:
    """The columns of ``df`` whose names, case aside, are not among ``added``."""
    taken = {name.lower() for name in added}
    return [name for name in df.columns if name.lower() not in taken]


def map_texts(df: DataFrame, text_col: str, added: T.StructType,
              make: Callable[[], Callable[[list[str]], list[list]]], keep: list[str] | None = None) -> DataFrame:
    """Add the columns ``added``, computed from lists of whole texts on the executors.

    ``make`` runs once per task and returns the function that turns texts into one
    list of values per added column.  Null texts are passed as empty ones.  Columns
    of ``df`` that have the name of an added one are replaced.
    """
    kept = other_columns(df, added.names) if keep is None else keep
    source = df.select(*[df[c] for c in kept], df[text_col].cast("string").alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch):
                texts = [t or "" for t in part.column(len(kept)).to_pylist()]
                made = [pa.array(v, t) for v, t in zip(compute(texts), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=schema.names)

    types = [arrow_type(f.dataType) for f in added.fields]
    return source.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, so that only a few hundred texts at a time are Python strings."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def arrow_type(kind: T.DataType) -> pa.DataType:
    """The Arrow type of the simple and array types that the operators add."""
    if isinstance(kind, T.ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    return {"string": pa.string(), "long": pa.int64(), "integer": pa.int32(), "double": pa.float64(),
            "boolean": pa.bool_(), "binary": pa.binary()}[kind.typeName()]


def learn(known: dict, parts: Iterable[list[str]], encode: Callable[[list[str]], Iterable], limit: int) -> None:
    """Encode in one go the parts that ``known`` lacks; forget everything first if it would exceed ``limit``."""
    met = set().union(*parts)
    new = met.difference(known)
    if len(known) + len(new) > limit:
        known.clear()
        new = met
    new = list(new)
    known.update(zip(new, encode(new), strict=True))
