"""Short codes for vectors: every part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are learnt in rounds of whole-number arithmetic.  Between rounds, each part
keeps its nearest entries in order, each with a lower bound of its distance, and one
outer bound for all others.  When entries move, the bounds fall by as much.  Only
parts whose entry may have changed are measured again, and exact distances decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import new_work_path

# Bounds are kept below the true distances by more than rounding can add.
SLACK = 1e-4
# Of all parts, so many may need to be measured against all entries because their list of near ones was too short.
SHORT_LISTS = 0.05


@dataclass
class Nearest:
    """The near entries of some parts, nearest first, and lower bounds for the others of them and for all the rest."""

    near: np.ndarray  # rows x b
    bounds: np.ndarray  # rows x b: of near[1:] in order, then of every entry not listed
    error: np.ndarray  # squared distance to near[0]
    reach: np.ndarray  # how many listed entries had to be measured; b + 1 for all entries


def squared(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole numbers held as doubles."""
    return (parts**2).sum(axis=1)[:, None] - 2 * (parts @ book.T) + (book**2).sum(axis=1)


def ordered(distances: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``b`` smallest distances, ties to the lower place, and the bounds of all but the first."""
    order = np.argsort(distances, axis=1, kind="stable")[:, :b + 1]
    bounds = np.sqrt(np.take_along_axis(distances, order[:, 1:], axis=1)) - SLACK
    missing = b - bounds.shape[1]
    near = np.pad(order[:, :b], ((0, 0), (0, b - min(b, order.shape[1]))), mode="edge")
    return near, np.pad(bounds, ((0, 0), (0, missing)), constant_values=np.inf)


def measured(parts: np.ndarray, book: np.ndarray, b: int) -> Nearest:
    """The nearest entries by distances to all of them."""
    distances = squared(parts, book)
    near, bounds = ordered(distances, b)
    return Nearest(near, bounds, distances[np.arange(len(parts)), near[:, 0]], np.full(len(parts), b + 1))


def moved(parts: np.ndarray, book: np.ndarray, drift: np.ndarray, old: Nearest, b: int) -> Nearest:
    """The nearest entries after each entry moved by ``drift``, measuring only where the bounds leave a doubt."""
    near, bounds = old.near[:, :b].copy(), old.bounds[:, :b].copy()
    bounds[:, :-1] -= drift[near[:, 1:]] + SLACK
    # The outer bound covers whatever is not listed, also entries that a shorter list has dropped.
    bounds[:, -1] = bounds[:, -1] - drift.max() - SLACK
    bounds = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]
    error = ((parts - book[near[:, 0]])**2).sum(axis=1)
    own = np.sqrt(error)
    # Entries up to the first bound beyond the own distance may be nearer, or as near with a lower place.
    reach = (bounds <= own[:, None] + SLACK).sum(axis=1)
    for r in range(1, b):
        rows = np.flatnonzero(reach == r)
        if len(rows):
            listed = np.sort(near[rows, :r + 1], axis=1)
            distances = ((parts[rows][:, None] - book[listed])**2).sum(axis=2)
            order = np.argsort(distances, axis=1, kind="stable")
            near[rows, :r + 1] = np.take_along_axis(listed, order, axis=1)
            distances = np.take_along_axis(distances, order, axis=1)
            error[rows] = distances[:, 0]
            # A measured entry may lie beyond the next bound, which then holds for it as well.
            bounds[rows, :r] = np.minimum(np.sqrt(distances[:, 1:]) - SLACK, bounds[rows, r][:, None])
    short = np.flatnonzero(reach == b)
    if len(short):
        whole = measured(parts[short], book, b)
        near[short], bounds[short], error[short], reach[short] = whole.near, whole.bounds, whole.error, whole.reach
    return Nearest(near, bounds, error, reach)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """Vectors as ``floor(scale * x)``; those that are null or empty, or hold null or non-finite components, are dropped."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def code_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label", nearest: int = 16) -> DataFrame:
    """Code every vector by its nearest codebook entries, two hex digits per part.

    Each codebook starts as the parts of the ``entries`` smallest ids and is moved ``rounds``
    times to the mean of the parts nearest to each entry, rounded down; unused entries stay.  Returns the
    id, ``code``, ``error`` (squared distances over all parts), ``label_error`` (errors of all vectors
    with the same label; nulls count as one label) and ``codebooks_sha256``.

    Null or empty vectors and those with null or non-finite components are left out; without any other, the
    result is empty.  Vectors must have one length, a multiple of ``parts``, and scaled components below
    2**22, within which all distances are exact.  ``entries`` is at most 256.
    """
    spark = vectors.sparkSession
    source = whole_vectors(vectors, id_col, vector_col, label_col, scale)
    first = source.orderBy("id", "vector").limit(entries).collect()
    kind = source.schema["id"].dataType.simpleString()
    label_kind = source.schema["label"].dataType.simpleString()
    if not first:
        return source.select(F.col("id").alias(id_col), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                             F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    books = np.stack([np.array([r.vector for r in first])[:, part] for part in part_slices(len(first[0].vector), parts)])
    schema = f"id {kind}, label {label_kind}, vector array<double>, near binary, bounds binary, error long, reach array<int>"
    state = assigned(source, books, None, nearest, nearest, schema)
    for _ in range(rounds):
        state = stored(state)
        moved_books = means(state, books, nearest)
        b = list_length(state, nearest)
        state = assigned(state, moved_books, np.sqrt(((moved_books - books)**2).sum(axis=2)), nearest, b, schema)
        books, nearest = moved_books, b
    state = stored(state.select("id", "label", "near", "error").withColumn("code", F.concat(*[
        F.lower(F.hex(F.substring("near", 1 + nearest * part, 1))) for part in range(parts)])).drop("near"))
    errors = state.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.astype("i8").ravel())).encode()).hexdigest()
    return state.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def part_slices(length: int, parts: int) -> list[slice]:
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    return [slice(i, i + length // parts) for i in range(0, length, length // parts)]


def stored(state: DataFrame) -> DataFrame:
    """``state`` written below the shared work folder and read back."""
    path = new_work_path(state.sparkSession, "vector-codes")
    state.write.parquet(path)
    return state.sparkSession.read.parquet(path)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def byte_strings(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def assigned(state: DataFrame, books: np.ndarray, drift: np.ndarray | None, held: int, b: int, schema: str) -> DataFrame:
    """Each part's nearest entries among ``books``, from lists of ``held`` entries if the entries have drifted."""
    parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, found = matrix(batch["vector"]), []
            for i, part in enumerate(part_slices(x.shape[1], parts)):
                if drift is None:
                    found.append(measured(x[:, part], books[i], b))
                    continue
                near = np.frombuffer(b"".join(batch["near"].to_pylist()), "u1").reshape(len(x), parts, held)[:, i]
                bounds = np.frombuffer(b"".join(batch["bounds"].to_pylist()), "f4").reshape(len(x), parts, held)[:, i]
                found.append(moved(x[:, part], books[i], drift[i], Nearest(near, bounds.astype("f8"), None, None), b))
            near = np.stack([f.near for f in found], axis=1).astype("u1")
            # Rounded to single precision towards smaller bounds.
            bounds = np.nextafter(np.stack([f.bounds for f in found], axis=1).astype("f4"), np.float32(-np.inf))
            reach = np.stack([f.reach for f in found], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["vector"], byte_strings(near), byte_strings(bounds),
                 pa.array(sum(f.error for f in found).astype("i8")), pa.array(list(reach.astype("i4")), pa.list_(pa.int32()))],
                names=["id", "label", "vector", "near", "bounds", "error", "reach"])

    return state.mapInArrow(assign, schema)


def means(state: DataFrame, books: np.ndarray, held: int) -> np.ndarray:
    """The codebooks with every used entry moved to the mean of its parts, rounded down.

    Tasks send one sum per entry and component, so what is added up does not grow with their rows.
    """
    parts, entries, width = books.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), "i8")
        for batch in batches:
            x = matrix(batch["vector"]).reshape(-1, parts, width).astype("i8")
            near = np.frombuffer(b"".join(batch["near"].to_pylist()), "u1").reshape(-1, parts, held)[:, :, 0]
            cells = near.astype("i8") + np.arange(parts) * entries
            np.add.at(sums, cells.ravel(), np.pad(x, ((0, 0), (0, 0), (0, 1)), constant_values=1).reshape(-1, width + 1))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, width + 1)), pa.array(np.tile(np.arange(width + 1), len(used))),
                                          pa.array(sums[used].ravel())], names=["cell", "place", "total"])

    rows = state.select("vector", "near").mapInArrow(total, "cell long, place long, total long").groupBy("cell", "place").agg(
        F.sum("total").alias("total")).toArrow()
    sums = np.zeros((parts * entries, width + 1), "i8")
    sums[rows["cell"].to_numpy(), rows["place"].to_numpy()] = rows["total"].to_numpy()
    counts = sums[:, -1:]
    new = np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), books.reshape(-1, width))
    return new.reshape(books.shape).astype("f8")


def list_length(state: DataFrame, held: int) -> int:
    """How many near entries the next round keeps: as many as all but a few parts had to measure, never more than now.

    After the first assignment, which measures every entry, the length stays.
    """
    counts = {r.reach: r.n for r in state.select(F.explode("reach").alias("reach")).groupBy("reach").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    if counts.get(held + 1, 0) == total:
        return held
    beyond = 0
    for reach in range(held + 1, 1, -1):
        beyond += counts.get(reach, 0)
        if beyond > SHORT_LISTS * total:
            return min(held, reach + 1)
    return min(held, 2)
