"""Exact top-k search by inner product, pruned by vector length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.session import ensure_checkpoint_dir

CANDIDATES_PER_BLOCK = 4_096
QUERIES_PER_BLOCK = 8_192
FIRST_CANDIDATES = 1_024
BUCKET = 256
EXACT = 2.0 ** 53
# Length buckets per doubling, and the bucket of vectors without a length.
BUCKETS_PER_OCTAVE = 8
NO_LENGTH = -100_000


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, without itself.

    Vectors are arrays of whole numbers.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; equal scores are ranked by id.  A query with fewer
    candidates gets all of them; empty tables give an empty result.  Rows with a null id,
    a null vector or a null component take no part, nor do pairs of vectors of different
    dimension.  Rows with the same id are one thing: a query skips them all, and repeated
    candidates appear repeatedly.

    All candidates are grouped into buckets by length.  The longest ones give every query
    a first threshold, and with it the least length that a better candidate must have; see
    ``paired_blocks``.  Inside a block, see ``prune``.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    candidates = usable_vectors(vectors, id_col, vector_col)
    asked = first_thresholds(usable_vectors(queries, id_col, vector_col), candidates, k).checkpoint()
    left, right = paired_blocks(candidates, asked)
    found = left.groupBy("c", "q").cogroup(right.groupBy("c", "q")).applyInArrow(
        lambda c, q: search_block(c, q, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, vector ``v`` and its ``length``, without rows that hold a null."""
    return df.select(df[id_col].cast("long").alias("id"), df[vector_col].cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x))).withColumn(
        "length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)))


def first_thresholds(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Add ``least``: each query's ``k``-th score among the longest candidates, minus infinity if there are fewer.

    These are ``FIRST_CANDIDATES`` at most, so they can go to every task.
    """
    longest = candidates.orderBy(F.desc("length")).limit(FIRST_CANDIDATES).select("id", "v").toArrow()
    shared = queries.sparkSession.sparkContext.broadcast(longest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rows are told apart by place here, as ids may repeat.
            asked = pa.Table.from_batches([batch]).append_column("least", pa.array(np.full(batch.num_rows, -np.inf)))
            least = np.full(batch.num_rows, -np.inf)
            for _, scores, rows in _matches(shared.value, asked, k):
                order = np.lexsort((-scores, rows))
                rows, scores = rows[order], scores[order]
                kth = np.arange(len(rows)) - np.searchsorted(rows, rows) == k - 1
                least[rows[kth]] = scores[kth]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], names=[*batch.schema.names, "least"])

    return queries.mapInArrow(run, "id long, v array<double>, length double, least double")


def length_bucket(length: Column) -> Column:
    return F.when(length > 0, F.floor(F.log2(length) * BUCKETS_PER_OCTAVE).cast("int")).otherwise(NO_LENGTH)


def paired_blocks(candidates: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with the numbers ``c`` and ``q`` of every pair of blocks that must be compared.

    Candidates are dealt to blocks by length bucket, longest first, queries by the bucket of the
    least length that can still reach their threshold.  A query block then needs only the
    candidate blocks up to its own bucket, and shorter candidates are never copied to it.
    """
    left = candidates.withColumn("bucket", length_bucket(F.col("length")))
    # A hair less, as lengths are rounded.
    right = asked.withColumn("bucket", length_bucket(F.col("least") / F.nullif("length", F.lit(0.0)) * (1 - 1e-9)))
    # One number per length bucket reaches the driver.
    held, wanted = (df.groupBy("bucket").count().collect() for df in (left, right))
    held = [(b, -(-n // CANDIDATES_PER_BLOCK)) for b, n in held]
    wanted = _merged(sorted(wanted), QUERIES_PER_BLOCK)
    left_plan = [(b, blocks, sum(n for o, n in held if o > b), sum(n for o, _, n in wanted if o <= b)) for b, blocks in held]
    right_plan = [(b, blocks, sum(n for o, _, n in wanted if o < least), sum(n for o, n in held if o >= least))
                  for least, members, blocks in wanted for b in members]
    return _dealt(left, left_plan, "c", "q"), _dealt(right, right_plan, "q", "c")


def _merged(counts: list[tuple[int, int]], rows: int) -> list[tuple[int, list[int], int]]:
    """Neighbouring buckets that fit into one block together: the least one, all of them, and their number of blocks."""
    groups: list[tuple[list[int], int]] = []
    for bucket, n in counts:
        if groups and groups[-1][1] + n <= rows:
            groups[-1] = ([*groups[-1][0], bucket], groups[-1][1] + n)
        else:
            groups.append(([bucket], n))
    return [(members[0], members, -(-n // rows)) for members, n in groups]


def _dealt(df: DataFrame, plan: list[tuple[int, int, int, int]], own: str, other: str) -> DataFrame:
    """Each row's block ``own``, once for each of the first blocks ``other`` that its bucket meets."""
    buckets = df.sparkSession.createDataFrame(plan, "bucket int, blocks int, first int, meets int")
    # Blocks are dealt by a hash of place, so copies of one vector spread over all of a bucket's.
    place = F.pmod(F.xxhash64("place"), F.col("blocks")).cast("int")
    met = F.when(F.col("meets") > 0, F.sequence(F.lit(0), F.col("meets") - 1))
    return df.withColumn("place", F.monotonically_increasing_id()).join(F.broadcast(buckets), "bucket").withColumn(
        own, F.col("first") + place).withColumn(other, F.explode(met)).drop("place", "bucket", "blocks", "first", "meets")


def search_block(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of a block for each query of a block, as far as they reach its threshold."""
    query_ids = queries.column("id").to_numpy()
    parts = [(query_ids[rows], ids, scores) for ids, scores, rows in _matches(candidates, queries, k)]
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, "i8")] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def _matches(candidates: pa.Table, queries: pa.Table, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids and scores of the best candidates with the rows of their queries, some queries at a time."""
    query_ids, least = queries.column("id").to_numpy(), queries.column("least").to_numpy()
    held = _by_dimension(candidates)
    for size, (rows, asked) in _by_dimension(queries).items():
        if size not in held:
            continue
        at, vectors = held[size]
        ids = candidates.column("id").to_numpy()[at]
        for i in range(0, len(rows), 512):
            some = rows[i:i + 512]
            row, found, scores = _search(ids, vectors, query_ids[some], asked[i:i + 512], least[some], k)
            yield found, scores, some[row]


def _by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors for each dimension."""
    vectors = table.column("v").combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], pa.list_(pa.float64()))
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    return {int(n): (np.flatnonzero(sizes == n), vectors.filter(pa.array(sizes == n)).flatten().to_numpy().reshape(-1, n))
            for n in np.unique(sizes) if n}


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the queries, ids and scores: goes through the vectors, longest first, and keeps each query's ``k`` best so far."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    asked = np.linalg.norm(queries, axis=1)
    if lengths[:1].max(initial=0) * asked.max(initial=0) >= EXACT:  # sums of doubles would be rounded
        vectors, queries = vectors.astype("i8"), queries.astype("i8")
    least = least.copy()
    best: list[list[np.ndarray]] = []  # query row, id, score
    for start in range(0, len(ids), BUCKET):
        bucket = slice(start, start + BUCKET)
        rows = prune(vectors[bucket], lengths[bucket], queries, asked, least)
        if not len(rows):
            continue
        scores = queries[rows] @ vectors[bucket].T
        hits = (scores >= least[rows, None]) & (query_ids[rows, None] != ids[None, bucket])
        row, column = np.nonzero(hits)
        best.append([rows[row], ids[bucket][column], scores[row, column].astype("i8")])
        merged = [np.concatenate(c) for c in zip(*best, strict=True)]
        by_rank = np.lexsort((merged[1], -merged[2], merged[0]))
        merged = [c[by_rank] for c in merged]
        first = np.searchsorted(merged[0], merged[0])
        place = np.arange(len(first)) - first
        best = [[c[place < k] for c in merged]]
        full = place == k - 1
        least[merged[0][full]] = np.maximum(least[merged[0][full]], merged[2][full])
    row, found, scores = best[0] if best else [np.empty(0, "i8")] * 3
    return row, found, scores


def prune(bucket: np.ndarray, lengths: np.ndarray, queries: np.ndarray, asked: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Rows of the queries for which a bucket may hold a vector that reaches their k-th score.

    The local threshold is the cosine that the bucket's longest vector would need.
    Above 1, length alone rules the bucket out.  If it is high for most of the others,
    coordinates are looked at too: a product is at most the sum over the bucket's
    largest value of each coordinate, so a query whose coordinates point elsewhere is
    ruled out as well.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = least / (asked * lengths[0])
    # A hair below 1, as lengths are rounded; a zero length gives no number, which keeps the query.
    rows = np.flatnonzero(~(cosine > 1 + 1e-9))
    if len(rows) and np.median(np.nan_to_num(cosine[rows], nan=0, neginf=0)) > 0.5:
        high, low = bucket.max(axis=0), bucket.min(axis=0)
        bound = np.maximum(queries[rows], 0) @ high + np.minimum(queries[rows], 0) @ low
        rows = rows[bound >= least[rows]]
    return rows
