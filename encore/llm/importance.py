"""Resampling of documents towards a target distribution by hashed word features.

Features fall into buckets by their CRC-32.  The checksums of many features are
computed at once: features of equal length form the rows of a byte matrix, and
every column updates all of them.  A bucket gains what it is more frequent in the
target than in the corpus, and documents are drawn by their gains plus random noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.frames import learn, slices
from encore.operators.ordering import with_prefix_sums
from encore.session import new_work_path

# Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
KNOWN_FEATURES = 500_000


def crc_steps() -> np.ndarray:
    """What each byte contributes to a CRC-32 (reflected polynomial EDB88320)."""
    steps = np.arange(256, dtype="u4")
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


CRC_STEPS = crc_steps()


def crc32s(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of every feature, each length at a time."""
    lengths = np.fromiter(map(len, features), "i8", len(features))
    order = np.argsort(lengths, kind="stable")
    sums = np.zeros(len(features), "u4")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if not len(rows) or not lengths[rows[0]]:
            continue
        matrix = np.frombuffer(b"".join([features[i] for i in rows]), "u1").reshape(len(rows), -1)
        crc = np.full(len(rows), 0xFFFFFFFF, "u4")
        for column in np.ascontiguousarray(matrix.T):
            crc = CRC_STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
        sums[rows] = ~crc
    return sums


def features_of(text: str, longest: int) -> tuple[int, list[bytes]]:
    """The number of words, and all runs of 1 to ``longest`` consecutive words."""
    words = text.encode().translate(WORD_BYTES).split(b" ")
    words = [w for w in words if w]
    runs = list(words)
    for n in range(2, longest + 1):
        runs += [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)]
    return len(words), runs


def bucketed(documents: DataFrame, text_col: str, keep: list[str], longest: int, buckets: int) -> DataFrame:
    """The columns ``keep`` with ``n_words`` and the bucket of every feature, two bytes each, in ``features``."""
    source = documents.select(*keep, F.col(text_col).cast("string").alias("__text"))
    fields = source.schema.fields[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            for part in slices(batch):
                found = [features_of(t or "", longest) for t in part.column(len(keep)).to_pylist()]
                learn(known, [runs for _, runs in found], lambda new: (crc32s(new) % buckets).tolist(), KNOWN_FEATURES)
                packed = [np.fromiter(map(known.__getitem__, runs), "<u2", len(runs)).tobytes() for _, runs in found]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([n for n, _ in found], pa.int64()), pa.array(packed, pa.binary())],
                    names=[*[f.name for f in fields], "n_words", "features"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in fields], "n_words long", "features binary"])
    return source.mapInArrow(run, schema)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows lie in each bucket; every task sends one number per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "i8")
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_py(), "<u2"), minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", "n"])

    rows = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, "i8")
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies in the target and the corpus, rounded down."""
    buckets, s, t = len(corpus), corpus.astype("f8"), target.astype("f8")
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype("i8")


def noise(id_col: str, seed: int) -> Column:
    """Thousandths of Gumbel noise fixed by the seed and a row's id, rounded down; a null id counts as empty text."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def resample_towards(documents: DataFrame, target: DataFrame, percent: int = 10, text_col: str = "text", id_col: str = "doc_id",
                     target_text_col: str = "text", longest: int = 1, buckets: int = 10_000, least_words: int = 20,
                     seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, those most like ``target`` likelier.

    Returns every document's id with ``n_features``, ``weight`` (the gains of its features),
    ``score`` (weight plus noise) and ``rank`` among the drawn, null if not drawn.  Equal
    scores go by id.  Null and empty texts have no features and weight 0; an empty table gives an
    empty result, and other columns are left out, so their names cannot clash.  A feature of
    many thousand bytes takes as many steps.  ``buckets`` is at most 65,536.
    """
    path = new_work_path(documents.sparkSession, "document-features")
    bucketed(documents, text_col, [id_col], longest, buckets).write.parquet(path)
    features = documents.sparkSession.read.parquet(path)
    wanted = bucketed(target, target_text_col, [], longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(packed.as_py(), "<u2")].sum()) for packed in batch.column(2)]
            counts = [len(packed.as_py()) // 2 for packed in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(weights, pa.int64())],
                                             names=[id_col, "n_words", "n_features", "weight"])

    kind = features.schema[id_col].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"`{id_col}` {kind}, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + noise(id_col, seed)).select(
        "*", (-F.col("score")).alias("_fall"), F.when(F.col("n_words") >= least_words, 1).otherwise(0).alias("_able"))
    placed = with_prefix_sums(scored, ["_fall", id_col], {"_before": "_able"})
    able = features.where(F.col("n_words") >= least_words).count()
    drawn = (F.col("_able") == 1) & (F.col("_before") < able * percent // 100)
    return placed.select(id_col, "n_features", "weight", "score", F.when(drawn, F.col("_before") + 1).alias("rank"))
