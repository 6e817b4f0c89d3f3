"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.frames import slices
from encore.llm.shingles import HASH_BITS, shingles, text_of
from encore.session import ensure_checkpoint_dir, new_work_path

SIMILARITY = 0.8
BANDS = 16
ROWS = 4
SAMPLES = BANDS * ROWS
LEAST_WEIGHT = 0.8
SHARES = 1000.0  # what a class counts for, shared among its texts

BUCKETS = 1 << 20
BLOCK = 1 << 12  # buckets per row while document frequencies are added up

# Ioffe's improved scheme draws r and c from Gamma(2, 1) and beta from [0, 1) per shingle and
# sample.  A shingle's hash picks its draws from this table, by other bits for each sample.
_random = np.random.default_rng(20_101_214)
R, LOG_C = (_random.gamma(2, 1, 1 << 16) for _ in range(2))
LOG_C, BETA = np.log(LOG_C), _random.random(1 << 16)
PICKS = _random.integers(1, 1 << 62, SAMPLES, dtype="u8") * np.uint64(2) + np.uint64(1)


def _ordered(log_a: np.ndarray) -> np.ndarray:
    """Values as integers in the same order, in the high half of 64 bits."""
    return (log_a + 64).astype("f4").view("u4").astype("u8") << np.uint64(32)


UNIT_WEIGHT = _ordered(LOG_C - R * (1 - BETA))


def bucket_of(packed: np.ndarray) -> np.ndarray:
    return (packed & np.uint64(BUCKETS - 1)).astype("i8")


def shingle_weights(documents: DataFrame, text_col: str) -> np.ndarray:
    """Weight by hash bucket: 1 for shingles of few documents, down to ``LEAST_WEIGHT`` for one that all share.

    Every document counts.  Frequencies are kept per bucket, so the table has one size
    for any corpus.  What a bucket holds beyond the usual chance load is taken as the frequency
    of its commonest shingle.  The high floor keeps near copies of one another
    similar even if they make up much of the corpus.
    """

    seen = _bucket_counts(documents.select(documents[text_col].cast("string")))
    usual = np.median(seen)
    frequency = np.maximum(seen - usual - 4 * math.sqrt(usual) - 1, 1)
    return (1 - (1 - LEAST_WEIGHT) * np.log(frequency) / max(1.0, math.log(max(frequency.max(), documents.count())))).astype("f4")


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """Number of texts per hash bucket of their shingles; a second column, if any, says how much each text counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, "i8")
        for batch in batches:
            for part in slices(batch):
                packed = shingles(part.column(0).fill_null(""))[0]
                share = part.column(1).to_numpy()[text_of(packed)] if part.num_columns > 1 else None
                seen += np.bincount(bucket_of(packed), share, BUCKETS).astype("i8")
        # A task's counts are small, so they travel in as few bytes as the largest needs.
        blocks = seen.reshape(-1, BLOCK).astype(np.min_scalar_type(seen.max()).newbyteorder("<"))
        for i in range(0, len(blocks), 64):
            some = blocks[i:i + 64]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(i, i + len(some)), pa.int64()),
                                              pa.array([b.tobytes() for b in some], pa.binary())], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, f"<u{len(counts) // BLOCK}").astype("i8")
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()),
                                          pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["block", "counts"])

    kind = "block long, counts binary"
    parts = texts.mapInArrow(count, kind)
    summed = parts.repartition("block").mapInArrow(add, kind).collect()  # BUCKETS numbers for any corpus
    seen = np.zeros((BUCKETS // BLOCK, BLOCK))
    for row in summed:
        seen[row.block] = np.frombuffer(row.counts, "<i8")
    return seen.ravel()


def samples(packed: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """Signatures, one row of ``SAMPLES`` 32-bit numbers per text, for sorted shingles and their weights.

    Two texts agree in a sample with a chance of their weighted Jaccard similarity.
    Texts without shingles get zeros.
    """
    texts = text_of(packed)
    starts = np.flatnonzero(np.diff(texts, prepend=-1))
    signature = np.zeros((n_texts, SAMPLES), "u4")
    if not len(packed):
        return signature
    h = packed << np.uint64(16)
    spread = h ^ (h >> np.uint64(29))
    identity = (h >> np.uint64(32)) ^ (packed & np.uint64(0xFFFF))
    other = np.flatnonzero(weights != 1)
    log_weight = np.log(weights[other].astype("f8"))
    for k in range(SAMPLES):
        pick = (spread * PICKS[k]) >> np.uint64(48)
        value = UNIT_WEIGHT[pick] | identity
        if len(other):
            r, beta = R[pick[other]], BETA[pick[other]]
            t = np.floor(log_weight / r + beta)
            level = (t.astype("i8") * 0x9E3779B1).astype("u8") & np.uint64(0xFFFFFFFF)
            value[other] = _ordered(LOG_C[pick[other]] - r * (t + 1 - beta)) | (identity[other] ^ level)
        signature[texts[starts], k] = np.minimum.reduceat(value, starts).astype("u4")
    return signature


def similarities(left: pa.Array, right: pa.Array, weight: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts, 0 if either has no words."""
    (a, in_a), (b, in_b) = shingles(left), shingles(right)
    total = sum(np.bincount(text_of(p), n * weight[bucket_of(p)], minlength=len(left)) for p, n in ((a, in_a), (b, in_b)))
    both, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.bincount(text_of(both), np.minimum(in_a[at_a], in_b[at_b]) * weight[bucket_of(both)], minlength=len(left))
    return shared / np.maximum(total - shared, 1e-9)


def near_duplicate_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``class_id`` for every row: the smallest id among the documents it is linked to.

    Documents are linked if their texts are equal or the weighted Jaccard similarity of
    their five-word shingles, letter case aside, is at least 0.8; classes are what links
    connect.  A text without words, or a null one, is a class of its own.  Rows with
    the same id are one document; rows with a null id get the class of their text.

    Signatures are cut into bands, and documents that agree in a band are candidates.
    In every bucket each document is compared with the bucket's centre, the document
    that meets most others in all bands.  That links most of a large bucket without
    comparing all its pairs.  Where a bucket still holds
    several classes, the rarest shingles of its documents lead to every link that is left.
    Pairs whose whole signatures make a similarity of 0.8 very unlikely are left out;
    every other link is verified on the whole texts.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    source = documents.select(documents[id_col].alias("id"), documents[text_col].cast("string").alias("text"))
    weight = shingle_weights(source, "text")
    signed = _signed(source, weight).checkpoint()
    texts = signed.where("bands is not null and id is not null").groupBy("text_key").agg(
        F.min_by(F.struct("id", "signature", "bands"), "id").alias("first")).select("text_key", "first.*").checkpoint()

    rows = _shared_buckets(texts).checkpoint()
    # Only texts that meet another are read again.
    path = new_work_path(source.sparkSession, "met-texts")
    source.join(rows.select("id").distinct(), "id", "left_semi").write.parquet(path)
    met = source.sparkSession.read.parquet(path)
    links = _verified(_likely(_centre_pairs(rows), texts), met, weight).checkpoint()
    classes = texts.select("text_key", "id").join(connected_components(links, "a", "b"), "id", "left").select(
        "text_key", "id", F.coalesce("component", "id").alias("class_id")).checkpoint()
    unsettled = _unsettled(rows, classes).checkpoint()
    if not unsettled.isEmpty():
        late = _verified(_likely(_rare_pairs(unsettled, met, weight), texts), met, weight)
        class_of = lambda side: classes.select(F.col("id").alias(side), F.col("class_id").alias(f"class_{side}"))
        merged = connected_components(late.join(class_of("a"), "a").join(class_of("b"), "b").select(
            "class_a", "class_b").distinct().checkpoint(), "class_a", "class_b")
        classes = classes.join(merged.withColumnRenamed("id", "class_id"), "class_id", "left").select(
            "text_key", F.coalesce("component", "class_id").alias("class_id"))
    classes = classes.select("text_key", "class_id")
    return signed.select("id", "text_key").join(classes, "text_key", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))


def _signed(source: DataFrame, weight: np.ndarray) -> DataFrame:
    """Key of the exact text, signature (the low byte of each sample) and band hashes; null bands and key for texts without words."""
    broadcast = source.sparkSession.sparkContext.broadcast(weight)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                packed, counts = shingles(part.column(1).fill_null(""))
                signature = samples(packed, counts * broadcast.value[bucket_of(packed)], len(part))
                bands = np.zeros((len(part), BANDS), "u8")
                for i in range(ROWS):
                    bands = (bands ^ signature[:, i::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
                    bands ^= bands >> np.uint64(32)
                bands ^= np.arange(BANDS, dtype="u8") * np.uint64(0xD6E8FEB86659FD93)
                empty = np.bincount(text_of(packed), minlength=len(part)) == 0
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([s.tobytes() for s in signature.astype("u1")], pa.binary()),
                     pa.array([None if e else b for e, b in zip(empty, bands.view("i8"), strict=True)], pa.list_(pa.int64()))],
                    names=["id", "text_key", "signature", "bands"])

    keyed = source.select("id", "text", F.unhex(F.md5("text")).alias("text_key"))
    kind = keyed.schema["id"].dataType.simpleString()
    signed = keyed.mapInArrow(sign, f"id {kind}, text_key binary, signature binary, bands array<long>")
    return signed.withColumn("text_key", F.when(F.col("bands").isNotNull(), F.col("text_key")))


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """``id``, ``bucket`` and the bucket's size ``n``, for every band that a text shares with another."""
    rows = texts.select("id", F.explode("bands").alias("bucket"))
    return rows.join(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")


def _centre_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of every text ``a`` with the centres ``b`` of its buckets."""
    met = rows.groupBy("id").agg(F.sum("n").alias("met"))
    centres = rows.join(met, "id").groupBy("bucket").agg(F.max_by("id", F.struct("met", "id")).alias("centre"))
    return rows.join(centres, "bucket").where("id != centre").select(
        F.col("id").alias("a"), F.col("centre").alias("b")).distinct()


def _unsettled(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``id`` and ``class_id`` of the texts in buckets of more than one pair that hold several classes."""
    rows = rows.where("n > 2").select("bucket", "id").join(classes.select("id", "class_id"), "id")
    mixed = rows.groupBy("bucket").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least != most")
    return rows.join(mixed, "bucket").select("id", "class_id").distinct()


def _rare_pairs(unsettled: DataFrame, source: DataFrame, weight: np.ndarray) -> DataFrame:
    """All pairs of texts of different classes that can be similar enough, by their rarest shingles.

    Let all texts list their shingles in one order.  Two texts of similarity t then share one
    among the first (1 - t) / (1 + t) of the lighter text's weight and the first 1 - t of the
    heavier one's.  Any order finds every link.  With the shingles of the fewest classes first, what the
    texts of a template have in common comes late, and texts that share no more do not meet.
    Nothing before the first shingle that two texts share is common to them, so the weight from there on
    must suffice.  Shingles that the same texts list, such as those of a repeated passage, count as one.
    """
    sizes = unsettled.groupBy("class_id").agg(F.count("*").alias("n"))
    # A class counts once for a shingle that all its texts have.
    held = source.join(unsettled.join(sizes, "class_id").withColumnRenamed("id", "_id"), F.col("id") == F.col("_id")).select(
        "text", (SHARES / F.col("n")).alias("share"), "id", "class_id").checkpoint()
    tables = source.sparkSession.sparkContext.broadcast((weight, _bucket_counts(held.select("text", "share"))))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, classes = tables.value
        for batch in batches:
            for part in slices(batch):
                packed, counts = shingles(part.column(0).fill_null(""))
                text, bucket = text_of(packed), bucket_of(packed)
                order = np.lexsort((packed, classes[bucket], text))
                text, mass = text[order], (counts * weights[bucket])[order].astype("f8")
                total = np.bincount(text, mass, len(part))
                before = np.cumsum(mass) - mass - (np.cumsum(total) - total)[text]
                share = before / total[text] - 1e-6
                kept = np.flatnonzero(share <= 1 - SIMILARITY)
                shingle = (packed[order][kept] & np.uint64((1 << HASH_BITS) - 1)).view("i8")
                rows = part.select([2, 3]).take(pa.array(text[kept]))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(shingle), pa.array(total[text[kept]]), pa.array(before[kept]),
                     pa.array(share[kept] <= (1 - SIMILARITY) / (1 + SIMILARITY))],
                    names=["id", "class_id", "shingle", "total", "before", "early"])

    kind = held.schema["id"].dataType.simpleString()
    listed = held.mapInArrow(first, f"id {kind}, class_id {kind}, shingle long, total double, before double, early boolean").checkpoint()
    shared = listed.groupBy("shingle").agg(
        F.min("class_id").alias("least"), F.max("class_id").alias("most"), F.bit_xor(F.xxhash64("id")).alias("listed_by"),
        F.count("*").alias("n")).where("least != most").select("shingle", "listed_by", "n")
    listed = listed.join(shared, "shingle").groupBy("id", "class_id", "total", "listed_by", "n").agg(
        F.min("before").alias("before"), F.max("early").alias("early")).checkpoint()
    light, heavy = listed.where("early").alias("x"), listed.alias("y")
    least = SIMILARITY / (1 + SIMILARITY) * (1 - 1e-6)
    meet = F.expr(f"x.listed_by = y.listed_by and x.n = y.n and x.class_id != y.class_id and x.total <= y.total * (1 + 1e-6) "
                  f"and least(x.total - x.before, y.total - y.before) >= {least} * (x.total + y.total)")
    return light.join(heavy, meet).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _likely(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that share most of their samples."""
    signature = lambda side: texts.select(F.col("id").alias(side), F.col("signature").alias(f"of_{side}"))
    compared = pairs.join(signature("a"), "a").join(signature("b"), "b")
    # Four standard deviations below the limit.
    least = SAMPLES * SIMILARITY - 4 * math.sqrt(SAMPLES * SIMILARITY * (1 - SIMILARITY))

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "u1").reshape(-1, SAMPLES) for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((a == b).sum(axis=1) >= least))

    return compared.select("a", "b", "of_a", "of_b").mapInArrow(agree, pairs.schema)


def _verified(pairs: DataFrame, source: DataFrame, weight: np.ndarray) -> DataFrame:
    """The pairs whose whole texts are similar enough."""
    broadcast = pairs.sparkSession.sparkContext.broadcast(weight)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 128):
                similar = similarities(part.column(2), part.column(3), broadcast.value) >= SIMILARITY
                yield part.select([0, 1]).filter(pa.array(similar))

    text = lambda side: source.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"))
    both = pairs.select("a", "b").join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(verify, both.select("a", "b").schema)


def without_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of their class; rows with a null id stay."""
    classes = near_duplicate_classes(documents, id_col, text_col)
    repeated = classes.where(F.col("class_id") != F.col(id_col)).select(F.col(id_col).alias("_repeated")).distinct()
    return documents.join(repeated, documents[id_col] == F.col("_repeated"), "left_anti")
