"""Toxicity of whole texts by class-conditional Kneser-Ney models over word pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.frames import other_columns, slices
from encore.llm.shingles import mixed, word_hashes

# Letters, digits and all bytes of characters beyond ASCII.
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

DISCOUNT = 0.75
LEAST_COUNT = 3
# Deviations that may count as chance; the best is chosen on unseen documents.
CHANCES = [1.0, 2.0, 3.0, 4.0, 6.0]
CALIBRATION_SHARE = 4


@dataclass
class Counts:
    """Sorted keys with one count per class for each; absent keys count 0.

    ``shares`` are the parts of all that was counted that each class holds.
    """

    keys: np.ndarray
    values: np.ndarray
    shares: np.ndarray = field(default_factory=lambda: np.full((2, 1), 0.5))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.values[:, at] * (self.keys[at] == keys)


@dataclass
class ToxicityModel:
    """Counts over ordinary and toxic documents, in this order, and their calibration.

    A document counts each of its words once, with the word before it, so one that
    repeats itself weighs no more than others.
    """

    pairs: Counts  # occurrences of a word after another, by pair
    before: Counts  # occurrences of a first word, and its different followers
    after: Counts  # different words met before a second word: the continuation counts
    total: float  # different pairs
    words: float  # different second words
    chance: float = 2.0
    slope: float = 1.0
    shift: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Toxic minus ordinary log-likelihood of each text, and its number of words."""
        words, counts = word_hashes(texts, IS_LETTER)
        first = previous_words(words, counts)
        words = words.view("i8")
        single = np.maximum(self.settled(self.after, words) - DISCOUNT, 0) / self.total
        continued = self.after(words).sum(axis=0)
        single += DISCOUNT * self.words / self.total * (continued + 1) / (self.total + self.words)
        seen, followers = self.before(first)
        backoff = np.where(seen > 0, np.minimum(1, DISCOUNT * followers / np.maximum(seen, 1)), 1)
        joint = np.maximum(self.settled(self.pairs, pair_keys(first, words)) - DISCOUNT, 0) / np.maximum(seen, 1) + backoff * single
        text = np.repeat(np.arange(len(counts)), counts)
        return np.bincount(text, np.log(joint[1] / joint[0]), minlength=len(counts)), counts

    def settled(self, table: Counts, keys: np.ndarray) -> np.ndarray:
        """Counts moved towards what a class of its size would hold, by the deviation that chance explains.

        An expression that is rare, or about as frequent in both classes, then speaks for neither.
        The counts returned are those of two classes of equal size.
        """
        counts = table(keys)
        both = counts.sum(axis=0)
        expected = both * table.shares
        beyond = counts - expected
        chance = self.chance * np.sqrt(both * table.shares.prod())
        return (expected + np.sign(beyond) * np.maximum(np.abs(beyond) - chance, 0)) / (2 * table.shares)

    def scores(self, evidence: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """From 0 to 1, by the evidence per word."""
        per_word = evidence / np.maximum(counts, 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * per_word + self.shift, -30, 30)))


def previous_words(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The hash of the word before each word of the same text, 0 before a text's first."""
    first = np.zeros(len(words), "u8")
    first[1:] = words[:-1]
    first[(np.cumsum(counts) - counts)[counts > 0]] = 0
    return first.view("i8")


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each pair of word hashes."""
    return (first.view("u8") * np.uint64(0x9E3779B97F4A7C15) ^ second.view("u8")).view("i8")


def fit_toxicity(documents: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 id_col: str = "doc_id", max_documents: int = 8_000) -> ToxicityModel:
    """Fit both classes' models on the documents that ``labels`` marks as toxic (1) or ordinary (0).

    All of them are used, up to about ``max_documents`` of each class; of a larger class, so
    many are drawn by a hash of their id, so the model has a bounded size.  Three quarters
    give the counts.  The others, which the counts have not seen, give the deviation that
    counts as chance and the logistic curve that turns the comparison per word into a score.
    Null labels are ignored.  If a class is missing there or altogether, all scores are the
    share of toxic documents.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).cast("int").alias("toxic"), F.xxhash64(id_col).alias("draw"))
    totals = dict(known.groupBy("toxic").count().collect())
    share = [min(1.0, max_documents / totals.get(c, 1)) for c in (0, 1)]
    drawn = known.where(F.pmod("draw", F.lit(1_000_000)) < 1_000_000 * F.get(F.lit(share), F.col("toxic")))
    # The draw is bounded, so it can go to every task and the texts need not move.
    drawn = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(drawn), "id")
    part = F.pmod(F.shiftright("draw", 32), F.lit(CALIBRATION_SHARE))
    model = _counted(drawn.where(part > 0))
    if min(totals.get(0, 0), totals.get(1, 0)) == 0:
        return _undecided(model, [totals.get(c, 0) for c in (0, 1)])
    return _calibrated(model, drawn.where(part == 0), [totals[c] for c in (0, 1)])


def _counted(drawn: DataFrame) -> ToxicityModel:

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, counts = word_hashes(part.column(0).fill_null(""), IS_LETTER)
                first, text = previous_words(words, counts), np.repeat(np.arange(len(counts)), counts)
                once = np.unique(mixed(words ^ mixed(text.astype("u8") + np.uint64(1))), return_index=True)[1]
                toxic = part.column(1).to_numpy()[text[once]].astype("i4")
                yield pa.RecordBatch.from_arrays([pa.array(first[once]), pa.array(words.view("i8")[once]), pa.array(toxic)],
                                                 names=["first", "second", "toxic"])

    counted = drawn.select("text", "toxic").mapInArrow(pairs, "first long, second long, toxic int").groupBy("first", "second").agg(
        F.count_if(F.col("toxic") == 0).alias("n0"), F.count_if(F.col("toxic") == 1).alias("n1")).persist()
    after = counted.groupBy("second").agg(F.count_if(F.col("n0") > 0).alias("n0"), F.count_if(F.col("n1") > 0).alias("n1"))
    before = counted.groupBy("first").agg(F.sum(F.col("n0") + F.col("n1")).alias("seen"), F.count("*").alias("followers"))
    often = F.col("n0") + F.col("n1") >= LEAST_COUNT
    pairs_held, words_held = _shares(counted), _shares(after)
    model = ToxicityModel(replace(_collected(counted.where(often), 2), shares=pairs_held),
                          _collected(before.where(F.col("seen") >= LEAST_COUNT), 1),
                          replace(_collected(after.where(often), 1), shares=words_held), counted.count() + 1.0, after.count() + 1.0)
    counted.unpersist()
    return model


def _shares(counts: DataFrame) -> np.ndarray:
    """The part of all counts that each class holds; a class without any counts as one."""
    held = np.array([n or 1 for n in counts.agg(F.sum("n0"), F.sum("n1")).first()], "f8")
    return (held / held.sum())[:, None]


def _collected(counts: DataFrame, keys: int) -> Counts:
    """Counts from a bounded sample of documents, sorted by key; the first ``keys`` columns are the key."""
    columns = [c.to_numpy() for c in counts.toArrow().columns]
    if not len(columns[0]):
        return Counts(np.zeros(1, "i8"), np.zeros((2, 1), "f4"))
    key = pair_keys(*columns[:2]) if keys == 2 else columns[0]
    order = np.argsort(key)
    return Counts(key[order], np.array(columns[keys:], "f4")[:, order])


def _undecided(model: ToxicityModel, totals: list[int]) -> ToxicityModel:
    """The model with the share of toxic documents as every score."""
    rate = (totals[1] + 0.5) / (sum(totals) + 1)
    return replace(model, slope=0.0, shift=float(np.log(rate / (1 - rate))))


def _calibrated(model: ToxicityModel, unseen: DataFrame, totals: list[int]) -> ToxicityModel:
    broadcast = unseen.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                tried = [replace(broadcast.value, chance=c).evidence(part.column(0).fill_null("")) for c in CHANCES]
                evidence = np.column_stack([e for e, _ in tried])
                yield pa.RecordBatch.from_arrays([pa.array(list(evidence), pa.list_(pa.float64())), pa.array(tried[0][1]), part.column(1)],
                                                 names=["evidence", "words", "toxic"])

    measured = unseen.select("text", "toxic").mapInArrow(measure, "evidence array<double>, words long, toxic int").toArrow()
    evidence, words, toxic = np.array(measured.column(0).to_pylist()), measured.column(1).to_numpy(), measured.column(2).to_numpy()
    if len(np.unique(toxic)) < 2:
        return _undecided(model, totals)
    weight = (np.array(totals) / np.bincount(toxic))[toxic] / sum(totals)
    fits = [(*_logistic(evidence[:, i] / np.maximum(words, 1), toxic, weight), chance) for i, chance in enumerate(CHANCES)]
    _, slope, shift, chance = min(fits)
    return replace(model, slope=slope, shift=shift, chance=chance)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Loss, slope and shift of a weighted logistic regression with a small penalty, by Newton's method."""
    spread = x.std() + 1e-9 if len(x) else 1.0
    design, beta = np.column_stack([x / spread, np.ones(len(x))]), np.zeros(2)
    penalty = np.diag([1e-4, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + penalty, design.T @ (weight * (y - p)) - penalty @ beta)
        beta += np.clip(step, -2, 2)
    p = np.clip(1 / (1 + np.exp(-np.clip(design @ beta, -30, 30))), 1e-12, 1 - 1e-12)
    return -(weight * np.log(np.where(y == 1, p, 1 - p))).sum(), beta[0] / spread, beta[1]


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, for each whole text; a null text is scored as an empty one.

    ``keep`` names the columns to carry, by default all; one named ``score`` is replaced.
    """
    kept = other_columns(documents, ["score"]) if keep is None else keep
    source = documents.select(*kept, documents[text_col].cast("string").alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("score", T.DoubleType())])
    broadcast = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = broadcast.value.scores(*broadcast.value.evidence(part.column(len(kept)).fill_null("")))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(scores, pa.float64())], names=schema.names)

    return source.mapInArrow(run, schema)
