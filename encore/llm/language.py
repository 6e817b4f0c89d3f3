"""Language of texts by prediction by partial matching.

For every language, a tree of byte contexts of different lengths predicts the next
byte of a word.  A byte that the longest known context has not met escapes to the
next shorter one, at a cost fixed when the model was learnt.  The language that
codes a text in the fewest bits is its prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.frames import learn, map_texts

ORDER = 4
# Bits of a byte that no context predicts.
UNKNOWN_BITS = 8.0
KNOWN_WORDS = 200_000
WORD = regex.compile(r"\p{L}+")
EDGE = b"\x00"
NO_LANGUAGE = "und"


def words_of(text: str) -> list[str]:
    """The lower-cased runs of letters."""
    return WORD.findall(text.lower())


@dataclass
class Grams:
    """All bytes of some words, each word between two edge marks, with the contexts before them.

    ``keys[k]`` is the byte with the ``k`` bytes before it as one number, 0 where the
    word has fewer; ``contexts[k]`` is those ``k`` bytes alone.
    """

    starts: np.ndarray
    keys: list[np.ndarray]
    contexts: list[np.ndarray]


def grams_of(words: list[bytes]) -> Grams:
    data = np.frombuffer(EDGE + EDGE.join(words) + EDGE, "u1").astype("u8")
    lengths = np.fromiter(map(len, words), "i8", len(words)) + 1
    starts = np.cumsum(lengths) - lengths  # the mark before each word
    depth = np.arange(len(data) - 1) - np.repeat(starts, lengths) + 1  # bytes before each predicted one
    keys, contexts, value = [], [], np.zeros(len(data) - 1, "u8")
    for k in range(ORDER + 1):
        shifted = np.zeros(len(data) - 1, "u8")
        shifted[k - 1 if k else 0:] = data[:len(data) - k] if k else data[1:]
        if k:
            value = value | shifted << np.uint64(8 * (k - 1))
        length, known = np.uint64(k + 1) << np.uint64(48), depth >= k
        contexts.append(np.where(known, value | length, 0))
        keys.append(np.where(known, value << np.uint64(8) | data[1:] | length, 0))
    return Grams(starts, keys, contexts)


@dataclass
class LanguageModel:
    """Frozen costs in bits per language: of each byte after each context, and of leaving each context."""

    languages: list[str]
    keys: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    def code_lengths(self, words: list[str]) -> np.ndarray:
        """Bits of each word in every language."""
        grams = grams_of([w.encode() for w in words])
        bits = np.zeros((len(grams.keys[0]), len(self.languages)))
        unmet = np.ones(bits.shape, bool)
        for k in range(ORDER, -1, -1):
            costs = looked_up(self.keys, self.costs, grams.keys[k], np.inf)
            met = unmet & np.isfinite(costs)
            bits[met] += costs[met]
            unmet &= ~met
            bits += np.where(unmet, looked_up(self.contexts, self.escapes, grams.contexts[k], 0.0), 0.0)
        bits += unmet * UNKNOWN_BITS
        return np.add.reduceat(bits, grams.starts, axis=0)


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, absent: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], absent)


def fit_languages(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  max_documents: int = 4_000) -> LanguageModel:
    """Learn one context tree per value of ``lang_col`` from whole texts.

    About ``max_documents`` of each language at most are used, drawn by a hash of their id, so the model
    has a bounded size.  Rows without a language are ignored.
    """
    labelled = documents.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text"), F.xxhash64(id_col).alias("draw"))
    totals = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros(1, "u8"), np.zeros((1, 0)), np.zeros(1, "u8"), np.zeros((1, 0)))
    parts = F.create_map(*[F.lit(v) for lang, n in totals.items() for v in (lang, int(1_000_000 * min(1, max_documents / n)))])
    drawn = labelled.where(F.pmod("draw", F.lit(1_000_000)) < parts[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in set(batch["lang"].to_pylist()):
                texts = batch.filter(pc.equal(batch["lang"], lang))["text"].to_pylist()
                words = [w.encode() for t in texts for w in words_of(t or "")]
                if words:
                    keys, n = np.unique(np.concatenate(grams_of(words).keys), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([languages.index(lang)] * len(keys), pa.int32()),
                                                      pa.array(keys.view("i8")), pa.array(n)], names=["lang", "key", "n"])

    counts = drawn.select("lang", "text").mapInArrow(count, "lang int, key long, n long").where("key != 0").groupBy("lang", "key").agg(
        F.sum("n").alias("n")).toArrow()
    return frozen(languages, *[counts[c].to_numpy() for c in ("lang", "key", "n")])


def frozen(languages: list[str], lang: np.ndarray, key: np.ndarray, n: np.ndarray) -> LanguageModel:
    """Costs from counts: a context met ``t`` times with ``d`` different bytes keeps ``d`` of ``t + d`` parts for escapes."""
    key = key.view("u8")
    # A key holds its length, its context and its last byte; without that byte, it names the context.
    context = (key & np.uint64((1 << 48) - 1)) >> np.uint64(8) | key >> np.uint64(48) << np.uint64(48)
    contexts, place = np.unique(context, return_inverse=True)
    cell = (place, lang)
    total, different = np.zeros((2, len(contexts), len(languages)))
    np.add.at(total, cell, n)
    np.add.at(different, cell, 1)
    keys, row = np.unique(key, return_inverse=True)
    costs = np.full((len(keys), len(languages)), np.inf)
    costs[row, lang] = np.log2((total[cell] + different[cell]) / n)
    # A context that a language has never met costs nothing to leave.
    escapes = np.log2(np.maximum(total + different, 1) / np.maximum(different, 1))
    return LanguageModel(languages, keys if len(keys) else np.zeros(1, "u8"), costs if len(keys) else np.full((1, len(languages)), np.inf),
                         contexts if len(contexts) else np.zeros(1, "u8"), escapes if len(contexts) else np.zeros((1, len(languages))))


def predict_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, the language that codes the whole text in the fewest bits, and ``score``.

    The score is the share of that language among all, each weighted by the likelihood that it
    gives to a word of the text on average.  Texts that are null or without letters, and all texts if
    no language was learnt, are ``und`` with score 0.  Columns of these two names are replaced;
    an empty table gives an empty one.
    """
    def make():
        known: dict[str, int] = {}
        rows = np.zeros((0, len(model.languages)))

        def encode(new: list[str]) -> range:
            nonlocal rows
            if not new:
                return range(0)
            rows = np.concatenate([rows[:len(known)], model.code_lengths(new)])
            return range(len(rows) - len(new), len(rows))

        def predict(texts: list[str]) -> list[list]:
            found = [words_of(t) for t in texts]
            if not model.languages:
                return [[NO_LANGUAGE] * len(texts), [0.0] * len(texts)]
            learn(known, found, encode, KNOWN_WORDS)
            languages, scores = [], []
            for words in found:
                if not words:
                    languages.append(NO_LANGUAGE)
                    scores.append(0.0)
                    continue
                bits = rows[np.fromiter(map(known.__getitem__, words), "i8", len(words))].sum(axis=0)
                best = int(bits.argmin())
                languages.append(model.languages[best])
                scores.append(float(1 / np.exp2((bits[best] - bits) / len(words)).sum()))
            return [languages, scores]

        return predict

    added = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return map_texts(documents, text_col, added, make, keep)
