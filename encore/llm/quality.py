"""Quality rules whose cutoffs are certified, on labelled documents, to reject few good ones."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.llm.frames import other_columns

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Signals by name: the higher, the worse.  Cutoffs run from lax to strict.
SHARES = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05]
SIGNALS = {
    "symbols_per_word": (lambda: F.col("n_symbols") / F.col("n_words"), [4.0, 3.0, 2.0, 1.5, 1.0, *SHARES]),
    "repeated_share": (lambda: F.col("n_repeat_words") / F.col("n_words"), SHARES),
    "repeated_lines_per_word": (lambda: F.col("n_dup_lines") / F.col("n_words"), SHARES),
    "chars_per_word": (lambda: F.col("word_chars") / F.col("n_words"), [40.0, 30.0, 25.0, 20.0, 16.0, 14.0, 12.0, 11.0, 10.0]),
}


def measure_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts over each whole text, all long.

    ``n_words`` words (runs without ASCII white space), ``word_chars`` code points in
    them, ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word
    that equal an earlier line, and ``n_repeat_words`` words that lie in a run of three
    words found at least twice in the text.  A null text has none of these.  Columns
    that have the name of an added one are replaced.
    """
    kept = other_columns(df, MEASURES)
    text = F.coalesce(df[text_col].cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = _with(F.array_remove(F.split(text, WHITE_SPACE), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.when(F.size(words) > 3, _repeated_words(words)).otherwise(F.lit(0)).cast("long").alias("n_repeat_words")))
    return df.select(
        *[df[c] for c in kept], counted.alias("_counted"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(*kept, "_counted.n_words", "_counted.word_chars", "n_symbols", "n_dup_lines", "_counted.n_repeat_words")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words within runs of three that are met at least twice."""
    n = F.size(words)
    # Half a hash, so that the sums below stay within a long.
    runs = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.shiftright(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), 1))
    # Runs sorted by hash, each with its place in the low part: equal runs become neighbours.
    ordered = lambda runs: F.sort_array(F.transform(runs, lambda h, i: h - F.pmod(h, n.cast("long")) + i))
    return _with(runs, lambda runs: _with(ordered(runs), lambda ordered: _covered(runs, ordered, n)))


def _covered(runs: Column, ordered: Column, n: Column) -> Column:
    place = lambda x: F.pmod(x, n.cast("long")).cast("int")
    run = lambda j: F.get(runs, place(F.get(ordered, j)))
    met_again = F.filter(ordered, lambda x, j: F.get(runs, place(x)).eqNullSafe(run(j - 1))
                         | F.get(runs, place(x)).eqNullSafe(run(j + 1)))
    # Every run covers three words; overlapping ones count once.
    return F.aggregate(
        F.sort_array(F.transform(met_again, place)), F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda seen, at: F.struct((at + 3).alias("end"), (seen["words"] + at + 3 - F.greatest(at, seen["end"])).alias("words")),
        lambda seen: seen["words"])


def fails_base_rules() -> Column:
    """Fewer than 50 words, or more than half of them repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Exact probability of at most ``k`` hits in ``n`` draws with chance ``p``.

    The terms are added as logarithms, from 0 hits upwards.  From the expected number of hits on
    the result is given as 1: no test accepts there.
    """
    first = n * F.lit(math.log1p(-p))
    odds = F.lit(math.log(p / (1 - p)))

    def add(seen: Column, i: Column) -> Column:
        term = seen["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(seen["sum"], term), F.least(seen["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    added = F.aggregate(F.sequence(F.lit(1).cast("long"), k), F.struct(first.alias("term"), first.alias("sum")), add, lambda s: F.exp(s["sum"]))
    return F.when(k >= n * p, F.lit(1.0)).when(k == 0, F.exp(first)).otherwise(added)


def certified_cutoffs(measured: DataFrame, good: Column, stratum: Column, false_rejections: float = 0.05,
                      error: float = 0.05, cost: float = 10.0) -> DataFrame:
    """One row per stratum with a cutoff for every signal, null where none is certified.

    ``measured`` holds labelled documents that pass the base rules.  A cutoff is
    certified if the exact binomial test refutes that it rejects more than its share
    of ``false_rejections`` among the stratum's good documents; the signals share this
    limit equally, so all rules together keep to it.  Cutoffs of a signal are tested
    from lax to strict up to the first failure, which needs no correction, and
    ``error`` is divided by the number of signals and strata.  So with a probability of
    1 - ``error`` no stratum loses more than ``false_rejections`` of its good documents.

    Of the certified cutoffs the best one counts a rejected good document as ``cost``
    bad ones; a signal that separates nothing gets no cutoff.
    """
    labelled = measured.select(stratum.alias("stratum"), good.alias("good"), *[s().alias(name) for name, (s, _) in SIGNALS.items()])
    rejected = lambda name, cut, is_good: F.count_if((F.col("good") == F.lit(is_good)) & (F.col(name) > cut))
    tests = [F.struct(F.lit(name).alias("signal"), F.lit(cut).alias("cutoff"), rejected(name, cut, True).alias("good_rejected"),
                      rejected(name, cut, False).alias("bad_rejected")) for name, (_, cuts) in SIGNALS.items() for cut in cuts]
    counts = labelled.groupBy("stratum").agg(F.count_if("good").alias("n_good"), F.array(*tests).alias("tests"))
    tested = counts.withColumn("strata", F.count("*").over(Window.partitionBy(F.lit(0)))).select(
        "stratum", "strata", "n_good", F.inline("tests")).withColumn(
        "chance", binomial_tail(F.col("n_good"), F.col("good_rejected"), false_rejections / len(SIGNALS)))
    so_far = Window.partitionBy("stratum", "signal").orderBy(F.desc("cutoff"))
    passed = tested.withColumn("worst", F.max("chance").over(so_far)).where(
        F.col("worst") <= F.lit(error / len(SIGNALS)) / F.col("strata"))
    gain = F.col("bad_rejected") - cost * F.col("good_rejected")
    best = passed.where(gain > 0).groupBy("stratum", "signal").agg(F.max_by("cutoff", F.struct(gain, "cutoff")).alias("cutoff"))
    return best.groupBy("stratum").agg(*[F.max(F.when(F.col("signal") == name, F.col("cutoff"))).alias(f"max_{name}") for name in SIGNALS])


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: Column) -> DataFrame:
    """Add ``base_failed`` and ``kept``: false after a failed base rule or a signal above its stratum's cutoff."""
    kept = other_columns(measured, ["base_failed", "kept"])
    within = [F.coalesce(signal() <= F.col(f"max_{name}"), F.lit(True)) for name, (signal, _) in SIGNALS.items()]
    passes = functools.reduce(Column.__and__, within)
    # Only strata with hundreds of good labelled documents can have a cutoff, so the table is tiny beside the labels.
    judged = measured.select(*kept, stratum.alias("_stratum"), fails_base_rules().alias("base_failed")).join(
        F.broadcast(cutoffs.withColumnRenamed("stratum", "_cut")), F.col("_stratum").eqNullSafe(F.col("_cut")), "left")
    return judged.select(*kept, "base_failed", F.coalesce(F.when(~F.col("base_failed"), passes), F.lit(False)).alias("kept"))


def judge_documents(df: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    stratum_col: str = "lang", measured: DataFrame | None = None) -> DataFrame:
    """Measure whole texts, certify cutoffs on the labelled ones and add ``base_failed`` and ``kept``.

    ``labels`` has ``quality`` (1 good, 0 bad) by ``id_col``; null labels are ignored.
    A null stratum is a stratum of its own.  Without labels, or with too few to certify
    anything, only the base rules reject.  ``measured`` gives the result of
    ``measure_texts`` where it has been stored.
    """
    measured = measure_texts(df, text_col) if measured is None else measured
    known = labels.where(F.col("quality").isNotNull()).select(F.col(id_col).alias("_id"), (F.col("quality") == 1).alias("_good"))
    narrow = measured.select(F.col(id_col).alias("_doc"), F.col(stratum_col).alias("_lang"), *MEASURES)
    labelled = narrow.where(~fails_base_rules()).join(known, F.col("_doc") == F.col("_id"))
    return judge(measured, certified_cutoffs(labelled, F.col("_good"), F.col("_lang")), F.col(stratum_col))
