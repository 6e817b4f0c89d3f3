"""Stratified folds and the area under the ROC curve, exact and binned."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.ordering import with_prefix_sums, with_row_index


def stratified_folds(labelled: DataFrame, k: int = 5, key: str = "account_id", label: str = "label",
                     out: str = "fold") -> DataFrame:
    """Assign rows to ``k`` folds with the same class mix, unshuffled and contiguous per class.

    Rows are taken in ascending ``key`` order and classes in order of first
    appearance.  A class of ``n`` rows after ``s`` rows of earlier classes gives
    fold ``i`` as many rows as there are integers ``p`` in ``[s, s+n)`` with
    ``p mod k == i``, filling fold 0 first, then fold 1, and so on.
    """
    indexed = with_row_index(labelled, [label, key], "_pos")
    # One row per class: the class table is as small as the label set.
    classes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_n"), F.min(key).alias("_first"))
    by_label = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    by_first = Window.orderBy("_first", label).rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.select(label, "_n",
                             F.coalesce(F.sum("_n").over(by_label), F.lit(0)).alias("_below"),
                             F.coalesce(F.sum("_n").over(by_first), F.lit(0)).alias("_s"))

    def taken(m, i):  # integers p in [0, m) with p mod k == i
        return F.floor((m - F.lit(i) + F.lit(k - 1)) / F.lit(k))

    bounds, running = [], None
    for i in range(k):
        size = taken(F.col("_s") + F.col("_n"), i) - taken(F.col("_s"), i)
        running = size if running is None else running + size
        bounds.append(running.alias(f"_b{i}"))
    classes = classes.select(label, "_below", *bounds)
    ranked = indexed.join(classes, label)
    rank = F.col("_pos") - F.col("_below")
    fold = F.lit(k - 1)
    for i in reversed(range(k - 1)):
        fold = F.when(rank < F.col(f"_b{i}"), F.lit(i)).otherwise(fold)
    return ranked.select(*labelled.columns, fold.cast("int").alias(out))


def score_counts(scored: DataFrame, groups: list[str], score: str, label: str) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return (scored.groupBy(*groups, score)
                  .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
                       F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg")))


def auc_from_counts(counts: DataFrame, groups: list[str], score: str) -> DataFrame:
    """Exact AUC per group from per-score counts; ties count one half.

    ``sum(pos * (negatives below + neg / 2)) / (positives * negatives)``, null
    when a class is empty.  The negatives below each score are an exact
    integer running sum in score order within the group.
    """
    running = with_prefix_sums(counts, [score], {"_below": "neg"}, partition_by=groups)
    area = running.groupBy(*groups).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("_below") + F.col("neg") / 2.0)).alias("_area"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")))
    return area.select(*groups, "positives", "negatives", auc.alias("auc"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label",
            groups: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve of ``score`` against a 0/1 ``label``, per group if given."""
    groups = groups or []
    return auc_from_counts(score_counts(scored, groups, score, label), groups, score)


def feature_screen(matrix: DataFrame, columns: list[str], label: str = "label") -> DataFrame:
    """Exact AUC of each column taken alone as a score against ``label``, one row per column.

    The matrix is unpivoted to (feature, score, label) rows and all columns are
    ranked in one grouped pass, so the work is spread over range partitions of
    (feature, score) rather than run once per column.
    """
    long = matrix.select(label, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [label], columns, "feature", "score")
    return roc_auc(long, "score", label, groups=["feature"])


def roc_auc_binned(scored: DataFrame, score: str = "score", label: str = "label",
                   bins: int = 1000, relative_error: float = 1e-4) -> DataFrame:
    """Approximate AUC from at most ``bins`` bins of consecutive scores, each treated as one tie.

    Bin edges are approximate quantiles (one pass), so each bin holds about
    ``1/bins`` of the rows unless a single score is that frequent, in which case
    its rows are true ties.  Only the edges (``bins`` numbers) reach the driver.
    """
    probs = [i / bins for i in range(1, bins)]
    edges = scored.approxQuantile(score, probs, relative_error) if bins > 1 else []
    splits = [float("-inf")] + sorted(set(e for e in edges if e is not None)) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=score, outputCol="_bin",
                          handleInvalid="keep").transform(scored.where(F.col(score).isNotNull()))
    return auc_from_counts(score_counts(bucketed, [], "_bin", label), [], "_bin")


def lift_by_group(scored: DataFrame, groups: int = 10, key: str = "account_id", score: str = "score",
                  label: str = "label") -> DataFrame:
    """Renewals in ``groups`` equal parts of the ranking, best scores first.

    Rows are ranked by falling score, then by ``key`` (unique).  Sizes differ by at
    most one, larger groups first, and empty groups are left out.  ``lift`` is a
    group's share of renewals over that of all rows, null without renewals.
    """
    ranked = with_row_index(scored.select(key, label, score, (-F.col(score)).alias("_fall")), ["_fall", key], "_place")
    totals = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("renewals")).first()
    size, larger = divmod(totals.n, groups)
    place, in_larger = F.col("_place"), larger * (size + 1)
    group = F.when(place < in_larger, F.floor(place / (size + 1))).otherwise(larger + F.floor((place - in_larger) / max(size, 1)))
    share = totals.renewals / totals.n if totals.renewals else None
    return ranked.groupBy((group + 1).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum(label).cast("bigint").alias("renewals"),
        F.min(score).alias("min_score"), F.max(score).alias("max_score")).select(
            "decile", "accounts", "renewals", (F.col("renewals") / F.col("accounts")).alias("renewal_share"),
            (F.col("renewals") / F.col("accounts") / F.lit(share).cast("double")).alias("lift"), "min_score", "max_score")


def distribution_gaps(train: DataFrame, test: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """How far each feature's distribution differs between two tables: one row per feature.

    For numbers, rounded to six decimals, ``gap`` is the largest distance between the two
    cumulative shares; for texts, the largest difference between the shares of one
    value.  It is null if a table is empty.  All features are counted in one grouped pass.
    """
    def long(df: DataFrame, side: str) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text"))
                 for c in numbers]
        cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts]
        return df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*", F.lit(side).alias("side"))

    sides = {"train": F.col("side") == "train", "test": F.col("side") == "test"}
    counts = long(train, "train").unionByName(long(test, "test")).groupBy(
        "feature", F.round("number", 6).alias("value"), "text").agg(
            *[F.count(F.when(mine, 1)).alias(side) for side, mine in sides.items()],
            *[F.sum(F.when(mine, F.col("number"))).alias(f"{side}_sum") for side, mine in sides.items()])
    running = with_prefix_sums(counts, ["value", "text"], {"train_below": "train", "test_below": "test"}, partition_by=["feature"])
    sizes = counts.groupBy("feature").agg(F.sum("train").alias("train_rows"), F.sum("test").alias("test_rows"))
    number = F.col("feature").isin(numbers)
    reach = {side: F.when(number, F.col(f"{side}_below")).otherwise(0) + F.col(side) for side in sides}
    joined = running.join(F.broadcast(sizes), "feature")  # one row per feature
    distance = F.abs(F.try_divide(reach["train"], F.col("train_rows")) - F.try_divide(reach["test"], F.col("test_rows")))
    gaps = joined.groupBy("feature").agg(
        F.first("train_rows").alias("train_rows"), F.first("test_rows").alias("test_rows"),
        F.try_divide(F.sum("train_sum"), F.first("train_rows")).alias("train_mean"),
        F.try_divide(F.sum("test_sum"), F.first("test_rows")).alias("test_mean"), F.max(distance).alias("gap"))
    names = train.sparkSession.createDataFrame([(c,) for c in [*numbers, *texts]], "feature string")
    return names.join(gaps, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("train_rows", "test_rows")], "train_mean", "test_mean", "gap")
