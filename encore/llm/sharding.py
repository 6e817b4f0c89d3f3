"""Shards of near equal size, cut from one total order of the records by sampled splitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.llm.frames import other_columns
from encore.session import ensure_checkpoint_dir

DRAWS = 1 << 40


def shard_by_size(df: DataFrame, key_col: str, size_col: str, shards: int = 40,
                  ranges_per_shard: int = 8, samples_per_range: int = 32) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within a shard).

    Records are ordered by a hash of ``key_col``, equal keys by their place in the
    table.  A sample in which a record's chance grows with its size gives quantile
    boundaries that split the order into ranges; a range that turns out overfull gets
    boundaries from a further sample of its own.  Each range is sorted by itself, and
    the shards are cut at equal shares of the total size, so a shard misses its share
    by less than its largest two records, however many rows share a key.  Equal keys
    lie next to each other and are split only where a shard ends.

    A null key is a key like any other; a null or negative size counts as 0.  An
    empty table gives an empty result.  Existing columns named ``shard`` or ``slot``
    are replaced.  Only the given columns are moved, so pass those that are needed.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    kept = other_columns(df, ["shard", "slot"])
    # The place in the table is fixed by the checkpoint, so every later pass sees the same order.
    records = df.select(
        F.struct(*[df[c] for c in kept]).alias("row"), F.xxhash64(df[key_col]).alias("key"),
        F.monotonically_increasing_id().alias("place"),
        F.greatest(F.coalesce(df[size_col].cast("long"), F.lit(0)), F.lit(0)).alias("size")).checkpoint()
    rows, total = records.agg(F.count("*"), F.sum("size")).first()
    if not total:  # nothing to balance by size: balance the rows
        records, total = records.withColumn("size", F.lit(1).cast("long")), rows
    ranges = shards * ranges_per_shard
    cuts = _quantiles(_sample(records, ranges * samples_per_range, total or 1), ranges)
    ranged, totals = _ranged(records, cuts)
    while overfull := [i for i, (_, size) in totals.items() if size > 2 * total / ranges]:
        inside = ranged.where(F.col("range").isin(overfull))
        share = sum(totals[i][1] for i in overfull)
        more = max(2, round(2 * ranges * share / total))
        finer = sorted({*cuts, *_quantiles(_sample(inside, more * samples_per_range, share), more)})
        if len(finer) == len(cuts):  # single records larger than a range
            break
        cuts = finer
        ranged, totals = _ranged(records, cuts)

    rows_before, size_before, n, size = [], [], 0, 0
    for i in range(len(cuts) + 1):
        rows_before.append(n)
        size_before.append(size)
        n, size = n + totals.get(i, (0, 0))[0], size + totals.get(i, (0, 0))[1]
    order = Window.partitionBy("range").orderBy("key", "place")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    middle = F.get(F.lit(size_before), F.col("range")) + before + F.col("size") / 2
    placed = ranged.select(
        "row", F.least(F.floor(middle * F.lit(shards) / F.lit(total or 1)), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.get(F.lit(rows_before), F.col("range")) + F.row_number().over(order) - 1).alias("nth"))
    first = {r.shard: r.first for r in placed.groupBy("shard").agg(F.min("nth").alias("first")).collect()}
    starts = F.lit([first.get(s, 0) for s in range(shards)])
    return placed.select("row.*", "shard", (F.col("nth") - F.get(starts, F.col("shard"))).cast("long").alias("slot"))


def _sample(records: DataFrame, wanted: int, total: int) -> list[tuple[int, int]]:
    """Keys of about ``wanted`` records in order, drawn with a chance in proportion to size."""
    draw = F.pmod(F.xxhash64("key", "place"), F.lit(DRAWS)) / F.lit(float(DRAWS))
    drawn = records.where(draw < F.col("size") * F.lit(wanted / total)).select("key", "place")
    return [tuple(r) for r in drawn.sort("key", "place").collect()]


def _quantiles(keys: list[tuple[int, int]], parts: int) -> list[tuple[int, int]]:
    return sorted({keys[len(keys) * i // parts] for i in range(1, parts)}) if keys else []


def _ranged(records: DataFrame, cuts: list[tuple[int, int]]) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
    """Records with the number of their range, and rows and size of each range."""
    ranged = records.withColumn("range", _cuts_at_or_before(cuts))
    sums = ranged.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    return ranged, {r["range"]: (r["rows"], r["size"]) for r in sums.collect()}


def _cuts_at_or_before(cuts: list[tuple[int, int]]) -> Column:
    """How many of the sorted ``cuts`` are not after a record: a binary search over literal arrays."""
    if not cuts:
        return F.lit(0)
    keys, places = F.lit([k for k, _ in cuts]), F.lit([p for _, p in cuts])
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]

    def forward(found: Column, step: Column) -> Column:
        key, place = F.get(keys, found + step - 1), F.get(places, found + step - 1)
        reached = (key < F.col("key")) | ((key == F.col("key")) & (place <= F.col("place")))
        return F.when(reached, found + step).otherwise(found)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), forward)
