"""Running sums over a total order without sending the whole table to one task.

A window ordered over a whole table (or over a handful of groups) runs in a
single task.  Instead, rows are range-partitioned on the order, each range
partition computes its local running sum, and the per-partition totals -- one
row per partition -- are turned into offsets and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_prefix_sums(df: DataFrame, order: list[str], values: dict[str, str],
                     partitions: int | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Add, for each ``out: value`` pair, the sum of ``value`` over the rows strictly before.

    Rows are ordered by ``partition_by`` then ``order`` (unique per row); with
    ``partition_by`` the sums restart for every group.  Nulls count as 0.
    """
    groups = list(partition_by or [])
    n = _partitions(df, partitions)
    ensure_checkpoint_dir(df.sparkSession)
    # Range bounds are sampled per plan, so the partition numbers are stored once and both uses below read them.
    ranged = df.repartitionByRange(n, *groups, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    keys = ["_pid", *groups]
    totals = ranged.groupBy(*keys).agg(*[F.sum(v).alias(f"_tot_{o}") for o, v in values.items()])
    # At most one row per range partition and group that meet: bounded by the partition count
    # plus the group count, since each range partition holds a contiguous run of groups.
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"_tot_{o}").over(before), F.lit(0)).alias(f"_off_{o}")
                                     for o in values])
    local = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.select("*", *[F.coalesce(F.sum(v).over(local), F.lit(0)).alias(f"_loc_{o}")
                                      for o, v in values.items()])
    # Without groups the offsets hold one row per range partition; with groups Spark chooses the join by size.
    offsets = offsets if groups else F.broadcast(offsets)
    joined = with_local.join(offsets, keys)
    return joined.select(*df.columns, *[(F.col(f"_off_{o}") + F.col(f"_loc_{o}")).alias(o) for o in values])


def with_row_index(df: DataFrame, order: list[str], out: str = "row_index",
                   partitions: int | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """0-based position of each row in the (unique) ``order``, restarting per ``partition_by`` group."""
    return with_prefix_sums(df.withColumn("_one", F.lit(1)), order, {out: "_one"}, partitions,
                            partition_by).drop("_one")
