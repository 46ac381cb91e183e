"""Sorts, global top-k and top N per group.

Two kinds of "top" exist and differ on ties:

* ``top_k`` keeps exactly k rows after a total order (tie-break keys are part
  of the order), planned as ``TakeOrderedAndProject``: each task keeps its own
  k best rows and only those are merged.
* ``top_n_per_group`` keeps every row whose ``rank`` is at most n, so ties can
  give more than n rows.  With a literal bound Spark plans a partial
  ``WindowGroupLimit`` before the shuffle, so only candidate rows move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.session import reliable_checkpoint


def _desc_nulls_last(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def _asc_nulls_last(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def top_k(df: DataFrame, measure: str, k: int, tie_keys: list[str] = ()) -> DataFrame:
    """The k rows with the largest ``measure`` (nulls last), ties broken by
    ``tie_keys`` ascending with nulls last."""
    order = [_desc_nulls_last(measure)] + [_asc_nulls_last(t) for t in tie_keys]
    return df.orderBy(*order).limit(k)


def rank_in_group(df: DataFrame, groups: list[str], measure: str, name: str = "rank") -> DataFrame:
    """Add ``rank`` of ``measure`` descending (nulls last) within each group:
    equal values share a rank and the next one skips (1, 1, 3)."""
    w = Window.partitionBy(*groups).orderBy(_desc_nulls_last(measure))
    return df.withColumn(name, F.rank().over(w))


def top_n_per_group(
    df: DataFrame, groups: list[str], measure: str, n: int, rank_name: str | None = None
) -> DataFrame:
    """Rows of rank at most n within each group, ties kept.

    The rank column is kept under ``rank_name`` when given, else dropped.
    """
    name = rank_name or "__rank"
    ranked = rank_in_group(df, groups, measure, name).where(F.col(name) <= F.lit(n))
    return ranked if rank_name else ranked.drop(name)


def distributed_rank(
    df: DataFrame,
    group: str,
    measure: str,
    name: str = "rank",
    hot_share: float = 0.001,
) -> DataFrame:
    """``rank`` of ``measure`` descending (nulls last) within ``group``, for
    groups too large for one task.

    A plain window sends every row of a group to one task, which does not
    scale when there are few groups (five departments).  Here the rank of a
    value is 1 plus the number of rows of its group with a larger value:

    1. rows collapse to one row per (group, value) with its multiplicity;
    2. those rows are range-partitioned on (group, value), so each range
       partition is bounded and equal keys never straddle two partitions;
    3. within each (partition, group) a running sum gives the rows ahead
       inside the partition, and a running sum over the per-partition totals
       (at most one row per partition and group) gives the rows ahead in
       earlier partitions;
    4. raw rows join their (group, value) rank; nulls match null-safely.
       Pairs holding at least ``hot_share`` of the rows (at most
       ``1 / hot_share`` of them) are broadcast, so a value shared by a
       large part of a group does not land on one reducer.

    The ranked value table is checkpointed so the range boundaries and
    partition ids stay fixed if tasks are recomputed.  ``df`` is read three times, so
    store it first if it is dear to compute.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(group, measure).agg(F.count(F.lit(1)).alias("__n"))
    ranged = counts.repartitionByRange(
        parts, F.col(group).asc_nulls_first(), F.col(measure).desc_nulls_last()
    ).withColumn("__pid", F.spark_partition_id())
    inside = Window.partitionBy("__pid", group)
    ahead = inside.orderBy(F.col(measure).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = reliable_checkpoint(
        ranged.select(
            "__pid",
            group,
            measure,
            "__n",
            F.coalesce(F.sum("__n").over(ahead), F.lit(0)).alias("__ahead"),
            F.sum("__n").over(inside).alias("__total"),
        )
    )
    totals = local.groupBy("__pid", group).agg(F.max("__total").alias("__total"))
    earlier = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("__pid").alias("__opid"),
        F.col(group).alias("__ogroup"),
        F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"),
    )
    ranks = local.join(
        offsets,
        (local["__pid"] == offsets["__opid"]) & local[group].eqNullSafe(offsets["__ogroup"]),
    ).select(
        F.col(group).alias("__rgroup"),
        F.col(measure).alias("__rvalue"),
        "__n",
        (F.lit(1) + F.col("__offset") + F.col("__ahead")).alias(name),
    )
    rows = local.select(F.sum("__n")).scalar()
    is_hot = F.col("__n") >= rows * F.lit(hot_share)

    def attach(left: DataFrame, table: DataFrame, how: str) -> DataFrame:
        cond = left[group].eqNullSafe(table["__rgroup"]) & left[measure].eqNullSafe(table["__rvalue"])
        return left.join(table, cond, how).drop("__rgroup", "__rvalue", "__n")

    first = attach(df, F.broadcast(ranks.where(is_hot)), "left")
    done = first.where(F.col(name).isNotNull())
    rest = first.where(F.col(name).isNull()).drop(name)
    return done.unionByName(attach(rest, ranks.where(~is_hot), "inner"))
