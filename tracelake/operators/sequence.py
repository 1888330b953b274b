"""Numbering rows within groups when one group may hold much of the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within_groups(df: DataFrame, key: str, order: list[Column], out: str = "seq") -> DataFrame:
    """Add ``out``: each row's 1-based position within its ``key`` group in ``order``.

    ``row_number()`` over ``Window.partitionBy(key)`` sends a whole group to
    one task.  Here rows are range-partitioned on (key, order), so a large
    group spans many tasks; each task numbers its rows in order
    (``monotonically_increasing_id`` rises within a task), and a small table
    of per-(group, task) counts gives each task's offset within the group.
    The ranged rows are checkpointed so both uses see the same ids.  NULL
    keys form one group.
    """
    ranged = (
        df.repartitionByRange(F.col(key), *order)
        .sortWithinPartitions(F.col(key), *order)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.partitionBy("_key").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(F.col(key).alias("_key"), "_task")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    )
    joined = ranged.join(
        offsets,
        ranged[key].eqNullSafe(offsets["_key"]) & (ranged["_task"] == offsets["_task"]),
    )
    return joined.select(
        *[ranged[c] for c in df.columns],
        (F.col("_offset") + (ranged["_id"] - F.col("_first")) + 1).alias(out),
    )


def running_sums(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Add ``running_<c>``: the sum of each column over the group's rows up to this one.

    ``order`` must be unique within a group.  As in :func:`number_within_groups`
    a large group spans many tasks: each task sums its own part of the group,
    and parts after the first add the totals of the parts before them.  At most
    one part per task has others before it, so those totals are few.
    """
    ranged = (
        df.repartitionByRange(*keys, order).withColumn("_task", F.spark_partition_id()).checkpoint(eager=True)
    )
    upto = Window.partitionBy(*keys, "_task").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(*keys, "_task").agg(*[F.sum(c).alias(c) for c in columns])
    carried = parts.select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_task").alias("_part"),
        *[F.sum(c).over(earlier).alias(f"_before_{c}") for c in columns],
    ).where(F.col(f"_before_{columns[0]}").isNotNull())
    same_part = F.col("_task") == F.col("_part")
    for key in keys:
        same_part &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    summed = ranged.withColumns({f"running_{c}": F.sum(c).over(upto) for c in columns})
    return summed.join(F.broadcast(carried), same_part, "left").select(
        *df.columns,
        *[(F.col(f"running_{c}") + F.coalesce(f"_before_{c}", F.lit(0))).alias(f"running_{c}") for c in columns],
    )
