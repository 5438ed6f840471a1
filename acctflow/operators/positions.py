"""Number rows 0, 1, 2, ... within groups without sending a group to one task.

``row_number()`` over a window puts each whole group (or, without a
partition key, the whole table) into a single task.  Batching a table of
accounts that way would serialise the job on one core.  Instead:

1. rows are sorted by group inside each partition and checkpointed, so
   partition contents and order are fixed even if a task is retried later
   (row order after a shuffle is not);
2. each row gets its index inside its Spark partition;
3. a small table of per-(partition, group) counts gives each partition's
   offset inside each group;
4. position = offset + index inside the partition's run of the group.

With ``order`` the input is range-partitioned and sorted first, so positions
follow that order across the whole group.  The offsets table has one row per
(partition, group) pair, a size set by the partition count and the number of
groups, never by the row count; it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow.session import checkpoint_root

_PID = "_pid"


def number_rows(df: DataFrame, group: str | None = None, order: list[str] | None = None,
                name: str = "position", stable_input: bool = False) -> DataFrame:
    """``df`` with a 0-based ``name`` column, dense within ``group`` (or the whole frame).

    Meant for few groups (batching buckets, request kinds): the offsets table
    has at most one row per (partition, group).  ``stable_input`` says that
    ``df`` is read from written files through narrow steps only, so its
    partitions come out the same on every evaluation and the checkpoint can
    be skipped (not with ``order``, which shuffles).
    """
    staged = df.withColumn("_group", F.col(group) if group else F.lit(0))
    if order:
        staged = staged.repartitionByRange("_group", *order)
    # Sorting inside each partition makes every group's rows contiguous there.
    staged = staged.sortWithinPartitions("_group", *(order or []))
    if order or not stable_input:
        checkpoint_root(df.sparkSession)
        staged = staged.checkpoint(eager=True)
    indexed = (staged.withColumn(_PID, F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    stats = indexed.groupBy(_PID, "_group").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("_group").orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(_PID, "_group", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = indexed.join(F.broadcast(offsets), [_PID, "_group"])
    return (numbered.withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first"))
            .drop(_PID, "_mid", "_first", "_offset", "_group"))
