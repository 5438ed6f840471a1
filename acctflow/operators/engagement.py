"""Active users over rolling windows, from daily sketches.

A sketch (HyperLogLog) stands for the distinct users of one tenant on one day
in at most some kilobytes; sketches of few users are exact.  Sketches merge, and
merging the same users twice changes nothing.  So stored sketches take up newly
loaded rows without the rows from before, and windows are merged from days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.sources.schemas import KEY

# 2 ** 14 registers: a standard error below 1 %.
PRECISION = 14


def daily_sketches(activity: DataFrame) -> DataFrame:
    """``(tenant_id, day, users)``: a sketch of each tenant's distinct users on each day with activity."""
    return activity.groupBy(KEY, F.col("day_date").alias("day")).agg(F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("users"))


def merge_days(sketches: DataFrame) -> DataFrame:
    """One sketch per tenant and day, of several."""
    return sketches.groupBy(KEY, "day").agg(F.hll_union_agg("users").alias("users"))


def _merged(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def rolling_users(sketches: DataFrame, days: int = 28) -> DataFrame:
    """``(tenant_id, day, active_users)`` for each day with activity in the ``days`` days that end on it.

    ``sketches`` has one row per tenant and day.  Windows double: two
    days are merged from single ones, four from two and so on, and two
    overlapping ones make up the whole.  Each day thus costs a handful of merges, however long
    the window.  No day after the latest one in ``sketches`` is returned.
    """
    latest = sketches.agg(F.max("day").alias("latest"))
    span = sketches.groupBy(KEY).agg(F.min("day").alias("first"), F.max("day").alias("last")).join(latest)
    last = F.least(F.date_add("last", days - 1), "latest")
    calendar = span.select(KEY, F.explode(F.sequence("first", last)).alias("day"))
    merged = calendar.join(sketches, [KEY, "day"], "left")
    by_day = Window.partitionBy(KEY).orderBy("day")
    width = 1
    while width < days:
        # The second half may overlap the first, as users count once.
        step = min(width, days - width)
        merged = merged.withColumn("before", F.lag("users", step).over(by_day)).withColumn("users", _merged(F.col("users"), F.col("before")))
        width += step
    return merged.where("users is not null").select(KEY, "day", F.hll_sketch_estimate("users").alias("active_users"))
