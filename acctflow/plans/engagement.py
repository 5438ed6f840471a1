"""Keep the daily user sketches up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.operators import engagement
from acctflow.plans.run_log import RunLog
from acctflow.sources.sinks import persist, read_written


def update_sketches(spark: SparkSession, activity: DataFrame, state_dir: str) -> DataFrame:
    """Add the activity loaded since the last update to the stored sketches below ``state_dir``; return them all.

    Only activity loaded at or after the latest load time seen is read: rows that
    share that time may still arrive, and rows read twice change nothing.  Each
    update writes the sketches anew, which have one row per tenant and day, and
    then logs that they are there.  An update that stops leaves the stored ones as they were.
    """
    log = RunLog(spark, state_dir)
    done = log.finished()
    stored = None
    if done:
        since = max(done)
        stored = read_written(spark, f"{done[since].folder}/sketches")
        activity = activity.where(F.col("loaded_at") >= F.lit(since))
    read = activity.agg(F.max("loaded_at")).first()[0]
    if read is None:
        return engagement.daily_sketches(activity) if stored is None else stored
    sketches = engagement.daily_sketches(activity.where(F.col("loaded_at") <= F.lit(read)))
    if stored is not None:
        sketches = engagement.merge_days(sketches.unionByName(stored))
    folder = log.new_folder()
    sketches = persist(sketches, f"{folder}/sketches")
    log.finish([read], folder)
    return sketches
