"""Intermediate tables of the text operators, and names that cannot clash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctflow.session import new_work_dir
from acctflow.sources.sinks import persist

TEXT_BATCH = 8 << 20


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The parquet table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written to the shared work folder: a fixed result that outlives any executor."""
    return persist(df, new_work_dir(df.sparkSession, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores before it while ``df`` has such a column (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small_text_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand Python at most ``TEXT_BATCH`` bytes of rows at once.

    Spark's own limit of 64 MB is held several times over, by each running task
    on both sides of the transfer, which long texts make an executor's largest
    use of memory.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BATCH))
    return df
