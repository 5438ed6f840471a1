"""Writing job outputs.

Every output is written to its own folder and read back, which also cuts the
lineage: later steps start from the written files instead of recomputing the
plan that produced them.  A job never overwrites a folder it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as parquet to ``path``, replacing what a failed earlier attempt left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def persist(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, read with ``df``'s schema.

    Reading with the known schema also works when nothing was written (an
    empty folder).  Partition columns come last, as Spark lays them out.
    With ``dynamic``, only the partitions present in ``df`` are replaced.
    """
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    parts = partition_by or []
    fields = [f for f in df.schema.fields if f.name not in parts] + [df.schema[p] for p in parts]
    return df.sparkSession.read.schema(T.StructType(fields)).parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The parquet table at ``path``, or None when nothing was written there yet."""
    try:
        df = read_written(spark, path, schema)
        df.schema  # resolving the relation lists the folder
        return df
    except AnalysisException:
        return None
