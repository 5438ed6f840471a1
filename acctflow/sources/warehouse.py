"""Reading the fact tables straight from a warehouse over JDBC.

Where the facts live in a SQL warehouse rather than in files, the jobs can
read them through Spark's JDBC source.  The declared schema is passed as
``customSchema`` so the warehouse's own numeric and date types arrive as the
jobs expect, and then checked like any other table.  Large tables are read in
``num_partitions`` parallel range queries on ``partition_column``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from acctflow.sources import schemas
from acctflow.sources.tables import FactTables, check_schema

FACT_TABLES = {
    "pql": "facts_pql",
    "activity": "facts_activity",
    "subscriptions": "facts_subscription_monthly",
    "quotas": "facts_quotas",
    "public_domains": "manual_public_email_domains",
}
# Date column each fact table is split on for parallel reads.
SPLIT_COLUMNS = {"facts_pql": "date_id", "facts_activity": "day_date", "facts_quotas": "date",
                 "facts_subscription_monthly": "month_dt"}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                    properties: dict | None = None, partition_column: str | None = None,
                    bounds: tuple[str, str] | None = None, num_partitions: int | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """One warehouse table as a DataFrame with the declared ``schema``."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("customSchema", _ddl(schema)).option("fetchsize", fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds and num_partitions:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", num_partitions))
    df = reader.load()
    check_schema(df.schema, schema, table)
    return df.select(*schema.fieldNames())


def load_facts_jdbc(spark: SparkSession, url: str, properties: dict | None = None,
                    date_bounds: tuple[str, str] | None = None, num_partitions: int | None = None,
                    table_names: dict | None = None) -> FactTables:
    """The five fact tables from a warehouse; ``table_names`` maps table to its name there."""
    names = {**{t: t for t in FACT_TABLES.values()}, **(table_names or {})}
    frames = {}
    for field, table in FACT_TABLES.items():
        split = SPLIT_COLUMNS.get(table)
        frames[field] = read_jdbc_table(spark, url, names[table], schemas.TABLES[table], properties,
                                        split, date_bounds, num_partitions)
    return FactTables(**frames)
