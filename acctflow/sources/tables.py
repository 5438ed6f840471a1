"""Reading the source tables with their declared schemas.

``read_table`` checks the stored schema against the declared one on read: a
missing column or a different type raises before any job runs.  Extra stored
columns are ignored, and the scan only reads the columns a plan uses (Spark's
column pruning), so declaring wide schemas costs nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from acctflow.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` and check it against its declared schema.

    The returned frame has exactly the declared columns, in declared order.
    """
    declared = schema or schemas.TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])


@dataclass(frozen=True)
class FactTables:
    """The warehouse side: four fact tables and the public-domain list."""

    pql: DataFrame
    activity: DataFrame
    subscriptions: DataFrame
    quotas: DataFrame
    public_domains: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "FactTables":
        return cls(
            pql=read_table(spark, root, "facts_pql"),
            activity=read_table(spark, root, "facts_activity"),
            subscriptions=read_table(spark, root, "facts_subscription_monthly"),
            quotas=read_table(spark, root, "facts_quotas"),
            public_domains=read_table(spark, root, "manual_public_email_domains"),
        )


@dataclass(frozen=True)
class CrmTables:
    """The CRM side: stored accounts, their links, companies and contacts."""

    accounts: DataFrame
    links: DataFrame
    companies: DataFrame
    contacts: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str, accounts_root: str | None = None) -> "CrmTables":
        """``accounts_root`` overrides where accounts and links are read from."""
        state = accounts_root or root
        return cls(
            accounts=read_table(spark, state, "accounts"),
            links=read_table(spark, state, "account_links"),
            companies=read_table(spark, root, "companies"),
            contacts=read_table(spark, root, "contacts"),
        )

    def with_accounts(self, accounts: DataFrame, links: DataFrame | None = None) -> "CrmTables":
        return CrmTables(accounts, self.links if links is None else links, self.companies, self.contacts)
