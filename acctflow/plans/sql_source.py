"""The snapshot as SQL text with bound parameters.

Teams that keep their transforms as SQL can run the same snapshot through
``spark.sql`` with ``run_date`` as a named parameter: the five fact tables
are registered as temporary views under their own names and the statement is
read from ``sql/tenant_snapshot.sql`` next to this module.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from acctflow.functions.dates import as_date
from acctflow.sources.tables import FactTables

SNAPSHOT_SQL = (Path(__file__).parent / "sql" / "tenant_snapshot.sql").read_text()


def register(facts: FactTables) -> None:
    """Register the fact tables as temporary views under their table names."""
    facts.pql.createOrReplaceTempView("facts_pql")
    facts.activity.createOrReplaceTempView("facts_activity")
    facts.subscriptions.createOrReplaceTempView("facts_subscription_monthly")
    facts.quotas.createOrReplaceTempView("facts_quotas")
    facts.public_domains.createOrReplaceTempView("manual_public_email_domains")


def run_snapshot_sql(spark: SparkSession, facts: FactTables, run_date: dt.date | str,
                     all_history: bool = False) -> DataFrame:
    """Daily snapshot for ``run_date`` (or the history snapshot) from the SQL text."""
    register(facts)
    return spark.sql(SNAPSHOT_SQL, args={"run_date": as_date(run_date), "all_history": all_history})
