"""Facts read from a warehouse over JDBC give the same snapshot as the parquet tables.

The warehouse here is an embedded, in-memory Derby database inside the test's
own JVM (no server, no port).
"""

from __future__ import annotations

from acctflow.operators.snapshot import history_snapshot
from acctflow.sources.tables import FactTables
from acctflow.sources.warehouse import FACT_TABLES, load_facts_jdbc

URL = "jdbc:derby:memory:warehouse;create=true"
PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_jdbc_facts_match_parquet(spark, sf0001):
    files = FactTables.load(spark, sf0001)
    for field, table in FACT_TABLES.items():
        getattr(files, field).write.jdbc(URL, table, mode="overwrite", properties=PROPS)
    remote = load_facts_jdbc(spark, URL, PROPS, date_bounds=("2024-01-01", "2024-07-01"), num_partitions=4)
    assert remote.pql.rdd.getNumPartitions() == 4
    a = sorted(map(tuple, history_snapshot(files).collect()))
    b = sorted(map(tuple, history_snapshot(remote).collect()))
    assert a == b
