"""Tables are read with their declared schemas; a wrong stored schema fails fast."""

from __future__ import annotations

import pytest

from acctflow.plans import jobs
from acctflow.sources.tables import SchemaMismatch, read_table


def test_wrong_type_or_missing_column_fails(spark, work_dir):
    spark.range(3).selectExpr("cast(id AS string) AS tenant_id", "id AS date").write.parquet(
        f"{work_dir}/facts_quotas.parquet")
    with pytest.raises(SchemaMismatch, match="date is bigint"):
        read_table(spark, work_dir, "facts_quotas")
    with pytest.raises(SchemaMismatch, match="missing column user_groups_count"):
        read_table(spark, work_dir, "facts_quotas")


def test_quality_report_counts(spark, sf0001):
    rows = {r.table_name: r for r in jobs.facts_quality_report(spark, sf0001).collect()}
    assert set(rows) == {"facts_pql", "facts_activity", "facts_subscription_monthly", "facts_quotas"}
    assert rows["facts_pql"].n_rows == read_table(spark, sf0001, "facts_pql").count()
    assert rows["facts_activity"].grain_conflicts is None


def test_day_partitioned_facts_prune_folders(spark, sf001, work_dir):
    import contextlib
    import io

    from acctflow.operators.snapshot import daily_snapshot
    from acctflow.sources.tables import FactTables

    by_day = {"facts_pql": "date_id", "facts_activity": "day_date", "facts_quotas": "date"}
    for name in ("facts_pql", "facts_activity", "facts_quotas", "facts_subscription_monthly",
                 "manual_public_email_domains"):
        df = read_table(spark, sf001, name)
        writer = df.write.partitionBy(by_day[name]) if name in by_day else df.write
        writer.parquet(f"{work_dir}/{name}.parquet")
    flat, parted = FactTables.load(spark, sf001), FactTables.load(spark, work_dir)
    got = daily_snapshot(parted, jobs.RUN_DATE)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, daily_snapshot(flat, jobs.RUN_DATE).collect()))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain("formatted")
    assert buf.getvalue().count("PartitionFilters: [isnotnull(date_id") + buf.getvalue().count(
        "PartitionFilters: [isnotnull(day_date") + buf.getvalue().count("PartitionFilters: [isnotnull(date)") >= 3


def test_day_rewrites_replace_only_their_own_days(spark, work_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    from acctflow.sources.sinks import persist

    def days(values, tag):
        return spark.createDataFrame([(dt.date(2024, 3, d), tag) for d in values], "run_date date, v string")

    path = f"{work_dir}/by_day"
    persist(days([1, 2, 3], "first"), path, ["run_date"], dynamic=True)
    again = persist(days([3], "retry"), path, ["run_date"], dynamic=True)
    got = sorted((r.run_date.day, r.v) for r in again.orderBy("run_date").collect())
    assert got == [(1, "first"), (2, "first"), (3, "retry")]
    empty = persist(days([], "none").where(F.lit(False)), f"{work_dir}/empty")
    assert empty.count() == 0 and empty.columns == ["run_date", "v"]


def test_shared_storage_may_be_a_mounted_folder(spark, monkeypatch):
    from acctflow.session import new_work_dir
    from acctflow.sources.sinks import persist

    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    folder = new_work_dir(spark, "mounted")
    assert "://" not in folder or folder.startswith("file:")
    assert persist(spark.range(3), folder).count() == 3
