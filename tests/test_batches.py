"""Laws of batching, request bodies and the outbox on the sf0.01 tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from acctflow.operators import batching, merge, snapshot, validate
from acctflow.plans import jobs
from acctflow.sources.tables import CrmTables, FactTables


@pytest.mark.parametrize("buckets", [1, 3])
def test_chunk_laws(spark, sf001, buckets):
    rows = FactTables.load(spark, sf001).pql.select("tenant_id").where("tenant_id IS NOT NULL").distinct()
    n = rows.count()
    out = batching.chunk(rows, size=100, buckets=buckets).cache()
    assert out.count() == n
    assert out.select("tenant_id").distinct().count() == n
    sizes = out.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.max("batch_rows").alias("m"),
                                        F.min("batch_rows").alias("lo")).collect()
    assert all(r.n == r.m == r.lo and 1 <= r.n <= 100 for r in sizes)
    short = [r for r in sizes if r.n < 100]
    assert len(short) <= buckets
    if buckets == 1:
        assert len(sizes) == -(-n // 100)


def test_bodies_parse_back(spark, sf001):
    f, accounts = FactTables.load(spark, sf001), CrmTables.load(spark, sf001).accounts
    conformed = validate.conform(snapshot.daily_snapshot(f, jobs.RUN_DATE))
    creates = {r.tenant_id: json.loads(r.item) for r in batching.create_items(conformed).collect()}
    updates = {r.tenant_id: json.loads(r.item) for r in batching.update_items(conformed).collect()}
    for row in conformed.collect():
        c = creates[row.tenant_id]["properties"]
        assert set(c) == set(row.asDict())
        assert c["tenant_id"] == row.tenant_id
        assert c["sso_configured"] in ("true", "false")
        u = updates[row.tenant_id]
        assert u["id"] == row.tenant_id and u["idProperty"] == "tenant_id"
        expected = {k for k, v in row.asDict().items() if v is not None and k != "tenant_id"}
        assert set(u["properties"]) == expected
        if row.total_apps is not None:
            assert u["properties"]["total_apps"] == row.total_apps
        if row.last_logged_in is not None:
            assert u["properties"]["last_logged_in"] == row.last_logged_in.strftime("%Y-%m-%dT00:00:00.000Z")
    assert accounts.count() > 0


def test_outbox_laws(spark, sf001, work_dir):
    body_rows = jobs.outbox_batches(spark, sf001, out_dir=work_dir).collect()
    assert len({r.batch_id for r in body_rows}) == len(body_rows)
    items = {}
    for r in body_rows:
        inputs = json.loads(r.body)["inputs"]
        assert 1 <= r.n_rows <= 100 and len(inputs) == r.n_rows
        items.setdefault(r.op, []).extend(json.dumps(i, sort_keys=True) for i in inputs)
    f, crm = FactTables.load(spark, sf001), CrmTables.load(spark, sf001)
    checked = validate.check(validate.conform(snapshot.daily_snapshot(f, jobs.RUN_DATE)))
    conformed, rejected = validate.accepted(checked), {r.tenant_id for r in validate.rejects(checked).collect()}
    assert rejected and {r.tenant_id for r in spark.read.parquet(f"{work_dir}/rejects").collect()} == rejected
    created = merge.create_accounts(conformed, crm.accounts)
    expected = sorted(json.dumps(json.loads(r.item), sort_keys=True) for r in batching.create_items(created).collect())
    assert sorted(items["create"]) == expected
    n_update = conformed.join(crm.accounts.select("tenant_id"), "tenant_id", "left_semi").count()
    assert len(items["update"]) == n_update


def test_upsert_is_idempotent(spark, sf001):
    f, accounts = FactTables.load(spark, sf001), CrmTables.load(spark, sf001).accounts
    conformed = validate.conform(snapshot.daily_snapshot(f, jobs.RUN_DATE))
    once = merge.upsert_accounts(accounts, conformed)
    twice = merge.upsert_accounts(once, conformed)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    routed = merge.route(conformed.select("tenant_id"), accounts)
    ops = {r.op: r["count"] for r in routed.groupBy("op").count().collect()}
    assert ops.get("create", 0) + ops.get("update", 0) == conformed.count()
    assert ops.get("create", 0) == merge.missing_accounts(conformed, accounts).count()


def test_duplicate_activity_changes_nothing(spark, sf001):
    f = FactTables.load(spark, sf001)
    doubled = FactTables(f.pql, f.activity.unionByName(f.activity), f.subscriptions, f.quotas, f.public_domains)
    a = sorted(map(tuple, snapshot.history_snapshot(f).collect()))
    b = sorted(map(tuple, snapshot.history_snapshot(doubled).collect()))
    assert a == b
