"""A resumed backfill completes a stopped one exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctflow.plans import sync
from acctflow.sources.tables import CrmTables, FactTables

ITEM = T.StructType([T.StructField("inputs", T.ArrayType(T.StructType([
    T.StructField("properties", T.StructType([T.StructField("tenant_id", T.StringType())]))])))])


def interrupted_state(spark: SparkSession, facts: FactTables, crm: CrmTables, work: str) -> CrmTables:
    """What a backfill leaves that stopped after half of its create batches."""
    full = sync.backfill_load(spark, facts, crm, f"{work}/full")
    creates = full.outbox.where(F.col("op") == "create")
    number = F.element_at(F.split("batch_id", "/"), -1).cast("long")
    n_batches = creates.count()
    sent = (creates.where(number < n_batches // 2)
            .select(F.explode(F.from_json("body", ITEM)["inputs"]).alias("i"))
            .select(F.col("i.properties.tenant_id").alias("tenant_id")))
    kept = full.created.join(sent, "tenant_id", "left_semi")
    kept_links = full.links.join(kept.select("account_id"), "account_id", "left_semi")
    return crm.with_accounts(crm.accounts.unionByName(kept.select(*crm.accounts.columns)),
                             crm.links.unionByName(kept_links))


def test_resume_equals_unbroken_backfill(spark, sf001, work_dir):
    root, work = sf001, work_dir
    facts, crm = FactTables.load(spark, root), CrmTables.load(spark, root)
    state = interrupted_state(spark, facts, crm, work)
    resumed = sync.backfill_resume(spark, facts, state, f"{work}/resume")
    unbroken = sync.backfill_load(spark, facts, crm, f"{work}/unbroken")
    before = {r.tenant_id for r in state.accounts.collect()}
    created = resumed.created.collect()
    assert before.isdisjoint(r.tenant_id for r in created)
    after = {r.tenant_id: tuple(r)[1:] for r in state.accounts.collect() + created}
    expected = {r.tenant_id: tuple(r)[1:] for r in unbroken.accounts.collect()}
    assert after == expected
    old_links = {(r.account_id, r.object_type, r.object_id) for r in state.links.collect()}
    new_links = [(r.account_id, r.object_type, r.object_id) for r in resumed.links.collect()]
    assert len(new_links) == len(set(new_links)) and old_links.isdisjoint(new_links)
    assert sorted(map(tuple, state.links.unionByName(resumed.links).collect())) == sorted(
        map(tuple, crm.links.unionByName(unbroken.links).collect()))
