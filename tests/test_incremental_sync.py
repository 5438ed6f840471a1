"""The sync of newly loaded facts on the hand-worked example."""

from __future__ import annotations

import datetime as dt

from acctflow.operators import merge, validate
from acctflow.operators.snapshot import history_snapshot
from acctflow.plans import sync
from tests import golden


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_only_tenants_with_new_facts_are_merged(spark, work_dir):
    facts, crm = golden.facts(spark), golden.crm(spark)
    first = sync.incremental_sync(spark, facts, crm, golden.LOADED, f"{work_dir}/1")
    assert _rows(first.accounts) == _rows(merge.upsert_accounts(crm.accounts, validate.conform(history_snapshot(facts))))
    assert {(r.tenant_id, r.object_id) for r in first.links.collect()} == {(t, o) for t, _, o, _ in golden.LINKS}
    assert spark.read.parquet(f"{work_dir}/1/next_since").first()[0] == golden.LOADED

    again = sync.incremental_sync(spark, facts, crm.with_accounts(first.accounts), golden.LOADED, f"{work_dir}/2")
    assert _rows(again.accounts) == _rows(first.accounts) and again.links.count() == 0
    later = sync.incremental_sync(spark, facts, crm, golden.LOADED + dt.timedelta(seconds=1), f"{work_dir}/3")
    assert _rows(later.accounts) == _rows(crm.accounts)


def test_scheduled_runs_take_up_each_row_once(spark, work_dir):
    facts, crm = golden.facts(spark), golden.crm(spark)
    hours = [golden.LOADED + dt.timedelta(hours=h) for h in (-1, 1, 2)]
    after = sync.scheduled_sync(spark, facts, crm, hours[:2], work_dir)
    merged = merge.upsert_accounts(crm.accounts, validate.conform(history_snapshot(facts)))
    assert _rows(after.drop("last_run")) == _rows(merged)
    at = {r.tenant_id: r.last_run for r in after.collect()}
    snapshot = {r.tenant_id for r in history_snapshot(facts).collect()}
    assert {t for t, when in at.items() if when is not None} == snapshot and len({at[t] for t in snapshot}) == 1
    assert _rows(sync.scheduled_sync(spark, facts, crm, hours, work_dir)) == _rows(after)
