"""The hand-worked example and its variations."""

from __future__ import annotations

from acctflow.operators import batching, delivery, links, snapshot, validate
from acctflow.plans import sync
from acctflow.sources.schemas import RESPONSES
from tests import golden


def by_key(df, key="tenant_id"):
    return {r[key]: tuple(v for k, v in r.asDict().items() if k not in (key, "account_id")) for r in df.collect()}


def test_history_snapshot(spark):
    assert by_key(snapshot.history_snapshot(golden.facts(spark))) == golden.HISTORY


def test_daily_snapshot(spark):
    assert by_key(snapshot.daily_snapshot(golden.facts(spark), golden.RUN_DATE)) == golden.DAILY


def test_snapshot_sql_text_equals_dataframe_code(spark):
    from acctflow.plans.sql_source import run_snapshot_sql
    f = golden.facts(spark)
    assert by_key(run_snapshot_sql(spark, f, golden.RUN_DATE)) == golden.DAILY
    assert by_key(run_snapshot_sql(spark, f, golden.RUN_DATE, all_history=True)) == golden.HISTORY


def test_daily_sync_merges_and_links_new_accounts(spark, work_dir):
    run = sync.daily_sync(spark, golden.facts(spark), golden.crm(spark), golden.RUN_DATE, work_dir)
    assert by_key(run.accounts) == golden.ACCOUNTS_AFTER
    got = {(r.tenant_id, r.object_type, r.object_id, r.link_type) for r in run.links.collect()}
    assert got == golden.LINKS
    assert {r.tenant_id for r in run.created.collect()} == {'"new@corp.example"', "up@FREEMAIL.example"}


def test_daily_sync_twice_changes_nothing(spark, work_dir):
    f, crm = golden.facts(spark), golden.crm(spark)
    first = sync.daily_sync(spark, f, crm, golden.RUN_DATE, f"{work_dir}/a")
    again = sync.daily_sync(spark, f, crm.with_accounts(first.accounts, first.links), golden.RUN_DATE, f"{work_dir}/b")
    assert sorted(map(tuple, again.accounts.collect())) == sorted(map(tuple, first.accounts.collect()))
    assert again.links.count() == 0
    assert again.created.count() == 0


def test_null_domain_empties_both_snapshots(spark):
    f = golden.facts(spark, domains=golden.DOMAINS + [(None,)])
    assert snapshot.history_snapshot(f).count() == 0
    assert snapshot.daily_snapshot(f, golden.RUN_DATE).count() == 0


def test_empty_domain_drops_keys_without_at(spark):
    f = golden.facts(spark, domains=golden.DOMAINS + [("",)])
    keys = {r.tenant_id for r in snapshot.history_snapshot(f).collect()}
    assert keys == {'"new@corp.example"', "up@FREEMAIL.example"}


def test_chunk_sizes_follow_the_batch_limit(spark):
    for n, sizes in [(0, []), (1, [1]), (100, [100]), (101, [100, 1]), (250, [100, 100, 50])]:
        rows = spark.range(n).selectExpr("concat('t', id) AS tenant_id")
        got = batching.chunk(rows).groupBy("batch_id").count().collect()
        assert sorted((r["count"] for r in got), reverse=True) == sizes


def test_missing_keys_from_a_failed_reply(spark):
    # A made-up failed update reply listing one real and one junk coordinate.
    body = '{"context": {"missingObjectPropertyValueCoordinates": ["x tenant_id:acme", "junk"]}}'
    log = spark.createDataFrame([("2024-02-03/update/0", 1, "update", golden.RUN_DATE, golden.LOADED, False, 400, body)],
                                RESPONSES)
    got = sorted((r.entry_no, r.missing_key) for r in delivery.missing_keys_from_responses(log).collect())
    assert got == [(0, "acme"), (1, None)]


def test_reject_rules(spark):
    from acctflow.sources import schemas
    rows = [("a", None, 1, 1, 1, None, "gold", None, None, None, None),
            ("b", None, 1, 1, 1, None, "pro", "past_due", None, None, None),
            ("c", None, 1, 1, 1, None, "pro", None, None, None, None),
            ("c", None, 1, 1, 1, None, "pro", None, None, None, None),
            (None, None, 1, 1, 1, None, "pro", None, None, None, None)]
    snap = spark.createDataFrame(rows, schemas.SNAPSHOT)
    rej = {(r.tenant_id, r.column_name, r.rule) for r in validate.rejects(validate.check(validate.conform(snap))).collect()}
    assert rej == {("a", "current_plan", "enum"), ("c", "tenant_id", "unique"), (None, "tenant_id", "required")}


def test_lookup_limit_caps_and_default_keeps_all(spark):
    from acctflow.sources import schemas
    accounts = spark.createDataFrame([("1", "hot") + (None,) * 10], schemas.ACCOUNTS)
    contacts = spark.createDataFrame([(i, "hot", None, golden.LOADED) for i in range(101)], schemas.CONTACTS)
    companies = spark.createDataFrame([], schemas.COMPANIES)
    capped = links.lookup_limit(accounts, companies, contacts, n=100)
    assert capped.count() == 100
    assert {r.object_id for r in capped.collect()} == set(range(100))
    every = links.tenant_object_lookup(accounts.select("tenant_id"), companies, contacts)
    assert every.count() == 101
