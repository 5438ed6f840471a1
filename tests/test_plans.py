"""Physical plans of the core jobs stay distributed and JVM-side."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from acctflow.plans import jobs

CORE = ["history_snapshot", "daily_snapshot", "daily_snapshot_range", "snapshot_as_of", "upsert_accounts",
        "account_changes", "patch_accounts", "create_bodies", "update_bodies", "link_accounts",
        "relink_candidates", "activity_join_rows", "tenants_by_plan_day", "approx_monthly_active_users",
        "invisible_activity", "conflicting_usage_rows", "account_link_drift"]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition", "BatchEvalPython",
             "ArrowEvalPython"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", CORE)
def test_plan_has_no_single_task_or_python_stage(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    found = [f for f in FORBIDDEN if f in text]
    assert not found, f"{name}: {found}"


def test_daily_filters_reach_every_fact_scan(spark, sf001):
    text = plan_text(jobs.daily_snapshot(spark, sf001))
    for col in ("date_id", "day_date", "date", "month_dt"):
        assert f"GreaterThanOrEqual({col}," in text, col


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.last_login_by_tenant(spark, sf001))
    assert "ReadSchema: struct<tenant_id:string,day_date:date>" in text


def test_sync_stages_stay_distributed(spark, sf001):
    from acctflow.operators import merge, validate
    from acctflow.operators.snapshot import history_snapshot
    from acctflow.plans import sync
    from acctflow.sources.tables import CrmTables, FactTables

    f, crm = FactTables.load(spark, sf001), CrmTables.load(spark, sf001)
    days = [jobs.RANGE_FIRST, jobs.RANGE_LAST]
    routed = sync.route_days(f, crm.accounts, sync._days(*days))
    stages = {
        "route_days": routed,
        "accounts_by_day": sync.accounts_by_day(crm.accounts, validate.accepted(routed), sync._days(*days)),
        "merge_accounts": merge.merge_accounts(crm.accounts, validate.conform(history_snapshot(f))),
    }
    for name, df in stages.items():
        text = plan_text(df)
        found = [x for x in FORBIDDEN if x in text]
        assert not found, f"{name}: {found}"


def test_capped_lookup_limits_before_the_shuffle(spark, sf001):
    lines = [ln.strip() for ln in plan_text(jobs.lookup_limit(spark, sf001)).split("\n")]
    tree = [ln for ln in lines if "WindowGroupLimit" in ln or ln.startswith("+- Exchange")]
    first_limit = next(i for i, ln in enumerate(tree) if "WindowGroupLimit" in ln)
    assert any("WindowGroupLimit" in ln for ln in tree[first_limit + 2:]), tree


def test_day_grain_joins_reuse_one_partitioning(spark, sf001):
    from acctflow.operators.snapshot import tenant_days
    from acctflow.sources.tables import FactTables

    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        text = plan_text(tenant_days(FactTables.load(spark, sf001)))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    shuffles = re.findall(r"\+- Exchange \(\d+\)", text)
    assert text.count("SortMergeJoin LeftOuter") == 2
    assert len(shuffles) == 3, shuffles
