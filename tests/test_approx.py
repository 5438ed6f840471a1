"""Approximate answers stay inside their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from acctflow.operators.snapshot import history_snapshot
from acctflow.plans import jobs
from acctflow.sources.tables import FactTables, read_table


def test_active_tenants_within_two_percent(spark, sf001):
    act = read_table(spark, sf001, "facts_activity")
    exact = dict(act.groupBy("day_date").agg(F.count_distinct("tenant_id")).collect())
    got = dict(jobs.approx_active_tenants_by_day(spark, sf001).collect())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_mrr_quantiles_are_group_values_near_the_exact_rank(spark, sf001):
    hist = history_snapshot(FactTables.load(spark, sf001)).where("current_mrr IS NOT NULL")
    groups = {}
    for r in hist.select("current_plan", "current_mrr").collect():
        groups.setdefault(r.current_plan, []).append(float(r.current_mrr))
    for r in jobs.mrr_quantiles_by_plan(spark, sf001).collect():
        values = sorted(groups[r.current_plan])
        n = len(values)
        assert r.n == n
        tolerance = max(1.0, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.current_plan, q, v)
            assert min(abs(k - q * n) for k in ranks) <= tolerance, (r.current_plan, q, v)


def test_top_tenants_include_every_heavy_tenant(spark, sf001):
    act = read_table(spark, sf001, "facts_activity")
    total = act.count()
    heavy = {r.tenant_id for r in act.groupBy("tenant_id").count().where(F.col("count") > 0.01 * total).collect()}
    top = {r.tenant_id: r.est_rows for r in jobs.approx_top_tenants_by_activity(spark, sf001).collect()}
    assert len(top) <= 20 and heavy <= set(top) or len(heavy) > 20
    exact = dict(act.groupBy("tenant_id").count().collect())
    assert all(math.isclose(top[t], exact[t], abs_tol=0.001 * total) for t in top)
