"""Property tests of the NULL-preserving merge on generated accounts and snapshots."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from acctflow.operators import merge
from acctflow.sources import schemas

KEYS = ["a", "b", "c", "d", '"e@x.example"', "E@x.example "]
value = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
plan = st.one_of(st.none(), st.sampled_from(["free", "pro", ""]))


def account_rows(keys, values, plans):
    return [(f"id-{k}", k, None, v, v, v, None, p, None, None, "true", v) for k, v, p in zip(keys, values, plans)]


def snapshot_rows(keys, values, plans, flags):
    return [(k, None, v, None, v, None, p, None, None, f, v) for k, v, p, f in zip(keys, values, plans, flags)]


tables = st.tuples(
    st.lists(st.sampled_from(KEYS), unique=True, max_size=5),
    st.lists(st.sampled_from(KEYS), unique=True, max_size=5),
    st.lists(value, min_size=5, max_size=5), st.lists(plan, min_size=5, max_size=5),
    st.lists(value, min_size=5, max_size=5), st.lists(plan, min_size=5, max_size=5),
    st.lists(st.sampled_from(["true", "false"]), min_size=5, max_size=5),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables)
def test_merge_rules(spark, t):
    acc_keys, snap_keys, av, ap, sv, sp, flags = t
    accounts = spark.createDataFrame(account_rows(acc_keys, av, ap), schemas.ACCOUNTS)
    snap = spark.createDataFrame(snapshot_rows(snap_keys, sv, sp, flags), schemas.ACCOUNT_PROPERTIES)
    merged = merge.merge_accounts(accounts, snap)
    rows = {r.tenant_id: r for r in merged.collect()}
    # Every account and every snapshot tenant appears exactly once; nothing is deleted.
    assert set(rows) == set(acc_keys) | set(snap_keys)
    assert merged.count() == len(rows)
    stored = {r.tenant_id: r for r in accounts.collect()}
    new = {r.tenant_id: r for r in snap.collect()}
    for key, row in rows.items():
        s, a = new.get(key), stored.get(key)
        if s is None:
            assert row.op == merge.KEEP and row.asDict() | {"op": None} == a.asDict() | {"op": None}
        elif a is None:
            assert row.op == merge.CREATE and row.total_apps == s.total_apps and row.current_plan == s.current_plan
        else:
            assert row.op == merge.UPDATE and row.account_id == a.account_id
            assert row.total_apps == (s.total_apps if s.total_apps is not None else a.total_apps)
            assert row.current_plan == (s.current_plan if s.current_plan is not None else a.current_plan)
            assert row.sso_configured == s.sso_configured
    # Applying the same snapshot again changes nothing.
    again = merge.upsert_accounts(merge.upsert_accounts(accounts, snap), snap)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.drop("op").collect()))
