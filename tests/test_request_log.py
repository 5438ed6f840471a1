"""Accounts, histories and unsent items worked out from made-up requests and replies."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from acctflow.operators import request_log
from acctflow.plans.deliver import deliver_sync
from acctflow.operators.snapshot import daily_snapshot
from acctflow.sources.schemas import ACCOUNTS, REQUESTS, RESPONSES, VALUE_COLUMNS
from tests import golden

DAY = dt.date(2024, 3, 10)
AT = lambda hour: dt.datetime(2024, 3, 10, hour)


def _create(tenant, **values):
    return {"properties": {"tenant_id": tenant} | dict.fromkeys(VALUE_COLUMNS) | values}


def _update(tenant, **values):
    return {"id": tenant, "idProperty": "tenant_id", "properties": values}


def _requests(spark, batches):
    return spark.createDataFrame([(b, b.split("/")[0], DAY, body if isinstance(body, str) else json.dumps({"inputs": body}))
                                  for b, body in batches], REQUESTS)


def _replies(spark, rows):
    """Rows of (batch, attempt, hour, ok, body or the (tenant, id) pairs of its results)."""
    def text(body):
        if not isinstance(body, list):
            return body
        return json.dumps({"results": [{"id": i, "properties": {"tenant_id": t}} for t, i in body]})
    return spark.createDataFrame([(b, n, b.split("/")[0], DAY, AT(h), ok, 200 if ok else 400, text(body))
                                  for b, n, h, ok, body in rows], RESPONSES)


def _accounts(spark):
    return spark.createDataFrame([("1", "a", None, 1, 1, 1, Decimal("5.00"), "free", None, None, "false", None),
                                  ("2", "still", None, 7, None, None, None, None, None, None, None, None)], ACCOUNTS)


def _missing(*tenants):
    return json.dumps({"context": {"missingObjectPropertyValueCoordinates": [f"custom_object tenant_id:{t}" for t in tenants]}})


def test_confirmed_batches_apply_in_order(spark):
    requests = _requests(spark, [
        ("update/1", [_update("a", total_apps=2), _update("new", total_apps=9), _update("unnamed", total_apps=1)]),
        ("create/1", [_create("new", total_users=3, last_logged_in="2024-03-09T00:00:00.000Z", current_mrr="much")]),
        ("update/2", [_update("new", total_apps=4)]),
        ("update/3", [_update("a", total_apps=2)]),
        ("create/2", [_create("a", total_apps=8)]),
        ("update/4", [_update("a", total_apps=99)]),
        ("link_company/1", [{"_from": {"id": "1"}, "to": {"id": 5}}]),
        ("update/5", "no json"),
    ])
    replies = _replies(spark, [
        ("update/1", 1, 1, False, None), ("update/1", 2, 2, True, [("a", "1"), ("new", "?")]),
        ("create/1", 1, 3, True, [("new", "77")]), ("create/1", 2, 9, True, [("new", "78")]),
        ("update/2", 1, 4, True, [("new", "77")]), ("update/3", 1, 5, True, [("a", "1")]),
        ("create/2", 1, 6, True, [("a", "11")]), ("update/4", 1, 7, False, "{}"),
        ("link_company/1", 1, 8, True, [("a", "1")]), ("update/5", 1, 8, True, [("a", "1")]),
    ])
    twice = lambda df: df.unionByName(df)
    history = request_log.account_history(twice(_accounts(spark)), twice(requests), twice(replies)).collect()
    assert sorted((r.tenant_id, r.version, r.account_id, r.total_apps, r.total_users, r.valid_from, r.valid_to)
                  for r in history) == [
        ("a", 1, "1", 1, 1, None, AT(2)), ("a", 2, "1", 2, 1, AT(2), AT(6)), ("a", 3, "11", 8, None, AT(6), None),
        ("new", 1, "77", None, 3, AT(3), AT(4)), ("new", 2, "77", 4, 3, AT(4), None), ("still", 1, "2", 7, None, None, None)]
    assert {(r.last_logged_in, r.current_mrr) for r in history if r.tenant_id == "new"} == {(dt.datetime(2024, 3, 9), None)}
    after = request_log.accounts_after_delivery(_accounts(spark), requests, replies)
    assert sorted(map(tuple, after.collect())) == sorted(tuple(r)[:12] for r in history if r.valid_to is None)


def test_of_batches_at_one_time_only_the_last_state_counts(spark):
    requests = _requests(spark, [("update/2", [_update("a", total_apps=2)]), ("update/1", [_update("a", total_apps=3)])])
    replies = _replies(spark, [("update/1", 1, 1, True, [("a", "1")]), ("update/2", 1, 1, True, [("a", "1")])])
    rows = request_log.account_history(_accounts(spark), requests, replies).where("tenant_id = 'a'").orderBy("version")
    assert [(r.total_apps, r.valid_from) for r in rows.collect()] == [(1, None), (2, AT(1))]


def test_unsent_items(spark):
    link = {"_from": {"id": "1"}, "to": {"id": 5}}
    requests = _requests(spark, [
        ("update/1", [_update("gone", total_apps=2, current_mrr=4.25), _update("here", total_apps=1)]),
        ("update/2", [_update("done")]), ("link_company/1", [link]), ("create/1", '{"inputs": 5}'), ("create/2", "{")])
    replies = _replies(spark, [("update/1", 1, 1, False, _missing("other")), ("update/1", 2, 2, False, _missing("gone", "x")),
                               ("update/2", 1, 1, False, None), ("update/2", 2, 2, True, []), ("create/9", 1, 1, False, None)])
    rows = request_log.unsent_items(requests.unionByName(requests), replies).orderBy("batch_id", "item_no").collect()
    assert [(r.batch_id, r.item_no, r.op, json.loads(r.item)) for r in rows] == [
        ("link_company/1", 0, "link_company", link),
        ("update/1", 0, "create", _create("gone", total_apps=2, current_mrr=4.25)),
        ("update/1", 1, "update", _update("here", total_apps=1))]


def test_whole_sync_links_under_returned_ids_and_recreates_missing_accounts(spark, work_dir):
    def sender(op, batch_id, body):
        """Made-up CRM in which the account of 'lapsed' was deleted."""
        items = json.loads(body)["inputs"]
        with open(f"{work_dir}/sent", "a") as file:
            file.write(f"{op} {batch_id}\n")
        if op == "update" and any(i["id"] == "lapsed" for i in items):
            return 400, _missing("lapsed")
        tenants = [i["properties"]["tenant_id"] for i in items] if op == "create" else []
        return 200, json.dumps({"results": [{"id": f"crm-{t}", "properties": {"tenant_id": t}} for t in tenants]})

    snapshot = daily_snapshot(golden.facts(spark), golden.RUN_DATE)
    new = '"new@corp.example"'
    for size in (1, 100):
        done = deliver_sync(spark, snapshot, golden.crm(spark), sender, f"{work_dir}/{size}", size=size)
        assert done.count() == len(done.collect())
        found = {(r.op, r.tenant_id, r.account_id, r.object_id) for r in done.collect()}
        assert found - {r for r in found if r[0] == "link_contact"} == {
            ("update", "acme", "101", None), ("create", "lapsed", "crm-lapsed", None), ("create", new, f"crm-{new}", None),
            ("create", "up@FREEMAIL.example", "crm-up@FREEMAIL.example", None), ("link_company", new, f"crm-{new}", 11)}
        assert [r[1:] for r in found if r[0] == "link_contact"] == [(new, f"crm-{new}", 21)]
    sent = open(f"{work_dir}/sent").read().splitlines()
    assert len(sent) == len(set(sent))
    assert sent[-1].startswith("link_") and sent[-3].startswith(("create", "update"))
