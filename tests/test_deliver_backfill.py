"""A backfill delivered to a made-up CRM that refuses batches with known tenants, and to one that fails half-way."""

from __future__ import annotations

import json
import os

import pytest

from acctflow.operators.snapshot import history_snapshot
from acctflow.plans.deliver_backfill import deliver_backfill
from acctflow.sources.schemas import ACCOUNTS, ACCOUNT_LINKS
from tests import golden


def _crm_sender(folder: str, fail_links: bool = False):
    """The CRM's accounts are files in ``folder``; a batch that names one of them is refused as a whole."""
    def sender(op, batch_id, body):
        items = json.loads(body)["inputs"]
        with open(f"{folder}/sent", "a") as log:
            log.writelines(f"{op} {json.dumps(i)}\n" for i in items)
        if op != "create":
            return (400, "{}") if fail_links else (201, "{}")
        tenants = [i["properties"]["tenant_id"] for i in items]
        record = lambda t: {"id": f"crm-{t}", "properties": {"tenant_id": t}}
        held = [t for t in tenants if os.path.exists(f"{folder}/account {t}")]
        if held:
            return 409, json.dumps({"context": {"existingObjects": [record(t) for t in held]}})
        for t in tenants:
            open(f"{folder}/account {t}", "w").close()
        return 201, json.dumps({"results": [record(t) for t in tenants]})
    return sender


def _sent(folder: str) -> list[str]:
    with open(f"{folder}/sent") as log:
        return log.read().splitlines()


@pytest.mark.parametrize("size", [1, 100])
def test_existing_accounts_are_taken_over_and_a_stopped_delivery_goes_on(spark, work_dir, size):
    snapshot, crm = history_snapshot(golden.facts(spark)), golden.crm(spark)
    stored = {r.tenant_id for r in crm.accounts.collect()}
    tenants = {r.tenant_id for r in snapshot.collect()} - stored
    assert len(tenants) > 1
    open(f"{work_dir}/account {min(tenants)}", "w").close()
    out = f"{work_dir}/out"

    first = deliver_backfill(spark, snapshot, crm, _crm_sender(work_dir, fail_links=True), out, size=size)
    assert {(r.op, r.tenant_id, r.account_id) for r in first.collect()} == {("create", t, f"crm-{t}") for t in tenants}
    before = len(_sent(work_dir))

    done = deliver_backfill(spark, snapshot, crm, _crm_sender(work_dir), out, size=size)
    rows = [tuple(r) for r in done.collect()]
    objects = {"link_company": (crm.companies, "tenant"), "link_contact": (crm.contacts, "cloud_tenant")}
    keys = {op: {(r[key], r.id) for r in table.collect()} for op, (table, key) in objects.items()}
    links = [r for r in rows if r[0] != "create"]
    assert {r[:3] for r in rows if r[0] == "create"} == {("create", t, f"crm-{t}") for t in tenants}
    assert {r[:2] for r in links} == {(op, t) for op in keys for t, _ in keys[op] if t in tenants}
    assert links and all((t, o) in keys[op] and a == f"crm-{t}" for op, t, a, o in links)
    # Only links were still unconfirmed, and a third call finds nothing to send.
    assert all(line.startswith("link_") for line in _sent(work_dir)[before:])
    count = len(_sent(work_dir))
    again = deliver_backfill(spark, snapshot, crm, _crm_sender(work_dir), out, size=size)
    assert sorted(map(str, again.collect())) == sorted(map(str, done.collect())) and len(_sent(work_dir)) == count

    accounts = spark.read.schema(ACCOUNTS).parquet(f"{out}/accounts")
    assert sorted(r.tenant_id for r in accounts.collect()) == sorted(tenants)
    assert spark.read.schema(ACCOUNT_LINKS).parquet(f"{out}/links").count() == len(links)


def test_an_item_the_crm_never_accepts_ends_the_delivery(spark, work_dir):
    done = deliver_backfill(spark, history_snapshot(golden.facts(spark)), golden.crm(spark), lambda *_: (400, "no json"), f"{work_dir}/out")
    assert done.count() == 0
