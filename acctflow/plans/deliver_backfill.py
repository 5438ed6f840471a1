"""Deliver a backfill to the CRM: an account for every tenant that lacks one, then its links.

The CRM refuses a create batch as a whole if it names tenants that have an
account there, and lists these with their record ids.  An earlier run may have
created them and stopped before it read the reply.  Such accounts are taken
over, and the rest of the batch is sent again.

A delivery that stopped is continued by calling it again with the same output
folder: all replies are read first, and only items that none of them confirms
are sent.  Below that folder, ``requests``, ``responses``, ``accounts`` and
``links`` grow with each call; ``calls/<tag>`` holds a call's ``staged`` rows,
``rejects`` and result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctflow.operators import batching, delivery, links as links_ops, merge, request_log, validate
from acctflow.plans.sync import stage
from acctflow.sources.schemas import ACCOUNT_COLUMNS, ACCOUNT_LINKS, ACCOUNTS, KEY, OUTBOX, RESPONSES
from acctflow.sources.sinks import persist, read_if_exists
from acctflow.sources.tables import CrmTables


class _Tables:
    """The tables that all calls of one backfill share; each addition is a folder of its own."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        found = read_if_exists(self.spark, f"{self.folder}/{name}", schema)
        return self.spark.createDataFrame([], schema) if found is None else found.select(*schema.fieldNames())

    def place(self, name: str) -> str:
        return f"{self.folder}/{name}/part=p-{uuid.uuid4().hex}"


def deliver_backfill(spark: SparkSession, snapshot: DataFrame, crm: CrmTables, sender: delivery.Sender, out_dir: str,
                     size: int = batching.BATCH_LIMIT, **sending) -> DataFrame:
    """Create and link the tenants of ``snapshot`` through ``sender``; return ``op, tenant_id, account_id, object_id``.

    The result has a row per account created or taken over and per link made, in
    this call or an earlier one in ``out_dir``.  It is a written table: reading it again sends nothing.
    Accounts taken over are stored with the snapshot's values, which the run that
    created them sent; stored accounts are neither updated nor linked.
    ``sending`` holds further options of :func:`acctflow.operators.delivery.deliver`.
    """
    tables, tag = _Tables(spark, out_dir), f"backfill-{uuid.uuid4().hex[:12]}"
    call = f"{out_dir}/calls/{tag}"

    def send(step: str, items: DataFrame) -> None:
        bodies = batching.outbox(items, f"{tag}/{step}", size, stable_input=True)
        requests = persist(bodies.drop("run_tag"), tables.place("requests"))
        delivery.deliver(requests, sender, log_dir=tables.place("responses"), **sending)

    rows = validate.accepted(stage(spark, snapshot, crm.accounts, call, existing_is_reject=True))
    step, n_waiting = 0, None
    while True:
        # Refused batches name accounts to take over, so each turn leaves fewer tenants, or the last ones failed for good.
        ids = request_log.record_ids(tables.read("responses", RESPONSES))
        waiting = persist(rows.join(ids, KEY, "left_anti"), f"{call}/waiting/{step}")
        before, n_waiting = n_waiting, waiting.count()
        if n_waiting == 0 or n_waiting == before:
            break
        send(f"accounts-{step}", batching.sync_items(waiting, None, None))
        step += 1

    known = rows.join(ids, KEY).select(*ACCOUNT_COLUMNS)
    persist(known.join(tables.read("accounts", ACCOUNTS), KEY, "left_anti"), tables.place("accounts"))
    accounts = tables.read("accounts", ACCOUNTS)

    def made() -> DataFrame:
        return request_log.accepted_links(tables.read("requests", OUTBOX), tables.read("responses", RESPONSES))

    wanted = links_ops.link_accounts(accounts, crm.companies, crm.contacts)
    missing = persist(wanted.join(made(), ["account_id", "object_type"], "left_anti").select(*links_ops.LINK_COLUMNS), f"{call}/links")
    send("links", batching.link_items(missing))
    linked = links_ops.links_of_candidates(made().join(accounts.select("account_id", KEY), "account_id"))
    stored = tables.read("links", ACCOUNT_LINKS).select("account_id", "object_type")
    persist(linked.join(stored, ["account_id", "object_type"], "left_anti").select(*links_ops.LINK_COLUMNS), tables.place("links"))
    created = accounts.select(F.lit(merge.CREATE).alias("op"), KEY, "account_id", F.lit(None).cast("long").alias("object_id"))
    links = tables.read("links", ACCOUNT_LINKS).select(F.concat(F.lit("link_"), "object_type").alias("op"), KEY, "account_id", "object_id")
    return persist(created.unionByName(links), f"{call}/delivered")
