"""Deliver a whole sync to the CRM: accounts first, then links under the record ids it returned.

The CRM refuses an update batch as a whole if it names tenants without an
account, and lists them.  Those are created and the rest is sent again under
new batch ids.  Links are sent last, as they need the ids of created accounts.

Written below the output folder: ``staged``, ``rejects``, ``requests/<step>``,
``responses/<step>``, ``created``, ``links`` and ``delivered``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.operators import batching, delivery, links as links_ops, merge, request_log, validate
from acctflow.plans.sync import stage
from acctflow.sources.schemas import KEY
from acctflow.sources.sinks import persist
from acctflow.sources.tables import CrmTables


def deliver_sync(spark: SparkSession, snapshot: DataFrame, crm: CrmTables, sender: delivery.Sender, out_dir: str,
                 run_tag: str | None = None, size: int = batching.BATCH_LIMIT, **sending) -> DataFrame:
    """Send ``snapshot`` through ``sender``; return the items that succeeded as ``op, tenant_id, account_id, object_id``.

    ``sending`` holds further options of :func:`acctflow.operators.delivery.deliver`.
    Items that failed for other reasons than a missing account stay in the
    logs, from which a delivery can be resumed.  The result is a written table:
    reading it again sends nothing.
    """
    run_tag = run_tag or f"sync-{uuid.uuid4().hex[:12]}"

    def send(step: str, items: DataFrame) -> tuple[DataFrame, DataFrame]:
        bodies = batching.outbox(items, f"{run_tag}/{step}", size, stable_input=True).drop("run_tag")
        requests = persist(bodies, f"{out_dir}/requests/{step}")
        return requests, delivery.deliver(requests, sender, log_dir=f"{out_dir}/responses/{step}", **sending)

    rows = validate.accepted(stage(spark, snapshot, crm.accounts, out_dir))
    created, updated = (rows.where(F.col("op") == op) for op in (merge.CREATE, merge.UPDATE))
    requests, replies = all_requests, all_replies = send("accounts", batching.sync_items(created, updated, None))
    step = 0
    while True:
        # Each turn makes creates of updates, so the turns end when no update names a missing tenant.
        step += 1
        refused = delivery.missing_keys_from_responses(replies).select("batch_id").distinct()
        again = persist(request_log.unsent_items(requests.join(refused, "batch_id", "left_semi"), replies),
                        f"{out_dir}/refused/{step}")
        if again.where(F.col("op") == merge.CREATE).isEmpty():
            break
        requests, replies = send(f"accounts-{step}", again.select("op", "item"))
        all_requests, all_replies = all_requests.unionByName(requests), all_replies.unionByName(replies)

    new = request_log.confirmed_accounts(all_requests, all_replies).where(F.col("op") == merge.CREATE)
    new = persist(new.select("account_id", KEY).distinct(), f"{out_dir}/created")
    links = persist(links_ops.link_accounts(new, crm.companies, crm.contacts), f"{out_dir}/links")
    linked = request_log.accepted_items(*send("links", batching.link_items(links))).select(
        "op", F.try_variant_get("item", "$._from.id", "string").alias("account_id"),
        F.try_variant_get("item", "$.to.id", "bigint").alias("object_id"))
    patched = request_log.accepted_items(all_requests, all_replies).where(F.col("op") == merge.UPDATE).select(
        "op", F.try_variant_get("item", "$.id", "string").alias(KEY))
    none = F.lit(None).cast("long").alias("object_id")
    done = [
        patched.join(crm.accounts.select(KEY, "account_id"), KEY).select("op", KEY, "account_id", none),
        new.select(F.lit(merge.CREATE).alias("op"), KEY, "account_id", none),
        linked.join(new, "account_id").select("op", KEY, "account_id", "object_id"),
    ]
    return persist(done[0].unionByName(done[1]).unionByName(done[2]), f"{out_dir}/delivered")
