"""Read the stored requests together with their replies: what took effect, and what is still to be sent.

A request batch takes effect once, when its first accepted attempt was sent.
The reply names the accounts it touched and the record ids the CRM gave them,
so ids of created accounts come from here and nowhere else.  A batch holds at
most 100 items, so each reply is matched to its items within one row, without
a shuffle of the items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.operators.delivery import reported_keys, whole_json
from acctflow.operators.merge import CREATE, UPDATE
from acctflow.sources.schemas import ACCOUNT_COLUMNS, ACCOUNTS, KEY, VALUE_COLUMNS


def _array(body: str, field: str) -> Column:
    """The array ``field`` of a JSON body; NULL if the body is not JSON or has no such array."""
    return F.try_variant_get(whole_json(body), f"$.{field}", "array<variant>")


def accepted_items(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Items of accepted batches: ``op, batch_id, sent_at, results, item_no, item``.

    ``results`` lists the (tenant, id) pairs in the reply of the first accepted attempt.
    """
    first = responses.where("ok").groupBy("batch_id").agg(F.min(F.struct("attempt", "sent_at", "body")).alias("reply"))
    entry = lambda r: F.struct(F.try_variant_get(r, "$.properties.tenant_id", "string").alias("tenant"),
                               F.try_variant_get(r, "$.id", "string").alias("id"))
    batches = requests.dropDuplicates(["batch_id"]).select("batch_id", "op", "body").join(first, "batch_id").select(
        "op", "batch_id", "reply.sent_at", F.transform(_array("reply.body", "results"), entry).alias("results"),
        _array("body", "inputs").alias("inputs"))
    return batches.select("op", "batch_id", "sent_at", "results", F.posexplode("inputs").alias("item_no", "item"))


def confirmed_accounts(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Create and update items whose tenant the reply names, with the record id it gives as ``account_id``."""
    tenant = F.when(F.col("op") == CREATE, F.try_variant_get("item", "$.properties.tenant_id", "string")).otherwise(
        F.try_variant_get("item", "$.id", "string"))
    items = accepted_items(requests, responses).where(F.col("op").isin(CREATE, UPDATE)).withColumn(KEY, tenant)
    named = F.get(F.filter("results", lambda r: r["tenant"] == F.col(KEY)), F.lit(0))
    return (items.withColumn("_named", named).where(F.col("_named").isNotNull())
            .select("op", "batch_id", "sent_at", "item_no", KEY, F.col("_named.id").alias("account_id"), "item"))


def record_ids(responses: DataFrame) -> DataFrame:
    """``(tenant_id, account_id)`` of all accounts that replies to create batches name.

    An accepted batch lists the accounts it created.  A refused one lists those
    that exist already, in the same form under ``context.existingObjects``.
    """
    named = F.when(F.col("ok"), _array("body", "results")).otherwise(_array("body", "context.existingObjects"))
    entries = responses.where(F.col("op") == CREATE).select(F.explode(named).alias("entry"))
    pairs = entries.select(F.try_variant_get("entry", "$.properties.tenant_id", "string").alias(KEY),
                           F.try_variant_get("entry", "$.id", "string").alias("account_id"))
    return pairs.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("account_id").alias("account_id")).where("account_id is not null")


def accepted_links(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """``(account_id, object_type, object_id)`` of each link in an accepted batch; one per account and object type."""
    items = accepted_items(requests, responses).where(F.col("op").startswith("link_"))
    return (items.select(F.try_variant_get("item", "$._from.id", "string").alias("account_id"), F.substring("op", 6, 100).alias("object_type"),
                         F.try_variant_get("item", "$.to.id", "bigint").alias("object_id"))
            .groupBy("account_id", "object_type").agg(F.max("object_id").alias("object_id")))


def _value(column: str) -> Column:
    """A property of an item in its column's type; NULL if absent or of another kind."""
    path = f"$.properties.{column}"
    if column == "last_logged_in":
        return F.try_variant_get("item", path, "string").try_cast("timestamp")
    return F.try_variant_get("item", path, ACCOUNTS[column].dataType.simpleString())


def account_history(accounts: DataFrame, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Every version of every account, from the stored ``accounts`` on: their columns, version, valid_from, valid_to.

    Batches apply in the order of their time, then batch id, then position.  A
    create sets all properties and the record id; an update sets those it holds
    and is ignored while the tenant has no account.  Of batches with the same
    time only the state after the last one counts.
    """
    stored = accounts.select(*ACCOUNT_COLUMNS).distinct().select(
        "*", F.lit(True).alias("_opens"), F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("string").alias("_batch"), F.lit(None).cast("int").alias("_item"))
    sent = confirmed_accounts(requests, responses).select(
        "account_id", KEY, *[_value(c).alias(c) for c in VALUE_COLUMNS], (F.col("op") == CREATE).alias("_opens"),
        F.col("sent_at").alias("valid_from"), F.col("batch_id").alias("_batch"), F.col("item_no").alias("_item"))
    order = ["valid_from", "_batch", "_item"]
    tenant = Window.partitionBy(KEY).orderBy(*order)
    upto = (Window.unboundedPreceding, Window.currentRow)
    # An account's life starts with its stored row or a create; updates before that find no account.
    lives = (stored.unionByName(sent)
             .withColumn("_life", F.sum(F.col("_opens").cast("int")).over(tenant.rowsBetween(*upto))).where("_life > 0"))
    life = Window.partitionBy(KEY, "_life").orderBy(*order).rowsBetween(*upto)
    states = lives.select(
        KEY, *order, F.first("account_id").over(life).alias("account_id"),
        *[F.last(c, ignorenulls=True).over(life).alias(c) for c in VALUE_COLUMNS])
    following = F.lead(F.struct("valid_from")).over(tenant)
    settled = states.withColumn("_next", following).where(
        F.col("_next").isNull() | ~F.col("_next.valid_from").eqNullSafe(F.col("valid_from")))
    state = F.struct("account_id", *VALUE_COLUMNS)
    versions = settled.withColumn("_before", F.lag(state).over(tenant)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    return versions.select(*ACCOUNT_COLUMNS, F.row_number().over(tenant).alias("version"), "valid_from",
                           F.lead("valid_from").over(tenant).alias("valid_to"))


def accounts_after_delivery(accounts: DataFrame, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The accounts table after all confirmed batches: the current version of every account."""
    history = account_history(accounts, requests, responses)
    return history.where(F.col("valid_to").isNull()).select(*ACCOUNT_COLUMNS)


def unsent_items(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """``batch_id, item_no, op, item`` for each item of a batch whose latest attempt failed or that was never sent.

    Items of an update whose tenant the CRM reports as missing become creates
    with all properties, JSON null where the update has none.
    """
    latest = responses.groupBy("batch_id").agg(F.max(F.struct("attempt", "ok", "body")).alias("last"))
    waiting = (requests.dropDuplicates(["batch_id"]).select("batch_id", "op", "body").join(latest, "batch_id", "left")
               .where(~F.coalesce("last.ok", F.lit(False)))
               .select("batch_id", "op", F.when(F.col("op") == UPDATE, reported_keys("last.body")).alias("missing"),
                       _array("body", "inputs").alias("inputs")))
    items = waiting.select("batch_id", "op", "missing", F.posexplode("inputs").alias("item_no", "item"))
    tenant = F.try_variant_get("item", "$.id", "string")
    gone = F.coalesce(F.array_contains("missing", tenant), F.lit(False))
    values = [F.try_variant_get("item", f"$.properties.{c}", "variant").alias(c) for c in VALUE_COLUMNS]
    create = F.to_json(F.struct(F.struct(tenant.alias(KEY), *values).alias("properties")), {"ignoreNullFields": "false"})
    return items.select("batch_id", "item_no", F.when(gone, F.lit(CREATE)).otherwise(F.col("op")).alias("op"),
                        F.when(gone, create).otherwise(F.to_json("item")).alias("item"))
