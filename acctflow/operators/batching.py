"""Request items and batches of at most 100 of them.

The CRM accepts at most 100 items per batch request.  Items are JSON text
built with ``to_json`` inside the JVM: create items carry every property with
explicit nulls; update items leave NULL properties out, so a NULL never
overwrites a stored value; link items name the account, the object and the
association type.

Batches are cut without a global sort: rows fall into ``buckets`` hash groups,
are numbered densely inside each group (see
:mod:`acctflow.operators.positions`) and every 100 consecutive numbers form a
batch.  Each group therefore has full batches and at most one short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.functions.dates import wire_date
from acctflow.operators.positions import number_rows
from acctflow.sources.schemas import KEY, PROPERTY_COLUMNS, VALUE_COLUMNS

BATCH_LIMIT = 100
OPS = ("create", "update", "link_company", "link_contact")


def _wire_properties(conformed: DataFrame, columns: list[str]) -> Column:
    # The stored login is a TIMESTAMP at midnight UTC; on the wire it is ISO text.
    fields = []
    for c in columns:
        if c == "last_logged_in":
            fields.append(wire_date(F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                                                 F.col(c).cast("timestamp_ntz")))).alias(c))
        else:
            fields.append(F.col(c))
    return F.struct(*fields)


def create_items(conformed: DataFrame, tag: Column | None = None) -> DataFrame:
    """tenant_id and the create item ``{"properties": {...}}`` with all eleven properties, nulls explicit."""
    body = F.struct(_wire_properties(conformed, PROPERTY_COLUMNS).alias("properties"))
    extra = [tag.alias("run_tag")] if tag is not None else []
    return conformed.select(*extra, KEY, F.to_json(body, {"ignoreNullFields": "false"}).alias("item"))


def update_items(conformed: DataFrame, id_property: str = KEY, tag: Column | None = None) -> DataFrame:
    """tenant_id and the sparse update item ``{"id", "idProperty", "properties"}``; NULL properties left out."""
    body = F.struct(F.col(KEY).alias("id"), F.lit(id_property).alias("idProperty"),
                    _wire_properties(conformed, VALUE_COLUMNS).alias("properties"))
    extra = [tag.alias("run_tag")] if tag is not None else []
    return conformed.select(*extra, KEY, F.to_json(body, {"ignoreNullFields": "true"}).alias("item"))


def link_items(links: DataFrame, tag: Column | None = None) -> DataFrame:
    """Association items ``{"_from": {"id"}, "to": {"id"}, "type"}`` with their op."""
    body = F.struct(F.struct(F.col("account_id").alias("id")).alias("_from"),
                    F.struct(F.col("object_id").alias("id")).alias("to"),
                    F.col("link_type").alias("type"))
    op = F.concat(F.lit("link_"), F.col("object_type"))
    extra = [tag.alias("run_tag")] if tag is not None else []
    return links.select(*extra, op.alias("op"), F.to_json(body).alias("item"))


def chunk(rows: DataFrame, size: int = BATCH_LIMIT, buckets: int = 1, key: str = KEY,
          prefix: str = "") -> DataFrame:
    """Add batch_id and batch_rows: disjoint batches of at most ``size`` rows.

    Rows fall into ``buckets`` groups by a hash of ``key``; batches never mix
    groups, and in each group all batches but one hold exactly ``size`` rows.
    No rows give no batches.
    """
    if size < 1 or buckets < 1:
        raise ValueError("size and buckets must be positive")
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    numbered = number_rows(bucketed, group="_bucket", name="_pos")
    totals = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_total"))
    batch_no = F.floor(F.col("_pos") / F.lit(size)).cast("long")
    out = (numbered.join(F.broadcast(totals), "_bucket")
           .withColumn("_batch", batch_no)
           .withColumn("batch_rows", F.least(F.lit(size).cast("long"), F.col("_total") - F.col("_batch") * size))
           .withColumn("batch_id", F.concat(F.lit(prefix), F.col("_bucket").cast("string"), F.lit("-"),
                                            F.col("_batch").cast("string"))))
    return out.drop("_bucket", "_pos", "_total", "_batch")


def outbox(items: DataFrame, run_tag: str | None = None, size: int = BATCH_LIMIT,
           stable_input: bool = False) -> DataFrame:
    """Request bodies ``{"inputs": [...]}`` of at most ``size`` items per op.

    ``items`` has columns op and item (JSON text), and a ``run_tag`` column
    when it holds several runs (otherwise pass ``run_tag``).  batch_id is
    ``<run_tag>/<op>/<number>``; each item lies in exactly one body.  Pass
    ``stable_input`` when the items come straight from written tables.
    """
    if "run_tag" not in items.columns:
        items = items.withColumn("run_tag", F.lit(run_tag))
    elif run_tag is not None:
        items = items.withColumn("run_tag", F.coalesce(F.col("run_tag"), F.lit(run_tag)))
    keyed = items.select("run_tag", "op", "item", F.concat_ws("/", "run_tag", "op").alias("_kind"))
    numbered = number_rows(keyed, group="_kind", name="_pos", stable_input=stable_input)
    batched = numbered.withColumn("_batch", F.floor(F.col("_pos") / F.lit(size)).cast("long"))
    grouped = batched.groupBy("run_tag", "op", "_kind", "_batch").agg(
        F.count(F.lit(1)).alias("n_rows"), F.collect_list("item").alias("_items"))
    return grouped.select(
        "run_tag",
        "op",
        F.concat_ws("/", F.col("_kind"), F.col("_batch").cast("string")).alias("batch_id"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.concat(F.lit('{"inputs":['), F.array_join("_items", ","), F.lit("]}")).alias("body"),
    )


def sync_items(created: DataFrame | None, updated: DataFrame | None, links: DataFrame | None) -> DataFrame:
    """All request items of sync runs as (run_tag, op, item): creates, updates and links.

    Any input may be None (nothing of that kind) and may carry a ``run_tag``
    column; rows without one get NULL.
    """
    def tag(df):
        return F.col("run_tag") if "run_tag" in df.columns else F.lit(None).cast("string")
    parts = []
    if created is not None:
        parts.append(create_items(created, tag(created)).select("run_tag", F.lit("create").alias("op"), "item"))
    if updated is not None:
        parts.append(update_items(updated, tag=tag(updated)).select("run_tag", F.lit("update").alias("op"), "item"))
    if links is not None:
        parts.append(link_items(links, tag(links)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
