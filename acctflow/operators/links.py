"""Link accounts to CRM companies and contacts that carry the same tenant key.

An account gets at most one company and one contact, matched on the exact
raw key (``companies.tenant``, ``contacts.cloud_tenant``).  When several
objects match, the highest object id wins, so reruns agree.  Per-batch lookups become joins over whole
tables; the one-object-per-tenant reduction is an aggregation with a map-side
combine, so a tenant owning a large share of all contacts does not load one
task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow.functions.keys import normal_key
from acctflow.operators.positions import number_rows
from acctflow.sources.schemas import KEY


@dataclass(frozen=True)
class LinkSpec:
    """How one CRM object type links to accounts."""

    object_type: str
    key_column: str
    link_type: str


# Object type, the property holding its tenant key, and the association type written.
COMPANY = LinkSpec("company", "tenant", "custom_object_schema_to_company")
CONTACT = LinkSpec("contact", "cloud_tenant", "custom_object_schema_to_contact")
LINK_COLUMNS = ["account_id", "tenant_id", "object_type", "object_id", "link_type"]


def one_object_per_tenant(objects: DataFrame, spec: LinkSpec) -> DataFrame:
    """One row per non-NULL key: the key, how many objects hold it, and the chosen (highest) id."""
    return (objects.where(F.col(spec.key_column).isNotNull())
            .groupBy(spec.key_column)
            .agg(F.count(F.lit(1)).alias("n_objects"), F.max("id").alias("object_id")))


def lookup_by_tenant(keys: DataFrame, objects: DataFrame, spec: LinkSpec) -> DataFrame:
    """All objects whose key equals one of ``keys.tenant_id`` exactly: object_type, object_id, tenant_id."""
    k = keys.select(KEY).distinct()
    matched = objects.join(k, objects[spec.key_column] == k[KEY], "inner")
    return matched.select(F.lit(spec.object_type).alias("object_type"), F.col("id").alias("object_id"), KEY)


def tenant_object_lookup(keys: DataFrame, companies: DataFrame, contacts: DataFrame) -> DataFrame:
    """Companies and contacts matching a set of tenant keys, every match, no cap."""
    return lookup_by_tenant(keys, companies, COMPANY).unionByName(lookup_by_tenant(keys, contacts, CONTACT))


def links_for(accounts: DataFrame, objects: DataFrame, spec: LinkSpec) -> DataFrame:
    """At most one link of this type per account: the highest-id object with the account's key."""
    chosen = one_object_per_tenant(objects, spec)
    joined = accounts.select("account_id", KEY).join(chosen, accounts[KEY] == chosen[spec.key_column], "inner")
    return joined.select("account_id", KEY, F.lit(spec.object_type).alias("object_type"), "object_id",
                         F.lit(spec.link_type).alias("link_type"))


def link_accounts(accounts: DataFrame, companies: DataFrame, contacts: DataFrame) -> DataFrame:
    """Company and contact links for any set of accounts; stored links are not consulted."""
    return links_for(accounts, companies, COMPANY).unionByName(links_for(accounts, contacts, CONTACT))


def new_links(links: DataFrame, stored: DataFrame) -> DataFrame:
    """Links not already stored as the same (account_id, object_type, object_id)."""
    keys = ["account_id", "object_type", "object_id"]
    return links.join(stored.select(*keys).distinct(), keys, "left_anti").select(*links.columns)


def relink_candidates(accounts: DataFrame, stored: DataFrame, companies: DataFrame, contacts: DataFrame) -> DataFrame:
    """(account, object type) pairs with no stored link of that type although a matching object exists."""
    parts = []
    for objects, spec in ((companies, COMPANY), (contacts, CONTACT)):
        chosen = one_object_per_tenant(objects, spec)
        parts.append(accounts.select("account_id", KEY)
                     .join(chosen, accounts[KEY] == chosen[spec.key_column], "inner")
                     .select("account_id", KEY, F.lit(spec.object_type).alias("object_type"),
                             F.col("n_objects").alias("n_matches"), "object_id"))
    candidates = parts[0].unionByName(parts[1])
    present = stored.select("account_id", "object_type").distinct()
    return (candidates.join(present, ["account_id", "object_type"], "left_anti")
            .select("account_id", KEY, "object_type", "n_matches", "object_id"))


def links_of_candidates(candidates: DataFrame) -> DataFrame:
    """The link rows to append for relink candidates (one chosen object each)."""
    link_type = (F.when(F.col("object_type") == COMPANY.object_type, F.lit(COMPANY.link_type))
                 .otherwise(F.lit(CONTACT.link_type)))
    return candidates.select("account_id", KEY, "object_type", "object_id", link_type.alias("link_type"))


def ambiguous_tenant_matches(companies: DataFrame, contacts: DataFrame) -> DataFrame:
    """Keys held by two or more companies, or two or more contacts."""
    parts = []
    for objects, spec in ((companies, COMPANY), (contacts, CONTACT)):
        parts.append(objects.where(F.col(spec.key_column).isNotNull())
                     .groupBy(F.col(spec.key_column).alias("tenant_key"))
                     .agg(F.count(F.lit(1)).alias("n_objects"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
                     .where(F.col("n_objects") >= 2)
                     .select("tenant_key", F.lit(spec.object_type).alias("object_type"),
                             "n_objects", "min_id", "max_id"))
    return parts[0].unionByName(parts[1])


def near_miss_tenant_keys(accounts: DataFrame, companies: DataFrame, contacts: DataFrame) -> DataFrame:
    """Objects whose key matches no account exactly but matches one after removing quotes, blanks and case."""
    by_norm = (accounts.groupBy(normal_key(KEY).alias("_norm"))
               .agg(F.min(KEY).alias("account_tenant_id")))
    exact = accounts.select(F.col(KEY).alias("_exact")).distinct()
    parts = []
    for objects, spec in ((companies, COMPANY), (contacts, CONTACT)):
        o = (objects.where(F.col(spec.key_column).isNotNull())
             .join(exact, objects[spec.key_column] == exact["_exact"], "left_anti")
             .withColumn("_norm", normal_key(spec.key_column)))
        parts.append(o.join(by_norm, "_norm", "inner")
                     .select(F.lit(spec.object_type).alias("object_type"), F.col("id").alias("object_id"),
                             F.col(spec.key_column).alias("tenant"), "account_tenant_id"))
    return parts[0].unionByName(parts[1])


def lookup_limit(accounts: DataFrame, companies: DataFrame, contacts: DataFrame, n: int = 100,
                 batch_size: int = 100) -> DataFrame:
    """The capped lookup: per batch of ``batch_size`` accounts in key order, the first ``n`` matches by id.

    Accounts are numbered in byte order of tenant_id without a single-task
    sort (see :mod:`acctflow.operators.positions`).  The top-n per batch uses
    ``row_number() <= n``, which Spark pre-filters on the map side
    (WindowGroupLimit), so a batch with a huge match count is cut before the
    shuffle.
    """
    numbered = number_rows(accounts.select(KEY), order=[KEY], name="_pos")
    batches = numbered.select(KEY, F.floor(F.col("_pos") / F.lit(batch_size)).cast("long").alias("batch_no"))
    parts = []
    for objects, spec in ((companies, COMPANY), (contacts, CONTACT)):
        m = (objects.join(batches, objects[spec.key_column] == batches[KEY], "inner")
             .select("batch_no", F.lit(spec.object_type).alias("object_type"), F.col("id").alias("object_id"), KEY))
        parts.append(m)
    matches = parts[0].unionByName(parts[1])
    w = Window.partitionBy("batch_no", "object_type").orderBy("object_id")
    return matches.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def link_drift(stored: DataFrame, accounts: DataFrame, companies: DataFrame, contacts: DataFrame) -> DataFrame:
    """Stored links that no longer hold, one row per (link, problem).

    Problems: 'account_missing' (no account with that id), 'object_missing'
    (no company or contact with that id), 'key_changed' (the object's tenant
    key is not the account's key any more) and 'link_type' (not the
    association type this object type is written with).  Repeated link rows
    count once.
    """
    links = stored.select(*LINK_COLUMNS).distinct()
    objects = (companies.select(F.lit(COMPANY.object_type).alias("_type"), F.col("id").alias("_id"),
                                F.col(COMPANY.key_column).alias("object_tenant"))
               .unionByName(contacts.select(F.lit(CONTACT.object_type).alias("_type"), F.col("id").alias("_id"),
                                            F.col(CONTACT.key_column).alias("object_tenant")))
               .withColumn("_found", F.lit(True)))
    acc = accounts.select(F.col("account_id").alias("_acc"), F.col(KEY).alias("account_tenant"))
    j = (links.join(objects, (links.object_type == objects._type) & (links.object_id == objects._id), "left")
         .join(acc, links.account_id == acc._acc, "left"))
    expected_type = (F.when(F.col("object_type") == COMPANY.object_type, F.lit(COMPANY.link_type))
                     .when(F.col("object_type") == CONTACT.object_type, F.lit(CONTACT.link_type)))
    checks = [
        F.when(F.col("_acc").isNull(), F.lit("account_missing")),
        F.when(F.col("_found").isNull(), F.lit("object_missing")),
        F.when(F.col("_found") & F.col("_acc").isNotNull()
               & ~F.col("object_tenant").eqNullSafe(F.col("account_tenant")), F.lit("key_changed")),
        F.when(~F.col("link_type").eqNullSafe(expected_type), F.lit("link_type")),
    ]
    problems = j.select(*LINK_COLUMNS, "object_tenant",
                        F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("problem"))
    return problems.select(*LINK_COLUMNS, "problem", "object_tenant")
