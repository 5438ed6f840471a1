"""Merge snapshot rows into the accounts table.

A CRM client would try a sparse update per batch, read the missing keys back
from the error reply, create those and retry.  Here the decision is made up
front with one join on the exact tenant key:

* a snapshot tenant without an account is **created** with every property,
  NULLs included, and a new ``account_id``;
* an existing account is **patched**: each property takes the snapshot value
  when it is not NULL and keeps the stored value otherwise (0 and '' do
  overwrite; the SSO flag is never NULL after conversion, so it always does);
* accounts absent from the snapshot are **kept** unchanged; nothing is deleted.

The whole merge is one full outer join of two tables that are both keyed by
``tenant_id``, so it needs no broadcast and handles any number of accounts.
Applying the same snapshot twice gives the same table as applying it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.functions.dates import utc_text
from acctflow.functions.keys import is_default_tenant
from acctflow.operators.tenants import qualifying_rows
from acctflow.sources.schemas import ACCOUNT_COLUMNS, ACCOUNTS, KEY, VALUE_COLUMNS

CREATE, UPDATE, KEEP = "create", "update", "keep"


def new_account_id(key: Column | str) -> Column:
    """Record id of a created account, derived from its key.

    A hash of the key (64 hex digits) never looks like the CRM's numeric ids
    and gives the same id when a failed run is repeated.
    """
    return F.sha2(F.col(key) if isinstance(key, str) else key, 256)


def _keys(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col(KEY).alias("_account_key"), F.lit(True).alias("_has_account")).distinct()


def route(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``op``: 'update' when an account has exactly this tenant_id, else 'create'."""
    keys = _keys(accounts)
    joined = snapshot.join(keys, snapshot[KEY] == keys["_account_key"], "left")
    return (joined.withColumn("op", F.when(F.col("_has_account"), F.lit(UPDATE)).otherwise(F.lit(CREATE)))
            .drop("_account_key", "_has_account"))


def missing_accounts(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    """Snapshot tenant keys that no account holds exactly."""
    return snapshot.select(KEY).join(accounts.select(KEY), KEY, "left_anti")


def create_accounts(conformed: DataFrame, accounts: DataFrame) -> DataFrame:
    """New account rows for conformed snapshot rows whose tenant has no account."""
    new = conformed.join(accounts.select(KEY), KEY, "left_anti")
    return new.select(new_account_id(KEY).alias("account_id"), *[F.col(c) for c in ACCOUNT_COLUMNS[1:]])


def patch_accounts(conformed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Existing accounts found in the snapshot, each property patched unless the snapshot value is NULL."""
    s = conformed.select(KEY, *[F.col(c).alias(f"_new_{c}") for c in VALUE_COLUMNS])
    joined = accounts.join(s, KEY, "inner")
    return joined.select("account_id", KEY,
                         *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in VALUE_COLUMNS])


def untouched_accounts(accounts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Accounts whose tenant is absent from the snapshot, unchanged."""
    return accounts.join(snapshot.select(KEY), KEY, "left_anti").select(*accounts.columns)


def merge_accounts(accounts: DataFrame, conformed: DataFrame) -> DataFrame:
    """The accounts table after the merge, with ``op`` telling what happened to each row.

    ``op`` is 'create', 'update' or 'keep'.  Carry it forward: which accounts
    were created decides which get links, and a later anti join against the
    written table could no longer tell.
    """
    a = accounts.select(*ACCOUNT_COLUMNS)
    s = conformed.select(F.col(KEY).alias("_key"), *[F.col(c).alias(f"_new_{c}") for c in VALUE_COLUMNS])
    j = a.join(s, a[KEY] == s["_key"], "full_outer")
    op = (F.when(F.col("account_id").isNull(), F.lit(CREATE))
          .when(F.col("_key").isNotNull(), F.lit(UPDATE)).otherwise(F.lit(KEEP)))
    return j.select(
        F.coalesce(F.col("account_id"), new_account_id("_key")).alias("account_id"),
        F.coalesce(F.col(KEY), F.col("_key")).alias(KEY),
        *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in VALUE_COLUMNS],
        op.alias("op"),
    )


def upsert_accounts(accounts: DataFrame, conformed: DataFrame) -> DataFrame:
    """The accounts table after merging ``conformed`` rows: one row per account."""
    return merge_accounts(accounts, conformed).drop("op")


def _as_text(c: str, prefix: str = "") -> Column:
    dtype = ACCOUNTS[c].dataType.simpleString()
    col = F.col(prefix + c)
    return utc_text(col) if dtype == "timestamp" else col.cast("string")


def property_rows(accounts: DataFrame, prefix: str = "") -> DataFrame:
    """Unpivot accounts to (account_id, tenant_id, property, value as text)."""
    items = [F.struct(F.lit(c).alias("property"), _as_text(c).alias("value")) for c in VALUE_COLUMNS]
    return accounts.select("account_id", KEY, F.explode(F.array(*items)).alias("_p")).select(
        "account_id", KEY, F.col("_p.property").alias("property"), F.col("_p.value").alias(f"{prefix}value"))


def account_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every property of an existing account whose value changes, with old and new value as text.

    NULL versus a value counts as a change; created accounts give no row.
    Timestamps are written 'yyyy-MM-dd HH:mm:ss' in UTC, decimals with two places.
    """
    old = before.select(*ACCOUNT_COLUMNS)
    new = after.select(*ACCOUNT_COLUMNS)
    pairs = old.alias("o").join(new.alias("n"), "account_id")
    items = [F.struct(F.lit(c).alias("property"), _as_text(c, "o.").alias("old_value"),
                      _as_text(c, "n.").alias("new_value")) for c in VALUE_COLUMNS]
    rows = pairs.select(F.col(f"o.{KEY}").alias(KEY), F.explode(F.array(*items)).alias("_p"))
    return (rows.where(~F.col("_p.old_value").eqNullSafe(F.col("_p.new_value")))
            .select(KEY, "_p.property", "_p.old_value", "_p.new_value"))


def account_drift(accounts: DataFrame, conformed_history: DataFrame) -> DataFrame:
    """Per property: accounts compared with the latest facts, how many differ, how many are NULL but known."""
    s = conformed_history.select(KEY, *[F.col(c).alias(f"_new_{c}") for c in VALUE_COLUMNS])
    pairs = accounts.join(s, KEY, "inner")
    items = [F.struct(F.lit(c).alias("property"),
                      (~F.col(c).eqNullSafe(F.col(f"_new_{c}"))).alias("differs"),
                      (F.col(c).isNull() & F.col(f"_new_{c}").isNotNull()).alias("stored_null"))
             for c in VALUE_COLUMNS]
    rows = pairs.select(F.explode(F.array(*items)).alias("_p"))
    counts = rows.groupBy(F.col("_p.property").alias("property")).agg(
        F.count(F.lit(1)).alias("compared"),
        F.count(F.when(F.col("_p.differs"), F.lit(1))).alias("differing"),
        F.count(F.when(F.col("_p.stored_null"), F.lit(1))).alias("stored_null"),
    )
    # Every property gets a row, with zeros when no account pairs with the snapshot.
    names = accounts.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in VALUE_COLUMNS])).alias("property"))
    return names.join(counts, "property", "left").select(
        "property", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("compared", "differing", "stored_null")])


def accounts_without_usage(accounts: DataFrame, pql: DataFrame, public_domains: DataFrame) -> DataFrame:
    """Accounts no snapshot can update, with the reason: no_usage, default_tenant or public_domain."""
    seen = pql.where(F.col(KEY).isNotNull()).select(F.col(KEY).alias("_seen")).distinct()
    qualifying = qualifying_rows(pql, public_domains).select(F.col(KEY).alias("_q")).distinct()
    rows = (accounts.join(qualifying, accounts[KEY] == qualifying["_q"], "left_anti")
            .join(seen, accounts[KEY] == seen["_seen"], "left"))
    reason = (F.when(F.col("_seen").isNull(), F.lit("no_usage"))
              .when(is_default_tenant(KEY), F.lit("default_tenant"))
              .otherwise(F.lit("public_domain")))
    return rows.select("account_id", KEY, reason.alias("reason"))
