"""Which tenants a snapshot covers.

Two filters decide it, both on the raw key:

* default tenants: keys matching the LIKE pattern ``%_default`` (and NULL keys);
* public e-mail sign-ups: keys whose e-mail domain is on the public-domain list.

The domain test is SQL ``NOT IN`` and therefore null-aware: one NULL entry in
the list excludes every row.  Spark plans ``Column.isin(DataFrame)`` as a
null-aware anti join; the domain list is a small hand-kept table that does not
grow with the data, so the join broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.functions.keys import DEFAULT_TENANT_PATTERN, email_domain, is_default_tenant


def drop_default_tenants(rows: DataFrame, key: str = "tenant_id", pattern: str = DEFAULT_TENANT_PATTERN) -> DataFrame:
    """Rows whose key is not NULL and does not match the default-tenant pattern."""
    return rows.where(F.col(key).isNotNull() & ~is_default_tenant(key, pattern))


def not_public_domain(rows: DataFrame, public_domains: DataFrame, key: str = "tenant_id") -> DataFrame:
    """Rows whose key's e-mail domain is NOT IN the public-domain list (null-aware)."""
    return rows.where(~email_domain(key).isin(public_domains.select("domain")))


def qualifying_rows(pql: DataFrame, public_domains: DataFrame, pattern: str = DEFAULT_TENANT_PATTERN) -> DataFrame:
    """Usage rows that pass both snapshot filters; repeats are kept."""
    return not_public_domain(drop_default_tenants(pql, pattern=pattern), public_domains)


def tenant_email_domains(pql: DataFrame, public_domains: DataFrame) -> DataFrame:
    """Every distinct non-NULL tenant key with its e-mail domain and whether the list names it.

    ``is_public`` follows SQL ``IN``: true on an exact match, else NULL when the
    list holds a NULL, else false.  (Spark evaluates an IN subquery outside a
    filter as a plain existence test, so the NULL case is spelled out.)
    """
    keys = (pql.where(F.col("tenant_id").isNotNull()).select("tenant_id").distinct()
            .withColumn("email_domain", email_domain("tenant_id")))
    listed = (public_domains.where(F.col("domain").isNotNull())
              .select(F.col("domain").alias("_listed")).distinct())
    list_has_null = public_domains.where(F.col("domain").isNull()).exists()
    is_public = (F.when(F.col("_listed").isNotNull(), F.lit(True))
                 .when(list_has_null, F.lit(None).cast("boolean"))
                 .otherwise(F.lit(False)))
    joined = keys.join(listed, keys.email_domain == listed._listed, "left")
    return joined.select("tenant_id", "email_domain", is_public.alias("is_public"))


def public_email_tenants(pql: DataFrame, public_domains: DataFrame, pattern: str = DEFAULT_TENANT_PATTERN) -> DataFrame:
    """Non-default tenants excluded because their e-mail domain is a listed public domain."""
    listed = public_domains.where(F.col("domain").isNotNull()).select("domain").distinct()
    rows = drop_default_tenants(pql, pattern=pattern).withColumn("email_domain", email_domain("tenant_id"))
    return (rows.join(listed, rows.email_domain == listed.domain, "left_semi")
            .groupBy("tenant_id", "email_domain")
            .agg(F.count(F.lit(1)).alias("usage_rows")))


def qualifying_tenants(pql: DataFrame, public_domains: DataFrame, pattern: str = DEFAULT_TENANT_PATTERN) -> DataFrame:
    """One row per qualifying raw key with its usage row count and first and last usage day."""
    return (qualifying_rows(pql, public_domains, pattern)
            .groupBy("tenant_id")
            .agg(F.count(F.lit(1)).alias("usage_rows"),
                 F.min("date_id").alias("first_usage_date"),
                 F.max("date_id").alias("last_usage_date"))
            .select("tenant_id", email_domain("tenant_id").alias("email_domain"),
                    "usage_rows", "first_usage_date", "last_usage_date"))
