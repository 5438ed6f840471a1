"""Declared schemas of every table the jobs read or write.

Reading with a declared schema (instead of inferring it) fixes column types at
planning time and makes a missing column or a changed type fail fast, before
any data moves.  The account schema carries the CRM property definitions in
``StructField.metadata``: label, property type and, for select lists, the
allowed options and whether other values are accepted.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS, B, I = T.StringType(), T.LongType(), T.DateType(), T.TimestampType(), T.BooleanType(), T.IntegerType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FACTS_PQL = _schema(
    ("tenant_id", S), ("date_id", D), ("total_apps", L), ("total_users", L), ("active_users", L),
    ("current_plan", S), ("sso_configured", B), ("loaded_at", TS),
)
FACTS_ACTIVITY = _schema(
    ("tenant_id", S), ("day_date", D), ("user_id", S), ("event_at", TS), ("loaded_at", TS),
)
FACTS_SUBSCRIPTION_MONTHLY = _schema(
    ("tenant_id", S), ("month_dt", D), ("mrr_usd", MONEY), ("status", S), ("plan_billing_cycle", S),
    ("cancel_at_date", D), ("cancel_date", D),
)
FACTS_QUOTAS = _schema(("tenant_id", S), ("date", D), ("user_groups_count", L))
PUBLIC_EMAIL_DOMAINS = _schema(("domain", S))
COMPANIES = _schema(("id", L), ("tenant", S), ("name", S), ("domain", S), ("created_at", TS))
CONTACTS = _schema(("id", L), ("cloud_tenant", S), ("email", S), ("created_at", TS))
ACCOUNT_LINKS = _schema(
    ("account_id", S), ("tenant_id", S), ("object_type", S), ("object_id", L), ("link_type", S),
)
RESPONSES = _schema(
    ("batch_id", S), ("attempt", I), ("op", S), ("run_date", D), ("sent_at", TS), ("ok", B),
    ("status_code", I), ("body", S),
)
REQUESTS = _schema(("batch_id", S), ("op", S), ("run_date", D), ("body", S))

# CRM property options (value lists of the account object's select properties).
PLAN_OPTIONS = ("free", "pro", "premium", "premium_plus", "team", "business", "enterprise", "enterprise_basic")
STATUS_OPTIONS = ("active", "canceled", "incomplete", "incomplete_expired")
BILLING_CYCLE_OPTIONS = ("year", "month")
SSO_OPTIONS = ("true", "false")


def _prop(name: str, dtype: T.DataType, label: str, kind: str, options: tuple = (), open_list: bool = False,
          required: bool = False, unique: bool = False) -> T.StructField:
    meta = {"label": label, "property_type": kind}
    if options:
        meta["options"] = list(options)
        meta["open_list"] = open_list
    if required:
        meta["required"] = True
    if unique:
        meta["unique"] = True
    return T.StructField(name, dtype, True, metadata=meta)


# The eleven account properties in the CRM's order, typed as the accounts table stores them.
ACCOUNT_PROPERTIES = T.StructType([
    _prop("tenant_id", S, "Tenant ID", "string", required=True, unique=True),
    _prop("last_logged_in", TS, "Last Logged In", "datetime"),
    _prop("total_apps", L, "Total Apps", "number"),
    _prop("total_users", L, "Total Users", "number"),
    _prop("active_users", L, "Active Users", "number"),
    _prop("current_mrr", MONEY, "Current MRR", "number"),
    _prop("current_plan", S, "Current Plan", "enumeration", PLAN_OPTIONS),
    _prop("subscription_status", S, "Subscription Status", "enumeration", STATUS_OPTIONS, open_list=True),
    _prop("billing_cycle", S, "Billing Cycle", "enumeration", BILLING_CYCLE_OPTIONS),
    _prop("sso_configured", S, "SSO Configured", "enumeration", SSO_OPTIONS),
    _prop("user_groups_count", L, "User Groups Count", "number"),
])
ACCOUNTS = T.StructType([T.StructField("account_id", S, True)] + list(ACCOUNT_PROPERTIES.fields))

KEY = "tenant_id"
ACCOUNT_COLUMNS = [f.name for f in ACCOUNTS.fields]
PROPERTY_COLUMNS = [f.name for f in ACCOUNT_PROPERTIES.fields]
# Properties that a sync may change; the key is matched, never written.
VALUE_COLUMNS = [c for c in PROPERTY_COLUMNS if c != KEY]

# One row per tenant as the warehouse query returns it (dates and flags not yet converted).
SNAPSHOT = _schema(
    ("tenant_id", S), ("last_logged_in", D), ("total_apps", L), ("total_users", L), ("active_users", L),
    ("current_mrr", MONEY), ("current_plan", S), ("subscription_status", S), ("billing_cycle", S),
    ("sso_configured", B), ("user_groups_count", L),
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

REJECTS = _schema(("tenant_id", S), ("column_name", S), ("rule", S), ("value", S))
LINKS = ACCOUNT_LINKS
OUTBOX = _schema(("op", S), ("batch_id", S), ("n_rows", L), ("body", S))

TABLES = {
    "facts_pql": FACTS_PQL,
    "facts_activity": FACTS_ACTIVITY,
    "facts_subscription_monthly": FACTS_SUBSCRIPTION_MONTHLY,
    "facts_quotas": FACTS_QUOTAS,
    "manual_public_email_domains": PUBLIC_EMAIL_DOMAINS,
    "companies": COMPANIES,
    "contacts": CONTACTS,
    "accounts": ACCOUNTS,
    "account_links": ACCOUNT_LINKS,
    "responses": RESPONSES,
    "requests": REQUESTS,
}


def closed_options(schema: T.StructType = ACCOUNT_PROPERTIES) -> dict[str, tuple]:
    """Columns whose values must come from a closed option list, with that list."""
    return {
        f.name: tuple(f.metadata["options"])
        for f in schema.fields
        if f.metadata.get("options") and not f.metadata.get("open_list")
    }
