"""Latest state per tenant: the snapshot the sync sends to the CRM.

Written plainly, the snapshot left-joins every usage row to same-day
activity, same-month subscription and same-day quota rows and then groups by
tenant.  Joining raw rows fans out (one usage row meets every activity row of
its day) and sends a hot tenant's whole history to one reducer.  Here every
side table is first reduced to its join grain with a map-side combine, so the
joins meet at most one row per key:

* usage      -> one version per (tenant, day), the latest loaded;
* activity   -> one "logged in" mark per (tenant, day);
* quotas     -> one value per (tenant, day);
* billing    -> one row per (tenant, month), the latest ``month_dt``.

The three day-grain results are hash-partitioned on the same key, so their
joins add no shuffle; the per-tenant roll-up is one more aggregation.  The
rules:

* activity, quotas and billing count only on days / months that also have a
  qualifying usage row;
* "latest" values keep NULLs (a NULL on the latest day is not filled from an
  older day), and all fields of one source come from one row;
* the daily run sees only yesterday's rows, so a lapsed subscription gives
  NULL there but the last matched month in the all-history snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.functions.dates import as_date, month_start
from acctflow.operators.tenants import qualifying_rows
from acctflow.sources.schemas import SNAPSHOT_COLUMNS
from acctflow.sources.tables import FactTables

USAGE_FIELDS = ["total_apps", "total_users", "active_users", "current_plan", "sso_configured"]
DAY = "date_id"


def _between(col: str, first: dt.date | None, last: dt.date | None):
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col(col) >= F.lit(first))
    if last is not None:
        cond = cond & (F.col(col) <= F.lit(last))
    return cond


def usage_days(qualifying: DataFrame) -> DataFrame:
    """One row per (tenant, day): the usage fields of the latest loaded row of that day.

    ``max`` of a struct compares field by field with NULL lowest, so ties on
    ``loaded_at`` resolve the same way on every run.
    """
    return (qualifying.groupBy("tenant_id", DAY)
            .agg(F.max(F.struct("loaded_at", *USAGE_FIELDS)).alias("usage")))


def login_days(activity: DataFrame) -> DataFrame:
    """Distinct (tenant, day) pairs with activity, marked ``logged_in``."""
    return (activity.select("tenant_id", F.col("day_date").alias(DAY)).distinct()
            .withColumn("logged_in", F.lit(True)))


def quota_days(quotas: DataFrame) -> DataFrame:
    """One quota row per (tenant, day); the value stays NULL if stored NULL."""
    return (quotas.groupBy("tenant_id", F.col("date").alias(DAY))
            .agg(F.max(F.struct("user_groups_count")).alias("quota")))


def subscription_months(subscriptions: DataFrame) -> DataFrame:
    """One billing row per (tenant, calendar month): the one with the latest ``month_dt``.

    Rows tied on ``month_dt`` resolve by the remaining fields, NULL lowest.
    """
    sub = F.struct("month_dt", F.col("mrr_usd").alias("current_mrr"), F.col("status").alias("subscription_status"),
                   F.col("plan_billing_cycle").alias("billing_cycle"))
    return (subscriptions.groupBy("tenant_id", month_start("month_dt").alias("month"))
            .agg(F.max(sub).alias("sub")))


def tenant_days(facts: FactTables, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Qualifying usage days in [first, last] with their usage, login and quota.

    Columns: tenant_id, date_id, usage (struct), logged_in (true or NULL), quota (struct or NULL).
    """
    pql = facts.pql.where(_between(DAY, first, last))
    days = usage_days(qualifying_rows(pql, facts.public_domains))
    logins = login_days(facts.activity.where(_between("day_date", first, last)))
    quotas = quota_days(facts.quotas.where(_between("date", first, last)))
    return (days.join(logins, ["tenant_id", DAY], "left")
            .join(quotas, ["tenant_id", DAY], "left"))


def _billing_in_range(facts: FactTables, first: dt.date | None, last: dt.date | None) -> DataFrame:
    # Billing rows can only match usage months in range; the bounds prune the scan.
    lo = None if first is None else first.replace(day=1)
    hi = None
    if last is not None:
        nxt = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        hi = nxt - dt.timedelta(days=1)
    return facts.subscriptions.where(_between("month_dt", lo, hi))


def _finish(rows: DataFrame, *extra: str) -> DataFrame:
    return rows.select(
        *extra,
        "tenant_id",
        "last_logged_in",
        *[F.col(f"usage.{c}").alias(c) for c in USAGE_FIELDS[:3]],
        F.col("sub.current_mrr").alias("current_mrr"),
        F.col("usage.current_plan").alias("current_plan"),
        F.col("sub.subscription_status").alias("subscription_status"),
        F.col("sub.billing_cycle").alias("billing_cycle"),
        F.col("usage.sso_configured").alias("sso_configured"),
        F.col("quota.user_groups_count").alias("user_groups_count"),
    )


def roll_up(days: DataFrame, billing: DataFrame) -> DataFrame:
    """Per-tenant latest state from day-grain and month-grain rows.

    ``days``: tenant_id, date_id, usage, logged_in, quota (as :func:`tenant_days`).
    ``billing``: tenant_id, month, sub (as :func:`subscription_months`).
    Billing counts only in months that hold one of the tenant's usage days.
    """
    quota_day = F.when(F.col("quota").isNotNull(), F.col(DAY))
    months = days.groupBy("tenant_id", month_start(DAY).alias("month")).agg(
        F.max(DAY).alias("usage_day"), F.max_by("usage", DAY).alias("usage"),
        F.max(F.when(F.col("logged_in"), F.col(DAY))).alias("last_logged_in"),
        F.max(quota_day).alias("quota_day"), F.max_by("quota", quota_day).alias("quota"))
    # Months meet their billing rows before the last step, so usage is read and rolled up once.
    return _finish(months.join(billing, ["tenant_id", "month"], "left").groupBy("tenant_id").agg(
        F.max_by("usage", "usage_day").alias("usage"), F.max("last_logged_in").alias("last_logged_in"),
        F.max_by("quota", "quota_day").alias("quota"), F.max_by("sub", "sub.month_dt").alias("sub")))


def history_snapshot(facts: FactTables, cutoff: dt.date | str | None = None) -> DataFrame:
    """Latest state of every qualifying tenant over all usage history (the backfill's input).

    With ``cutoff``, usage rows dated after it are ignored (a point-in-time
    snapshot); side tables still match only the remaining usage days and months.
    """
    last = None if cutoff is None else as_date(cutoff)
    return roll_up(tenant_days(facts, None, last), subscription_months(_billing_in_range(facts, None, last)))


def daily_snapshot_range(facts: FactTables, first_run: dt.date | str, last_run: dt.date | str) -> DataFrame:
    """The daily snapshot of every run date in [first_run, last_run], with a ``run_date`` column.

    Each run date sees only the usage day before it, that day's activity and
    quotas and billing rows of that day's month, exactly as if each day had
    been computed on its own; computing them together costs one pass.
    """
    first_day = as_date(first_run) - dt.timedelta(days=1)
    last_day = as_date(last_run) - dt.timedelta(days=1)
    days = tenant_days(facts, first_day, last_day).withColumn("month", month_start(DAY))
    billing = subscription_months(_billing_in_range(facts, first_day, last_day))
    rows = (days.join(billing, ["tenant_id", "month"], "left")
            .withColumn("run_date", F.date_add(DAY, 1))
            .withColumn("last_logged_in", F.when(F.col("logged_in"), F.col(DAY))))
    return _finish(rows, "run_date")


def daily_snapshot(facts: FactTables, run_date: dt.date | str) -> DataFrame:
    """Yesterday's state of every qualifying tenant with a usage row dated the day before ``run_date``."""
    return daily_snapshot_range(facts, run_date, run_date).select(*SNAPSHOT_COLUMNS)


def previous_day_usage(pql: DataFrame, run_date: dt.date | str) -> DataFrame:
    """All usage rows dated the day before ``run_date``, unchanged, repeats and NULL keys included."""
    return pql.where(F.col(DAY) == F.date_sub(F.lit(as_date(run_date)), 1))


def latest_usage(facts: FactTables) -> DataFrame:
    """Usage fields of each qualifying tenant on its latest usage day, NULLs kept."""
    days = usage_days(qualifying_rows(facts.pql, facts.public_domains))
    latest = days.groupBy("tenant_id").agg(F.max(DAY).alias("last_usage_date"),
                                           F.max_by("usage", DAY).alias("usage"))
    return latest.select("tenant_id", "last_usage_date", *[F.col(f"usage.{c}").alias(c) for c in USAGE_FIELDS])


def latest_subscription(facts: FactTables) -> DataFrame:
    """Billing values of the latest billing row in a month that also has qualifying usage."""
    q = qualifying_rows(facts.pql, facts.public_domains)
    months = q.select("tenant_id", month_start(DAY).alias("month")).distinct()
    best = (months.join(subscription_months(facts.subscriptions), ["tenant_id", "month"])
            .groupBy("tenant_id").agg(F.max_by("sub", "sub.month_dt").alias("sub")))
    return best.select("tenant_id", F.col("sub.month_dt").alias("subscription_month"),
                       *[F.col(f"sub.{c}").alias(c) for c in ("current_mrr", "subscription_status", "billing_cycle")])


def latest_quota(facts: FactTables) -> DataFrame:
    """User-group count from the latest quota row dated on one of the tenant's usage days."""
    q = qualifying_rows(facts.pql, facts.public_domains)
    days = q.select("tenant_id", DAY).distinct()
    matched = days.join(quota_days(facts.quotas), ["tenant_id", DAY])
    best = matched.groupBy("tenant_id").agg(F.max(DAY).alias("quota_date"), F.max_by("quota", DAY).alias("quota"))
    return best.select("tenant_id", "quota_date", F.col("quota.user_groups_count").alias("user_groups_count"))


def last_login_by_tenant(facts: FactTables) -> DataFrame:
    """Latest and number of login days per qualifying tenant, counting only days with a usage row."""
    q = qualifying_rows(facts.pql, facts.public_domains)
    days = q.select("tenant_id", DAY).distinct().join(login_days(facts.activity), ["tenant_id", DAY], "left")
    return days.groupBy("tenant_id").agg(
        F.max(F.when(F.col("logged_in"), F.col(DAY))).alias("last_logged_in"),
        F.count(F.when(F.col("logged_in"), F.lit(1))).alias("login_days"),
    )
