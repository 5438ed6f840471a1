"""Runnable jobs over a folder of tables: ``job(spark, root, ...) -> DataFrame``.

``root`` holds one parquet table per name (``facts_pql.parquet``, ...).  Jobs
that write tables take ``out_dir``; without it they write to a new folder
below the session's ``spark.checkpoint.dir`` (see :mod:`acctflow.session`).
Dates default to the values below, so every job runs without arguments; a
scheduler passes the real run date.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.functions.dates import as_date
from acctflow.functions.keys import DEFAULT_TENANT_PATTERN
from acctflow.operators import (batching, delivery, insights, lapse, links, merge, request_log, revenue, snapshot, tenants,
                                validate)
from acctflow.operators.engagement import rolling_users
from acctflow.plans import deliver, deliver_backfill as backfill_delivery, sql_source, sync
from acctflow.plans.engagement import update_sketches
from acctflow.session import new_work_dir
from acctflow.sources.schemas import KEY
from acctflow.sources.sinks import persist, write_table
from acctflow.sources.tables import CrmTables, FactTables, read_table

# Default parameters of the jobs when run without arguments.
RUN_DATE = dt.date(2024, 3, 10)
RANGE_FIRST, RANGE_LAST = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
CUTOFF = dt.date(2024, 3, 31)
RISK_CUTOFF = dt.date(2024, 6, 2)
RUN_TIMES = [dt.datetime(2024, 6, day, 12, tzinfo=dt.timezone.utc) for day in range(1, 31)]
SINCE = dt.datetime(2024, 6, 24, tzinfo=dt.timezone.utc)


def _facts(spark, root) -> FactTables:
    return FactTables.load(spark, root)


def _crm(spark, root) -> CrmTables:
    return CrmTables.load(spark, root)


def _out(spark, out_dir, name) -> str:
    return out_dir or new_work_dir(spark, name)


# --- tenant filters -------------------------------------------------------

def drop_default_tenants(spark: SparkSession, root: str, pattern: str = DEFAULT_TENANT_PATTERN) -> DataFrame:
    """Usage rows kept by the default-tenant rule (NULL keys and '%_default' keys dropped)."""
    return tenants.drop_default_tenants(read_table(spark, root, "facts_pql"), pattern=pattern)


def tenant_email_domains(spark: SparkSession, root: str) -> DataFrame:
    """E-mail domain of every tenant key and whether the public-domain list names it."""
    f = _facts(spark, root)
    return tenants.tenant_email_domains(f.pql, f.public_domains)


def public_email_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Tenants excluded as public e-mail sign-ups."""
    f = _facts(spark, root)
    return tenants.public_email_tenants(f.pql, f.public_domains)


def qualifying_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Tenants passing both snapshot filters, with usage counts and dates."""
    f = _facts(spark, root)
    return tenants.qualifying_tenants(f.pql, f.public_domains)


def previous_day_usage(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """Usage rows dated the day before the run date."""
    return snapshot.previous_day_usage(read_table(spark, root, "facts_pql"), run_date)


# --- snapshots ------------------------------------------------------------

def history_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every qualifying tenant over all usage history."""
    return snapshot.history_snapshot(_facts(spark, root))


def daily_snapshot(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """Yesterday's state of every qualifying tenant with a usage row yesterday."""
    return snapshot.daily_snapshot(_facts(spark, root), run_date)


def daily_snapshot_range(spark: SparkSession, root: str, first: dt.date | str = RANGE_FIRST,
                         last: dt.date | str = RANGE_LAST) -> DataFrame:
    """Daily snapshots of every run date in a range, stacked with a run_date column."""
    return snapshot.daily_snapshot_range(_facts(spark, root), first, last)


def snapshot_as_of(spark: SparkSession, root: str, cutoff: dt.date | str = CUTOFF) -> DataFrame:
    """History snapshot from usage rows dated on or before the cutoff."""
    return snapshot.history_snapshot(_facts(spark, root), cutoff)


def source_query(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """The daily snapshot as SQL text over the registered tables, run_date bound as a parameter."""
    return sql_source.run_snapshot_sql(spark, _facts(spark, root), run_date)


def latest_usage(spark: SparkSession, root: str) -> DataFrame:
    """Usage fields of each qualifying tenant on its latest usage day."""
    return snapshot.latest_usage(_facts(spark, root))


def latest_subscription(spark: SparkSession, root: str) -> DataFrame:
    """Billing values from the latest billing row in a month with usage."""
    return snapshot.latest_subscription(_facts(spark, root))


def latest_quota(spark: SparkSession, root: str) -> DataFrame:
    """User-group count from the latest quota row on a usage day."""
    return snapshot.latest_quota(_facts(spark, root))


def last_login_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Last login day and login day count per qualifying tenant."""
    return snapshot.last_login_by_tenant(_facts(spark, root))


# --- validation -----------------------------------------------------------

def conform_snapshot(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """Daily snapshot rows as typed account properties, with the login date's wire text."""
    return validate.conform_with_wire(snapshot.daily_snapshot(_facts(spark, root), run_date))


def _rejects_job(spark, snap, existing, out_dir, name) -> DataFrame:
    out = _out(spark, out_dir, name)
    return persist(validate.rejects(validate.check(validate.conform(snap), existing)), out)


def snapshot_rejects(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE,
                     out_dir: str | None = None) -> DataFrame:
    """Daily snapshot rows breaking the account schema; written as a table."""
    return _rejects_job(spark, snapshot.daily_snapshot(_facts(spark, root), run_date), None, out_dir,
                        "snapshot_rejects")


def backfill_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """History snapshot rows breaking the account schema or already holding an account; written as a table."""
    accounts = read_table(spark, root, "accounts")
    return _rejects_job(spark, snapshot.history_snapshot(_facts(spark, root)), accounts, out_dir,
                        "backfill_rejects")


def enum_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw fact values outside the closed option lists, counted per value."""
    f = _facts(spark, root)
    return validate.enum_violations(f.pql, f.subscriptions)


def facts_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULL keys, exact repeats and grain conflicts of the four fact tables."""
    return validate.facts_quality_report(spark, root)


# --- merge ----------------------------------------------------------------

def _daily_conformed(spark, root, run_date):
    return validate.conform(snapshot.daily_snapshot(_facts(spark, root), run_date))


def _daily_accepted(spark, root, run_date):
    return validate.accepted(validate.check(_daily_conformed(spark, root, run_date)))


def missing_accounts(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """Daily snapshot tenants without an account."""
    snap = snapshot.daily_snapshot(_facts(spark, root), run_date)
    return merge.missing_accounts(snap, read_table(spark, root, "accounts"))


def route_snapshot(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """Each daily snapshot tenant routed to create or update."""
    snap = snapshot.daily_snapshot(_facts(spark, root), run_date).select(KEY)
    return merge.route(snap, read_table(spark, root, "accounts"))


def create_accounts(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE,
                    out_dir: str | None = None) -> DataFrame:
    """Accounts created for accepted snapshot tenants without one; appended to an accounts copy."""
    accounts = read_table(spark, root, "accounts")
    created = merge.create_accounts(_daily_accepted(spark, root, run_date), accounts)
    out = _out(spark, out_dir, "create_accounts")
    created = persist(created, f"{out}/created")
    write_table(accounts.unionByName(created), f"{out}/accounts")
    return created


def patch_accounts(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """Existing accounts patched with the accepted snapshot's non-NULL values."""
    return merge.patch_accounts(_daily_accepted(spark, root, run_date), read_table(spark, root, "accounts"))


def untouched_accounts(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """Accounts the daily sync leaves alone."""
    snap = snapshot.daily_snapshot(_facts(spark, root), run_date)
    return merge.untouched_accounts(read_table(spark, root, "accounts"), snap)


def upsert_accounts(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """Accounts after merging the daily snapshot (creates and NULL-preserving patches)."""
    return merge.upsert_accounts(read_table(spark, root, "accounts"), _daily_conformed(spark, root, run_date))


def account_changes(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """Every stored property the daily upsert changes, old and new value as text."""
    before = read_table(spark, root, "accounts")
    after = merge.upsert_accounts(before, _daily_conformed(spark, root, run_date))
    return merge.account_changes(before, after)


def account_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per property, how many stored accounts differ from the latest facts."""
    hist = validate.conform(snapshot.history_snapshot(_facts(spark, root)))
    return merge.account_drift(read_table(spark, root, "accounts"), hist)


def accounts_without_usage(spark: SparkSession, root: str) -> DataFrame:
    """Stored accounts no snapshot can update, with the reason."""
    f = _facts(spark, root)
    return merge.accounts_without_usage(read_table(spark, root, "accounts"), f.pql, f.public_domains)


# --- request bodies and batches --------------------------------------------

def create_bodies(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """The create item of every snapshot tenant without an account."""
    conformed = _daily_conformed(spark, root, run_date)
    new = conformed.join(read_table(spark, root, "accounts").select(KEY), KEY, "left_anti")
    return batching.create_items(new)


def update_bodies(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """The sparse update item of every snapshot tenant with an account."""
    conformed = _daily_conformed(spark, root, run_date)
    existing = conformed.join(read_table(spark, root, "accounts").select(KEY), KEY, "left_semi")
    return batching.update_items(existing)


def chunk_snapshot(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE, buckets: int = 1,
                   size: int = batching.BATCH_LIMIT) -> DataFrame:
    """The daily snapshot cut into disjoint batches of at most 100 rows."""
    snap = snapshot.daily_snapshot(_facts(spark, root), run_date).select(KEY)
    return batching.chunk(snap, size=size, buckets=buckets).select(KEY, "batch_id", "batch_rows")


def outbox_batches(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE,
                   out_dir: str | None = None) -> DataFrame:
    """Create, update and link bodies of the daily sync, at most 100 items each.

    Rows that break the account schema are not sent but written as ``rejects``.
    """
    crm, out = _crm(spark, root), _out(spark, out_dir, "outbox_batches")
    staged = sync.stage(spark, snapshot.daily_snapshot(_facts(spark, root), run_date), crm.accounts, out)
    rows = validate.accepted(staged)
    created, updated = (rows.where(F.col("op") == op) for op in (merge.CREATE, merge.UPDATE))
    created = created.withColumn("account_id", merge.new_account_id(KEY))
    items = batching.sync_items(created, updated, links.link_accounts(created, crm.companies, crm.contacts))
    return persist(batching.outbox(items, as_date(run_date).isoformat()).drop("run_tag"), f"{out}/outbox")


def deliver_batches(spark: SparkSession, root: str, sender=delivery.dry_run_sender,
                    out_dir: str | None = None) -> DataFrame:
    """Send link bodies for all stored accounts through ``sender`` and return the reply log."""
    crm = _crm(spark, root)
    items = batching.link_items(links.link_accounts(crm.accounts, crm.companies, crm.contacts))
    out = _out(spark, out_dir, "deliver_batches")
    bodies = persist(batching.outbox(items, "relink").drop("run_tag"), f"{out}/outbox")
    return delivery.deliver(bodies, sender, log_dir=f"{out}/responses")


# --- links ----------------------------------------------------------------

def one_company_per_tenant(spark: SparkSession, root: str) -> DataFrame:
    """One chosen company per tenant key."""
    per = links.one_object_per_tenant(read_table(spark, root, "companies"), links.COMPANY)
    return per.select("tenant", F.col("n_objects").alias("n_companies"), F.col("object_id").alias("company_id"))


def one_contact_per_tenant(spark: SparkSession, root: str) -> DataFrame:
    """One chosen contact per tenant key."""
    per = links.one_object_per_tenant(read_table(spark, root, "contacts"), links.CONTACT)
    return per.select("cloud_tenant", F.col("n_objects").alias("n_contacts"), F.col("object_id").alias("contact_id"))


def tenant_object_lookup(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """All companies and contacts matching a tenant about to get an account."""
    crm = _crm(spark, root)
    keys = merge.missing_accounts(snapshot.daily_snapshot(_facts(spark, root), run_date), crm.accounts)
    return links.tenant_object_lookup(keys, crm.companies, crm.contacts)


def _created_links(spark, root, run_date, spec):
    crm = _crm(spark, root)
    created = merge.create_accounts(_daily_accepted(spark, root, run_date), crm.accounts)
    objects = crm.companies if spec is links.COMPANY else crm.contacts
    return links.links_for(created, objects, spec)


def company_links(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """Company links of the accounts the daily sync creates."""
    return _created_links(spark, root, run_date, links.COMPANY)


def contact_links(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE) -> DataFrame:
    """Contact links of the accounts the daily sync creates."""
    return _created_links(spark, root, run_date, links.CONTACT)


def link_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Company and contact links for all stored accounts, ignoring stored links."""
    crm = _crm(spark, root)
    return links.link_accounts(crm.accounts, crm.companies, crm.contacts)


def relink_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Accounts lacking a link of a type although a matching object exists."""
    crm = _crm(spark, root)
    return links.relink_candidates(crm.accounts, crm.links, crm.companies, crm.contacts).drop("object_id")


def write_new_links(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append the links of relink candidates to a copy of the stored links; returns the appended rows."""
    crm = _crm(spark, root)
    cand = links.relink_candidates(crm.accounts, crm.links, crm.companies, crm.contacts)
    rows = links.new_links(links.links_of_candidates(cand), crm.links)
    out = _out(spark, out_dir, "write_new_links")
    appended = persist(rows, f"{out}/appended")
    write_table(crm.links.unionByName(appended), f"{out}/account_links")
    return appended


def lookup_limit(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The capped lookup: first n matches by id per batch of 100 accounts and object type."""
    crm = _crm(spark, root)
    return links.lookup_limit(crm.accounts, crm.companies, crm.contacts, n=n)


def ambiguous_tenant_matches(spark: SparkSession, root: str) -> DataFrame:
    """Tenant keys held by several companies or several contacts."""
    return links.ambiguous_tenant_matches(read_table(spark, root, "companies"), read_table(spark, root, "contacts"))


def near_miss_tenant_keys(spark: SparkSession, root: str) -> DataFrame:
    """Companies and contacts whose key misses an account key only by quotes, blanks or case."""
    crm = _crm(spark, root)
    return links.near_miss_tenant_keys(crm.accounts, crm.companies, crm.contacts)


def account_link_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored links that no longer hold: object or account gone, key changed, or odd association type."""
    crm = _crm(spark, root)
    return links.link_drift(crm.links, crm.accounts, crm.companies, crm.contacts)


# --- request log ----------------------------------------------------------

def missing_keys_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Tenant keys failed update replies report as missing."""
    return delivery.missing_keys_from_responses(read_table(spark, root, "responses"))


def delivery_status(spark: SparkSession, root: str) -> DataFrame:
    """Per run date and op: batches sent, retried, succeeded and failing."""
    return delivery.delivery_status(read_table(spark, root, "responses"))


def batches_to_retry(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose latest attempt failed."""
    return delivery.batches_to_retry(read_table(spark, root, "responses"))


def _log(spark, root):
    return read_table(spark, root, "requests"), read_table(spark, root, "responses")


def accounts_after_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The accounts table brought up to date with the batches the CRM confirmed."""
    return request_log.accounts_after_delivery(read_table(spark, root, "accounts"), *_log(spark, root))


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every account, with the times between which the CRM held it."""
    return request_log.account_history(read_table(spark, root, "accounts"), *_log(spark, root))


def resume_delivery(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Items still to be sent after a delivery that stopped; also written as new request batches, ready to send."""
    out = _out(spark, out_dir, "resume_delivery")
    items = persist(request_log.unsent_items(*_log(spark, root)), f"{out}/items")
    write_table(batching.outbox(items.select("op", "item"), f"resume-{uuid.uuid4().hex[:12]}", stable_input=True)
                .drop("run_tag"), f"{out}/requests")
    return items


# --- end-to-end -----------------------------------------------------------

def daily_sync(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE,
               out_dir: str | None = None) -> DataFrame:
    """Daily entry point: the accounts table after upserting yesterday's snapshot."""
    out = _out(spark, out_dir, "daily_sync")
    return sync.daily_sync(spark, _facts(spark, root), _crm(spark, root), run_date, out).accounts


def incremental_sync(spark: SparkSession, root: str, since: dt.datetime = SINCE, out_dir: str | None = None) -> DataFrame:
    """The accounts table after syncing only tenants with facts loaded at or after ``since``."""
    out = _out(spark, out_dir, "incremental_sync")
    return sync.incremental_sync(spark, _facts(spark, root), _crm(spark, root), since, out).accounts


def scheduled_sync(spark: SparkSession, root: str, run_times: list[dt.datetime] | None = None, out_dir: str | None = None) -> DataFrame:
    """The accounts after syncs at ``run_times``, each of which takes up all facts loaded since the one before."""
    return sync.scheduled_sync(spark, _facts(spark, root), _crm(spark, root), run_times or RUN_TIMES, _out(spark, out_dir, "scheduled_sync"))


def deliver_daily_sync(spark: SparkSession, root: str, sender: delivery.Sender, run_date: dt.date | str = RUN_DATE,
                       out_dir: str | None = None) -> DataFrame:
    """Send the daily snapshot's creates, updates and links to the CRM; the items that succeeded."""
    out = _out(spark, out_dir, "deliver_daily_sync")
    return deliver.deliver_sync(spark, snapshot.daily_snapshot(_facts(spark, root), run_date), _crm(spark, root), sender, out)


def deliver_backfill(spark: SparkSession, root: str, sender: delivery.Sender, out_dir: str | None = None) -> DataFrame:
    """Create and link every tenant of the history snapshot in the CRM; continues a delivery that stopped in ``out_dir``."""
    out = _out(spark, out_dir, "deliver_backfill")
    return backfill_delivery.deliver_backfill(spark, snapshot.history_snapshot(_facts(spark, root)), _crm(spark, root), sender, out)


def backfill_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Backfill entry point: the accounts created (and linked) for the history snapshot."""
    out = _out(spark, out_dir, "backfill_load")
    return sync.backfill_load(spark, _facts(spark, root), _crm(spark, root), out).created


def backfill_resume(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Finish a backfill that stopped: the accounts created for tenants that ``accounts`` still lacks."""
    out = _out(spark, out_dir, "backfill_resume")
    return sync.backfill_resume(spark, _facts(spark, root), _crm(spark, root), out).created


def daily_sync_replay(spark: SparkSession, root: str, first: dt.date | str = RANGE_FIRST,
                      last: dt.date | str = RANGE_LAST, out_dir: str | None = None) -> DataFrame:
    """Apply the daily sync for each run date in a range; accounts after the last day."""
    out = _out(spark, out_dir, "daily_sync_replay")
    return sync.replay_daily_syncs(spark, _facts(spark, root), _crm(spark, root), first, last, out)


def catch_up_plan(spark: SparkSession, root: str, first: dt.date | str = RANGE_FIRST,
                  last: dt.date | str = RANGE_LAST) -> DataFrame:
    """What each day of a catch-up would do: snapshot rows, rejected, created, updated, accounts after."""
    return sync.catch_up_plan(_facts(spark, root), read_table(spark, root, "accounts"), first, last)


def sync_summary(spark: SparkSession, root: str, run_date: dt.date | str = RUN_DATE,
                 out_dir: str | None = None) -> DataFrame:
    """One-row account of a daily sync run."""
    crm = _crm(spark, root)
    out = _out(spark, out_dir, "sync_summary")
    staged = sync.stage(spark, snapshot.daily_snapshot(_facts(spark, root), run_date), crm.accounts, out)
    return sync.sync_summary(staged, crm.accounts, crm.companies, crm.contacts, run_date)


# --- analytics ------------------------------------------------------------

def plan_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Plan changes between consecutive usage days with one known plan."""
    f = _facts(spark, root)
    return insights.plan_transitions(f.pql, f.public_domains)


def mrr_movements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue bridge: new, reactivated, expanded, reduced and lost revenue between months."""
    return revenue.mrr_movements(read_table(spark, root, "facts_subscription_monthly"))


def subscription_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of paying tenants still paying after each further month, by the plan they started on."""
    return revenue.subscription_survival(read_table(spark, root, "facts_subscription_monthly"), read_table(spark, root, "facts_pql"))


def rolling_active_users(spark: SparkSession, root: str, days: int = 28, out_dir: str | None = None) -> DataFrame:
    """Active users of each tenant in the ``days`` days up to each day; sketches in ``out_dir`` take up newly loaded activity."""
    sketches = update_sketches(spark, read_table(spark, root, "facts_activity"), _out(spark, out_dir, "rolling_active_users"))
    return rolling_users(sketches, days)


def lapse_risk(spark: SparkSession, root: str, cutoff: dt.date | str = RISK_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """The chance that each tenant in use on ``cutoff`` has no usage in the 28 days after it, learnt from earlier dates."""
    observed = lapse.observations(read_table(spark, root, "facts_pql"), read_table(spark, root, "facts_activity"), as_date(cutoff))
    return lapse.lapse_risk(persist(observed, f"{_out(spark, out_dir, 'lapse_risk')}/observations"))


def mrr_by_plan_status(spark: SparkSession, root: str) -> DataFrame:
    """Current MRR by plan and subscription status over the history snapshot."""
    return insights.mrr_by_plan_status(snapshot.history_snapshot(_facts(spark, root)))


def mrr_quantiles_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current MRR per plan."""
    return insights.mrr_quantiles_by_plan(snapshot.history_snapshot(_facts(spark, root)))


def tenants_by_plan_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct qualifying tenants per usage day and plan."""
    f = _facts(spark, root)
    return insights.tenants_by_plan_day(f.pql, f.public_domains)


def stale_mrr_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Tenants whose MRR comes from an older month than their latest usage."""
    f = _facts(spark, root)
    return insights.stale_mrr_tenants(snapshot.latest_usage(f), snapshot.latest_subscription(f))


def conflicting_usage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Tenant days whose usage rows disagree."""
    return insights.conflicting_usage_rows(read_table(spark, root, "facts_pql"))


def late_usage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Usage rows loaded too late for the next day's run."""
    return insights.late_usage_rows(read_table(spark, root, "facts_pql"))


def invisible_activity(spark: SparkSession, root: str) -> DataFrame:
    """Activity on tenant days without a usage row."""
    f = _facts(spark, root)
    return insights.invisible_activity(f.pql, f.activity)


def activity_join_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the same-day activity join per qualifying tenant."""
    f = _facts(spark, root)
    return insights.activity_join_rows(f.pql, f.activity, f.public_domains)


def approx_active_tenants_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active tenants per activity day."""
    return insights.approx_active_tenants_by_day(read_table(spark, root, "facts_activity"))


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users per tenant and month."""
    return insights.monthly_active_users(read_table(spark, root, "facts_activity"))


def approx_top_tenants_by_activity(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k tenants with the most activity rows."""
    return insights.top_tenants_by_activity(read_table(spark, root, "facts_activity"), k)


__all__ = [name for name in dir() if not name.startswith("_") and callable(globals()[name])
           and getattr(globals()[name], "__module__", "") == __name__]
