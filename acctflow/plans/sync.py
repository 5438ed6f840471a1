"""The sync jobs: daily upsert, replay of missed days, backfill.

Each job reads the fact tables and the CRM state, and writes into an output
folder it is given:

* ``staged``   the checked snapshot rows (written once, read by every later step)
* ``rejects``  rows breaking the account schema (never sent)
* ``accounts`` the next accounts table, partitioned by ``op`` (create / update / keep)
* ``links``    links of the accounts created in this run, minus links already stored
* ``outbox``   create, update and link request bodies of at most 100 items

Daily jobs partition every table by ``run_date`` and write each attempt into a
folder of its own, which a log names once all its tables are there
(:mod:`acctflow.plans.run_log`).  So a run that stops changes nothing that
finished days return; it is repeated by running it again.  A rerun for the same
day on its own output changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctflow.functions.dates import as_date
from acctflow.operators import batching, links as links_ops, merge, validate
from acctflow.operators.snapshot import daily_snapshot_range, history_snapshot
from acctflow.plans.run_log import RunLog
from acctflow.sources.schemas import (
    ACCOUNT_COLUMNS,
    ACCOUNT_LINKS,
    ACCOUNTS,
    KEY,
    OUTBOX,
    PROPERTY_COLUMNS,
    REJECTS,
    VALUE_COLUMNS,
)
from acctflow.sources.sinks import persist, read_written, write_table
from acctflow.sources.tables import CrmTables, FactTables


@dataclass(frozen=True)
class SyncRun:
    """Where a run wrote its outputs, with readers for them.

    ``run_date`` selects one day of a daily run (tables partitioned by
    ``run_date``); the backfill writes unpartitioned tables and has none.
    """

    spark: SparkSession
    out_dir: str
    run_date: dt.date | None = None

    def _read(self, name, schema=None):
        if self.run_date is None:
            return read_written(self.spark, f"{self.out_dir}/{name}", schema)
        if schema is not None:
            schema = T.StructType(list(schema.fields) + [T.StructField("run_date", T.DateType())])
        df = read_written(self.spark, f"{self.out_dir}/{name}", schema)
        df = df.where(F.col("run_date") == F.lit(self.run_date))
        return df.drop("run_date") if schema is not None else df

    def _accounts(self):
        schema = T.StructType(list(ACCOUNTS.fields) + [T.StructField("op", T.StringType())])
        if self.run_date is None:
            return read_written(self.spark, f"{self.out_dir}/accounts", schema)
        return read_written(self.spark, f"{self.out_dir}/accounts/run_date={self.run_date.isoformat()}", schema)

    @property
    def accounts(self) -> DataFrame:
        return self._accounts().select(*ACCOUNT_COLUMNS)

    @property
    def created(self) -> DataFrame:
        return self._accounts().where(F.col("op") == merge.CREATE).select(*ACCOUNT_COLUMNS)

    @property
    def updated(self) -> DataFrame:
        return self._accounts().where(F.col("op") == merge.UPDATE).select(*ACCOUNT_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        return self._read("rejects", REJECTS)

    @property
    def links(self) -> DataFrame:
        return self._read("links", ACCOUNT_LINKS)

    @property
    def outbox(self) -> DataFrame:
        return self._read("outbox", OUTBOX)

    @property
    def staged(self) -> DataFrame:
        return self._read("staged")


def stage(spark: SparkSession, snapshot: DataFrame, accounts: DataFrame, out_dir: str,
          existing_is_reject: bool = False) -> DataFrame:
    """Conform, check and route snapshot rows; write them once to ``out_dir/staged``.

    With ``existing_is_reject`` (the backfill) a tenant that already has an
    account breaks the unique rule instead of being routed to an update.
    """
    conformed = validate.conform(snapshot)
    checked = validate.check(conformed, accounts if existing_is_reject else None)
    routed = merge.route(checked, accounts)
    staged = persist(routed, f"{out_dir}/staged")
    write_table(validate.rejects(staged), f"{out_dir}/rejects")
    return staged


def backfill_load(spark: SparkSession, facts: FactTables, crm: CrmTables, out_dir: str,
                  run_tag: str | None = None) -> SyncRun:
    """Create and link an account for every qualifying tenant of the history snapshot; never update.

    Tenants that already have an account are rejects of the unique rule, so
    running the backfill again, or after it stopped part way, creates only
    the accounts still missing.  Batch ids start with ``run_tag``, by default
    a new one for each run: a sender may use them to tell repeated requests.
    """
    run_tag = run_tag or f"backfill-{uuid.uuid4().hex[:12]}"
    staged = stage(spark, history_snapshot(facts), crm.accounts, out_dir, existing_is_reject=True)
    ok = validate.accepted(staged).where(F.col("op") == merge.CREATE).drop("op")
    write_table(merge.merge_accounts(crm.accounts, ok), f"{out_dir}/accounts", partition_by=["op"])
    run = SyncRun(spark, out_dir)
    fresh = links_ops.link_accounts(run.created, crm.companies, crm.contacts)
    write_table(links_ops.new_links(fresh, crm.links).select(*links_ops.LINK_COLUMNS), f"{out_dir}/links")
    items = batching.sync_items(run.created, None, run.links)
    write_table(batching.outbox(items, run_tag, stable_input=True).drop("run_tag"), f"{out_dir}/outbox")
    return run


def backfill_resume(spark: SparkSession, facts: FactTables, crm: CrmTables, out_dir: str,
                    run_tag: str | None = None) -> SyncRun:
    """Finish a backfill that stopped part way, given the accounts and links it left.

    Creates exactly the history tenants that pass the schema checks and still
    have no account, links only those, and writes request batches only for
    them; together with the accounts from before the stop this equals one
    unbroken backfill.
    """
    return backfill_load(spark, facts, crm, out_dir, run_tag)


def incremental_sync(spark: SparkSession, facts: FactTables, crm: CrmTables, since: dt.datetime,
                     out_dir: str) -> SyncRun:
    """Upsert the history snapshot of tenants with usage or activity loaded at or after ``since``.

    Late rows thereby reach their accounts, whatever day they describe.
    ``out_dir/next_since`` records the latest load time read, from which the
    next run starts; rows loaded at that very time are read again, which
    changes nothing.
    """
    arrived = persist(_arrived(facts, since), f"{out_dir}/arrived")
    run = _merge_changed(spark, facts, crm, arrived, out_dir)
    write_table(arrived.agg(F.coalesce(F.max("loaded_at"), F.lit(since)).alias("since")), f"{out_dir}/next_since")
    return run


def _arrived(facts: FactTables, since: dt.datetime | None) -> DataFrame:
    """Tenants with usage or activity loaded at or after ``since``, each with its latest load time."""
    loads = [t.select(KEY, "loaded_at") for t in (facts.pql, facts.activity)]
    rows = loads[0].unionByName(loads[1])
    return (rows if since is None else rows.where(F.col("loaded_at") >= F.lit(since))).groupBy(KEY).agg(F.max("loaded_at").alias("loaded_at"))


def _merge_changed(spark: SparkSession, facts: FactTables, crm: CrmTables, changed: DataFrame, out_dir: str) -> SyncRun:
    """Merge the history snapshot of the tenants in ``changed`` and link the accounts that creates."""
    of_changed = {name: getattr(facts, name).join(changed, KEY, "left_semi") for name in ("pql", "activity", "subscriptions", "quotas")}
    staged = stage(spark, history_snapshot(replace(facts, **of_changed)), crm.accounts, out_dir)
    write_table(merge.merge_accounts(crm.accounts, validate.accepted(staged)), f"{out_dir}/accounts", partition_by=["op"])
    run = SyncRun(spark, out_dir)
    fresh = links_ops.link_accounts(run.created, crm.companies, crm.contacts)
    write_table(links_ops.new_links(fresh, crm.links).select(*links_ops.LINK_COLUMNS), f"{out_dir}/links")
    return run


def scheduled_sync(spark: SparkSession, facts: FactTables, crm: CrmTables, run_times: list[dt.datetime],
                   state_dir: str) -> DataFrame:
    """Run the sync at each of ``run_times``, every run taking up the facts loaded since the run before.

    A run sees the usage and activity rows loaded before its time and merges the
    tenants that have one loaded since the run before, so each row is new to
    exactly one run, however late it comes.  The first run starts from
    ``crm.accounts``, each later one from the accounts of the one before.  The log
    in ``state_dir`` tells how far the runs came: times up to its latest are
    done, also if they come from an earlier call.  A run that stops changes nothing and is repeated.

    Returns the accounts after the last run, with ``last_run``, the time of the
    last run that merged the tenant.
    """
    log = RunLog(spark, state_dir)
    done = log.finished()
    before = max(done, default=None)
    never = F.lit(None).cast("timestamp").alias("last_run")
    accounts = crm.accounts.select(*ACCOUNT_COLUMNS, never) if before is None else read_written(spark, f"{done[before].folder}/state")
    for now in sorted(t.astimezone().replace(tzinfo=None) if t.tzinfo else t for t in run_times):
        if before is not None and now <= before:
            continue
        seen = replace(facts, **{name: getattr(facts, name).where(F.col("loaded_at") < F.lit(now)) for name in ("pql", "activity")})
        folder = log.new_folder()
        changed = persist(_arrived(seen, before), f"{folder}/arrived")
        run = _merge_changed(spark, seen, crm.with_accounts(accounts), changed, folder)
        merged = run.staged.where(F.size(validate.VIOLATION) == 0).select(KEY, F.lit(now).alias("now"))
        after = (run.accounts.join(accounts.select("account_id", "last_run"), "account_id", "left").join(merged, KEY, "left")
                 .select(*ACCOUNT_COLUMNS, F.coalesce("now", "last_run").alias("last_run")))
        accounts = persist(after, f"{folder}/state")
        log.finish([now], folder)
        before = now
    return accounts


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def route_days(facts: FactTables, accounts: DataFrame, days: list[dt.date]) -> DataFrame:
    """Checked snapshot rows of several run dates with ``op``, as applying the days in order routes them.

    A tenant without an account is created on its first run date with an
    accepted row and updated on later ones; tenants with an account are
    updated.  Nothing is written.
    """
    rows = daily_snapshot_range(facts, days[0], days[-1])
    checked = validate.check(validate.conform(rows), per=("run_date",))
    keys = accounts.select(F.col(KEY).alias("_key"), F.lit(True).alias("_had_account")).distinct()
    ok = F.size(validate.VIOLATION) == 0
    first_ok = F.min(F.when(ok, F.col("run_date"))).over(Window.partitionBy(KEY))
    return (checked.join(keys, checked[KEY] == keys["_key"], "left")
            .withColumn("op", F.when(F.col("_had_account"), F.lit(merge.UPDATE))
                        .when(F.col("run_date") == first_ok, F.lit(merge.CREATE))
                        .otherwise(F.lit(merge.UPDATE)))
            .drop("_key", "_had_account"))


def catch_up_plan(facts: FactTables, accounts: DataFrame, first_run: dt.date | str,
                  last_run: dt.date | str) -> DataFrame:
    """Per run date of a catch-up: snapshot rows, rejected, created, updated and accounts after the day."""
    days = _days(as_date(first_run), as_date(last_run))
    if not days:
        raise ValueError("the range is empty: first_run is after last_run")
    routed = route_days(facts, accounts, days)
    ok = F.size(validate.VIOLATION) == 0
    per_day = routed.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        F.count(F.when(ok & (F.col("op") == merge.CREATE), F.lit(1))).alias("created"),
        F.count(F.when(ok & (F.col("op") == merge.UPDATE), F.lit(1))).alias("updated"))
    stored = accounts.agg(F.count(F.lit(1))).scalar()
    # Each created account counts toward every day from its creation on.
    alive = (routed.where(ok & (F.col("op") == merge.CREATE))
             .select(F.explode(F.sequence(F.col("run_date"), F.lit(days[-1]))).alias("run_date"))
             .groupBy("run_date").agg(F.count(F.lit(1)).alias("_created_so_far")))
    every = accounts.sparkSession.range(1).select(F.explode(F.sequence(F.lit(days[0]), F.lit(days[-1]))).alias("run_date"))
    counted = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("snapshot_rows", "rejected", "created", "updated")]
    return every.join(per_day, "run_date", "left").join(alive, "run_date", "left").select(
        "run_date", *counted,
        (stored + F.coalesce(F.col("_created_so_far"), F.lit(0))).alias("accounts_after"))


def stage_days(spark: SparkSession, facts: FactTables, crm: CrmTables, days: list[dt.date],
               out_dir: str) -> DataFrame:
    """Route several run dates in one pass (:func:`route_days`); write staged rows, rejects, links and outbox.

    Returns the staged rows read back.
    """
    by_day = ["run_date"]
    ok = F.size(validate.VIOLATION) == 0
    routed = route_days(facts, crm.accounts, days)
    staged = persist(routed, f"{out_dir}/staged", by_day)
    reject_rows = (staged.select("run_date", KEY, F.explode(validate.VIOLATION).alias("v"))
                   .select(KEY, "v.column_name", "v.rule", "v.value", "run_date"))
    write_table(reject_rows, f"{out_dir}/rejects", by_day)
    accepted = staged.where(ok)
    created = accepted.where(F.col("op") == merge.CREATE).select(
        "run_date", merge.new_account_id(KEY).alias("account_id"), KEY)
    fresh = links_ops.link_accounts(created, crm.companies, crm.contacts)
    day_of = created.select(F.col("account_id").alias("_acc"), "run_date")
    new = (links_ops.new_links(fresh, crm.links).join(day_of, F.col("account_id") == F.col("_acc"))
           .select(*links_ops.LINK_COLUMNS, "run_date"))
    links_written = persist(new, f"{out_dir}/links", by_day)
    tag = F.col("run_date").cast("string").alias("run_tag")
    creates = accepted.where(F.col("op") == merge.CREATE).select(
        merge.new_account_id(KEY).alias("account_id"), *PROPERTY_COLUMNS, tag)
    updates = accepted.where(F.col("op") == merge.UPDATE).select(*PROPERTY_COLUMNS, tag)
    items = batching.sync_items(creates, updates, links_written.select(*links_ops.LINK_COLUMNS, tag))
    write_table(batching.outbox(items, stable_input=True).withColumn("run_date", F.to_date("run_tag")).drop("run_tag"),
                f"{out_dir}/outbox", by_day)
    return staged


def accounts_by_day(accounts: DataFrame, accepted: DataFrame, days: list[dt.date]) -> DataFrame:
    """The accounts table after each of ``days`` (contiguous), with ``run_date`` and ``op``.

    Applying days one after another gives, for each account and day, every
    property's latest non-NULL accepted value up to that day, else its stored
    value; the SSO flag is never NULL, so its latest value wins.  That makes
    each day computable on its own: stored accounts and tenants created in
    the range are spread over the days (from their creation day on), joined
    to that day's accepted row, and carried forward with a window over each
    account's days -- at most one row per day, so no group grows with the data.
    """
    first, last = days[0], days[-1]
    created_on = (accepted.where(F.col("op") == merge.CREATE)
                  .select(F.col(KEY).alias("_new_key"), F.col("run_date").alias("_created_on")))
    stored = accounts.select(*ACCOUNT_COLUMNS)
    keys = (stored.join(created_on, stored[KEY] == created_on["_new_key"], "full_outer")
            .withColumn(KEY, F.coalesce(F.col(KEY), F.col("_new_key")))
            .withColumn("account_id", F.coalesce(F.col("account_id"), merge.new_account_id("_new_key")))
            .drop("_new_key"))
    grid = (keys.withColumn("run_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
            .where(F.col("_created_on").isNull() | (F.col("run_date") >= F.col("_created_on"))))
    rows = accepted.select("run_date", KEY, *[F.col(c).alias(f"_new_{c}") for c in VALUE_COLUMNS],
                           F.lit(True).alias("_touched"))
    joined = grid.join(rows, [KEY, "run_date"], "left")
    so_far = Window.partitionBy("account_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    op = (F.when(F.col("run_date") == F.col("_created_on"), F.lit(merge.CREATE))
          .when(F.col("_touched"), F.lit(merge.UPDATE)).otherwise(F.lit(merge.KEEP)))
    return joined.select(
        "account_id", KEY,
        *[F.coalesce(F.last(f"_new_{c}", ignorenulls=True).over(so_far), F.col(c)).alias(c) for c in VALUE_COLUMNS],
        op.alias("op"), "run_date",
    )


def sync_days(spark: SparkSession, facts: FactTables, crm: CrmTables, first_run: dt.date | str,
              last_run: dt.date | str, state_dir: str, days_per_step: int = 16) -> DataFrame:
    """Apply the daily sync for each run date in order, from the first one that is not finished.

    A day is finished if the log in ``state_dir`` names it and the day before it
    was not done anew since.  Each day builds on the accounts of the one
    before, so every day after a gap is done again.  If the day before
    ``first_run`` is in the log too, the range goes on from its accounts, else
    from ``crm.accounts``.

    Pending days are processed in steps of ``days_per_step``.  Each step writes
    the staged rows, rejects, links and outbox of its days in one pass, the
    accounts after each of its days in one more, and then logs its days.  A stop
    loses at most the step in which it falls, and until then every day returns
    what it did before.  Returns the accounts after the last day.
    """
    first, last = as_date(first_run), as_date(last_run)
    log = RunLog(spark, state_dir)
    done = log.finished()
    before = first - dt.timedelta(days=1)
    pending = _days(first, last)
    while pending and pending[0] in done and (before not in done or done[pending[0]].at >= done[before].at):
        before = pending.pop(0)
    accounts = SyncRun(spark, done[before].folder, before).accounts if before in done else crm.accounts
    for i in range(0, len(pending), max(1, days_per_step)):
        step, folder = pending[i:i + max(1, days_per_step)], log.new_folder()
        staged = stage_days(spark, facts, crm.with_accounts(accounts), step, folder)
        write_table(accounts_by_day(accounts, validate.accepted(staged), step), f"{folder}/accounts", ["run_date"])
        log.finish(step, folder)
        accounts = SyncRun(spark, folder, step[-1]).accounts
    return accounts


def daily_sync(spark: SparkSession, facts: FactTables, crm: CrmTables, run_date: dt.date | str,
               out_dir: str) -> SyncRun:
    """Upsert yesterday's snapshot into accounts and link only the accounts it creates."""
    day = as_date(run_date)
    sync_days(spark, facts, crm, day, day, out_dir)
    return SyncRun(spark, RunLog(spark, out_dir).finished()[day].folder, day)


def replay_daily_syncs(spark: SparkSession, facts: FactTables, crm: CrmTables, first_run: dt.date | str,
                       last_run: dt.date | str, state_dir: str) -> DataFrame:
    """Catch up after missed days: the daily sync of every run date in the range, oldest first."""
    return sync_days(spark, facts, crm, first_run, last_run, state_dir)


def sync_summary(staged: DataFrame, accounts: DataFrame, companies: DataFrame, contacts: DataFrame,
                 run_date: dt.date | str) -> DataFrame:
    """One row: snapshot size, rejected, created, updated, untouched accounts and links of created accounts."""
    ok = F.size(validate.VIOLATION) == 0
    counts = staged.agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        F.count(F.when(ok & (F.col("op") == merge.CREATE), F.lit(1))).alias("created"),
        F.count(F.when(ok & (F.col("op") == merge.UPDATE), F.lit(1))).alias("updated"),
    )
    untouched = merge.untouched_accounts(accounts, staged).agg(F.count(F.lit(1)).alias("untouched"))
    new_accounts = staged.where(ok & (F.col("op") == merge.CREATE)).select(
        merge.new_account_id(KEY).alias("account_id"), KEY)
    lk = links_ops.link_accounts(new_accounts, companies, contacts).agg(
        F.count(F.when(F.col("object_type") == links_ops.COMPANY.object_type, F.lit(1))).alias("company_links"),
        F.count(F.when(F.col("object_type") == links_ops.CONTACT.object_type, F.lit(1))).alias("contact_links"),
    )
    names = ["snapshot_rows", "rejected", "created", "updated", "untouched", "company_links", "contact_links"]
    # Three single-row aggregates, stacked and folded into one row.
    parts = [counts, untouched, lk]
    stacked = None
    for p in parts:
        filled = p.select(*[(F.col(n) if n in p.columns else F.lit(None).cast("long")).alias(n) for n in names])
        stacked = filled if stacked is None else stacked.unionByName(filled)
    return stacked.agg(*[F.max(n).cast("long").alias(n) for n in names]).select(
        F.lit(as_date(run_date)).alias("run_date"), *names)
