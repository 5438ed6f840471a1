"""End-to-end sync properties on the sf0.01 tables: rerun, resume, link appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrameWriter

from acctflow.operators import links
from acctflow.plans import jobs, sync
from acctflow.sources.tables import CrmTables, FactTables


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_daily_sync_rerun_changes_nothing(spark, sf001, work_dir):
    f, crm = FactTables.load(spark, sf001), CrmTables.load(spark, sf001)
    first = sync.daily_sync(spark, f, crm, jobs.RUN_DATE, f"{work_dir}/a")
    stored = crm.links.unionByName(first.links)
    again = sync.daily_sync(spark, f, crm.with_accounts(first.accounts, stored), jobs.RUN_DATE, f"{work_dir}/b")
    assert _rows(again.accounts) == _rows(first.accounts)
    assert again.links.count() == 0 and again.created.count() == 0
    assert first.created.count() > 0
    assert first.outbox.where("op = 'create'").groupBy().sum("n_rows").first()[0] == first.created.count()


def test_write_new_links_then_nothing_left(spark, sf001, work_dir):
    appended = jobs.write_new_links(spark, sf001, out_dir=work_dir)
    assert appended.count() > 0
    crm = CrmTables.load(spark, sf001)
    stored = spark.read.parquet(f"{work_dir}/account_links")
    keys = ["account_id", "object_type", "object_id"]
    assert stored.groupBy(*keys).count().where("count > 1").join(appended, keys, "left_semi").count() == 0
    left = links.relink_candidates(crm.accounts, stored, crm.companies, crm.contacts)
    assert left.count() == 0


def test_small_steps_give_the_same_accounts(spark, sf001, work_dir):
    f, crm = FactTables.load(spark, sf001), CrmTables.load(spark, sf001)
    first, last = dt.date(2024, 3, 1), dt.date(2024, 3, 5)
    stepped = sync.sync_days(spark, f, crm, first, last, f"{work_dir}/stepped", days_per_step=2)
    whole = sync.sync_days(spark, f, crm, first, last, f"{work_dir}/whole")
    assert _rows(stepped) == _rows(whole)


def test_a_replay_fills_gaps_and_goes_on_from_the_day_before(spark, sf0001, work_dir):
    f, crm = FactTables.load(spark, sf0001), CrmTables.load(spark, sf0001)
    day = lambda k: dt.date(2024, 3, k)
    for k in (1, 3):
        sync.daily_sync(spark, f, crm, day(k), f"{work_dir}/gap")
    sync.replay_daily_syncs(spark, f, crm, day(1), day(3), f"{work_dir}/gap")
    filled = sync.replay_daily_syncs(spark, f, crm, day(4), day(5), f"{work_dir}/gap")
    assert _rows(filled) == _rows(sync.replay_daily_syncs(spark, f, crm, day(1), day(5), f"{work_dir}/whole"))


def test_a_stopped_replay_changes_no_finished_day(spark, sf0001, work_dir, monkeypatch):
    """Stops the replay of a gap at each of its writes in turn, the log's included."""
    f, crm = FactTables.load(spark, sf0001), CrmTables.load(spark, sf0001)
    day = lambda k: dt.date(2024, 3, k)
    before = _rows(sync.daily_sync(spark, f, crm, day(3), work_dir).accounts)
    write, stopped = DataFrameWriter.parquet, 0
    for allowed in range(20):
        left = [allowed]

        def parquet(self, *args, **kwargs):
            if not left[0]:
                raise RuntimeError("stopped")
            left[0] -= 1
            return write(self, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
        try:
            sync.replay_daily_syncs(spark, f, crm, day(2), day(3), work_dir)
            break
        except RuntimeError:
            stopped += 1
        finally:
            monkeypatch.setattr(DataFrameWriter, "parquet", write)
        assert before and _rows(sync.daily_sync(spark, f, crm, day(3), work_dir).accounts) == before
    assert stopped > 5
    whole = sync.replay_daily_syncs(spark, f, crm, day(2), day(3), f"{work_dir}/whole")
    assert _rows(sync.daily_sync(spark, f, crm, day(3), work_dir).accounts) == _rows(whole)
