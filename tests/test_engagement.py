"""Rolling active users against exact counts, and their update by newly loaded rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from acctflow.operators.engagement import daily_sketches, rolling_users
from acctflow.plans.engagement import update_sketches
from acctflow.sources.tables import read_table


def _exact(rows, days):
    users = defaultdict(set)
    for r in rows:
        for k in range(days):
            users[r.tenant_id, r.day_date + dt.timedelta(days=k)].add(r.user_id)
    last = max(r.day_date for r in rows)
    return {at: len(u) for at, u in users.items() if at[1] <= last}


def _close(found, exact):
    found = {(r.tenant_id, r.day): r.active_users for r in found.collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_every_window_length_is_within_its_error(spark, sf0001):
    activity = read_table(spark, sf0001, "facts_activity")
    rows = activity.collect()
    sketches = daily_sketches(activity).cache()
    for days in (1, 2, 7, 28):
        _close(rolling_users(sketches, days), _exact(rows, days))


def test_new_rows_join_the_stored_sketches(spark, sf0001, work_dir):
    activity = read_table(spark, sf0001, "facts_activity")
    cuts = [r.loaded_at for r in activity.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for cut in (cuts[len(cuts) // 3], cuts[len(cuts) // 2], cuts[-1]):
        update_sketches(spark, activity.where(F.col("loaded_at") <= F.lit(cut)), work_dir)
    # Older activity is not read again: the last update gets none of it.
    late = activity.where(F.col("loaded_at") >= F.lit(cuts[-1]))
    _close(rolling_users(update_sketches(spark, late, work_dir)), _exact(activity.collect(), 28))


def test_no_activity_gives_no_rows(spark, sf0001, work_dir):
    none = read_table(spark, sf0001, "facts_activity").limit(0)
    assert rolling_users(update_sketches(spark, none, work_dir)).count() == 0
