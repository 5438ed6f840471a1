"""Monthly revenue movements on a few made-up subscriptions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from acctflow.operators.revenue import MOVES, mrr_movements
from acctflow.sources.schemas import FACTS_SUBSCRIPTION_MONTHLY


def _table(spark, rows):
    return spark.createDataFrame([(t, dt.date(2024, m, d), None if x is None else Decimal(x), "active", "month", None, None)
                                  for t, m, d, x in rows], FACTS_SUBSCRIPTION_MONTHLY)


def test_each_change_counts_in_one_column(spark):
    rows = [("a", 1, 1, 10), ("a", 2, 1, 30), ("a", 3, 1, 5), ("a", 5, 1, 7),
            ("b", 1, 1, 99), ("b", 1, 15, 3), ("b", 1, 15, 4), ("b", 2, 1, None), ("c", 6, 1, -2)]
    found = mrr_movements(_table(spark, rows + rows)).orderBy("month").collect()
    assert [(r.month.month, *[int(r[m]) for m in MOVES]) for r in found] == [
        (1, 0, 14, 0, 0, 0, 0, 14),
        (2, 14, 0, 0, 20, 0, 4, 30),
        (3, 30, 0, 0, 0, 25, 0, 5),
        (4, 5, 0, 0, 0, 0, 5, 0),
        (5, 0, 0, 7, 0, 0, 0, 7),
        (6, 7, 0, 0, 0, 0, 7, 0)]


def test_no_rows_give_no_months(spark):
    assert mrr_movements(_table(spark, [])).count() == 0
