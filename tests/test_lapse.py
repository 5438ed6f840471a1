"""The lapse risk: observations equal a plain count, the future is not read, and tenants that stop get the higher risks."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from acctflow.operators.lapse import lapse_risk, observations
from acctflow.plans import jobs
from acctflow.sources.tables import read_table

CUTOFF = dt.date(2024, 6, 2)


def _day(ago: int) -> dt.date:
    return CUTOFF - dt.timedelta(days=ago)


@pytest.fixture(scope="module")
def days():
    """Made-up days of use and of activity per tenant, as days before the cutoff; negative ones lie after it."""
    rng = random.Random(3)
    return {kind: {t: {rng.randint(-40, 170) for _ in range(rng.choice([1, 5, 40]))} for t in ("a", "b", "", "ü", "e")} for kind in ("date_id", "day_date")}


def _tables(spark, days):
    return [spark.createDataFrame([(t, _day(k)) for t, ks in days[kind].items() for k in ks for _ in range(1 + k % 3 // 2)] + [(None, CUTOFF)],
                                  f"tenant_id string, {kind} date") for kind in ("date_id", "day_date")]


def test_observations_equal_a_plain_count(spark, days):
    expected = {}
    for at in [0, *range(28, 28 + 7 * 12, 7)]:
        for tenant, used in days["date_id"].items():
            ago = [k - at for k in used if 0 <= k - at < 28]
            active = [k - at for k in days["day_date"][tenant] if 0 <= k - at < 28]
            if ago:
                lapsed = None if at == 0 else float(not any(-28 <= k - at < 0 for k in used))
                expected[tenant, _day(at)] = (lapsed, min(ago), math.log1p(min(ago)), math.log1p(min(ago) * len(ago) / 28), math.log1p(len(ago)),
                                              sum(k < 7 for k in ago), math.log1p(min(active, default=28)))
    got = {(r[0], r[1]): tuple(r)[2:] for r in observations(*_tables(spark, days), CUTOFF).collect()}
    assert got.keys() == expected.keys() and len(got) > 12
    for key, values in expected.items():
        assert got[key][0] == values[0] and got[key][1:] == pytest.approx(values[1:])


def test_without_a_past_all_risks_are_alike(spark):
    usage = spark.createDataFrame([("a", CUTOFF), ("b", _day(3)), ("b", _day(-1))], "tenant_id string, date_id date")
    activity = spark.createDataFrame([], "tenant_id string, day_date date")
    assert sorted(map(tuple, lapse_risk(observations(usage, activity, CUTOFF)).collect())) == [("a", 0.5), ("b", 0.5)]
    assert lapse_risk(observations(usage.limit(0), activity, CUTOFF)).count() == 0


def test_risks_rank_tenants_by_what_happens_next(spark, sf001):
    risk = {r.tenant_id: r.lapse_risk for r in jobs.lapse_risk(spark, sf001, CUTOFF).collect()}
    usage = read_table(spark, sf001, "facts_pql").where("tenant_id is not null")
    stay = {r[0] for r in usage.where(usage.date_id.between(_day(-1), _day(-28))).select("tenant_id").distinct().collect()}
    pairs = [(risk[a] > risk[b]) + (risk[a] == risk[b]) / 2 for a in risk.keys() - stay for b in risk.keys() & stay]
    assert sum(pairs) / len(pairs) > 0.95
    assert sum((p - (t not in stay)) ** 2 for t, p in risk.items()) / len(risk) < 0.07
