"""Column expressions on edge cases, and independence from the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from acctflow.functions.dates import midnight_utc, utc_date, utc_text, whole_months_between, wire_date
from acctflow.functions.keys import email_domain, is_default_tenant, normal_key
from acctflow.functions.properties import flag_to_string


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("key, dropped", [
    ("x_default", True), ("mydefault", True), ("default", False), ("a_DEFAULT", False),
    ("x_default ", False), ("_default", True), ("t1xdefault", True),
])
def test_default_tenant_pattern(spark, key, dropped):
    assert one(spark, is_default_tenant, key) is dropped


@pytest.mark.parametrize("key, domain", [
    ("plain-slug", ""), ("u@corp.example", "corp.example"), ('"u@corp.example"', "corp.example"),
    ("u@FREEMAIL.example", "FREEMAIL.example"), ("a@b@c", "b"), ("@lead.example", "lead.example"),
    (" u@ pad.example ", " pad.example "),
])
def test_email_domain(spark, key, domain):
    assert one(spark, email_domain, key) == domain


def test_normal_key_and_flag(spark):
    assert one(spark, normal_key, ' "Acme@Corp.Example"\t') == "acme@corp.example"
    assert [one(spark, flag_to_string, v, "boolean") for v in (True, False, None)] == ["true", "false", "false"]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_dates_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = (spark.createDataFrame([(dt.date(2024, 3, 9),)], "d date")
               .select(F.unix_seconds(midnight_utc("d")).alias("secs"), wire_date("d").alias("wire"),
                       utc_text(midnight_utc("d")).alias("text"), utc_date(midnight_utc("d")).alias("back"),
                       whole_months_between(F.lit(dt.date(2024, 5, 1)), "d").alias("months"))
               .first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.secs == int(dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc).timestamp())
    assert row.wire == "2024-03-09T00:00:00.000Z"
    assert row.text == "2024-03-09 00:00:00"
    assert row.back == dt.date(2024, 3, 9)
    assert row.months == 2
