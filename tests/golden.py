"""The hand-worked example: eleven usage rows, their snapshots, merged accounts and links.

All rows are made up for the tests.  Double quotes inside a key are part of
the key.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from acctflow.sources import schemas
from acctflow.sources.tables import CrmTables, FactTables

D = dt.date
LOADED = dt.datetime(2024, 2, 3, 6, 0)
RUN_DATE = D(2024, 2, 3)

PQL = [
    ("acme", D(2024, 1, 31), 4, 9, 5, "pro", True),
    ("acme", D(2024, 2, 2), 5, 10, None, "team", None),
    ("lapsed", D(2024, 1, 31), 2, 3, 1, "pro", False),
    ("lapsed", D(2024, 2, 2), 0, 3, 0, "free", False),
    ("gone", D(2024, 1, 31), 1, 1, 1, "free", False),
    ('"new@corp.example"', D(2024, 2, 2), 1, 2, 2, "business", True),
    ("up@FREEMAIL.example", D(2024, 2, 2), 1, 1, 1, "free", False),
    ('"a@freemail.example"', D(2024, 2, 2), 1, 1, 1, "free", False),
    ("x_default", D(2024, 2, 2), 1, 1, 1, "free", False),
    ("mydefault", D(2024, 2, 2), 1, 1, 1, "free", False),
    (None, D(2024, 2, 2), 1, 1, 1, "free", False),
]
ACTIVITY = [("acme", D(2024, 1, 31)), ("acme", D(2024, 1, 31)), ("acme", D(2024, 2, 1)),
            ('"new@corp.example"', D(2024, 2, 2))]
SUBSCRIPTIONS = [("acme", D(2024, 1, 1), Decimal("100.00"), "active", "month"),
                 ("acme", D(2024, 2, 1), Decimal("150.00"), "active", "year"),
                 ("lapsed", D(2024, 1, 15), Decimal("40.00"), "active", "month")]
QUOTAS = [("acme", D(2024, 1, 31), 2), ("lapsed", D(2024, 2, 2), 0)]
DOMAINS = [("freemail.example",)]
COMPANIES = [(10, "acme"), (11, '"new@corp.example"')]
CONTACTS = [(9, '"new@corp.example"'), (21, '"new@corp.example"'), (22, None), (23, "new@corp.example")]


def _ts(d):
    return None if d is None else dt.datetime(d.year, d.month, d.day)


ACCOUNTS_BEFORE = [
    ("101", "acme", _ts(D(2024, 1, 31)), 4, 9, 5, Decimal("100.00"), "pro", "active", "month", "true", 2),
    ("102", "lapsed", None, 2, 3, 1, Decimal("40.00"), "pro", "active", "month", "false", None),
    ("103", "gone", None, 1, 1, 1, None, "free", None, None, "false", None),
]

HISTORY = {
    "acme": (D(2024, 1, 31), 5, 10, None, Decimal("150.00"), "team", "active", "year", None, 2),
    "lapsed": (None, 0, 3, 0, Decimal("40.00"), "free", "active", "month", False, 0),
    "gone": (None, 1, 1, 1, None, "free", None, None, False, None),
    '"new@corp.example"': (D(2024, 2, 2), 1, 2, 2, None, "business", None, None, True, None),
    "up@FREEMAIL.example": (None, 1, 1, 1, None, "free", None, None, False, None),
}
DAILY = {
    "acme": (None, 5, 10, None, Decimal("150.00"), "team", "active", "year", None, None),
    "lapsed": (None, 0, 3, 0, None, "free", None, None, False, 0),
    '"new@corp.example"': (D(2024, 2, 2), 1, 2, 2, None, "business", None, None, True, None),
    "up@FREEMAIL.example": (None, 1, 1, 1, None, "free", None, None, False, None),
}
ACCOUNTS_AFTER = {
    "acme": (_ts(D(2024, 1, 31)), 5, 10, 5, Decimal("150.00"), "team", "active", "year", "false", 2),
    "lapsed": (None, 0, 3, 0, Decimal("40.00"), "free", "active", "month", "false", 0),
    "gone": (None, 1, 1, 1, None, "free", None, None, "false", None),
    '"new@corp.example"': (_ts(D(2024, 2, 2)), 1, 2, 2, None, "business", None, None, "true", None),
    "up@FREEMAIL.example": (None, 1, 1, 1, None, "free", None, None, "false", None),
}
LINKS = {('"new@corp.example"', "company", 11, "custom_object_schema_to_company"),
         ('"new@corp.example"', "contact", 21, "custom_object_schema_to_contact")}


def facts(spark: SparkSession, domains=DOMAINS, pql=PQL) -> FactTables:
    def frame(rows, schema, pad):
        return spark.createDataFrame([tuple(r) + pad for r in rows], schema)
    return FactTables(
        pql=frame(pql, schemas.FACTS_PQL, (LOADED,)),
        activity=frame(ACTIVITY, schemas.FACTS_ACTIVITY, ("u1", LOADED, LOADED)),
        subscriptions=frame(SUBSCRIPTIONS, schemas.FACTS_SUBSCRIPTION_MONTHLY, (None, None)),
        quotas=frame(QUOTAS, schemas.FACTS_QUOTAS, ()),
        public_domains=frame(domains, schemas.PUBLIC_EMAIL_DOMAINS, ()),
    )


def crm(spark: SparkSession) -> CrmTables:
    return CrmTables(
        accounts=spark.createDataFrame(ACCOUNTS_BEFORE, schemas.ACCOUNTS),
        links=spark.createDataFrame([], schemas.ACCOUNT_LINKS),
        companies=spark.createDataFrame([(i, t, f"c{i}", None, LOADED) for i, t in COMPANIES], schemas.COMPANIES),
        contacts=spark.createDataFrame([(i, t, None, LOADED) for i, t in CONTACTS], schemas.CONTACTS),
    )
