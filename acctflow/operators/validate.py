"""Conform snapshot rows to the account schema and report what breaks it.

The CRM declares the account schema (one required, unique key and closed
option lists for plan and billing cycle).  Rows are checked before anything
is sent, all rules in one pass: the checks
produce an array of violations per row, so the rejects table and the set of
accepted rows come from the same scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctflow.functions.dates import midnight_utc, month_start, wire_date
from acctflow.functions.properties import flag_to_string
from acctflow.sources.schemas import (
    ACCOUNT_PROPERTIES,
    BILLING_CYCLE_OPTIONS,
    KEY,
    PLAN_OPTIONS,
    PROPERTY_COLUMNS,
    closed_options,
)
from acctflow.sources.tables import read_table

VIOLATION = "violations"


def conform(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as the eleven typed account properties.

    ``last_logged_in`` becomes the TIMESTAMP at midnight UTC of its date and
    ``sso_configured`` becomes 'true' or 'false' (NULL gives 'false'); all
    other values pass through, NULLs kept.  Extra columns are kept after them.
    """
    extra = [c for c in snapshot.columns if c not in PROPERTY_COLUMNS]
    converted = {
        "last_logged_in": midnight_utc("last_logged_in"),
        "sso_configured": flag_to_string("sso_configured"),
    }
    cols = [converted.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name, metadata=f.metadata)
            for f in ACCOUNT_PROPERTIES.fields]
    return snapshot.select(*cols, *extra)


def conform_with_wire(snapshot: DataFrame) -> DataFrame:
    """:func:`conform` plus ``last_logged_in_wire``, the login date as the CRM receives it."""
    return conform(snapshot.withColumn("last_logged_in_wire", wire_date("last_logged_in")))


def check(rows: DataFrame, existing_keys: DataFrame | None = None, options: dict | None = None,
          per: tuple[str, ...] = ()) -> DataFrame:
    """Add ``violations``: array of (column_name, rule, value) structs, empty when the row is valid.

    Rules: 'required' when the key is NULL; 'unique' when the key occurs more
    than once in ``rows`` or, if ``existing_keys`` is given, is already taken
    there; 'enum' when a closed-list column holds a value outside its list.
    The duplicate count is a window on the key, so rows that come out of a
    per-tenant aggregation are checked without another shuffle.  ``per``
    names columns (such as ``run_date``) within which keys must be unique.
    """
    options = closed_options() if options is None else options
    n_key = F.count(F.lit(1)).over(Window.partitionBy(*per, KEY))
    taken = F.col(KEY).isNotNull() & (n_key > 1)
    if existing_keys is not None:
        keys = existing_keys.select(F.col(KEY).alias("_taken_key")).distinct()
        rows = rows.join(keys, rows[KEY] == keys["_taken_key"], "left")
        taken = taken | F.col("_taken_key").isNotNull()

    def item(cond, column, rule, value):
        return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                                     value.cast("string").alias("value")))

    checks = [
        item(F.col(KEY).isNull(), KEY, "required", F.lit(None)),
        item(taken, KEY, "unique", F.col(KEY)),
    ] + [
        item(F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)), c, "enum", F.col(c))
        for c, allowed in options.items()
    ]
    out = rows.withColumn(VIOLATION, F.filter(F.array(*checks), lambda v: v.isNotNull()))
    return out.drop("_taken_key") if existing_keys is not None else out


def rejects(checked: DataFrame) -> DataFrame:
    """One row per violation: tenant_id, column_name, rule, value."""
    return (checked.select(KEY, F.explode(VIOLATION).alias("v"))
            .select(KEY, "v.column_name", "v.rule", "v.value"))


def accepted(checked: DataFrame) -> DataFrame:
    """Rows without violations, without the ``violations`` column."""
    return checked.where(F.size(VIOLATION) == 0).drop(VIOLATION)


def enum_violations(pql: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Raw fact values outside the closed option lists, counted per value (exact comparison)."""
    def bad(df, table, column, allowed):
        return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
                .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_rows"))
    return (bad(pql, "facts_pql", "current_plan", PLAN_OPTIONS)
            .unionByName(bad(subscriptions, "facts_subscription_monthly", "plan_billing_cycle",
                             BILLING_CYCLE_OPTIONS)))


# Grain of each fact table, and columns ignored when telling rows of one grain apart.
FACT_GRAINS = {
    "facts_pql": (["tenant_id", "date_id"], ["loaded_at"]),
    "facts_activity": (None, []),
    "facts_subscription_monthly": (["tenant_id", "_month"], []),
    "facts_quotas": (["tenant_id", "date"], []),
}


def quality_of(df: DataFrame, table_name: str) -> DataFrame:
    """One-row quality report of a fact table: rows, NULL keys, exact repeats, grain conflicts."""
    grain, ignored = FACT_GRAINS[table_name]
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    totals = distinct_rows.agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("tenant_id").isNull(), F.col("_n"))).alias("null_keys"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    if grain is None:
        conflicts = F.lit(None).cast("long")
        report = totals
    else:
        versions = [c for c in cols if c not in ignored]
        base = df.withColumn("_month", month_start("month_dt")) if "_month" in grain else df
        per_grain = (base.select(*versions, *[g for g in grain if g not in versions]).distinct()
                     .groupBy(*grain).agg(F.count(F.lit(1)).alias("_v")))
        n_conf = per_grain.agg(F.count(F.when(F.col("_v") > 1, F.lit(1))).alias("grain_conflicts"))
        # Both sides are single-row aggregates; stack them and fold into one row.
        null_long = F.lit(None).cast("long")
        report = (totals.withColumn("grain_conflicts", null_long)
                  .unionByName(n_conf.select(null_long.alias("n_rows"), null_long.alias("null_keys"),
                                             null_long.alias("_distinct"), "grain_conflicts"))
                  .agg(*[F.max(c).alias(c) for c in ("n_rows", "null_keys", "_distinct", "grain_conflicts")]))
        conflicts = F.col("grain_conflicts")
    return report.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("null_keys"), F.lit(0)).cast("long").alias("null_keys"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("_distinct")).cast("long").alias("repeated_rows"),
        conflicts.cast("long").alias("grain_conflicts"),
    )


def facts_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality report of the four fact tables, each read with (and checked against) its declared schema."""
    parts = [quality_of(read_table(spark, root, name), name) for name in FACT_GRAINS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
