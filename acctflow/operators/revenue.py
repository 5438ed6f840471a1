"""How recurring revenue moves from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow.functions.dates import month_start

MOVES = ["opening_mrr", "new_mrr", "reactivated_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "closing_mrr"]


def paid_months(subscriptions: DataFrame) -> DataFrame:
    """``(tenant_id, month, now)`` for each calendar month in which a tenant pays, with its revenue.

    That is the highest amount on its latest billing date of the month, if above 0.
    """
    billed = subscriptions.where(F.col("month_dt").isNotNull()).groupBy("tenant_id", month_start("month_dt").alias("month")).agg(
        F.max(F.struct("month_dt", "mrr_usd")).alias("bill"))
    return billed.select("tenant_id", "month", F.col("bill.mrr_usd").alias("now")).where(F.col("now") > 0)


def subscription_survival(subscriptions: DataFrame, usage: DataFrame) -> DataFrame:
    """Share of paying tenants still paying after each month, by first known plan (Kaplan-Meier estimate).

    A tenant's month 0 is the first it pays in; it is lost in the first later
    month in which it does not pay.  Tenants still paying in the table's latest
    month count up to there and no further.  Each tenant is one row once its
    months are folded, and each plan has one row per month after that.
    """
    months = Window.partitionBy("tenant_id").orderBy("month")
    number = lambda day: F.year(day) * 12 + F.month(day)
    # Months paid without a gap keep a constant difference between their number and their rank.
    run = paid_months(subscriptions).withColumn("at", number("month")).withColumn("run", F.col("at") - F.row_number().over(months))
    folded = run.groupBy("tenant_id").agg(F.min("at").alias("first"), F.min("run").alias("run"), F.max(F.struct(-F.col("run"), "at")).alias("last"))
    latest = subscriptions.agg(number(F.max("month_dt")).alias("latest"))
    paid = folded.join(latest).select("tenant_id", (F.col("last.at") - F.col("first") + 1).alias("paid"),
                                      (F.col("last.at") < F.col("latest")).alias("lost"))
    plans = usage.where(F.col("tenant_id").isNotNull() & F.col("current_plan").isNotNull()).groupBy("tenant_id").agg(
        F.min(F.struct("date_id", "current_plan")).alias("first"))
    spans = paid.join(plans, "tenant_id", "left").groupBy(F.col("first.current_plan").alias("plan"), "paid", "lost").count()
    # A tenant that paid for n months was at risk in months 1 to n - 1, and in month n if that was observed.
    risks = spans.select("plan", "count", "lost", "paid", F.explode(F.sequence(F.lit(1), F.col("paid"))).alias("month_no")).where(
        "month_no < paid or lost").groupBy("plan", "month_no").agg(
        F.sum("count").alias("at_risk"), F.sum(F.when(F.col("month_no") == F.col("paid"), F.col("count")).otherwise(0)).alias("lost"))
    so_far = Window.partitionBy("plan").orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)
    kept = F.collect_list(1 - F.col("lost") / F.col("at_risk")).over(so_far)
    return risks.select("plan", "month_no", "at_risk", "lost", F.aggregate(kept, F.lit(1.0), lambda a, x: a * x).alias("survival"))


def mrr_movements(subscriptions: DataFrame) -> DataFrame:
    """One row per calendar month between the table's first and last: opening revenue, its changes by kind, closing revenue.

    A tenant's revenue in a month is the highest amount on its latest billing
    date of that month, at least 0.  Only months with revenue are carried
    through the per-tenant step; each adds to its own month and, as opening or
    lost revenue, to the next.
    """
    paid = paid_months(subscriptions)
    by_month = Window.partitionBy("tenant_id").orderBy("month")
    last, coming = F.lag(F.struct("month", "now")).over(by_month), F.lead("month").over(by_month)
    paid = paid.withColumn("last", last).withColumn("coming", coming).withColumn("next", F.add_months("month", 1))
    before = F.when(F.col("last.month") == F.add_months("month", -1), F.col("last.now"))
    change = F.col("now") - before
    own = {
        "new_mrr": F.when(F.col("last").isNull(), F.col("now")),
        "reactivated_mrr": F.when(F.col("last").isNotNull() & before.isNull(), F.col("now")),
        "expansion_mrr": F.when(change > 0, change),
        "contraction_mrr": F.when(change < 0, -change),
        "closing_mrr": F.col("now"),
    }
    later = {
        "opening_mrr": F.col("now"),
        "churned_mrr": F.when(F.col("coming").isNull() | (F.col("coming") > F.col("next")), F.col("now")),
    }

    def part(month: str, values: dict) -> F.Column:
        return F.struct(F.col(month).alias("month"),
                        *[values.get(m, F.lit(None)).cast("decimal(18,2)").alias(m) for m in MOVES])

    sums = (paid.select(F.inline(F.array(part("month", own), part("next", later))))
            .groupBy("month").agg(*[F.sum(m).alias(m) for m in MOVES]))
    span = subscriptions.agg(month_start(F.min("month_dt")).alias("first"), month_start(F.max("month_dt")).alias("final"))
    months = span.select(F.explode(F.sequence("first", "final", F.expr("interval 1 month"))).alias("month"))
    return months.join(sums, "month", "left").select(
        "month", *[F.coalesce(F.col(m), F.lit(0)).cast("decimal(28,2)").alias(m) for m in MOVES])
