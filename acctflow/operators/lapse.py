"""How likely tenants in use are to stop using the product soon.

The estimate learns from the past: for earlier dates the following weeks are
known.  Each date looks at the days on which a tenant used the product, in the
weeks up to it; what counts most is how long the tenant has been silent,
compared with how often it usually comes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.sources.schemas import KEY

FEATURES = ["silent_days", "log_silent_days", "missed_visits", "log_days_used", "days_used_last_week", "log_inactive_days"]


def observations(usage: DataFrame, activity: DataFrame, cutoff: dt.date, days: int = 28, dates: int = 12, step: int = 7) -> DataFrame:
    """One row per tenant in use and date: the features and ``lapsed``, which is null at ``cutoff``.

    The dates are ``cutoff`` and ``dates`` earlier ones, ``step`` days apart,
    whose following ``days`` days end by ``cutoff``.  A tenant is in use at a date
    with a usage row in the ``days`` days that end on it, and lapsed with none in
    the ``days`` after it.  Rows after ``cutoff`` are not read, and rows count once per tenant and day.
    """
    oldest = cutoff - dt.timedelta(days=2 * days + step * (dates - 1))

    def per_day(rows: DataFrame, day: str, used: bool) -> DataFrame:
        kept = rows.where(F.col(KEY).isNotNull() & (F.col(day) > F.lit(oldest)) & (F.col(day) <= F.lit(cutoff)))
        return kept.select(KEY, F.col(day).alias("day"), F.lit(used).alias("used"))

    daily = (per_day(usage, "date_id", True).unionByName(per_day(activity, "day_date", False))
             .groupBy(KEY, "day").agg(F.bool_or("used").alias("used"), F.bool_or(~F.col("used")).alias("active")))
    looked_at = [cutoff, *(cutoff - dt.timedelta(days=days + step * k) for k in range(dates))]
    near = F.filter(F.array(*map(F.lit, looked_at)), lambda at: F.date_diff(at, F.col("day")).between(-days, days - 1))
    ago = F.date_diff("at", "day")
    used, before = F.col("used"), ago >= 0
    seen = daily.withColumn("at", F.explode(near)).groupBy(KEY, "at").agg(
        F.min(F.when(used & before, ago)).alias("silent_days"),
        F.count_if(used & before).alias("days_used"),
        F.count_if(used & before & (ago < 7)).alias("days_used_last_week"),
        F.coalesce(F.min(F.when(F.col("active") & before, ago)), F.lit(days)).alias("inactive_days"),
        F.count_if(used & ~before).alias("days_used_after"))
    return seen.where("days_used > 0").select(
        KEY, "at", F.when(F.col("at") < F.lit(cutoff), (F.col("days_used_after") == 0).cast("double")).alias("lapsed"),
        F.col("silent_days").cast("double").alias("silent_days"), F.log1p("silent_days").alias("log_silent_days"),
        F.log1p(F.col("silent_days") * F.col("days_used") / days).alias("missed_visits"), F.log1p("days_used").alias("log_days_used"),
        F.col("days_used_last_week").cast("double").alias("days_used_last_week"), F.log1p("inactive_days").alias("log_inactive_days"))


def lapse_risk(observed: DataFrame) -> DataFrame:
    """``(tenant_id, lapse_risk)`` for the rows of :func:`observations` whose outcome is open, learnt from all others.

    ``observed`` is read several times, so it should be a written table.  If all
    known outcomes are alike, every tenant gets their smoothed share, and 0.5 if there are none.
    """
    known, open_ = observed.where("lapsed is not null"), observed.where("lapsed is null")
    n, lapsed = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("lapsed"), F.lit(0.0))).first()
    if lapsed in (0, n):
        return open_.select(KEY, F.lit((lapsed + 0.5) / (n + 1)).alias("lapse_risk"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="lapsed", regParam=1e-4).fit(vectors.transform(known))
    return model.transform(vectors.transform(open_)).select(KEY, vector_to_array("probability")[1].alias("lapse_risk"))
