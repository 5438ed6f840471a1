"""Send outbox bodies to the CRM and read the request log.

Delivery is the one step that leaves the JVM: each outbox row is handed to a
caller-supplied ``sender(op, batch_id, body) -> (status_code, reply_body)``
inside ``mapInPandas`` tasks.  The outbox is spread over ``parallelism``
partitions, so at most that many requests are in flight, one per task, and
each task sends its batches one after another.  Every attempt becomes a row
of the ``responses`` log.  Spark may rerun a task, so a batch can be sent
twice: the sender should pass ``batch_id`` on as an idempotency key.

The log readers below treat rows equal in (batch_id, attempt) as one row.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.session import new_work_dir
from acctflow.sources.schemas import RESPONSES
from acctflow.sources.sinks import persist

Sender = Callable[[str, str, str], tuple]
RETRY_STATUSES = (429, 500, 502, 503, 504)


def dry_run_sender(op: str, batch_id: str, body: str) -> tuple:
    """A sender that only checks the body and reports its size; it makes no request."""
    try:
        n = len(json.loads(body)["inputs"])
    except (ValueError, KeyError, TypeError):
        return 400, json.dumps({"status": "error", "message": "malformed body"})
    return 200, json.dumps({"status": "COMPLETE", "op": op, "batch_id": batch_id, "results": n})


def _send_partition(sender: Sender, run_date: dt.date, max_attempts: int, backoff_s: float,
                    min_interval_s: float = 0.0):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_sent = None
        for pdf in batches:
            out = []
            for op, batch_id, body, done in zip(pdf["op"], pdf["batch_id"], pdf["body"], pdf["prior_attempts"]):
                for attempt in range(int(done) + 1, int(done) + max_attempts + 1):
                    if last_sent is not None and min_interval_s > 0:
                        time.sleep(max(0.0, min_interval_s - (time.monotonic() - last_sent)))
                    last_sent = time.monotonic()
                    sent_at = pd.Timestamp.now(tz="UTC")
                    try:
                        status, reply = sender(op, batch_id, body)
                    except (TimeoutError, ConnectionError, OSError):
                        status, reply = None, None
                    ok = status is not None and 200 <= int(status) < 300
                    out.append((batch_id, attempt, op, run_date, sent_at, ok, status, reply))
                    if ok or (status is not None and int(status) not in RETRY_STATUSES):
                        break
                    time.sleep(backoff_s * attempt)
            yield pd.DataFrame(out, columns=RESPONSES.fieldNames()).astype(
                {"attempt": "int32", "status_code": "Int32"})
    return run


def deliver(outbox: DataFrame, sender: Sender, run_date: dt.date | None = None,
            parallelism: int = 8, max_attempts: int = 3, backoff_s: float = 0.5,
            min_interval_s: float = 0.0, log_dir: str | None = None) -> DataFrame:
    """Send every outbox body now and return the ``responses`` log rows of all attempts.

    The log is written to ``log_dir``, by default a new work folder, and the
    written table is returned, so that reading it again sends nothing.

    ``parallelism`` tasks send at once; each waits ``min_interval_s`` between
    its requests, so the rate stays under ``parallelism / min_interval_s``
    requests per second, whatever the number of executors.
    """
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    # Ship this module's code with the task, so workers need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    if "prior_attempts" not in outbox.columns:
        outbox = outbox.withColumn("prior_attempts", F.lit(0))
    spread = outbox.select("op", "batch_id", "body", "prior_attempts").repartition(parallelism, "batch_id")
    replies = spread.mapInPandas(_send_partition(sender, run_date, max_attempts, backoff_s, min_interval_s), RESPONSES)
    return persist(replies, log_dir or new_work_dir(outbox.sparkSession, "responses"))


def resend_failed(outbox: DataFrame, responses: DataFrame, sender: Sender,
                  run_date: dt.date | None = None, parallelism: int = 8, max_attempts: int = 3,
                  backoff_s: float = 0.5, min_interval_s: float = 0.0) -> DataFrame:
    """Send again only the outbox batches whose latest logged attempt failed.

    Attempt numbers continue from the last logged attempt of each batch, so
    the new reply rows append to the same log without clashing.  Batches
    that already succeeded, even after earlier failures, are not sent.
    """
    failed = batches_to_retry(responses).select("batch_id", F.col("attempts").alias("prior_attempts"))
    return deliver(outbox.join(failed, "batch_id"), sender, run_date, parallelism, max_attempts, backoff_s,
                   min_interval_s)


def _attempts(responses: DataFrame) -> DataFrame:
    # Rows equal in (batch_id, attempt) are copies of one logged attempt.
    return responses.dropDuplicates(["batch_id", "attempt"])


MISSING_COORDINATES = "$.context.missingObjectPropertyValueCoordinates"


def whole_json(body: str) -> Column:
    """``body`` as a variant if all of it is one JSON value, else NULL.

    The parser stops after the first value.  Text behind it breaks one of two
    wrappers at least: an array takes further items but no further fields, an object the reverse.
    """
    alone = F.try_parse_json(F.concat(F.lit('{"x":'), body, F.lit("}"))).isNotNull()
    return F.when(alone & F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull(), F.try_parse_json(body))


def reported_keys(body: str, key_property: str = "tenant_id") -> Column:
    """The tenant keys that a reply lists as missing, NULL for entries that name none.

    NULL if the body is not JSON as a whole, or its list holds anything but strings.
    """
    marker = f"{key_property}:"
    listed = F.try_variant_get(whole_json(body), MISSING_COORDINATES, "variant")
    entries = F.when(F.schema_of_variant(listed) == "ARRAY<STRING>", F.try_variant_get(listed, "$", "array<string>"))
    return F.transform(entries, lambda e: F.when(e.contains(marker), F.split_part(e, F.lit(marker), F.lit(2))))


def missing_keys_from_responses(responses: DataFrame, key_property: str = "tenant_id") -> DataFrame:
    """Tenant keys that failed update replies report as missing, one row per listed entry."""
    failed = _attempts(responses.where(~F.col("ok")))
    return failed.select("batch_id", "attempt", F.posexplode(reported_keys("body", key_property)).alias("entry_no", "missing_key"))


def _per_batch(responses: DataFrame, *per: str) -> DataFrame:
    """One row per batch, or per batch and columns ``per``, of which the others are the latest."""
    last = F.struct("attempt", "ok", "status_code", "sent_at")
    return (_attempts(responses).groupBy("batch_id", *per)
            .agg(*[F.max(c).alias(c) for c in ("op", "run_date") if c not in per],
                 F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.col("status_code").isNull(), F.lit(1))).alias("timeouts"),
                 F.max(last).alias("last")))


def delivery_status(responses: DataFrame) -> DataFrame:
    """Per run date and op: batches, attempts, retried, succeeded, failed and timed-out attempts."""
    b = _per_batch(responses, "run_date", "op")
    return (b.groupBy("run_date", "op")
            .agg(F.count(F.lit(1)).alias("batches"), F.sum("attempts").alias("attempts"),
                 F.count(F.when(F.col("attempts") > 1, F.lit(1))).alias("retried"),
                 F.count(F.when(F.col("last.ok"), F.lit(1))).alias("succeeded"),
                 F.sum("timeouts").alias("timeouts"))
            .select("run_date", "op", "batches", F.col("attempts").cast("long"), "retried", "succeeded",
                    (F.col("batches") - F.col("succeeded")).alias("failed"), F.col("timeouts").cast("long")))


def batches_to_retry(responses: DataFrame) -> DataFrame:
    """Batches whose latest attempt failed, with that attempt's number, status and time."""
    b = _per_batch(responses)
    return (b.where(~F.col("last.ok"))
            .select("batch_id", "op", "run_date", F.col("last.attempt").alias("attempts"),
                    F.col("last.status_code").alias("last_status"), F.col("last.sent_at").alias("last_sent_at")))
