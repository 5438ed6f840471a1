"""Delivery through a caller-supplied sender, and the readers of the reply log."""

from __future__ import annotations

import datetime as dt
import json

from acctflow.operators import batching, delivery
from acctflow.sources.schemas import OUTBOX, RESPONSES


class FlakySender:
    """Made-up CRM stand-in: rate-limits the first attempt of every batch, then accepts it."""

    def __init__(self):
        self.seen = set()

    def __call__(self, op, batch_id, body):
        if batch_id not in self.seen:
            self.seen.add(batch_id)
            return 429, json.dumps({"status": "error", "category": "RATE_LIMITS"})
        return 200, json.dumps({"status": "COMPLETE", "results": len(json.loads(body)["inputs"])})


def test_retry_until_accepted_and_status(spark):
    items = spark.range(250).selectExpr("'update' AS op", "to_json(named_struct('id', cast(id AS string))) AS item")
    bodies = batching.outbox(items, "2024-03-10").drop("run_tag")
    assert bodies.count() == 3
    replies = delivery.deliver(bodies, FlakySender(), parallelism=2, backoff_s=0.0)
    assert replies.count() == 6
    status = delivery.delivery_status(replies).collect()
    assert [(r.op, r.batches, r.attempts, r.retried, r.succeeded, r.failed) for r in status] == [("update", 3, 6, 3, 3, 0)]
    assert delivery.batches_to_retry(replies).count() == 0


def test_dry_run_sender_rejects_malformed_bodies(spark):
    rows = [("create", "b/1", 1, '{"inputs": [{}]}'), ("create", "b/2", 1, "not json")]
    replies = delivery.deliver(spark.createDataFrame(rows, OUTBOX), delivery.dry_run_sender, max_attempts=1).collect()
    assert sorted((r.batch_id, r.ok, r.status_code) for r in replies) == [("b/1", True, 200), ("b/2", False, 400)]
    retry = delivery.batches_to_retry(spark.createDataFrame(replies)).collect()
    assert [r.batch_id for r in retry] == ["b/2"]


class DownSender:
    """Made-up CRM stand-in that is unavailable: every request fails with 503."""

    def __call__(self, op, batch_id, body):
        return 503, "<html>Service Unavailable</html>"


def test_resend_only_failed_batches_continuing_attempts(spark):
    items = spark.range(150).selectExpr("'create' AS op", "to_json(named_struct('n', id)) AS item")
    bodies = batching.outbox(items, "2024-03-10").drop("run_tag").cache()
    first = delivery.deliver(bodies, DownSender(), max_attempts=2, backoff_s=0.0)
    assert first.count() == 4 and first.where("ok").count() == 0
    again = delivery.resend_failed(bodies, first, FlakySender(), backoff_s=0.0)
    assert sorted((r.batch_id, r.attempt, r.ok) for r in again.collect()) == sorted(
        (b.batch_id, a, a == 4) for b in bodies.collect() for a in (3, 4))
    log = first.unionByName(again)
    assert delivery.batches_to_retry(log).count() == 0
    assert delivery.resend_failed(bodies, log, DownSender()).count() == 0


def test_min_interval_spaces_requests_within_a_task(spark):
    items = spark.range(300).selectExpr("'update' AS op", "to_json(named_struct('n', id)) AS item")
    bodies = batching.outbox(items, "2024-03-10").drop("run_tag")
    replies = delivery.deliver(bodies, delivery.dry_run_sender, parallelism=1, min_interval_s=0.2).orderBy("sent_at").collect()
    assert len(replies) == 3
    gaps = [(b.sent_at - a.sent_at).total_seconds() for a, b in zip(replies, replies[1:])]
    assert all(g >= 0.19 for g in gaps), gaps


def test_reading_the_log_again_sends_nothing(spark, work_dir):
    def sender(op, batch_id, body):
        with open(f"{work_dir}/sent", "a") as file:
            file.write(batch_id + "\n")
        return 200, "{}"

    items = spark.range(150).selectExpr("'update' AS op", "to_json(named_struct('n', id)) AS item")
    log = delivery.deliver(batching.outbox(items, "2024-03-10").drop("run_tag"), sender)
    assert log.count() == len(log.collect()) == 2
    assert len(open(f"{work_dir}/sent").readlines()) == 2


def _log(spark, rows):
    """Made-up log rows of (batch, attempt, run date, ok, body)."""
    return spark.createDataFrame([(b, a, "update", dt.date(2024, 3, d), dt.datetime(2024, 3, d, a), ok, 200 if ok else 400, body)
                                  for b, a, d, ok, body in rows], RESPONSES)


def test_missing_keys_need_a_whole_json_body_that_lists_strings(spark):
    reply = lambda entries: json.dumps({"context": {"missingObjectPropertyValueCoordinates": entries}})
    good = reply(["custom_object tenant_id: a b ", "junk", "x tenant_id:p tenant_id:q"])
    bodies = [good, good + " trailing", good + "," + good, good + ', "y": 1', reply([1, 2]), reply(["tenant_id:a", 3]), reply([]), "<html>", None, "[]", good[:-1]]
    found = delivery.missing_keys_from_responses(_log(spark, [(f"b/{k}", 1, 10, False, x) for k, x in enumerate(bodies)]))
    assert sorted(map(tuple, found.collect())) == [("b/0", 1, 0, " a b "), ("b/0", 1, 1, None), ("b/0", 1, 2, "p ")]


def test_status_counts_a_batch_on_each_day_it_was_sent(spark):
    log = _log(spark, [("b/1", 1, 10, False, None), ("b/1", 2, 11, True, None), ("b/1", 2, 11, True, None)])
    status = delivery.delivery_status(log).orderBy("run_date").collect()
    assert [(r.run_date.day, r.batches, r.attempts, r.succeeded, r.failed) for r in status] == [(10, 1, 1, 0, 1), (11, 1, 1, 1, 0)]
