"""Dense numbering and batching laws on generated sizes, groups and bucket counts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acctflow.operators.batching import chunk
from acctflow.operators.positions import number_rows

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(n=st.integers(0, 700), groups=st.integers(1, 4), parts=st.integers(1, 9), ordered=st.booleans())
def test_positions_are_dense_within_groups(spark, n, groups, parts, ordered):
    rows = spark.range(n).repartition(parts).select(
        F.format_string("k%05d", F.col("id")).alias("key"), (F.col("id") % groups).alias("g"))
    got = number_rows(rows, group="g", order=["key"] if ordered else None, name="pos").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.pos, r.key))
    assert sum(len(v) for v in by_group.values()) == n
    for items in by_group.values():
        assert sorted(p for p, _ in items) == list(range(len(items)))
        if ordered:
            assert [k for _, k in sorted(items)] == sorted(k for _, k in items)


@SETTINGS
@given(n=st.integers(0, 450), buckets=st.integers(1, 5), size=st.sampled_from([1, 7, 100]))
def test_chunk_laws_hold_for_any_size(spark, n, buckets, size):
    rows = spark.range(n).select(F.concat(F.lit("t"), F.col("id").cast("string")).alias("tenant_id"))
    out = chunk(rows, size=size, buckets=buckets).collect()
    assert sorted(r.tenant_id for r in out) == sorted(f"t{i}" for i in range(n))
    sizes = {}
    for r in out:
        sizes.setdefault(r.batch_id, []).append(r.batch_rows)
    assert all(len(v) == v[0] and set(v) == {v[0]} and 1 <= v[0] <= size for v in sizes.values())
    assert sum(1 for v in sizes.values() if len(v) < size) <= buckets
