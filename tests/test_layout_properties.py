"""Laws of the layout operators on random small tables: numbering matches a brute-force
numbering, sizes split into contiguous ranges, sample splits never overlap, and none of it
depends on how the input is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.operators import layout

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
KEYS = st.lists(st.integers(min_value=-50, max_value=10_000), min_size=0, max_size=120, unique=True)


@SETTINGS
@given(keys=KEYS, n=st.integers(min_value=1, max_value=9), parts=st.integers(min_value=1, max_value=5))
def test_row_number_buckets_match_brute_force(spark, keys, n, parts):
    df = spark.createDataFrame([(k,) for k in keys], "id bigint").repartition(parts)
    got = {r.id: r.bucket for r in layout.row_number_buckets(df, "id", n).collect()}
    want = {k: (i + 1) % n for i, k in enumerate(sorted(keys))}
    assert got == want


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(0, 30), st.sampled_from(["a", "b", None])), max_size=80),
    n=st.integers(min_value=1, max_value=7),
)
def test_buckets_with_repeated_rows_stay_balanced(spark, rows, n):
    df = spark.createDataFrame(rows, "k bigint, v string").repartition(3)
    got = layout.row_number_buckets(df, "k", n, unique_key=False).collect()
    assert sorted((r.k, r.v or "") for r in got) == sorted((k, v or "") for k, v in rows)
    sizes = [sum(1 for r in got if r.bucket == b) for b in range(n)]
    assert not rows or max(sizes) - min(sizes) <= 1


@SETTINGS
@given(
    sizes=st.lists(st.integers(min_value=0, max_value=50), min_size=0, max_size=100),
    target=st.integers(min_value=1, max_value=200),
)
def test_split_by_size_is_floor_of_bytes_before(spark, sizes, target):
    rows = [(f"{i:05d}", s) for i, s in enumerate(sizes)]
    df = spark.createDataFrame(rows, "id string, size bigint").repartition(4)
    got = {r.id: r.chunk for r in layout.split_by_size(df, "id", F.col("size"), target).collect()}
    before = 0
    for key, size in rows:
        assert got[key] == before // target
        before += size


@SETTINGS
@given(keys=KEYS, n=st.integers(min_value=1, max_value=8))
def test_split_by_sample_ranges_do_not_overlap(spark, keys, n):
    df = spark.createDataFrame([(k,) for k in keys], "id bigint").repartition(3)
    got = sorted((r.id, r.chunk) for r in layout.split_by_sample(df, "id", n).collect())
    assert [k for k, _ in got] == sorted(keys)
    chunks = [c for _, c in got]
    assert chunks == sorted(chunks) and all(0 <= c < n for c in chunks)


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 10_000)), min_size=0, max_size=150, unique=True),
    ranges=st.integers(min_value=1, max_value=12),
)
def test_previous_in_order_matches_brute_force(spark, rows, ranges):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    try:
        # Group 0 gets most rows, so one group spans several ranges.
        df = spark.createDataFrame(rows, "g bigint, t bigint").repartition(3)
        got = {(r.g, r.t): (r.prev_g, r.prev_t) for r in layout.previous_in_order(df, ["g", "t"], ["g", "t"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    ordered = sorted(rows)
    want = {row: (ordered[i - 1] if i else (None, None)) for i, row in enumerate(ordered)}
    assert got == want
