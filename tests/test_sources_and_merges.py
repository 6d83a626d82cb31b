"""Sources, sinks, keyed merges and streams on small tables built here, including odd rows:
NULLs, empty text, surrounding blanks, embedded quotes and commas, repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.lineage import is_shared
from tallyframe.operators.merge import merge_into, merge_parts, read_keyed_table
from tallyframe.operators.versions import finished_versions
from tallyframe.operators.schemas import fire_call_raw_schema
from tallyframe.plans import citizens
from tallyframe.sources.documents import read_document_export, write_document_export
from tallyframe.sources.files import read_csv_declared, write_csv, write_partitions_replacing
from tallyframe.streaming.common import latest_snapshot, publish_snapshot
from tallyframe.sources.store import FolderStore, JdbcStore, range_predicates, replace_with_own_summary
from tallyframe.streaming.fire import stream_calls_by_month

ODD_TEXT = [
    ("plain",), ("with, comma",), ('with "quotes"',), ("  blanks around  ",), ("",), (None,),
]


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    df = spark.createDataFrame([(i, t) for i, (t,) in enumerate(ODD_TEXT)], "id int, t string")
    path = str(tmp_path / "odd.csv")
    write_csv(df, path)
    got = {r.id: r.t for r in read_csv_declared(spark, path, df.schema).collect()}
    # An empty field reads back as NULL; everything else is unchanged.
    want = {i: (t if t != "" else None) for i, (t,) in enumerate(ODD_TEXT)}
    assert got == want


def test_declared_csv_turns_misfits_into_null(spark, tmp_path):
    # A deliberately malformed line, made up for the test.
    path = tmp_path / "bad.csv"
    header = ",".join(f.name for f in fire_call_raw_schema().fields)
    row = ["x"] * 28
    row[0] = "not-a-number"
    row[26] = "1-A"
    row[27] = "2.5"
    path.write_text(header + "\n" + ",".join(row) + "\n")
    got = read_csv_declared(spark, str(path), fire_call_raw_schema()).first()
    assert got.CallNumber is None and got.RowID == "1-A" and got.Delay == 2.5


@pytest.mark.parametrize("lower,upper,n", [(0, 10, 3), (5, 6, 4), (0, 100, 7), (-20, 20, 1), (3, 1000, 16)])
def test_range_predicates_cover_every_row_once(spark, lower, upper, n):
    values = [(v,) for v in range(-30, 1030, 7)] + [(None,), (lower,), (upper,)]
    df = spark.createDataFrame(values, "k bigint")
    preds = range_predicates("k", lower, upper, n)
    hits = sum(df.where(F.expr(p.replace('"k"', "k"))).count() for p in preds)
    assert hits == df.count()


def test_jdbc_store_hides_credentials():
    # The address and credentials are made up for the test.
    store = JdbcStore("jdbc:postgresql://db:5432/app?ssl=true", {"user": "u", "password": "made-up-secret"})
    assert "made-up-secret" not in repr(store) and "ssl" not in repr(store)


def _votes(spark, rows):
    return spark.createDataFrame(rows, "userid bigint, movieid bigint, rating double, timestamp bigint")


def test_merge_is_idempotent_and_order_free(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyframe.operators.merge.PARTS_TO_MERGE", 3)
    a = [(1, 10, 3.0, 100), (1, 10, 4.0, 200), (2, 10, 5.0, 100)]
    b = [(1, 10, 1.0, 150), (2, 10, 2.0, 100), (3, 11, 2.5, 50), (3, 11, 2.5, 50)]
    how = ["userid", "movieid"], [-F.col("timestamp"), -F.col("rating")]
    want = [(1, 10, 4.0, 200), (2, 10, 5.0, 100), (3, 11, 2.5, 50)]
    for path, batches in ((str(tmp_path / "ab"), [a, b]), (str(tmp_path / "ba"), [b, a, a, b, a])):
        for batch in batches:
            merge_into(_votes(spark, batch), path, *how)
        for table in (read_keyed_table(spark, path, *how), merge_parts(spark, path, *how)):
            assert sorted(tuple(r) for r in table.select("userid", "movieid", "rating", "timestamp").collect()) == want
        assert len(finished_versions(spark, path)) == 1


def test_upsert_replaces_known_keys_and_survives_a_stop(spark, tmp_path):
    target, schema = str(tmp_path / "t"), "RowID string, v string"
    merge_into(spark.createDataFrame([("a", "old"), ("b", "old")], schema), target, ["RowID"])
    merge_into(spark.createDataFrame([("a", "new"), ("c", "new")], schema), target, ["RowID"])
    # A write that stopped before it was listed, as a lost job leaves it.
    spark.createDataFrame([("a", "lost")], schema).write.parquet(f"{target}/versions/stopped")
    got = sorted(tuple(r) for r in read_keyed_table(spark, target, ["RowID"]).collect())
    assert got == [("a", "new"), ("b", "old"), ("c", "new")]


def test_merge_refuses_a_folder_with_another_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    with pytest.raises(ValueError):
        merge_into(spark.range(2), str(tmp_path / "t"), ["id"])


def test_half_written_snapshot_is_not_read(spark, tmp_path):
    out = str(tmp_path / "out")
    publish_snapshot(out)(spark.range(3), 0)
    publish_snapshot(out)(spark.range(5), 1)
    spark.range(9).write.parquet(f"{out}/versions/stopped")
    assert latest_snapshot(spark, out).count() == 5


def test_database_store_hides_its_address_and_recreates_tables():
    for url in ("jdbc:sqlserver://db:1433;user=u;password=made-up-secret", "jdbc:postgresql://u:made-up-secret@db/x?a=b", "made-up-secret"):
        store = JdbcStore(url, {"password": "made-up-secret"})
        assert "made-up-secret" not in repr(store) and "truncate" not in store.write_options("t")
        assert store.write_options("t")["dbtable"] == "t"


def test_report_is_complete_and_reads_the_export_once(spark, sf001):
    from tallyframe.plans import fire

    lines = []
    answers = fire.report_answers(spark.read.parquet(f"{sf001}/fire_calls.parquet"), report=lines.append)
    assert "fire_calls.parquet" not in "".join(answers.inputFiles())
    assert len(lines) == 1 + len(fire.REPORT_QUESTIONS) + answers.count()


def test_replace_with_counts_never_counts_twice(spark, tmp_path):
    store = FolderStore(str(tmp_path / "store"))
    store.replace(spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None)], "id bigint, country string"), "citizens")
    staging = str(tmp_path / "staging")

    class StopsOnReplace(FolderStore):
        def replace(self, df, name):
            raise RuntimeError("stopped part-way")

    with pytest.raises(RuntimeError):
        citizens.replace_with_counts(spark, StopsOnReplace(store.root), "citizens", staging_root=staging)
    got = citizens.replace_with_counts(spark, store, "citizens", staging_root=staging)
    assert {r.country: r["count"] for r in got.collect()} == {"A": 2, "B": 1, None: 1}


def test_bucketed_read_sizes_differ_by_at_most_one(spark, tmp_path):
    store = FolderStore(str(tmp_path / "store"))
    rows = [(m, f"t{m}", "Drama") for m in range(1, 40)] + [(7, "t7", "Drama")]
    store.replace(spark.createDataFrame(rows, "mid bigint, movie string, type string"), "movies")
    got = store.read_bucketed(spark, "movies", "mid", 16)
    sizes = [r["count"] for r in got.groupBy("bucket").count().collect()]
    assert got.count() == len(rows) and max(sizes) - min(sizes) <= 1


def test_partitioned_write_replaces_only_new_years(spark, tmp_path):
    folder = str(tmp_path / "by_year")
    df = spark.createDataFrame([(1, 2017), (2, 2018)], "id int, year int")
    write_partitions_replacing(df, folder, "year")
    write_partitions_replacing(spark.createDataFrame([(3, 2018)], "id int, year int"), folder, "year")
    got = sorted(tuple(r) for r in spark.read.parquet(folder).collect())
    assert got == [(1, 2017), (3, 2018)]


def test_document_export_missing_field_reads_null(spark, tmp_path):
    path = str(tmp_path / "docs")
    df = spark.createDataFrame([("a", 1, 2.5), ("b", None, None)], "_id string, temp int, lat double")
    write_document_export(df, path)
    got = {r._id: (r.temp, r.lat) for r in read_document_export(spark, path).collect()}
    assert got == {"a": (1, 2.5), "b": (None, None)}
    assert dict(read_document_export(spark, path).dtypes)["temp"] == "bigint"


def _call_csv(spark, folder, rows):
    schema = fire_call_raw_schema()
    full = []
    for i, (date, ctype) in enumerate(rows):
        rec = {f.name: None for f in schema.fields}
        rec.update(CallNumber=i, CallDate=date, CallType=ctype, RowID=f"{i}-{len(os.listdir(folder)) if os.path.exists(folder) else 0}")
        full.append(tuple(rec[f.name] for f in schema.fields))
    write_csv(spark.createDataFrame(full, schema).coalesce(1), folder, mode="append")


def test_stream_restart_neither_loses_nor_recounts(spark, tmp_path):
    arriving, out = str(tmp_path / "in"), str(tmp_path / "out")
    _call_csv(spark, arriving, [("01/02/2018", "A"), ("01/03/2018", "A"), ("junk", "A")])
    _call_csv(spark, arriving, [("02/02/2018", "B"), ("02/02/2019", "B")])
    first = stream_calls_by_month(spark, arriving, f"{out}/ck", f"{out}/table")
    assert sorted(tuple(r) for r in first.collect()) == [(1, 2), (2, 1)]
    _call_csv(spark, arriving, [("02/05/2018", "C"), ("", "C")])
    again = stream_calls_by_month(spark, arriving, f"{out}/ck", f"{out}/table")
    assert sorted(tuple(r) for r in again.collect()) == [(1, 2), (2, 2)]


SMALL_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_beyond_the_broadcast_limit_keeps_rows_of_hot_keys(spark, how):
    from tallyframe.operators.joins import join_dimension
    from tests.oracle import spark_rows

    # A third of the rows share key 1, another third have no key at all.
    fact = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 500 END AS k", "id AS v"
    )
    dim = spark.createDataFrame([(1, "hot"), (2, "two"), (2, "two"), (3, "three"), (None, "none")], "d bigint, name string")
    on = F.col("k") == F.col("d")
    old = {k: spark.conf.get(k, None) for k in SMALL_SKEW}
    try:
        for k, v in SMALL_SKEW.items():
            spark.conf.set(k, v)
        large = join_dimension(fact, dim, on, how, max_rows=2)
        rows = spark_rows(large)
        plan = large._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert rows == spark_rows(fact.join(F.broadcast(dim), on, how))
    assert "BroadcastHashJoin" not in plan and "skew=true" in plan


def test_numbering_with_heavily_repeated_rows(spark, monkeypatch):
    from tallyframe.operators import layout

    monkeypatch.setattr(layout, "COPY_CHUNK", 7)
    rows = [(5, "hot", None)] * 60 + [(k, f"t{k}", "x") for k in range(20)] + [(5, "other", "y"), (None, "nokey", None)]
    df = spark.createDataFrame(rows, "mid bigint, movie string, type string")
    got = layout.row_number_buckets(df, "mid", 16, unique_key=False)
    assert got.count() == len(rows)
    sizes = [r["count"] for r in got.groupBy("bucket").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and len(sizes) == 16
    in_order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2] is not None, r[2] or ""))
    want = sorted(((*r, (i + 1) % 16) for i, r in enumerate(in_order)), key=str)
    assert sorted((tuple(r) for r in got.collect()), key=str) == want


def test_partition_report_lists_every_partition(spark):
    from tallyframe.operators.layout import report_partition_profile

    lines = []
    report_partition_profile(spark.range(0, 1000, numPartitions=70), "ids", lines.append)
    assert lines[0] == "ids: 70 partitions" and len(lines) == 71


def test_numbering_over_two_thousand_ranges(spark):
    from tallyframe.operators import layout

    df = spark.range(0, 6000)
    got = layout.ordered_running_sum(df, "id", F.lit(1), "n", ranges=2000)
    assert got.where(F.col("n") != F.col("id") + 1).count() == 0 and got.count() == 6000


def test_cut_lineage_reads_back_the_same_rows(spark):
    from tallyframe.operators.lineage import checkpoint_folder, cut_lineage

    df = spark.range(0, 100).selectExpr("id", "id % 7 AS k")
    assert checkpoint_folder(spark)
    cut = cut_lineage(df)
    assert sorted(tuple(r) for r in cut.collect()) == sorted(tuple(r) for r in df.collect())
    assert "Range" not in cut._jdf.queryExecution().optimizedPlan().toString()


def test_replayed_file_leaves_upserted_table_unchanged(spark, tmp_path):
    from tallyframe.streaming.fire import stream_upsert_by_row_id

    schema = "RowID string, CallType string, Delay float"
    arriving, out = str(tmp_path / "in"), str(tmp_path / "out")
    first = [("1-A", "Fire", 1.5), ("2-B", None, None), ("2-B", None, None)]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(arriving)
    spark.createDataFrame([("3-C", "Medical", 2.0)], schema).coalesce(1).write.mode("append").parquet(arriving)
    struct = spark.createDataFrame([], schema).schema
    before = stream_upsert_by_row_id(spark, arriving, struct, f"{out}/ck", f"{out}/table")
    want = sorted(map(str, [tuple(r) for r in before.collect()]))
    assert len(want) == 3
    # The first file arrives again under a new name, as a replay after a stop would.
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(arriving)
    after = stream_upsert_by_row_id(spark, arriving, struct, f"{out}/ck", f"{out}/table")
    assert sorted(map(str, [tuple(r) for r in after.collect()])) == want


def test_local_folders_are_shared_in_one_process_only():
    assert is_shared("file:/tmp/warehouse", "local[8]") and is_shared("hdfs://host/warehouse", "yarn") and is_shared("/tmp", "local")
    assert not is_shared("file:/tmp/warehouse", "yarn") and not is_shared("/tmp/warehouse", "local-cluster[2,1,1024]")


def test_unreadable_marks_end_the_replacement(spark, scratch):
    # A made-up attempt whose mark is broken must not count as nothing staged.
    attempt = os.path.join(scratch, "people", "1", "_ready")
    os.makedirs(attempt)
    with open(os.path.join(attempt, "part-0.json.gz"), "wb") as file:
        file.write(b"not compressed")
    store = FolderStore(os.path.join(scratch, "store"))
    store.replace(spark.range(3), "people")
    with pytest.raises(Exception):
        replace_with_own_summary(spark, store, "people", lambda t: t.limit(1), scratch)
    assert store.read(spark, "people").count() == 3
