"""Fire-call analyses: every exact answer against DuckDB on the test tables, sort orders, and
small hand-made tables for the edge cases (ties, NULL groups, ISO weeks, bad dates)."""

from __future__ import annotations

import datetime as dt

import pytest
from tallyframe.operators.schemas import MissingColumnsError, fire_call_raw_schema
from tallyframe.plans import fire
from tests.oracle import assert_same, duck_rows

EXACT = [
    (fire.fire_calls_in_year, fire.FIRE_CALLS_IN_YEAR_SQL),
    (fire.fire_calls_count_in_year, fire.FIRE_CALLS_COUNT_IN_YEAR_SQL),
    (fire.fire_call_types, fire.FIRE_CALL_TYPES_SQL),
    (fire.fire_calls_by_month, fire.FIRE_CALLS_BY_MONTH_SQL),
    (fire.fire_calls_by_neighborhood, fire.FIRE_CALLS_BY_NEIGHBORHOOD_SQL),
    (fire.fire_delay_by_neighborhood, fire.FIRE_DELAY_BY_NEIGHBORHOOD_SQL),
    (fire.fire_calls_by_week, fire.FIRE_CALLS_BY_WEEK_SQL),
    (fire.fire_types_by_month, fire.FIRE_TYPES_BY_MONTH_SQL),
    (fire.fire_types_by_month_non_null, fire.FIRE_TYPES_BY_MONTH_NON_NULL_SQL),
    (fire.fire_delay_by_type, fire.FIRE_DELAY_BY_TYPE_SQL),
    (fire.fire_delay_by_year_type, fire.FIRE_DELAY_BY_YEAR_TYPE_SQL),
    (fire.fire_top_type_per_month, fire.FIRE_TOP_TYPE_PER_MONTH_SQL),
    (fire.fire_slowest_type_per_year, fire.FIRE_SLOWEST_TYPE_PER_YEAR_SQL),
    (fire.fire_distinct_calls_by_month, fire.FIRE_DISTINCT_CALLS_BY_MONTH_SQL),
    (fire.fire_calls_by_year, fire.FIRE_CALLS_BY_YEAR_SQL),
    (fire.fire_busiest_week_per_year, fire.FIRE_BUSIEST_WEEK_PER_YEAR_SQL),
    (fire.fire_top_neighborhoods_per_type, fire.FIRE_TOP_NEIGHBORHOODS_PER_TYPE_SQL),
    (fire.fire_delay_by_neighborhood_month, fire.FIRE_DELAY_BY_NEIGHBORHOOD_MONTH_SQL),
    (fire.fire_calls_dedup_rows, fire.FIRE_CALLS_DEDUP_ROWS_SQL),
    (fire.fire_bad_call_dates, fire.FIRE_BAD_CALL_DATES_SQL),
    (fire.fire_calls_schema_bind, fire.FIRE_CALLS_SCHEMA_BIND_SQL),
    (fire.fire_call_essentials, fire.FIRE_CALL_ESSENTIALS_SQL),
    (fire.fire_city_spellings, fire.FIRE_CITY_SPELLINGS_SQL),
    (fire.fire_calls_parsed, fire.PARSED_CALLS_SQL),
    (fire.fire_calls_by_month_sql, fire.FIRE_CALLS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def _raw(spark, rows):
    """Fire-call rows from (CallNumber, CallType, CallDate, Neighborhood, Delay) tuples; the
    other record columns are filled with fixed values."""
    schema = fire_call_raw_schema()
    full = []
    for i, (num, ctype, date, hood, delay) in enumerate(rows):
        rec = {f.name: None for f in schema.fields}
        rec.update(
            CallNumber=num, CallType=ctype, CallDate=date, Neighborhood=hood, Delay=delay,
            RowID=f"{num}-U{i}", UnitID=f"U{i}",
        )
        full.append(tuple(rec[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_iso_week_one_holds_new_years_eve(spark):
    raw = _raw(spark, [(1, "A", "01/01/2018", "N", 1.0), (2, "A", "12/31/2018", "N", 1.0)])
    got = fire.calls_by_week(fire.calls_in_year(raw)).collect()
    assert [(r.week, r.fire_calls) for r in got] == [(1, 2)]


def test_bad_dates_drop_without_error(spark):
    # Deliberately unreadable dates, made up for the test.
    bad = ["junk", "02/30/2018", "1/5/2018", "", None, "2018-03-04", "01/05/20180", " 01/05/2018"]
    raw = _raw(spark, [(i, "A", d, "N", 1.0) for i, d in enumerate(bad)] + [(99, "A", "03/04/2018", "N", 1.0)])
    assert fire.calls_in_year(raw).count() == 1
    assert fire.bad_call_dates(raw).count() == len(bad)
    kept = fire.readable_calls(raw).count()
    assert kept + fire.bad_call_dates(raw).count() == raw.count()


def test_ties_for_first_type_both_kept(spark):
    raw = _raw(spark, [(1, "A", "01/02/2018", "N", 1.0), (2, "B", "01/03/2018", "N", 1.0),
                       (3, None, "02/03/2018", "N", 1.0)])
    got = sorted((r.month, r.CallType or "") for r in fire.top_type_per_month(fire.calls_in_year(raw)).collect())
    assert got == [(1, "A"), (1, "B"), (2, "")]


def test_null_type_counted_by_rows_and_zero_by_values(spark):
    raw = _raw(spark, [(1, None, "01/02/2018", "N", 1.0), (2, None, "01/03/2018", "N", 1.0)])
    calls = fire.calls_in_year(raw)
    assert [tuple(r) for r in fire.types_by_month(calls).collect()] == [(1, None, 2)]
    assert [tuple(r) for r in fire.types_by_month_non_null(calls).collect()] == [(1, None, 0)]


def test_rows_of_one_call_count_separately(spark):
    raw = _raw(spark, [(7, "A", "05/05/2018", "N", 1.0), (7, "A", "05/05/2018", "N", 2.0)])
    calls = fire.calls_in_year(raw)
    assert fire.count_calls(calls).first()["count"] == 2
    row = fire.distinct_calls_by_month(calls).first()
    assert (row.responses, row.calls) == (2, 1)


def test_all_null_delay_sorts_last(spark):
    raw = _raw(spark, [(1, "A", "01/02/2018", "Quiet", None), (2, "A", "01/02/2018", "Busy", 4.0),
                       (3, "A", "01/02/2018", None, 2.0)])
    got = [(r.Neighborhood, r.avg_response_time) for r in fire.delay_by_neighborhood(fire.calls_in_year(raw)).collect()]
    assert got == [("Busy", 4.0), (None, 2.0), ("Quiet", None)]


def test_slowest_type_all_null_year_returns_all(spark):
    raw = _raw(spark, [(1, "A", "01/02/2017", "N", None), (2, "B", "01/02/2017", "N", None),
                       (3, "A", "01/02/2018", "N", 5.0), (4, "B", "01/02/2018", "N", 1.0)])
    got = sorted((r.year, r.CallType, r.delay) for r in fire.slowest_type_per_year(fire.readable_calls(raw)).collect())
    assert got == [(2017, "A", None), (2017, "B", None), (2018, "A", 5.0)]


def test_top_neighborhoods_keep_boundary_ties(spark):
    rows = []
    for hood, n in [("a", 5), ("b", 4), ("c", 3), ("d", 3), ("e", 1)]:
        rows += [(len(rows) + i, "T", "06/01/2018", hood, 1.0) for i in range(n)]
    got = fire.top_neighborhoods_per_type(fire.calls_in_year(_raw(spark, rows))).collect()
    assert sorted((r.Neighborhood, r.place) for r in got) == [("a", 1), ("b", 2), ("c", 3), ("d", 3)]


def test_sort_orders(spark, sf001):
    by_month = fire.fire_calls_by_month(spark, sf001).collect()
    counts = [r.fire_calls for r in by_month]
    assert counts == sorted(counts, reverse=True)
    by_type = fire.fire_types_by_month(spark, sf001).collect()
    keys = [(r.month, -r.num_of_calls) for r in by_type]
    assert keys == sorted(keys)
    delays = [r.avg_delay for r in fire.fire_delay_by_type(spark, sf001).collect() if r.avg_delay is not None]
    assert delays == sorted(delays, reverse=True)


def test_schema_bind_fails_on_missing_column(spark):
    raw = _raw(spark, [(1, "A", "01/02/2018", "N", 1.0)]).drop("Delay")
    with pytest.raises(MissingColumnsError, match="Delay"):
        fire.bind_fire_call_record(raw)


def test_describe_lists_parsed_types(spark, sf001):
    got = {r.col_name: r.data_type for r in fire.fire_calls_describe(spark, sf001).collect()}
    assert got["CallDate"] == "date"
    assert got["CallNumber"] == "bigint"
    assert got["Delay"] == "float"
    assert got["ALSUnit"] == "boolean"
    assert len(got) == 28


def _rank_ok(values, q, got):
    n = len(values)
    target = -(-q * n // 1)
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    return got in values and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_delay_quantiles_within_rank_band(spark, sf001):
    from tests.oracle import duck

    got = fire.fire_delay_quantiles_by_neighborhood(spark, sf001).collect()
    con = duck(sf001)
    rows = con.execute(
        f"SELECT Neighborhood, list(CAST(Delay AS DOUBLE)) FROM ({fire.CALLS_IN_2018_SQL}) c "
        "WHERE Delay IS NOT NULL GROUP BY 1"
    ).fetchall()
    truth = {k: sorted(v) for k, v in rows}
    assert len(got) == len(truth)
    for r in got:
        vals = truth[r.Neighborhood]
        assert r.delays == len(vals)
        assert _rank_ok(vals, 0.5, r.p50_delay)
        assert _rank_ok(vals, 0.9, r.p90_delay)


def test_approx_distinct_calls_within_five_percent(spark, sf001):
    got = {r.Neighborhood: r.calls for r in fire.fire_approx_distinct_calls_by_neighborhood(spark, sf001).collect()}
    exact = dict(duck_rows(sf001, f"SELECT Neighborhood, count(DISTINCT CallNumber) FROM ({fire.CALLS_IN_2018_SQL}) c GROUP BY 1"))
    assert set(got) == set(exact)
    good = sum(1 for k, v in exact.items() if abs(got[k] - v) <= 0.05 * v)
    assert good >= 0.95 * len(exact)


def test_year_filter_pushes_text_test_before_parse(spark, sf001):
    plan = fire.fire_calls_by_month(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EndsWith" in plan or "endswith" in plan.lower()


def test_calls_in_year_keeps_december_31(spark):
    raw = _raw(spark, [(1, "A", "12/31/2018", "N", 1.0), (2, "A", "01/01/2019", "N", 1.0)])
    got = fire.calls_in_year(raw).select("CallDate").collect()
    assert [r.CallDate for r in got] == [dt.date(2018, 12, 31)]


SQL_PARITY = {
    "call_types": fire.call_types,
    "calls_by_month": fire.calls_by_month,
    "calls_by_neighborhood": fire.calls_by_neighborhood,
    "delay_by_neighborhood": fire.delay_by_neighborhood,
    "calls_by_week": fire.calls_by_week,
    "types_by_month_non_null": fire.types_by_month_non_null,
    "delay_by_year_type": fire.delay_by_year_type,
}


@pytest.mark.parametrize("question", sorted(SQL_PARITY))
def test_sql_and_dataframe_forms_agree(spark, sf001, question):
    from tests.oracle import spark_rows

    calls = fire.calls_in_year(spark.read.parquet(f"{sf001}/fire_calls.parquet"))
    in_sql = fire.ask_in_sql(spark, calls, question)
    in_frames = SQL_PARITY[question](calls)
    assert spark_rows(in_sql) == spark_rows(in_frames)
    if question != "call_types":
        assert [tuple(r) for r in in_sql.collect()] == [tuple(r) for r in in_frames.collect()]


def test_parsing_leaves_real_dates_unchanged(spark, sf001):
    parsed = fire.readable_calls(spark.read.parquet(f"{sf001}/fire_calls.parquet"))
    again = fire.parsed_calls(parsed)
    assert again is parsed
    from tests.oracle import spark_rows

    assert spark_rows(fire.calls_by_month(fire.calls_in_year(parsed))) == spark_rows(
        fire.fire_calls_by_month(spark, sf001)
    )


def test_empty_input_gives_empty_groups_and_zero_count(spark):
    raw = _raw(spark, [(1, "A", "junk", "N", 1.0)])
    calls = fire.calls_in_year(raw)
    assert calls.count() == 0
    assert fire.count_calls(calls).first()["count"] == 0
    assert fire.calls_by_month(calls).count() == 0
    assert fire.top_type_per_month(calls).count() == 0


def test_delay_by_unit_type(spark, sf001):
    from tests.oracle import duck

    got = fire.fire_delay_by_unit_type(spark, sf001).collect()
    con = duck(sf001)
    rows = con.execute(
        "SELECT UnitType, CAST(year(CallDate) AS INT), count(*), avg(Delay), "
        "list(CAST(Delay AS DOUBLE)) FILTER (WHERE Delay IS NOT NULL) "
        f"FROM ({fire.READABLE_CALLS_SQL}) c GROUP BY 1, 2"
    ).fetchall()
    truth = {(t, y): (n, a, sorted(v or [])) for t, y, n, a, v in rows}
    assert len(got) == len(truth)
    for r in got:
        n, avg, values = truth[(r.UnitType, r.year)]
        assert r.responses == n
        assert (r.avg_delay is None and avg is None) or abs(r.avg_delay - avg) < 1e-9 * max(1.0, abs(avg))
        if values:
            assert _rank_ok(values, 0.9, r.p90_delay)


def test_year_folder_is_pruned(spark, sf001, tmp_path):
    from tests.oracle import spark_rows

    raw = spark.read.parquet(f"{sf001}/fire_calls.parquet")
    folder = fire.write_by_year(raw, str(tmp_path / "by_year"))
    calls = fire.calls_in_year(folder)
    plan = calls._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert spark_rows(fire.calls_by_month(calls)) == spark_rows(fire.fire_calls_by_month(spark, sf001))
