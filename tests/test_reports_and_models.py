"""Queries without a fixed answer, checked against what they must satisfy: previews return real
rows, the report answers the same questions as the single queries, and recommendations never
repeat a seen title."""

from __future__ import annotations

import json

import numpy as np

from tallyframe.plans import citizens, fire
from tests.oracle import spark_rows


def test_preview_returns_existing_rows(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/citizens.parquet")
    reports = []
    got = citizens.preview(table, 5, report=reports.append)
    rows = got.collect()
    assert len(rows) == min(5, table.count()) and len({r.id for r in rows}) == len(rows)
    assert got.join(table, got.columns, "left_anti").count() == 0
    assert "registered_at" in reports[0]


def test_preview_of_small_table_returns_all(spark):
    table = spark.createDataFrame([(1, "A"), (2, None)], "id bigint, country string")
    assert citizens.preview(table, 5, report=lambda _: None).count() == 2


def test_report_answers_match_single_questions(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/fire_calls.parquet")
    lines = []
    report = fire.report_answers(raw, report=lines.append)
    calls = fire.calls_in_year(raw)
    by_question = {}
    for row in report.collect():
        by_question.setdefault(row.question, []).append(json.loads(row.answer))
    assert len(by_question) == len(fire.REPORT_QUESTIONS)
    for question, ask in fire.REPORT_QUESTIONS:
        want = ask(calls)
        got = [tuple(d.get(c) for c in want.columns) for d in by_question[question]]
        assert len(got) == want.count()
        assert sorted(map(str, got)) == sorted(map(str, [tuple(r) for r in want.collect()]))
    assert lines[0].startswith("responses in 2018:")
    assert spark_rows(report)


def test_command_line_lists_and_runs_jobs(spark, sf0001, tmp_path, capsys):
    from tallyframe.__main__ import available_jobs, main

    jobs = available_jobs()
    assert "fire_calls_by_month" in jobs and "ratings_genre_by_year" in jobs
    assert all(not name.startswith("_") for name in jobs)
    assert main(["--list"]) == 0
    assert "fire_calls_by_month" in capsys.readouterr().out
    out = str(tmp_path / "by_month")
    assert main(["fire_calls_by_month", "--tables", sf0001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["month", "fire_calls"] and written.count() > 0
