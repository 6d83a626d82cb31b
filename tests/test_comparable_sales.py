"""Appraisals by the nearest sales, against all pairs and in odd places of the globe."""

from __future__ import annotations

import pandas as pd
import pytest

from tallyframe.plans import comparable_sales as CS
from tests.oracle import assert_same

SALE = "No bigint, Latitude double, Longitude double, PriceOfUnitArea double"


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_all_pairs(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(CS.realestate_comparable_sales(spark, tables), tables, CS.REALESTATE_COMPARABLE_SALES_SQL)


def test_search_is_spread_over_tasks(spark, sf001, monkeypatch):
    met, top = [], CS.top_per_group
    monkeypatch.setattr(CS, "POSITIONS_PER_TASK", 10)
    monkeypatch.setattr(CS, "top_per_group", lambda df, *a, **k: met.append(df.rdd.getNumPartitions()) or top(df, *a, **k))
    assert_same(CS.realestate_comparable_sales(spark, sf001), sf001, CS.REALESTATE_COMPARABLE_SALES_SQL)
    assert max(met) > 8


def test_scattered_and_crowded_places(spark, tmp_path):
    # A crowded block, a pair across the date line, one at each pole and a lone island.
    rows = [(i, 25.0, 121.5, float(i)) for i in range(40)]
    rows += [(100 + i, 25.0 + i * 1e-5, 121.5 + (i % 7) * 1e-4, 50.0 + i) for i in range(60)]
    rows += [(200, 10.0, 179.9999, 1.0), (201, 10.0, -179.9999, 2.0), (202, 90.0, 0.0, 3.0), (203, 89.9999, 170.0, 4.0), (204, -90.0, 5.0, 5.0), (205, -20.0, -30.0, 6.0)]
    columns = [c.split()[0] for c in SALE.split(", ")]
    pd.DataFrame(rows, columns=columns).to_parquet(tmp_path / "realestate.parquet")
    tables = str(tmp_path)
    assert_same(CS.realestate_comparable_sales(spark, tables), tables, CS.REALESTATE_COMPARABLE_SALES_SQL)


def test_few_sales(spark):
    sales = spark.createDataFrame([(1, 25.0, 121.5, 10.0), (2, 25.0, 121.5, 20.0), (3, None, None, 5.0)], SALE)
    got = {r.No: tuple(r)[1:] for r in CS.appraise_sales(sales).collect()}
    assert got == {1: (10.0, 20.0, 0), 2: (20.0, 10.0, 0), 3: (5.0, None, None)}
    assert [tuple(r) for r in CS.appraise_sales(sales.where("No = 1")).collect()] == [(1, 10.0, None, None)]
    assert CS.appraise_sales(sales.where("No = 0")).collect() == []
