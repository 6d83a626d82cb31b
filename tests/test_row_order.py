"""Reports that promise an order return their rows in it."""

from __future__ import annotations

import pytest

from tallyframe.plans import citizens, fire, ratings, realestate


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job", [fire.fire_calls_by_year, ratings.ratings_votes_by_year, realestate.realestate_price_by_stores], ids=lambda j: j.__name__)
def test_first_column_ascends(spark, request, which, job):
    keys = [row[0] for row in job(spark, request.getfixturevalue(which)).collect()]
    assert len(keys) > 1 and keys == sorted(keys)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_largest_countries_come_first(spark, request, which):
    rows = [tuple(r) for r in citizens.citizens_by_country(spark, request.getfixturevalue(which)).collect()]
    assert len(rows) > 1 and rows == sorted(rows, key=lambda r: (-r[1], r[0] is not None, (r[0] or "").encode()))
