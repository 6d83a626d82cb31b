"""Physical plans: filters and projections reach the Parquet scan, the catalogue is broadcast
only after its size is checked, no Python runs per row, and no window spans a whole table."""

from __future__ import annotations

import pytest

from tallyframe.plans import citizens, fire, ratings, realestate, sensors


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_BATCH_QUERIES = [
    fire.fire_calls_by_month, fire.fire_calls_by_neighborhood, fire.fire_delay_by_neighborhood,
    fire.fire_calls_by_week, fire.fire_types_by_month, fire.fire_top_type_per_month,
    fire.fire_slowest_type_per_year, fire.fire_distinct_calls_by_month, fire.fire_calls_dedup_rows,
    fire.fire_delay_quantiles_by_neighborhood, fire.fire_top_neighborhoods_per_type,
    ratings.ratings_enriched, ratings.ratings_histogram, ratings.ratings_by_genres,
    ratings.ratings_genre_by_year, ratings.ratings_genre_average, ratings.ratings_per_movie,
    ratings.ratings_top_movies, ratings.ratings_user_activity, ratings.ratings_orphan_votes,
    ratings.ratings_median_by_genres, ratings.ratings_by_single_genre,
    sensors.iot_hot_countries, sensors.iot_hourly_country_stats, sensors.iot_resent_readings_dedup,
    sensors.iot_temp_quantiles_by_country, sensors.iot_split_by_size, sensors.iot_split_by_sample,
    citizens.citizens_by_country, citizens.citizens_row_number_buckets,
    realestate.realestate_price_by_stores,
]


@pytest.mark.parametrize("job", ALL_BATCH_QUERIES, ids=[j.__name__ for j in ALL_BATCH_QUERIES])
def test_no_python_per_row(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fire_year_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(fire.fire_calls_by_month(spark, sf001))
    assert "StringEndsWith(CallDate,/2018)" in plan
    assert "ReadSchema: struct<CallDate:string>" in plan


def test_vote_year_and_genre_filters_reach_the_scans(spark, sf001):
    plan = _plan(ratings.ratings_genre_by_year(spark, sf001))
    assert "GreaterThanOrEqual(timestamp,1293840000)" in plan
    assert "StringContains(type,Comedy)" in plan
    assert "ReadSchema: struct<movieid:bigint,rating:double,timestamp:bigint>" in plan


def test_small_catalogue_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(ratings.ratings_enriched(spark, sf001))
    assert "BroadcastHashJoin" in _plan(ratings.ratings_histogram(spark, sf001))


def test_partial_aggregation_before_every_shuffle(spark, sf001):
    plan = _plan(ratings.ratings_user_activity(spark, sf001))
    assert "partial_count" in plan


def test_global_numbering_windows_are_partitioned(spark, sf001):
    plan = _plan(citizens.citizens_row_number_buckets(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    over_rows = [w for w in windows if "_total" not in w]
    over_totals = [w for w in windows if "_total" in w]
    # Rows are numbered in a window partitioned by key range; only the small table of range
    # totals is summed in a single partition.
    assert len(over_rows) == 1 and len(over_totals) == 1
    assert "], [_range#" in over_rows[0] and "], [id#" in over_rows[0]


def test_top_per_group_limits_before_the_window(spark, sf001):
    plan = _plan(fire.fire_top_neighborhoods_per_type(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_sensor_means_read_only_three_columns(spark, sf001):
    plan = _plan(sensors.iot_hot_countries(spark, sf001))
    assert "ReadSchema: struct<cn:string,temp:int,battery_level:int>" in plan
    assert "PushedFilters: [IsNotNull(temp), GreaterThan(temp,25)]" in plan


def test_reading_gaps_never_window_over_a_device(spark, sf001):
    plan = _plan(sensors.iot_reading_gaps(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("], [_range#" in w for w in windows)
