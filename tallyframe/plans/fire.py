"""Fire-call analyses: one row per unit's response to an emergency call.

The raw export keeps ``CallDate`` as ``MM/dd/yyyy`` text.  :func:`calls_in_year` parses it
strictly and keeps one calendar year; the questions (busiest months, neighborhoods, weeks, call
types and response delays) take that frame and return every group.  Counts are unit
responses, not distinct calls, and repeated rows count every time.  NULL is a group of its own
and text is compared exactly (``'Harbor Flats'`` and ``'Harbor Flats '`` differ).

Each question has a DataFrame-level function (``calls -> answer``) and a job-level function
named after the question that reads a folder of tables.  The ``*_SQL`` constants state the same
answers in DuckDB SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.dates import call_date_is_readable, parse_call_date, year_range
from tallyframe.operators.lineage import cut_lineage
from tallyframe.operators.ranking import measure_then_keys, top_per_group
from tallyframe.operators.schemas import (
    bind_schema,
    describe_view,
    fire_call_parsed_schema,
    fire_call_raw_schema,
)
from tallyframe.sources.files import read_csv_declared, read_csv_inferred, write_partitions_replacing
from tallyframe.sources.tables import read_table

DEFAULT_YEAR = 2018
# Relative standard deviation asked of the HyperLogLog++ distinct counts: about 1%, so nearly
# every estimate lands within a few percent of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


# ---------------------------------------------------------------------------------------------
# Preparing the calls
# ---------------------------------------------------------------------------------------------


def _dates_are_text(calls: DataFrame) -> bool:
    return isinstance(calls.schema["CallDate"].dataType, T.StringType)


def parsed_calls(raw: DataFrame) -> DataFrame:
    """All rows, ``CallDate`` parsed to a date (NULL where it is not a strict MM/dd/yyyy day).
    A table whose ``CallDate`` is already a date is returned unchanged."""
    if not _dates_are_text(raw):
        return raw
    return raw.withColumn("CallDate", parse_call_date("CallDate"))


def readable_calls(raw: DataFrame) -> DataFrame:
    """Rows whose ``CallDate`` parses, with the date parsed."""
    return parsed_calls(raw).where(F.col("CallDate").isNotNull())


def calls_in_year(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Responses of one calendar year, ``CallDate`` as a date, all other columns unchanged.

    The cheap text test ``endswith('/yyyy')`` runs before the parse, so the parser only sees
    that year's candidates; it cannot change the answer because a strict date of that year
    always ends that way.
    """
    if not _dates_are_text(raw):
        # Already a date (an ingested table): the range is pushed to the scan as is, and a
        # folder written by ``write_by_year`` is pruned to that year's sub-folder.
        if "year" in raw.columns:
            raw = raw.where(F.col("year") == year)
        return raw.where(year_range("CallDate", year))
    text_year = F.col("CallDate").endswith(f"/{year:04d}")
    parsed = parse_call_date("CallDate")
    columns = [parsed.alias(c) if c == "CallDate" else F.col(f"`{c}`") for c in raw.columns]
    return raw.where(text_year & year_range(parsed, year)).select(*columns)


def month_of(c: str = "CallDate"):
    return F.month(c).cast("int")


def week_of(c: str = "CallDate"):
    """ISO-8601 week (1 to 53) of a date.  Taken after the year filter, so 31 December in ISO
    week 1 of the next year joins week 1 of its own year."""
    return F.weekofyear(c).cast("int")


def year_of(c: str = "CallDate"):
    return F.year(c).cast("int")


# ---------------------------------------------------------------------------------------------
# The questions, on prepared calls
# ---------------------------------------------------------------------------------------------


def count_calls(calls: DataFrame) -> DataFrame:
    """One row: the number of responses (0 for none)."""
    return calls.agg(F.count(F.lit(1)).alias("count"))


def call_types(calls: DataFrame) -> DataFrame:
    """Distinct call types; NULL is one of them."""
    return calls.select("CallType").distinct()


def calls_by_month(calls: DataFrame) -> DataFrame:
    """Responses per month, busiest first."""
    counted = calls.groupBy(month_of().alias("month")).agg(F.count(F.lit(1)).alias("fire_calls"))
    return counted.orderBy(*measure_then_keys("fire_calls", ["month"]))


def calls_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Responses per neighborhood, busiest first."""
    counted = calls.groupBy("Neighborhood").agg(F.count(F.lit(1)).alias("fire_calls"))
    return counted.orderBy(*measure_then_keys("fire_calls", ["Neighborhood"]))


def delay_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Mean delay per neighborhood, slowest first; an all-NULL group has a NULL mean, last."""
    means = calls.groupBy("Neighborhood").agg(F.avg("Delay").alias("avg_response_time"))
    return means.orderBy(*measure_then_keys("avg_response_time", ["Neighborhood"]))


def calls_by_week(calls: DataFrame) -> DataFrame:
    """Responses per ISO week number, busiest first."""
    counted = calls.groupBy(week_of().alias("week")).agg(F.count(F.lit(1)).alias("fire_calls"))
    return counted.orderBy(*measure_then_keys("fire_calls", ["week"]))


def types_by_month(calls: DataFrame) -> DataFrame:
    """Responses per month and call type; a NULL type counts its rows."""
    counted = calls.groupBy(month_of().alias("month"), "CallType").agg(
        F.count(F.lit(1)).alias("num_of_calls")
    )
    return counted.orderBy(
        F.asc("month"), F.desc("num_of_calls"), F.asc_nulls_first("CallType")
    )


def types_by_month_non_null(calls: DataFrame) -> DataFrame:
    """As :func:`types_by_month` but counting non-NULL call types, as ``count(CallType)`` does
    in SQL: the NULL-type group is kept and shows 0."""
    counted = calls.groupBy(month_of().alias("month"), "CallType").agg(
        F.count("CallType").alias("num_of_calls")
    )
    return counted.orderBy(
        F.asc("month"), F.desc("num_of_calls"), F.asc_nulls_first("CallType")
    )


def delay_by_type(calls: DataFrame) -> DataFrame:
    """Mean delay per call type, slowest first."""
    means = calls.groupBy("CallType").agg(F.avg("Delay").alias("avg_delay"))
    return means.orderBy(*measure_then_keys("avg_delay", ["CallType"]))


def delay_by_year_type(calls: DataFrame) -> DataFrame:
    """Mean delay per call type and call year; year, then delay, descending."""
    means = calls.groupBy("CallType", year_of().alias("year")).agg(F.avg("Delay").alias("delay"))
    return means.orderBy(
        F.desc("year"), F.desc_nulls_last("delay"), F.asc_nulls_first("CallType")
    )


def top_type_per_month(calls: DataFrame) -> DataFrame:
    """The most frequent call type(s) of each month; ties all kept."""
    counted = calls.groupBy(month_of().alias("month"), "CallType").agg(
        F.count(F.lit(1)).alias("num_of_calls")
    )
    return top_per_group(counted, ["month"], [F.desc("num_of_calls")], k=1)


def slowest_type_per_year(readable: DataFrame) -> DataFrame:
    """For each year, the call type(s) with the highest mean delay; ties all kept.  A year
    whose means are all NULL returns all its types."""
    means = readable.groupBy("CallType", year_of().alias("year")).agg(
        F.avg("Delay").alias("delay")
    )
    return top_per_group(means, ["year"], [F.desc_nulls_last("delay")], k=1)


def distinct_calls_by_month(calls: DataFrame) -> DataFrame:
    """Per month, unit responses and distinct call numbers.

    Spark plans the distinct count as a second aggregation keyed on (month, CallNumber), so a
    busy month is spread over many tasks instead of one.
    """
    return calls.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.countDistinct("CallNumber").alias("calls"),
    )


def calls_by_year(readable: DataFrame) -> DataFrame:
    """Responses per calendar year, year ascending."""
    counted = readable.groupBy(year_of().alias("year")).agg(F.count(F.lit(1)).alias("fire_calls"))
    return counted.orderBy("year")


def busiest_week_per_year(readable: DataFrame) -> DataFrame:
    """For each year, the ISO week(s) with the most responses; ties all kept.  Late-December
    days in ISO week 1 stay in their calendar year and join its week 1."""
    counted = readable.groupBy(year_of().alias("year"), week_of().alias("week")).agg(
        F.count(F.lit(1)).alias("fire_calls")
    )
    return top_per_group(counted, ["year"], [F.desc("fire_calls")], k=1)


def top_neighborhoods_per_type(calls: DataFrame, k: int = 3) -> DataFrame:
    """For each call type, the neighborhoods ranked ``k`` or better by responses, with their
    rank as ``place``; ties at the boundary all kept."""
    counted = calls.groupBy("CallType", "Neighborhood").agg(F.count(F.lit(1)).alias("fire_calls"))
    ranked = top_per_group(counted, ["CallType"], [F.desc("fire_calls")], k=k, rank_col="place")
    return ranked.withColumn("place", F.col("place").cast("int"))


def delay_by_neighborhood_month(calls: DataFrame) -> DataFrame:
    """Responses and mean delay per neighborhood and month."""
    return calls.groupBy("Neighborhood", month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("fire_calls"), F.avg("Delay").alias("avg_delay")
    )


def delay_quantiles_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile delay per neighborhood, over non-NULL delays.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges partial
    summaries, so a neighborhood holding a large share of the calls never has to fit in one
    task.  ``delays`` is exact.
    """
    quantiles = F.percentile_approx("Delay", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        calls.where(F.col("Delay").isNotNull())
        .groupBy("Neighborhood")
        .agg(F.count(F.lit(1)).alias("delays"), quantiles.alias("_q"))
        .select(
            "Neighborhood",
            "delays",
            F.col("_q")[0].cast("double").alias("p50_delay"),
            F.col("_q")[1].cast("double").alias("p90_delay"),
        )
    )


def city_spellings(raw: DataFrame) -> DataFrame:
    """Per zip code, each spelling of ``City`` as entered (``Bay City``, ``BAY CITY``, ``BC``,
    NULL) with its rows and the number of spellings of that zip code: input for a cleaning map."""
    counted = raw.groupBy("Zipcode", "City").agg(F.count(F.lit(1)).alias("rows"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("Zipcode"))
    return counted.withColumn("spellings", spellings)


def delay_by_unit_type(readable: DataFrame) -> DataFrame:
    """Per unit type and call year: responses, mean delay and approximate 90th-percentile delay
    (over non-NULL delays), to compare how fast engines, medics and chiefs arrive."""
    return readable.groupBy("UnitType", year_of().alias("year")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("Delay").alias("avg_delay"),
        F.percentile_approx("Delay", 0.9, QUANTILE_ACCURACY).cast("double").alias("p90_delay"),
    )


def approx_distinct_calls_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Estimated distinct call numbers per neighborhood (HyperLogLog++, mergeable sketches)."""
    return calls.groupBy("Neighborhood").agg(
        F.approx_count_distinct("CallNumber", rsd=DISTINCT_RSD).alias("calls")
    )


def dedup_rows(raw: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal.  The partial aggregate removes copies
    inside every task before the shuffle, so a heavily repeated row never piles up."""
    return raw.distinct()


def bad_call_dates(raw: DataFrame) -> DataFrame:
    """Rows whose ``CallDate`` is NULL or not a strict MM/dd/yyyy day, with the raw text."""
    return raw.where(~call_date_is_readable("CallDate")).select("RowID", "CallNumber", "CallDate")


def bind_fire_call_record(raw: DataFrame) -> DataFrame:
    """All rows with ``CallDate`` parsed, bound to the 28-field record by column name."""
    return bind_schema(parsed_calls(raw), fire_call_parsed_schema())


def describe_calls(spark: SparkSession, calls: DataFrame, view: str = "fire_calls_in_year") -> DataFrame:
    """Register the calls as a temporary view and describe its columns."""
    calls.createOrReplaceTempView(view)
    return describe_view(spark, view)


# ---------------------------------------------------------------------------------------------
# The questions in Spark SQL, over a temporary view of the calls
# ---------------------------------------------------------------------------------------------

# Spark SQL text of each question over a view named ``calls``.  ``count(CallType)`` in the
# per-month-and-type question counts non-NULL types, so its NULL group shows 0.
SQL_QUESTIONS = {
    "call_types": "SELECT DISTINCT CallType FROM calls",
    "calls_by_month": (
        "SELECT CAST(month(CallDate) AS INT) AS month, count(*) AS fire_calls FROM calls "
        "GROUP BY 1 ORDER BY fire_calls DESC, month ASC NULLS FIRST"
    ),
    "calls_by_neighborhood": (
        "SELECT Neighborhood, count(*) AS fire_calls FROM calls GROUP BY 1 "
        "ORDER BY fire_calls DESC, Neighborhood ASC NULLS FIRST"
    ),
    "delay_by_neighborhood": (
        "SELECT Neighborhood, avg(Delay) AS avg_delay FROM calls GROUP BY 1 "
        "ORDER BY avg_delay DESC NULLS LAST, Neighborhood ASC NULLS FIRST"
    ),
    "calls_by_week": (
        "SELECT CAST(weekofyear(CallDate) AS INT) AS week, count(*) AS fire_calls FROM calls "
        "GROUP BY 1 ORDER BY fire_calls DESC, week ASC NULLS FIRST"
    ),
    "types_by_month_non_null": (
        "SELECT CAST(month(CallDate) AS INT) AS month, CallType, count(CallType) AS num_of_calls "
        "FROM calls GROUP BY 1, 2 ORDER BY month ASC, num_of_calls DESC, CallType ASC NULLS FIRST"
    ),
    "delay_by_year_type": (
        "SELECT CallType, CAST(year(CallDate) AS INT) AS year, avg(Delay) AS delay FROM calls "
        "GROUP BY 1, 2 ORDER BY year DESC, delay DESC NULLS LAST, CallType ASC NULLS FIRST"
    ),
}


def ask_in_sql(spark: SparkSession, calls: DataFrame, question: str, view: str | None = None) -> DataFrame:
    """Answer one of :data:`SQL_QUESTIONS` with Spark SQL over ``calls`` registered as a
    temporary view, by default under a name of its own.  Catalyst plans it exactly as the
    DataFrame form."""
    view = view or f"calls_{uuid.uuid4().hex}"
    calls.createOrReplaceTempView(view)
    return spark.sql(SQL_QUESTIONS[question].replace("FROM calls", f"FROM `{view}`"))


# ---------------------------------------------------------------------------------------------
# Loading the CSV export and writing results
# ---------------------------------------------------------------------------------------------


def read_export_inferred(spark: SparkSession, csv_path: str) -> DataFrame:
    """The CSV export with types inferred from the values; dates stay text."""
    return read_csv_inferred(spark, csv_path)


def read_export_declared(spark: SparkSession, csv_path: str) -> DataFrame:
    """The CSV export bound by position to the 28-field record; header names are ignored."""
    return read_csv_declared(spark, csv_path, fire_call_raw_schema())


def ingest_export(spark: SparkSession, csv_path: str, parsed_path: str, quarantine_path: str) -> DataFrame:
    """Load the CSV export into a typed table with parsed call dates.

    Lines whose ``CallDate`` is NULL, empty or not a strict MM/dd/yyyy day go unchanged, as
    text, to the quarantine table; together the two tables hold every line once.  Both are
    replaced whole, so rerunning (also after a stop part-way) gives the same two tables.  The
    export is scanned once per output rather than cached, so memory never bounds its size.
    Returns the parsed table as written.
    """
    raw = read_export_declared(spark, csv_path)
    raw.where(~call_date_is_readable("CallDate")).write.mode("overwrite").parquet(quarantine_path)
    readable_calls(raw).write.mode("overwrite").parquet(parsed_path)
    return spark.read.parquet(parsed_path)


def write_by_year(raw: DataFrame, folder: str) -> DataFrame:
    """Write the calls with a readable date under ``folder``, one sub-folder per call year.

    Only the years present in ``raw`` are replaced.  Returns the folder as read back, with
    ``year`` as an extra column; :func:`calls_in_year` on it reads only that year's sub-folder.
    """
    dated = readable_calls(raw).withColumn("year", year_of())
    write_partitions_replacing(dated, folder, "year")
    return raw.sparkSession.read.parquet(folder)


# The seven questions the report answers, in the order it reports them.
REPORT_QUESTIONS: list[tuple[str, Callable[[DataFrame], DataFrame]]] = [
    ("call types", call_types),
    ("responses per month", calls_by_month),
    ("responses per neighborhood", calls_by_neighborhood),
    ("mean delay per neighborhood", delay_by_neighborhood),
    ("responses per week", calls_by_week),
    ("responses per month and call type", types_by_month),
    ("mean delay per call type", delay_by_type),
]


def report_answers(
    raw: DataFrame,
    year: int = DEFAULT_YEAR,
    report: Callable[[str], None] = print,
) -> DataFrame:
    """Read the export once, keep ``year``, cache it and answer the seven questions.

    Every row of each answer is reported, and returned as ``question, answer`` (the row as
    JSON).  The answers are written before the cache is released, so reading them does not read
    the export again.
    """
    calls = calls_in_year(raw, year).cache()
    report(f"responses in {year}: {calls.count()}")
    answers = []
    for question, ask in REPORT_QUESTIONS:
        answer = ask(calls)
        report(f"{question}:")
        for row in answer.toLocalIterator():
            report("  " + ", ".join(f"{k}={v}" for k, v in row.asDict().items()))
        answers.append(
            answer.select(F.lit(question).alias("question"), F.to_json(F.struct(*answer.columns)).alias("answer"))
        )
    result = answers[0]
    for more in answers[1:]:
        result = result.unionByName(more)
    written = cut_lineage(result)
    calls.unpersist()
    return written


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fire_calls")


def _year(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    """Responses of one calendar year, ``CallDate`` as a date, all other columns unchanged."""
    return calls_in_year(_raw(spark, tables_dir), year)


def fire_calls_in_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Responses of one calendar year, ``CallDate`` as a date, all other columns unchanged."""
    return _year(spark, tables_dir, year)


def fire_calls_count_in_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row: the number of responses (0 for none)."""
    return count_calls(_year(spark, tables_dir, year))


def fire_call_types(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct call types; NULL is one of them."""
    return call_types(_year(spark, tables_dir, year))


def fire_calls_by_month(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Responses per month, busiest first."""
    return calls_by_month(_year(spark, tables_dir, year))


def fire_calls_by_neighborhood(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Responses per neighborhood, busiest first."""
    return calls_by_neighborhood(_year(spark, tables_dir, year))


def fire_delay_by_neighborhood(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Mean delay per neighborhood, slowest first; an all-NULL group has a NULL mean, last."""
    return delay_by_neighborhood(_year(spark, tables_dir, year))


def fire_calls_by_week(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Responses per ISO week number, busiest first."""
    return calls_by_week(_year(spark, tables_dir, year))


def fire_types_by_month(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Responses per month and call type; a NULL type counts its rows."""
    return types_by_month(_year(spark, tables_dir, year))


def fire_types_by_month_non_null(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """As :func:`types_by_month` but counting non-NULL call types, as ``count(CallType)`` does in
    SQL: the NULL-type group is kept and shows 0."""
    return types_by_month_non_null(_year(spark, tables_dir, year))


def fire_delay_by_type(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Mean delay per call type, slowest first."""
    return delay_by_type(_year(spark, tables_dir, year))


def fire_delay_by_year_type(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Mean delay per call type and call year; year, then delay, descending."""
    return delay_by_year_type(_year(spark, tables_dir, year))


def fire_top_type_per_month(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The most frequent call type(s) of each month; ties all kept."""
    return top_type_per_month(_year(spark, tables_dir, year))


def fire_slowest_type_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each year, the call type(s) with the highest mean delay; ties all kept. A year whose
    means are all NULL returns all its types."""
    return slowest_type_per_year(readable_calls(_raw(spark, tables_dir)))


def fire_distinct_calls_by_month(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per month, unit responses and distinct call numbers."""
    return distinct_calls_by_month(_year(spark, tables_dir, year))


def fire_calls_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses per calendar year, year ascending."""
    return calls_by_year(readable_calls(_raw(spark, tables_dir)))


def fire_busiest_week_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each year, the ISO week(s) with the most responses; ties all kept. Late-December days in
    ISO week 1 stay in their calendar year and join its week 1."""
    return busiest_week_per_year(readable_calls(_raw(spark, tables_dir)))


def fire_top_neighborhoods_per_type(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, k: int = 3
) -> DataFrame:
    """For each call type, the neighborhoods ranked ``k`` or better by responses, with their rank
    as ``place``; ties at the boundary all kept."""
    return top_neighborhoods_per_type(_year(spark, tables_dir, year), k)


def fire_delay_by_neighborhood_month(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Responses and mean delay per neighborhood and month."""
    return delay_by_neighborhood_month(_year(spark, tables_dir, year))


def fire_delay_quantiles_by_neighborhood(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Approximate median and 90th-percentile delay per neighborhood, over non-NULL delays."""
    return delay_quantiles_by_neighborhood(_year(spark, tables_dir, year))


def fire_approx_distinct_calls_by_neighborhood(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Estimated distinct call numbers per neighborhood (HyperLogLog++, mergeable sketches)."""
    return approx_distinct_calls_by_neighborhood(_year(spark, tables_dir, year))


def fire_city_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zip code, each spelling of ``City`` with its rows and the zip code's spelling count."""
    return city_spellings(_raw(spark, tables_dir))


def fire_delay_by_unit_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit type and call year: responses, mean delay and approximate 90th-percentile delay
    (over non-NULL delays), to compare how fast engines, medics and chiefs arrive."""
    return delay_by_unit_type(readable_calls(_raw(spark, tables_dir)))


def fire_calls_dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct row once; NULLs compare equal. The partial aggregate removes copies inside
    every task before the shuffle, so a heavily repeated row never piles up."""
    return dedup_rows(_raw(spark, tables_dir))


def fire_bad_call_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose ``CallDate`` is NULL or not a strict MM/dd/yyyy day, with the raw text."""
    return bad_call_dates(_raw(spark, tables_dir))


def fire_calls_schema_bind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows with ``CallDate`` parsed, bound to the 28-field record by column name."""
    return bind_fire_call_record(_raw(spark, tables_dir))


def fire_calls_describe(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Register the calls as a temporary view and describe its columns."""
    return describe_calls(spark, _year(spark, tables_dir, year))


def fire_calls_by_month_sql(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Responses per month, asked in Spark SQL over a view of the year's calls."""
    return ask_in_sql(spark, _year(spark, tables_dir, year), "calls_by_month")


def fire_call_essentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four columns the fire-call questions use, for every row."""
    return _raw(spark, tables_dir).select("CallType", "CallDate", "Neighborhood", "Delay")


def fire_calls_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with ``CallDate`` parsed in place (NULL where it does not parse)."""
    return parsed_calls(_raw(spark, tables_dir))


def fire_calls_report(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Read the export once, keep ``year``, cache it and answer the seven questions."""
    return report_answers(_raw(spark, tables_dir), year)


# ---------------------------------------------------------------------------------------------
# The same answers in DuckDB SQL over the raw ``fire_calls`` table
# ---------------------------------------------------------------------------------------------

# Strict MM/dd/yyyy parse: exact text shape, then a real calendar day.
CALL_DATE_SQL = (
    "CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) END"
)
PARSED_CALLS_SQL = f"SELECT * REPLACE ({CALL_DATE_SQL} AS CallDate) FROM fire_calls"
READABLE_CALLS_SQL = f"SELECT * FROM ({PARSED_CALLS_SQL}) AS p WHERE CallDate IS NOT NULL"
CALLS_IN_2018_SQL = f"SELECT * FROM ({PARSED_CALLS_SQL}) AS p WHERE year(CallDate) = 2018"

FIRE_CALLS_IN_YEAR_SQL = CALLS_IN_2018_SQL
FIRE_CALLS_COUNT_IN_YEAR_SQL = f"SELECT count(*) AS count FROM ({CALLS_IN_2018_SQL}) AS c"
FIRE_CALL_TYPES_SQL = f"SELECT DISTINCT CallType FROM ({CALLS_IN_2018_SQL}) AS c"
FIRE_CALLS_BY_MONTH_SQL = (
    f"SELECT CAST(month(CallDate) AS INT) AS month, count(*) AS fire_calls "
    f"FROM ({CALLS_IN_2018_SQL}) AS c GROUP BY 1"
)
FIRE_CALLS_BY_NEIGHBORHOOD_SQL = (
    f"SELECT Neighborhood, count(*) AS fire_calls FROM ({CALLS_IN_2018_SQL}) AS c GROUP BY 1"
)
FIRE_DELAY_BY_NEIGHBORHOOD_SQL = (
    f"SELECT Neighborhood, avg(Delay) AS avg_response_time FROM ({CALLS_IN_2018_SQL}) AS c GROUP BY 1"
)
FIRE_CALLS_BY_WEEK_SQL = (
    f"SELECT CAST(weekofyear(CallDate) AS INT) AS week, count(*) AS fire_calls "
    f"FROM ({CALLS_IN_2018_SQL}) AS c GROUP BY 1"
)
FIRE_TYPES_BY_MONTH_SQL = (
    f"SELECT CAST(month(CallDate) AS INT) AS month, CallType, count(*) AS num_of_calls "
    f"FROM ({CALLS_IN_2018_SQL}) AS c GROUP BY 1, 2"
)
FIRE_TYPES_BY_MONTH_NON_NULL_SQL = (
    f"SELECT CAST(month(CallDate) AS INT) AS month, CallType, count(CallType) AS num_of_calls "
    f"FROM ({CALLS_IN_2018_SQL}) AS c GROUP BY 1, 2"
)
FIRE_DELAY_BY_TYPE_SQL = (
    f"SELECT CallType, avg(Delay) AS avg_delay FROM ({CALLS_IN_2018_SQL}) AS c GROUP BY 1"
)
FIRE_DELAY_BY_YEAR_TYPE_SQL = (
    f"SELECT CallType, CAST(year(CallDate) AS INT) AS year, avg(Delay) AS delay "
    f"FROM ({CALLS_IN_2018_SQL}) AS c GROUP BY 1, 2"
)
FIRE_TOP_TYPE_PER_MONTH_SQL = (
    "SELECT month, CallType, num_of_calls FROM ("
    "SELECT *, rank() OVER (PARTITION BY month ORDER BY num_of_calls DESC) AS place "
    f"FROM ({FIRE_TYPES_BY_MONTH_SQL}) AS t) AS r WHERE place = 1"
)
FIRE_SLOWEST_TYPE_PER_YEAR_SQL = (
    "SELECT CallType, year, delay FROM ("
    "SELECT *, rank() OVER (PARTITION BY year ORDER BY delay DESC NULLS LAST) AS place FROM ("
    "SELECT CallType, CAST(year(CallDate) AS INT) AS year, avg(Delay) AS delay "
    f"FROM ({READABLE_CALLS_SQL}) AS c GROUP BY 1, 2) AS m) AS r WHERE place = 1"
)
FIRE_DISTINCT_CALLS_BY_MONTH_SQL = (
    "SELECT CAST(month(CallDate) AS INT) AS month, count(*) AS responses, "
    f"count(DISTINCT CallNumber) AS calls FROM ({CALLS_IN_2018_SQL}) AS c GROUP BY 1"
)
FIRE_CALLS_BY_YEAR_SQL = (
    f"SELECT CAST(year(CallDate) AS INT) AS year, count(*) AS fire_calls "
    f"FROM ({READABLE_CALLS_SQL}) AS c GROUP BY 1"
)
FIRE_BUSIEST_WEEK_PER_YEAR_SQL = (
    "SELECT year, week, fire_calls FROM ("
    "SELECT *, rank() OVER (PARTITION BY year ORDER BY fire_calls DESC) AS place FROM ("
    "SELECT CAST(year(CallDate) AS INT) AS year, CAST(weekofyear(CallDate) AS INT) AS week, "
    f"count(*) AS fire_calls FROM ({READABLE_CALLS_SQL}) AS c GROUP BY 1, 2) AS w) AS r "
    "WHERE place = 1"
)
FIRE_TOP_NEIGHBORHOODS_PER_TYPE_SQL = (
    "SELECT CallType, Neighborhood, fire_calls, CAST(place AS INT) AS place FROM ("
    "SELECT *, rank() OVER (PARTITION BY CallType ORDER BY fire_calls DESC) AS place FROM ("
    "SELECT CallType, Neighborhood, count(*) AS fire_calls "
    f"FROM ({CALLS_IN_2018_SQL}) AS c GROUP BY 1, 2) AS n) AS r WHERE place <= 3"
)
FIRE_DELAY_BY_NEIGHBORHOOD_MONTH_SQL = (
    "SELECT Neighborhood, CAST(month(CallDate) AS INT) AS month, count(*) AS fire_calls, "
    f"avg(Delay) AS avg_delay FROM ({CALLS_IN_2018_SQL}) AS c GROUP BY 1, 2"
)
FIRE_CALLS_DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM fire_calls"
FIRE_CITY_SPELLINGS_SQL = (
    "SELECT Zipcode, City, count(*) AS rows, count(*) OVER (PARTITION BY Zipcode) AS spellings "
    "FROM fire_calls GROUP BY Zipcode, City"
)
FIRE_CALL_ESSENTIALS_SQL = "SELECT CallType, CallDate, Neighborhood, Delay FROM fire_calls"
FIRE_BAD_CALL_DATES_SQL = (
    f"SELECT RowID, CallNumber, CallDate FROM fire_calls WHERE ({CALL_DATE_SQL}) IS NULL"
)
FIRE_CALLS_SCHEMA_BIND_SQL = (
    "SELECT CAST(CallNumber AS INT) AS CallNumber, UnitID, CAST(IncidentNumber AS INT) AS "
    "IncidentNumber, CallType, CallDate, WatchDate, CallFinalDisposition, AvailableDtTm, "
    "Address, City, Zipcode, Battalion, StationArea, Box, OriginalPriority, Priority, "
    "FinalPriority, ALSUnit, CallTypeGroup, NumAlarms, UnitType, UnitSequenceInCallDispatch, "
    "FirePreventionDistrict, SupervisorDistrict, Neighborhood, Location, RowID, Delay "
    f"FROM ({PARSED_CALLS_SQL}) AS p"
)
