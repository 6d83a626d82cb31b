"""Record types and binding a table to them by column name.

The fire-call record has 28 nullable fields.  A CSV export is bound to it by position (the
header's names are ignored); a table that already has named columns is bound by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fire-call record: 28 fields in export order, as (name, type).
FIRE_CALL_FIELDS: list[tuple[str, T.DataType]] = [
    ("CallNumber", T.IntegerType()),
    ("UnitID", T.StringType()),
    ("IncidentNumber", T.IntegerType()),
    ("CallType", T.StringType()),
    ("CallDate", T.StringType()),
    ("WatchDate", T.StringType()),
    ("CallFinalDisposition", T.StringType()),
    ("AvailableDtTm", T.StringType()),
    ("Address", T.StringType()),
    ("City", T.StringType()),
    ("Zipcode", T.IntegerType()),
    ("Battalion", T.StringType()),
    ("StationArea", T.StringType()),
    ("Box", T.StringType()),
    ("OriginalPriority", T.StringType()),
    ("Priority", T.StringType()),
    ("FinalPriority", T.IntegerType()),
    ("ALSUnit", T.BooleanType()),
    ("CallTypeGroup", T.StringType()),
    ("NumAlarms", T.IntegerType()),
    ("UnitType", T.StringType()),
    ("UnitSequenceInCallDispatch", T.IntegerType()),
    ("FirePreventionDistrict", T.StringType()),
    ("SupervisorDistrict", T.StringType()),
    ("Neighborhood", T.StringType()),
    ("Location", T.StringType()),
    ("RowID", T.StringType()),
    ("Delay", T.FloatType()),
]


def fire_call_raw_schema() -> T.StructType:
    """The record as exported: every date still text."""
    return T.StructType([T.StructField(n, t, True) for n, t in FIRE_CALL_FIELDS])


def fire_call_parsed_schema() -> T.StructType:
    """The record after loading: ``CallDate`` is a date."""
    return T.StructType(
        [T.StructField(n, T.DateType() if n == "CallDate" else t, True) for n, t in FIRE_CALL_FIELDS]
    )


class MissingColumnsError(ValueError):
    """A table lacks columns that its record type requires."""


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns to ``schema`` by exact (case-sensitive) name and cast to its types.

    Fails before any row is read if a record column is missing; columns outside the record
    are dropped.  Unlike ``DataFrame.to``, a missing nullable column is an error rather than a
    column of NULLs, and narrowing casts (bigint to int) are allowed.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"missing record columns: {', '.join(missing)}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def describe_view(spark: SparkSession, view: str) -> DataFrame:
    """Column names and types of a view as a table (``col_name, data_type, comment``).

    ``DESCRIBE`` reads the catalog only, never the data.
    """
    return spark.sql(f"DESCRIBE `{view}`")
