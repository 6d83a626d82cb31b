"""Finding people who are registered more than once under slightly different spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.components import connected_components
from tallyframe.operators.joins import join_dimension
from tallyframe.operators.lineage import cut_lineage
from tallyframe.sources.tables import read_table


def compared_name(name: str = "full_name") -> Column:
    """The name in lower case, with single blanks between its parts and none around it."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def alike_names(names: DataFrame) -> DataFrame:
    """Links ``a, b`` that chain together all names one character apart on one ``birth_date``.

    ``names`` has each ``birth_date`` and ``name`` once, with a ``node``.  Every name is filed
    whole and once without each of its characters.  Names filed alike without the same character
    differ by a substitution there, and each of them by a deletion from a name filed whole.  So
    one link per filed name is enough, no pairs are compared, and a file never holds more than
    the names one edit away from it.
    """
    place = F.explode(F.sequence(F.lit(0), F.length("name"))).alias("without")
    rest = F.when(F.col("without") == 0, F.col("name")).otherwise(F.expr("overlay(name PLACING '' FROM without FOR 1)"))
    filed = names.select("birth_date", "node", "name", place).withColumn("rest", rest)
    files = Window.partitionBy("birth_date", "rest")
    whole = F.min(F.when(F.col("without") == 0, F.col("node"))).over(files)
    substituted = F.min("node").over(Window.partitionBy("birth_date", "rest", "without"))
    return filed.select(F.col("node").alias("a"), F.coalesce(whole, substituted).alias("b")).where("a <> b")


def match_people(citizens: DataFrame) -> DataFrame:
    """Per registration its ``id``, the ``person_id`` (the smallest id among the registrations
    that are the same person) and that person's ``registrations``.

    Two registrations match when they share a birth date and their compared names differ by at
    most one character inserted, deleted or replaced; matches chain.  One without a birth date
    or name matches no other.
    """
    named = cut_lineage(citizens.select("id", "birth_date", compared_name().alias("name")))
    known = F.col("birth_date").isNotNull() & F.col("name").isNotNull()
    names = cut_lineage(named.where(known).groupBy("birth_date", "name").agg(F.min("id").alias("node"), F.count("*").alias("n")))
    roots = cut_lineage(connected_components(alike_names(names)))
    rooted = join_dimension(names, roots, "node", "left").withColumn("person_id", F.coalesce("root", "node"))
    people = rooted.groupBy("person_id").agg(F.sum("n").alias("registrations"))
    found = cut_lineage(rooted.select("birth_date", "name", "person_id").join(people, "person_id"))
    return join_dimension(named, found, ["birth_date", "name"], "left").select(
        "id", F.coalesce("person_id", "id").alias("person_id"), F.coalesce("registrations", F.lit(1)).cast("bigint").alias("registrations")
    )


def citizens_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registration mapped to one person."""
    return match_people(read_table(spark, tables_dir, "citizens"))
