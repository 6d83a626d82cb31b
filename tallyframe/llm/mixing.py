"""Mixing sources to target weights.

Every source gets a budget of words.  Its documents are put in a random order, by a hash of
their ids, and taken until the budget is spent; a budget above the source's size takes whole
further passes first.  Spark sorts all sources at once into ranges and sums sizes over them, so
no source, however large, passes through one task.  The sums are needed only to find one
document per source, where the cut falls: every other document compares its key with that one.
Documents are taken whole, so a source may miss its budget by half of that document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import join_dimension
from tallyframe.operators.layout import ordered_running_sum
from tallyframe.operators.lineage import cut_lineage
from tallyframe.sources.tables import read_table

# Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
# The mix holds this share of all words, and no source more than this multiple of its own.
MIX_SHARE = 1.5
MOST_PASSES = 2
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str = "text") -> Column:
    """Words separated by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")


def shuffle_key(id_col: str) -> Column:
    """A number that orders documents at random, the same in every run."""
    return F.xxhash64(F.lit("mix"), F.col(id_col))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its ``source_size`` and ``target`` in words, from ``sizes`` (source, size).

    Targets share ``MIX_SHARE`` of all words by weight.  Where that exceeds ``MOST_PASSES``
    times the source's size the target stops there, and the others share the excess by weight.
    The table has one row per source, which is all that its windows sort.
    """
    per_source = cut_lineage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), place % len(WEIGHTS) + 1)
    weighted = per_source.withColumn("_weight", weight).withColumn("_most", MOST_PASSES * F.col("source_size"))
    # The sources that reach their limit are those with the least room for each unit of weight.
    by_room = Window.orderBy(F.col("_most") / F.col("_weight"), F.asc_nulls_last("source"))
    everything, before = Window.partitionBy(), by_room.rowsBetween(Window.unboundedPreceding, -1)
    left = MIX_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0))
    weight_left = F.sum("_weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = weighted.withColumn("_unit", left / weight_left).withColumn("_room", F.col("_most") / F.col("_weight"))
    free = F.when(F.col("_room") > F.col("_unit"), F.struct("_room", "_unit"))
    unit = F.min(free).over(everything)["_unit"]
    target = F.when(F.col("_room") > F.col("_unit"), F.col("_weight") * F.coalesce(unit, F.lit(0.0))).otherwise(F.col("_most"))
    return shared.select("source", "source_size", target.cast("double").alias("target"))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``source, key, id, size`` per row, with the size in words and the key that orders a source."""
    return cut_lineage(docs.select(
        F.col(source_col).alias("source"), shuffle_key(id_col).alias("key"), F.col(id_col).alias("id"), word_count(text_col).alias("size")
    ))


def mixing_plan(sizes: DataFrame) -> DataFrame:
    """Per source of :func:`document_sizes`: ``source, source_size, target``, the whole
    ``passes``, and the ``last_key`` and ``last_id`` of the document that ends the last pass,
    null where there is none."""
    earlier = Window.orderBy(F.asc_nulls_first("source")).rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("bigint")
    passes = F.coalesce(F.expr("try_divide(_budget, source_size)").cast("bigint"), F.lit(0))
    targets = cut_lineage(
        source_targets(sizes)
        .withColumn("_start", F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
        .withColumn("_budget", budget).withColumn("passes", passes)
        .withColumn("_rest", F.col("_budget") - F.col("passes") * F.col("source_size"))
    )
    summed = ordered_running_sum(sizes, ["source", "key", "id"], "size", "_before", inclusive=False)
    placed = join_dimension(summed.withColumnRenamed("source", "_source"), targets, F.col("_source").eqNullSafe(F.col("source")))
    # The last document is the latest that brings its source nearer to the budget.
    nearer = 2 * (F.col("_rest") - (F.col("_before") - F.col("_start"))) >= F.col("size")
    last = placed.where(nearer & (F.col("_rest") > 0) & (F.col("size") > 0)).groupBy(F.col("source").alias("_source")).agg(F.max(F.struct("key", "id")).alias("_last"))
    found = targets.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
    return cut_lineage(found.select(
        "source", "source_size", "target", "passes", F.col("_last.key").alias("last_key"), F.col("_last.id").alias("last_id")
    ))


def times_taken(key: Column, id: Column) -> Column:
    """How often the mix takes a document, from its own key and id and its source's plan."""
    in_last_pass = F.struct(key, id) <= F.struct("last_key", "last_id")
    return F.col("passes") + F.when(F.col("last_key").isNotNull() & in_last_pass, 1).otherwise(0)


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself, with the columns of ``docs``: one row for each time a document is taken.

    Documents without words, null texts among them, and those after the last of a source taken
    less than once are left out.  A null source is a source of its own.  Rows that repeat an id
    are each taken as often as the first, so such copies of a source's last document can
    together miss the budget by more.
    """
    plan = mixing_plan(document_sizes(docs, id_col, text_col, source_col))
    worded = docs.where(F.col(text_col).rlike(WORD))
    keyed = worded.select(F.struct("*").alias("doc"), F.col(source_col).alias("doc_source"), shuffle_key(id_col).alias("key"), F.col(id_col).alias("id"))
    planned = join_dimension(keyed, plan, F.col("doc_source").eqNullSafe(F.col("source")))
    copies = F.sequence(F.lit(1), times_taken(F.col("key"), F.col("id")))
    return planned.where(times_taken(F.col("key"), F.col("id")) > 0).select("doc", F.explode(copies)).select("doc.*")


def documents_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size in words, its source's size and target, and the words the mix takes."""
    sizes = document_sizes(read_table(spark, tables_dir, "documents"))
    planned = join_dimension(sizes.withColumnRenamed("source", "doc_source"), mixing_plan(sizes), F.col("doc_source").eqNullSafe(F.col("source")))
    taken = F.col("size") * times_taken(F.col("key"), F.col("id"))
    return planned.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))
