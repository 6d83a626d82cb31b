"""Fire-call analyses kept up to date while export files arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators.merge import merge_into, merge_parts
from tallyframe.operators.schemas import fire_call_raw_schema
from tallyframe.plans.fire import DEFAULT_YEAR, calls_in_year, month_of
from tallyframe.sources.files import CSV_OPTIONS
from tallyframe.streaming.common import latest_snapshot, limit_files, publish_snapshot, run_to_completion


def stream_calls_by_month(
    spark: SparkSession,
    input_dir: str,
    checkpoint_dir: str,
    output_path: str,
    year: int = DEFAULT_YEAR,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Responses per month of ``year`` over CSV export files arriving in ``input_dir``.

    Files are read with the declared 28-field record; rows whose date does not parse drop.  The
    per-month counts (at most twelve rows of state) are published after every batch.  Returns
    the newest published table once every available file is processed.
    """
    reader = limit_files(spark.readStream.options(**CSV_OPTIONS), files_per_batch)
    stream = reader.schema(fire_call_raw_schema()).csv(input_dir)
    counts = calls_in_year(stream, year).groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("fire_calls")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish_snapshot(output_path))
    run_to_completion(writer, checkpoint_dir, once)
    return latest_snapshot(spark, output_path)


def stream_upsert_by_row_id(
    spark: SparkSession,
    input_dir: str,
    schema: T.StructType,
    checkpoint_dir: str,
    target_path: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Merge fire-call rows arriving as Parquet files into a table keyed by ``RowID``: new
    responses are inserted, re-sent ones replace the stored row.  Returns the target table."""
    stream = limit_files(spark.readStream, files_per_batch).schema(schema).parquet(input_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, target_path, ["RowID"])

    run_to_completion(stream.writeStream.foreachBatch(merge), checkpoint_dir, once)
    return merge_parts(spark, target_path, ["RowID"])
