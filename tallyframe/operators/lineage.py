"""Cutting a DataFrame's lineage by writing it to the cluster's shared checkpoint folder.

The folder is the session's (``spark.checkpoint.dir`` or the context's checkpoint directory).
Where neither is set, a folder inside the session's warehouse directory is used.  On a cluster that
must be shared storage, too, and a folder of the local file system is refused.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate tables of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not is_shared(warehouse, spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{warehouse}/checkpoints"


def is_shared(folder: str, master: str) -> bool:
    """Whether the driver and all executors see the same folder: always when Spark runs in one
    process, else unless it is on the local file system."""
    return re.match(r"local($|\[)", master) is not None or not folder.startswith(("file:", "/"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the checkpoint folder and read back.

    Later jobs read the table instead of recomputing ``df``, a lost executor forces no
    recomputation from the sources, and values that depend on how rows were dealt out (such as
    partition numbers) stay fixed.  The table stays in the folder until its owner clears it.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Every query that runs inside removes its shuffle files when it ends."""
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
