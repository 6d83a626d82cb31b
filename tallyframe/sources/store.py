"""Named tables in a relational database or a folder, and replacing them safely.

A *store* reads and replaces whole tables by name.  :class:`JdbcStore` talks to a relational
database through Spark's JDBC source with caller-supplied connection options (credentials are
never printed: the store's ``repr`` hides them).  :class:`FolderStore` keeps each table as a
Parquet dataset under one folder; it serves the same jobs where no database is at hand.

:func:`replace_with_own_summary` replaces a table with a summary computed from that same table.
Spark plans lazily, so a plain overwrite would empty the table before the summary has read it.
The summary is therefore written to a staging folder first and the table is replaced from that
copy; a rerun after a stop finishes from the copy instead of summarising the replaced table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.layout import row_number_buckets

# Rows fetched per round trip when reading through JDBC; a positive value keeps drivers that
# otherwise buffer a whole result set (and run out of memory) streaming.
DEFAULT_FETCHSIZE = 10_000


@dataclass(frozen=True)
class FolderStore:
    """Tables as Parquet datasets ``<root>/<name><suffix>``."""

    root: str
    suffix: str = ""

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def read_ranges(
        self, spark: SparkSession, name: str, column: str, lower: int, upper: int, n: int
    ) -> DataFrame:
        """Files are already read in parallel splits; the range options only matter for
        databases, and like there they never filter."""
        return self.read(spark, name)

    def read_bucketed(self, spark: SparkSession, name: str, key: str, n: int) -> DataFrame:
        """The table plus ``bucket``: rows numbered by ``key``, modulo ``n`` (computed by Spark
        without a single-task window; rows may share a key or repeat)."""
        return row_number_buckets(self.read(spark, name), key, n, unique_key=False)

    def replace(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(self.path(name))


@dataclass(frozen=True)
class JdbcStore:
    """Tables of a relational database reached through JDBC."""

    url: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    fetchsize: int = DEFAULT_FETCHSIZE

    def __repr__(self) -> str:
        # An address may hold credentials anywhere, so only the driver's name is shown.
        return f"JdbcStore({self.url.split(':')[1] if ':' in self.url else ''!r})"

    def _reader(self, spark: SparkSession):
        return (
            spark.read.format("jdbc")
            .option("url", self.url)
            .option("fetchsize", str(self.fetchsize))
            .options(**self.options)
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self._reader(spark).option("dbtable", name).load()

    def read_ranges(
        self, spark: SparkSession, name: str, column: str, lower: int, upper: int, n: int
    ) -> DataFrame:
        """``n`` parallel reads, each a stride of ``column`` between the bounds.  The first
        read also takes NULL and everything below ``lower``, the last everything above
        ``upper``: the bounds shape the split and never filter."""
        return (
            self._reader(spark)
            .option("dbtable", name)
            .option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(n))
            .load()
        )

    def read_bucketed(self, spark: SparkSession, name: str, key: str, n: int) -> DataFrame:
        """The table plus ``bucket``, numbered by ``key`` inside the database and read as ``n``
        parallel bucket ranges."""
        query = bucketed_query(name, key, n)
        return (
            self._reader(spark)
            .option("dbtable", f"({query}) AS b")
            .option("partitionColumn", "bucket")
            .option("lowerBound", "0")
            .option("upperBound", str(n))
            .option("numPartitions", str(n))
            .load()
        )

    def write_options(self, name: str) -> dict[str, str]:
        """Spark drops and creates the table anew unless told to truncate it, which lets the new
        rows have other columns than the old."""
        return {"url": self.url, "dbtable": name} | self.options

    def replace(self, df: DataFrame, name: str) -> None:
        df.write.format("jdbc").mode("overwrite").options(**self.write_options(name)).save()


def bucketed_query(table: str, key: str, n: int) -> str:
    """SQL that numbers a table's rows by ``key`` and deals them into ``n`` buckets.

    The numbering is ordered, so every parallel range read sees the same buckets (an unordered
    ``row_number() over ()`` may number rows differently in each read).
    """
    return f'SELECT t.*, MOD(ROW_NUMBER() OVER (ORDER BY t."{key}"), {n}) AS bucket FROM {table} t'


def range_predicates(column: str, lower: int, upper: int, n: int) -> list[str]:
    """WHERE clauses splitting a table into ``n`` strides of ``column`` between the bounds, for
    ``spark.read.jdbc(predicates=...)``.  Every row satisfies exactly one clause: NULL and
    values below the first boundary go to the first, values above the last to the last."""
    if n <= 1 or upper - lower < 2:
        return ["1=1"]
    n = min(n, upper - lower)
    stride = (upper - lower) // n
    cuts = [lower + stride * i for i in range(1, n)]
    q = f'"{column}"'
    preds = [f"{q} < {cuts[0]} OR {q} IS NULL"]
    preds += [f"{q} >= {a} AND {q} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{q} >= {cuts[-1]}")
    return preds


Store = FolderStore | JdbcStore


def default_staging_root(spark: SparkSession) -> str:
    """Staging folder on the shared storage the cluster names as its checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir (shared storage) or pass staging_root")
    return f"{base.rstrip('/')}/tallyframe-staging"


def _mark(spark: SparkSession, path: str, attempt: str) -> None:
    spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("errorifexists").json(path)


def _marked(spark: SparkSession, pattern: str) -> set[str]:
    try:
        return {r.attempt for r in spark.read.schema("attempt string").json(pattern).collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def replace_with_own_summary(
    spark: SparkSession,
    store: Store,
    name: str,
    summarize: Callable[[DataFrame], DataFrame],
    staging_root: str | None = None,
) -> DataFrame:
    """Replace table ``name`` with ``summarize(<the table>)`` without ever leaving it empty or
    partial for good.

    1. If an earlier run staged a summary but did not finish replacing, resume from it.
    2. Otherwise summarise the table into a new staging attempt and mark it ready.
    3. Replace the table from the staged copy, then mark the attempt done.

    The staged copy is kept after success.  Returns the staged summary.
    """
    root = staging_root or default_staging_root(spark)
    base = f"{root.rstrip('/')}/{name}"
    pending = sorted(_marked(spark, f"{base}/*/_ready") - _marked(spark, f"{base}/*/_done"))
    if pending:
        attempt = pending[-1]
    else:
        attempt = f"{base}/{time.time_ns():020d}-{uuid.uuid4().hex}"
        summarize(store.read(spark, name)).write.mode("errorifexists").parquet(f"{attempt}/data")
        _mark(spark, f"{attempt}/_ready", attempt)
    staged = spark.read.parquet(f"{attempt}/data")
    store.replace(staged, name)
    _mark(spark, f"{attempt}/_done", attempt)
    return staged

