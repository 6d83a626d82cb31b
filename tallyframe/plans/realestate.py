"""House-sale analyses: one row of ``realestate`` is one sale (``No`` unique).

Besides summaries, a price model learns price per unit area from the sale's date, the house's
age, distance to transit, nearby stores and position, and predicts held-out sales.  Training and
scoring run as Spark ML jobs, so the work is spread over the cluster like any other stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ranking import top_k
from tallyframe.sources.store import FolderStore, Store
from tallyframe.sources.tables import read_table

FEATURES = [
    "TransactionDate", "HouseAge", "DistanceToMRT", "NumberConvenienceStores", "Latitude", "Longitude",
]
LABEL = "PriceOfUnitArea"
HOLDOUT_EVERY = 5


def price_by_stores(sales: DataFrame) -> DataFrame:
    """Per count of nearby stores: sales, mean, lowest and highest price per unit area."""
    summary = sales.groupBy("NumberConvenienceStores").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg(LABEL).alias("avg_price"),
        F.min(LABEL).alias("min_price"),
        F.max(LABEL).alias("max_price"),
    )
    return summary.orderBy("NumberConvenienceStores")


def preview_by_number(sales: DataFrame, k: int = 5, report: Callable[[str], None] = print) -> DataFrame:
    """Report the schema, then the ``k`` sales with the smallest sale number."""
    report(sales.schema.treeString())
    return top_k(sales, [F.asc("No")], k)


def is_holdout(no: str = "No"):
    """Held-out sales: sale number divisible by ``HOLDOUT_EVERY``."""
    return F.col(no) % F.lit(HOLDOUT_EVERY) == 0


def price_model(max_depth: int = 4, max_iter: int = 30, seed: int = 7) -> Pipeline:
    """Gradient-boosted trees over the six sale features.  Trees need no scaling and capture
    the strongly non-linear effect of distance to transit."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(
        featuresCol="features", labelCol=LABEL, predictionCol="prediction",
        maxDepth=max_depth, maxIter=max_iter, stepSize=0.1, subsamplingRate=0.8, seed=seed,
    )
    return Pipeline(stages=[assembler, gbt])


def predict_held_out(sales: DataFrame) -> DataFrame:
    """Fit on sales whose number is not divisible by 5, predict the others:
    ``No, price, prediction``.  ``No`` is never a feature; held-out labels are never seen."""
    train = sales.where(~is_holdout())
    test = sales.where(is_holdout())
    model = price_model().fit(train.select(*FEATURES, LABEL))
    scored = model.transform(test.select("No", *FEATURES, LABEL))
    return scored.select("No", F.col(LABEL).alias("price"), F.col("prediction").cast("double"))


def preview_store_table(
    spark: SparkSession, store: Store, name: str = "realestate", k: int = 5,
    report: Callable[[str], None] = print,
) -> DataFrame:
    """Load the sales table from a store, report its schema, return the first ``k`` by number."""
    return preview_by_number(store.read(spark, name), k, report)


def realestate_preview(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Load the sales table from a store, report its schema, return the first ``k`` by number."""
    return preview_store_table(spark, FolderStore(tables_dir, ".parquet"), "realestate", k)


def realestate_price_by_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per count of nearby stores: sales, mean, lowest and highest price per unit area."""
    return price_by_stores(read_table(spark, tables_dir, "realestate"))


def realestate_price_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on sales whose number is not divisible by 5, predict the others: ``No, price,
    prediction``. ``No`` is never a feature; held-out labels are never seen."""
    return predict_held_out(read_table(spark, tables_dir, "realestate"))


REALESTATE_PRICE_BY_STORES_SQL = (
    "SELECT NumberConvenienceStores, count(*) AS sales, avg(PriceOfUnitArea) AS avg_price, "
    "min(PriceOfUnitArea) AS min_price, max(PriceOfUnitArea) AS max_price FROM realestate GROUP BY 1"
)
REALESTATE_PREVIEW_SQL = "SELECT * FROM realestate ORDER BY No LIMIT 5"
