"""Each store's best sellers of the last days, kept up to date while sales arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmix.operators.profile import sum_by_clean_name
from shelfmix.operators.selection import valid_sales
from shelfmix.sources.files import path_exists

RECENT = "store_id long, sold_at timestamp, product_name string, units long"


def _as_of() -> F.Column:
    return F.max("sold_at").over(Window.partitionBy("store_id"))


def streaming_top_products(transactions: DataFrame, out_dir: str, checkpoint: str, k: int = 5, days: int = 7, available_now: bool = True):
    """Rank the names of each store by their units in the last ``days`` before its newest sale.

    The recent sales themselves, summed by store, name and time, are the state.
    After each micro-batch, older ones are forgotten: a store's newest sale only
    moves forward, so they can't count again. State and list are written to the
    one of two folders that holds the older version. A batch that is repeated
    after a stop starts from the same state as before. No store's sales have to
    fit in one task.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recent = sum_by_clean_name(valid_sales(batch).where("sold_at IS NOT NULL"), ["store_id", "sold_at"], out="units")
        before = f"{out_dir}/recent/slot={(batch_id + 1) % 2}"
        if batch_id and path_exists(spark, before):
            recent = recent.unionByName(spark.read.schema(RECENT).parquet(before))
        kept = recent.groupBy("store_id", "sold_at", "product_name").agg(F.sum("units").alias("units")).withColumn("as_of", _as_of())
        kept = kept.where(F.col("sold_at") > F.col("as_of") - F.expr(f"INTERVAL '{24 * days}' HOUR"))
        now = f"{out_dir}/recent/slot={batch_id % 2}"
        kept.select("store_id", "sold_at", "product_name", "units").write.mode("overwrite").parquet(now)
        names = spark.read.schema(RECENT).parquet(now).withColumn("as_of", _as_of()).groupBy("store_id", "product_name").agg(F.sum("units").alias("units"), F.max("as_of").alias("as_of"))
        order = Window.partitionBy("store_id").orderBy(F.desc("units"), "product_name")
        top = names.where("product_name IS NOT NULL AND units > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        (top.select("store_id", "rank", "product_name", "units", "as_of", F.lit(batch_id).alias("version"))
         .write.mode("overwrite").parquet(f"{out_dir}/top/slot={batch_id % 2}"))

    writer = transactions.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_top_products(spark: SparkSession, out_dir: str) -> DataFrame:
    """The list after the last finished micro-batch."""
    versions = spark.read.parquet(f"{out_dir}/top")
    newest = versions.agg(F.max("version")).scalar()
    return versions.where(F.col("version") == newest).select("store_id", "rank", "product_name", "units", "as_of")
