"""The transactions table for later analyses: no repeats, no invalid rows, one id and name per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmix.functions import clean_name
from shelfmix.operators.profile import link_products
from shelfmix.sources.tables import SALES_COLUMNS


def curate_transactions(sales: DataFrame, final_ids: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write the curated table under ``out_dir`` and return it.

    ``out_dir/checked`` keeps every distinct row with its number of copies, in
    one partition per verdict: 'kept', or the column it was rejected for. An
    error is raised unless kept, rejected and repeated rows add up to the input.
    """
    spark = sales.sparkSession
    verdict = (F.when(F.col("store_id").isNull(), "store_id").when(F.col("units").isNull() | (F.col("units") < 0), "units").otherwise("kept"))
    (sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).withColumn("verdict", verdict)
     .write.partitionBy("verdict").parquet(f"{out_dir}/checked"))
    checked = spark.read.parquet(f"{out_dir}/checked")
    seen, given = checked.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0], sales.count()
    if seen != given:
        raise ValueError(f"{given} rows were read, but {seen} were kept, rejected or repeated")

    # Names are cleaned after their rows are counted, and in the rows themselves only where no id gives the name.
    kept = link_products(checked.where("verdict = 'kept'").select(*SALES_COLUMNS), final_ids)
    spelt = kept.where("product_id IS NOT NULL").groupBy("product_id", "product_name").agg(F.count(F.lit(1)).alias("part"))
    counts = spelt.groupBy("product_id", clean_name(F.col("product_name")).alias("product_name")).agg(F.sum("part").alias("n"))
    usual = counts.groupBy("product_id").agg(
        F.min_by("product_name", F.when(F.col("product_name").isNotNull(), F.struct(-F.col("n"), F.col("product_name")))).alias("usual"))
    listed = catalog.groupBy("product_id").agg(F.min("product_name").alias("listed"), F.lit(True).alias("is_listed"))
    names = usual.join(listed, "product_id", "left").select(
        "product_id", F.when(F.col("is_listed"), F.col("listed")).otherwise(F.col("usual")).alias("one_name"))
    own = F.when(F.col("product_id").isNull(), clean_name(F.col("product_name"))).otherwise(F.col("one_name"))
    # A row per product, so that the transactions themselves are not shuffled again.
    kept.join(F.broadcast(names), "product_id", "left").withColumn("product_name", own).select(*SALES_COLUMNS).write.parquet(f"{out_dir}/transactions")
    return spark.read.parquet(f"{out_dir}/transactions")
