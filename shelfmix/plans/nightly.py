"""The nightly job: from landed export files to published profiles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmix.functions import round_share, share_of
from shelfmix.plans.curation import curate_transactions
from shelfmix.plans.loading import create_transactions_table, read_transactions, repair_quarantined
from shelfmix.plans.publish import publish_detail


def nightly_refresh(sales: DataFrame, drops: DataFrame, final_ids: DataFrame, catalog: DataFrame, table: str, run_dir: str,
                    bi_folders: Iterable[str] = ("PowerBI", "Tableau")) -> DataFrame:
    """Load and mend new files, curate all transactions, and publish one share for each product of a store.

    ``table`` is the lasting transactions table; ``sales`` fills it on the first
    night. Every file is loaded once, so a run that is repeated, or follows one
    that was stopped, gives the same rows. ``run_dir`` is new for each run and
    gets the curated table and the published files. Nothing is published if a
    store's shares don't add up.
    """
    spark = sales.sparkSession
    create_transactions_table(sales, table)
    repair_quarantined(drops, table)
    curated = curate_transactions(read_transactions(spark, table), final_ids, catalog, f"{run_dir}/curated")
    named = curated.groupBy("store_id", "product_name").agg(F.sum("units").alias("units"))
    share = share_of(F.col("units"), F.sum("units").over(Window.partitionBy("store_id")))
    named.withColumn("share", share).withColumn("sales_profile", round_share(F.col("share"))).write.parquet(f"{run_dir}/profile")
    profile = spark.read.parquet(f"{run_dir}/profile")
    wrong = profile.groupBy("store_id").agg(F.sum("share").alias("total")).where(F.abs(F.col("total") - 1) > 1e-9).count()
    if wrong:
        raise ValueError(f"the shares of {wrong} stores don't add up to 1")
    publish_detail(profile.withColumn("product_id", F.lit(None).cast("long")), f"{run_dir}/published", [f"{run_dir}/published/{f}" for f in bi_folders])
    return profile.select("store_id", "product_name", "units", "sales_profile")
