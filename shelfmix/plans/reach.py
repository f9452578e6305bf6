"""How many different products groups of stores sell, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmix.functions import utc_month_start
from shelfmix.operators.profile import link_products


def write_reach_summaries(sales: DataFrame, final_ids: DataFrame, out_dir: str) -> None:
    """One bitmap of the products sold for each store and month, as a table in ``out_dir``.

    Products get numbers first, which are kept beside the bitmaps. A bitmap is
    stored in parts of 4 KB, one for 32,768 products, and only where it has any.
    """
    spark = sales.sparkSession
    sold = sales.where("units > 0 AND store_id IS NOT NULL AND product_id IS NOT NULL AND sold_at IS NOT NULL")
    monthly = link_products(sold.select("store_id", "product_id", utc_month_start(F.col("sold_at")).alias("month")).distinct(), final_ids)
    monthly.select("product_id").distinct().select("product_id", (F.monotonically_increasing_id() + 1).alias("number")).write.parquet(f"{out_dir}/products")
    numbered = monthly.join(spark.read.parquet(f"{out_dir}/products"), "product_id")
    (numbered.groupBy("store_id", "month", F.bitmap_bucket_number("number").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("products"))
     .write.parquet(f"{out_dir}/months"))


def product_reach(groups: DataFrame, spark: SparkSession, out_dir: str) -> DataFrame:
    """Exact number of products that each group of stores sold, by month and to date.

    ``groups`` has request_id and store_id. Only summaries are read: a product
    that several stores sold is the same bit in each, so it counts once. A month
    in which no store of the group sold anything has no row.
    """
    months = spark.read.parquet(f"{out_dir}/months")
    united = groups.join(months, "store_id").groupBy("request_id", "part", "month").agg(F.bitmap_or_agg("products").alias("products"))
    in_order = Window.partitionBy("request_id", "part").orderBy("month")
    to_date = F.bitmap_count(F.bitmap_or_agg("products").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    counted = united.select("request_id", "part", "month", F.bitmap_count("products").alias("n"), to_date.alias("to_date"))
    added = counted.withColumn("new", F.col("to_date") - F.lag("to_date", 1, 0).over(in_order)).groupBy("request_id", "month").agg(F.sum("n").alias("n_products"), F.sum("new").alias("new"))
    so_far = F.sum("new").over(Window.partitionBy("request_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return added.select("request_id", "month", "n_products", so_far.alias("n_products_to_date"))
