"""The share that a product would have in a store that doesn't sell it yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmix.functions import share_of
from shelfmix.operators.profile import link_products
from shelfmix.operators.selection import valid_sales

#: Stores that are paired with products together.
STORES = 1_000


def expected_shares(sales: DataFrame, final_ids: DataFrame) -> DataFrame:
    """For every store and catalog product that only other stores sell, the share to expect.

    A factorisation of the store x product table of shares: a product's usual
    share, the median over its stores, times how far the store's shares lie
    from the usual ones, the median over its products. A wide range leaves less
    to each product. Medians keep promotions and odd stores from leading astray.
    """
    per_id = valid_sales(sales).groupBy("store_id", "product_id").agg(F.sum("units").alias("units"))
    units = link_products(per_id, final_ids).groupBy("store_id", "product_id").agg(F.sum("units").alias("units"))
    shares = units.withColumn("share", share_of(F.col("units"), F.sum("units").over(Window.partitionBy("store_id")))).where("units > 0").select("store_id", "product_id", "share")
    listed = final_ids.select(F.col("final_id").alias("product_id")).join(final_ids.select("product_id"), "product_id", "left_semi").distinct()
    sold = shares.join(listed, "product_id", "left_semi")
    usual = sold.groupBy("product_id").agg(F.percentile_approx("share", F.lit(0.5)).alias("usual"))
    breadth = sold.join(usual, "product_id").groupBy("store_id").agg(F.percentile_approx(F.col("share") / F.col("usual"), F.lit(0.5)).alias("breadth"))
    stores = shares.select("store_id").distinct().join(breadth, "store_id", "left")

    # Nearly every pair is in the result; blocks of stores keep the join an even one.
    blocks = F.lit(stores.agg(F.ceil(F.count(F.lit(1)) / STORES).cast("int")).first()[0])
    offered = usual.withColumn("block", F.explode(F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)) - 1)))
    pairs = offered.join(stores.withColumn("block", F.pmod(F.xxhash64("store_id"), F.greatest(blocks, F.lit(1))).cast("int")), "block")
    return pairs.join(sold, ["store_id", "product_id"], "left_anti").select(
        "store_id", "product_id", F.least(F.col("usual") * F.coalesce("breadth", F.lit(1.0)), F.lit(1.0)).alias("expected_share"))
