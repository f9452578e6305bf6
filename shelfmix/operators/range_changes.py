"""Why shares change, what a load would change, and what a store's range lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmix.functions import round_share, share_of
from shelfmix.operators.compare import DEFAULT_PERIOD_A, DEFAULT_PERIOD_B
from shelfmix.operators.profile import link_products, sum_by_clean_name
from shelfmix.operators.selection import grand_total, valid_sales


def drop_load_impact(sales: DataFrame, good: DataFrame) -> DataFrame:
    """Names whose published share in a store would change if the rows of ``good`` were loaded.

    Nothing is written. Only stores with a new row are computed; both profiles
    come from one set of sums by name.
    """
    stores = good.select("store_id").distinct()
    old = sum_by_clean_name(valid_sales(sales, stores), ["store_id"]).withColumn("is_old", F.lit(True))
    new = sum_by_clean_name(valid_sales(good), ["store_id"]).withColumn("is_old", F.lit(False))
    units = old.unionByName(new).groupBy("store_id", "product_name").agg(
        F.sum(F.when(F.col("is_old"), F.col("name_units"))).alias("before"), F.sum("name_units").alias("after"))
    store = Window.partitionBy("store_id")
    shares = units.select(
        "store_id", "product_name",
        round_share(share_of(F.col("before"), F.sum("before").over(store))).alias("share_before"),
        round_share(share_of(F.col("after"), F.sum("after").over(store))).alias("share_after"),
        (F.col("after") - F.coalesce("before", F.lit(0))).alias("units_added"), F.col("before").isNull().alias("is_new"))
    return shares.where(F.col("is_new") | ~F.col("share_before").eqNullSafe(F.col("share_after")))


def _catalog_names(catalog: DataFrame) -> DataFrame:
    return catalog.where("product_id IS NOT NULL").groupBy("product_id").agg(F.min("product_name").alias("product_name"))


def share_change_drivers(sales: DataFrame, final_ids: DataFrame, catalog: DataFrame,
                         period_a=DEFAULT_PERIOD_A, period_b=DEFAULT_PERIOD_B) -> DataFrame:
    """Split each product's change of chain share into changes within stores and changes of store sizes.

    A store's weight is its share of the chain's units. A store without units
    in one period has weight 0 there and keeps the other period's shares, so
    opening or closing it counts as a change of size.
    """
    t = F.col("sold_at")
    in_a, in_b = ((t >= F.lit(p[0])) & (t < F.lit(p[1])) for p in (period_a, period_b))
    dated = valid_sales(sales).where(in_a | in_b)
    per_id = dated.groupBy("store_id", "product_id").agg(
        F.coalesce(F.sum(F.when(in_a, F.col("units"))), F.lit(0)).alias("a"), F.coalesce(F.sum(F.when(in_b, F.col("units"))), F.lit(0)).alias("b"))
    units = link_products(per_id, final_ids).groupBy("store_id", "product_id").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    store = Window.partitionBy("store_id")
    parts = units.withColumns({"store_a": F.sum("a").over(store), "store_b": F.sum("b").over(store),
                               "chain_a": grand_total(per_id, "a"), "chain_b": grand_total(per_id, "b")}).where("chain_a > 0 AND chain_b > 0")
    p_a, p_b = share_of("a", "store_a"), share_of("b", "store_b")
    parts = parts.select("product_id", share_of("store_a", "chain_a").alias("w_a"), share_of("store_b", "chain_b").alias("w_b"),
                         F.coalesce(p_a, p_b).alias("p_a"), F.coalesce(p_b, p_a).alias("p_b"))

    def total(expression: str, name: str) -> F.Column:
        return F.coalesce(F.sum(F.expr(expression)), F.lit(0.0)).alias(name)

    effects = parts.groupBy("product_id").agg(
        total("w_a * p_a", "share_a"), total("w_b * p_b", "share_b"),
        total("(w_a + w_b) / 2 * (p_b - p_a)", "within_effect"), total("(w_b - w_a) * (p_a + p_b) / 2", "store_effect"))
    return effects.join(_catalog_names(catalog), "product_id", "left").select(
        "product_id", "product_name", "share_a", "share_b", "within_effect", "store_effect")


def assortment_gaps(sales: DataFrame, final_ids: DataFrame, catalog: DataFrame, peers: DataFrame) -> DataFrame:
    """Catalog products that a store does not sell although some of its peers do.

    ``peers`` holds (store_id, other_store_id), the stores with the most similar
    mix. ``peer_share`` is the mean share over all peers, 0 where one lacks it.
    """
    per_id = valid_sales(sales).groupBy("store_id", "product_id").agg(F.sum("units").alias("units"))
    units = link_products(per_id, final_ids).groupBy("store_id", "product_id").agg(F.sum("units").alias("units"))
    share = share_of(F.col("units"), F.sum("units").over(Window.partitionBy("store_id")))
    sold = units.withColumn("share", share).where("units > 0").select("store_id", "product_id", "share")
    sizes = peers.groupBy("store_id").agg(F.count(F.lit(1)).alias("all_peers"))
    offered = (peers.select("store_id", "other_store_id").join(sold.withColumnRenamed("store_id", "other_store_id"), "other_store_id")
               .groupBy("store_id", "product_id").agg(F.count(F.lit(1)).cast("int").alias("n_peers"), F.sum("share").alias("shares")))
    return (offered.join(sold, ["store_id", "product_id"], "left_anti").join(sizes, "store_id").join(_catalog_names(catalog), "product_id")
            .select("store_id", "product_id", "product_name", "n_peers", (F.col("shares") / F.col("all_peers")).alias("peer_share")))
