"""Prices over time: how long they held, and what other stores charged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmix.functions import utc_week_start


def priced_sales(sales: DataFrame) -> DataFrame:
    """Rows with units above 0 whose store, product, price and time are known."""
    known = [F.col(c).isNotNull() for c in ("store_id", "product_id", "price", "sold_at")]
    return sales.where(reduce(Column.__and__, known, F.col("units") > 0)).select("store_id", "product_id", "sold_at", "units", "price")


def price_periods(sales: DataFrame) -> DataFrame:
    """The spans in which a product kept one price in a store.

    Sales are read in the order of time, then price; a period ends where the
    price differs from that of the next sale. Numbering the periods, adding
    them up and finding the next one's start all use one shuffle by store and
    product.
    """
    product = Window.partitionBy("store_id", "product_id")
    in_order = product.orderBy("sold_at", "price")
    is_new = F.coalesce((F.lag("price").over(in_order) != F.col("price")).cast("int"), F.lit(1))
    numbered = priced_sales(sales).withColumn("is_new", is_new).withColumn("period", F.sum("is_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    periods = numbered.groupBy("store_id", "product_id", "period").agg(
        F.min("price").alias("price"), F.min("sold_at").alias("valid_from"), F.count(F.lit(1)).alias("n_sales"), F.sum("units").alias("units"))
    return periods.select("store_id", "product_id", "period", "price", "valid_from",
                          F.lead("valid_from").over(product.orderBy("period")).alias("valid_until"), "n_sales", "units")


def _latest_two(rows: DataFrame, keys: list[str], step: str) -> DataFrame:
    """Add ``seen``: the latest sale of earlier steps, and the latest one of a store other than that one's.

    Of equally late sales the dearest counts, then that of the lowest store.
    ``rows`` has those three in the struct ``sale``. Whichever store asks, one
    of the two is the latest sale elsewhere.
    """
    in_order = Window.partitionBy(*keys).orderBy(step, "sale")
    other = F.last(F.when(F.col("before.store") != F.col("sale.store"), F.col("before")), ignorenulls=True).over(in_order)
    earlier = Window.partitionBy(*keys).orderBy(step).rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("before", F.lag("sale").over(in_order)).withColumn("other", other).withColumn("seen", F.max(F.struct("sale", "other")).over(earlier)).drop("before", "other")


def sales_against_chain_price(sales: DataFrame) -> DataFrame:
    """Each sale beside the latest earlier sale of the same product in another store.

    An as-of join without a join: each product's sales are sorted by time once,
    and two running values answer for every store. A product's weeks are
    sorted apart, so that a best seller is not one task; what was sold before
    a week comes from one row for each store and week.
    """
    sale = F.struct(F.unix_micros("sold_at").alias("at"), "price", (-F.col("store_id")).alias("store"))
    dated = priced_sales(sales).withColumns({"sale": sale, "at": F.unix_micros("sold_at"), "week": F.unix_date(utc_week_start(F.col("sold_at")))})
    within = _latest_two(dated, ["product_id", "week"], "at")
    by_store = dated.groupBy("product_id", "week", "store_id").agg(F.max("sale").alias("sale"))
    before = _latest_two(by_store, ["product_id"], "week").groupBy("product_id", "week").agg(F.max("seen").alias("before"))
    both = within.join(before, ["product_id", "week"])
    found = F.coalesce(*[F.when(x["store"] != F.col("sale.store"), x) for x in (F.col("seen.sale"), F.col("seen.other"), F.col("before.sale"), F.col("before.other"))])
    return both.withColumn("found", found).select(
        "store_id", "product_id", "sold_at", "units", "price", F.col("found.price").alias("chain_price"), (-F.col("found.store")).alias("chain_store_id"),
        F.timestamp_micros("found.at").alias("chain_sold_at"), (F.col("price") - F.col("found.price")).alias("price_diff"))
