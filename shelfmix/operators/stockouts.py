"""Signs of empty shelves: a product stops selling for far longer than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmix.functions import utc_date
from shelfmix.operators.profile import link_products


#: Days whose sales are marked in one number.
SPAN = 64


def _marked_days() -> Column:
    """The days since 1970 that are marked in ``bits``, in order."""
    marked = F.filter(F.sequence(F.lit(0), F.lit(SPAN - 1)), lambda i: F.getbit("bits", i) == 1)
    return F.transform(marked, lambda i: (F.col("span") * SPAN + i).cast("int"))


def stockout_periods(sales: DataFrame, final_ids: DataFrame, min_days: int = 10, factor: float = 8.0) -> DataFrame:
    """Gaps between a product's sale days above ``factor`` times their median in that store.

    Only products with at least ``min_days`` sale days in a store are judged.
    The days since the last one, up to the store's last sale of anything, are
    a gap that is still open. Relaunched products count with their successor.
    Transactions become marks, one bit a day, before anything is shuffled, and
    a product's days in a store are compared within one row.
    """
    sold = sales.where((F.col("units") > 0) & F.col("store_id").isNotNull() & F.col("sold_at").isNotNull())
    day = F.unix_date("date")
    spans = (sold.select("store_id", "product_id", utc_date(F.col("sold_at")).alias("date"))
             .groupBy("store_id", "product_id", F.floor(day / SPAN).alias("span"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(SPAN)))).alias("bits"), F.max(day).alias("last_day")))
    last_days = spans.groupBy("store_id").agg(F.max("last_day").alias("store_until"))
    linked = (link_products(spans.where("product_id IS NOT NULL"), final_ids).groupBy("store_id", "product_id", "span").agg(F.bit_or("bits").alias("bits"))
              .groupBy("store_id", "product_id").agg(F.flatten(F.array_sort(F.collect_list(_marked_days()))).alias("days")))
    n_gaps = F.size("days") - 1
    between = F.array_sort(F.zip_with(F.slice("days", 2, n_gaps), F.slice("days", 1, n_gaps), lambda later, day: later - day))
    usual = (F.get("between", F.floor((n_gaps - 1) / 2).cast("int")) + F.get("between", F.floor(n_gaps / 2).cast("int"))) / 2
    judged = (linked.where(F.size("days") >= min_days).withColumn("between", between).withColumn("usual_gap", usual)
              .join(F.broadcast(last_days), "store_id"))  # a row per store
    gaps = F.transform("days", lambda day, i: F.struct(day.alias("day"), F.get("days", i + 1).alias("resumed")))
    long = F.filter(gaps, lambda g: F.coalesce(g["resumed"], "store_until") - g["day"] > factor * F.col("usual_gap"))
    return (judged.select("store_id", "product_id", "usual_gap", "store_until", F.explode(long).alias("gap"))
            .select("store_id", "product_id", F.date_from_unix_date("gap.day").alias("last_sold_on"), F.date_from_unix_date("gap.resumed").alias("resumed_on"),
                    (F.coalesce("gap.resumed", "store_until") - F.col("gap.day")).alias("gap_days"), "usual_gap"))
