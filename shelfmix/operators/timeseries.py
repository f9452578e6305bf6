"""Time-based views of the transactions: hours, weeks, first and last sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmix.functions import share_of, utc_date, utc_hour, utc_week_start
from shelfmix.operators.profile import sum_by_clean_name, with_catalog_category
from shelfmix.operators.selection import valid_sales


def daypart_profile(sales: DataFrame) -> DataFrame:
    """Share of each store's valid units sold in each UTC hour of the day."""
    valid = valid_sales(sales).where(F.col("sold_at").isNotNull())
    grouped = (valid.groupBy("store_id", utc_hour(F.col("sold_at")).alias("hour"))
               .agg(F.sum("units").alias("units")))
    total = F.sum("units").over(Window.partitionBy("store_id"))
    return grouped.select("store_id", "hour", "units", share_of(F.col("units"), total).alias("share"))


def iso_week_start(ts) -> F.Column:
    """The Monday (UTC) of the ISO week holding the timestamp, as a date."""
    return utc_week_start(ts)


def weekly_store_units(sales: DataFrame) -> DataFrame:
    """Weekly valid and dropped units per store, with row and product counts."""
    rows = sales.where(F.col("store_id").isNotNull() & F.col("sold_at").isNotNull())
    units = F.col("units")
    return rows.groupBy("store_id", iso_week_start(F.col("sold_at")).alias("week")).agg(
        F.coalesce(F.sum(F.when(units >= 0, units)), F.lit(0)).cast("long").alias("valid_units"),
        F.coalesce(F.sum(F.when(units < 0, units)), F.lit(0)).cast("long").alias("negative_units"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.when(units >= 0, F.col("product_id"))).alias("n_products"))


def product_first_last_sale(sales: DataFrame) -> DataFrame:
    """First and last sale of each product in each store (rows with units > 0)."""
    rows = sales.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                       & F.col("sold_at").isNotNull() & (F.col("units") > 0))
    return rows.groupBy("store_id", "product_id").agg(
        F.min("sold_at").alias("first_sold_at"), F.max("sold_at").alias("last_sold_at"),
        F.count(F.lit(1)).alias("n_rows"))


def relaunch_transitions(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """When a relaunched product's old id stopped and its new id started selling, per store."""
    pairs = (catalog.where(F.col("superseded_by").isNotNull())
             .select(F.col("product_id").alias("old_id"), F.col("superseded_by").alias("new_id")))
    spans = product_first_last_sale(sales).select("store_id", "product_id", "first_sold_at", "last_sold_at")
    old_side = (pairs.join(spans, pairs.old_id == spans.product_id)
                .select("old_id", "new_id", "store_id", F.col("last_sold_at").alias("old_last"),
                        F.lit(None).cast("timestamp").alias("new_first")))
    new_side = (pairs.join(spans, pairs.new_id == spans.product_id)
                .select("old_id", "new_id", "store_id", F.lit(None).cast("timestamp").alias("old_last"),
                        F.col("first_sold_at").alias("new_first")))
    merged = (old_side.unionByName(new_side).groupBy("old_id", "new_id", "store_id")
              .agg(F.max("old_last").alias("old_last_sold_at"), F.min("new_first").alias("new_first_sold_at")))
    overlap = F.coalesce(F.col("new_first_sold_at") <= F.col("old_last_sold_at"), F.lit(False))
    return merged.withColumn("overlap", overlap)


def category_units_rollup(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid units by (store, category), per store and for the chain, in one ROLLUP."""
    per_product = valid_sales(sales).groupBy("store_id", "product_id").agg(F.sum("units").alias("units"))
    with_cat = with_catalog_category(per_product, catalog)
    rolled = with_cat.rollup("store_id", "category").agg(
        F.sum("units").cast("long").alias("units"), F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "store_category").when(F.col("gid") == 1, "store")
             .otherwise("chain"))
    return rolled.select(level.alias("level"), "store_id", "category", "units")


def units_forecast(sales: DataFrame, half_life: float = 4.0) -> DataFrame:
    """Next week's valid units per (store, product id), from all finished weeks.

    A week's weight halves every ``half_life`` weeks, and weeks without sales
    since the pair's first one count as zero, so a product that stopped
    selling decays. A last week that the data does not cover to its end is
    left out; pairs that sold in that week only are projected to a whole week.
    """
    valid = valid_sales(sales).where(F.col("sold_at").isNotNull())
    last_day = F.lit(valid.agg(F.max(utc_date(F.col("sold_at")))).scalar())
    unfinished = F.date_sub(F.next_day(F.date_add(last_day, 1), "Mon"), 7)
    weekly = (valid.groupBy("store_id", "product_id", iso_week_start(F.col("sold_at")).alias("week"))
              .agg(F.sum("units").alias("units"))
              .withColumn("unfinished", unfinished).withColumn("last_day", last_day)
              .withColumn("age", F.datediff("unfinished", "week") / 7 - 1))
    rate = 0.5 ** (1 / half_life)
    done = F.col("age") >= 0
    weighted = F.sum(F.when(done, F.col("units") * F.pow(F.lit(rate), F.col("age"))))
    weights = (1 - F.pow(F.lit(rate), F.max(F.when(done, F.col("age"))) + 1)) / (1 - rate)
    partial = F.max(F.when(~done, F.col("units") * 7.0 / (F.datediff("last_day", "unfinished") + 1)))
    return weekly.groupBy("store_id", "product_id").agg(
        F.next_day(F.max("last_day"), "Mon").alias("forecast_week"),
        F.coalesce(weighted / weights, partial).alias("forecast_units"),
        F.count(F.lit(1)).cast("int").alias("weeks_with_sales"))


def store_day_anomalies(sales: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Store-days whose volume or product mix departs strongly from the store's usual pattern.

    Volume: the day's valid units, in standard deviations from the store's
    daily mean (z_units). Mix: the L1 distance between the day's name shares
    and the store's overall ones (mix_l1). Few sales can't mirror the usual
    mix, so that distance is judged against the store's days of similar
    volume, those whose units have as many binary digits (z_mix). A day is
    flagged when either lies beyond ``threshold``; a mix closer to the usual
    one than expected is no anomaly.
    """
    valid = valid_sales(sales).where(F.col("sold_at").isNotNull())
    day_name = sum_by_clean_name(valid.withColumn("day", utc_date(F.col("sold_at"))), ["store_id", "day"], out="units")
    store_name = (day_name.groupBy("store_id", "product_name").agg(F.sum("units").alias("s_units"))
                  .withColumn("s_share", share_of(F.col("s_units"), F.sum("s_units").over(Window.partitionBy("store_id")))))
    day_total = F.sum("units").over(Window.partitionBy("store_id", "day"))
    day_shares = day_name.withColumn("day_units", day_total).withColumn(
        "d_share", share_of(F.col("units"), F.col("day_units")))
    d, s = day_shares.alias("d"), store_name.alias("s")
    cond = (F.col("d.store_id") == F.col("s.store_id")) & F.col("d.product_name").eqNullSafe(F.col("s.product_name"))
    joined = d.join(s, cond, "inner").select(
        F.col("d.store_id").alias("store_id"), "day", "day_units", "d_share", "s_share")
    # Names absent from the day count their store share, without listing them.
    term = F.abs(F.col("d_share") - F.col("s_share")) - F.col("s_share")
    days = joined.groupBy("store_id", "day").agg(F.first("day_units").alias("units"),
                                                 F.sum(term).alias("partial"))
    store_sum = store_name.groupBy("store_id").agg(F.sum("s_share").alias("s_total"))
    scored = (days.join(store_sum, "store_id")
              .withColumn("mix_l1", F.col("s_total") + F.col("partial"))
              .withColumn("volume", F.length(F.bin("units"))))

    def deviation(column: str, *group: str) -> F.Column:
        among = Window.partitionBy(*group)
        return F.try_divide(F.col(column) - F.avg(column).over(among), F.stddev_samp(column).over(among))

    scored = scored.withColumn("z_units", deviation("units", "store_id")).withColumn("z_mix", deviation("mix_l1", "store_id", "volume"))
    flag = F.coalesce(F.abs("z_units") > threshold, F.lit(False)) | F.coalesce(F.col("z_mix") > threshold, F.lit(False))
    return scored.select("store_id", "day", "units", "z_units", "mix_l1", "z_mix", flag.alias("is_anomaly"))
