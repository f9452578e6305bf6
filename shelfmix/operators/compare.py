"""Comparisons between stores, products and the chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmix.functions import round_share, share_of
from shelfmix.operators.profile import profile_by_name, sum_by_clean_name
from shelfmix.operators.selection import grand_total, valid_sales
from shelfmix.session import checkpoint_root


def positive_store_shares(sales: DataFrame) -> DataFrame:
    """Unrounded shares by cleaned name, for stores whose valid total is positive."""
    return profile_by_name(sales).where(F.col("store_units") > 0)


#: Most pairs of stores, and most shares of their names, for each task that compares them name by name.
PAIRS, SHARES = 50, 250_000


def compare_stores(pairs: DataFrame, by_name: DataFrame) -> DataFrame:
    """For each requested pair, both stores' rounded shares of every name either sells.

    A name that one store lacks has share 0 there; where a store has the name
    but no units at all, its share is null, as in its profile. Instead of a
    full outer join, each side contributes its own rows and one aggregation on
    (pair, name) merges them, which keeps null names together.
    """
    good = pairs.where(F.col("store_a").isNotNull() & F.col("store_b").isNotNull()).select(
        "pair_id", "store_a", "store_b")
    side_of = F.explode(F.array(*(F.struct(F.lit(store).alias("side"), F.col(store).alias("store_id")) for store in ("store_a", "store_b"))))
    asked = good.select("*", side_of.alias("of")).select("pair_id", "store_a", "store_b", "of.*")
    # Shares are dealt by name first, so all rows of a pair and name arise in one
    # task, and only the shares themselves are shuffled. They are stored, as the
    # number of tasks follows from how many names the compared stores have.
    checkpoint_root(by_name.sparkSession)
    shares = by_name.select("store_id", "product_name", "sales_profile").checkpoint()
    n_shares = asked.join(shares.groupBy("store_id").count(), "store_id").agg(F.sum("count")).first()[0] or 0
    tasks = max(1, -(-good.count() // PAIRS), -(-n_shares // SHARES))
    sides = shares.repartition(tasks, "product_name").join(F.broadcast(asked), "store_id")

    def share(side: str) -> F.Column:
        here = F.col("side") == side
        return F.when(F.max(here), F.max(F.when(here, F.col("sales_profile")))).otherwise(0.0)

    merged = sides.groupBy("pair_id", "store_a", "store_b", "product_name").agg(share("store_a").alias("share_a"), share("store_b").alias("share_b"))
    return merged.withColumn("diff", round_share(F.col("share_a") - F.col("share_b")))


def store_pair_report(compared: DataFrame, threshold: float = 0.01) -> DataFrame:
    """The names on which compared stores differ by more than ``threshold``, largest difference first.

    Differences of exactly the threshold can come from rounding alone. The
    rank is within the pair, ties by name with a null name last.
    """
    size = F.rint(F.abs("diff") * 100)
    order = Window.partitionBy("pair_id").orderBy(size.desc(), F.col("product_name").asc_nulls_last())
    return (compared.where(size > F.rint(F.lit(threshold * 100)))
            .select("pair_id", F.row_number().over(order).alias("rank"), "store_a", "store_b", "product_name", "share_a", "share_b", "diff",
                    F.when(F.col("diff") > 0, F.col("store_a")).otherwise(F.col("store_b")).alias("higher_store")))


def chain_name_shares(by_name: DataFrame) -> DataFrame:
    """Chain-wide share of each cleaned name (null name as one group), from every store's units by name.

    Summing the stores' sums lets Spark reuse their shuffle instead of scanning
    the transactions again.
    """
    per_name = by_name.groupBy("product_name").agg(F.sum("name_units").alias("chain_units"))
    return per_name.withColumn("chain_share", share_of(F.col("chain_units"), grand_total(per_name, "chain_units")))


def share_index(sales: DataFrame) -> DataFrame:
    """Store share against chain share: 100 = sells like the chain."""
    by_name = profile_by_name(sales)
    store, chain = by_name.where("store_units > 0"), chain_name_shares(by_name).withColumnRenamed("product_name", "name")
    joined = store.join(chain, store.product_name.eqNullSafe(chain.name)).select(
        store.store_id, store.product_name, store.share.alias("store_share"), chain.chain_share)
    return joined.withColumn(
        "share_index", F.try_divide(100 * F.col("store_share"), F.col("chain_share")))


def store_mix_distance(sales: DataFrame) -> DataFrame:
    """L1 distance between each store's name shares and the chain's.

    Names a store does not sell contribute their chain share, so
    L1 = sum(all chain shares) + sum over the store's names of (|s - c| - c);
    this avoids materialising every (store, name) pair.
    """
    by_name = profile_by_name(sales)
    store, chain = by_name.where("store_units > 0"), chain_name_shares(by_name).withColumnRenamed("product_name", "name")
    all_chain = grand_total(chain, "chain_share")
    joined = store.join(chain, store.product_name.eqNullSafe(chain.name)).select(
        store.store_id, store.share, chain.chain_share)
    term = F.abs(F.col("share") - F.col("chain_share")) - F.col("chain_share")
    return (joined.groupBy("store_id").agg(F.sum(term).alias("partial"), F.count(F.lit(1)).alias("n_names"))
            .select("store_id", (all_chain + F.col("partial")).alias("l1_distance"), "n_names"))


def product_share_leaders(sales: DataFrame) -> DataFrame:
    """For each name, the store where it takes the largest share (ties to the lowest store id)."""
    shares = positive_store_shares(sales).where(F.col("product_name").isNotNull())
    return shares.groupBy("product_name").agg(
        F.max_by("store_id", F.struct(F.col("share"), -F.col("store_id"))).alias("store_id"),
        F.max("share").alias("share"),
        F.count(F.lit(1)).alias("n_stores"),
        F.avg("share").alias("avg_share"))


def top_products_per_store(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling cleaned names of each store.

    A row_number filter lets Spark insert a per-partition group limit before
    the shuffle, so only k candidates per store and task move.
    """
    grouped = profile_by_name(sales)
    ranked = (grouped.where(F.col("product_name").isNotNull())
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("store_id").orderBy(F.col("name_units").desc(), F.col("product_name")))))
    return ranked.where(F.col("rank") <= k).select(
        "store_id", F.col("rank").cast("int").alias("rank"), "product_name", "name_units",
        F.col("share").alias("share"))


def mix_concentration(sales: DataFrame) -> DataFrame:
    """Count, Herfindahl index, entropy and top-five share of each store's name mix."""
    grouped = profile_by_name(sales)
    p = F.col("share")
    ranked = grouped.withColumn("rank", F.row_number().over(
        Window.partitionBy("store_id").orderBy(p.desc_nulls_last())))
    has_total = F.max("store_units") > 0
    return ranked.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.when(has_total, F.sum(p * p)).alias("hhi"),
        F.when(has_total, -F.sum(F.when(p > 0, p * F.ln(p)).otherwise(F.lit(0.0)))).alias("entropy"),
        F.when(has_total, F.sum(F.when(F.col("rank") <= 5, p).otherwise(F.lit(0.0)))).alias("top5_share"))


UTC = dt.timezone.utc
DEFAULT_PERIOD_A = (dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 7, 1, tzinfo=UTC))
DEFAULT_PERIOD_B = (dt.datetime(2026, 7, 1, tzinfo=UTC), dt.datetime(2027, 1, 1, tzinfo=UTC))


def profile_drift(sales: DataFrame, period_a=DEFAULT_PERIOD_A, period_b=DEFAULT_PERIOD_B) -> DataFrame:
    """Change of each name's share of its store between two half-open periods of sold_at (UTC)."""
    t = F.col("sold_at")
    period = (F.when((t >= F.lit(period_a[0])) & (t < F.lit(period_a[1])), F.lit("a"))
              .when((t >= F.lit(period_b[0])) & (t < F.lit(period_b[1])), F.lit("b")))
    tagged = valid_sales(sales).withColumn("period", period).where(F.col("period").isNotNull())
    grouped = sum_by_clean_name(tagged, ["store_id", "period"], out="units")
    total = F.sum("units").over(Window.partitionBy("store_id", "period"))
    shares = grouped.withColumn("total", total).withColumn("share", share_of(F.col("units"), F.col("total")))
    by_store = Window.partitionBy("store_id")
    flagged = (shares
               .withColumn("total_a", F.max(F.when(F.col("period") == "a", F.col("total"))).over(by_store))
               .withColumn("total_b", F.max(F.when(F.col("period") == "b", F.col("total"))).over(by_store))
               .where((F.col("total_a") > 0) & (F.col("total_b") > 0)))
    out = flagged.groupBy("store_id", "product_name").agg(
        F.coalesce(F.max(F.when(F.col("period") == "a", F.col("share"))), F.lit(0.0)).alias("share_a"),
        F.coalesce(F.max(F.when(F.col("period") == "b", F.col("share"))), F.lit(0.0)).alias("share_b"))
    return out.withColumn("drift", F.col("share_b") - F.col("share_a"))
