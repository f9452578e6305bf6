"""Connected components, and product families as an application of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmix.functions import norm_name
from shelfmix.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has a link.

    ``links`` holds pairs of ids in its first two columns, in either direction
    and any number; pairs with a null or of one id are ignored. Returns id and
    component, one row per id that is linked to another.

    Alternates two steps until nothing changes. Large star: each id links its
    larger neighbours to the smallest one. Small star: each id links its
    smaller neighbours to the smallest one. The number of rounds grows with
    the logarithm of the longest chain. Both steps are grouped minima joined
    back to the links, so an id with many neighbours is never one group.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint()
    before = None
    while True:
        both = pairs.union(pairs.select("low", "high")).toDF("id", "near")
        least = both.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("least"))
        large = both.where("near > id").join(least, "id").select(F.col("near").alias("id"), F.col("least").alias("near")).distinct()
        least = large.groupBy("id").agg(F.min("near").alias("least"))
        small = large.join(least, "id").where("near > least").select(F.col("near").alias("high"), F.col("least").alias("low"))
        pairs = least.toDF("high", "low").union(small).distinct().checkpoint()
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.toDF("id", "component")
        before = state


def spelling_clusters(sales: DataFrame) -> DataFrame:
    """Connected components of the bipartite graph product id <-> normalised name.

    Every id is linked to the smallest id that shares one of its names, which
    connects the same ids as all pairs would. Then ``connected_components``
    follows the links however long their chains are.
    """
    spelled = (sales.where(F.col("product_id").isNotNull())
               .select("product_id", norm_name(F.col("product_name")).alias("name")).distinct().checkpoint())
    named = spelled.where(F.col("name").isNotNull())
    first = named.groupBy("name").agg(F.min("product_id").alias("first_id"))
    links = named.join(first, "name").select("product_id", "first_id")
    groups = (spelled.select("product_id").distinct()
              .join(connected_components(links).toDF("product_id", "component"), "product_id", "left")
              .select("product_id", F.coalesce("component", "product_id").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    names = named.join(groups, "product_id").groupBy("group_id").agg(F.countDistinct("name").alias("n_names"))
    return (groups.join(sizes, "group_id").join(names, "group_id", "left")
            .select("product_id", "group_id", "group_size", F.coalesce("n_names", F.lit(0)).cast("long").alias("n_names")))
