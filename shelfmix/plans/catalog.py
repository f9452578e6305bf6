"""Catalog identity: resolving relaunched products to their final successor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def final_successors(catalog: DataFrame) -> DataFrame:
    """product_id -> final_id by following superseded_by.

    The chain stops at an id with null superseded_by or one absent from the
    catalog; an id on (or leading into) a cycle maps to the smallest id on the
    cycle. Pointer doubling: after round r every id knows the node 2^r steps
    ahead and the smallest id among the nodes it passed, so log2(n) rounds of
    small self-joins suffice; no chain is walked in one task.
    """
    from shelfmix.session import checkpoint_root
    checkpoint_root(catalog.sparkSession)
    nodes = catalog.select("product_id", "superseded_by").dropDuplicates(["product_id"])
    ids = nodes.select("product_id")
    # Successors absent from the catalog are terminal nodes of their own.
    outside = (nodes.where(F.col("superseded_by").isNotNull())
               .select(F.col("superseded_by").alias("product_id")).distinct()
               .join(ids, "product_id", "left_anti"))
    step = (nodes.select("product_id", F.coalesce("superseded_by", "product_id").alias("ahead"))
            .unionByName(outside.select("product_id", F.col("product_id").alias("ahead"))))
    state = step.select("product_id", "ahead", F.least("product_id", "ahead").alias("low")).checkpoint()
    n = state.count()
    rounds = max(1, int(n).bit_length() + 1)
    for _ in range(rounds):
        nxt = state.select(F.col("product_id").alias("ahead"), F.col("ahead").alias("ahead2"),
                           F.col("low").alias("low2"))
        state = (state.join(nxt, "ahead")
                 .select("product_id", F.col("ahead2").alias("ahead"), F.least("low", "low2").alias("low"))
                 ).checkpoint()
    terminal = step.where(F.col("product_id") == F.col("ahead")).select(F.col("product_id").alias("ahead"),
                                                                      F.lit(True).alias("is_end"))
    # After enough rounds a chain sits on its end node; a cycle keeps moving and
    # its members' low values have covered the whole cycle.
    cycle_low = state.select(F.col("product_id").alias("ahead"), F.col("low").alias("cycle_low"))
    resolved = (state.join(terminal, "ahead", "left").join(cycle_low, "ahead", "left")
                .select("product_id", F.when(F.col("is_end"), F.col("ahead")).otherwise(F.col("cycle_low"))
                        .alias("final_id")))
    return resolved.join(ids, "product_id", "left_semi")
