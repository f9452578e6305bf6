"""Approximate answers with stated error bounds, cheap at any scale."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmix.operators.compare import positive_store_shares
from shelfmix.operators.selection import valid_sales
from shelfmix.session import checkpoint_root


def approx_distinct_products(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct product ids per store from mergeable HLL sketches.

    With lgConfigK = 14 the relative standard error is about 0.8%; below a few
    thousand items the sketch keeps exact coupons, so small counts come out exact.
    """
    valid = valid_sales(sales)  # the sketch skips null ids; a store with nothing else counts 0
    return valid.groupBy("store_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k)).cast("double").alias("approx_products"))


#: Fewest rows of a task that are merged into its summary at once.
MERGED_ROWS = 200_000


def _store_summaries(counters: int):
    """Per-task weighted Misra-Gries summary of each store's products, and the store's exact total."""

    def summarize(batches):
        keys = ["store_id", "has_id", "product_id"]
        counts, totals = pd.Series(dtype="float64"), pd.Series(dtype="float64")
        waiting = []

        def merged() -> pd.Series:
            counts = pd.concat([c for c in waiting if len(c)] or waiting).groupby(level=[0, 1, 2]).sum()
            # Taking each store's (k+1)-th largest counter off all of its counters
            # keeps the summary mergeable with an error of total / (k + 1) at most.
            many = counts.groupby(level=0).transform("size") > counters
            if many.any():
                cut = counts[many].sort_values(ascending=False).groupby(level=0).nth(counters).droplevel([1, 2])
                counts = counts - cut.reindex(counts.index.get_level_values(0)).fillna(0.0).to_numpy()
                counts = counts[counts > 0]
            return counts

        # New rows wait until they are as many as the counters, so that the work
        # grows with the rows and not with rows times stores.
        for pdf in batches:
            waiting.append(pdf.groupby(keys)["units"].sum())
            totals = totals.add(pdf.groupby("store_id")["units"].sum(), fill_value=0.0)
            if sum(map(len, waiting)) > max(MERGED_ROWS, 2 * len(counts)):
                counts = merged()
                waiting = [counts]
        if waiting:
            counts = merged()
            found = counts.rename_axis(keys).rename("units").reset_index().assign(is_total=False)
            yield pd.concat([found, totals.rename_axis("store_id").rename("units").reset_index().assign(has_id=False, product_id=0, is_total=True)])[[*keys, "units", "is_total"]]

    return summarize


def approx_sales_profile(sales: DataFrame, counters: int = 400) -> DataFrame:
    """Unrounded (store, product id) shares in one pass with bounded memory per store.

    Each task keeps at most ``counters`` weighted counters a store, however
    many rows and products the store has. Summed over the tasks they miss at
    most 1 / (counters + 1) of the store's units, so with 400 counters every
    share is within 0.0025 and every product of at least that share appears.
    Units are weighed, not rows: one row with a quarter of a store's units
    counts as a quarter. A null product id is one product.
    """
    rows = valid_sales(sales).select("store_id", F.col("product_id").isNotNull().alias("has_id"), F.coalesce("product_id", F.lit(0)).alias("product_id"),
                                     F.col("units").cast("double").alias("units"))
    summaries = rows.mapInPandas(_store_summaries(counters), "store_id long, has_id boolean, product_id long, units double, is_total boolean")
    summed = summaries.groupBy("store_id", "has_id", "product_id", "is_total").agg(F.sum("units").alias("units"))
    total = F.sum(F.when(F.col("is_total"), F.col("units"))).over(Window.partitionBy("store_id"))
    return (summed.withColumn("total", total).where(~F.col("is_total") & (F.col("total") > 0))
            .select("store_id", F.when(F.col("has_id"), F.col("product_id")).alias("product_id"), (F.col("units") / F.col("total")).alias("share")))


def _misra_gries(counters: int):
    """Per-partition weighted Misra-Gries summary; the extra row carries the partition total."""

    def summarize(batches):
        counts = pd.Series(dtype="float64")
        total = 0.0
        for pdf in batches:
            total += float(pdf["units"].sum())
            counts = counts.add(pdf.groupby("product_id")["units"].sum().astype("float64"), fill_value=0.0)
            if len(counts) > counters:
                # Subtracting the (k+1)-th largest counter keeps the summary
                # mergeable with error at most N / (k + 1).
                cut = counts.nlargest(counters + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        out = pd.DataFrame({"product_id": counts.index.astype("int64"), "units": counts.to_numpy(),
                            "is_total": False})
        yield pd.concat([out, pd.DataFrame({"product_id": [0], "units": [total], "is_total": [True]})],
                        ignore_index=True)

    return summarize


def heavy_hitter_products(sales: DataFrame, counters: int = 2000, support: float = 0.01) -> DataFrame:
    """Product ids with at least ``support`` of all valid units, in one bounded-memory pass.

    Each task keeps at most ``counters`` weighted counters. Summing the
    per-task summaries by product id underestimates an id by at most
    T / (counters + 1) in total, so with 2000 counters every id at or above
    1% of T is kept, none below 0.5% is, and each estimate is within 0.05% of T.
    """
    rows = (sales.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("units") >= 0))
            .select("product_id", F.col("units").cast("double").alias("units")))
    checkpoint_root(sales.sparkSession)
    # Stored once, as both the total and the estimates are taken from them.
    summaries = rows.mapInPandas(_misra_gries(counters), "product_id long, units double, is_total boolean").checkpoint()
    total = summaries.where("is_total").agg(F.sum("units")).scalar()
    estimates = summaries.where(~F.col("is_total")).groupBy("product_id").agg(F.sum("units").alias("approx_units"))
    threshold = total * F.lit(0.75 * support)
    return estimates.where(F.col("approx_units") >= threshold)


def approx_share_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of each name's store shares (stores with a positive total)."""
    shares = positive_store_shares(sales).where(F.col("product_name").isNotNull())
    q = F.percentile_approx("share", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (shares.groupBy("product_name").agg(F.count(F.lit(1)).alias("n_stores"), q.alias("q"))
            .select("product_name", "n_stores", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def store_vectors(sales: DataFrame) -> DataFrame:
    """(store_id, product_name, share): unrounded name shares over non-null names.

    Stores with a positive valid total only; units under a null name count in
    the total but give no coordinate.
    """
    return (positive_store_shares(sales).where(F.col("product_name").isNotNull())
            .select("store_id", "product_name", "share"))


#: Most vector entries, and most stores, in one block of stores.
ENTRIES, STORES = 1 << 21, 1_024
#: Names in one matrix product of two blocks.
NAMES = 8_192


def _block_cosines(rows: pa.Table, columns: pa.Table) -> pa.Table:
    """Cosines of the stores in ``rows`` with those of their partners that are in ``columns``."""
    sides = []
    for side in (rows, columns):
        lists = side["names"].combine_chunks()
        sides.append((np.repeat(np.arange(len(side)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy(), side["shares"].combine_chunks().flatten().to_numpy()))
    common = np.intersect1d(sides[0][1], sides[1][1])
    sorted_sides, norms = [], []
    for (store, name, share), side in zip(sides, (rows, columns)):
        norms.append(np.sqrt(np.bincount(store, share * share, len(side))))
        place = np.searchsorted(common, name)
        known = np.flatnonzero(common[np.minimum(place, len(common) - 1)] == name) if len(common) else place[:0]
        order = known[np.argsort(place[known], kind="stable")]
        sorted_sides.append((store[order], place[order], share[order]))
    dots = np.zeros((len(rows), len(columns)))
    for start in range(0, len(common), NAMES):
        slices = []
        for (store, place, share), side in zip(sorted_sides, (rows, columns)):
            part = slice(*np.searchsorted(place, (start, start + NAMES)))
            slices.append(np.bincount(store[part] * NAMES + place[part] - start, share[part], len(side) * NAMES).reshape(-1, NAMES))
        dots += slices[0] @ slices[1].T
    partners, others = rows["partners"].combine_chunks(), columns["other_store_id"].to_numpy()
    row, order = np.repeat(np.arange(len(rows)), partners.value_lengths().to_numpy()), np.argsort(others)
    column = order[np.searchsorted(others[order], partners.flatten().to_numpy())]
    length = norms[0][row] * norms[1][column]
    cosine = np.divide(dots[row, column], length, out=np.zeros(len(row)), where=length > 0)
    return pa.table({"store_id": rows["store_id"].to_numpy()[row], "other_store_id": others[column], "similarity": cosine})


def exact_cosine(vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cosine similarity of the given (store_id, other_store_id) pairs only.

    Stores are dealt into blocks, and a block's vectors are sent once to each
    block that holds partners of them, not once for each pair.
    """
    checkpoint_root(vectors.sparkSession)
    pairs = pairs.select("store_id", "other_store_id").distinct().checkpoint()
    names = vectors.select("product_name").distinct().withColumn("name", F.monotonically_increasing_id()).checkpoint()
    entry = F.collect_list(F.struct("name", "share")).alias("entries")
    packed = vectors.join(names, "product_name").groupBy("store_id").agg(entry).select("store_id", F.col("entries.name").alias("names"), F.col("entries.share").alias("shares")).checkpoint()
    stores, entries = packed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("names")), F.lit(0))).first()
    blocks = max(1, -(-entries // ENTRIES), -(-stores // STORES))

    def block(store: str) -> F.Column:
        return F.pmod(F.xxhash64(store), F.lit(blocks))

    known = packed.select("store_id")
    pairs = pairs.join(known, "store_id", "left_semi").join(known.withColumnRenamed("store_id", "other_store_id"), "other_store_id", "left_semi")
    key = ["block", "other_block"]
    dealt = pairs.select("store_id", "other_store_id", block("store_id").alias("block"), block("other_store_id").alias("other_block"))
    rows = dealt.groupBy("store_id", *key).agg(F.collect_list("other_store_id").alias("partners")).join(packed, "store_id")
    columns = (dealt.select("other_store_id", *key).distinct().join(packed.withColumnRenamed("store_id", "other_store_id"), "other_store_id")
               .toDF("other_store_id", "row_block", "column_block", "names", "shares"))
    return rows.groupBy(*key).cogroup(columns.groupBy("row_block", "column_block")).applyInArrow(_block_cosines, "store_id long, other_store_id long, similarity double")


def _signatures(bands: int):
    """The sign bits of one store's vector, 16 of them to a band."""

    def run(names: pa.Table) -> pa.Table:
        share, bits = names["share"].to_numpy(), []
        for i in range(bands // 4):  # a hash of each name has 64 bits, the sides of as many hyperplanes
            sides = np.unpackbits(names[f"h{i}"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1)
            bits.append(2 * (share @ sides) >= share.sum())
        packed = np.packbits(np.concatenate(bits)).view(np.uint16).astype(np.int32)
        return pa.table({"store_id": names["store_id"].slice(0, 1), "signature": pa.array([packed], pa.list_(pa.int32()))})

    return run


def candidate_store_pairs(vectors: DataFrame, bands: int = 64) -> DataFrame:
    """Pairs of stores whose SimHash signatures agree in all 16 bits of some band."""
    hashes = [F.xxhash64("product_name", F.lit(i)).alias(f"h{i}") for i in range(bands // 4)]
    signatures = (vectors.select("store_id", "share", *hashes).groupBy("store_id").applyInArrow(_signatures(bands), "store_id long, signature array<int>")
                  .select("store_id", F.posexplode("signature").alias("band", "sig")))
    a, b = signatures.alias("a"), signatures.alias("b")
    same_band = (F.col("a.band") == F.col("b.band")) & (F.col("a.sig") == F.col("b.sig"))
    return (a.join(b, same_band & (F.col("a.store_id") < F.col("b.store_id")))
            .select(F.col("a.store_id").alias("store_id"), F.col("b.store_id").alias("other_store_id")).distinct())


def approx_store_similarity(sales: DataFrame, threshold: float = 0.8, bands: int = 64) -> DataFrame:
    """Store pairs with cosine similarity >= ``threshold`` via SimHash banding.

    Each store gets 16 sign bits a band from random hyperplanes; the side on
    which a name lies is a bit of the name's hash, so no random matrix is
    stored. Stores that agree on a whole band become candidates; only
    candidates get an exact cosine. At similarity 0.9 a bit agrees with
    probability 0.86, and a pair is found with probability 0.99; at 0.5,
    one pair in eleven is a candidate.
    """
    vectors = store_vectors(sales).persist()
    return exact_cosine(vectors, candidate_store_pairs(vectors, bands)).where(F.col("similarity") >= threshold)
