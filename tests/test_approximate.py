"""Approximate and iterative jobs against exact brute-force answers."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfmix.operators import classify, compare, sketches
from shelfmix.plans.catalog import final_successors
from shelfmix.sources.tables import read_sales, read_table


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return read_sales(spark, f"{data_root}/sf0.01")


def test_approx_distinct_products(spark, sales):
    exact = {r.store_id: r.n for r in sales.where("store_id IS NOT NULL AND units >= 0")
             .groupBy("store_id").agg(F.countDistinct("product_id").alias("n")).collect()}
    approx = {r.store_id: r.approx_products for r in sketches.approx_distinct_products(sales).collect()}
    assert set(approx) == set(exact)
    for store, n in exact.items():
        if n < 100:
            assert approx[store] == n
        assert abs(approx[store] - n) <= 0.05 * n


def test_approx_sales_profile_with_few_counters(spark, data_root):
    sales = read_sales(spark, f"{data_root}/sf0.1")
    valid = sales.where("store_id IS NOT NULL AND units >= 0")
    totals = {r.store_id: r.t for r in valid.groupBy("store_id").agg(F.sum("units").alias("t")).collect()}
    exact = {(r.store_id, r.product_id): r.u / totals[r.store_id]
             for r in valid.groupBy("store_id", "product_id").agg(F.sum("units").alias("u")).collect() if totals[r.store_id]}
    approx = {(r.store_id, r.product_id): r.share for r in sketches.approx_sales_profile(sales, counters=120).collect()}
    assert len(approx) < len(exact)  # some stores sell more products than there are counters
    assert {key for key, share in exact.items() if share >= 0.02} <= set(approx)
    assert all(abs(share - exact[key]) <= 0.01 for key, share in approx.items())


def test_approx_sales_profile_weighs_units_not_rows(spark):
    # Made up: one row holds a quarter of the store's units, among 30,000 rows of other products.
    rows = spark.range(30_000).selectExpr("1L AS store_id", "id % 3000 AS product_id", "3L AS units").union(
        spark.sql("SELECT 1L, CAST(NULL AS bigint), 30000L"))
    got = {r.product_id: r.share for r in sketches.approx_sales_profile(rows).collect()}
    assert abs(got[None] - 0.25) <= 0.01


def test_heavy_hitters(spark, sales):
    rows = sales.where("store_id IS NOT NULL AND product_id IS NOT NULL AND units >= 0")
    exact = {r.product_id: r.u for r in rows.groupBy("product_id").agg(F.sum("units").alias("u")).collect()}
    total = sum(exact.values())
    # Few counters per task so that the summaries really prune.
    got = {r.product_id: r.approx_units for r in sketches.heavy_hitter_products(sales, counters=200, support=0.01).collect()}
    for pid, u in exact.items():
        if u >= 0.01 * total:
            assert pid in got
        if u < 0.005 * total:
            assert pid not in got
    for pid, a in got.items():
        assert abs(a - exact[pid]) <= max(0.001, 1 / 201) * total


def test_share_quantiles_rank_bound(spark, sales):
    shares = defaultdict(list)
    for r in compare.positive_store_shares(sales).where("product_name IS NOT NULL").collect():
        shares[r.product_name].append(r.share)
    for r in sketches.approx_share_quantiles(sales).collect():
        values = sorted(shares[r.product_name])
        n = len(values)
        assert r.n_stores == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def _vectors(sales):
    vec = defaultdict(dict)
    for r in sketches.store_vectors(sales).collect():
        vec[r.store_id][r.product_name] = r.share
    stores = [r.store_id for r in compare.positive_store_shares(sales).select("store_id").distinct().collect()]
    for s in stores:
        vec.setdefault(s, {})
    return vec


def _cos(a, b):
    dot = sum(v * b.get(k, 0.0) for k, v in a.items())
    na, nb = math.sqrt(sum(v * v for v in a.values())), math.sqrt(sum(v * v for v in b.values()))
    return dot / (na * nb) if na and nb else 0.0


def test_cosines_are_exact_across_blocks_of_stores(spark, sales, monkeypatch):
    monkeypatch.setattr(sketches, "STORES", 7)
    monkeypatch.setattr(sketches, "NAMES", 50)
    vec, vectors = _vectors(sales), sketches.store_vectors(sales).persist()
    stores = vectors.select("store_id").distinct()
    pairs = stores.crossJoin(stores.toDF("other_store_id")).where("store_id < other_store_id")
    got = {(r.store_id, r.other_store_id): r.similarity for r in sketches.exact_cosine(vectors, pairs).collect()}
    assert len(vec) > 7 and set(got) == {(a, b) for a in vec for b in vec if a < b}
    assert all(abs(s - _cos(vec[a], vec[b])) < 1e-9 for (a, b), s in got.items())


def test_summaries_keep_their_bound_over_many_batches(monkeypatch):
    """Batches are merged a few times only, and no share is off by more than the counters allow."""
    monkeypatch.setattr(sketches, "MERGED_ROWS", 1_000)
    random = np.random.default_rng(3)
    batches = [pd.DataFrame({"store_id": random.integers(0, 3, 100), "has_id": True, "product_id": random.zipf(1.5, 100) % 500, "units": 1.0}) for _ in range(200)]
    [found] = sketches._store_summaries(20)(iter(batches))
    exact, totals = pd.concat(batches).groupby(["store_id", "product_id"]).units.sum(), pd.concat(batches).groupby("store_id").units.sum()
    kept = found[~found.is_total].set_index(["store_id", "product_id"]).units
    assert kept.groupby(level=0).size().max() <= 20
    assert found[found.is_total].set_index("store_id").units.to_dict() == totals.to_dict()
    missed = exact - kept.reindex(exact.index).fillna(0.0)
    assert (missed >= 0).all() and (missed.groupby(level=0).max() <= totals / 21).all()


def test_approx_similarity_precision_and_recall(spark, sales):
    vec = _vectors(sales)
    got = {(r.store_id, r.other_store_id): r.similarity for r in sketches.approx_store_similarity(sales).collect()}
    stores = sorted(vec)
    high = {(a, b) for i, a in enumerate(stores) for b in stores[i + 1:] if _cos(vec[a], vec[b]) >= 0.9}
    for (a, b), s in got.items():
        assert a < b and _cos(vec[a], vec[b]) >= 0.8 - 1e-12 and abs(s - _cos(vec[a], vec[b])) <= 0.02
    assert len(high & set(got)) >= 0.9 * len(high)


def test_spelling_clusters_match_union_find(spark, small_dir):
    from shelfmix.operators.graph import spelling_clusters
    from shelfmix.functions import norm_name
    sales = read_sales(spark, small_dir)
    edges = (sales.where("product_id IS NOT NULL")
             .select("product_id", norm_name(F.col("product_name")).alias("n")).distinct().collect())
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in edges:
        find(("id", r.product_id))
        if r.n is not None:
            parent[find(("id", r.product_id))] = find(("name", r.n))
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    expected = {}
    for members in groups.values():
        ids = sorted(m[1] for m in members if m[0] == "id")
        names = [m for m in members if m[0] == "name"]
        for i in ids:
            expected[i] = (ids[0], len(ids), len(names))
    got = {r.product_id: (r.group_id, r.group_size, r.n_names) for r in spelling_clusters(sales).collect()}
    assert got == expected


def test_final_successors_follow_chains_and_cycles(spark):
    # Made-up catalog rows: a chain 1 -> 2 -> 3, a successor outside the catalog, and a cycle.
    rows = [(1, 2), (2, 3), (3, None), (4, 99), (5, 6), (6, 7), (7, 5), (8, 6), (9, None)]
    catalog = spark.createDataFrame(rows, "product_id bigint, superseded_by bigint")
    got = {r.product_id: r.final_id for r in final_successors(catalog).collect()}
    assert got == {1: 3, 2: 3, 3: 3, 4: 99, 5: 5, 6: 5, 7: 5, 8: 5, 9: 9}


def test_classifier_holds_out_a_fifth(spark, data_root):
    sales = read_sales(spark, f"{data_root}/sf0.01")
    catalog = read_table(spark, f"{data_root}/sf0.01", "product_catalog")
    labelled = classify.labelled_names(sales, catalog)
    names = labelled.select("product_name").distinct().withColumn("held_out", F.rand(7) < 0.2)
    train = labelled.join(names.where("NOT held_out"), "product_name", "left_semi")
    test_names = labelled.join(names.where("held_out"), "product_name", "left_semi")
    single = (test_names.groupBy("product_name").agg(F.countDistinct("product_id").alias("k"),
                                                     F.first("product_id").alias("truth")).where("k = 1"))
    model = classify.train_name_classifier(train, catalog)
    pred = classify.predict_catalog_ids(single, model).join(single, "product_name")
    rows = pred.collect()
    accuracy = sum(r.predicted_id == r.truth for r in rows) / len(rows)
    assert len(rows) > 50 and accuracy >= 0.95


def test_late_rows_against_a_sequential_scan(spark, small_dir):
    import pyarrow.parquet as pq
    from shelfmix.operators.audit import late_rows_report
    from shelfmix.sources.positions import with_stored_position
    path = f"{small_dir}/unit_sales.parquet"
    table = pq.read_table(path, columns=["store_id", "sold_at"]).to_pandas()
    expected, running = {}, None
    for i, (store, ts) in enumerate(zip(table["store_id"], table["sold_at"])):
        if ts is not None and ts == ts and running is not None:
            lag = (running - ts).total_seconds()
            if lag > 3600:
                expected[i] = int(lag)
        if ts is not None and ts == ts:
            running = ts if running is None or ts > running else running
    got = {r.row_index: r.lag_seconds for r in late_rows_report(with_stored_position(spark, path), block_rows=500).collect()}
    assert got == expected and len(got) > 0


def test_heavy_hitters_with_one_product_holding_a_third(spark):
    # Made-up transactions: product 7 carries a third of all units, the rest spread over 3000 ids.
    n = 60000
    rows = spark.range(n, numPartitions=12).select(
        F.lit(1).cast("long").alias("store_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 3000 + 100).cast("long").alias("product_id"),
        F.lit("x").alias("product_name"), F.lit(2).cast("long").alias("units"))
    exact = {r.product_id: r.u for r in rows.groupBy("product_id").agg(F.sum("units").alias("u")).collect()}
    total = sum(exact.values())
    got = {r.product_id: r.approx_units for r in sketches.heavy_hitter_products(rows, counters=500).collect()}
    assert 7 in got and abs(got[7] - exact[7]) <= total / 501
    for pid, u in exact.items():
        if u < 0.005 * total:
            assert pid not in got


def test_few_store_pairs_are_candidates(spark, data_root):
    """At most a quarter of all pairs get an exact cosine, with nearly all pairs above 0.9 among them."""
    vectors = sketches.store_vectors(read_sales(spark, f"{data_root}/sf0.1")).persist()
    stores = vectors.select("store_id").distinct()
    pairs = stores.crossJoin(stores.toDF("other_store_id")).where("store_id < other_store_id")
    near = sketches.exact_cosine(vectors, pairs).where("similarity >= 0.9").select("store_id", "other_store_id")
    candidates = sketches.candidate_store_pairs(vectors).persist()
    assert candidates.count() <= 0.25 * pairs.count()
    assert near.count() > 0 and near.intersect(candidates).count() >= 0.9 * near.count()
