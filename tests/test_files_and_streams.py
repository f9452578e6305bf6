"""Published files, exactly-once loading and streaming restarts."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfmix.operators import profile
from shelfmix.plans import loading
from shelfmix.sources import drops as drop_files
from shelfmix.sources.tables import SALES_COLUMNS, read_sales, read_table
from shelfmix.streaming.windowed_units import windowed_store_units_stream

PRODUCTS = ["bread 700g", "coffee large", "doughnut cold", "milk 2L", "snickers 37g"]
UNITS = {0: [23, 25, 22, 21, 9], 1: [15, 32, 18, 18, 17], 2: [12, 17, 13, 45, 13], 3: [188, 168, 368, 148, 128]}
SHARES = {0: [0.23, 0.25, 0.22, 0.21, 0.09], 1: [0.15, 0.32, 0.18, 0.18, 0.17],
          2: [0.12, 0.17, 0.13, 0.45, 0.13], 3: [0.19, 0.17, 0.37, 0.15, 0.13]}


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="shelfmix-test-")


@pytest.fixture(scope="module")
def four_stores(spark):
    rows = [(s, i + 1, PRODUCTS[i], u) for s, units in UNITS.items() for i, u in enumerate(units)]
    return spark.createDataFrame(rows, "store_id bigint, product_id bigint, product_name string, units bigint")


def _expected_document():
    blocks = []
    for s in sorted(SHARES):
        entries = ",\n".join(f'        "{n}": {v}' for n, v in zip(PRODUCTS, SHARES[s]))
        blocks.append(f'    "{s}": {{\n{entries}\n    }}')
    return "{\n" + ",\n".join(blocks) + "\n}"


def _split_into_files(df, folder, parts, order):
    """Write the table as several files, in order, so a stream sees several batches."""
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_hourly_units_follow_the_stored_order(spark, small_dir, folder):
    """Files whose modification times run against their names, weeks apart: no row is late in stored order."""
    sales = read_sales(spark, small_dir).where("units >= 0 AND store_id IS NOT NULL AND sold_at IS NOT NULL")
    table = f"{folder}/unit_sales.parquet"
    sales.repartitionByRange(5, "sold_at").write.parquet(table)
    files = sorted(glob.glob(f"{table}/part-*"))
    for i, file in enumerate(files):
        os.utime(file, (1.7e9 - i * 3e6,) * 2)
    got = windowed_store_units_stream(spark, folder, files_per_step=2)
    expected = sales.groupBy("store_id", F.date_trunc("hour", "sold_at").alias("window_start")).agg(F.sum("units").alias("units"), F.count("*").alias("n_rows"))
    assert len(files) == 5
    assert _in_order(got.select(expected.columns)) == _in_order(expected)


def _in_order(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_append_is_idempotent(spark, small_dir, folder):
    sales, drops = read_sales(spark, small_dir), read_table(spark, small_dir, "sales_drops")
    loading.create_transactions_table(sales, folder)
    assert loading.append_drops(drops, folder) > 0
    expected = _in_order(sales.select(*SALES_COLUMNS).unionByName(drop_files.ingest_sales_drops(drops).select(*SALES_COLUMNS)))
    assert _in_order(loading.read_transactions(spark, folder)) == expected
    loading.create_transactions_table(sales, folder)
    assert loading.append_drops(drops, folder) == 0
    assert _in_order(loading.read_transactions(spark, folder)) == expected


def test_append_after_a_stop(spark, small_dir, folder):
    """Rows of a load that never reached the ledger are not seen, and their files load again."""
    sales, drops = read_sales(spark, small_dir), read_table(spark, small_dir, "sales_drops")
    loading.create_transactions_table(sales, folder)
    before = loading.read_transactions(spark, folder).count()
    (drop_files.ingest_sales_drops(drops).select(*SALES_COLUMNS, "drop_file").limit(500)
     .write.parquet(f"{folder}/rows/load=id-stopped"))
    assert loading.read_transactions(spark, folder).count() == before == sales.count()
    loading.append_drops(drops, folder)
    assert loading.read_transactions(spark, folder).count() == sales.count() + drop_files.ingest_sales_drops(drops).count()


def test_refreshed_profile_equals_a_full_one_after_every_delivery(spark, small_dir, folder):
    sales, drops = read_sales(spark, small_dir), read_table(spark, small_dir, "sales_drops")
    loading.create_profile_table(sales, folder)
    files = [r.drop_file for r in drop_files.deliveries(drops).where("loaded").orderBy("received_at", "drop_file").collect()]
    # Two loads: the first file, then everything; the second run skips what the first one applied.
    assert loading.refresh_profile(drops.where(F.col("drop_file") == files[0]), folder) == 1
    assert loading.refresh_profile(drops, folder) == len(files) - 1 > 1
    good = drop_files.ingest_sales_drops(drops)
    versions = spark.read.parquet(f"{folder}/rows")
    for step in range(1, len(files) + 1):
        so_far = sales.select(*SALES_COLUMNS).unionByName(good.where(F.col("drop_file").isin(files[:step])).select(*SALES_COLUMNS))
        touched = good.where(F.col("drop_file") == files[step - 1]).select("store_id").distinct()
        written = versions.where(F.col("step") == step)
        assert _in_order(written.select("store_id").distinct()) == _in_order(touched)
        assert _in_order(loading.read_profile_table(spark, folder, step)) == _in_order(profile.sales_profile(so_far))
    expected = _in_order(profile.sales_profile(so_far))
    assert _in_order(loading.read_profile_table(spark, folder)) == expected
    n_files = len(glob.glob(f"{folder}/rows/*/*"))
    assert loading.refresh_profile(drops, folder) == 0
    assert len(glob.glob(f"{folder}/rows/*/*")) == n_files


def test_a_store_without_valid_rows_gets_an_empty_version(spark):
    current = spark.createDataFrame([(1, 0, 5, "tea", 4), (9, 0, 5, "tea", 1)], "store_id long, step int, product_id long, product_name string, name_units long")
    good = spark.createDataFrame([(1, 5, "tea", 4, 2), (1, None, None, 8, 3), (2, 7, "jam", -1, 2), (2, 7, "jam", 0, 3)],
                                 "store_id long, product_id long, product_name string, units long, step int")
    got = _in_order(loading.store_versions(good, current).drop("name_units"))
    assert got == sorted([(1, 2, 5, "tea", 1.0, True), (1, 3, 5, "tea", 0.5, True), (1, 3, None, None, 0.5, True),
                          (2, 2, None, None, None, False), (2, 3, 7, "jam", None, True)], key=str)


def test_products_that_keep_their_share_are_not_stored_again(spark):
    """Ten deliveries sell one of 400 products: its rows are stored, and no others."""
    current = spark.createDataFrame([(1, 0, i, f"p{i}", 5) for i in range(400)], "store_id long, step int, product_id long, product_name string, name_units long")
    good = spark.createDataFrame([(1, 7, "p7", 2, step) for step in range(1, 11)], "store_id long, product_id long, product_name string, units long, step int")
    got = loading.store_versions(good, current).orderBy("step").collect()
    units = [5 + 2 * step for step in range(1, 11)]
    assert [(r.step, r.product_id, r.name_units) for r in got] == [(i + 1, 7, n) for i, n in enumerate(units)]
    assert [r.sales_profile for r in got] == [round(n / (1995 + n), 2) for n in units]
