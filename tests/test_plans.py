"""Physical plan shape: one pruned scan for the flagship, no Python in the core jobs."""

import re

import pytest

from shelfmix.operators import compare, profile, stockouts
from shelfmix.plans import loading
from shelfmix.sources import drops
from shelfmix.sources.tables import read_sales, read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scans_once_with_pushdown_and_pruning(spark, small_dir):
    df = profile.sales_profile(read_sales(spark, small_dir), [0, 1, 2, 3])
    df.collect()
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert len(pushed) == 1
    for f in ("In(store_id, [0,1,2,3])", "IsNotNull(units)", "GreaterThanOrEqual(units,0)"):
        assert f in pushed[0]
    assert "ReadSchema: struct<store_id:bigint,product_id:bigint,product_name:string,units:bigint>" in plan
    assert "Python" not in plan


def test_registered_profile_scans_once(spark, small_dir):
    from shelfmix import jobs
    plan = jobs.sales_profile(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("name", ["share_index", "store_mix_distance"])
def test_chain_sums_reuse_the_store_sums(spark, small_dir, name):
    from shelfmix import jobs
    df = getattr(jobs, name)(spark, small_dir)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") <= 1  # none where a subquery ran first and its shuffle is reused


def test_all_stores_profile_windows_share_one_exchange(spark, small_dir):
    df = profile.sales_profile(read_sales(spark, small_dir), ordered=False)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # One exchange per aggregation (raw spelling, cleaned name), one shared by both windows.
    assert plan.count("Exchange hashpartitioning") == 3


CORE_JOBS = ["sales_profile_all_stores", "profile_by_name", "profile_sum_check", "compare_stores", "share_index",
             "store_mix_distance", "top_products_per_store", "mix_concentration", "monthly_sales_profile",
             "daypart_profile", "weekly_store_units", "invalid_units_report", "ambiguous_product_names",
             "category_units_rollup", "request_audit", "sales_profile_run"]


@pytest.mark.parametrize("name", CORE_JOBS)
def test_core_jobs_stay_in_the_jvm_and_prune_columns(spark, small_dir, name):
    from shelfmix import jobs
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "Python" not in plan and "MapInPandas" not in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas
    for schema in schemas:
        if "store_id" in schema and "units" in schema:
            assert "price" not in schema, schema


def test_store_versions_are_not_shuffled(spark):
    """Only a store's changes are brought together; its versions are made where they are."""
    sold = "store_id long, product_id long, product_name string, units long, step int"
    good = spark.createDataFrame([(s, 1, "tea", 2, step) for s in (1, 2) for step in range(1, 150)], sold)
    current = spark.createDataFrame([], "store_id long, step int, product_id long, product_name string, name_units long")
    versions = loading.store_versions(good, current)
    assert versions.count() == 298
    assert not re.search(r"Exchange hashpartitioning\(store_id#\d+L?, step#\d+, \d", _plan(versions))


def test_linked_transactions_are_not_shuffled(spark, tmp_path):
    """The catalog's successors go to the transactions, also when Spark can't tell how few they are."""
    spark.createDataFrame([(1, 2), (2, 2)], "product_id long, final_id long").write.parquet(f"{tmp_path}/finals")
    finals = spark.read.parquet(f"{tmp_path}/finals").localCheckpoint()
    rows = spark.range(9).withColumnRenamed("id", "product_id").localCheckpoint()
    linked = profile.link_products(rows, finals)
    assert sorted(r.product_id for r in linked.collect()) == [0, 2, 2, 3, 4, 5, 6, 7, 8]
    assert "Exchange hashpartitioning" not in _plan(linked)


def test_sale_days_are_shuffled_as_marks(spark):
    """Days before 1970 count too, and no task sorts the days of many products."""
    sales = spark.sql("SELECT 1L AS store_id, 5L AS product_id, 1L AS units, TIMESTAMP '1969-12-20 12:00:00' + make_dt_interval(CAST(IF(id < 20, id, id + 30) AS int)) AS sold_at FROM range(40)")
    found = stockouts.stockout_periods(sales, spark.createDataFrame([], "product_id long, final_id long"))
    assert [tuple(map(str, r)) for r in found.collect()] == [("1", "5", "1970-01-08", "1970-02-08", "31", "1.0")]
    assert "bit_or" in _plan(found) and "Window" not in _plan(found)


def test_tasks_that_compare_stores_follow_their_shares(spark, monkeypatch):
    """One pair of stores with many names is spread over several tasks."""
    monkeypatch.setattr(compare, "SHARES", 100)
    pairs = spark.createDataFrame([(1, 1, 2)], "pair_id long, store_a long, store_b long")
    shares = spark.range(500).selectExpr("1 + id % 2 AS store_id", "CAST(id AS string) AS product_name", "0.5D AS sales_profile")
    compared = compare.compare_stores(pairs, shares)
    assert compared.count() == 500
    assert re.search(r"Exchange hashpartitioning\(product_name#\d+, 5\)", _plan(compared))


@pytest.mark.parametrize("read", [drops.ingest_sales_drops, drops.quarantine_drop_lines, drops.repair_lines])
def test_fields_of_landed_lines_are_read_once(spark, small_dir, read):
    """Checks, casts and filters use the same texts; reading them anew in each took most of the time of a load."""
    plan = read(read_table(spark, small_dir, "sales_drops"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("element_at(") == len(drops.LOADED_COLUMNS)
