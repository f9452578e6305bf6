"""Ingestion, repairs and withdrawals on one transactions table."""

from collections import Counter

import pytest

from shelfmix import jobs
from shelfmix.operators import profile
from shelfmix.plans import loading
from shelfmix.sources import drops as drop_files
from shelfmix.sources.tables import SALES_COLUMNS, read_sales, read_table


@pytest.fixture(params=["small tables", "odd tables"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small tables" else odd_dir


def counted(df):
    return Counter(map(tuple, df.collect()))


def test_repairs_keep_the_loaded_rows(spark, data_dir, tmp_path):
    table, drops = f"{tmp_path}/table", read_table(spark, data_dir, "sales_drops")
    good = counted(jobs.ingest_sales_drops(spark, data_dir, table))
    assert good == counted(drop_files.ingest_sales_drops(drops))
    assert counted(loading.read_quarantine(spark, table)) == counted(drop_files.quarantine_drop_lines(drops))
    for _ in range(2):
        repaired = jobs.repair_quarantined_lines(spark, data_dir, table).collect()
        assert repaired and counted(jobs.ingest_sales_drops(spark, data_dir, table)) == good
        assert loading.read_transactions(spark, table).count() == good.total() + len(repaired)
        left = {(r.drop_file, r.line_no) for r in loading.read_quarantine(spark, table).collect()}
        assert not left & {(r.drop_file, r.line_no) for r in repaired}
        assert len(left) + len(repaired) == drop_files.quarantine_drop_lines(drops).count()


def test_withdrawing_a_file(spark, data_dir, tmp_path):
    """Everything is as if the file had never arrived, whatever is loaded or withdrawn again."""
    sales, drops = read_sales(spark, data_dir), read_table(spark, data_dir, "sales_drops")
    table, profiles = f"{tmp_path}/table", f"{tmp_path}/profiles"
    loading.create_transactions_table(sales, table)
    loading.create_profile_table(sales, profiles)
    loading.repair_quarantined(drops, table)
    loading.refresh_profile(drops, profiles)
    name = drops.agg({"drop_file": "max"}).first()[0]
    others = drops.where(drops.drop_file != name)
    expected = sales.select(*SALES_COLUMNS).unionByName(drop_files.ingest_sales_drops(others).select(*SALES_COLUMNS))
    mended = drop_files.repair_lines(others).where("reason IS NULL").select(*SALES_COLUMNS)
    for _ in range(2):
        assert loading.withdraw_file(spark, name, table, profiles)
        assert not loading.withdraw_file(spark, "never.tsv", table, profiles)
        assert loading.repair_quarantined(drops, table) == loading.refresh_profile(drops, profiles) == 0
        assert counted(loading.read_transactions(spark, table)) == counted(expected.unionByName(mended))
    assert name not in {r.drop_file for r in loading.read_quarantine(spark, table).collect()}
    touched = drop_files.ingest_sales_drops(drops.where(drops.drop_file == name)).select("store_id").distinct()
    now = profile.sales_profile(expected.unionByName(mended), touched)
    kept = loading.read_profile_table(spark, profiles).join(touched, "store_id", "left_semi")
    assert counted(kept) == counted(now)


def test_the_last_file_is_withdrawn(spark, data_dir):
    sales, drops = read_sales(spark, data_dir), read_table(spark, data_dir, "sales_drops")
    loaded = drop_files.deliveries(drops).where("loaded").collect()
    last = max(loaded, key=lambda r: (r.received_at, r.drop_file)).drop_file
    expected = sales.select(*SALES_COLUMNS).unionByName(drop_files.ingest_sales_drops(drops).where(f"drop_file != '{last}'").select(*SALES_COLUMNS))
    assert counted(jobs.withdraw_drop_file(spark, data_dir)) == counted(expected)
