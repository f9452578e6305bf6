"""Stores, names and rows that nulls or repeats once hid; all rows are made up."""

import datetime as dt
import types

import pytest

from shelfmix import jobs, session
from shelfmix.operators import audit, compare, graph, profile, sketches, timeseries
from shelfmix.plans import loading
from shelfmix.sources.tables import SALES_SCHEMA, read_sales_tsv, write_sales_tsv

AT = dt.datetime(2026, 3, 2, 12, 0, 0, 5)


def sales(spark, rows):
    return spark.createDataFrame([(*r, None, AT)[:6] for r in rows], SALES_SCHEMA)


def test_a_store_with_null_ids_only_is_counted(spark):
    df = sales(spark, [(1, None, "tea", 2), (2, 5, "tea", 1)])
    catalog = spark.createDataFrame([(5, None)], "product_id long, superseded_by long")
    assert {r.store_id: r.n_products for r in audit.store_assortment_size(df, catalog).collect()} == {1: 0, 2: 1}
    assert {r.store_id: r.approx_products for r in sketches.approx_distinct_products(df).collect()} == {1: 0, 2: 1}


def test_a_null_share_is_not_zero(spark):
    df = sales(spark, [(1, 5, "tea", 0), (2, 5, "tea", 1), (2, 6, "bun", 3)])
    pairs = spark.createDataFrame([(1, 1, 2), (2, 2, 9)], "pair_id long, store_a long, store_b long")
    compared = compare.compare_stores(pairs, profile.profile_by_name(df))
    got = {(r.pair_id, r.product_name): (r.share_a, r.share_b, r.diff) for r in compared.collect()}
    assert got == {(1, "tea"): (None, 0.25, None), (1, "bun"): (0.0, 0.75, -0.75), (2, "tea"): (0.25, 0.0, 0.25), (2, "bun"): (0.75, 0.0, 0.75)}
    report = [(r.pair_id, r["rank"], r.product_name, r.higher_store) for r in compare.store_pair_report(compared).collect()]
    assert sorted(report) == [(1, 1, "bun", 2), (2, 1, "bun", 2), (2, 2, "tea", 2)]


def test_fingerprints_tell_nulls_apart(spark):
    df = sales(spark, [(None, 7, "tea", 1), (7, None, "tea", 1)])
    assert df.select(audit.row_fingerprint(["store_id", "product_id"])).distinct().count() == 2


def test_a_long_chain_of_names_is_one_family(spark):
    df = sales(spark, [(1, i + j, f"name {i}", 1) for i in range(130) for j in (0, 1)])
    rows = graph.spelling_clusters(df).collect()
    assert len(rows) == 131 and {(r.group_id, r.group_size, r.n_names) for r in rows} == {(0, 131, 130)}


def test_an_odd_day_is_flagged(spark):
    names = ["tea", "bun", "jam", "oat", "rye"]
    rows = [(1, n, names[n], 20 + (day * (n + 3)) % 7, None, AT + dt.timedelta(days=day)) for day in range(60) for n in range(5)]
    rows += [(1, 0, "tea", 110, None, AT + dt.timedelta(days=60))]
    flagged = timeseries.store_day_anomalies(spark.createDataFrame(rows, SALES_SCHEMA)).where("is_anomaly").collect()
    assert [r.day for r in flagged] == [(AT + dt.timedelta(days=60)).date()]


def test_every_pair_gets_a_forecast(spark):
    # The last day is a Thursday, so its week is left out, but for what sold in no other.
    day = lambda n: dt.datetime(2026, 3, 2, 9) + dt.timedelta(days=n)
    rows = [(1, 1, "a", 10, None, day(0)), (1, 1, "a", 10, None, day(7)), (1, 1, "a", 1, None, day(14)), (1, 2, "b", 4, None, day(17)), (1, 3, "c", 8, None, day(1))]
    got = {r.product_id: r for r in timeseries.units_forecast(spark.createDataFrame(rows, SALES_SCHEMA)).collect()}
    assert got[1].forecast_units == pytest.approx(10) and got[2].forecast_units == 7 and 0 < got[3].forecast_units < 4
    assert {r.forecast_week for r in got.values()} == {dt.date(2026, 3, 23)}


def test_tsv_keeps_every_character(spark, tmp_path):
    names = ["a\tb", "a\nb", "a\r\nb", "\\", "\\t", "\\\\n", "\\N", "", None, " x ", '"q"', '"', "é👍🏽", "#", "\\\t\\", "store_id"]
    df = sales(spark, [(i, None, n, -1) for i, n in enumerate(names)] + [(None, None, None, None)]).union(
        spark.createDataFrame([(None,) * 6, (1, 2, "p", 3, 0.1 + 0.2, AT), (1, 2, "p", 3, 1e-300, AT)], SALES_SCHEMA))
    write_sales_tsv(df, f"{tmp_path}/out")
    back = read_sales_tsv(spark, f"{tmp_path}/out")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_loading_drops_twice_adds_nothing(spark, small_dir, tmp_path):
    table = f"{tmp_path}/table"
    first = jobs.ingest_sales_drops(spark, small_dir, table).count()
    bad = loading.read_quarantine(spark, table).count()
    assert first > 0 and bad > 0
    assert jobs.ingest_sales_drops(spark, small_dir, table).count() == first == loading.read_transactions(spark, table).count()
    assert loading.read_quarantine(spark, table).count() == bad


def test_a_cluster_needs_a_shared_folder():
    context = types.SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077", getConf=lambda: {})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(types.SimpleNamespace(sparkContext=context))
