"""Edge cases of cleaning, rounding, nulls and requests on rows built here."""

import json

import pytest
from pyspark.sql import functions as F

from shelfmix.functions import clean_name, name_is_clean, round_share
from shelfmix.operators import audit, profile
from shelfmix.operators.selection import valid_sales, validate_stores
from shelfmix.sources.tables import require_columns

EDGE_ROWS = [
    (1, 1, "coffee-large", 2), (1, 1, "coffee_large", 3), (1, 1, "coffee large", 1),
    (1, 2, "tea", 2), (1, 2, "tea", -9), (1, 2, "tea", None), (1, 3, "bun", 0), (1, 4, "pie", -1),
    (2, 1, "a", 23), (2, 2, "b", 17),
    (3, 1, "ice-tea", 3), (3, 2, "ice_tea", 1),
    (4, 1, "Cola", 1), (4, 1, "cola", 2), (4, 2, "gum", 1),
    (5, 1, "tea", 0),
    (6, 1, "tea", -2),
    (7, None, "jam", 1), (7, 2, None, 3),
    (10, 1, "café", 1), (10, 2, "a - b", 1),
    (None, 1, "tea", 5),
]

EXPECTED_ROWS = {
    1: [("bun", 0.0), ("coffee large", 0.75), ("tea", 0.25)],
    2: [("a", 0.57), ("b", 0.42)],
    3: [("ice tea", 0.75), ("ice tea", 0.25)],
    4: [("Cola", 0.75), ("cola", 0.75), ("gum", 0.25)],
    5: [("tea", None)],
    6: [],
    7: [("jam", 0.25), (None, 0.75)],
    10: [("a   b", 0.5), ("caf ", 0.5)],
}

EXPECTED_JSON = {
    1: {"bun": 0.0, "coffee large": 0.75, "tea": 0.25},
    2: {"a": 0.57, "b": 0.42},
    3: {"ice tea": 0.25},
    4: {"Cola": 0.75, "cola": 0.75, "gum": 0.25},
    5: {"tea": None},
    7: {"None": 0.75, "jam": 0.25},
    10: {"a   b": 0.5, "caf ": 0.5},
}


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, "store_id bigint, product_id bigint, product_name string, units bigint")


def test_flagship_rows_in_order(edge):
    rows = profile.sales_profile(edge, range(1, 11)).collect()
    got = {}
    for r in rows:
        got.setdefault(r.store_id, []).append((r.product_name, r.sales_profile))
    for store, expected in EXPECTED_ROWS.items():
        assert got.get(store, []) == expected, store
    assert [r.store_id for r in rows] == sorted(r.store_id for r in rows)


def test_join_route_equals_window_plan(edge):
    a = profile.sales_profile(edge, range(1, 11)).collect()
    b = profile.sales_profile_join_route(edge, range(1, 11)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_merge_by_name_and_sum_check(edge):
    by_name = {(r.store_id, r.product_name): r.sales_profile for r in profile.profile_by_name(edge).collect()}
    assert by_name[(3, "ice tea")] == 1.0
    check = {r.store_id: r.is_ok for r in audit.profile_sum_check(profile.sales_profile(edge, None)).collect()}
    assert check[1] and check[2] and not check[4] and not check[5]


def test_request_is_a_set_and_unknown_ids_reported(edge):
    once = profile.sales_profile(edge, [1]).collect()
    twice = profile.sales_profile(edge, [1, 1]).collect()
    assert once == twice
    verdicts = {r.store_id: r.is_known for r in validate_stores(edge, [1, 100]).collect()}
    assert verdicts == {1: True, 100: False}


def test_bad_requests_raise(spark, edge):
    with pytest.raises(ValueError):
        profile.sales_profile(edge, [])
    with pytest.raises(ValueError):
        require_columns(edge.drop("units"))
    with pytest.raises(ValueError):
        require_columns(edge.withColumn("units", F.col("units").cast("string")))


def test_name_cleaning(spark):
    names = ["coffee--_large", "-coffee!", "milk 2.5L", "---", "coffee\n", "café", "Cola"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select(clean_name(F.col("n")).alias("c"), name_is_clean(F.col("n")).alias("ok")).collect()
    assert [r.c for r in got] == ["coffee large", " coffee ", "milk 2 5L", " ", "coffee ", "caf ", "Cola"]
    assert [r.ok for r in got] == [False, False, False, False, False, False, True]


def test_rounding_is_half_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(1, 8), (23, 40), (109, 200)], "a long, b long")
    got = [r.x for r in df.select(round_share(F.col("a") / F.col("b")).alias("x")).collect()]
    assert got == [0.12, 0.57, 0.55]


def test_late_rows_use_exact_lag(spark):
    import datetime as dt
    from shelfmix.operators.audit import late_rows_report
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    # Made-up stored rows: positions, sale times with sub-second parts, and a null time.
    rows = [("f", 0, 1, base), ("f", 1, 1, base - dt.timedelta(hours=1)),
            ("f", 2, 1, base - dt.timedelta(hours=1, microseconds=1)), ("f", 3, 1, None),
            ("f", 4, 2, base + dt.timedelta(hours=3, microseconds=900000)),
            ("f", 5, 2, base + dt.timedelta(hours=1, microseconds=950000)),
            ("g", 0, 3, base - dt.timedelta(days=2))]
    df = spark.createDataFrame(rows, "source_file string, row_index long, store_id long, sold_at timestamp")
    got = {(r.source_file, r.row_index): r.lag_seconds for r in late_rows_report(df, block_rows=2).collect()}
    assert got == {("f", 2): 3600, ("f", 5): 7199}


def test_project_columns_checks_and_renames(edge):
    from shelfmix.operators.selection import project_columns
    out = project_columns(edge, {"store_id": "store", "units": "qty"})
    assert out.columns == ["store", "qty"] and out.count() == edge.count()
    with pytest.raises(ValueError):
        project_columns(edge, {"missing": "x"})


def test_profile_map_folds_reduced_rows_in_key_order(edge):
    detail = profile.profile_detail(valid_sales(edge, range(1, 11)))
    folded = profile.profile_map(profile.last_share_by_name(detail)).withColumn("keys", F.map_keys("profile"))
    rows = {r.store_id: r for r in folded.collect()}
    assert rows[7].profile == {"None": 0.75, "jam": 0.25} and rows[3].profile == {"ice tea": 0.25}
    # Key order is checked on the Spark side; Python dicts need not keep a map's order.
    assert rows[4]["keys"] == ["Cola", "cola", "gum"] and rows[10]["keys"] == ["a   b", "caf "]


def test_profile_maps_hold_the_last_shares(spark, small_dir):
    from shelfmix import jobs

    rows = {(r.store_id, r.product_name): r.sales_profile for r in jobs.last_share_by_name(spark, small_dir).collect()}
    maps = jobs.profile_map(spark, small_dir).withColumn("keys", F.map_keys("profile")).collect()
    assert {(r.store_id, name): share for r in maps for name, share in r.profile.items()} == rows
    assert all(r["keys"] == sorted(r["keys"]) for r in maps)
