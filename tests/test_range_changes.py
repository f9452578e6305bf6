"""Load impact, change drivers, range gaps, curation, repairs and history against brute force and their laws."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from shelfmix import jobs
from shelfmix.operators.profile import profile_by_name
from shelfmix.plans import loading
from shelfmix.plans.catalog import final_successors
from shelfmix.sources import drops as drop_files
from shelfmix.sources.tables import SALES_COLUMNS, read_sales, read_table


@pytest.fixture(params=["small tables", "odd tables"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small tables" else odd_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _finals(spark, folder):
    catalog = read_table(spark, folder, "product_catalog")
    names = {}
    for i, name in _rows(catalog.select("product_id", "product_name")):
        names[i] = min(x for x in (name, names.get(i, name)) if x is not None)
    return dict(_rows(final_successors(catalog).select("product_id", "final_id"))), names


def clean(name):
    return None if name is None else re.sub("[^a-zA-Z0-9 ]+", " ", name)


def test_load_impact(spark, folder):
    sales, good = read_sales(spark, folder), drop_files.ingest_sales_drops(read_table(spark, folder, "sales_drops"))
    shares = lambda df: {(s, n): (u, p) for s, n, u, p in _rows(profile_by_name(df).select("store_id", "product_name", "name_units", "sales_profile"))}
    before, after = shares(sales), shares(sales.select(*SALES_COLUMNS).union(good.select(*SALES_COLUMNS)))
    expected = {(*key, before.get(key, (0, None))[1], share, units - before.get(key, (0,))[0], key not in before)
                for key, (units, share) in after.items() if key not in before or before[key][1] != share}
    result = _rows(jobs.drop_load_impact(spark, folder))
    assert len(result) == len(set(result)) and set(result) == expected


def test_change_drivers(spark, folder):
    finals, names = _finals(spark, folder)
    middle, units = dt.datetime(2026, 7, 1), defaultdict(lambda: [0, 0])
    for store, product, n, at in _rows(read_sales(spark, folder).selectExpr("store_id", "product_id", "units", "CAST(sold_at AS timestamp_ntz)")):
        if store is not None and n is not None and n >= 0 and at is not None and at.year == 2026:
            units[store, finals.get(product, product)][at >= middle] += n
    stores, chain = defaultdict(lambda: [0, 0]), [0, 0]
    for (store, _), pair in units.items():
        for i in (0, 1):
            stores[store][i] += pair[i]
            chain[i] += pair[i]
    expected = {product: [0.0] * 4 for _, product in units}
    for (store, product), pair in units.items():
        total = stores[store]
        if any(total):
            w = [total[i] / chain[i] for i in (0, 1)]
            p = [pair[i] / total[i] if total[i] else pair[1 - i] / total[1 - i] for i in (0, 1)]
            for i, x in enumerate((w[0] * p[0], w[1] * p[1], (w[0] + w[1]) / 2 * (p[1] - p[0]), (w[1] - w[0]) * (p[0] + p[1]) / 2)):
                expected[product][i] += x
    result = _rows(jobs.share_change_drivers(spark, folder))
    assert len(result) == len(expected)
    for product, name, *values in result:
        assert name == names.get(product) and values == pytest.approx(expected[product], abs=1e-9)
        assert values[2] + values[3] == pytest.approx(values[1] - values[0], abs=1e-9)


def test_range_gaps(spark, folder):
    finals, names = _finals(spark, folder)
    units, totals, peers = Counter(), Counter(), defaultdict(list)
    for store, product, n in _rows(read_sales(spark, folder).select("store_id", "product_id", "units")):
        if store is not None and n is not None and n >= 0:
            units[store, finals.get(product, product)] += n
            totals[store] += n
    for store, other in _rows(jobs.store_similarity_top_k(spark, folder).select("store_id", "other_store_id")):
        peers[store].append(other)
    expected = {}
    for store, others in peers.items():
        for product in names:
            selling = [o for o in others if units[o, product] > 0]
            if product is not None and selling and not units[store, product]:
                expected[store, product] = (names[product], len(selling), sum(units[o, product] / totals[o] for o in selling) / len(others))
    result = _rows(jobs.assortment_gaps(spark, folder))
    assert len(result) == len(expected)
    for store, product, name, n_peers, share in result:
        assert (name, n_peers) == expected[store, product][:2] and share == pytest.approx(expected[store, product][2])


def test_curated_transactions(spark, folder):
    finals, names = _finals(spark, folder)
    kept = [(s, finals.get(p, p), clean(n), u, price, at) for s, p, n, u, price, at in set(_rows(read_sales(spark, folder).select(*SALES_COLUMNS)))
            if s is not None and u is not None and u >= 0]
    spellings = defaultdict(Counter)
    for _, product, name, *_ in kept:
        if name is not None:
            spellings[product][name] += 1
    usual = {p: min(c, key=lambda n: (-c[n], n)) for p, c in spellings.items()}
    expected = Counter((s, p, n if p is None else names[p] if p in names else usual.get(p), *rest) for s, p, n, *rest in kept)
    assert Counter(_rows(jobs.curated_transactions(spark, folder))) == expected


def test_repairs(spark, folder, tmp_path):
    drops = read_table(spark, folder, "sales_drops")
    table = f"{tmp_path}/table"
    repaired = _rows(jobs.repair_quarantined_lines(spark, folder, table))
    left = _rows(loading.read_quarantine(spark, table).select("drop_file", "line_no", "line", "reason"))
    stored = _rows(drop_files.quarantine_drop_lines(drops).select("drop_file", "line_no", "line", "reason"))
    assert set(left) <= set(stored) and sorted([r[:2] for r in repaired] + [r[:2] for r in left]) == sorted(r[:2] for r in stored)
    assert sorted(_rows(jobs.repair_quarantined_lines(spark, folder, table)), key=str) == sorted(repaired, key=str)


def test_which_faults_are_mended(spark):
    # Export lines made up for the test.
    lines = ["store_id\tproduct_id\tproduct_name\tunits\tprice\tsold_at", "S12\t 7\t tea \t3.0\t2,89\t31/12/2026 18:05", "1\t7\ttea\ttwo\t1\t", "1\t7\ttea\t1e2\t1\t",
             "1\t7\ttea\t2\t1\t31/02/2026 10:00", "1\t7\ttea\t 4\t1", "1\t7\ttea\t2.5\t1\t", "1\t7\t tea\t 4\t\t2026-01-02 03:04:05", "1\t7\ttea\t4\t1\t"]
    df = spark.createDataFrame([("a.tsv", dt.datetime(2026, 1, 1), i + 1, line) for i, line in enumerate(lines)], "drop_file string, received_at timestamp, line_no int, line string")
    result = {r.line_no: r for r in drop_files.repair_lines(df).selectExpr("*", "CAST(sold_at AS string) AS at").collect()}
    assert {n: r.reason for n, r in result.items()} == {2: None, 3: "units", 4: "units", 5: "sold_at", 6: "field_count", 7: "units", 8: None}
    first = result[2]
    assert (first.store_id, first.product_id, first.product_name, first.units, first.price, first["at"]) == (12, 7, " tea ", 3, 2.89, "2026-12-31 18:05:00")
    assert first.repaired_columns == ["store_id", "product_id", "units", "price", "sold_at"] and result[8].repaired_columns == ["units"]
