"""Stockouts, mix changes, reach, expected shares and the nightly job against brute force and their laws."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfmix import jobs
from shelfmix.operators.expected_shares import expected_shares
from shelfmix.operators.mix_changes import divide, mix_change_points
from shelfmix.plans import loading
from shelfmix.plans.catalog import final_successors
from shelfmix.sources.tables import SALES_COLUMNS, SALES_SCHEMA, read_sales, read_table


@pytest.fixture(params=["small tables", "odd tables"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small tables" else odd_dir


@pytest.fixture
def finals(spark, folder):
    return dict(map(tuple, final_successors(read_table(spark, folder, "product_catalog")).select("product_id", "final_id").collect()))


def stored(spark, folder):
    """Store, product, units and time of all rows."""
    return [tuple(r) for r in read_sales(spark, folder).selectExpr("store_id", "product_id", "units", "CAST(sold_at AS timestamp_ntz)").collect()]


def test_stockouts(spark, folder, finals):
    days, until = defaultdict(set), {}
    for store, product, units, at in stored(spark, folder):
        if store is not None and (units or 0) > 0 and at is not None:
            until[store] = max(until.get(store, at.date()), at.date())
            if product is not None:
                days[store, finals.get(product, product)].add(at.date())
    expected = []
    for (store, product), sold in days.items():
        sold = sorted(sold)
        gaps = [(b - a).days for a, b in zip(sold, sold[1:])]
        if len(sold) >= 10:
            usual = statistics.median(gaps)
            for day, after, gap in zip(sold, [*sold[1:], None], [*gaps, (until[store] - sold[-1]).days]):
                if gap > 8 * usual:
                    expected.append((store, product, day, after, gap, usual))
    found = [tuple(r) for r in jobs.stockout_periods(spark, folder).collect()]
    assert found and sorted(found, key=str) == sorted(expected, key=str)


def slow_division(units, shares, least, penalty):
    """The cheapest division among all of them."""
    n = len(units)

    def error(a, b):
        pooled = (units[a:b, None] * shares[a:b]).sum(0) / units[a:b].sum()
        return (units[a:b] * ((shares[a:b] - pooled) ** 2).sum(1)).sum()

    whole, best = error(0, n), None
    for k in range(n // least + 1 if n >= 2 * least else 1):
        for cuts in combinations(range(least, n), k):
            edges = [0, *cuts, n]
            if k == 0 or min(b - a for a, b in zip(edges, edges[1:])) >= least:
                cost = sum(error(a, b) for a, b in zip(edges, edges[1:])) + k * penalty * whole
                if best is None or cost < best[0] - 1e-9 * whole:
                    best = cost, edges[:-1]
    return best[1]


def test_best_division():
    rng = np.random.default_rng(2)
    for n in [1, 5, 7, 8, 9, 12, 15, 16] * 6:
        level = rng.integers(1, 60, (4, 5)).astype(float)
        made = rng.poisson(level[np.sort(rng.integers(0, 4, n))] * rng.choice([0.2, 3.0])) + 1.0
        units = made.sum(1)
        assert divide(units, made @ made.T, 3, 0.05) == slow_division(units, made / units[:, None], 3, 0.05)
    same = np.ones((12, 3))
    assert divide(same.sum(1), same @ same.T, 4, 0.05) == [0]


def test_mix_changes(spark, folder, finals):
    weekly = defaultdict(Counter)
    for store, product, units, at in stored(spark, folder):
        if store is not None and (units or 0) > 0 and at is not None:
            monday = at.date() - dt.timedelta(at.weekday())
            weekly[store][monday, finals.get(product, product)] += units
    found = defaultdict(list)
    for r in jobs.mix_change_points(spark, folder).orderBy("store_id", "phase").collect():
        found[r.store_id].append(r)
    assert set(found) == set(weekly)
    for store, sold in weekly.items():
        weeks, products = sorted({w for w, _ in sold}), sorted({p for _, p in sold}, key=str)
        made = np.array([[sold[w, p] for p in products] for w in weeks], float)
        starts = divide(made.sum(1), made @ made.T, 4, 0.05)
        edges, before = [*starts, len(weeks)], None
        assert [r.phase for r in found[store]] == list(range(1, len(starts) + 1))
        for r, a, b in zip(found[store], edges, edges[1:]):
            share = made[a:b].sum(0) / made[a:b].sum()
            assert (r.first_week, r.last_week, r.n_weeks, r.units) == (weeks[a], weeks[b - 1], b - a, made[a:b].sum())
            assert r.mix_shift is None if before is None else r.mix_shift == pytest.approx(abs(share - before).sum())
            before = share


def test_a_clear_change_is_found(spark):
    """Made-up sales: tea until June, then coffee."""
    rows = [(1, 10 if week < 22 else 20, "x", 5 + week % 3, 1.0, dt.datetime(2026, 1, 5) + dt.timedelta(7 * week)) for week in range(40)]
    rows += [(1, 30, "y", 20, 1.0, dt.datetime(2026, 1, 6) + dt.timedelta(7 * week)) for week in range(40)]
    none = spark.createDataFrame([], "product_id long, final_id long")
    phases = mix_change_points(spark.createDataFrame(rows, SALES_SCHEMA), none).orderBy("phase").collect()
    assert [r.n_weeks for r in phases] == [22, 18]
    assert mix_change_points(spark.createDataFrame([], SALES_SCHEMA), none).count() == 0


def test_reach(spark, folder, finals):
    sold = defaultdict(set)
    for store, product, units, at in stored(spark, folder):
        if store is not None and product is not None and (units or 0) > 0 and at is not None:
            sold[store, at.date().replace(day=1)].add(finals.get(product, product))
    expected = set()
    for r in jobs.request_audit(spark, folder).where("accepted").collect():
        so_far = set()
        for month in sorted({m for s, m in sold if s in r.known_ids}):
            now = set().union(*(sold.get((s, month), set()) for s in r.known_ids))
            so_far |= now
            expected.add((r.request_id, month, len(now), len(so_far)))
    found = [tuple(r) for r in jobs.product_reach(spark, folder).collect()]
    assert found and len(found) == len(expected) and set(found) == expected


def test_expected_shares(spark, small_dir):
    """Shares of pairs left out on purpose are met better than by the product's mean share."""
    sales, final_ids = read_sales(spark, small_dir), final_successors(read_table(spark, small_dir, "product_catalog")).checkpoint()
    finals = dict(map(tuple, final_ids.select("product_id", "final_id").collect()))
    units, totals = Counter(), Counter()
    for store, product, n, _ in stored(spark, small_dir):
        if store is not None and n is not None and n >= 0:
            units[store, finals.get(product, product)] += n
            totals[store] += n
    sold = sorted(x for x, n in units.items() if n > 0 and x[1] in finals)
    off = plain = 0.0
    for trial in range(3):
        hidden = set(random.Random(trial).sample(sold, len(sold) // 10))
        gone = spark.createDataFrame([(s, old) for s, p in hidden for old in finals if finals[old] == p], "store_id long, product_id long")
        found = {(r.store_id, r.product_id): r.expected_share for r in expected_shares(sales.join(gone, ["store_id", "product_id"], "left_anti"), final_ids).collect()}
        left = {x: n for x, n in units.items() if n > 0 and x not in hidden}
        size = Counter()
        for (store, _), n in left.items():
            size[store] += n
        sellers = defaultdict(list)
        for (store, product), n in left.items():
            sellers[product].append(n / size[store])
        assert set(found) == {(s, p) for s in size for p in set(finals.values()) & set(finals) if p in sellers and (s, p) not in left}
        assert all(0 <= share <= 1 for share in found.values())
        for store, product in hidden & set(found):
            true = units[store, product] / totals[store]
            off += abs(found[store, product] - true)
            plain += abs(statistics.mean(sellers[product]) - true)
    assert off <= plain


def test_nightly_job(spark, folder, tmp_path):
    """A second night over the same files changes nothing, and the published files hold the result."""
    table = f"{tmp_path}/table"
    first = [tuple(r) for r in jobs.nightly_refresh(spark, folder, table).collect()]
    loaded = loading.read_transactions(spark, table)
    size = loaded.count()
    assert sorted(map(tuple, jobs.nightly_refresh(spark, folder, table).collect()), key=str) == sorted(first, key=str) and loaded.count() == size
    assert len({r[:2] for r in first}) == len(first)
    # The curated rows of all transactions, summed here.
    catalog = read_table(spark, folder, "product_catalog")
    from shelfmix.plans.curation import curate_transactions

    units, totals = Counter(), Counter()
    for r in curate_transactions(loaded.select(*SALES_COLUMNS), final_successors(catalog), catalog, f"{tmp_path}/curated").collect():
        units[r.store_id, r.product_name] += r.units
        totals[r.store_id] += r.units
    assert {r[:3] for r in first} == {(*key, n) for key, n in units.items()}
    for store, _, n, share in first:
        assert share == (round(100 * (n / totals[store])) / 100 if totals[store] else None)
