"""The flagship profile against a brute-force computation on generated rows."""

import re
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfmix.operators import profile

SCHEMA = "store_id bigint, product_id bigint, product_name string, units bigint"

# Made-up product spellings: separators, case, accents, a line break, empty text.
names = st.one_of(st.none(), st.text(alphabet="ab -_éX\n2", max_size=6))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.one_of(st.none(), st.integers(1, 4)),
                          names, st.one_of(st.none(), st.integers(-3, 6))), max_size=25)


def brute_force(data, stores):
    valid = [(s, p, None if n is None else re.sub(r"[^a-zA-Z0-9 ]+", " ", n), u)
             for s, p, n, u in data if s in stores and u is not None and u >= 0]
    product_units, store_units = defaultdict(int), defaultdict(int)
    for s, p, _, u in valid:
        product_units[(s, p)] += u
        store_units[s] += u
    out = set()
    for s, p, n, _ in valid:
        share = None if store_units[s] == 0 else round(product_units[(s, p)] / store_units[s] * 100) / 100
        out.add((s, p, n, share))
    return sorted(((s, n, v) for s, _, n, v in out), key=str)


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_profile_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = profile.sales_profile(df, [1, 2, 3], ordered=False)
    expected = brute_force(data, {1, 2, 3})
    assert result(got) == expected
    # Partitioning, added negative rows and the other requested stores change nothing.
    assert result(profile.sales_profile(df.repartition(7), [1, 2, 3], ordered=False)) == expected
    noisy = spark.createDataFrame(data + [(1, 1, "noise", -5), (2, None, None, -1)], SCHEMA)
    assert result(profile.sales_profile(noisy, [1, 2, 3], ordered=False)) == expected
    only_one = [r for r in expected if r[0] == 1]
    assert result(profile.sales_profile(df, [1], ordered=False)) == only_one


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4), st.integers(0, 5)), min_size=1, max_size=20))
def test_flagship_equals_merge_by_name_when_ids_and_names_agree(spark, data):
    # Each product id has one spelling, so ids and cleaned names are one-to-one.
    rows = [(s, p, f"item-{p}", u) for s, p, u in data]
    df = spark.createDataFrame(rows, SCHEMA)
    flagship = result(profile.sales_profile(df, [1, 2, 3], ordered=False))
    by_name = result(profile.profile_by_name(df).select("store_id", "product_name", "sales_profile"))
    assert flagship == by_name


def test_profile_with_one_store_holding_a_third(spark):
    import random
    rng = random.Random(5)
    # Made-up transactions: store 1 holds a third of the rows; spellings vary.
    data = []
    for i in range(6000):
        store = 1 if i % 3 == 0 else rng.randint(2, 40)
        pid = rng.randint(1, 30)
        name = rng.choice([f"item-{pid}", f"item_{pid}", f"ITEM {pid}", None])
        data.append((store, pid, name, rng.randint(-1, 6)))
    df = spark.createDataFrame(data, SCHEMA).repartition(16)
    stores = set(range(1, 41))
    assert result(profile.sales_profile(df, sorted(stores), ordered=False)) == brute_force(data, stores)
