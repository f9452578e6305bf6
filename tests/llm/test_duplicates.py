"""Near duplicates, repeated passages and benchmark passages against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfmix.llm import blocks, decontamination, simhash
from shelfmix.llm.decontamination import find_benchmark
from shelfmix.llm.simhash import near_duplicates, trie_links
from shelfmix.llm.substrings import remove_repeated_passages
from tests.llm.samples import documents, found, in_order, rows


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(params=["made up", "small tables", "odd tables"])
def docs(request, spark, small_dir, odd_dir):
    if request.param == "made up":
        return documents(spark)
    return spark.read.parquet(f"{small_dir if request.param == 'small tables' else odd_dir}/documents.parquet")


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("subtree, crowded", [(50_000, 200_000), (20, 80), (200, 30)])
def test_near_duplicates(docs, subtree, crowded, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE", subtree)
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    given = rows(docs)
    prints = [slow_fingerprint(t) for _, t in given]
    group = list(range(len(given)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (i, _), g in zip(given, group):
        first[g] = min((x for x in (i, first.get(g)) if x is not None), default=None)
    expected = [(i, f"{p:016x}", first[g]) for (i, _), p, g in zip(given, prints, group)]
    assert found(near_duplicates(docs), "doc_id", "fingerprint", "component_id") == in_order(expected)


def test_trie_finds_every_near_pair(monkeypatch):
    monkeypatch.setattr(simhash, "FRONTIER", 50)
    rng = random.Random(1)
    seeds = [rng.getrandbits(64) for _ in range(60)]
    values = {0, 2**64 - 1, *seeds, *(s ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for s in seeds for _ in range(5))}
    values = np.array(sorted(values), np.uint64)
    pairs = {tuple(sorted(p)) for a, b in trie_links(values, values, 2) for p in zip(a.tolist(), b.tolist()) if p[0] != p[1]}
    assert pairs == {(i, j) for j in range(len(values)) for i in range(j) if int(values[i] ^ values[j]).bit_count() <= 2}


@pytest.mark.parametrize("block_bytes", [8 << 20, 30_000])
def test_repeated_passages(docs, block_bytes, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    given = [(i, t, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows(docs)]
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, _, words in given:
        for at in range(len(words) - 12):
            window = tuple(words[at : at + 13])
            first[window] = min(order(i), first.get(window, float("inf")))
    expected = []
    for i, _, words in given:
        gone = set()
        for at in range(len(words) - 12):
            if first[tuple(words[at : at + 13])] < order(i):
                gone.update(range(at, at + 13))
        expected.append((i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    result = [(r.doc_id, r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in remove_repeated_passages(docs).collect()]
    assert in_order(result) == in_order(expected)
    for row in remove_repeated_passages(docs).where("n_removed > 0").collect():
        assert sum(s.end - s.start for s in row.removed) == row.n_removed


@pytest.mark.parametrize("reduce", [np.add, np.minimum])
def test_keys_that_other_blocks_outdo(spark, reduce):
    rng = np.random.default_rng(3)
    sent, expected, n = [], {}, 20
    held = [dict(zip((rng.integers(0, 60, 30).astype(np.uint64) << np.uint64(58)).tolist(), rng.integers(1, 9, 30).tolist())) for _ in range(n - 1)]
    for block in held:
        for key, number in block.items():
            expected[key] = int(reduce(expected[key], number)) if key in expected else number
    for i, block in enumerate(held):
        keys = np.array(sorted(block), np.uint64)
        sent += blocks.send_keys(i, keys, np.array([block[k] for k in keys.tolist()]), n, 20).to_pylist()
    got = {(row["block"], k) for row in blocks.outdone(spark.createDataFrame(sent, blocks.SENT), n, reduce, 20).toArrow().to_pylist()
           for k in blocks.received(pa.table({"keys": [row["keys"]]}), 20).tolist()}
    assert got == {(i, k) for i, block in enumerate(held) for k, own in block.items() if expected[k] != own}


def test_four_times_the_blocks_send_eight_times_the_rows():
    keys = np.arange(0, 2**64, 2**50, dtype=np.uint64)
    rows = lambda n: n * blocks.send_keys(0, keys, np.ones(len(keys), np.int64), n).num_rows
    assert rows(64) <= 8 * rows(16) and rows(1024) <= 8 * rows(256)


@pytest.mark.parametrize("phrase_bytes", [16 << 20, 300])
def test_benchmark_passages(spark, docs, phrase_bytes, monkeypatch):
    monkeypatch.setattr(decontamination, "PHRASE_BYTES", phrase_bytes)
    given = rows(docs)
    long_texts = [t for _, t in given if t and len(t.split()) > 12]
    passages = [(1, " ".join(long_texts[0].split()[2:40])), (2, long_texts[-1].upper()[:200]), (30, "One"), (4, None), (5, "-"), (6, long_texts[1][:90]), (30, "ka ra"), (None, "the of")]
    benchmark = spark.createDataFrame(passages, "item_id long, text string").selectExpr("*", "1 AS spans")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, text in passages:
        words = re.findall(pattern, fold(text))
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add("null" if item is None else str(item))
    sizes = sorted({len(w) for w in windows})
    expected = []
    for i, text in given:
        words, hit, items = re.findall(pattern, fold(text)), set(), set()
        for at in range(len(words)):
            for size in sizes:
                if found_items := windows.get(tuple(words[at : at + size])):
                    if at + size <= len(words):
                        hit.update(range(at, at + size))
                        items |= found_items
        expected.append((i, len(words), len(hit), sorted(items)))
    assert found(find_benchmark(docs, benchmark), "doc_id", "n_words", "n_hit", "items") == in_order(expected)
    kept = {r.doc_id: r for r in find_benchmark(docs, benchmark).where("doc_id is not null").collect()}
    for i, text in given:
        if i is not None:
            words = re.findall(pattern, fold(kept[i].text))
            assert len(words) == kept[i].n_words - kept[i].n_hit
            assert kept[i].n_hit or kept[i].text == text


def test_empty_tables(spark):
    docs = documents(spark)
    nothing = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(nothing).count() == remove_repeated_passages(nothing).count() == find_benchmark(nothing, items).count() == 0
    assert find_benchmark(docs, items).where("n_hit > 0").count() == 0
