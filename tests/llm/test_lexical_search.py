"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import pytest

from shelfmix.llm import lexical_search
from shelfmix.llm.lexical_search import rank_documents
from tests.llm.samples import documents, rows


def terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def expected(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in wanted.items():
        scores = []
        for i, c in counted:
            m = 100 - 90 + 90 * sum(c.values()) * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return out


@pytest.mark.parametrize("shard_bytes, group_terms, split", [(16 << 20, 100_000, 256), (20_000, 30, 1)])
@pytest.mark.parametrize("source", ["made up", "small_dir", "odd_dir"])
def test_best_documents(spark, request, monkeypatch, source, shard_bytes, group_terms, split):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", group_terms)
    monkeypatch.setattr(lexical_search, "SPLIT", split)
    if source == "made up":
        docs = documents(spark)
        made = [(1, "ka ra, KARA mis."), (2, None), (3, "-"), (3, "one"), (4, "no such words"), (None, "the same line kara"), (5, "lotu lotu x")]
        items = spark.createDataFrame(made, "item_id long, text string").selectExpr("*", "1 AS docs", "2 AS key")
    else:
        folder = request.getfixturevalue(source)
        docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    asked = [tuple(r) for r in items.select("item_id", "text").collect()]
    found = [tuple(r) for r in rank_documents(docs, items, 4).collect()]
    assert sorted(found, key=str) == sorted(expected(rows(docs), asked, 4), key=str)


def test_empty_tables(spark):
    docs = documents(spark)
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
