"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

import pytest

from shelfmix.llm import spelling
from shelfmix.llm.spelling import count_words, spelling_variants
from tests.llm.samples import documents, rows

def expected_words(given):
    words = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, text in given for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    return Counter(w for w in words if len(w) >= 7)


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(counts):
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best is not None and counts[best] >= 10 * counts[a] else None
    out = []
    for a in counts:
        root = a
        while form[root] is not None:
            root = form[root]
        out.append((a, form[a], root, counts[a], len(near[a]), counts[form[a]] if form[a] else None))
    return sorted(out)


@pytest.mark.parametrize("source", ["made up", "small_dir", "odd_dir"])
def test_words(spark, request, source):
    docs = documents(spark) if source == "made up" else spark.read.parquet(f"{request.getfixturevalue(source)}/documents.parquet")
    assert {r.word: r.n for r in count_words(docs, 7).collect()} == expected_words(rows(docs))


@pytest.mark.parametrize("subtree, frontier", [(50_000, 500_000), (20, 50), (1, 500_000)])
def test_variants(spark, monkeypatch, subtree, frontier):
    """Made-up words: variants of few stems, accents, and one letter many times."""
    monkeypatch.setattr(spelling, "SUBTREE", subtree)
    monkeypatch.setattr(spelling, "FRONTIER", frontier)
    rng = random.Random(4)
    letters = "etaoinézÉß"
    words = {"".join(rng.choice(letters[:4]) for _ in range(rng.randrange(3, 7))) for _ in range(60)}
    for _ in range(2):
        for word in sorted(words):
            at = rng.randrange(len(word))
            words.add(rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1 :]]))
    words |= {"e" * n for n in (14, 15, 16, 17, 40)} | {"e" * 16 + "x" + "e" * 24}
    counts = {w: rng.choice([1, 2, 3, 20, 20, 300, 5_000, 70_000]) for w in words if w}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").selectExpr("*", "1 AS root", "2 AS profile")
    assert sorted(tuple(r) for r in spelling_variants(table).collect()) == expected_variants(counts)


def test_empty_and_null_words(spark):
    words = spark.createDataFrame([(None, 5), ("single", 3)], "word string, n long")
    assert spelling_variants(words.limit(0)).count() == 0
    assert sorted(map(tuple, spelling_variants(words).collect()), key=str) == [("single", None, "single", 3, 0, None), (None, None, None, 5, 0, None)]
