"""Repeated byte strings and their suffix arrays against brute force."""

import random

import numpy as np
import pytest

from shelfmix.llm import suffixes
from shelfmix.llm.suffixes import equal_windows, remove_repeated_bytes
from tests.llm.samples import documents, in_order, rows


def test_windows_come_in_the_order_of_suffixes(monkeypatch):
    monkeypatch.setattr(suffixes, "BUCKET", 100)
    rng = random.Random(3)
    parts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(1, 90))) for _ in range(12)]
    text = b"".join(rng.choice(parts) for _ in range(60)) + b"a" * 400
    padded = np.frombuffer(text + bytes(400), np.uint8)
    starts = np.arange(len(text) - 100)
    found = [x for at, same in equal_windows(padded, starts, 100) for x in zip(at.tolist(), same.tolist())]
    windows = [text[i : i + 100] for i, _ in found]
    assert sorted(i for i, _ in found) == starts.tolist() and windows == sorted(windows)
    # Equal windows share their first bytes and so a bucket.
    assert [s for _, s in found] == [False, *(a == b for a, b in zip(windows, windows[1:]))]


def expected(given, length):
    """Each row's bytes, the number removed and of their runs, and what is left; rows in order of id and text."""
    texts = sorted((i is None, i or 0, (t or "").encode()) for i, t in given)
    seen, out = set(), []
    for missing, i, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            window = text[at : at + length]
            if window in seen:
                gone[at : at + length] = [True] * length
            seen.add(window)
        runs = sum(g and not before for before, g in zip([False, *gone], gone))
        out.append((None if missing else i, len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def result(df):
    return [(r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in df.collect()]


@pytest.mark.parametrize("length, crowded, blocks", [(100, 50_000, 8 << 20), (40, 0, 8 << 20), (32, 3, 4_000)])
def test_made_up_documents(spark, monkeypatch, length, crowded, blocks):
    from shelfmix.llm import blocks as block_module

    monkeypatch.setattr(suffixes, "CROWDED", crowded)
    monkeypatch.setattr(block_module, "BLOCK_BYTES", blocks)
    docs = documents(spark).where("doc_id IS NOT NULL")
    assert in_order(result(remove_repeated_bytes(docs, length))) == in_order(expected(rows(docs), length))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    assert in_order(result(remove_repeated_bytes(docs))) == in_order(expected(rows(docs), 100))


def test_missing_ids_and_empty_tables(spark):
    """Rows without an id are the last ones; of equal rows one stays whole."""
    text = "".join(map(str, range(100)))
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text), (None, "b" + text)], "doc_id long, text string")
    kept = result(remove_repeated_bytes(docs))
    assert sorted(r[4] for r in kept) == [b"", b"", b"", text.encode(), b"b"]
    assert [r[0] for r in kept if r[4] == text.encode()] == [5]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_bytes(docs, 20)
