"""Ranked lexical search: the documents that best match the words of each item."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmix.llm.text import ALPHANUMERIC, find_words, hash_words, slices
from shelfmix.session import work_dir

#: Text whose posting lists are searched together.
SHARD_BYTES = 16 << 20
#: Terms of the items that are looked for in a shard together.
GROUP_TERMS = 100_000
#: Bits of the filter for terms that some item has.
FILTER_BITS = 1 << 20
#: Intervals that are split at a time, those with the highest bounds.
SPLIT = 256


def item_terms(items: DataFrame) -> DataFrame:
    """item_id and the key of each of its distinct terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            words = find_words(batch.column("text"), ALPHANUMERIC, fold_case=True)
            yield pa.record_batch({"item_id": batch.column("item_id").take(pa.array(words.owners())), "key": pa.array(hash_words(words).view(np.int64))})

    return items.select("item_id", "text").mapInArrow(run, f"item_id {items.schema['item_id'].dataType.simpleString()}, key long").distinct()


def _term_filter(terms: DataFrame) -> np.ndarray:
    """By the low bits of a key, whether a term may have it. The size is fixed, whatever the number of terms."""
    bit = (F.col("key").bitwiseAND(FILTER_BITS - 1) + 1).alias("bit")
    parts = terms.select(bit).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts:
        at = (row.part - 1) * len(row.bits)
        bits[at : at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return np.unpackbits(bits, bitorder="little").astype(bool)


def posting_lists(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Posting lists of each shard of documents, for terms that ``wanted`` lets through.

    A row with a key has the documents that hold the term, as numbers within
    the shard, and how often each does. The row without a key has the shard's
    documents in the order of their ids, the number of terms in each, and totals.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", SHARD_BYTES):
            batch = batch.sort_by("doc_id")
            words = find_words(batch.column("text"), ALPHANUMERIC, fold_case=True)
            keys, n = hash_words(words), batch.num_rows
            used = np.flatnonzero(wanted[keys & np.uint64(FILTER_BITS - 1)])
            terms, which = np.unique(keys[used], return_inverse=True)
            pairs, counts = np.unique(which * n + words.owners()[used], return_counts=True)
            begin = np.searchsorted(pairs, np.arange(len(terms) + 1) * n)
            held, counts = (pairs % n).astype("<i4"), counts.astype("<i4")
            cut = lambda values: [values[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])]
            yield pa.record_batch({
                "shard": pa.array(np.full(len(terms) + 1, shard)), "key": pa.array([None, *terms.view(np.int64).tolist()], pa.int64()),
                "docs": pa.array([b"", *cut(held)], pa.binary()), "counts": pa.array([np.diff(words.offsets).astype("<i4").tobytes(), *cut(counts)], pa.binary()),
                "ids": pa.array([batch.column("doc_id").to_pylist(), *[None] * len(terms)], pa.list_(pa.int64())),
                "n_docs": pa.array([np.count_nonzero(np.diff(words.offsets)), *[None] * len(terms)], pa.int64()), "n_terms": pa.array([len(keys), *[None] * len(terms)], pa.int64())})
            shard += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "shard long, key long, docs binary, counts binary, ids array<long>, n_docs long, n_terms long")


class Postings:
    """Posting lists with the impact of each document, and the highest impact in any part of them.

    The sparse table has, for each power of two, the highest of so many
    impacts from each place on, with its place in the low half.
    """

    def __init__(self, lists: list[np.ndarray], impacts: list[np.ndarray], n: int):
        self.n = n
        self.begin = np.cumsum([0, *map(len, lists)])
        self.docs = np.concatenate([*lists, np.zeros(1, np.int64)]).astype(np.int64)
        best = np.concatenate([*impacts, np.zeros(1, np.int64)]).astype(np.int64) << 32 | np.arange(len(self.docs))
        self.table = [best]
        for level in range(max(map(len, lists), default=1).bit_length() - 1):
            best = best.copy()
            best[: -1 << level] = np.maximum(best[: -1 << level], best[1 << level :])
            self.table.append(best)
        self.table = np.stack(self.table)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Score and number of the ``k`` documents with the highest sums above 0, ties by number.

        An interval of documents can't score above the sum of its highest
        impacts. The most promising ones are split first, each at the document
        of its largest summand; a single document's bound is its score.
        """
        held = np.zeros((len(terms), self.n + 1), np.int32)
        for row, t in enumerate(terms):
            held[row, self.docs[self.begin[t] : self.begin[t + 1]] + 1] = 1
        lower = np.cumsum(held, axis=1, dtype=np.int32) + self.begin[terms, None]
        found_score, found_doc, last_score, last_doc = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, -1
        new = np.zeros(1, np.int64), np.full(1, self.n)
        open_ = [np.zeros(0, np.int64)] * 4  # begin, end, bound and where to split
        while True:
            a, b = new
            low, size = lower[:, a], lower[:, b] - lower[:, a]
            level = np.frexp(np.maximum(size, 1))[1] - 1
            top = np.where(size > 0, np.maximum(self.table[level, low], self.table[level, low + np.maximum(size, 1) - (1 << level)]), 0)
            summands = (top >> 32) * weights[:, None]
            bound, lead = summands.sum(0), summands.argmax(0)
            split = self.docs[top[lead, np.arange(len(a))] & 0xFFFFFFFF]
            single = (b - a == 1) & (bound > 0)
            if single.any():
                found_score, found_doc = np.r_[found_score, bound[single]], np.r_[found_doc, a[single]]
                order = np.lexsort((found_doc, -found_score))[:k]
                found_score, found_doc = found_score[order], found_doc[order]
                if len(order) == k:
                    last_score, last_doc = found_score[-1], found_doc[-1]
            more = b - a > 1
            open_ = [np.r_[old, x[more]] for old, x in zip(open_, (a, b, bound, split))]
            # A tie counts only for a document before the last one found.
            alive = (open_[2] > last_score) | (open_[2] == last_score) & (open_[0] < last_doc)
            open_ = [x[alive] for x in open_]
            if not len(open_[0]):
                return list(zip(found_score.tolist(), found_doc.tolist()))
            first = np.ones(len(open_[0]), bool)
            if len(first) > SPLIT:
                first[np.argpartition(-open_[2], SPLIT)[SPLIT:]] = False
            a, b, _, at = (x[first] for x in open_)
            open_ = [x[~first] for x in open_]
            begin, end = np.r_[a, at, at + 1], np.r_[at, at + 1, b]
            new = begin[begin < end], end[begin < end]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that best match each item, by the sum of their common terms' impacts.

    Terms are runs of ASCII letters and digits and anything beyond ASCII, A-Z
    in lower case. A rare term weighs more, and a term counts more in a short
    document; all impacts are whole numbers, so scores are exact. Every shard
    of documents gets posting lists of the terms that the items have, and finds
    its best documents for each item.

    Returns item_id, rank (from 1), doc_id and score. Documents without a
    common term of positive weight are left out; ties go to the smaller id, a
    missing one last. Rows with one item_id, or without any, are one item. Null
    and empty texts have no terms; other columns are not read.
    """
    spark = docs.sparkSession
    terms = item_terms(items)
    path = work_dir(spark, "posting-lists")
    posting_lists(docs, _term_filter(terms)).write.parquet(path)
    index = spark.read.parquet(path)
    n_docs, n_terms = (x or 0 for x in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    frequency = index.where("key IS NOT NULL").groupBy("key").agg(F.sum(F.octet_length("docs") / 4).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    groups = max(1, math.ceil(terms.count() / GROUP_TERMS))
    asked = (terms.join(frequency, "key").withColumn("group", F.pmod(F.xxhash64("item_id"), F.lit(groups)).cast("int"))
             .groupBy("group", "key").agg(F.first(weight).alias("weight"), F.collect_list(F.struct("item_id")).alias("items")).where("weight > 0"))
    lists = index.join(asked, "key").select("shard", "group", "docs", "counts", "weight", "items")
    shards = spark.read.parquet(path).where("key IS NULL").select("shard", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "ids", "counts")

    def search(lists: pa.Table, shard: pa.Table) -> pa.Table:
        ids = shard["ids"][0].as_py()
        sizes = np.frombuffer(shard["counts"][0].as_py(), "<i4").astype(np.int64)
        damping = 100 - 90 + 90 * sizes * n_docs // max(1, n_terms)
        held = [np.frombuffer(x, "<i4") for x in lists["docs"].to_pylist()]
        counts = [np.frombuffer(x, "<i4").astype(np.int64) for x in lists["counts"].to_pylist()]
        postings = Postings(held, [1_000_000_000 * c // (1000 * c + 8 * damping[d]) for d, c in zip(held, counts)], len(ids))
        weights, of_item = lists["weight"].to_numpy(), {}
        for t, having in enumerate(lists["items"].to_pylist()):
            for item in having:
                of_item.setdefault(item["item_id"], []).append(t)
        found = [(item, ids[doc], score) for item, own in of_item.items() for score, doc in postings.best(np.array(own), weights[own], k)]
        return pa.table({"item_id": pa.array([x[0] for x in found], lists["items"].type.value_type.field(0).type), "doc_id": pa.array([x[1] for x in found], pa.int64()), "score": pa.array([x[2] for x in found], pa.int64())})

    kind = items.schema["item_id"].dataType.simpleString()
    found = lists.groupBy("shard", "group").cogroup(shards.groupBy("shard", "group")).applyInArrow(search, f"item_id {kind}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
