"""SimHash fingerprints and groups of near-duplicate documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmix.llm.text import FOLD_CASE, slices
from shelfmix.operators.graph import connected_components

BITS = 64
#: Fingerprints in one subtree of the trie, about; more of them make more subtrees.
SUBTREE = 50_000
#: A pair of subtrees with more fingerprints than this is joined in parts.
CROWDED = 4 * SUBTREE
#: Pairs of trie nodes that are followed at once.
FRONTIER = 1_000_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The majority of each bit over the hashes of all word shingles; 0 without words."""
    words = (text or "").encode().translate(FOLD_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = min(shingle, len(words)) - 1
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())], ">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the signed 64-bit fingerprint of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            prints = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(prints.view(np.int64))})

    kind = docs.schema["doc_id"].dataType
    kind = kind.simpleString() if isinstance(kind, StructType) else "bigint"
    return docs.select(F.col("doc_id").cast(kind).alias("doc_id"), "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def trie_links(values: np.ndarray, other: np.ndarray, budget: int, depth: int = 0, spent: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``values`` and ``other`` of fingerprints that differ in at most ``budget`` bits.

    Both are sorted and distinct; a node of their binary tries is a range of
    places. Pairs of nodes descend together, one bit at a time. A pair that
    took different branches has one more differing bit, and is dropped as soon
    as it has too many.
    """
    stack = [(depth, *(np.array([x]) for x in (0, len(values), 0, len(other), spent)))]
    while stack:
        depth, a0, a1, b0, b1, bits = stack.pop()
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():  # one fingerprint is left below either node: no more branches
            a, b = a0[single], b0[single]
            near = np.bitwise_count(values[a] ^ other[b]) <= budget
            yield a[near], b[near]
            a0, a1, b0, b1, bits = (x[~single] for x in (a0, a1, b0, b1, bits))
        if not len(a0):
            continue
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack += [(depth, *(x[:half] for x in (a0, a1, b0, b1, bits))), (depth, *(x[half:] for x in (a0, a1, b0, b1, bits)))]
            continue
        a, b = _branch(values, a0, a1, depth), _branch(other, b0, b1, depth)
        found = []
        for left in ((a0, a), (a, a1)):
            for right in ((b0, b), (b, b1)):
                more = bits + ((left[0] is a) != (right[0] is b))
                keep = (left[0] < left[1]) & (right[0] < right[1]) & (more <= budget)
                if values is other:
                    keep &= left[0] <= right[0]
                found.append([x[keep] for x in (*left, *right, more)])
        joined = [np.concatenate(x) for x in zip(*found)]
        if len(joined[0]):
            stack.append((depth + 1, *joined))


def _branch(values: np.ndarray, start: np.ndarray, stop: np.ndarray, depth: int) -> np.ndarray:
    """Where, in each range that shares ``depth`` bits, the next bit turns to one."""
    first = values[np.minimum(start, len(values) - 1)]
    bit = np.uint64(1 << (BITS - 1 - depth))
    single = stop - start == 1
    out = np.where(first & bit == 0, stop, start)
    many = np.flatnonzero(~single)
    if len(many):
        out[many] = np.searchsorted(values, (first[many] & ~np.uint64((1 << (BITS - depth)) - 1)) | bit)
        out[many] = np.clip(out[many], start[many], stop[many])
    return out


def _roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` places the first place that the pairs connect it with."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = root[a], root[b]
            if (x == y).all():
                break
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(root, root[root]):
                root = root[root]
    return root


def _in_parts(sides: DataFrame) -> DataFrame:
    """Deal the fingerprints of crowded subtree pairs into parts, and send each to all pairs of parts that it is in.

    Within one subtree (no ``flip``) a pair of parts meets once; between two,
    the left part comes from the lower subtree. Other pairs stay whole.
    """
    size, zero = F.col("count"), F.lit(0).cast("long")
    crowded = sides.groupBy("low", "flip").count().where(size > CROWDED).select("low", "flip", F.ceil(2 * size / CROWDED).alias("parts"))
    whole = (sides.join(crowded, ["low", "flip"], "left_anti")
             .select("fingerprint", "low", "flip", (~F.col("upper")).alias("is_left"), zero.alias("left_part"), zero.alias("right_part")))
    is_left = F.when(F.col("flip") == 0, F.col("part") <= F.col("other")).otherwise(~F.col("upper"))
    dealt = (sides.join(crowded, ["low", "flip"])
             .select("*", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"), F.explode(F.sequence(zero, F.col("parts") - 1)).alias("other"))
             .select("fingerprint", "low", "flip", is_left.alias("is_left"), F.when(is_left, F.col("part")).otherwise(F.col("other")).alias("left_part"),
                     F.when(is_left, F.col("other")).otherwise(F.col("part")).alias("right_part")))
    return whole.union(dealt)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    Distinct fingerprints form a binary trie that is joined with itself. Its
    subtrees below the first few bits are joined apart: each pair of subtrees
    whose prefixes are near enough is one group. Many copies of one text can
    crowd a subtree, however long its prefix is; its fingerprints are dealt
    into parts, and each pair of parts is a group of its own. A group yields a
    spanning forest, not all its pairs.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id in the group, one row per input row. A text without words,
    null included, has fingerprint zero and is linked like any other. Rows
    without a doc_id belong to a group but never name it; a group of such rows
    alone has a null component_id. Other columns are not read. An id is a
    number, or a struct where numbers don't tell all rows apart.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    depth = max(0, math.ceil(math.log2(max(1, distinct.count()) / SUBTREE)))
    flips = [sum(1 << i for i in bits) for k in range(min(max_bits, depth) + 1) for bits in combinations(range(depth), k)]

    prefix = F.shiftrightunsigned("fingerprint", BITS - depth) if depth else F.lit(0).cast("long")
    near = F.explode(F.array(*[F.lit(x).cast("long") for x in flips]))
    sides = distinct.select("fingerprint", prefix.alias("own"), near.alias("flip")).select(
        "fingerprint", F.least("own", F.col("own").bitwiseXOR(F.col("flip"))).alias("low"), "flip", (F.col("own").bitwiseXOR(F.col("flip")) < F.col("own")).alias("upper"))

    def join(group: pa.Table) -> pa.Table:
        fingerprint, is_left = group["fingerprint"].to_numpy().view(np.uint64), group["is_left"].to_numpy()
        left, right = np.sort(fingerprint[is_left]), np.sort(fingerprint[~is_left])
        flip, a, b = (group[c][0].as_py() for c in ("flip", "left_part", "right_part"))
        values, pairs = np.r_[left, right], iter(())
        if not flip and a == b:
            pairs = trie_links(values, values, max_bits, depth)
        elif len(left) and len(right):
            pairs = ((a, b + len(left)) for a, b in trie_links(left, right, max_bits, depth, flip.bit_count()))
        root = _roots(len(values), pairs)
        linked = np.flatnonzero(root != np.arange(len(values)))
        return pa.table({"a": pa.array(values[linked].view(np.int64)), "b": pa.array(values[root[linked]].view(np.int64))})

    links = _in_parts(sides).groupBy("low", "flip", "left_part", "right_part").applyInArrow(join, "a long, b long")
    component = connected_components(links).toDF("fingerprint", "component")
    smallest = (distinct.join(component, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")).checkpoint())
    named = smallest.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = smallest.join(named, "component").select("fingerprint", "component_id")
    return (prints.join(ids, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
