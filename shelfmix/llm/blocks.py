"""Look up keys of many text blocks across the whole corpus.

A corpus has nearly as many distinct word windows or word pairs as words. A
row for each would cost a shuffle many times the input. Here documents are
dealt into blocks by a hash of their id; each block sends its 64-bit keys in
packed runs, one for each range of keys; each range is then looked at as a
whole, and what was found returns to the blocks in the order of their keys.

Keys are hashes, so a frequent key adds no more to one range than a key for
each of its blocks or places, and ranges stay even whatever is frequent.
Both sizes follow from the corpus size, so memory per task is constant.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
#: What a block sends to the exchange of ``outdone``.
SENT = "batch int, part int, block int, keys binary, numbers binary"


def deal_out(docs: DataFrame, **more: Column) -> tuple[DataFrame, int]:
    """Columns block, doc_id, text and ``more`` of all rows, and the number of blocks.

    A null doc_id counts as the largest id.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / BLOCK_BYTES))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[c.alias(k) for k, c in more.items()])
    # The text takes part so that rows without an id don't meet in one block.
    where = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(n)).cast("int")
    return rows.select(where.alias("block"), "*"), n


def in_order(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A block's rows in one defined order, however the shuffle delivered them, and their ids."""
    ids = block["doc_id"].combine_chunks().fill_null(np.iinfo(np.int64).max)
    block = block.append_column("_order", ids).sort_by([("_order", "ascending"), ("text", "ascending")])
    return block.drop_columns(["_order"]), block["_order"].to_numpy()


def key_ranges(keys: np.ndarray, n: int) -> np.ndarray:
    """The number, below ``n``, of the range that each 64-bit key is in."""
    return ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.uint16 if n <= 1 << 16 else np.uint32)


def pack(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: small numbers leave long runs of zeros, which a shuffle compresses."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def look_up(docs: DataFrame, n: int, send: Callable, answer: Callable, apply: Callable, sent: str, answered: str, schema: str) -> DataFrame:
    """Send keys from blocks to ranges, answer them there, apply the answers in the blocks.

    ``send(block table)`` returns columns ``range`` and ``sent``;
    ``answer(range table)`` returns ``block`` and ``answered``;
    ``apply(block table, its answers)`` returns ``schema``.
    Both uses of the dealt-out documents share one shuffle.
    """
    keys = docs.groupBy("block").applyInArrow(send, f"range int, block int, {sent}")
    answers = keys.groupBy("range").applyInArrow(answer, f"block int, range int, {answered}")
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(apply, schema)


def _side(n: int) -> int:
    """Blocks in a batch, and key ranges in a part: the square root of their number."""
    return math.isqrt(n - 1) + 1


def _packed_keys(keys: np.ndarray, shift: int) -> bytes:
    """Sorted keys as steps from one to the next; their last ``shift`` bits are zero and stay behind."""
    return pack(np.diff(keys, prepend=np.uint64(0)) >> np.uint64(shift))


def _keys(packed: bytes, shift: int) -> np.ndarray:
    return np.cumsum(unpack(packed, "<u8"), dtype=np.uint64) << np.uint64(shift)


def _runs(keys: np.ndarray, numbers: np.ndarray, dealt: np.ndarray, shift: int) -> list[tuple[int, bytes, bytes]]:
    """Sorted keys and their numbers, packed for each value of ``dealt``."""
    at = np.flatnonzero(np.r_[True, dealt[1:] != dealt[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return [(int(dealt[a]), _packed_keys(keys[a:b], shift), pack(numbers[a:b])) for a, b in zip(at, np.r_[at[1:], len(keys)])]


def _unpacked(rows: pa.Table, shift: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    return [_keys(x, shift) for x in rows["keys"].to_pylist()], [unpack(x, "<i8") for x in rows["numbers"].to_pylist()]


def _reduced(keys: list[np.ndarray], numbers: list[np.ndarray], reduce: np.ufunc) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, the total of each, and the places of every run's keys among them."""
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")  # quick on runs that are in order
    every = every[order]
    new = np.r_[True, every[1:] != every[:-1]]
    place = np.empty(len(every), np.int64)
    place[order] = np.cumsum(new) - 1
    return every[new], reduce.reduceat(np.concatenate(numbers)[order], np.flatnonzero(new)), np.split(place, np.cumsum([len(k) for k in keys])[:-1])


def _table(rows: list[tuple], schema: str) -> pa.Table:
    columns = [c.split(" ") for c in schema.split(", ")]
    return pa.table({name: pa.array([r[i] for r in rows], pa.int32() if kind == "int" else pa.binary()) for i, (name, kind) in enumerate(columns)})


def send_keys(block: int, keys: np.ndarray, numbers: np.ndarray, n: int, shift: int = 0) -> pa.Table:
    """Rows for ``outdone``: the distinct sorted 64-bit keys of one of ``n`` blocks, with a 64-bit number each."""
    side = _side(n)
    return _table([(block // side, part, block, k, v) for part, k, v in _runs(keys, numbers.astype("<i8"), key_ranges(keys, n) // side, shift)], SENT)


def received(answers: pa.Table, shift: int = 0) -> np.ndarray:
    """The keys that ``outdone`` returns to a block, in order."""
    keys = [_keys(x, shift) for x in answers["keys"].to_pylist()]
    return np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def outdone(sent: DataFrame, n: int, reduce: np.ufunc, shift: int = 0) -> DataFrame:
    """For each block, those of its keys whose total over all blocks is not the block's own number.

    ``reduce`` makes the totals and never leads back to an earlier number, like
    a minimum or a sum of positive numbers.

    Keys go to their range in two steps, and answers return the same way. Blocks
    form batches and ranges form parts, both about as many as the square root
    of ``n``. A batch's numbers for one part are put together first, then the
    ranges put the batches together. So each block, batch and range sends rows
    for a square root of others, not for all, while no task holds more than
    about a block's keys.
    """

    def merge(rows: pa.Table) -> pa.Table:
        keys, numbers, _ = _reduced(*_unpacked(rows, shift), reduce)
        batch, part = rows["batch"][0].as_py(), rows["part"][0].as_py()
        return _table([(r, batch, part, k, v) for r, k, v in _runs(keys, numbers, key_ranges(keys, n), shift)], "range int, batch int, part int, keys binary, numbers binary")

    def answer(rows: pa.Table) -> pa.Table:
        keys, numbers = _unpacked(rows, shift)
        _, total, places = _reduced(keys, numbers, reduce)
        bits = [np.packbits(total[place] != own).tobytes() for place, own in zip(places, numbers)]
        return rows.select(["range", "batch", "part"]).append_column("bits", pa.array(bits, pa.binary()))

    def hand_back(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own_keys, own_numbers = _unpacked(rows, shift)
        keys, total, places = _reduced(own_keys, own_numbers, reduce)
        answers = answers.sort_by("range")
        sizes = np.bincount(key_ranges(keys, n))
        elsewhere = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=sizes[r]) for x, r in zip(answers["bits"].to_pylist(), answers["range"].to_pylist())]).astype(bool)
        out = []
        for block, mine, numbers, place in zip(rows["block"].to_pylist(), own_keys, own_numbers, places):
            mine = mine[elsewhere[place] | (total[place] != numbers)]
            out += [(block, _packed_keys(mine, shift))] if len(mine) else []
        return _table(out, "block int, keys binary")

    merged = sent.groupBy("batch", "part").applyInArrow(merge, "range int, batch int, part int, keys binary, numbers binary")
    answers = merged.groupBy("range").applyInArrow(answer, "range int, batch int, part int, bits binary")
    return sent.groupBy("batch", "part").cogroup(answers.groupBy("batch", "part")).applyInArrow(hand_back, "block int, keys binary")
