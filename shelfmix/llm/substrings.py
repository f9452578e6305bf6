"""Removal of word passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmix.llm.blocks import BLOCK_BYTES, SENT, deal_out, in_order, outdone, received, send_keys
from shelfmix.llm.text import Words, find_words, hash_words, mix

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Leading bits of a hash that are compared first, beyond those that number every byte of the corpus.
SPARE_BITS = 3


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The Rabin-Karp hash of each window of ``length`` words within one text, and its first word."""
    each = hash_words(words)
    n = len(each) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(n, np.uint64)
    for j in range(length):
        rolled *= BASE
        rolled += each[j : j + n]
    owner = words.owners()
    first = np.flatnonzero(owner[:n] == owner[length - 1 :])
    return mix(rolled[first]), first


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class Windows:
    """The windows of a block whose texts are in order of their ids.

    ``first`` has the first word of each, and ``leader`` the place of the
    first window equal to it, which the smallest id has. ``distinct`` has the
    keys of different windows in order, and ``smallest`` the id of each one's
    leader.
    """

    def __init__(self, words: Words, length: int, ids: np.ndarray):
        self.keys, self.first = window_hashes(words, length)
        self.distinct, places, self.which = np.unique(self.keys, return_index=True, return_inverse=True)
        self.leader = places[self.which]
        self.whose = ids[words.owners()[self.first]]
        self.smallest = self.whose[places]


def remove_repeated_passages(docs: DataFrame, length: int = 13, keep: Sequence[str] = ()) -> DataFrame:
    """Remove words covered by a window that also starts in a document with a smaller id.

    Windows are ``length`` consecutive words (runs of anything but ASCII white
    space) of one document, compared by 64-bit hashes and judged on the input,
    not on what is left. Overlapping windows merge into maximal intervals. The
    document with the smallest id keeps the passage, also where it repeats it.
    Blocks of documents first find out, from the leading bits of the hashes,
    which of their windows other blocks may have; only for those do they ask
    for the smallest id. A block names each distinct window once, so a passage
    that is everywhere takes no more room than one for each block.

    Returns doc_id, text (what is kept, with its own white space), n_words,
    removed (intervals of word numbers, end exclusive) and n_removed, one row
    per input row. A text that loses nothing stays as it was, null included;
    a null text has no words. A null doc_id counts as the largest, and rows
    that share an id as one document. Columns named in ``keep`` come along in
    a struct ``kept``; others are not read.
    """
    dealt, n = deal_out(docs, **({"kept": F.struct(*keep)} if keep else {}))
    # So many leading bits of a hash that few windows share them by chance.
    shift = max(0, 64 - SPARE_BITS - (n * BLOCK_BYTES).bit_length())

    def windows_of(block: pa.Table) -> Windows:
        block, ids = in_order(block)
        return Windows(find_words(block["text"]), length, ids)

    def send_short(block: pa.Table) -> pa.Table:
        short = shortened(windows_of(block).distinct)
        short = short[np.r_[True, short[1:] != short[:-1]]] if len(short) else short
        return send_keys(block["block"][0].as_py(), short, np.ones(len(short), np.int64), n, shift)

    def shortened(keys: np.ndarray) -> np.ndarray:
        return keys >> np.uint64(shift) << np.uint64(shift)

    def send_shared(block: pa.Table, answers: pa.Table) -> pa.Table:
        shared = received(answers, shift)
        if not len(shared):
            return send_keys(0, shared, np.zeros(0, np.int64), n)
        windows = windows_of(block)
        chosen = among(shortened(windows.distinct), shared)
        return send_keys(block["block"][0].as_py(), windows.distinct[chosen], windows.smallest[chosen], n)

    def apply(block: pa.Table, answers: pa.Table) -> pa.Table:
        block, ids = in_order(block)
        words = find_words(block["text"])
        gone = np.zeros(len(words.starts) + 1, np.int32)
        windows = Windows(words, length, ids)
        elsewhere = among(windows.distinct, received(answers))  # a smaller id in another block has the window
        hit = windows.first[elsewhere[windows.which] | (windows.whose > windows.whose[windows.leader])]
        np.add.at(gone, hit, 1)
        np.add.at(gone, hit + length, -1)
        covered = np.cumsum(gone[:-1]) > 0
        texts, removed, counts = block["text"].to_pylist(), [[] for _ in range(block.num_rows)], np.zeros(block.num_rows, np.int64)
        edge = np.diff(np.r_[0, covered.astype(np.int8), 0])
        owner = words.owners()
        # An interval that runs on into the next text belongs to both.
        border = np.flatnonzero(np.r_[False, owner[1:] != owner[:-1]] & covered & np.r_[False, covered[:-1]]) if len(owner) else np.zeros(0, np.int64)
        begins = np.sort(np.r_[np.flatnonzero(edge == 1), border])
        ends = np.sort(np.r_[np.flatnonzero(edge == -1), border])
        for a, b in zip(begins, ends):
            i = owner[a]
            removed[i].append((int(a - words.offsets[i]), int(b - words.offsets[i])))
            counts[i] += b - a
        raw = words.data
        for i in np.flatnonzero(counts):
            at, kept = words.bounds[i], []
            for a, b in removed[i]:
                kept.append(raw[at : words.starts[words.offsets[i] + a]].tobytes())
                last = words.offsets[i] + b == words.offsets[i + 1]
                at = words.bounds[i + 1] if last else words.starts[words.offsets[i] + b]
            texts[i] = (b"".join(kept) + raw[at : words.bounds[i + 1]].tobytes()).decode()
        spans = pa.array([[{"start": a, "end": b} for a, b in x] for x in removed], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        out = {"doc_id": block["doc_id"], "text": pa.array(texts, pa.string()), "n_words": pa.array(np.diff(words.offsets)), "removed": spans, "n_removed": pa.array(counts)}
        return pa.table(out | ({"kept": block["kept"]} if keep else {}))

    out = "doc_id long, text string, n_words long, removed array<struct<start:int,end:int>>, n_removed long"
    if keep:
        out += f", kept {dealt.schema['kept'].dataType.simpleString()}"
    blocks = dealt.groupBy("block")
    shared = outdone(blocks.applyInArrow(send_short, SENT), n, np.add, shift)
    earlier = outdone(blocks.cogroup(shared.groupBy("block")).applyInArrow(send_shared, SENT), n, np.minimum)
    return blocks.cogroup(earlier.groupBy("block")).applyInArrow(apply, out)
