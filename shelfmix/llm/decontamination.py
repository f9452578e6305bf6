"""Find and remove benchmark passages in training documents through an FM-index."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmix.llm.text import ALPHANUMERIC, Words, find_words, hash_words, mix, slices

#: Text in one index.
SHARD_BYTES = 8 << 20
#: Benchmark text that is searched for in one pass over the documents.
PHRASE_BYTES = 8 << 20
#: Every so many positions of a shard keep their place in the text.
SAMPLE = 8


class Phrases:
    """The windows of benchmark items, as numbers of their distinct words from 1.

    All windows are rows of one array of 32-bit numbers, and the items that
    have them lie in another, so that a pass takes little more room than that.
    """

    def __init__(self, items: list[tuple[object, str | None]], length: int):
        words = find_words(pa.array([t for _, t in items], pa.large_string()), ALPHANUMERIC, fold_case=True)
        self.words, symbols = np.unique(hash_words(words), return_inverse=True)
        symbols = np.r_[symbols + 1, np.zeros(length, np.int64)].astype(np.int32)
        owner, n_words = words.owners(), np.diff(words.offsets)
        # A window starts at every word that enough others follow, and at the first word of a short item.
        nth = np.arange(len(owner)) - words.offsets[owner]
        starts = np.flatnonzero((nth == 0) | (nth + length <= n_words[owner]))
        holder = owner[starts]
        sizes = np.minimum(length, n_words[holder])
        keys = np.zeros(len(starts), np.uint64)
        for k in range(length):
            keys = mix(keys + np.where(k < sizes, symbols[starts + k], 0).astype(np.uint64))
        _, distinct, which = np.unique(keys, return_index=True, return_inverse=True)
        starts, self.sizes = starts[distinct], sizes[distinct]
        self.rows = np.zeros((len(starts), length), np.int32)
        for k in range(length):
            self.rows[:, k] = np.where(k < self.sizes, symbols[starts + k], 0)
        holders = np.unique(which * len(items) + holder)
        self.ids = [str(i) for i, _ in items]
        self.holders, self.held = holders % max(1, len(items)), np.searchsorted(holders, np.arange(len(starts) + 1) * len(items))
        together = np.flatnonzero(owner[1:] == owner[:-1])
        self.pairs = np.unique(symbols[together].astype(np.int64) << 32 | symbols[together + 1])
        self.alone = np.unique(self.rows[self.sizes == 1, 0])

    def items(self, window: int) -> list[int]:
        """The items that have a window."""
        return self.holders[self.held[window] : self.held[window + 1]].tolist()

    def symbols(self, words: Words) -> np.ndarray:
        """Each word's number, or 0 where no benchmark item has it."""
        keys = hash_words(words)
        if not len(self.words):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, at + 1, 0)


def _among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are in the sorted ``wanted``."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def relevant_runs(symbols: np.ndarray, owner: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """A shard's text as far as a phrase can lie in it: symbols, and the word each comes from.

    A word stays if it makes a benchmark word pair with a neighbour, or is a
    phrase by itself. A 0 ends every run of such words.
    """
    stays = _among(symbols, phrases.alone)
    if len(symbols) > 1:
        known = np.flatnonzero((symbols[:-1] > 0) & (symbols[1:] > 0) & (owner[:-1] == owner[1:]))
        known = known[_among(symbols[known] << 32 | symbols[known + 1], phrases.pairs)]
        stays[known] = stays[known + 1] = True
    at = np.flatnonzero(stays)
    breaks = np.flatnonzero(np.r_[(np.diff(at) != 1) | (owner[at[1:]] != owner[at[:-1]]), True]) + 1 if len(at) else np.zeros(0, np.int64)
    return np.insert(symbols[at], breaks, 0), np.insert(at, breaks, -1)


class WaveletTree:
    """Occurrences of a symbol before a position, by one bit of the symbols on each level."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for shift in range(max(1, int(largest).bit_length()) - 1, -1, -1):
            bit = symbols >> shift & 1
            ones = np.r_[0, np.cumsum(bit)].astype(np.int32)
            self.levels.append((shift, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        start, at = np.zeros_like(before), before
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return at - start


class FmIndex:
    """Search a text of symbols; every 0 in it ends a run that no phrase crosses."""

    def __init__(self, text: np.ndarray, largest: int):
        n = len(text)
        # Each 0 sorts by its place, so no two suffixes are equal for longer than a run.
        breaks = np.flatnonzero(text == 0)
        rank = text + len(breaks)
        rank[breaks] = np.arange(len(breaks))
        step, order = 1, np.argsort(rank, kind="stable")
        while True:
            following = np.r_[rank[step:], np.full(min(step, n), -1)] + 1
            key = rank * (n + len(breaks) + largest + 2) + following
            order = np.argsort(key)
            ordered = key[order]
            fresh = np.r_[0, np.cumsum(ordered[1:] != ordered[:-1])]
            rank = np.empty(n, np.int64)
            rank[order] = fresh
            if fresh[-1] == n - 1:
                break
            step *= 2
        last = text[order - 1]  # the symbol before each suffix
        self.tree = WaveletTree(last, largest)
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=largest + 1))]
        self.last = last
        # A sampled suffix knows its position; one at the start of a run always does.
        self.sampled = np.where((order % SAMPLE == 0) | (last == 0), order, -1)
        self.n = n

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase, matched from its last symbol back."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for back in range(1, phrases.shape[1] + 1):
            on = np.flatnonzero((sizes >= back) & (low < high))
            symbol = phrases[on, sizes[on] - back]
            low[on] = self.before[symbol] + self.tree.rank(symbol, low[on])
            high[on] = self.before[symbol] + self.tree.rank(symbol, high[on])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the nearest sampled one."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        while len(lost := np.flatnonzero(self.sampled[at] < 0)):
            symbol = self.last[at[lost]]
            at[lost] = self.before[symbol] + self.tree.rank(symbol, at[lost])
            steps[lost] += 1
        return self.sampled[at] + steps


def _search(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of every phrase that occurs, with repeats."""
    text, source = relevant_runs(phrases.symbols(words), words.owners(), phrases)
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    index = FmIndex(text, len(phrases.words))
    low, high = index.search(phrases.rows, phrases.sizes)
    count = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(count)), count)
    suffixes = low[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    return source[index.locate(suffixes)], which


def find_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = 10, keep: Sequence[str] = ()) -> DataFrame:
    """Words of documents that lie inside a benchmark passage, and the passages' items.

    Words are runs of ASCII letters and digits and anything beyond ASCII, A-Z
    in lower case. A passage is any ``length`` consecutive words of one item;
    an item of fewer words is one passage, and one without words has none.
    Every shard of documents gets an FM-index, which all passages are searched
    in. Benchmark items go to the tasks in passes of at most PHRASE_BYTES.

    Returns doc_id, text (without the passages), n_words, spans (merged, as
    word numbers, end exclusive), n_hit and items (ids as strings, each once),
    one row per input row. An untouched text stays as it was, null included; a
    null text or item has no words, and an item without an id counts as "null".
    With an empty benchmark nothing is hit. Columns named in ``keep`` come
    along in a struct ``kept``; others are not read.
    """
    passes = [docs.sparkSession.sparkContext.broadcast(items) for items in _passes(benchmark)]
    out = "doc_id long, text string, n_words long, spans array<struct<start:int,end:int>>, n_hit long, items array<string>"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.array().cast("array<struct<start:int,end:int>>").alias("spans"), F.array().cast("array<string>").alias("items"), *([F.struct(*keep).alias("kept")] if keep else []))
    if keep:
        out += f", kept {rows.schema['kept'].dataType.simpleString()}"
    for i, items in enumerate(passes):
        rows = rows.mapInArrow(_runner(items, length, i == len(passes) - 1), out)
    return rows


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[object, str | None]]]:
    """The benchmark's items in groups of bounded size; one empty group if there are none."""
    group, size = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        more = len((text or "").encode()) + 100
        if group and size + more > PHRASE_BYTES:
            yield group
            group, size = [], 0
        group.append(("null" if item is None else item, text))
        size += more
    yield group


def _runner(packed: Broadcast, length: int, last: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(packed.value, length)
        for batch in slices(batches, "text", SHARD_BYTES):
            yield _mark(batch, phrases, last)

    return run


def _mark(batch: pa.RecordBatch, phrases: Phrases, last: bool) -> pa.RecordBatch:
    """Add this pass's spans and items to those found before; the last pass cuts the text."""
    words = find_words(batch.column("text"), ALPHANUMERIC, fold_case=True)
    begin, which = _search(words, phrases)
    owner = np.searchsorted(words.offsets, begin, "right") - 1
    spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
    hit = np.zeros(len(words.starts) + 1, np.int32)
    np.add.at(hit, begin, 1)
    np.add.at(hit, begin + phrases.sizes[which], -1)
    texts, n_hit = batch.column("text").to_pylist(), np.zeros(batch.num_rows, np.int64)
    found: dict[int, set[int]] = {}
    for i, w in set(zip(owner.tolist(), which.tolist())):
        found.setdefault(i, set()).update(phrases.items(w))
    covered = np.cumsum(hit[:-1]) > 0
    for i in range(batch.num_rows):
        if i not in found and not spans[i]:
            continue
        a, b = words.offsets[i], words.offsets[i + 1]
        inside = covered[a:b].copy()
        for span in spans[i]:
            inside[span["start"] : span["end"]] = True
        edge = np.flatnonzero(np.diff(np.r_[0, inside.astype(np.int8), 0])).reshape(-1, 2)
        spans[i] = [{"start": int(x), "end": int(y)} for x, y in edge]
        items[i] = sorted({*items[i], *(phrases.ids[j] for j in found.get(i, ()))})
        n_hit[i] = inside.sum()
        if last:
            raw, at, kept = texts[i].encode(), 0, []
            for x, y in edge:
                kept.append(raw[at : words.starts[a + x] - words.bounds[i]])
                at = (words.starts[a + y] if a + y < b else words.bounds[i + 1]) - words.bounds[i]
            texts[i] = b"".join([*kept, raw[at:]]).decode()
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    kept = {"kept": batch.column("kept")} if "kept" in batch.schema.names else {}
    return pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()), "n_words": pa.array(np.diff(words.offsets)),
                            "spans": pa.array(spans, kind), "n_hit": pa.array(n_hit), "items": pa.array(items, pa.list_(pa.string()))} | kept)
