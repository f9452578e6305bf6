"""Bigram language model as a weighted backoff automaton, and scores of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmix.llm.blocks import BLOCK_BYTES, deal_out, in_order, key_ranges, look_up, pack, unpack
from shelfmix.llm.text import find_words, hash_words, mix, slices

START, END = np.uint64(0x5B1F2C9D3E7A6481), np.uint64(0x27D4EB2F165667C5)
PAIR = np.uint64(0x9FB21C651E98DF25)
#: Tokens of the texts whose arcs are in memory together.
ARCS = 250_000


def _tokens(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens (words, then an end, of each text), and where each text's begin."""
    words = find_words(block["text"], fold_case=True)
    begin = words.offsets + np.arange(len(words.offsets))
    keys = np.full(begin[-1], END)
    inner = np.ones(len(keys), bool)
    inner[begin[1:] - 1] = False
    keys[inner] = hash_words(words)
    return keys, begin


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and each key's place among them."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return sorted_keys[new], place


def _grams(keys: np.ndarray, begin: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Numbered tokens, and numbered pairs of each token with the one before it."""
    before = np.r_[START, keys[:-1]]
    before[begin[:-1]] = START
    return _numbered(keys), _numbered(mix(before * PAIR + keys))


def _pack(keys: np.ndarray, counts: np.ndarray, n: int, order: int) -> list[tuple[int, int, bytes, bytes]]:
    ranges = key_ranges(keys, n)
    present = np.unique(ranges)
    at = np.searchsorted(ranges, present)
    steps = np.diff(keys, prepend=keys[:1])  # the first key of a range is sent in full
    steps[at] = keys[at]
    return [(int(r), order, pack(steps[a:b]), pack(counts[a:b].astype("<i4"))) for r, a, b in zip(present, at, np.r_[at[1:], len(keys)])]


def _total(rows: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The corpus count of every key that was sent, and each distinct key's."""
    packed = [np.cumsum(unpack(x, "<u8"), dtype=np.uint64) for x in rows["keys"].to_pylist()]
    keys = np.concatenate(packed)
    counts = np.concatenate([unpack(x, "<i4") for x in rows["counts"].to_pylist()]).astype(np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    group = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    distinct = np.add.reduceat(counts[order], group)
    each = np.empty(len(keys), np.int64)
    each[order] = np.repeat(distinct, np.diff(np.r_[group, len(keys)]))
    return packed, each, distinct


def vocabulary_size(dealt: DataFrame, n: int) -> tuple[int, int]:
    """Tokens in the training rows of dealt-out documents, and how many are distinct."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            keys, _ = _tokens(batch)
            distinct, place = _numbered(keys)
            rows = _pack(distinct, np.bincount(place, minlength=len(distinct)), n, 1)
            yield pa.record_batch({"range": pa.array([r[0] for r in rows], pa.int32()), "keys": pa.array([r[2] for r in rows], pa.binary()), "counts": pa.array([r[3] for r in rows], pa.binary())})

    def count(rows: pa.Table) -> pa.Table:
        distinct = _total(rows)[2]
        return pa.table({"tokens": pa.array([int(distinct.sum())]), "words": pa.array([len(distinct)])})

    found = (dealt.where("train").select("text").mapInArrow(send, "range int, keys binary, counts binary")
             .groupBy("range").applyInArrow(count, "tokens long, words long").agg(F.sum("tokens"), F.sum("words")).first())
    return found[0] or 0, found[1] or 0


class Backoff:
    """States are known words; failure arcs lead to the state without history.

    An arc weighs log10((c(hw) + m P(w)) / (c(h) + m)) and exists where the
    pair hw was seen; the failure arc weighs log10(m / (c(h) + m)), after which
    w costs log10 P(w). Together they are a distribution for every history h.
    """

    def __init__(self, words: np.ndarray, pairs: np.ndarray, left: np.ndarray, right: np.ndarray, starts: int, tokens: int, distinct: int, prior: float):
        lower = (words + 1) / (tokens + distinct + 1)
        history = np.r_[words, starts]  # the last state is a text's start
        self.start = len(words)
        self.free = np.log10(lower).tolist()
        self.fail = np.log10(prior / (history + prior)).tolist()
        self.seen = pairs > 0
        self.weight = np.log10((pairs + prior * lower[right]) / (history[left] + prior))
        self.ends = left << 32 | right
        self.arcs: dict[int, float] = {}

    def load(self, pairs: np.ndarray) -> None:
        """Build the arcs that texts with these pairs can take."""
        pairs = np.unique(pairs)
        pairs = pairs[self.seen[pairs]]
        self.arcs = dict(zip(self.ends[pairs].tolist(), self.weight[pairs].tolist()))

    def score(self, tokens: list[int]) -> float:
        state, total, arcs, free, fail = self.start, 0.0, self.arcs.get, self.free, self.fail
        for token in tokens:
            weight = arcs(state << 32 | token)
            total += fail[state] + free[token] if weight is None else weight
            state = token
        return total


def score_texts(docs: DataFrame, train: Column, prior: float = 2_000.0) -> DataFrame:
    """The log10 probability of each whole text under a model of the ``train`` rows.

    Tokens are words (runs of anything but ASCII white space, A-Z in lower
    case), then one end token. The model is a bigram model smoothed with
    ``prior`` expected counts of the add-one word distribution. All counts
    cover all training rows; they are looked up for blocks of documents, so
    nothing the size of the vocabulary is in one place.

    Returns doc_id, train, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one word model) and score, one row per input
    row. A null or empty text is one end token. A null doc_id stays null;
    where ``train`` is null the row is not learnt from. Other columns are not
    read.
    """
    dealt, n = deal_out(docs, train=F.coalesce(train, F.lit(False)))
    tokens, distinct = vocabulary_size(dealt, n)
    starts = dealt.where("train").count()

    def send(block: pa.Table) -> pa.Table:
        block, _ = in_order(block)
        keys, begin = _tokens(block)
        learnt = np.repeat(block["train"].to_numpy().astype(np.int64), np.diff(begin))
        rows = [row for order, (distinct_keys, place) in enumerate(_grams(keys, begin), 1)
                for row in _pack(distinct_keys, np.bincount(place, learnt, len(distinct_keys)), n, order)]
        number = block["block"][0].as_py()
        return pa.table({"range": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([number] * len(rows), pa.int32()),
                         "order": pa.array([r[1] for r in rows], pa.int32()), "keys": pa.array([r[2] for r in rows], pa.binary()), "counts": pa.array([r[3] for r in rows], pa.binary())})

    def answer(rows: pa.Table) -> pa.Table:
        packed, each, _ = _total(rows)
        ends = np.cumsum([len(p) for p in packed])
        return pa.table({"block": rows["block"], "range": rows["range"], "order": rows["order"],
                         "counts": pa.array([pack(each[e - len(p) : e]) for e, p in zip(ends, packed)], pa.binary())})

    def apply(block: pa.Table, answers: pa.Table) -> pa.Table:
        block, _ = in_order(block)
        keys, begin = _tokens(block)
        (_, word), (_, pair) = _grams(keys, begin)
        answers = answers.sort_by([("order", "ascending"), ("range", "ascending")])
        counts = [np.concatenate([unpack(c, "<i8") for c, o in zip(answers["counts"].to_pylist(), answers["order"].to_pylist()) if o == order]) for order in (1, 2)]
        before = np.r_[0, word[:-1]]
        before[begin[:-1]] = len(counts[0])
        left, right = np.zeros(len(counts[1]), np.int64), np.zeros(len(counts[1]), np.int64)
        left[pair], right[pair] = before, word
        model = Backoff(counts[0], counts[1], left, right, starts, tokens, distinct, prior)
        known = counts[0][word]
        base = np.log10((known + 1) / (tokens + distinct + 1))
        scores, loaded = [], 0
        for a, b in zip(begin[:-1], begin[1:]):
            if b > loaded:
                loaded = max(b, begin[np.searchsorted(begin, a + ARCS, "right") - 1])
                model.load(pair[a:loaded])
            scores.append(model.score(word[a:b].tolist()))
        return pa.table({"doc_id": block["doc_id"], "train": block["train"], "n_tokens": pa.array(np.diff(begin)),
                         "n_known": pa.array(np.add.reduceat((known > 0).astype(np.int64), begin[:-1])), "train_tokens": pa.array(np.full(len(scores), tokens)),
                         "base_score": pa.array(np.add.reduceat(base, begin[:-1])), "score": pa.array(scores, pa.float64())})

    out = "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return look_up(dealt, n, send, answer, apply, "order int, keys binary, counts binary", "order int, counts binary", out)
