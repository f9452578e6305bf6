"""Spelling variants: words that differ by one letter, grouped under the usual form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmix.llm.text import Words, find_words, hash_words, slices
from shelfmix.session import checkpoint_root

#: Letters that have a level of the trie each; the last level counts all others together.
GROUPS = "entiaosrhludcmpwgfbv"
LEVELS = len(GROUPS) + 1
#: Bits for each count; larger counts are taken for equal, so that all of them fit a 64-bit number.
BITS = 3
MOST = (1 << BITS) - 1
#: Text whose words are counted together before Spark adds them up.
BATCH_BYTES = 8 << 20
#: Words in one subtree of the trie.
SUBTREE = 50_000
#: Pairs of trie nodes or words that are followed at once.
FRONTIER = 500_000


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 texts in lower case belong to a-z or to U+00C0 to U+00FF."""
    lead = data == 0xC3
    return (data >= 97) & (data <= 122) | lead | np.r_[False, lead[:-1]]


def letter_counts(words: Words) -> np.ndarray:
    """The number of letters in each word, of which some take two bytes."""
    leads = np.r_[np.int32(0), np.cumsum(words.data == 0xC3, dtype=np.int32)]
    return words.ends - words.starts - leads[words.ends] + leads[words.starts]


def count_words(docs: DataFrame, least_letters: int) -> DataFrame:
    """word and n, its occurrences in all whole texts.

    Words are runs of ASCII letters and U+00C0 to U+00FF, A-Z in lower case,
    of at least so many letters. A null or empty text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            words = find_words(batch.column("text"), latin_letters, fold_case=True)
            used = np.flatnonzero(letter_counts(words) >= least_letters)
            words = words._replace(starts=words.starts[used], ends=words.ends[used])
            _, at, counts = np.unique(hash_words(words), return_index=True, return_counts=True)
            raw = words.data.tobytes()
            texts = [raw[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            yield pa.record_batch({"word": pa.array(texts, pa.binary()).cast(pa.string()), "n": pa.array(counts.astype(np.int64))})

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _with_profiles(words: DataFrame) -> DataFrame:
    """word, n and profile: the counts of all letter groups in one number."""
    level = np.full(256, LEVELS - 1)
    for i, letter in enumerate(GROUPS):
        level[ord(letter)] = i

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [w or "" for w in batch.column("word").to_pylist()]
            owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
            letters = np.frombuffer("".join(texts).encode("latin-1"), np.uint8)
            counts = np.bincount(owner * LEVELS + level[letters], minlength=len(texts) * LEVELS).reshape(-1, LEVELS)
            profile = (np.minimum(counts, MOST) << BITS * np.arange(LEVELS)[::-1]).sum(1)
            yield pa.record_batch({"word": batch.column("word"), "n": batch.column("n"), "profile": pa.array(profile)})

    return words.select("word", F.col("n").cast("long").alias("n")).mapInArrow(run, "word string, n long, profile long")


def _subtrees(depth: int) -> Column:
    """The subtree of a word's first ``depth`` counts, and all lower ones that a word one letter away may be in."""
    own = F.shiftright("profile", BITS * (LEVELS - depth))
    unit = [1 << BITS * (depth - 1 - i) for i in range(depth)]
    count = [F.shiftright(own, BITS * (depth - 1 - i)).bitwiseAND(MOST) for i in range(depth)]
    near = [own]
    for i in range(depth):
        near.append(F.when(count[i] > 0, own - unit[i]))
        near += [F.when((count[i] > 0) & (count[j] < MOST), own - unit[i] + unit[j]) for j in range(i + 1, depth)]
    return F.array_compact(F.array(*near))


def near_profiles(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of profiles whose counts differ by a surplus of one and a deficit of one at most.

    Both are sorted and distinct. Pairs of trie nodes descend together, one
    letter group at a time, and end when they have overspent.
    """
    levels = [[np.unique(side >> BITS * (LEVELS - level)) for side in (left, right)] for level in range(LEVELS + 1)]
    stack = [(0, *np.zeros((4, 1), np.int64))]
    while stack:
        level, a, b, surplus, deficit = stack.pop()
        if level == LEVELS:
            yield a, b
            continue
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(level, *(x[part] for x in (a, b, surplus, deficit))) for part in (slice(half), slice(half, None))]
            continue
        below, other = levels[level + 1]
        first = np.searchsorted(below, a << BITS)
        size = np.searchsorted(below, a + 1 << BITS) - first
        child = below[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())]
        b, surplus, deficit = (np.repeat(x, size) for x in (b, surplus, deficit))
        found = []
        for step in (-1, 0, 1):
            count = (child & MOST) + step
            partner, more, less = b << BITS | np.clip(count, 0, MOST), surplus + (step > 0), deficit + (step < 0)
            keep = (count >= 0) & (count <= MOST) & (more <= 1) & (less <= 1)
            keep &= other[np.minimum(np.searchsorted(other, partner), len(other) - 1)] == partner
            found.append([x[keep] for x in (child, partner, more, less)])
        joined = [np.concatenate(x) for x in zip(*found)]
        if len(joined[0]):
            stack.append((level + 1, *joined))


class _Words:
    """Words as Latin-1 letters in one flat array, in the order of their profiles."""

    def __init__(self, words: pa.ChunkedArray, profile: np.ndarray):
        self.order = np.argsort(profile, kind="stable")
        texts = words.take(pa.array(self.order)).to_pylist()
        self.size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.begin = np.cumsum(self.size) - self.size + 8
        letters = np.frombuffer(b"".join([bytes(8), "".join(texts).encode("latin-1"), bytes(8)]), np.uint8)
        self.eights = np.ndarray((len(letters) - 7,), "<u8", letters, strides=(1,))
        self.profile, self.first, self.count = np.unique(profile[self.order], return_index=True, return_counts=True)


def _shared(a: _Words, i: np.ndarray, b: _Words, j: np.ndarray, from_end: bool) -> np.ndarray:
    """The number of letters that pairs of words have in common at one end, eight compared at a time."""
    most, out = np.minimum(a.size[i], b.size[j]), np.zeros(len(i), np.int64)
    active, at = np.arange(len(i)), 0
    while len(active):
        x, y = i[active], j[active]
        if from_end:
            differ = (a.eights[a.begin[x] + a.size[x] - 8 - at] ^ b.eights[b.begin[y] + b.size[y] - 8 - at]).byteswap()
        else:
            differ = a.eights[a.begin[x] + at] ^ b.eights[b.begin[y] + at]
        out[active] = at + (np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3)
        at += 8
        active = active[(differ == 0) & (most[active] > at)]
    return np.minimum(out, most)


def _near_words(a: _Words, b: _Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words that are one inserted, deleted or replaced letter apart; within one set each pair once."""
    for x, y in near_profiles(a.profile, b.profile):
        if a is b:
            x, y = x[x <= y], y[x <= y]
        x, y = np.searchsorted(a.profile, x), np.searchsorted(b.profile, y)
        product = a.count[x] * b.count[y]
        parts = np.flatnonzero(np.diff(np.cumsum(product) // FRONTIER, prepend=0))
        for x, y, size in zip(*(np.split(v, parts) for v in (x, y, product))):
            pair = np.repeat(np.arange(len(x)), size)
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
            i, j = a.first[x][pair] + nth // b.count[y][pair], b.first[y][pair] + nth % b.count[y][pair]
            if a is b:
                i, j = i[i < j], j[i < j]
            alike = abs(a.size[i] - b.size[j]) <= 1
            i, j = i[alike], j[alike]
            longest = np.maximum(a.size[i], b.size[j])
            start = _shared(a, i, b, j, False)
            near = start + _shared(a, i, b, j, True) >= longest - 1
            yield a.order[i[near]], b.order[j[near]]


def _join_subtree(group: pa.Table) -> pa.Table:
    """For each word the number of near ones in this subtree, and the most frequent of them."""
    group = group.sort_by("word")  # so that a smaller number is a smaller word
    profile, inside, n = (group[c].to_numpy() for c in ("profile", "is_own", "n"))
    own, guests = np.flatnonzero(inside), np.flatnonzero(~inside)
    here, there = (_Words(group["word"].take(pa.array(x)), profile[x]) for x in (own, guests))
    found = [np.zeros((2, 0), np.int64)]
    found += [np.stack([own[i], own[j]]) for i, j in _near_words(here, here)]
    if len(own) and len(guests):
        found += [np.stack([own[i], guests[j]]) for i, j in _near_words(here, there)]
    i, j = np.concatenate(found, axis=1)
    i, j = np.r_[i, j], np.r_[j, i]
    order = np.lexsort((j, -n[j], i))
    i, j = i[order], j[order]
    first = np.flatnonzero(np.r_[True, i[1:] != i[:-1]]) if len(i) else i
    return pa.table({"word": group["word"].take(pa.array(i[first])), "n_near": pa.array(np.diff(np.r_[first, len(i)])),
                     "near": group["word"].take(pa.array(j[first])), "near_n": pa.array(n[j[first]])})


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of each word: the most frequent one that is a single letter away.

    ``words`` has distinct words of Latin-1 letters and their occurrences
    ``n``. A near word is its form only if at least ``ratio`` times as
    frequent; ties go to the smaller word by code point. The root is where the
    forms lead to in the end.

    Words are arranged in a trie of their letter-group counts. One more letter
    is a surplus of one in some group, one fewer a deficit, another letter both
    or neither. Subtrees are joined apart; a word also visits the lower ones
    that a near word may be in.

    Returns word, form (null without one), root, n, n_near and form_n (the
    form's n), one row per word. An empty table gives no rows; a null word has
    no near ones.
    """
    checkpoint_root(words.sparkSession)
    known = _with_profiles(words).checkpoint()
    depth = 0
    while depth < LEVELS and (known.groupBy(F.shiftright("profile", BITS * (LEVELS - depth))).count().agg(F.max("count")).first()[0] or 0) > SUBTREE:
        depth += 1
    sent = known.where("word IS NOT NULL").select("*", F.explode(_subtrees(depth)).alias("subtree"))
    sent = sent.withColumn("is_own", F.col("subtree") == F.shiftright("profile", BITS * (LEVELS - depth)))
    near = sent.groupBy("subtree").applyInArrow(_join_subtree, "word string, n_near long, near string, near_n long")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    formed = known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")).checkpoint()
    roots = _last_forms(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(roots: DataFrame) -> DataFrame:
    """Follow forms to the last; every round doubles the steps, and counts grow with each."""
    roots = roots.checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
