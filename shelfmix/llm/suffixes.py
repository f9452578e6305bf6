"""Removal of byte strings that an earlier document already has, through suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmix.llm.blocks import deal_out, in_order, key_ranges, pack, unpack
from shelfmix.llm.text import mix, text_bytes

#: Of any two positions, one shift below PERIOD moves both onto residues in COVER.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
#: Suffixes that are sorted at a time.
BUCKET = 250_000
#: An anchor with more pieces than this is compared window by window.
CROWDED = 50_000
#: Windows whose anchors are found at a time, so that the work stays in the processor's cache.
STRIDE = 1 << 15

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _cover_shifts() -> np.ndarray:
    """The smallest shift that moves positions with two given remainders onto the cover."""
    residue = np.arange(PERIOD)
    on = np.isin((residue[:, None] + residue) % PERIOD, COVER)  # by remainder and shift
    return np.argmax(on[:, None] & on, axis=2)


SHIFTS = _cover_shifts()


# --- anchors -------------------------------------------------------------------

def _grams(data: np.ndarray, at: np.ndarray | slice, words: int) -> np.ndarray:
    """Numbers whose high bits spread the ``8 * words`` bytes from each position on."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    total = eights[at] * _FACTORS[0]
    for i in range(1, words):
        where = slice(at.start + 8 * i, at.stop + 8 * i) if isinstance(at, slice) else at + 8 * i
        total += eights[where] * (_FACTORS[i % 4] + np.uint64(2 * i))
    return total


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first window, number of windows, hash of the anchor.

    A window is ``length`` bytes of one text. Its anchor is the stretch in it
    with the smallest hash, so equal windows have equal anchors, wherever they
    are. ``data`` ends with at least ``length`` spare bytes.
    """
    words = max(1, length // 24)
    choices, n = length - 8 * words + 1, bounds[-1]
    edge = np.zeros(n + 1, np.int32)
    np.add.at(edge, np.maximum(bounds[1:] - length + 1, bounds[:-1]), 1)
    np.add.at(edge, bounds[1:], -1)
    whole = np.cumsum(edge[:-1]) == 0  # a window that starts here stays within its text
    anchor = np.zeros(n, np.int64)
    places = np.uint64((1 << 20) - 1)
    for a in range(0, n, STRIDE):
        b = min(n, a + STRIDE)
        best = _grams(data, slice(a, b + choices - 1), words)
        best &= ~places
        best |= np.arange(len(best), dtype=np.uint64)
        reach = 1
        while reach < choices:  # the smallest of ever more neighbours
            step = min(reach, choices - reach)
            best = np.minimum(best[:-step], best[step:])
            reach += step
        anchor[a:b] = a + (best & places).astype(np.int64)
    changes = np.r_[True, anchor[1:] != anchor[:-1]] if n else np.zeros(0, bool)
    first = np.flatnonzero(whole & (changes | ~np.r_[False, whole[:-1]]))
    last = np.flatnonzero(whole & np.r_[changes[1:] | ~whole[1:], True]) if n else first
    return first, last - first + 1, mix(_grams(data, anchor[first], words))


# --- suffix arrays -------------------------------------------------------------

def _leading(text: np.ndarray, at: np.ndarray, skip: int = 0) -> np.ndarray:
    """Eight bytes from each position on, as numbers in the order of the bytes."""
    return np.ndarray((len(text) - 7,), ">u8", text, strides=(1,))[at + skip].astype(np.uint64)


def _first_bytes(text: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The first PERIOD bytes of suffixes as sort keys, least important first."""
    keys = [_leading(text, at, skip) for skip in (24, 16, 8, 0)]
    keys[0] &= ~np.uint64(0xFF)
    return keys


def _fresh(keys: list[np.ndarray]) -> np.ndarray:
    """Where any of the sorted ``keys`` differs from the one before."""
    return np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)]


def cover_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """The rank of the suffix at every cover position, by its first ``depth`` bytes or more."""
    at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(text) - PERIOD - 1) % PERIOD])
    keys = _first_bytes(text, at)
    order = np.lexsort(keys)
    rank = np.zeros(len(text), np.int64)
    rank[at[order]] = np.cumsum(_fresh([k[order] for k in keys]))
    step = PERIOD
    while step < depth:  # a cover position stays one when it moves on by whole periods
        pair = rank[at] << 32 | rank[np.minimum(at + step, len(text) - 1)]
        order = np.argsort(pair)
        rank[at[order]] = np.cumsum(_fresh([pair[order]]))
        step *= 2
    return rank


def _resolve(at: np.ndarray, group: np.ndarray, rank: np.ndarray) -> None:
    """Sort suffixes that agree in their first bytes, in place, by ranks of cover positions.

    ``group`` numbers the ties. In every round one suffix of each tie is
    compared with the others, at the first shift that moves both onto the cover.
    """
    size = np.bincount(group)
    active = np.flatnonzero(size[group] > 1)
    group = group[active]
    while len(active):
        here = at[active]
        first = np.flatnonzero(_fresh([group]))
        count = np.diff(np.r_[first, len(group)])
        pivot = np.repeat(here[first + count // 2], count)
        shift = SHIFTS[here % PERIOD, pivot % PERIOD]
        side = np.sign(rank[here + shift] - rank[pivot + shift]) + 1
        part = 3 * np.repeat(np.arange(len(first)), count) + side
        order = np.argsort(part, kind="stable")
        at[active] = here[order]
        part = part[order]
        left = (part % 3 != 1) & (np.bincount(part)[part] > 1)
        active, group = active[left], part[left]


def equal_windows(text: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted windows, one suffix bucket after the other, and whether each equals the one before.

    A bucket is sorted by its suffixes' first bytes. Ties, however long, are
    settled by the ranks of a difference-cover sample, so memory follows the
    bucket and the sample, not the sum of common prefixes. ``text`` ends with
    at least ``length`` + 2 * PERIOD spare bytes.
    """
    if not len(starts):
        return
    rank = cover_ranks(text, length)
    lead = _leading(text, starts)
    n = -(-len(starts) // BUCKET)
    splitters = np.sort(lead[:: max(1, len(lead) // (64 * n))])[:: 64][1:]
    bucket = np.searchsorted(splitters, lead, "right")
    for b in range(len(splitters) + 1):
        at = starts[bucket == b]
        if not len(at):
            continue
        keys = _first_bytes(text, at)
        order = np.lexsort(keys)
        at = at[order]
        _resolve(at, np.cumsum(_fresh([k[order] for k in keys])) - 1, rank)
        same = np.ones(len(at) - 1, bool)
        for skip in [*range(0, length - 8, 8), length - 8]:
            word = _leading(text, at, skip)
            same &= word[1:] == word[:-1]
        yield at, np.r_[False, same]


# --- repeats -------------------------------------------------------------------

def _earliest(code: np.ndarray, order: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each item the earliest one with the same code, by ``order`` and then ``place``."""
    by = np.lexsort((place, order, code))
    new = np.flatnonzero(_fresh([code[by]])) if len(by) else by
    out = np.empty(len(code), np.int64)
    out[by] = np.repeat(by[new], np.diff(np.r_[new, len(code)]))
    return out


def repeated_windows(texts: list[bytes], anchor: np.ndarray, order: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Item and offset of every window in ``texts`` that also stands earlier, by ``order`` and then ``place``.

    Only texts with the same ``anchor`` can share a window. A text shorter than
    ``length`` stands for one window and is compared as a whole.
    """
    sizes = np.maximum(1, np.fromiter(map(len, texts), np.int64, len(texts)) - length + 1)
    number: dict[bytes, int] = {}
    first = _earliest(np.fromiter((number.setdefault(t, len(number)) for t in texts), np.int64, len(texts)), order, place)
    copies = np.flatnonzero(first != np.arange(len(texts)))
    found = [(np.repeat(copies, sizes[copies]), _counted(sizes[copies]))]
    # Each distinct text once, as it stands first, if another one has its anchor.
    single = np.unique(first)
    _, which, count = np.unique(anchor[single], return_inverse=True, return_counts=True)
    single = np.array([i for i in single[count[which] > 1] if len(texts[i]) >= length], np.int64)
    begin = np.cumsum([0, *(len(texts[i]) for i in single)])[:-1]
    data = np.frombuffer(b"".join([*(texts[i] for i in single), bytes(length + 8 * PERIOD)]), np.uint8)
    for at, same in equal_windows(data, np.repeat(begin, sizes[single]) + _counted(sizes[single]), length):
        shared = same | np.r_[same[1:], False]
        at, group = at[shared], np.cumsum(~same)[shared]
        owner = np.searchsorted(begin, at, "right") - 1
        offset = at - begin[owner]
        repeats = _earliest(group, order[single[owner]], place[single[owner]] + offset) != np.arange(len(at))
        found.append((single[owner[repeats]], offset[repeats]))
    item, offset = (np.concatenate(x) for x in zip(*found))
    return item, offset


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on up to each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _intervals(begin: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Disjoint intervals that cover the same places, begins and ends in turn."""
    end = begin + size
    by = np.argsort(begin, kind="stable")
    begin, reach = begin[by], np.maximum.accumulate(end[by]) if len(begin) else end
    new = np.flatnonzero(np.r_[True, begin[1:] > reach[:-1]]) if len(begin) else by
    return np.c_[begin[new], reach[np.r_[new[1:] - 1, len(begin) - 1]] if len(begin) else begin].astype("<i4").ravel()


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove bytes covered by a string of ``length`` bytes that also starts earlier.

    Texts are taken as UTF-8 and strings never reach from one into another.
    Earlier means in a document with a smaller id, or before in the same one.
    Strings are judged on the input, not on what is left, and may overlap.

    Every string has an anchor, the stretch in it with the smallest hash.
    Blocks of documents first ask for the anchors that occur again anywhere.
    Only text around those is sent on, to a range of anchors, where equal
    strings meet and a suffix array finds them. An anchor around which very
    much text gathers, like that of a common line, is spread over all ranges
    by digests of whole strings.

    Returns doc_id, kept (the remaining bytes, which may break a character),
    n_bytes, removed (maximal intervals of bytes, end exclusive) and n_removed,
    one row per input row. A null or short text loses nothing. Rows without an
    id count as later than others; of equal rows one stays whole. Other columns
    are not read. ``length`` is 32 at least.
    """
    if length < 32:
        raise ValueError("strings of fewer than 32 bytes are not supported")
    dealt, n = deal_out(docs)

    def block_bytes(block: pa.Table) -> tuple[pa.Table, np.ndarray, bytes, np.ndarray]:
        block, ids = in_order(block)
        missing = block["doc_id"].is_null().to_numpy()
        ids = np.where(missing, ids - n + block["block"][0].as_py(), ids)  # rows without an id are in one order across blocks
        data, bounds = text_bytes(block["text"])
        return block, ids, bytes(data), bounds

    def runs(raw: bytes, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        data = np.frombuffer(raw + bytes(length + 64), np.uint8)
        first, count, key = anchored_runs(data, bounds, length)
        return first, count, *np.unique(key, return_inverse=True, return_counts=True)

    def send_anchors(block: pa.Table) -> pa.Table:
        _, _, raw, bounds = block_bytes(block)
        *_, keys, _, counts = runs(raw, bounds)
        ranges = key_ranges(keys, n)
        present = np.unique(ranges)
        at = np.searchsorted(ranges, present)
        parts = [(pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b].astype("<i4"))) for a, b in zip(at, np.r_[at[1:], len(keys)])]
        return _rows(present, block["block"][0].as_py(), keys=[p[0] for p in parts], counts=[p[1] for p in parts])

    def count_anchors(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(x, "<u8"), dtype=np.uint64) for x in rows["keys"].to_pylist()]
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, np.concatenate([unpack(x, "<i4") for x in rows["counts"].to_pylist()]))[which]
        kind = (total > 1).astype(np.uint8) + (total > CROWDED)
        return pa.table({"block": rows["block"], "range": rows["range"], "kinds": pa.array([x.tobytes() for x in np.split(kind, np.cumsum([len(k) for k in keys])[:-1])], pa.binary())})

    def send_pieces(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not block.num_rows:
            return _rows(np.zeros(0, np.int64), 0, texts=[], sizes=[], anchors=[], ids=[], places=[], known=[])
        number = block["block"][0].as_py()
        block, ids, raw, bounds = block_bytes(block)
        first, count, keys, which, _ = runs(raw, bounds)
        kinds = np.frombuffer(b"".join(answers.sort_by("range")["kinds"].to_pylist()), np.uint8)[which] if len(first) else np.zeros(0, np.uint8)
        again, crowded = np.flatnonzero(kinds == 1), np.flatnonzero(kinds == 2)
        alone = np.repeat(first[crowded], count[crowded]) + _counted(count[crowded])
        places = np.r_[first[again], alone]
        texts = [raw[a:b] for a, b in zip(first[again].tolist(), (first[again] + count[again] + length - 1).tolist())]
        texts += [blake2b(raw[a : a + length], digest_size=16).digest() for a in alone.tolist()]
        anchors = np.r_[keys[which[again]], np.frombuffer(b"".join(texts[len(again) :]), "<u8")[::2]]
        ranges = key_ranges(anchors, n)
        seen: dict[bytes, int] = {}
        new = np.fromiter((seen.setdefault(t, i) == i for i, t in enumerate(texts)), bool, len(texts)) if len(texts) else np.zeros(0, bool)
        # Places ascend with ids except between the two kinds, which never have a text in common.
        covered = np.r_[count[again] + length - 1, np.full(len(alone), length)]
        known = _intervals(places[~new], covered[~new])
        sent = np.flatnonzero(new)
        sent = sent[np.argsort(ranges[sent], kind="stable")]
        present = np.unique(ranges[sent]) if len(sent) else np.zeros(1, np.int64)
        at = np.searchsorted(ranges[sent], present)
        owner = np.searchsorted(bounds, places, "right") - 1
        parts = [sent[a:b] for a, b in zip(at, np.r_[at[1:], len(sent)])]
        return _rows(present, number, texts=[b"".join([texts[i] for i in p]) for p in parts], sizes=[np.array([len(texts[i]) for i in p], "<i4").tobytes() for p in parts],
                     anchors=[anchors[p].astype("<u4").tobytes() for p in parts], ids=[ids[owner[p]].astype("<i8").tobytes() for p in parts], places=[places[p].astype("<i4").tobytes() for p in parts], known=[known.tobytes(), *[b""] * (len(parts) - 1)])

    def find_repeats(rows: pa.Table) -> pa.Table:
        sizes, anchors, ids, places = (np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in (("sizes", "<i4"), ("anchors", "<u4"), ("ids", "<i8"), ("places", "<i4")))
        texts, whole, ends = [], b"".join(rows["texts"].to_pylist()), np.cumsum(sizes)
        texts = [whole[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
        item, offset = repeated_windows(texts, anchors, ids, places.astype(np.int64), length)
        last = np.cumsum([len(x) // 4 for x in rows["places"].to_pylist()])
        row = np.searchsorted(last, item, "right")
        by = np.argsort(row, kind="stable")
        begins = np.split((places[item] + offset)[by], np.searchsorted(row[by], np.arange(1, rows.num_rows)))
        return pa.table({"block": rows["block"], "gone": pa.array([known + _intervals(b, length).tobytes() for known, b in zip(rows["known"].to_pylist(), begins)], pa.binary())})

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        block, _, raw, bounds = block_bytes(block)
        gone = np.frombuffer(b"".join(answers["gone"].to_pylist()), "<i4").reshape(-1, 2).astype(np.int64)
        gone = _intervals(gone[:, 0], gone[:, 1] - gone[:, 0]).reshape(-1, 2).tolist()
        spans: list[list[dict[str, int]]] = [[] for _ in range(block.num_rows)]
        kept, at = [], 0
        edges = bounds.tolist()
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            parts, here = [], a
            while at < len(gone) and gone[at][0] < b:
                begin, end = max(gone[at][0], a), min(gone[at][1], b)
                spans[i].append({"start": begin - a, "end": end - a})
                parts.append(raw[here:begin])
                here = end
                if gone[at][1] > b:  # runs on into the next text
                    break
                at += 1
            kept.append(b"".join([*parts, raw[here:b]]))
        sizes = np.diff(bounds)
        return pa.table({"doc_id": block["doc_id"], "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(sizes),
                         "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), "n_removed": pa.array(sizes - np.array([len(k) for k in kept], np.int64))})

    by_block = dealt.groupBy("block")
    anchors = by_block.applyInArrow(send_anchors, "range int, block int, keys binary, counts binary")
    kinds = anchors.groupBy("range").applyInArrow(count_anchors, "block int, range int, kinds binary")
    pieces = by_block.cogroup(kinds.groupBy("block")).applyInArrow(send_pieces, "range int, block int, texts binary, sizes binary, anchors binary, ids binary, places binary, known binary")
    gone = pieces.groupBy("range").applyInArrow(find_repeats, "block int, gone binary")
    return by_block.cogroup(gone.groupBy("block")).applyInArrow(cut, "doc_id long, kept binary, n_bytes long, removed array<struct<start:long,end:long>>, n_removed long")


def _rows(ranges: np.ndarray, block: int, **packed: list[bytes]) -> pa.Table:
    return pa.table({"range": pa.array(ranges.astype(np.int32)), "block": pa.array([block] * len(ranges), pa.int32()), **{k: pa.array(v, pa.binary()) for k, v in packed.items()}})
