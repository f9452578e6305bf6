"""Byte-level BPE: encode and decode whole texts with numpy merge rounds."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from shelfmix.llm.text import slices, text_bytes

#: How the byte-level vocabulary splits text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NO_MERGE = np.iinfo(np.int64).max
BATCH_BYTES = 8 << 20
#: Words of more bytes are merged one at a time, rank by rank.
LONG_WORD = 1_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Vocabulary and merge table of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], _byte_letters()
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [b""] * self.size
        for token, i in vocab.items():
            if token not in self.special:
                self.tokens[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.of_byte = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = vocab[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, by binary search over the sorted pair keys."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` in one flat array, and where each word's begin.

        Every round merges, in each word, the pair of lowest rank, wherever it
        occurs. Words leave the rounds when none of their pairs can merge.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        long = np.flatnonzero(sizes > LONG_WORD)
        done_ids = [self._merge_long(self.of_byte[np.frombuffer(words[i], np.uint8)]) for i in long]
        done_owners = [np.full(len(ids), i) for i, ids in zip(long, done_ids)]
        symbols = self.of_byte[np.frombuffer(b"".join(w for w in words if len(w) <= LONG_WORD), np.uint8)]
        owner = np.repeat(np.arange(len(words)), np.where(sizes > LONG_WORD, 0, sizes))
        rank = np.full(len(symbols), NO_MERGE)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(rank, first)
            counts = np.diff(np.r_[first, len(symbols)])
            lowest = np.repeat(best, counts)
            active = lowest != NO_MERGE
            if not active.all():
                done_ids.append(symbols[~active])
                done_owners.append(owner[~active])
                symbols, owner, rank, lowest = symbols[active], owner[active], rank[active], lowest[active]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(rank == lowest)
            # Of overlapping pairs ("aaa") every second one merges, from the left.
            run = np.r_[True, np.diff(chosen) != 1]
            place = np.arange(len(chosen)) - np.maximum.accumulate(np.where(run, np.arange(len(chosen)), 0))
            chosen = chosen[place % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            at = moved[chosen]
            stale = np.concatenate([at, at[at > 0] - 1])
            rank[stale] = NO_MERGE
            stale = stale[stale + 1 < len(symbols)]
            stale = stale[owner[stale] == owner[stale + 1]]
            rank[stale] = self.rank(symbols[stale], symbols[stale + 1])
        ids = np.concatenate(done_ids) if done_ids else symbols
        owners = np.concatenate(done_owners) if done_owners else owner
        order = np.argsort(owners, kind="stable")
        return ids[order].astype("<u4"), np.searchsorted(owners[order], np.arange(len(words) + 1))

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Token ids of one word, in time that grows with its length and not with its rounds.

        A round takes the places where the lowest rank is known to wait, and
        looks only at those and their neighbours.
        """
        n = len(symbols)
        after, before = np.arange(1, n + 2), np.arange(-1, n)  # place n stands for the end
        rank = np.r_[self.rank(symbols[:-1], symbols[1:]), NO_MERGE, NO_MERGE]
        gone = np.zeros(n, bool)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def wait(places: np.ndarray) -> None:
            places = places[rank[places] != NO_MERGE]
            places = places[np.argsort(rank[places], kind="stable")]
            its = rank[places]
            edges = np.flatnonzero(its[1:] != its[:-1]) + 1
            for some in np.split(places, edges) if len(places) else ():
                r = int(rank[some[0]])
                if r not in waiting:
                    waiting[r] = []
                    heappush(ranks, r)
                waiting[r].append(some)

        wait(np.arange(n))
        while ranks:
            lowest = heappop(ranks)
            chosen = np.unique(np.concatenate(waiting.pop(lowest)))
            chosen = chosen[rank[chosen] == lowest]
            if not len(chosen):
                continue
            # Of overlapping pairs every second one merges, from the left.
            run = np.r_[True, after[chosen[:-1]] != chosen[1:]]
            number = np.arange(len(chosen))
            chosen = chosen[(number - np.maximum.accumulate(np.where(run, number, 0))) % 2 == 0]
            right = after[chosen]
            symbols[chosen] = self.merged[lowest]
            gone[right], rank[right] = True, NO_MERGE
            after[chosen] = after[right]
            before[after[chosen]] = chosen
            left = before[chosen]
            stale = np.unique(np.r_[chosen, left[left >= 0]])
            rank[stale] = NO_MERGE
            stale = stale[after[stale] < n]
            rank[stale] = self.rank(symbols[stale], symbols[after[stale]])
            wait(stale)
        return symbols[~gone]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one flat array, and where each text's begin.

        Texts are cut at spaces that no token reaches over, so that each
        distinct stretch (mostly one word) is split and merged once per batch.
        """
        data, bounds = text_bytes(texts)
        cuts = np.sort(np.concatenate([_safe_spaces(np.frombuffer(data, np.uint8)), bounds]))
        cuts = cuts[np.r_[True, cuts[1:] != cuts[:-1]]]
        if len(cuts) < 2:
            return np.zeros(0, "<u4"), np.zeros(len(bounds), np.int64)
        stretches = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
        coded = pc.dictionary_encode(stretches)
        codes = coded.indices.to_numpy()
        ids, begin = self._distinct(coded.dictionary.to_pylist())
        size = np.diff(begin)[codes]
        total = np.r_[0, np.cumsum(size)]
        flat = ids[np.repeat(begin[codes] - total[:-1], size) + np.arange(total[-1])]
        return flat, total[np.searchsorted(cuts, bounds)]

    def _distinct(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        number: dict[str, int] = {}
        parts: list[int] = []  # numbers of words; specials below zero
        ends = [0]
        for text in stretches:
            for piece in self.split_special.split(text) if self.split_special and "<" in text else (text,):
                if piece in self.special:
                    parts.append(-1 - self.special[piece])
                elif piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
                    parts.append(number.setdefault(piece, len(number)))
                else:
                    for word in SPLIT.findall(piece):
                        parts.append(number.setdefault(word, len(number)))
            ends.append(len(parts))
        ids, begin = self.merge([w.encode() for w in number])
        part = np.array(parts, np.int64)
        special = part < 0
        ids = np.r_[ids, np.arange(self.size, dtype="<u4")]  # a special token's own id follows the words'
        start = np.where(special, len(ids) - self.size - 1 - part, begin[np.where(special, 0, part)] if len(number) else 0)
        size = np.where(special, 1, np.diff(begin)[np.where(special, 0, part)] if len(number) else 1)
        total = np.r_[0, np.cumsum(size)]
        flat = ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        return flat, total[np.array(ends)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, with broken byte sequences replaced."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _safe_spaces(data: np.ndarray) -> np.ndarray:
    """Positions of single spaces whose neighbours are surely not white space.

    ASCII marks, digits and letters qualify, and two-byte letters from U+00C0
    on; longer sequences may be white space and simply aren't cut at.
    """
    at = np.flatnonzero(data == 32)
    at = at[(at > 0) & (at < len(data) - 1)]
    before, after = data[at - 1], data[at + 1]
    lead = data[np.maximum(at - 2, 0)]
    left = (before > 32) & (before < 127) | (before >= 128) & (lead >= 0xC3) & (lead <= 0xDF)
    right = (after > 32) & (after < 127) | (after >= 0xC3) & (after <= 0xDF)
    return at[left & right]


@lru_cache(maxsize=2)
def load_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of each whole text, and the text that they decode to.

    ``tokenizer_path`` names a byte-level BPE ``.json`` file that every
    executor can read. Special strings inside texts become their special ids,
    as the tokenizers library does by default; none are added.

    Returns doc_id, token_ids (little-endian unsigned 32-bit integers, packed)
    and decoded, one row per input row. A null or empty text has no tokens and
    decodes to the empty text; a null doc_id stays null; other columns are not
    read.
    """
    path = str(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_pairs(path)
        for batch in slices(batches, "text", BATCH_BYTES):
            ids, begin = pairs.encode(batch.column("text"))
            each = [ids[a:b] for a, b in zip(begin[:-1], begin[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x.tobytes() for x in each], pa.binary()), pa.array(map(pairs.decode, each), pa.string())],
                ["doc_id", "token_ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, token_ids binary, decoded string")
