"""Words of whole Arrow text batches as numpy arrays.

Several operators need the words of millions of texts. Building a Python
string for each would dominate their cost, so a batch stays one byte buffer
and its words are pairs of byte positions in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b"\t\n\x0b\x0c\r "
FOLD_CASE = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Bytes of a word that ends at ASCII white space.
SPACED = np.array([c not in WHITESPACE for c in range(256)])
#: Bytes of a word made of ASCII digits, lower-case ASCII letters and everything beyond ASCII.
ALPHANUMERIC = np.array([chr(c).isdigit() or 97 <= c <= 122 if c < 128 else True for c in range(256)])

_TAIL = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_K1, _K2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


class Words(NamedTuple):
    data: np.ndarray  # bytes of all texts, then eight zeros
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    offsets: np.ndarray  # words of text i are offsets[i]:offsets[i + 1]
    bounds: np.ndarray  # bytes of text i are bounds[i]:bounds[i + 1]

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def one_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[memoryview | bytes, np.ndarray]:
    """The texts' bytes in one buffer, and where each begins; a null text is empty."""
    flat = pc.fill_null(one_array(texts).cast(pa.large_string()), "")
    where = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
    whole = flat.buffers()[2]
    data = memoryview(whole)[where[0] : where[-1]] if whole is not None else b""
    return data, where - where[0]


def find_words(texts: pa.Array | pa.ChunkedArray, letters: np.ndarray | Callable[[np.ndarray], np.ndarray] = SPACED, fold_case: bool = False) -> Words:
    """Every maximal run of ``letters`` in each text: a mark for each byte value, or a function from bytes to marks."""
    data, bounds = text_bytes(texts)
    raw = bytes(data)
    if fold_case:
        raw = raw.translate(FOLD_CASE)
    buffer = np.frombuffer(raw + bytes(8), np.uint8)
    inside = letters(buffer) if callable(letters) else letters[buffer]
    inside[len(raw) :] = False
    begins, last = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins[bounds[:-1]] = inside[bounds[:-1]]
    closing = bounds[1:][bounds[1:] > 0] - 1
    last[closing] = inside[closing]
    starts = np.flatnonzero(begins)
    return Words(buffer, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds), bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= _K1
    x ^= x >> np.uint64(33)
    x *= _K2
    x ^= x >> np.uint64(33)
    return x


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes of every word at a time."""
    eights = np.ndarray((len(words.data) - 7,), "<u8", words.data, strides=(1,))
    left = words.ends - words.starts
    out = mix(left.astype(np.uint64))
    at, active = words.starts, np.arange(len(left))
    while len(active):
        out[active] = mix(out[active] * _K2 ^ (eights[at] & _TAIL[np.minimum(left, 8)]))
        more = left > 8
        at, left, active = at[more] + 8, left[more] - 8, active[more]
    return out


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most_bytes`` of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most_bytes, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
