"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmix.llm.text import slices

#: Texts longer than this are cut at safe boundaries into pieces of about this size.
PIECE_CHARS = 4_000
#: Text that is encoded in one call.
BATCH_BYTES = 400_000
#: Text that is held as Python strings at once.
SLICE_BYTES = 8 << 20


def _cut(text: str, keep_space: bool) -> Iterator[str]:
    """Pieces of ``text`` that a tokenizer encodes as it encodes the whole.

    A piece ends at a single space between two ASCII letters, digits or marks:
    tokens may begin with a space but never reach over one.
    """
    start = 0
    while len(text) - start > PIECE_CHARS:
        at = text.find(" ", start + PIECE_CHARS)
        while at != -1 and not ("!" <= text[at - 1] <= "~" and "!" <= text[at + 1 : at + 2] <= "~"):
            at = text.find(" ", at + 1)
        if at == -1:
            break
        yield text[start:at]
        start = at if keep_space else at + 1
    yield text[start:]


@lru_cache(maxsize=2)
def load_counter(path: str) -> tuple[Callable[[list[str]], list[int]], bool | None]:
    """A function from texts to token counts, and how long texts are cut: keeping the space, dropping it, or not at all (None)."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
        apart = not any("▁" in p.lstrip("▁") for p in pieces)
        safe = apart and model.encode("a b") == model.encode("a") + model.encode("b")
        return (lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]), False if safe else None
    import tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = tokenizer.get_added_tokens_decoder().values()
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    safe = not any(t.lstrip or t.rstrip or " " in t.content for t in added) and ids("a b") == ids("a") + ids(" b")
    return (lambda texts: [len(x) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]), True if safe else None


def _count(texts: list[str | None], path: str) -> np.ndarray:
    count, keep_space = load_counter(path)
    totals = np.zeros(len(texts), np.int64)
    owners: list[int] = []
    pieces: list[str] = []
    size = 0

    def flush() -> None:
        np.add.at(totals, owners, count(pieces))
        owners.clear()
        pieces.clear()

    for i, text in enumerate(texts):
        for piece in [text or ""] if keep_space is None else _cut(text or "", keep_space):
            owners.append(i)
            pieces.append(piece)
            size += len(piece) if piece.isascii() else len(piece.encode())
            if size >= BATCH_BYTES:
                flush()
                size = 0
    if pieces:
        flush()
    return totals


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 4096) -> DataFrame:
    """Tokens of each whole text, as the tokenizer's own library counts them.

    ``tokenizer_path`` names a ``.model`` (sentencepiece) or ``.json``
    (tokenizers) file that every executor can read. No begin, end or other
    special tokens are added and nothing is truncated.

    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``limit``
    tokens), one row per input row. A null or empty text has no bytes and no
    tokens; a null doc_id stays null; other columns are not read.
    """
    path = str(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            counts = _count(batch.column("text").to_pylist(), path)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
