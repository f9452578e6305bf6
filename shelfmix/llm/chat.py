"""Conversations as token sequences for training, with a loss mask."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmix.llm.bpe import BATCH_BYTES, load_pairs
from shelfmix.llm.text import slices

#: Control strings of the template; their ids follow the tokenizer's own.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")
ESCAPED = regex.compile(r"\\([\\|])")
LEARNT_ROLE = "assistant"


def escape(texts: pa.Array) -> pa.Array:
    """Texts in which no control string can occur: a backslash before each backslash, and within each ``<|``."""
    doubled = pc.replace_substring(pc.fill_null(texts, ""), "\\", "\\\\")
    return pc.replace_substring(doubled, "<|", "<\\|")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turns(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each turn as ``<|turn|>role<|text|>text<|end|>``, in tokens.

    Roles and texts are escaped and encoded apart, and reserved ids are spliced
    in between, so nothing that a text says can look like a control token. The
    loss mask covers the tokens of assistant texts. A conversation is its
    turns' tokens in order of turn.

    Returns conv_id, turn, token_ids (little-endian unsigned 32-bit integers,
    packed) and loss_mask (a byte for each token), one row per input row. A
    null role or text is empty; other columns are not read.
    """
    path = str(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_pairs(path)
        for batch in slices(batches, "text", BATCH_BYTES):
            roles, role_begin = pairs.encode(escape(batch.column("role")))
            texts, text_begin = pairs.encode(escape(batch.column("text")))
            n_role, n_text = np.diff(role_begin), np.diff(text_begin)
            begin = np.r_[0, np.cumsum(n_role + n_text + 3)]
            start, middle, end = begin[:-1], begin[:-1] + n_role + 1, begin[1:] - 1
            ids = np.empty(begin[-1], "<u4")
            for at, control in zip((start, middle, end), range(3)):
                ids[at] = pairs.size + control
            ids[np.repeat(start + 1 - role_begin[:-1], n_role) + np.arange(len(roles))] = roles
            ids[np.repeat(middle + 1 - text_begin[:-1], n_text) + np.arange(len(texts))] = texts
            learnt = np.array([r == LEARNT_ROLE for r in batch.column("role").to_pylist()], bool)
            edge = np.zeros(len(ids) + 1, np.int64)
            edge[middle[learnt] + 1] += 1
            edge[end[learnt]] -= 1
            mask = np.cumsum(edge[:-1]).astype(np.uint8)
            spans = list(zip(begin[:-1], begin[1:]))
            yield pa.record_batch({"conv_id": batch.column("conv_id"), "turn": batch.column("turn"),
                                   "token_ids": pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()),
                                   "loss_mask": pa.array([mask[a:b].tobytes() for a, b in spans], pa.binary())})

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    return rows.mapInArrow(run, "conv_id long, turn long, token_ids binary, loss_mask binary")


def read_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digests of conversations as read back from their tokens.

    Turns arrive sorted and stream through their digests, so a conversation of
    any length needs the memory of one batch. Turns with equal numbers follow
    in the order of their tokens, null numbers first; rows with a null conv_id
    form one conversation.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed
    for each turn), loss_chars and loss_sha256 (all text under the loss mask)
    and formatted_chars (with controls and escapes).
    """
    path = str(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_pairs(path)
        current, state, rows = None, None, []

        def close() -> tuple:
            return (current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

        def result() -> pa.RecordBatch:
            names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.record_batch({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(zip(names, kinds))})

        for batch in batches:
            for conv, packed, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "token_ids", "loss_mask"))):
                if current != (conv,):
                    if current:
                        rows.append(close())
                    current, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = np.frombuffer(packed, "<u4")
                _, middle, end = np.flatnonzero(ids >= pairs.size)
                role, text = pairs.decode(ids[1:middle]), pairs.decode(ids[middle + 1 : end])
                learnt = unescape(pairs.decode(ids[np.frombuffer(mask, np.uint8) == 1]))
                state[0] += 1
                state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(role) + len(text) + sum(map(len, CONTROLS))
            if rows:
                yield result()
                rows = []
        if current:
            rows.append(close())
            yield result()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "token_ids")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
