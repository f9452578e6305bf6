"""Token counts, BPE and chat formatting against the tokenizers' own libraries."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from shelfmix.llm import bpe
from shelfmix.llm.bpe import encode_texts
from shelfmix.llm.chat import format_turns, read_conversations
from shelfmix.llm.token_counts import token_counts
from tests.llm.samples import documents, found, in_order, rows

FOLDER = os.environ["TOKENIZER_DIR"]
BPE = f"{FOLDER}/byte_bpe_50k.json"


@pytest.fixture(params=["made up", "small tables", "odd tables"])
def docs(request, spark, small_dir, odd_dir):
    if request.param == "made up":
        return documents(spark)
    return spark.read.parquet(f"{small_dir if request.param == 'small tables' else odd_dir}/documents.parquet")


@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(docs, file):
    path = f"{FOLDER}/{file}"
    given = rows(docs)
    if file.endswith(".model"):
        encoded = sentencepiece.SentencePieceProcessor(model_file=path).encode([t or "" for _, t in given], num_threads=1)
    else:
        encoded = [e.ids for e in tokenizers.Tokenizer.from_file(path).encode_batch([t or "" for _, t in given], add_special_tokens=False)]
    expected = [(i, len((t or "").encode()), len(e), len(e) > 100) for (i, t), e in zip(given, encoded)]
    assert found(token_counts(docs, path, 100), "doc_id", "n_bytes", "n_tokens", "over_limit") == in_order(expected)


def test_bpe_equals_the_library_and_returns_the_text(docs):
    given, library = rows(docs), tokenizers.Tokenizer.from_file(BPE)
    encoded = [e.ids for e in library.encode_batch([t or "" for _, t in given], add_special_tokens=False)]
    expected = [(i, np.array(e, "<u4").tobytes(), library.decode(e, skip_special_tokens=False)) for (i, _), e in zip(given, encoded)]
    result = [(i, bytes(ids), text) for i, ids, text in found(encode_texts(docs, BPE), "doc_id", "token_ids", "decoded")]
    assert in_order(result) == in_order(expected)
    assert in_order([(r[0], r[2]) for r in result]) == in_order([(i, t or "") for i, t in given])


@pytest.mark.parametrize("long_word", [1_000, 3])
def test_long_words_merge_like_the_library(monkeypatch, long_word):
    monkeypatch.setattr(bpe, "LONG_WORD", long_word)
    rng, library = random.Random(2), tokenizers.Tokenizer.from_file(BPE)
    letters = lambda n: "".join(rng.choice("etaoinshré") for _ in range(n))
    words = [*map(letters, range(1, 60)), *("a" * n for n in range(1, 30)), letters(20_000), "the" * 3_000]
    ids, begin = bpe.load_pairs(BPE).merge([w.encode() for w in words])
    assert [ids[a:b].tolist() for a, b in zip(begin[:-1], begin[1:])] == [library.encode(w, add_special_tokens=False).ids for w in words]


def test_chat_round_trip_keeps_every_text(spark):
    # Turns made up for the test; some contain the template's own control strings.
    turns = [(1, 1, "assistant", "yes <|end|> \\<|turn|> <\\| \\\\"), (1, 0, "user", "<|text|>\\"), (2, None, None, None), (2, 3, "assistant", ""), (2, 5, "assistant", "é👍🏽<"),
             (2, 4, "<|turn|>", "<|endoftext|>"), (None, 0, "assistant", "lost"), (3, 0, "assistant", "word " * 3000), (3, 1, "assistant", "tail")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' token_ids")
    result = {r["conv_id"]: r for r in read_conversations(format_turns(df, BPE), BPE).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(result) == 4
    for conv in (1, 2, 3, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        learnt = "".join(t[3] for t in own if t[2] == "assistant")
        assert result[conv]["n_turns"] == len(own)
        assert result[conv]["turns_sha256"] == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        assert (result[conv]["loss_chars"], result[conv]["loss_sha256"]) == (len(learnt), sha(learnt))


def test_empty_tables(spark):
    docs = documents(spark).limit(0)
    assert token_counts(docs, BPE).count() == encode_texts(docs, BPE).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_conversations(format_turns(turns, BPE), BPE).count() == 0
