"""Corpus jobs over the tables of a data folder, one function of (spark, data_dir) each.

Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names, unless a job is given another path.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmix.llm.bpe import encode_texts
from shelfmix.llm.chat import format_turns, read_conversations
from shelfmix.llm.decontamination import find_benchmark
from shelfmix.llm.language_id import identify_languages
from shelfmix.llm.language_model import score_texts
from shelfmix.llm.lexical_search import rank_documents
from shelfmix.llm.quality import fit_quality, score_quality
from shelfmix.llm.simhash import near_duplicates
from shelfmix.llm.spelling import count_words, spelling_variants
from shelfmix.llm.substrings import remove_repeated_passages
from shelfmix.llm.suffixes import remove_repeated_bytes
from shelfmix.llm.token_counts import token_counts
from shelfmix.llm.top_k import top_k
from shelfmix.sources.tables import read_table

GOOD = 0.3  # quality scores from here on pass


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int) -> Column:
    """Whether the checksum of doc_id falls into the fold that is not learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"), 4096)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out(7, 2))
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages that an earlier one has."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), length=13)
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(spaced.cast("binary"), 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, docs.where(~held_out(5, 0))).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), length=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back from their tokens."""
    path = tokenizer("byte_bpe_50k.json")
    return read_conversations(format_turns(turns, path), path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels.where(~held_out(5, 0))))
    return scored.select("row.doc_id", "score").select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that stand earlier."""
    kept = remove_repeated_bytes(read_table(spark, data_dir, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def word_variants(docs: DataFrame) -> DataFrame:
    """The usual spelling of every word of seven letters or more that occurs at least twice."""
    return spelling_variants(count_words(docs, 7).where("n >= 2"))
