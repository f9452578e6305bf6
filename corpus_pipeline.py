"""Raw documents to token ids: rejects, copies, repeated passages and benchmark text go.

Each stage takes (spark, docs, data_dir) and returns the documents that remain,
with the columns doc_id, text, lang, source and n_chars; the last one returns
their token ids. ``run`` applies all of them to the documents table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmix.llm.bpe import encode_texts
from shelfmix.llm.decontamination import find_benchmark
from shelfmix.llm.jobs import GOOD, held_out, tokenizer
from shelfmix.llm.quality import fit_quality, score_quality
from shelfmix.llm.simhash import near_duplicates
from shelfmix.llm.substrings import remove_repeated_passages
from shelfmix.session import work_dir
from shelfmix.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier passes."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out(5, 0)))
    return score_quality(docs.select(*COLUMNS), model).where(F.col("score") >= GOOD).select("row.*")


def _is_stored(docs: DataFrame) -> bool:
    """Whether each row's place in a file is known."""
    try:
        return bool(docs.select("_metadata.row_index").columns)
    except AnalysisException:
        return False


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the smallest id, and among equal or missing ids one stored row.

    Ids may repeat or be missing, so rows are told apart by their place in the files of ``docs``.
    Rows that don't come straight from files are written to some first.
    """
    if not _is_stored(docs):
        path = work_dir(spark, "documents")
        docs.select(*COLUMNS).write.parquet(path)
        docs = spark.read.parquet(path)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                     F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = docs.select(*COLUMNS, place.alias("place"))
    groups = near_duplicates(placed.select(F.col("place").alias("doc_id"), "text"), shingle=3, max_bits=2)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("place"))
    return placed.join(dropped, "place", "left_anti").select(*COLUMNS)


def _with_kept(cut: DataFrame, n_cut: str) -> DataFrame:
    """Documents with the columns kept beside them, and the new length of those that lost words."""
    size = F.when(F.col(n_cut) > 0, F.length("text").cast("long")).otherwise(F.col("kept.n_chars"))
    return cut.select("doc_id", "text", "kept.lang", "kept.source", size.alias("n_chars"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that one with a smaller id has."""
    return _with_kept(remove_repeated_passages(docs, length=13, keep=COLUMNS[2:]), "n_removed")


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return _with_kept(find_benchmark(docs, read_table(spark, data_dir, "benchmark"), length=10, keep=COLUMNS[2:]), "n_hit")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, packed as unsigned 32-bit integers."""
    encoded = encode_texts(docs, tokenizer("byte_bpe_50k.json"))
    return encoded.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_distinct),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents table; each one's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{work_dir(spark, 'corpus')}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
