"""Stored position of each row: the file it came from and its index in that file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_stored_position(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with source_file (file name) and row_index (0-based position in it).

    Both come from the Parquet reader's hidden ``_metadata`` column, so the
    positions are exact without ordering or numbering rows in one task.
    """
    df = spark.read.parquet(path)
    return df.select("*", F.col("_metadata.file_name").alias("source_file"),
                     F.col("_metadata.row_index").alias("row_index"))
