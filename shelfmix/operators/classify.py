"""Mapping raw product spellings to catalog products.

A spelling is reduced to a matching key: full-width forms folded to ASCII,
lower-cased (Unicode-aware, so accented letters survive), every run of
characters that are not letters or digits turned into one space, trimmed.
Training counts, for each key, the labelled rows per catalog id; the key
predicts its most frequent id (ties to the lower id). Keys never seen in the
sales fall back to the key of the catalog's canonical name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmix.functions import fold_fullwidth


def match_key(name: Column) -> Column:
    folded = F.lower(fold_fullwidth(name))
    squeezed = F.trim(F.regexp_replace(folded, r"[^\p{L}\p{N}]+", " "))
    return F.when(squeezed != "", squeezed)


def labelled_names(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """(product_name, product_id, n_rows) for sales rows whose id is in the catalog."""
    ids = catalog.select("product_id").distinct()
    return (sales.where(F.col("product_name").isNotNull()).join(ids, "product_id", "left_semi")
            .groupBy("product_name", "product_id").agg(F.count(F.lit(1)).alias("n_rows")))


def train_name_classifier(labelled: DataFrame, catalog: DataFrame) -> DataFrame:
    """(key, predicted_id): the majority catalog id of each matching key."""
    from_sales = (labelled.groupBy(match_key(F.col("product_name")).alias("key"), "product_id")
                  .agg(F.sum("n_rows").alias("weight"), F.lit(0).alias("source")))
    from_catalog = catalog.select(match_key(F.col("product_name")).alias("key"), "product_id",
                                  F.lit(0).cast("long").alias("weight"), F.lit(1).alias("source"))
    votes = from_sales.unionByName(from_catalog).where(F.col("key").isNotNull())
    best = Window.partitionBy("key").orderBy(F.col("source"), F.col("weight").desc(), F.col("product_id"))
    return (votes.withColumn("rn", F.row_number().over(best)).where("rn = 1")
            .select("key", F.col("product_id").alias("predicted_id")))


def predict_catalog_ids(names: DataFrame, model: DataFrame) -> DataFrame:
    """(product_name, predicted_id) for each distinct name; null when no key matches."""
    keyed = names.select("product_name").distinct().withColumn("key", match_key(F.col("product_name")))
    return keyed.join(model, "key", "left").select("product_name", "predicted_id")


def name_to_catalog_classifier(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    model = train_name_classifier(labelled_names(sales, catalog), catalog)
    return predict_catalog_ids(sales.where(F.col("product_name").isNotNull()), model)
