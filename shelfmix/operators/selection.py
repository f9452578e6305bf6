"""Store selection, units validity and request checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmix.functions import store_token_is_valid, store_token_value


def store_set(stores: Iterable[int]) -> list[int]:
    """A request as a sorted set of ids; an empty request is an error."""
    ids = sorted({int(s) for s in stores})
    if not ids:
        raise ValueError("at least one store id is required")
    return ids


def filter_stores(sales: DataFrame, stores: Iterable[int] | DataFrame) -> DataFrame:
    """Keep the requested stores.

    A literal list becomes one ``IN`` filter that reaches the Parquet scan; a
    request table (column ``store_id``) becomes a left-semi join, which
    adaptive execution broadcasts when the table turns out small.
    """
    if isinstance(stores, DataFrame):
        return sales.join(stores.select("store_id").distinct(), "store_id", "left_semi")
    return sales.where(F.col("store_id").isin(store_set(stores)))


def units_are_valid() -> Column:
    """units >= 0: zeros count, negatives and nulls are dropped (not netted)."""
    return F.coalesce(F.col("units") >= 0, F.lit(False))


def filter_valid_units(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("units") >= 0)


def valid_sales(sales: DataFrame, stores: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Rows a profile counts: requested (or any non-null) store and units >= 0."""
    if stores is None:
        selected = sales.where(F.col("store_id").isNotNull())
    else:
        selected = filter_stores(sales, stores)
    return filter_valid_units(selected)


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Check that every source column exists, then select and rename to the output shape."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def grand_total(df: DataFrame, column: str):
    """A scalar subquery: the sum of ``column`` over ``df`` (partially aggregated per task)."""
    return df.agg(F.sum(column)).scalar()


def distinct_stores(sales: DataFrame) -> DataFrame:
    """Distinct store ids of the unfiltered transactions (partial aggregation per task)."""
    return sales.select("store_id").where(F.col("store_id").isNotNull()).distinct()


def validate_id_tokens(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Each token row with its verdict and, when valid, its store id (other columns kept)."""
    token = F.col(token_col)
    return tokens.select("*", store_token_is_valid(token).alias("is_valid"),
                         store_token_value(token).alias("store_id"))


def validate_stores(sales: DataFrame, stores: Iterable[int]) -> DataFrame:
    """For each requested id: does it occur as a store_id in the transactions?

    The request passes when any id is known (``bool_or`` over ``is_known``).
    """
    spark = sales.sparkSession
    request = spark.createDataFrame([(s,) for s in store_set(stores)], "store_id bigint")
    known = request.join(distinct_stores(sales), "store_id", "left_semi").withColumn("is_known", F.lit(True))
    unknown = request.join(distinct_stores(sales), "store_id", "left_anti").withColumn("is_known", F.lit(False))
    return known.unionByName(unknown)
