"""Data-quality audits of transactions and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmix.functions import clean_name, name_is_clean
from shelfmix.operators.selection import valid_sales
from shelfmix.sources.tables import SALES_COLUMNS


def profile_sum_check(profile: DataFrame) -> DataFrame:
    """Do a store's rounded shares add up to one, within rounding?

    h counts whole hundredths; with n rows each rounded by at most half a
    hundredth, a store passes when 2 * |h - 100| <= n. A null share makes h
    null and the store fail.
    """
    hundredths = F.rint(F.col("sales_profile") * 100).cast("long")
    per_store = profile.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum(hundredths).alias("h"),
        F.max(F.col("sales_profile").isNull().cast("int")).alias("has_null"))
    h = F.when(F.col("has_null") == 0, F.col("h"))
    return per_store.select(
        "store_id", "n_products", (h / 100.0).alias("share_sum"),
        F.coalesce(2 * F.abs(h - 100) <= F.col("n_products"), F.lit(False)).alias("is_ok"))


def invalid_units_report(sales: DataFrame) -> DataFrame:
    """Per store (null store as one row): rows the profile drops or ignores."""
    units = F.col("units")
    n = F.count(F.lit(1))
    return sales.groupBy("store_id").agg(
        n.alias("n_rows"),
        F.count(F.when(units < 0, 1)).alias("n_negative"),
        F.count(F.when(units.isNull(), 1)).alias("n_null"),
        F.count(F.when(units == 0, 1)).alias("n_zero"),
        F.coalesce(F.sum(F.when(units < 0, units)), F.lit(0)).cast("long").alias("negative_units"),
        ((F.count(F.when(units < 0, 1)) + F.count(F.when(units.isNull(), 1))) / n).alias("invalid_ratio"))


def row_fingerprint(columns) -> F.Column:
    """128 bits over all columns: two differently salted 64-bit hashes.

    The hash functions skip nulls, so whether a column is null is hashed too.
    """
    cols = [c for name in columns for c in (F.col(name).isNull(), F.col(name))]
    return F.struct(F.xxhash64(F.lit(1), *cols).alias("h1"), F.xxhash64(F.lit(2), *cols).alias("h2"))


def duplicate_sales_rows(sales: DataFrame) -> DataFrame:
    """Groups of rows equal in all six columns (nulls equal), with more than one member.

    Two phases keep the shuffle small: rows are first counted by a fingerprint
    of all six columns (partial aggregation ships fingerprints, not rows), then
    only rows whose fingerprint occurs more than once are grouped by their
    full values, so a fingerprint collision can never merge different rows.
    """
    cols = list(SALES_COLUMNS)
    keyed = sales.select(*cols, row_fingerprint(cols).alias("fp"))
    repeated = keyed.groupBy("fp").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("fp")
    candidates = keyed.join(repeated, "fp", "left_semi")
    return (candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def spelling_variants(sales: DataFrame) -> DataFrame:
    """Per product id (null as one row): raw spellings and distinct cleaned names."""
    named = sales.where(F.col("product_name").isNotNull())
    # Distinct (id, raw name) first: the per-id lists then hold spellings, not rows.
    spellings = named.select("product_id", "product_name").distinct()
    return (spellings.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.array_sort(F.collect_set(clean_name(F.col("product_name")))).alias("clean_names"))
        .select("product_id", "n_spellings", F.size("clean_names").cast("long").alias("n_clean_names"),
                "clean_names"))


def name_cleaning_map(sales: DataFrame) -> DataFrame:
    """Every distinct raw spelling with its cleaned form, a clean flag and its row count."""
    counts = (sales.where(F.col("product_name").isNotNull())
              .groupBy("product_name").agg(F.count(F.lit(1)).alias("n_rows")))
    name = F.col("product_name")
    return counts.select("product_name", clean_name(name).alias("clean_name"),
                         name_is_clean(name).alias("is_clean"), "n_rows")


def ambiguous_product_names(sales: DataFrame) -> DataFrame:
    """Cleaned names that two or more product ids share within a store."""
    spellings = (valid_sales(sales).where(F.col("product_name").isNotNull() & F.col("product_id").isNotNull())
                 .select("store_id", "product_name", "product_id").distinct())
    pairs = (spellings.select("store_id", clean_name(F.col("product_name")).alias("product_name"), "product_id")
             .distinct())
    return (pairs.groupBy("store_id", "product_name")
            .agg(F.array_sort(F.collect_list("product_id")).alias("product_ids"))
            .select("store_id", "product_name", "product_ids", F.size("product_ids").cast("long").alias("n_ids"))
            .where(F.col("n_ids") >= 2))


def unknown_catalog_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product ids sold but absent from the catalog, with reach and first/last sale."""
    per_store = (sales.where(F.col("product_id").isNotNull())
                 .join(catalog.select("product_id"), "product_id", "left_anti")
                 .groupBy("product_id", "store_id")
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.min("sold_at").alias("first_sold_at"),
                      F.max("sold_at").alias("last_sold_at")))
    return per_store.groupBy("product_id").agg(
        F.sum("n_rows").alias("n_rows"), F.count("store_id").alias("n_stores"),
        F.min("first_sold_at").alias("first_sold_at"), F.max("last_sold_at").alias("last_sold_at"))


def store_assortment_size(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct products per store, how many are in the catalog, and catalog coverage.

    A store whose valid rows all lack a product id has none.
    """
    current = catalog.where(F.col("superseded_by").isNull()).select("product_id").distinct()
    n_current = current.agg(F.count(F.lit(1))).scalar()
    in_catalog = catalog.select("product_id").distinct().withColumn("in_catalog", F.lit(1))
    products = (valid_sales(sales)
                .select("store_id", "product_id").distinct()
                .join(in_catalog, "product_id", "left"))
    per_store = products.groupBy("store_id").agg(
        F.count("product_id").alias("n_products"), F.count("in_catalog").alias("n_catalog"))
    return per_store.select(
        "store_id", "n_products", "n_catalog",
        F.try_divide(F.col("n_catalog").cast("double"), n_current.cast("double")).alias("coverage"))


def late_rows_report(positioned: DataFrame, lag_seconds: int = 3600, block_rows: int = 1 << 20) -> DataFrame:
    """Rows whose sale time is more than ``lag_seconds`` before the latest earlier-stored one.

    ``positioned`` carries source_file and row_index (stored position, see
    sources.positions). The running maximum of sold_at over earlier rows is a
    two-level prefix maximum: rows are cut into blocks of ``block_rows``
    consecutive positions, a window over the small per-block maxima gives the
    maximum before each block, and a window inside each block (at most
    ``block_rows`` rows per group) gives the rest. No task ever holds a whole
    file, however large.
    """
    rows = positioned.withColumn("block", F.floor(F.col("row_index") / F.lit(block_rows)))
    block_max = rows.groupBy("source_file", "block").agg(F.max("sold_at").alias("block_max"))
    before_block = block_max.select(
        "source_file", "block",
        F.max("block_max").over(Window.partitionBy("source_file").orderBy("block")
                                .rowsBetween(Window.unboundedPreceding, -1)).alias("prior_max"))
    within = (Window.partitionBy("source_file", "block").orderBy("row_index")
              .rowsBetween(Window.unboundedPreceding, -1))
    with_max = (rows.withColumn("in_block_max", F.max("sold_at").over(within))
                .join(before_block, ["source_file", "block"])
                .withColumn("max_seen", F.greatest("in_block_max", "prior_max")))
    # Exact to the microsecond; the reported lag is truncated to whole seconds.
    lag_us = F.unix_micros("max_seen") - F.unix_micros("sold_at")
    return (with_max.where(F.col("sold_at").isNotNull() & (lag_us > lag_seconds * 1_000_000))
            .select("source_file", "row_index", "store_id", "sold_at", "max_seen",
                    F.floor(lag_us / 1_000_000).cast("long").alias("lag_seconds")))
