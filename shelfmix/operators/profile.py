"""Sales profiles: each product's share of its store's valid units.

The flagship plan is one scan with both filters pushed down, an aggregation
to (store, product id, raw spelling) with map-side combining, the cleaning
regex applied to those aggregated rows only, a second aggregation to (store,
product id, cleaned name), and two window sums that share a single shuffle on
store_id. The windows see aggregated rows only (one per product name in a
store), so a store holding a third of all transactions is reduced by map-side
aggregation before any window runs.

A product id is the unit of counting while the cleaned name is the label, so
one id with two cleaned names yields two rows carrying the id's share, and two
ids with one cleaned name yield two rows. ``profile_by_name`` is the variant
that merges by cleaned name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmix.functions import clean_name, round_share, share_of, utc_month_start
from shelfmix.operators.selection import grand_total, project_columns, valid_sales

PROFILE_COLUMNS = ("store_id", "product_name", "sales_profile")


# --- building blocks ---------------------------------------------------------

def sum_by_clean_name(rows: DataFrame, keys: list[str], value: str = "units",
                      out: str = "name_units") -> DataFrame:
    """Sum ``value`` by ``keys`` and cleaned product_name, cleaning each spelling once.

    The first aggregation is by the raw spelling, so map-side aggregation
    collapses repeated rows before the cleaning regex runs; the regex then
    sees distinct (keys, spelling) combinations instead of every transaction,
    and a second aggregation merges spellings that clean to the same name.
    """
    raw = rows.groupBy(*keys, "product_name").agg(F.sum(value).alias("_part"))
    return raw.groupBy(*keys, clean_name(F.col("product_name")).alias("product_name")).agg(
        F.sum("_part").alias(out))


def product_lookup(valid: DataFrame) -> DataFrame:
    """Distinct (store_id, product_id, cleaned product_name) of the valid rows."""
    spellings = valid.select("store_id", "product_id", "product_name").distinct()
    return (spellings.select("store_id", "product_id", clean_name(F.col("product_name")).alias("product_name"))
            .distinct())


def sort_lookup(lookup: DataFrame) -> DataFrame:
    """Lookup in store, product id order; the name breaks ties."""
    return lookup.orderBy(F.col("store_id").asc(), F.col("product_id").asc_nulls_first(),
                          F.col("product_name").asc_nulls_last())


def units_by_store_product(valid: DataFrame) -> DataFrame:
    """Valid units per (store_id, product_id); a null id is one product."""
    return valid.groupBy("store_id", "product_id").agg(F.sum("units").alias("product_units"))


def units_by_store(valid: DataFrame) -> DataFrame:
    """Valid units per store."""
    return valid.groupBy("store_id").agg(F.sum("units").alias("store_units"))


def join_product_units(lookup: DataFrame, product_units: DataFrame) -> DataFrame:
    """Lookup joined to product totals on (store, product id); null ids match each other."""
    p = product_units.alias("p")
    l = lookup.alias("l")
    cond = (F.col("l.store_id") == F.col("p.store_id")) & F.col("l.product_id").eqNullSafe(F.col("p.product_id"))
    return l.join(p, cond, "inner").select("l.store_id", "l.product_id", "l.product_name", "p.product_units")


def join_store_totals(with_products: DataFrame, store_units: DataFrame) -> DataFrame:
    """Adds each store's total (many-to-one; Spark picks broadcast or sort-merge)."""
    return with_products.join(store_units, "store_id", "inner")


def unit_share(product_units: DataFrame) -> DataFrame:
    """Unrounded share of each product in its store, as a whole-store window sum."""
    return product_units.withColumn(
        "share", share_of("product_units", F.sum("product_units").over(Window.partitionBy("store_id"))))


def sort_profile(detail: DataFrame) -> DataFrame:
    """Profile order: store, name by code point with nulls last, then product id (nulls first)."""
    return detail.orderBy(F.col("store_id").asc(), F.col("product_name").asc_nulls_last(),
                          F.col("product_id").asc_nulls_first())


def union_profiles(*profiles: DataFrame) -> DataFrame:
    """Concatenate separately computed profiles, duplicates kept (UNION ALL)."""
    out = profiles[0]
    for other in profiles[1:]:
        out = out.unionByName(other)
    return out


# --- the flagship plan -------------------------------------------------------

def with_shares(grouped: DataFrame, *keys: str) -> DataFrame:
    """Add both totals and the share to valid units per ``keys``, product id and cleaned name."""
    # The store window first: its hash partitioning on the keys also satisfies
    # the window with product_id, so both share one exchange.
    detail = (grouped
              .withColumn("store_units", F.sum("name_units").over(Window.partitionBy(*keys)))
              .withColumn("product_units", F.sum("name_units").over(Window.partitionBy(*keys, "product_id"))))
    share = share_of("product_units", "store_units")
    return detail.withColumn("share", share).withColumn("sales_profile", round_share(share))


def profile_detail(valid: DataFrame) -> DataFrame:
    """One row per (store_id, product_id, cleaned name) with both totals and the share.

    Columns: store_id, product_id, product_name, name_units, product_units,
    store_units, share (unrounded), sales_profile (rounded).
    """
    return with_shares(sum_by_clean_name(valid, ["store_id", "product_id"]), "store_id")


def sales_profile(sales: DataFrame, stores: Iterable[int] | DataFrame | None = None,
                  ordered: bool = True) -> DataFrame:
    """Flat sales profile (store_id, product_name, sales_profile).

    ``stores`` is a list of ids (used as a set), a DataFrame with a store_id
    column, or None for every store.
    """
    detail = profile_detail(valid_sales(sales, stores))
    if ordered:
        detail = sort_profile(detail)
    return project_columns(detail, dict(zip(PROFILE_COLUMNS, PROFILE_COLUMNS)))


def sales_profile_join_route(sales: DataFrame, stores: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """The same profile computed by joining the lookup with both totals.

    Kept as an independent route to check the window plan against.
    """
    valid = valid_sales(sales, stores)
    joined = join_store_totals(join_product_units(product_lookup(valid), units_by_store_product(valid)),
                               units_by_store(valid))
    out = joined.withColumn("sales_profile", round_share(share_of("product_units", "store_units")))
    return sort_profile(out).select(*PROFILE_COLUMNS)


def last_share_by_name(detail: DataFrame) -> DataFrame:
    """One share per (store, name key): the highest product id wins, a null id ranks lowest.

    The key is the cleaned name, or 'None' for a null name, as in the nested
    document. The ordering value is wrapped in a struct so a null id still
    takes part in max_by.
    """
    key = F.coalesce(F.col("product_name"), F.lit("None"))
    return (detail.groupBy("store_id", key.alias("name_key"))
            .agg(F.max_by("sales_profile", F.struct(F.col("product_id").isNotNull(),
                                                    F.col("product_id"))).alias("sales_profile")))


def profile_map(reduced: DataFrame) -> DataFrame:
    """Fold each store's reduced rows into a name -> share map in key order."""
    return (reduced.groupBy("store_id")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("name_key", "sales_profile"))))
                 .alias("profile")))


# --- variants -------------------------------------------------------------

def name_units(valid: DataFrame) -> DataFrame:
    """Valid units per (store_id, cleaned name) with the store total; null name is one group."""
    grouped = sum_by_clean_name(valid, ["store_id"])
    return grouped.withColumn("store_units", F.sum("name_units").over(Window.partitionBy("store_id")))


def profile_by_name(sales: DataFrame, stores: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Shares that merge spellings across ids: one row per (store, cleaned name).

    Columns: store_id, product_name, name_units, sales_profile; the working
    columns store_units and share (unrounded) are kept for callers that build on it.
    """
    grouped = name_units(valid_sales(sales, stores))
    share = share_of("name_units", "store_units")
    return grouped.withColumn("share", share).withColumn("sales_profile", round_share(share))


def chain_profile(sales: DataFrame) -> DataFrame:
    """All stores pooled: each cleaned name's share of the chain's valid units."""
    grouped = sum_by_clean_name(valid_sales(sales), [], out="units")
    total = grand_total(grouped, "units")
    return grouped.select("product_name", "units",
                          round_share(share_of(F.col("units"), total)).alias("sales_profile"))


def revenue_profile(sales: DataFrame) -> DataFrame:
    """Shares of takings (units * price) instead of units, per product id as in the flagship."""
    valid = valid_sales(sales).where(F.col("price").isNotNull())
    grouped = sum_by_clean_name(valid.withColumn("revenue", F.col("units") * F.col("price")),
                                ["store_id", "product_id"], value="revenue", out="name_revenue")
    detail = (grouped
              .withColumn("store_revenue", F.sum("name_revenue").over(Window.partitionBy("store_id")))
              .withColumn("revenue", F.sum("name_revenue").over(Window.partitionBy("store_id", "product_id"))))
    return sort_profile(detail).select(
        "store_id", "product_name", "revenue",
        F.when(F.col("store_revenue") != 0, F.col("revenue") / F.col("store_revenue")).alias("revenue_share"))


def monthly_sales_profile(sales: DataFrame) -> DataFrame:
    """The flagship profile with every total taken within one calendar month (UTC)."""
    valid = valid_sales(sales).where(F.col("sold_at").isNotNull())
    grouped = sum_by_clean_name(valid.withColumn("month", utc_month_start(F.col("sold_at"))),
                                ["store_id", "month", "product_id"])
    detail = (grouped
              .withColumn("store_units", F.sum("name_units").over(Window.partitionBy("store_id", "month")))
              .withColumn("product_units",
                          F.sum("name_units").over(Window.partitionBy("store_id", "month", "product_id"))))
    return (detail.orderBy("store_id", "month", F.col("product_name").asc_nulls_last(),
                           F.col("product_id").asc_nulls_first())
            .select("store_id", "month", "product_name",
                    round_share(share_of("product_units", "store_units")).alias("sales_profile")))


def with_catalog_category(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog category; ids missing from the catalog get null.

    The catalog is keyed by product_id and bounded by the assortment, so the
    join lets adaptive execution broadcast it once its size is known.
    """
    categories = catalog.select("product_id", "category").dropDuplicates(["product_id"])
    return valid.join(categories, "product_id", "left")


def profile_by_category(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each store's share of valid units by catalog category (null = uncategorised)."""
    # Aggregate to (store, product) first so the catalog join sees few rows.
    per_product = (valid_sales(sales).groupBy("store_id", "product_id").agg(F.sum("units").alias("units")))
    grouped = (with_catalog_category(per_product, catalog)
               .groupBy("store_id", "category").agg(F.sum("units").alias("units")))
    total = F.sum("units").over(Window.partitionBy("store_id"))
    return grouped.select("store_id", "category", "units", share_of(F.col("units"), total).alias("share"))


def link_products(rows: DataFrame, final_ids: DataFrame) -> DataFrame:
    """``rows`` with each product_id replaced by its final successor; ids without one, and null, stay.

    The successors are no more than the catalog's products and go to every
    task, so the rows are not shuffled.
    """
    final = F.coalesce("final_id", "product_id")
    return rows.join(F.broadcast(final_ids), "product_id", "left").withColumn("product_id", final).drop("final_id")


def catalog_linked_profile(sales: DataFrame, final_ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profile by final catalog product: relaunched ids roll into their successor.

    ``final_ids`` maps product_id -> final_id (see plans.catalog.final_successors).
    The label is the catalog name of the final id, else the cleaned smallest
    raw name among its rows.
    """
    per_product = (valid_sales(sales).groupBy("store_id", "product_id")
                   .agg(F.sum("units").alias("units"), F.min("product_name").alias("raw_name")))
    linked = link_products(per_product, final_ids).withColumnRenamed("product_id", "final_id")
    grouped = (linked.groupBy("store_id", "final_id")
               .agg(F.sum("units").alias("units"), F.min("raw_name").alias("raw_name")))
    names = catalog.select(F.col("product_id").alias("final_id"), F.col("product_name").alias("catalog_name"))
    total = F.sum("units").over(Window.partitionBy("store_id"))
    return (grouped.join(names, "final_id", "left")
            .select("store_id", F.col("final_id").alias("product_id"),
                    F.coalesce("catalog_name", clean_name(F.col("raw_name"))).alias("product_name"),
                    "units", round_share(share_of(F.col("units"), total)).alias("sales_profile")))
