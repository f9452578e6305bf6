"""Ready-to-run jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet table per name: unit_sales (transactions),
product_catalog, store_requests, store_pairs and sales_drops. Jobs that write
(publishing, loading, streaming) use a fresh folder under the session's
checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmix.functions import round_share as rounded_share
from shelfmix.functions import store_token_value
from shelfmix.operators import audit, certainty, classify, compare, graph, mix_changes, prices, profile, range_changes, render, similarity, sketches, stockouts, timeseries
from shelfmix.operators import expected_shares as expectations
from shelfmix.operators.selection import distinct_stores as _distinct_stores
from shelfmix.operators.selection import filter_stores as _filter_stores
from shelfmix.operators.selection import filter_valid_units as _filter_valid_units
from shelfmix.operators.selection import project_columns, valid_sales
from shelfmix.operators.selection import validate_id_tokens as _validate_id_tokens
from shelfmix.plans import curation, loading, nightly, publish, reach, requests
from shelfmix.plans.catalog import final_successors
from shelfmix.session import work_dir
from shelfmix.sources import drops as drop_files
from shelfmix.sources.files import read_profile_csv, read_profile_json, write_json_document
from shelfmix.sources.positions import with_stored_position
from shelfmix.sources.tables import read_sales, read_sales_tsv, read_table, table_path, write_sales_tsv
from shelfmix.streaming import jobs as streams
from shelfmix.streaming.sources import stream_parquet
from shelfmix.streaming.top_products import read_top_products
from shelfmix.streaming.top_products import streaming_top_products as _stream_top_products
from shelfmix.streaming.windowed_units import windowed_store_units_stream


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sales(spark, data_dir)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


# --- flagship and its forms -------------------------------------------------

def sales_profile(spark: SparkSession, data_dir: str, stores=None) -> DataFrame:
    """The profile of the requested stores (a list or a request table); by default every store is requested."""
    return profile.sales_profile(_sales(spark, data_dir), stores)


def sales_profile_all_stores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every store's profile, written as a Parquet table and read back in profile order.

    The table keeps product_id so the read-back order (ties by id) is exact.
    """
    out = out_dir or work_dir(spark, "sales_profile_all_stores")
    detail = _all_detail(spark, data_dir).select("store_id", "product_id", *profile.PROFILE_COLUMNS[1:])
    detail.write.mode("overwrite").parquet(out)
    return profile.sort_profile(spark.read.parquet(out)).select(*profile.PROFILE_COLUMNS)


def profile_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_by_name(_sales(spark, data_dir)).select(
        "store_id", "product_name", "name_units", "sales_profile")


def profile_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.profile_sum_check(profile.sales_profile(_sales(spark, data_dir), ordered=False))


def chain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.chain_profile(_sales(spark, data_dir))


def revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.revenue_profile(_sales(spark, data_dir))


def monthly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.monthly_sales_profile(_sales(spark, data_dir))


def profile_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_by_category(_sales(spark, data_dir), _catalog(spark, data_dir))


# --- rendering and published files --------------------------------------------

def _all_detail(spark: SparkSession, data_dir: str, stores=None) -> DataFrame:
    return profile.profile_detail(valid_sales(_sales(spark, data_dir), stores))


def profile_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return render.profile_json_lines(_all_detail(spark, data_dir))


def scan_profile_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the all-stores CSV, then read it back by header name."""
    target = f"{work_dir(spark, 'scan_profile_csv')}/sales_profile_by_store.csv"
    publish.write_profile_csv(_all_detail(spark, data_dir), target)
    return read_profile_csv(spark, target)


def scan_profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the all-stores nested document, then read it back into flat rows."""
    target = f"{work_dir(spark, 'scan_profile_json')}/sales_profile_by_store.json"
    write_json_document(_all_detail(spark, data_dir), target)
    return read_profile_json(spark, target)


def publish_profile(spark: SparkSession, data_dir: str, stores=None) -> DataFrame:
    """Publish NAME.json plus NAME.csv in two BI folders for the requested (by default every) store."""
    root = work_dir(spark, "publish_profile")
    return publish.publish_profile(_sales(spark, data_dir), stores, json_dir=root,
                                   csv_dirs=[f"{root}/PowerBI", f"{root}/Tableau"])


# --- request log -------------------------------------------------------------

def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_requests")


def request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_audit(_requests(spark, data_dir), _sales(spark, data_dir))


def sales_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the request log and publish the live and test outputs it leaves behind."""
    out = work_dir(spark, "sales_profile_run")
    return publish.publish_run(_requests(spark, data_dir), _sales(spark, data_dir), out)


def published_profile_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.published_state(_requests(spark, data_dir), _sales(spark, data_dir))


def profile_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each channel showed at any time, written as a table; the same requests give the same table."""
    out = out_dir or work_dir(spark, "profile_history")
    requests.published_history(_requests(spark, data_dir), _sales(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- audits ------------------------------------------------------------------

def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.spelling_variants(_sales(spark, data_dir))


def name_cleaning_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.name_cleaning_map(_sales(spark, data_dir))


def ambiguous_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.ambiguous_product_names(_sales(spark, data_dir))


def invalid_units_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.invalid_units_report(_sales(spark, data_dir))


def duplicate_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_sales_rows(_sales(spark, data_dir))


def unknown_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unknown_catalog_products(_sales(spark, data_dir), _catalog(spark, data_dir))


def store_assortment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.store_assortment_size(_sales(spark, data_dir), _catalog(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_rows_report(with_stored_position(spark, table_path(data_dir, "unit_sales")))


# --- comparisons ---------------------------------------------------------------

def compare_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = read_table(spark, data_dir, "store_pairs")
    sales = _sales(spark, data_dir)
    wanted = (pairs.selectExpr("store_a AS store_id").unionByName(pairs.selectExpr("store_b AS store_id"))
              .where("store_id IS NOT NULL"))
    return compare.compare_stores(pairs, profile.profile_by_name(sales, wanted))


def store_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the comparison dashboards show: where compared stores differ, largest difference first."""
    return compare.store_pair_report(compare_stores(spark, data_dir))


def comparison_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which share differences between compared stores are larger than chance from week to week explains."""
    return certainty.comparison_certainty(read_table(spark, data_dir, "store_pairs"), _sales(spark, data_dir))


def share_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.share_index(_sales(spark, data_dir))


def store_mix_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.store_mix_distance(_sales(spark, data_dir))


def product_share_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.product_share_leaders(_sales(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return compare.top_products_per_store(_sales(spark, data_dir), k)


def mix_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.mix_concentration(_sales(spark, data_dir))


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.profile_drift(_sales(spark, data_dir))


def share_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a product's chain share changed within stores or because stores grew and shrank."""
    catalog = _catalog(spark, data_dir)
    return range_changes.share_change_drivers(_sales(spark, data_dir), final_successors(catalog), catalog)


def assortment_gaps(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Products that a store's k most similar stores sell and the store does not."""
    catalog = _catalog(spark, data_dir)
    peers = store_similarity_top_k(spark, data_dir, k)
    return range_changes.assortment_gaps(_sales(spark, data_dir), final_successors(catalog), catalog, peers)


def expected_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share each catalog product would have in the stores that don't sell it yet."""
    return expectations.expected_shares(_sales(spark, data_dir), final_successors(_catalog(spark, data_dir)))


def product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different products sold by each requested group of stores, by month and to date, counted from stored summaries."""
    out = work_dir(spark, "product_reach")
    sales = _sales(spark, data_dir)
    reach.write_reach_summaries(sales, final_successors(_catalog(spark, data_dir)), out)
    return reach.product_reach(requests.accepted_store_requests(_requests(spark, data_dir), sales), spark, out)


# --- time ----------------------------------------------------------------------

def daypart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daypart_profile(_sales(spark, data_dir))


def weekly_store_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.weekly_store_units(_sales(spark, data_dir))


def product_first_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.product_first_last_sale(_sales(spark, data_dir))


def relaunch_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.relaunch_transitions(_sales(spark, data_dir), _catalog(spark, data_dir))


def category_units_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.category_units_rollup(_sales(spark, data_dir), _catalog(spark, data_dir))


def units_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.units_forecast(_sales(spark, data_dir))


def store_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.store_day_anomalies(_sales(spark, data_dir))


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans in which each product kept its price in a store."""
    return prices.price_periods(_sales(spark, data_dir))


def sales_against_chain_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale beside the price last paid for the same product in another store."""
    return prices.sales_against_chain_price(_sales(spark, data_dir))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that stopped selling in a store for far longer than usual."""
    return stockouts.stockout_periods(_sales(spark, data_dir), final_successors(_catalog(spark, data_dir)))


def mix_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases of steady product mix in each store."""
    return mix_changes.mix_change_points(_sales(spark, data_dir), final_successors(_catalog(spark, data_dir)))


# --- landed drop files -------------------------------------------------------

def _drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_drops")


def ingest_sales_drops(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load good lines into a transactions table and bad ones into its quarantine; returns the loaded rows."""
    table = out_dir or work_dir(spark, "ingest_sales_drops")
    loading.create_transactions_table(spark, table)
    loading.append_drops(_drops(spark, data_dir), table)
    return loading.read_loaded_lines(spark, table)


def quarantine_drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_files.quarantine_drop_lines(_drops(spark, data_dir))


def drop_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_files.drop_file_audit(_drops(spark, data_dir))


def repair_quarantined_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected lines with faults that have one sensible reading, mended and added to the transactions table."""
    table = out_dir or work_dir(spark, "repair_quarantined_lines")
    loading.create_transactions_table(spark, table)
    loading.repair_quarantined(_drops(spark, data_dir), table)
    return loading.read_repaired_lines(spark, table)


def drop_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published shares that would change if the landed files were loaded; nothing is written."""
    return range_changes.drop_load_impact(_sales(spark, data_dir), drop_files.ingest_sales_drops(_drops(spark, data_dir)))


# --- operator-level views -------------------------------------------------------

def distinct_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_stores(_sales(spark, data_dir))


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.product_lookup(valid_sales(_sales(spark, data_dir)))


def units_by_store_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.units_by_store_product(valid_sales(_sales(spark, data_dir)))


def units_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.units_by_store(valid_sales(_sales(spark, data_dir)))


def unit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.unit_share(profile.units_by_store_product(valid_sales(_sales(spark, data_dir))))


def last_share_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_columns(profile.last_share_by_name(_all_detail(spark, data_dir)), {"store_id": "store_id", "name_key": "product_name", "sales_profile": "sales_profile"})


def profile_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's shares as one map from product name to share, in the order of names."""
    return profile.profile_map(profile.last_share_by_name(_all_detail(spark, data_dir)))


def sales_profile_join_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sales_profile_join_route(_sales(spark, data_dir))


# --- sketches, similarity, graphs -------------------------------------------------

def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_products(_sales(spark, data_dir))


def approx_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_sales_profile(_sales(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_products(_sales(spark, data_dir))


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_share_quantiles(_sales(spark, data_dir))


def approx_store_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_store_similarity(_sales(spark, data_dir))


def store_similarity_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return similarity.store_similarity_top_k(_sales(spark, data_dir), k)


def store_clusters_kmeans(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return similarity.store_clusters_kmeans(_sales(spark, data_dir), k)


def spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.spelling_clusters(_sales(spark, data_dir))


def catalog_linked_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = _catalog(spark, data_dir)
    return profile.catalog_linked_profile(_sales(spark, data_dir), final_successors(catalog), catalog)


def name_to_catalog_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.name_to_catalog_classifier(_sales(spark, data_dir), _catalog(spark, data_dir))


def curated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions without repeats and invalid rows, with one id and one name per product."""
    catalog = _catalog(spark, data_dir)
    return curation.curate_transactions(_sales(spark, data_dir), final_successors(catalog), catalog, work_dir(spark, "curated_transactions"))


# --- loading and refreshing tables ---------------------------------------------------

def append_drops_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transactions table from unit_sales, then load every drop file exactly once."""
    table = work_dir(spark, "append_drops_idempotent")
    loading.create_transactions_table(_sales(spark, data_dir), table)
    loading.append_drops(_drops(spark, data_dir), table)
    return loading.read_transactions(spark, table)


def withdraw_drop_file(spark: SparkSession, data_dir: str, drop_file: str | None = None) -> DataFrame:
    """Load every drop file, then take one back (by default the last to arrive); returns the transactions that remain."""
    root, drops = work_dir(spark, "withdraw_drop_file"), _drops(spark, data_dir)
    table, profiles = f"{root}/transactions", f"{root}/profiles"
    loading.create_transactions_table(_sales(spark, data_dir), table)
    loading.create_profile_table(_sales(spark, data_dir), profiles)
    loading.append_drops(drops, table)
    loading.refresh_profile(drops, profiles)
    last = loading.read_ledger(spark, table).where("action = 'load'").orderBy(F.desc("received_at"), F.desc("drop_file")).first()
    name = drop_file or (last and last["drop_file"])
    if name is not None:
        loading.withdraw_file(spark, name, table, profiles)
    return loading.read_transactions(spark, table)


def incremental_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the all-stores profile, then add what each delivery changes in the stores it touches."""
    table = work_dir(spark, "incremental_profile_refresh")
    loading.create_profile_table(_sales(spark, data_dir), table)
    loading.refresh_profile(_drops(spark, data_dir), table)
    return loading.read_profile_table(spark, table)


def nightly_refresh(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load and mend landed files, curate the transactions, and publish every store's profile."""
    root, catalog = work_dir(spark, "nightly_refresh"), _catalog(spark, data_dir)
    return nightly.nightly_refresh(_sales(spark, data_dir), _drops(spark, data_dir), final_successors(catalog), catalog, table or f"{root}/transactions", f"{root}/run")


# --- streaming -----------------------------------------------------------------------

def streaming_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "streaming_sales_profile")
    source = stream_parquet(spark, table_path(data_dir, "unit_sales"))
    streams.streaming_sales_profile(source, f"{root}/out", f"{root}/checkpoint")
    return streams.read_profile(spark, f"{root}/out")


def streaming_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's five best sellers of its last seven days, from a stream of sales."""
    root = work_dir(spark, "streaming_top_products")
    _stream_top_products(stream_parquet(spark, table_path(data_dir, "unit_sales")), f"{root}/out", f"{root}/checkpoint")
    return read_top_products(spark, f"{root}/out")


def dedup_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "dedup_sales_stream")
    source = stream_parquet(spark, table_path(data_dir, "unit_sales"))
    streams.dedup_sales_stream(source, f"{root}/table", f"{root}/checkpoint")
    return streams.read_distinct_sales(spark, f"{root}/table")


def streaming_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "streaming_drop_ingest")
    source = stream_parquet(spark, table_path(data_dir, "sales_drops"))
    streams.streaming_drop_ingest(source, f"{root}/out", f"{root}/checkpoint")
    return streams.read_ingested(spark, f"{root}/out")


def request_stream_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "request_stream_profiles")
    source = stream_parquet(spark, table_path(data_dir, "store_requests"))
    detail, known = streams.materialise_answers(_sales(spark, data_dir), f"{root}/answers_from")
    streams.request_stream_profiles(source, detail, known, f"{root}/out", f"{root}/checkpoint")
    return streams.read_answers(spark, f"{root}/out")


# --- request and filter operators ---------------------------------------------------

def validate_id_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store-id token of the request log with its verdict and store id."""
    tokens = _requests(spark, data_dir).select(
        "request_id", F.posexplode("tokens").alias("pos", "token")).withColumn("pos", F.col("pos").cast("int"))
    return _validate_id_tokens(tokens)


def validate_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid store id requested in the log, and whether the transactions know it."""
    ids = (_requests(spark, data_dir).select(F.explode("tokens").alias("token"))
           .select(store_token_value(F.col("token")).alias("store_id")).where("store_id IS NOT NULL").distinct())
    known = _distinct_stores(_sales(spark, data_dir)).withColumn("is_known", F.lit(True))
    return ids.join(known, "store_id", "left").select("store_id", F.coalesce("is_known", F.lit(False)).alias("is_known"))


def _compared_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store on either side of a requested comparison."""
    return read_table(spark, data_dir, "store_pairs").select(F.explode(F.array("store_a", "store_b")).alias("store_id")).where("store_id IS NOT NULL").distinct()


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions as tab-separated text, then read them back by header name."""
    path = f"{work_dir(spark, 'scan_tsv')}/sales"
    write_sales_tsv(_sales(spark, data_dir), path)
    return read_sales_tsv(spark, path)


def filter_stores(spark: SparkSession, data_dir: str, stores=None) -> DataFrame:
    """Transactions of the requested stores; by default the stores the dashboards compare."""
    sales = _sales(spark, data_dir)
    if stores is None:
        stores = _compared_stores(spark, data_dir)
    return _filter_stores(sales, stores)


def filter_valid_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filter_valid_units(_sales(spark, data_dir))


# --- orderings, unions and rounding -------------------------------------------------

def sort_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup of every store in lookup order, with each row's position within its store."""
    lookup = profile.product_lookup(valid_sales(_sales(spark, data_dir)))
    order = Window.partitionBy("store_id").orderBy(F.col("product_id").asc_nulls_first(),
                                                  F.col("product_name").asc_nulls_last())
    return profile.sort_lookup(lookup.withColumn("position", F.row_number().over(order).cast("int")))


def sort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-stores profile in profile order, with each row's position within its store."""
    detail = _all_detail(spark, data_dir)
    order = Window.partitionBy("store_id").orderBy(F.col("product_name").asc_nulls_last(),
                                                  F.col("product_id").asc_nulls_first())
    return (profile.sort_profile(detail.withColumn("position", F.row_number().over(order).cast("int")))
            .select(*profile.PROFILE_COLUMNS, "position"))


def profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's reduced profile map encoded as compact JSON, keys in code-point order."""
    return render.profile_json_lines(_all_detail(spark, data_dir))


def union_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the dashboard-compared stores and of all other stores, computed apart and concatenated."""
    sales = _sales(spark, data_dir)
    compared = _compared_stores(spark, data_dir)
    inside = profile.sales_profile(sales.join(compared, "store_id", "left_semi"), ordered=False)
    outside = profile.sales_profile(sales.join(compared, "store_id", "left_anti"), ordered=False)
    return profile.union_profiles(inside, outside)


def round_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct unit count as a share of 40, rounded the profile's way (ties to even)."""
    units = _sales(spark, data_dir).select("units").where("units IS NOT NULL").distinct()
    return units.select("units", rounded_share(F.col("units") / F.lit(40.0)).alias("share"))
