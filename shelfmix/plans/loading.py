"""Loading landed drop files into the transactions table and the profile table, each file exactly once.

Both tables are folders with one subfolder of rows per load and a ledger
(step, action, drop_file, received_at, load) of what was done with each
delivery; step 0 is the initial load. A load writes its rows first and then its
ledger entries, as one file. Readers take only loads that the ledger names, so
a load that was stopped half-way is invisible and the next one applies its
deliveries again: nothing is lost or doubled, and no written file is changed.

A delivery's rejected lines are stored with its rows. Repaired lines are a load
of their own, and leave the quarantine as soon as the ledger has it. A file that
was withdrawn stays in the ledger, which hides its rows and keeps it from being
loaded again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmix.functions import round_share, share_of
from shelfmix.operators.profile import PROFILE_COLUMNS, profile_detail, sort_profile, sum_by_clean_name
from shelfmix.operators.selection import valid_sales
from shelfmix.session import checkpoint_root
from shelfmix.sources import drops as drop_files
from shelfmix.sources.files import path_exists
from shelfmix.sources.tables import SALES_COLUMNS, SALES_SCHEMA

LEDGER_SCHEMA = "step int, action string, drop_file string, received_at timestamp, load string"
START, LOAD, REPAIR, WITHDRAWAL = "start", "load", "repair", "withdrawal"
QUARANTINE_COLUMNS = ("drop_file", "received_at", "line_no", "line", "reason")
VERSION_COLUMNS = ("store_id", "step", "product_id", "product_name", "name_units", "sales_profile", "is_row")


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The deliveries that ``table`` holds, in the order of their steps."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{table}/ledger")


def _read_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table}/rows").join(read_ledger(spark, table), "load", "left_semi")


def _write_load(rows: DataFrame, deliveries: DataFrame, table: str, action: str = LOAD, rejects: DataFrame | None = None) -> None:
    """Write ``rows`` (and ``rejects``), then make them visible by adding ``deliveries`` to the ledger."""
    load = f"id-{uuid.uuid4().hex}"
    rows.write.parquet(f"{table}/rows/load={load}")
    if rejects is not None:
        rejects.write.parquet(f"{table}/rejects/load={load}")
    _add_to_ledger(deliveries.select("step", F.lit(action).alias("action"), "drop_file", "received_at", F.lit(load).alias("load")), table)


def _add_to_ledger(entries: DataFrame, table: str) -> None:
    """A row per delivered file; one output file, so that all entries appear at once."""
    entries.coalesce(1).write.mode("append").parquet(f"{table}/ledger")


def _create(rows: DataFrame, table: str) -> None:
    """The initial load; a table that already has one stays as it is."""
    spark = rows.sparkSession
    if not path_exists(spark, f"{table}/ledger/_SUCCESS"):
        start = spark.range(1).selectExpr("0 AS step", "CAST(NULL AS string) AS drop_file", "CAST(NULL AS timestamp) AS received_at")
        _write_load(rows, start, table, START)


def _files(ledger: DataFrame, *actions: str) -> DataFrame:
    return ledger.where(F.col("action").isin(*actions)).select("drop_file").distinct()


def pending_deliveries(drops: DataFrame, table: str, action: str = LOAD) -> DataFrame:
    """Counted deliveries that ``action`` is still due for, with the steps that follow the table's last one.

    A file name is due once; nothing is due for a file that was withdrawn.
    """
    spark = drops.sparkSession
    ledger = read_ledger(spark, table)
    last = ledger.agg(F.max("step")).first()[0]
    by_arrival = Window.orderBy("received_at", "drop_file")  # one row per new file
    return (drop_files.deliveries(drops).where("loaded").join(_files(ledger, action, WITHDRAWAL), "drop_file", "left_anti")
            .select((F.row_number().over(by_arrival) + last).alias("step"), "drop_file", "received_at"))


def _pending_rows(drops: DataFrame, pending: DataFrame) -> DataFrame:
    """Good rows of the pending deliveries, with their step."""
    lines = drops.join(pending, ["drop_file", "received_at"], "left_semi")
    return drop_files.ingest_sales_drops(lines).join(pending.select("drop_file", "step"), "drop_file")


# --- transactions ------------------------------------------------------------

_STORED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SALES_SCHEMA)}, drop_file string, line_no int, repaired_columns array<string>"


def create_transactions_table(sales: DataFrame | SparkSession, table: str) -> None:
    """Initial load: every row as it is, repeats kept; an empty table if given a session only."""
    rows = sales.createDataFrame([], _STORED) if isinstance(sales, SparkSession) else sales.select(
        *SALES_COLUMNS, F.lit(None).cast("string").alias("drop_file"), F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("array<string>").alias("repaired_columns"))
    _create(rows, table)


def _read_transactions(spark: SparkSession, table: str, *actions: str) -> DataFrame:
    """Stored rows of loads with these actions (by default all), without those of withdrawn files."""
    ledger = read_ledger(spark, table)
    loads = ledger.where(F.col("action").isin(*actions)) if actions else ledger
    rows = spark.read.schema(f"{_STORED}, load string").parquet(f"{table}/rows")
    return rows.join(loads, "load", "left_semi").join(_files(ledger, WITHDRAWAL), "drop_file", "left_anti").drop("load")


def read_transactions(spark: SparkSession, table: str) -> DataFrame:
    return _read_transactions(spark, table).select(*SALES_COLUMNS)


def read_loaded_lines(spark: SparkSession, table: str) -> DataFrame:
    """The good lines of all loaded files."""
    return _read_transactions(spark, table, LOAD).select("drop_file", "line_no", *SALES_COLUMNS)


def read_repaired_lines(spark: SparkSession, table: str) -> DataFrame:
    """Lines that were loaded after mending, with the columns that were mended."""
    return _read_transactions(spark, table, REPAIR).select("drop_file", "line_no", *SALES_COLUMNS, "repaired_columns")


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rejected lines as they were landed, with the reason, except those repaired since or of withdrawn files."""
    if not path_exists(spark, f"{table}/rejects"):
        return spark.createDataFrame([], "drop_file string, received_at timestamp, line_no int, line string, reason string")
    ledger = read_ledger(spark, table)
    return (spark.read.parquet(f"{table}/rejects").join(ledger, "load", "left_semi").join(_files(ledger, WITHDRAWAL), "drop_file", "left_anti")
            .join(read_repaired_lines(spark, table), ["drop_file", "line_no"], "left_anti").select(*QUARANTINE_COLUMNS))


def append_drops(drops: DataFrame, table: str) -> int:
    """Add the good rows of every delivery that the table lacks, and put the others in quarantine; returns the number of deliveries."""
    checkpoint_root(drops.sparkSession)
    pending = pending_deliveries(drops, table).checkpoint()
    n_pending = pending.count()
    if n_pending:
        lines = drop_files.classify_lines(drops.join(pending, ["drop_file", "received_at"], "left_semi")).persist()
        good = lines.where("reason IS NULL").select(*SALES_COLUMNS, "drop_file", "line_no", F.lit(None).cast("array<string>").alias("repaired_columns"))
        _write_load(good, pending, table, rejects=lines.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS))
        lines.unpersist()
    return n_pending


def repair_quarantined(drops: DataFrame, table: str) -> int:
    """Add the lines in quarantine that can be mended; the others stay there. Returns the number of deliveries looked at.

    Files that the table lacks are loaded first. Every file is mended once.
    """
    append_drops(drops, table)
    pending = pending_deliveries(drops, table, REPAIR).checkpoint()
    n_pending = pending.count()
    if n_pending:
        mended = drop_files.repair_lines(drops.join(pending, ["drop_file", "received_at"], "left_semi")).where("reason IS NULL")
        _write_load(mended.select(*SALES_COLUMNS, "drop_file", "line_no", "repaired_columns"), pending, table, REPAIR)
    return n_pending


def withdraw_file(spark: SparkSession, drop_file: str, table: str, profiles: str | None = None) -> bool:
    """Take a loaded file back out of the transactions, the quarantine and the stored profiles; says whether there was one.

    ``profiles`` names the profile table kept from the same loads, if any. It
    gets the whole profile anew of each store that the file has rows for.
    """
    ledger = read_ledger(spark, table)
    of_file = F.col("drop_file") == drop_file
    loaded = ledger.where(of_file & (F.col("action") == LOAD)).select("received_at").first()
    if loaded is None:
        return False
    touched = spark.read.parquet(f"{table}/rows").join(ledger, "load", "left_semi").where(of_file).select("store_id").distinct()

    def entry(name: str) -> DataFrame:
        last = read_ledger(spark, name).agg(F.max("step")).first()[0]
        return spark.createDataFrame([(last + 1, drop_file, loaded[0])], "step int, drop_file string, received_at timestamp")

    if ledger.where(of_file & (F.col("action") == WITHDRAWAL)).isEmpty():
        _add_to_ledger(entry(table).withColumns({"action": F.lit(WITHDRAWAL), "load": F.lit(None).cast("string")}).select("step", "action", "drop_file", "received_at", "load"), table)
    # Last, so that a run that was stopped in between corrects them when it is repeated.
    if profiles and read_ledger(spark, profiles).where(of_file & (F.col("action") == WITHDRAWAL)).isEmpty():
        step = entry(profiles)
        now = profile_detail(valid_sales(read_transactions(spark, table), touched)).withColumn("is_row", F.lit(True))
        # Names that only the file had are no rows any more.
        before = _current_versions(spark, profiles).join(touched, "store_id", "left_semi").withColumns(
            {"name_units": F.lit(0).cast("long"), "sales_profile": F.lit(None).cast("double"), "is_row": F.lit(False)})
        names, values = ["store_id", "product_id", "product_name"], ["name_units", "sales_profile", "is_row"]
        versions = (now.select(*names, *values).unionByName(before.select(*names, *values))
                    .groupBy(*names).agg(*[F.max(c).alias(c) for c in values]).withColumn("step", F.lit(step.first()["step"])))
        _write_load(versions.select(*VERSION_COLUMNS), step, profiles, WITHDRAWAL)
    return True


# --- profiles ----------------------------------------------------------------

def create_profile_table(sales: DataFrame, table: str) -> None:
    """Initial load: the profile of every store."""
    rows = profile_detail(valid_sales(sales)).withColumns({"step": F.lit(0), "is_row": F.lit(True)})
    _create(rows.select(*VERSION_COLUMNS), table)


def _current_versions(spark: SparkSession, table: str, step: int | None = None) -> DataFrame:
    """Every store's profile after ``step``, by default the last one: the latest row of each product name."""
    rows = _read_rows(spark, table).where("name_units IS NOT NULL")  # the others only say that a store was touched
    if step is not None:
        rows = rows.where(F.col("step") <= step)
    latest = [F.max_by(c, "step").alias(c) for c in ("name_units", "sales_profile", "is_row")]
    return rows.groupBy("store_id", "product_id", "product_name").agg(*latest).where("is_row")


def store_versions(good: DataFrame, current: DataFrame) -> DataFrame:
    """What each step changes in the profile of every store that it has a row for.

    ``good`` holds new transactions with their step, ``current`` the stores'
    latest profiles. A product name gets a row at each step that adds units to
    it or changes its rounded share, and keeps that row's values until its next
    one. A step that touches a store and changes nothing is one row with
    ``is_row`` false and no units.

    While a product sells nothing, its share can only fall. A share that is
    rounded to 0 thus stays as it is, and only the others, at most 200 products
    of a store, are looked at in every step.
    """
    checkpoint_root(good.sparkSession)
    # A store's steps are numbered from 1; 0 is what it has now.
    touched = good.select("store_id", "step").distinct().withColumn(
        "version", F.row_number().over(Window.partitionBy("store_id").orderBy("step"))).checkpoint()
    units = ["store_id", "version", "product_id", "product_name", "name_units"]
    sold = sum_by_clean_name(good.where("units >= 0"), ["store_id", "product_id", "step"]).join(touched, ["store_id", "step"])
    changes = (current.join(touched, "store_id", "left_semi").withColumn("version", F.lit(0)).select(*units)
               .unionByName(sold.select(*units)).checkpoint())

    in_store = Window.partitionBy("store_id")
    totals = (changes.groupBy("store_id", "version").agg(F.sum("name_units").alias("units"))
              .join(touched, ["store_id", "version"], "full")
              .select("store_id", "version", "step", F.sum("units").over(in_store.orderBy("version")).alias("store_units"),
                      F.max("version").over(in_store).alias("last")).checkpoint())
    share = round_share(share_of("product_units", "store_units"))
    of_product = Window.partitionBy("store_id", "product_id").orderBy("version")
    products = (changes.groupBy("store_id", "product_id", "version").agg(F.sum("name_units").alias("units"))
                .select("store_id", "product_id", "version", F.lead("version").over(of_product).alias("next"),
                        F.sum("units").over(of_product).alias("product_units")))
    until = F.coalesce(F.col("next") - 1, "last")
    held = F.when(share == 0, F.array("version")).otherwise(F.sequence("version", until))
    shares = (products.join(totals, ["store_id", "version"]).select("store_id", "product_id", "product_units", F.explode(held).alias("version"))
              .join(totals, ["store_id", "version"]).select("store_id", "product_id", "version", "step", share.alias("sales_profile"))
              .withColumn("is_changed", ~F.col("sales_profile").eqNullSafe(F.lag("sales_profile").over(of_product)))
              .where("version > 0").checkpoint())

    names = changes.select("store_id", "product_id", "product_name").distinct()
    changed = (_join_products(shares.where("is_changed"), names, "store_id")
               .withColumn("name_units", F.lit(None).cast("long")).select(*units))
    of_name = Window.partitionBy("store_id", "product_id", "product_name").orderBy("version")
    rows = (changes.unionByName(changed).groupBy(*units[:-1]).agg(F.sum("name_units").alias("name_units"))
            .withColumn("name_units", F.sum("name_units").over(of_name))
            .where("version > 0 AND name_units IS NOT NULL"))  # without units, the name comes later
    versions = _join_products(rows, shares, "store_id", "version").withColumn("is_row", F.lit(True)).select(*VERSION_COLUMNS)
    unchanged = touched.join(changes, ["store_id", "version"], "left_anti").select("store_id", "step", F.lit(False).alias("is_row"))
    return versions.unionByName(unchanged, allowMissingColumns=True)


def _join_products(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Join on ``keys`` and product_id, where a missing id is a product like any other."""
    other = right.select(*[F.col(c).alias(f"_{c}") if c in (*keys, "product_id") else F.col(c) for c in right.columns])
    same = F.col("product_id").eqNullSafe(F.col("_product_id"))
    for key in keys:
        same &= F.col(key) == F.col(f"_{key}")
    return left.join(other, same)


def refresh_profile(drops: DataFrame, table: str) -> int:
    """Bring the profile table up to date with every delivery that it lacks; returns their number.

    Each delivery adds what it changes in the stores that it has good rows for;
    other stores are not written. One plan writes the changes of all deliveries.
    """
    spark = drops.sparkSession
    checkpoint_root(spark)
    pending = pending_deliveries(drops, table).checkpoint()
    n_pending = pending.count()
    if n_pending:
        # Stored, as the lines are slow to parse and their rows are needed several times.
        good = _pending_rows(drops, pending).select("store_id", "product_id", "product_name", "units", "step").checkpoint()
        _write_load(store_versions(good, _current_versions(spark, table)), pending, table)
    return n_pending


def read_profile_table(spark: SparkSession, table: str, step: int | None = None) -> DataFrame:
    """The profile of every store, by default the latest, else as it was after ``step``."""
    return sort_profile(_current_versions(spark, table, step)).select(*PROFILE_COLUMNS)
