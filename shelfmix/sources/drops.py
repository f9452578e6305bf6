"""Landed point-of-sale TSV exports, stored one row per text line.

Input columns: drop_file, received_at, line_no (1-based), line (without the
line feed). A delivery is the set of lines sharing (drop_file, received_at);
only the earliest delivery of each file name is loaded. Line 1 is a header of
tab-separated column names in any order; columns bind by name, ``price`` may be
absent and unknown columns are ignored.

Everything is one distributed plan: the per-delivery table (headers, counts)
has one row per delivery and is joined back to the lines, so adaptive
execution broadcasts it; no file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOADED_COLUMNS = ("store_id", "product_id", "product_name", "units", "price", "sold_at")
# Checks in the order they are reported; the first failure is the reason.
CHECK_ORDER = ("field_count", "store_id", "product_id", "units", "price", "sold_at")

DIGITS = r"\A[0-9]+\z"
SIGNED_DIGITS = r"\A-?[0-9]+\z"
DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
UTC_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)\z"


def _text(line: Column, line_no: Column) -> Column:
    """Line without one trailing carriage return; line 1 also without a leading BOM."""
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    return F.when(line_no == 1, F.regexp_replace(text, "\\A\ufeff", "")).otherwise(text)


def deliveries(drops: DataFrame) -> DataFrame:
    """One row per delivery: header names, whether it is the counted one, line stats."""
    lines = drops.withColumn("text", _text(F.col("line"), F.col("line_no")))
    per_delivery = lines.groupBy("drop_file", "received_at").agg(
        F.max(F.when(F.col("line_no") == 1, F.split(F.col("text"), "\t", -1))).alias("header"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.max(F.col("line").endswith("\r")).alias("has_crlf"))
    first = Window.partitionBy("drop_file").orderBy("received_at")
    return per_delivery.withColumn("loaded", F.row_number().over(first) == 1)


def _field(name: str) -> Column:
    pos = F.array_position(F.col("header"), name).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))


def _timestamp(text: Column) -> Column:
    """Both accepted layouts, read as UTC whatever the session time zone."""
    return F.when(text.rlike(UTC_TIME), F.try_to_timestamp(
        F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))


def _split_lines(drops: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Data lines with their fields, their delivery's header, and the text of each transaction column.

    The texts are columns of their own, as every check and cast reads them:
    made anew in each, they take most of the time of a load.
    """
    if meta is None:
        meta = deliveries(drops)
    meta = meta.select("drop_file", "received_at", "header", "loaded")
    lines = (drops.withColumn("text", _text(F.col("line"), F.col("line_no")))
             .where((F.col("line_no") > 1) & (F.col("text") != "") & ~F.col("text").startswith("#")))
    return (lines.join(meta, ["drop_file", "received_at"])
            .withColumn("fields", F.split(F.col("text"), "\t", -1))
            .select("*", _once({f"{name}_text": _field(name) for name in LOADED_COLUMNS})))


def _once(columns: dict[str, Column]) -> Column:
    """``columns`` as a generated row, so that a later filter reads their values instead of repeating how they are made."""
    return F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()])))


def _texts(kind: str = "text") -> dict[str, Column]:
    return {name: F.col(f"{name}_{kind}") for name in LOADED_COLUMNS}


def _first_fault(texts: dict[str, Column]) -> Column:
    """The first check that the field texts fail, null when they are good."""
    store, product, _, units, price, sold_at = (texts[name] for name in LOADED_COLUMNS)
    ok = {
        "field_count": F.size("fields") == F.size("header"),
        "store_id": store.rlike(DIGITS) & store.try_cast("long").isNotNull(),
        "product_id": product.rlike(DIGITS) & product.try_cast("long").isNotNull(),
        "units": (units == "") | (units.rlike(SIGNED_DIGITS) & units.try_cast("long").isNotNull()),
        "price": price.isNull() | (price == "") | price.rlike(DECIMAL),
        "sold_at": (sold_at == "") | _timestamp(sold_at).isNotNull(),
    }
    return F.coalesce(*[F.when(~F.coalesce(ok[check], F.lit(False)), F.lit(check)) for check in CHECK_ORDER])


def _typed(texts: dict[str, Column]) -> list[Column]:
    """The transaction columns read from the field texts; an empty text is null."""
    kinds = {"store_id": "long", "product_id": "long", "units": "long", "price": "double"}
    values = texts | {name: texts[name].try_cast(kind) for name, kind in kinds.items()} | {"sold_at": _timestamp(texts["sold_at"])}
    return [F.when(texts[name] != "", values[name]).alias(name) for name in LOADED_COLUMNS]


def classify_lines(drops: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Every data line of every delivery, parsed, with ``reason`` (null when good).

    Data lines are lines after the header that are neither empty nor start
    with '#'. ``meta`` (drop_file, received_at, header, loaded) defaults to
    the deliveries found in ``drops`` itself; a stream passes the deliveries
    it has registered so far. Columns: drop_file, received_at, line_no, line,
    loaded, the six typed transaction columns and reason.
    """
    return _split_lines(drops, meta).select("*", _once({"reason": _first_fault(_texts())})).select(
        "drop_file", "received_at", "line_no", "line", "loaded", *_typed(_texts()), "reason")


def ingest_sales_drops(drops: DataFrame) -> DataFrame:
    """Good lines of counted deliveries as typed transactions keyed by (drop_file, line_no)."""
    lines = classify_lines(drops)
    return (lines.where(F.col("loaded") & F.col("reason").isNull())
            .select("drop_file", "line_no", *LOADED_COLUMNS))


def quarantine_drop_lines(drops: DataFrame) -> DataFrame:
    """Rejected data lines of counted deliveries, as stored, with the first failing check."""
    lines = classify_lines(drops)
    return (lines.where(F.col("loaded") & F.col("reason").isNotNull())
            .select("drop_file", "received_at", "line_no", "line", "reason"))


def _repaired_texts() -> dict[str, Column]:
    """Field texts with the faults mended that have only one sensible reading."""
    texts = {name: F.trim(text) for name, text in _texts().items()} | {"product_name": _texts()["product_name"]}
    mends = {
        "store_id": (r"\AS([0-9]+)\z", "$1"),  # S1042
        "units": (r"\A(-?[0-9]+)\.0+\z", "$1"),  # 3.0
        "price": (r"\A([0-9]+),([0-9]{2})\z", "$1.$2"),  # 2,89
        "sold_at": (r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z", "$3-$2-$1 $4:00"),  # 31/12/2026 18:05
    }
    return texts | {name: F.regexp_replace(texts[name], *mend) for name, mend in mends.items()}


def repair_lines(drops: DataFrame) -> DataFrame:
    """Every rejected line of a counted delivery, read again after mending its fields.

    ``reason`` is null where the line is good now, else the first check that
    the line fails as stored. Lines with a wrong number of fields are not mended.
    """
    stored, mended = _texts(), _texts("mended")
    changed = [F.when(~mended[name].eqNullSafe(stored[name]), F.lit(name)) for name in LOADED_COLUMNS]
    fault = _first_fault(stored)
    is_good = (fault != "field_count") & _first_fault(mended).isNull()
    return (_split_lines(drops).where(F.col("loaded") & fault.isNotNull())
            .select("*", _once({f"{name}_mended": text for name, text in _repaired_texts().items()}))
            .select("drop_file", "received_at", "line_no", "line", *_typed(mended), F.array_compact(F.array(*changed)).alias("repaired_columns"),
                    F.when(~is_good, fault).alias("reason")))


def drop_file_audit(drops: DataFrame) -> DataFrame:
    """One row per delivery: header, loaded or skipped, and line counts."""
    counts = classify_lines(drops).groupBy("drop_file", "received_at").agg(
        F.count(F.lit(1)).cast("int").alias("n_data"),
        F.count(F.when(F.col("reason").isNull(), 1)).cast("int").alias("n_good"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).cast("int").alias("n_bad"))
    meta = deliveries(drops)
    return (meta.join(counts, ["drop_file", "received_at"], "left")
            .select("drop_file", "received_at", "header", "loaded", "n_lines",
                    F.coalesce("n_data", F.lit(0)).alias("n_data"),
                    F.coalesce("n_good", F.lit(0)).alias("n_good"),
                    F.coalesce("n_bad", F.lit(0)).alias("n_bad"), "has_crlf"))
