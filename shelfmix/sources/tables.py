"""Table readers and the transactions schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_COLUMNS = ("store_id", "product_id", "product_name", "units", "price", "sold_at")
REQUIRED_SALES_COLUMNS = ("store_id", "product_id", "product_name", "units")

SALES_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("sold_at", T.TimestampType()),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales_profile", T.DoubleType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, columns=REQUIRED_SALES_COLUMNS, numeric: bool = True) -> DataFrame:
    """Fail early, with the missing names, instead of deep inside a plan."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    if numeric and "units" in columns and not isinstance(df.schema["units"].dataType, T.NumericType):
        raise ValueError("column 'units' must be numeric")
    return df


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions table ``unit_sales``."""
    return require_columns(read_table(spark, data_dir, "unit_sales"))


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Tab-separated transactions with a header line.

    Without a schema the types are inferred (an extra pass over the file).
    With one, ``enforceSchema=False`` makes the header names bind and a file
    whose column order differs from the schema fails instead of silently
    swapping columns.
    """
    reader = spark.read.option("sep", "\t").option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    return require_columns(reader.csv(path))


NULL_FIELD = "\\N"
_TSV = {"sep": "\t", "header": True, "quote": "", "escape": "", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _escaped(text: Column) -> Column:
    r"""Text in one line and field: backslash, tab, line feed and carriage return as \\, \t, \n and \r."""
    for raw, letter in (("\\", "\\"), ("\t", "t"), ("\n", "n"), ("\r", "r")):
        text = F.replace(text, F.lit(raw), F.lit("\\" + letter))
    return text


def _unescaped(text: Column) -> Column:
    """The text before ``_escaped``; pairs of backslashes are taken out first, so that the rest can't be misread."""
    def plain(part: Column) -> Column:
        for raw, letter in (("\t", "t"), ("\n", "n"), ("\r", "r")):
            part = F.replace(part, F.lit("\\" + letter), F.lit(raw))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), plain), "\\")


def write_sales_tsv(sales: DataFrame, path: str) -> None:
    """Transactions as tab-separated text, a header in each file and one line per row.

    A null is written as \\N, so an empty name stays apart from it; times carry
    their offset. Line breaks in names are escaped, so files can be split.
    """
    text = {"product_name": _escaped(F.col("product_name")), "sold_at": F.date_format("sold_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")}
    fields = [F.coalesce(text.get(c, F.col(c)).cast("string"), F.lit(NULL_FIELD)).alias(c) for c in SALES_COLUMNS]
    sales.select(*fields).write.options(**_TSV).csv(path)


def read_sales_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Transactions from ``write_sales_tsv``, with columns bound by the header's names."""
    raw = require_columns(spark.read.options(**_TSV).csv(path), SALES_COLUMNS, numeric=False)
    columns = []
    for field in SALES_SCHEMA.fields:
        value = F.when(F.coalesce(F.col(field.name), F.lit("")) != NULL_FIELD, F.coalesce(field.name, F.lit("")))
        columns.append((_unescaped(value) if field.name == "product_name" else value.cast(field.dataType)).alias(field.name))
    return raw.select(*columns)
