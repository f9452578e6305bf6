"""Hourly store units from the transaction stream, run to completion on a finite table.

In append mode a window is emitted only once the watermark passes its end, so
a finite input leaves its last 45 days of windows in state. To get the final
answer from a table that has ended, the stream reads the table in stored order,
so that only rows that are late in that order can be dropped, and then, from
a folder of its own, one end-of-input row derived from it: no store, no units, sold_at just
past the table's latest sale plus the watermark delay. That row counts
nowhere (it fails the validity filter) but moves the watermark past every
window, which the job then emits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmix.session import work_dir
from shelfmix.sources.tables import SALES_COLUMNS, table_path
from shelfmix.streaming import jobs as streams
from shelfmix.streaming.sources import stream_in_stored_order, stream_parquet


def windowed_store_units_stream(spark: SparkSession, data_dir: str, files_per_step: int = 1000) -> DataFrame:
    root = work_dir(spark, "windowed_store_units_stream")
    path, end, out, checkpoint = table_path(data_dir, "unit_sales"), f"{root}/end", f"{root}/hourly", f"{root}/checkpoint"
    sales = spark.read.parquet(path).select(*SALES_COLUMNS)
    last = sales.agg(F.max("sold_at")).first()[0] or dt.datetime(1970, 1, 1)
    marker = spark.createDataFrame([(last + dt.timedelta(days=46, hours=2),)], "sold_at timestamp").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "sold_at" else F.col("sold_at")
          for f in sales.schema.fields])

    def run(step: DataFrame) -> None:
        streams.windowed_store_units(step.unionByName(stream_parquet(spark, end, sales.schema)), out, checkpoint)

    marker.limit(0).write.parquet(end)  # a stream needs its folder to exist
    steps = stream_in_stored_order(spark, path, sales.schema, files_per_step)
    for step in steps:
        run(step)
    marker.write.mode("append").parquet(end)
    run(steps[-1])
    return spark.read.parquet(out)
