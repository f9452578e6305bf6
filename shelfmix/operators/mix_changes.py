"""Phases of steady product mix, and the weeks in which a store's mix changed for good."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmix.functions import share_of, utc_week_start
from shelfmix.operators.profile import link_products
from shelfmix.operators.selection import valid_sales

#: Errors this close, as a part of the whole, count as equal apart from rounding.
TIE = 1e-10


def _week_products(group: pa.Table) -> pa.Table:
    """The inner product of every two weeks' units over this part of a store's products."""
    weeks, week = np.unique(group["week"].to_numpy(), return_inverse=True)
    _, product = np.unique(group["part_key"].to_numpy(), return_inverse=True)
    units = np.zeros((product.max() + 1, len(weeks)))
    units[product, week] = group["units"].to_numpy()
    dots = units.T @ units
    a, b = np.nonzero(np.triu(dots))
    return pa.table({"store_id": pa.array(np.full(len(a), group["store_id"][0].as_py())), "a": pa.array(weeks[a]), "b": pa.array(weeks[b]), "dot": pa.array(dots[a, b])})


def divide(units: np.ndarray, dots: np.ndarray, least: int, penalty: float) -> list[int]:
    """First weeks of the phases with the smallest total error.

    ``dots`` has the inner products of the weeks' units by product. The error
    of a phase is the spread of its weeks' shares around the pooled ones,
    weighted by units; every further phase costs ``penalty`` times the error of
    a single one. Ties go to fewer phases, then to earlier changes.
    """
    n = len(units)
    area = np.zeros((n + 1, n + 1))
    area[1:, 1:] = dots.cumsum(0).cumsum(1)
    corner = np.diag(area)
    own, total = np.r_[0, np.cumsum(np.diag(dots) / units)], np.r_[0, np.cumsum(units)]
    # Error of the weeks from i up to, not including, j.
    pooled = (corner[None, :] - area - area.T + corner[:, None]) / np.maximum(total[None, :] - total[:, None], 1)
    error = np.maximum(own[None, :] - own[:, None] - pooled, 0)
    close = TIE * own[-1]
    best, phases = error[:, n].copy(), [np.full(n + 1, n)]
    found, starts = best[0], [0]
    for k in range(2, n // least + 1):
        following, best, ends = best, np.full(n + 1, np.inf), np.full(n + 1, n)
        for i in range(n - k * least + 1):
            cost = error[i, i + least : n - (k - 1) * least + 1] + following[i + least : n - (k - 1) * least + 1]
            ends[i] = i + least + np.flatnonzero(cost <= cost.min() + close)[0]
            best[i] = cost.min()
        phases.append(ends)
        if best[0] + (k - 1) * penalty * error[0, n] < found - close:
            found, starts = best[0] + (k - 1) * penalty * error[0, n], [0]
            for part in phases[:0:-1]:
                starts.append(int(part[starts[-1]]))
    return starts


def mix_change_points(sales: DataFrame, final_ids: DataFrame, least_weeks: int = 4, penalty: float = 0.05, parts: int = 16) -> DataFrame:
    """Divide each store's weeks into phases of steady product mix.

    The best division needs only the inner products of the store's weeks. They
    are summed over parts of its products, so no task holds a store's whole
    assortment; a second step per store sees one small matrix. ``mix_shift``
    is the total difference of product shares from the phase before.
    """
    dated = valid_sales(sales).where("sold_at IS NOT NULL").groupBy("store_id", "product_id", utc_week_start(F.col("sold_at")).alias("week")).agg(F.sum("units").alias("units"))
    weekly = link_products(dated, final_ids).groupBy("store_id", "product_id", "week").agg(F.sum("units").alias("units")).where("units > 0")
    keyed = weekly.select("store_id", F.unix_date("week").alias("week"), F.xxhash64("product_id").alias("part_key"), F.col("units").cast("double").alias("units"))
    dots = (keyed.groupBy("store_id", F.pmod("part_key", F.lit(parts)).alias("part")).applyInArrow(_week_products, "store_id long, a int, b int, dot double")
            .groupBy("store_id", "a", "b").agg(F.sum("dot").alias("dot"), F.lit(None).cast("double").alias("units")))
    totals = keyed.groupBy("store_id", F.col("week").alias("a")).agg(F.sum("units").alias("units")).withColumns({"b": F.lit(None).cast("int"), "dot": F.lit(None).cast("double")})

    def find(group: pa.Table) -> pa.Table:
        a, b, dot, units = (group[c].to_numpy() for c in ("a", "b", "dot", "units"))
        is_total = ~np.isnan(units)
        order = np.argsort(a[is_total])
        weeks = a[is_total][order]
        matrix = np.zeros((len(weeks), len(weeks)))
        i, j = np.searchsorted(weeks, a[~is_total]), np.searchsorted(weeks, b[~is_total].astype(np.int64))
        matrix[i, j] = matrix[j, i] = dot[~is_total]
        starts = divide(units[is_total][order], matrix, least_weeks, penalty)
        phase = np.searchsorted(starts, np.arange(len(weeks)), "right")
        return pa.table({"store_id": pa.array(np.full(len(weeks), group["store_id"][0].as_py())), "week": pa.array(weeks.astype(np.int32)), "phase": pa.array(phase.astype(np.int32))})

    phased = dots.unionByName(totals).groupBy("store_id").applyInArrow(find, "store_id long, week int, phase int").withColumn("week", F.date_from_unix_date("week"))
    pooled = weekly.join(phased, ["store_id", "week"]).groupBy("store_id", "phase", "product_id").agg(F.sum("units").alias("units"))
    share = share_of(F.col("units"), F.sum("units").over(Window.partitionBy("store_id", "phase")))
    # Each phase's shares count for it, and against the next one.
    signed = pooled.withColumn("share", share).select("store_id", "product_id", F.explode(F.array(
        F.struct("phase", "share"), F.struct((F.col("phase") + 1).alias("phase"), (-F.col("share")).alias("share")))).alias("x"))
    shift = (signed.groupBy("store_id", "x.phase", "product_id").agg(F.abs(F.sum("x.share")).alias("change"))
             .groupBy("store_id", "phase").agg(F.sum("change").alias("mix_shift")))
    phases = phased.groupBy("store_id", "phase").agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"), F.count("week").cast("int").alias("n_weeks"))
    sold = pooled.groupBy("store_id", "phase").agg(F.sum("units").alias("units"))
    return phases.join(sold, ["store_id", "phase"]).join(shift, ["store_id", "phase"]).select(
        "store_id", "phase", "first_week", "last_week", "n_weeks", "units", F.when(F.col("phase") > 1, F.col("mix_shift")).alias("mix_shift"))
