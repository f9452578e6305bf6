"""Parsing landed TSV lines: header binding, line classes, reasons and repeated deliveries."""

import datetime as dt

from shelfmix.sources import drops

T1 = dt.datetime(2026, 3, 2, 4, 0, 0)
T2 = dt.datetime(2026, 3, 3, 4, 0, 0)
HEADER = "store_id\tproduct_id\tproduct_name\tunits\tprice\tsold_at"

# Made-up export lines, deliberately dirty.
FILE_A = [
    "﻿" + HEADER + "\r",
    "1\t1234567\tcoffee-large\t2\t1.50\t2026-03-01 10:00:00\r",
    "\r",
    "2\t7654321\t\t\t\t\r",
    "S1042\t1\tx\t1\t1\t2026-03-01 10:00:00\r",
    "3\t1\tx\t3.0\t1\t2026-03-01 10:00:00\r",
    "3\t1\tx\t1\t1,5\t2026-03-01 10:00:00\r",
    "3\t1\tx\t1\t1\t01/03/2026 10:00\r",
    "3\t1\tx\t-4\t2\t2026-03-01T10:00:00Z\r",
    "3\t1\tonly five fields\t1\t2\r",
    "# end of export\r",
]
FILE_B = [
    "product_name\tunits\tstore_id\ttill_no\tproduct_id\tsold_at",
    "tea\t5\t9\t77\t42\t2026-03-01T23:59:59Z",
    "",
    "x\t1\t99999999999999999999\t1\t1\t",
]


def _lines(spark):
    rows = [("a.tsv", T1, i + 1, line) for i, line in enumerate(FILE_A)]
    rows += [("a.tsv", T2, i + 1, line) for i, line in enumerate(FILE_A)]
    rows += [("b.tsv", T1, i + 1, line) for i, line in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "drop_file string, received_at timestamp, line_no int, line string")


def test_good_rows_bind_columns_by_name(spark):
    got = sorted(map(tuple, drops.ingest_sales_drops(_lines(spark)).collect()), key=str)
    assert got == sorted([
        ("a.tsv", 2, 1, 1234567, "coffee-large", 2, 1.5, dt.datetime(2026, 3, 1, 10, 0, 0)),
        ("a.tsv", 4, 2, 7654321, None, None, None, None),
        ("a.tsv", 9, 3, 1, "x", -4, 2.0, dt.datetime(2026, 3, 1, 10, 0, 0)),
        ("b.tsv", 2, 9, 42, "tea", 5, None, dt.datetime(2026, 3, 1, 23, 59, 59)),
    ], key=str)


def test_bad_lines_carry_the_first_failing_check(spark):
    got = {(r.drop_file, r.line_no): (r.reason, r.line) for r in drops.quarantine_drop_lines(_lines(spark)).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        ("a.tsv", 5): "store_id", ("a.tsv", 6): "units", ("a.tsv", 7): "price", ("a.tsv", 8): "sold_at",
        ("a.tsv", 10): "field_count", ("b.tsv", 4): "store_id"}
    assert got[("a.tsv", 5)][1].endswith("\r")


def test_audit_counts_and_repeated_delivery(spark):
    audit = {(r.drop_file, r.received_at): r for r in drops.drop_file_audit(_lines(spark)).collect()}
    first, repeat, other = audit[("a.tsv", T1)], audit[("a.tsv", T2)], audit[("b.tsv", T1)]
    assert first.loaded and not repeat.loaded and other.loaded
    assert first.header == HEADER.split("\t") and other.header[3] == "till_no"
    assert (first.n_lines, first.n_data, first.n_good, first.n_bad, first.has_crlf) == (11, 8, 3, 5, True)
    assert (repeat.n_good, repeat.n_bad) == (3, 5)
    assert (other.n_lines, other.n_data, other.n_good, other.n_bad, other.has_crlf) == (4, 2, 1, 1, False)
