"""The tab-separated transactions reader."""

import tempfile

import pytest

from shelfmix.sources.tables import SALES_SCHEMA, scan_tsv

# Made-up transactions for the test.
TSV = "store_id\tproduct_id\tproduct_name\tunits\tprice\tsold_at\n" \
      "1\t10\tcoffee-large\t2\t1.5\t2026-01-01 10:00:00\n" \
      "1\t11\ttea\t-1\t0.9\t2026-01-01 11:00:00\n"
SWAPPED = "product_id\tstore_id\tproduct_name\tunits\tprice\tsold_at\n" \
          "10\t1\tcoffee-large\t2\t1.5\t2026-01-01 10:00:00\n"


def _write(text):
    folder = tempfile.mkdtemp(prefix="shelfmix-tsv-")
    with open(f"{folder}/sales.tsv", "w") as fh:
        fh.write(text)
    return f"{folder}/sales.tsv"


def test_inferred_and_explicit_schema(spark):
    path = _write(TSV)
    inferred = scan_tsv(spark, path)
    assert inferred.columns == ["store_id", "product_id", "product_name", "units", "price", "sold_at"]
    rows = scan_tsv(spark, path, SALES_SCHEMA).collect()
    assert [(r.store_id, r.product_name, r.units) for r in rows] == [(1, "coffee-large", 2), (1, "tea", -1)]


def test_header_must_match_an_explicit_schema(spark):
    with pytest.raises(Exception):
        scan_tsv(spark, _write(SWAPPED), SALES_SCHEMA).collect()
