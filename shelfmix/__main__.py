"""Command line: compute and publish the sales profile of the given stores.

    python -m shelfmix --data DIR --out DIR [--test] [--tsv FILE] STORE [STORE ...]

Transactions are read from DIR/unit_sales.parquet, or from a tab-separated
file given with --tsv. Every STORE argument must be a store id (ASCII
digits, '007' is 7); the run is rejected when any is not, or when none of the
ids occurs in the transactions. Ids that do not occur are reported and
skipped. The profile is published as OUT/NAME.json plus OUT/<folder>/NAME.csv
for each BI folder (PowerBI and Tableau unless --bi-folder is given), with a
test_ prefix under --test; an empty profile writes nothing. Exit status: 0 when
published or empty, 2 when the request is rejected.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shelfmix.plans.publish import DEFAULT_NAME, publish_profile
from shelfmix.plans.requests import request_audit
from shelfmix.session import build_session
from shelfmix.sources.tables import read_sales, scan_tsv


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m shelfmix", description="Publish store sales profiles.")
    parser.add_argument("stores", nargs="*", help="store ids")
    parser.add_argument("--data", help="folder holding unit_sales.parquet")
    parser.add_argument("--tsv", help="tab-separated transactions file instead of --data")
    parser.add_argument("--out", required=True, help="folder receiving NAME.json and the BI folders")
    parser.add_argument("--name", default=DEFAULT_NAME, help="output name")
    parser.add_argument("--bi-folder", action="append", dest="bi_folders", help="BI folder under --out")
    parser.add_argument("--test", action="store_true", help="publish under test_ names")
    args = parser.parse_args(argv)
    if bool(args.data) == bool(args.tsv):
        parser.error("give exactly one of --data and --tsv")
    return args


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or build_session()
    sales = scan_tsv(spark, args.tsv) if args.tsv else read_sales(spark, args.data)
    request = spark.createDataFrame([(0, list(args.stores))], "request_id bigint, tokens array<string>")
    verdict = request_audit(request, sales).first()
    if verdict.unknown_ids:
        print(f"unknown store ids skipped: {', '.join(map(str, verdict.unknown_ids))}")
    if not verdict.accepted:
        print("request rejected: give store ids (digits only), at least one of which occurs in the data")
        return 2
    folders = [f"{args.out.rstrip('/')}/{f}" for f in (args.bi_folders or ["PowerBI", "Tableau"])]
    rows = publish_profile(sales, verdict.known_ids, args.out, folders, name=args.name, is_test=args.test)
    count = rows.count()
    print(f"published {count} rows for stores {', '.join(map(str, verdict.known_ids))}" if count
          else "no valid rows for the requested stores; nothing written")
    return 0


if __name__ == "__main__":
    sys.exit(main())
