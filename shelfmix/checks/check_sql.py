"""Load the DuckDB SQL files that state what a job returns.

Each ``<job>.sql`` file sits in the package folder of the job's code and runs
over views named like the input tables (unit_sales, product_catalog, ...).
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("shelfmix.operators", "shelfmix.plans", "shelfmix.sources", "shelfmix.streaming")


def all_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for package in SQL_PACKAGES:
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text()
    return out


def sql_for(name: str) -> str:
    return all_sql()[name]
