"""Reference SQL, for DuckDB, stating what the named queries return.

Each ``<name>.sql`` file in the ``sql`` folder beside this module reads
the tables as views under their own names and uses a plain inequality
join where a link is needed, so it is independent of the cell-bucketed
plan it checks. Tests compare the Spark queries with it.

Shared steps are kept once, in files whose names start with ``_``, and
placed where a query names them:

* ``{clean_links}``: clean trips of ``taxi_trips`` and their default links;
* ``{csv_classified}``: every body line of ``trip_csv_lines`` parsed and classified;
* ``{clean_links_csv}``: both of the above, the links built from the loaded CSV rows;
* ``{feed_links}``: the trip feed's rows with their status and the links among loaded ones.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as handle:
        return handle.read().strip()


def reference_sql(name: str) -> str | None:
    """The reference SQL text for query ``name``, or None when there is none."""
    if not os.path.exists(os.path.join(_SQL_DIR, f"{name}.sql")):
        return None
    return filled(_read(f"{name}.sql"))


def filled(text: str) -> str:
    """``text`` with the shared steps it names."""
    if "{clean_links_csv}" in text:
        loaded = "csv_loaded AS (SELECT * FROM csv_classified WHERE kind = 'loaded'),\n"
        links = _read("_clean_links.sql").replace("FROM taxi_trips", "FROM csv_loaded")
        text = text.replace("{clean_links_csv}", _read("_csv_classified.sql") + ",\n" + loaded + links)
    if "{clean_links}" in text:
        text = text.replace("{clean_links}", _read("_clean_links.sql"))
    if "{feed_links}" in text:
        text = text.replace("{feed_links}", _read("_feed_links.sql"))
    if "{csv_classified}" in text:
        text = text.replace("{csv_classified}", _read("_csv_classified.sql"))
    return text


def available() -> list[str]:
    """Names of the queries with reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
