"""Where the test tables lie, and the same tables in DuckDB."""

from __future__ import annotations

import os

TABLES = [
    "tickets",
    "ticket_details",
    "ratings",
    "contacts",
    "agents",
    "product_sales",
    "kpi_history",
    "sentiment_examples",
    "status_changes",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str):
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con
