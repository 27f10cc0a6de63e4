"""SQL statements of query results, one .sql file per query, named for what it computes.

Each runs in DuckDB over views named after the Parquet tables (txn_docs, wh_stores, ...) and
returns what the Spark query of the same name returns. Tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
