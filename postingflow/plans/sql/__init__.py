"""Reference SQL (DuckDB dialect) for reports whose result SQL can state.

Each ``<report>.sql`` file is a query body over the stored tables
(registered as views under their names) and the shared derivations in
``_common.sql`` (``postings``, ``salaried``, ``keyed``). The tests run them
in DuckDB and compare with the Spark reports.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def common_ctes() -> str:
    return (_HERE / "_common.sql").read_text()


def reference_sql(name: str) -> str:
    """The full DuckDB query computing report ``name``."""
    body = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {common_ctes().strip()}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
