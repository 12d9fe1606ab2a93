"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<name>.sql`` in ``reference/`` selects from CTEs in ``ledger_reference.sql``,
which types the raw tables and spells out every detector over dense vendor-by-day
and vendor-by-period grids. The grids make the SQL a slow but independent
statement of the rules the Spark plans implement sparsely; tests compare the two.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "ledger_reference.sql"


def _read(name: str) -> str:
    return resources.files("ledgerlens.plans").joinpath("reference", name).read_text(encoding="utf-8")


def names() -> list[str]:
    folder = resources.files("ledgerlens.plans").joinpath("reference")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != _PRELUDE)


def reference_sql(name: str) -> str:
    """A complete DuckDB query for report ``name`` over views invoice and line_item."""
    return f"WITH\n{_read(_PRELUDE)}\nSELECT * FROM (\n{_read(name + '.sql')}\n)"
