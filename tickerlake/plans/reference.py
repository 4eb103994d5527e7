"""Reference SQL (DuckDB dialect) for the queries that can be stated in SQL.

Each ``<name>.sql`` file beside this module states what the query of that name
returns, over views named after the feed tables. A file may embed another
with ``${other_name}``; ``reference_sql`` expands these. Tests run the SQL in
DuckDB and compare with the Spark result.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def expand_sql(text: str) -> str:
    """Replace every ``${name}`` in ``text`` by the expanded SQL of ``name``."""
    return _PLACEHOLDER.sub(lambda m: f"(\n{reference_sql(m.group(1))}\n)", text)


def reference_sql(name: str) -> str:
    """The expanded reference SQL of a query."""
    return expand_sql((_HERE / f"{name}.sql").read_text())


def available() -> list[str]:
    """Names of the queries that have reference SQL (``_name.sql`` files are
    shared building blocks, not queries)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
