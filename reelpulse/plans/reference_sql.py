"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``sql/<report>.sql`` file is either a ``SELECT`` or further common table
expressions followed by a ``SELECT``; it may use the shared definitions of
``sql/_base.sql`` (decoded, videos, topics, enriched, readable and the daily
and per-device tables). ``@<report>`` stands for the statement of another
report, and ``sql/_<report>.sql`` holds definitions that go before the shared ones. The tests run these statements in DuckDB over the same
Parquet tables, registered as views under their names, and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _body(name: str) -> str:
    text = _strip_comments((SQL_DIR / f"{name}.sql").read_text()).strip()
    return re.sub(r"@(\w+)", lambda other: _with(_body(other[1])), text)


def _with(body: str, *before: str) -> str:
    """``body`` as a statement with the definitions ``before`` it."""
    if body.upper().startswith("SELECT"):
        return f"WITH {',\n'.join(before)}\n{body}" if before else body
    return "WITH " + ",\n".join([*before, body])


def reference_sql(name: str) -> str:
    """The full statement for report ``name``."""
    first = [_body(f"_{name}")] if (SQL_DIR / f"_{name}.sql").exists() else []
    return _with(_body(name), *first, _body("_base"))


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_sql_names()}
