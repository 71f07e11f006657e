"""Reference SQL for result tables, as DuckDB queries over the input tables.

Each ``<table>.sql`` file states in plain SQL what one result table
contains, with the input tables available as views under their own names.
The test suite runs them on DuckDB and compares with the Spark jobs.

Files starting with ``_`` hold shared common-table-expression fragments.  A
file refers to a fragment, or to another table's query, by writing its name
in double braces (``{{search_ads}}``); the text is put in its place.
"""

from __future__ import annotations

import re
from importlib import resources

_REF = re.compile(r"\{\{(\w+)\}\}")


def _sources() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out


def _expand(text: str, sources: dict[str, str], seen: tuple[str, ...]) -> str:
    def put(m: re.Match) -> str:
        name = m.group(1)
        key = f"_{name}" if f"_{name}" in sources else name
        if key in seen:
            raise ValueError(f"reference SQL refers to itself: {' -> '.join(seen + (key,))}")
        return _expand(sources[key], sources, seen + (key,))
    return _REF.sub(put, text)


def oracle_queries() -> dict[str, str]:
    """All reference queries, keyed by result-table name."""
    sources = _sources()
    return {name: _expand(text, sources, (name,))
            for name, text in sorted(sources.items()) if not name.startswith("_")}
