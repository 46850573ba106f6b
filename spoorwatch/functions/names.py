"""Quote column names for use in SQL expressions.

Operators build their expressions as SQL strings because streaming rules are replanned for every
micro-batch. A SQL expression takes one JVM call, whereas a tree of Columns takes hundreds.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def join_identifiers(names: Iterable[str]) -> str:
    """Return the names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))
