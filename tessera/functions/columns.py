"""Helpers that combine many columns into one expression.

Wide tables (hundreds of columns) are cheaper to plan from one SQL expression string than
from hundreds of separate ``Column`` objects, so the helpers here build SQL text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def balanced(op: Callable[[str, str], str], items: Sequence[str], empty: str) -> str:
    """Combine SQL expressions with ``op`` as a balanced tree.

    A left fold over hundreds of columns builds an expression tree as deep as the column
    count, which overflows the JVM stack during analysis; a balanced tree is log2(n) deep.
    """
    parts = list(items)
    if not parts:
        return empty
    while len(parts) > 1:
        parts = [op(parts[i], parts[i + 1]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]


def sum_sql(columns: Sequence[str]) -> str:
    return balanced(lambda a, b: f"({a} + {b})", [quote(c) for c in columns], "CAST(0 AS DOUBLE)")


def all_not_null_sql(columns: Sequence[str]) -> str:
    return balanced(lambda a, b: f"({a} AND {b})", [f"{quote(c)} IS NOT NULL" for c in columns], "TRUE")
