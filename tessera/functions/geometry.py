"""Distance expressions over coordinate columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(a: Sequence[Column], b: Sequence) -> Column:
    """Sum of squared coordinate differences (no square root), added left to right."""
    total = None
    for p, q in zip(a, b):
        diff = p - (q if isinstance(q, Column) else F.lit(q))
        term = diff * diff
        total = term if total is None else total + term
    return total


def distance(a: Sequence[Column], b: Sequence) -> Column:
    """Euclidean distance."""
    return F.sqrt(squared_distance(a, b))


def sql_number(v) -> str:
    """An exact SQL literal: ``123L`` for integers, shortest round-trip ``0.25D`` for floats."""
    if isinstance(v, int) and not isinstance(v, bool):
        return f"{v}L"
    return f"{float(v)!r}D"


def nearest_centroid(coords: Sequence[str], centroids: Sequence[Sequence]) -> Column:
    """``struct(dist, cluster_id)`` of the nearest centroid; ties go to the lowest id.

    ``coords`` are SQL expressions (column names, ``features[0]``, ...).  The k squared
    distances are unrolled into one ``least`` over ``named_struct(dist, id)``, which orders by
    distance, then id, and stays inside generated code.  The expression is built as one SQL
    text, so a large k costs one parse instead of thousands of client calls.
    """
    if not centroids:
        raise ValueError("at least one centroid is needed")
    terms = []
    for i, c in enumerate(centroids):
        parts = [f"(({x}) - {sql_number(v)}) * (({x}) - {sql_number(v)})" for x, v in zip(coords, c)]
        terms.append(f"named_struct('dist', {' + '.join(parts)}, 'cluster_id', {i})")
    return F.expr(terms[0] if len(terms) == 1 else f"least({', '.join(terms)})")
