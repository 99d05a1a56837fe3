"""Box geometry as Spark SQL expressions over structs with fields x1, y1, x2, y2.

Areas follow the plain formula (x2 - x1) * (y2 - y1) without clipping, so an
inverted box has a negative area, and the overlap of two boxes is clamped at
zero on each axis. These snippets are used inside higher-order functions
(``transform``, ``filter``, ``aggregate``), which keeps suppression and
matching in the JVM.
"""

from __future__ import annotations


def inter_sql(a: str, b: str) -> str:
    """Intersection area of boxes ``a`` and ``b``."""
    iw = f"greatest(0D, least({a}.x2, {b}.x2) - greatest({a}.x1, {b}.x1))"
    ih = f"greatest(0D, least({a}.y2, {b}.y2) - greatest({a}.y1, {b}.y1))"
    return f"({iw} * {ih})"


def union_sql(a: str, b: str) -> str:
    """Union area: both areas minus the intersection."""
    return (
        f"(({a}.x2 - {a}.x1) * ({a}.y2 - {a}.y1) + ({b}.x2 - {b}.x1) * ({b}.y2 - {b}.y1)"
        f" - {inter_sql(a, b)})"
    )


def iou_sql(a: str, b: str) -> str:
    """Intersection over union, 0 when the union is 0."""
    u = union_sql(a, b)
    return f"(CASE WHEN {u} = 0 THEN 0D ELSE {inter_sql(a, b)} / {u} END)"


def passes_sql(inter: str, union: str, threshold: str) -> str:
    """Exact threshold test in integer percent: 100 * intersection >= t * union."""
    return f"(100D * {inter} >= {threshold} * {union})"
