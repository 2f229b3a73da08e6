"""Age bands: ten-year, half-open bands with the last one closed at 70."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_EDGES = (10, 20, 30, 40, 50, 60, 70)


def _label(lo: int, hi: int, last: bool, style: str) -> str:
    if style == "interval":
        return f"[{lo},{hi}]" if last else f"[{lo},{hi})"
    if style == "underscore":
        return f"{lo}_{hi}"
    raise ValueError(f"unknown band style {style!r}")


def age_band(age: Column | str, edges=DEFAULT_EDGES, style: str = "interval") -> Column:
    """Label of the band holding ``age``; ``""`` for null or out-of-range ages.

    Bands are ``[e0,e1)``, ``[e1,e2)`` ... and the last ``[e(n-1),en]`` is
    closed. ``style="underscore"`` gives labels such as ``10_20`` instead.
    """
    age = F.col(age) if isinstance(age, str) else age
    edges = list(edges)
    if len(edges) < 2 or edges != sorted(edges):
        raise ValueError("edges must be at least two ascending values")
    expr = None
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        last = i == len(edges) - 2
        cond = (age >= lo) & ((age <= hi) if last else (age < hi))
        label = F.lit(_label(lo, hi, last, style))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(""))


def clean_gender(gender: Column | str) -> Column:
    """Trimmed, lower-cased gender text (null stays null)."""
    gender = F.col(gender) if isinstance(gender, str) else gender
    return F.lower(F.trim(gender))
