"""Point geometry as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean(xs: Sequence[Column], center: Sequence[float]) -> Column:
    """Euclidean distance from coordinate columns to a fixed point."""
    total = None
    for x, c in zip(xs, center, strict=True):
        term = (x - F.lit(float(c))) * (x - F.lit(float(c)))
        total = term if total is None else total + term
    return F.sqrt(total)


def nearest_center(xs: Sequence[Column], centers: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct (distance, center_id) of the nearest centre; a tie goes to the lower id.

    Centres are literals in the expression, so assignment is a projection with
    no join and no shuffle.
    """
    options = [
        F.struct(euclidean(xs, coords).alias("distance"), F.lit(int(cid)).alias("center_id"))
        for cid, coords in sorted(centers, key=lambda c: c[0])
    ]
    if len(options) == 1:
        return options[0]
    return F.least(*options)


def euclidean_arrays(a: Column, b: Column) -> Column:
    """Euclidean distance between two equal-length numeric arrays, any dimension."""
    squares = F.zip_with(a, b, lambda u, v: (u - v) * (u - v))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, s: acc + s))
