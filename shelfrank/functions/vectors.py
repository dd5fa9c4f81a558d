"""Arithmetic on vector columns, represented as arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product, which equals the cosine similarity when each vector is unit length or zero."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def length(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length, leaving zero vectors unchanged."""
    norms = F.array_repeat(length(vector), F.size(vector))
    return F.zip_with(
        vector, norms, lambda x, norm: F.coalesce(F.try_divide(x, norm), F.lit(0.0))
    )


def add_scaled(vector: Column, other: Column, factor: Column | float) -> Column:
    """Compute ``vector + factor * other`` element-wise."""
    return F.zip_with(vector, other, lambda x, y: x + factor * y)


def vector_sum(vector_col: str, dimensions: int, weight: str = "1") -> Column:
    """Sum vectors element-wise across rows, optionally weighted by a column, with partial aggregation before the shuffle."""
    sums = (f"sum(double({vector_col}[{i}]) * {weight})" for i in range(dimensions))
    return F.expr(f"array({', '.join(sums)})")
