"""Double-precision vector arithmetic on fixed-length array columns.

Expressions are unrolled because `zip_with` and `aggregate` are interpreted and would break
whole-stage code generation wherever they appear.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def component_exprs(vector: str, rank: int) -> list[str]:
    """Return a SQL expression for each component of the array column named `vector`."""
    return [f"double({vector}[{dim}])" for dim in range(rank)]


def array_of(exprs: Iterable[str]) -> Column:
    """Build an `array<double>` column from SQL expressions."""
    return F.expr(f"CAST(array({', '.join(exprs)}) AS array<double>)")


def dot(left: str, right: str, rank: int) -> Column:
    return _sum_terms(
        f"{a} * {b}"
        for a, b in zip(component_exprs(left, rank), component_exprs(right, rank))
    )


def squared_norm(vector: str, rank: int) -> Column:
    return dot(vector, vector, rank)


def squared_distance(left: str, right: str, rank: int) -> Column:
    pairs = zip(component_exprs(left, rank), component_exprs(right, rank))
    return _sum_terms(f"({a} - {b}) * ({a} - {b})" for a, b in pairs)


def divide_vector(vector: str, divisor: str, rank: int) -> Column:
    return array_of(f"{term} / {divisor}" for term in component_exprs(vector, rank))


def mean_vector(vector: str, rank: int) -> Column:
    """Aggregate function: return the element-wise mean of the vectors in a group."""
    return array_of(f"avg({term})" for term in component_exprs(vector, rank))


def sum_of_vectors(vector: str, rank: int, weight: str) -> Column:
    """Aggregate function: return the weighted sum of the vectors in a group."""
    return array_of(f"sum({weight} * {term})" for term in component_exprs(vector, rank))


def sum_of_outer_products(vector: str, rank: int, weight: str = "1") -> Column:
    """Aggregate function: return the row-major upper triangle of the weighted sum of y * y^T."""
    terms = component_exprs(vector, rank)
    return array_of(
        f"sum({weight} * {terms[i]} * {terms[j]})"
        for i, j in upper_triangle_indices(rank)
    )


def upper_triangle_indices(rank: int) -> list[tuple[int, int]]:
    """Return the (row, column) indices of an upper triangle in row-major order."""
    return [(i, j) for i in range(rank) for j in range(i, rank)]


def _sum_terms(terms: Iterable[str]) -> Column:
    return F.expr(" + ".join(["0D", *terms]))
