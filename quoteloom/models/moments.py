"""Small linear regressions, solved in closed form per group from aggregated sums of products."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F

Matrix = Sequence[Sequence[Column]]

# Regressors are collinear if their normalized Gram determinant is zero up to floating-point error.
COLLINEARITY_TOLERANCE = 1e-12


class Moments:
    """The count, sums and sums of products of columns, which must be null in the same rows.

    The statistics are additive, so groups can be merged by summing them.
    """

    def __init__(self, *names: str) -> None:
        self.names = sorted(names)
        self._sql = {
            "observations": f"count({names[0]})",
            **{f"sum_{name}": f"sum({name})" for name in self.names},
            **{
                f"sum_{a}_{b}": f"sum({a} * {b})"
                for a, b in combinations_with_replacement(self.names, 2)
            },
        }

    @property
    def columns(self) -> list[str]:
        return list(self._sql)

    def aggregates(self) -> list[Column]:
        return [F.expr(f"{sql} AS {name}") for name, sql in self._sql.items()]

    def mean(self, name: str) -> Column:
        return F.expr(f"try_divide(sum_{name}, observations)")

    def raw(self, a: str, b: str) -> Column:
        return F.col(f"sum_{min(a, b)}_{max(a, b)}")

    def centred(self, a: str, b: str) -> Column:
        return F.expr(
            f"sum_{min(a, b)}_{max(a, b)} - try_divide(sum_{a} * sum_{b}, observations)"
        )


def determinant(matrix: Matrix) -> Column:
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    total = first_row[0] * determinant([row[1:] for row in other_rows])
    for j in range(1, len(first_row)):
        term = first_row[j] * determinant(
            [[*row[:j], *row[j + 1 :]] for row in other_rows]
        )
        total = total - term if j % 2 else total + term
    return total


def solve(matrix: Matrix, rhs: Sequence[Column]) -> list[Column]:
    """Solve for two or three unknowns by Cramer's rule. Return nulls if the matrix is singular."""
    det = determinant(matrix)
    rows = list(zip(matrix, rhs, strict=True))
    return [
        F.try_divide(
            determinant([[*row[:j], value, *row[j + 1 :]] for row, value in rows]), det
        )
        for j in range(len(matrix))
    ]


def is_independent(gram: Matrix, squared_norms: Sequence[Column]) -> Column:
    """Check linear independence from the regressors' Gram matrix and uncentred squared norms."""
    threshold = F.lit(COLLINEARITY_TOLERANCE)
    for squared_norm in squared_norms:
        threshold = threshold * squared_norm
    return determinant(gram) > threshold
