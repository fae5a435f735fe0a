"""Single-pass ordinary least squares on a few 32-bit integer columns, using exact arithmetic."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def fit_linear(train_df: DataFrame, features: Sequence[str], target: str) -> Column:
    """Regress ``target`` on ``features`` with an intercept, and return the prediction expression.

    Spark aggregates the normal equations in exact decimals, and only those few sums are collected.
    Solving them exactly keeps the fit stable when features are nearly or perfectly collinear, as
    counts of the same patients are. If ``train_df`` is empty, the expression is null.
    """
    terms = [lit(1), *map(col, features)]
    columns = [*terms, col(target)]
    # The moment matrix is symmetric, so only its upper triangle is aggregated.
    upper_indices = np.triu_indices(len(columns))
    products = (
        columns[i].cast("bigint") * columns[j]
        for i, j in zip(*upper_indices, strict=True)
    )
    sums = train_df.agg(
        *(F.sum(product.cast("decimal(28,0)")) for product in products)
    ).first()
    if sums[0] is None:
        return lit(None).cast("double")
    moments = np.empty((len(columns), len(columns)), dtype=object)
    moments[upper_indices] = moments.T[upper_indices] = [
        Fraction(value) for value in sums
    ]
    weights = _solve_normal_equations(moments[:-1])
    return sum(
        term * float(weight) for term, weight in zip(terms, weights, strict=True)
    )


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    """Solve by Gauss-Jordan elimination. Linearly dependent terms get a zero row and weight 0."""
    for i in range(len(equations)):
        if equations[i, i]:
            pivot_row = equations[i] / equations[i, i]
            equations = equations - np.outer(equations[:, i], pivot_row)
            equations[i] = pivot_row
    return equations[:, -1]
