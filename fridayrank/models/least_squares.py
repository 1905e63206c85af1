"""Per-group ordinary least squares (OLS) regression using map-side partial aggregation."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pandas_udf

from fridayrank.operators.joins import join_skewed


def add_fitted_values(
    df: DataFrame,
    target_col: str,
    features: Sequence[str],
    by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Regress ``target_col`` on integer-valued ``features`` per group and add the fitted values.

    The model includes an intercept. Features may be constant, duplicated or outnumber the rows.
    Each group is aggregated into its normal equations rather than collected. Scans ``df`` twice.
    """
    terms = [lit(1.0), *[col(name).cast("double") for name in features]]
    gram_entries = [F.sum(a * b) for a, b in combinations_with_replacement(terms, 2)]
    equations_df = df.groupBy(*by).agg(
        array(*gram_entries).alias("gram"),
        array(*[F.sum(term * col(target_col)) for term in terms]).alias("moments"),
    )

    @pandas_udf("array<double>")
    def solve(gram_triangles: pd.Series, moments: pd.Series) -> pd.Series:
        return pd.Series(map(_solve_normal_equations, gram_triangles, moments))

    coefficients_df = equations_df.select(
        *by, solve("gram", "moments").alias("_coefficients")
    )
    fitted = sum(term * col("_coefficients")[index] for index, term in enumerate(terms))
    return join_skewed(df, coefficients_df, list(by)).select(
        *df.columns, fitted.alias(output_col)
    )


def _solve_normal_equations(
    upper_triangle: np.ndarray, moments: np.ndarray
) -> np.ndarray:
    """Solve the normal equations by Gauss-Jordan elimination.

    Terms that are linearly dependent on earlier terms get a coefficient of 0. Integer sums and
    rational arithmetic are both exact, so detecting a zero pivot requires no tolerance.
    """
    n_terms = len(moments)
    gram = np.zeros((n_terms, n_terms))
    gram[np.triu_indices(n_terms)] = upper_triangle
    augmented = np.vectorize(Fraction)(
        np.column_stack([gram + np.triu(gram, 1).T, moments])
    )
    for index in range(n_terms):
        if augmented[index, index]:
            pivot_row = augmented[index] / augmented[index, index]
            augmented -= np.outer(augmented[:, index], pivot_row)
            augmented[index] = pivot_row
        else:
            augmented[index] = 0
    return augmented[:, -1].astype(float)
