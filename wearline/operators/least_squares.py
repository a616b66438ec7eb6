"""Many linear least-squares models at once.

One grouped aggregate sums up means, variances and covariances, which Spark combines from
the parts of a group, so that a group of any size is summed up by many tasks.  What is left
is one small system of equations for each group, solved in batches on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fit_by_group(rows: DataFrame, group_cols: list[str], features: list[str], target: str, tolerance: float = 1e-9) -> DataFrame:
    """One row per group: ``n_rows``, ``intercept`` and a weight ``w_<feature>`` for each feature.

    Rows with a NULL feature or target are left out, and a group without any other is kept
    with ``n_rows`` 0.  The coefficients are NULL where several fit equally well: with
    too few rows, a constant feature, or one that the others determine.
    """
    names = [*features, target]
    complete = F.lit(True)
    for c in names:
        complete = complete & F.col(c).isNotNull()
    value = {c: F.when(complete, F.col(c).cast("double")) for c in names}
    pairs = list(combinations_with_replacement(names, 2))
    sums = rows.groupBy(*group_cols).agg(
        F.count(F.when(complete, 1)).alias("n_rows"),
        F.array(*(F.avg(value[c]) for c in names)).alias("means"),
        F.array(*(F.covar_samp(value[a], value[b]) for a, b in pairs)).alias("covariances"),
    )
    weights = [f"w_{c}" for c in features]
    schema = T.StructType(
        [*(rows.schema[c] for c in group_cols), T.StructField("n_rows", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in ["intercept", *weights])]
    )
    k = len(features)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in batches:
            found = np.full((len(groups), k + 1), np.nan)
            for at, (n, means, covariances) in enumerate(zip(groups["n_rows"], groups["means"], groups["covariances"], strict=True)):
                if n <= k:
                    continue
                square = np.zeros((k + 1, k + 1))
                square[np.triu_indices(k + 1)] = covariances
                square = square + np.triu(square, 1).T
                spread = np.sqrt(np.diag(square)[:k])
                if not (spread > 0).all():
                    continue
                alike = square[:k, :k] / np.outer(spread, spread)
                if abs(np.linalg.det(alike)) > tolerance:
                    w = np.linalg.solve(alike, square[:k, k] / spread) / spread
                    found[at] = [means[k] - w @ means[:k], *w]
            fitted = pd.DataFrame(found, columns=["intercept", *weights]).astype(object)
            yield pd.concat([groups[[*group_cols, "n_rows"]].reset_index(drop=True), fitted.where(fitted.notna(), None)], axis=1)

    return sums.mapInPandas(solve, schema)


def predicted(features: list[str]) -> Column:
    """The linear model's value, from columns as ``fit_by_group`` names them."""
    return sum((F.col(f"w_{c}") * F.col(c) for c in features), F.col("intercept"))
