"""Per-profile linear load models fitted from distributed sufficient statistics.

For each sub-profile the least-squares fit needs only ``X'X`` and ``X'y``
(a handful of sums). Spark computes them with a partial + final aggregate,
so a profile that holds a third of all rows costs the same shuffle as a
small one; only the tiny per-profile systems are solved with numpy, one row
per profile.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.session import ship_package

RIDGE = 1e-8


def _pairs(n: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n) for j in range(i, n)]


def fit_per_group(rows: DataFrame, group: str, features: Sequence[str], target: str) -> DataFrame:
    """Least-squares coefficients ``b_<feature>`` (and ``b_intercept``) per group, with ``n_train``.

    Rows with a NULL feature or target are skipped. A tiny ridge term keeps
    degenerate groups (a constant feature) solvable.
    """
    names = ["intercept", *features]
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    k = len(cols)
    complete = rows.where(F.col(target).isNotNull())
    for f in features:
        complete = complete.where(F.col(f).isNotNull())
    sums = [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i, j in _pairs(k)]
    sums += [F.sum(cols[i] * F.col(target)).alias(f"xy_{i}") for i in range(k)]
    stats = complete.groupBy(group).agg(F.count(F.lit(1)).alias("n_train"), *sums)

    out_schema = f"{group} string, n_train long, " + ", ".join(f"b_{n} double" for n in names)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        results = []
        for _, row in pdf.iterrows():
            xtx = np.zeros((k, k))
            for i, j in _pairs(k):
                xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
            xty = np.array([row[f"xy_{i}"] for i in range(k)])
            scale = max(np.trace(xtx) / k, 1.0)
            beta = np.linalg.solve(xtx + RIDGE * scale * np.eye(k), xty)
            results.append([row[group], int(row["n_train"]), *beta.tolist()])
        return pd.DataFrame(results, columns=[group, "n_train", *[f"b_{n}" for n in names]])

    ship_package(rows.sparkSession)
    return stats.groupBy(group).applyInPandas(solve, out_schema)


def predict(rows: DataFrame, model: DataFrame, group: str, features: Sequence[str]) -> Column:
    """The fitted value of each row, once ``rows`` is joined with ``model`` on ``group``."""
    value = F.col("b_intercept")
    for f in features:
        value = value + F.col(f"b_{f}") * F.col(f).cast("double")
    return value
