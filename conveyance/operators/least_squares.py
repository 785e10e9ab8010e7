"""Least squares from grouped sums.

Spark reduces the rows to one row of sums per combination of factor levels.
Those combinations (years, postcode areas, property types) do not grow with the
rows, so the normal equations are built and solved from them on the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_sums(rows: DataFrame, factors: list[str], numbers: list[str]) -> pd.DataFrame:
    """Per combination of factors: n, the sums of numbers (``s0``...) and of their products (``p0_0``...)."""
    sums = [F.sum(name).alias(f"s{i}") for i, name in enumerate(numbers)]
    products = [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}")
                for i, a in enumerate(numbers) for j, b in enumerate(numbers) if i <= j]
    ends = [F.min(numbers[-1]).alias("lowest"), F.max(numbers[-1]).alias("highest")]
    return rows.groupBy(*factors).agg(F.count("*").alias("n"), *sums, *products, *ends).toPandas()


def level_columns(cells: pd.DataFrame, factors: list[str], first: int) -> tuple[np.ndarray, int]:
    """For each cell the design column of each factor's level, counted from ``first``; and the number of columns."""
    columns = []
    for name in factors:
        codes, levels = pd.factorize(cells[name], sort=True)
        columns.append(codes + first)
        first += len(levels)
    return np.array(columns, int).reshape(len(factors), len(cells)).T, first


def cross_products(cells: pd.DataFrame, columns: np.ndarray, n_numbers: int, width: int) -> np.ndarray:
    """Cross products of the numbers, the intercept and the level indicators, in that order of columns."""
    gram = np.zeros((width, width))
    columns = np.column_stack([np.full(len(cells), n_numbers), columns])
    for i in range(n_numbers):
        for j in range(i, n_numbers):
            gram[i, j] = gram[j, i] = cells[f"p{i}_{j}"].sum()
        for at in columns.T:
            np.add.at(gram[i], at, cells[f"s{i}"].to_numpy(float))
    gram[n_numbers:, :n_numbers] = gram[:n_numbers, n_numbers:].T
    for a in columns.T:
        for b in columns.T:
            np.add.at(gram, (a, b), cells["n"].to_numpy(float))
    return gram


def solve(gram: np.ndarray, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A least-squares solution, and the directions (as columns) in which solutions differ."""
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    values, vectors = np.linalg.eigh(gram / np.outer(scale, scale))
    fixed = values > 1e-10 * max(values[-1], 1e-300)
    base = vectors[:, fixed]
    solution = base @ ((base.T @ (moments / scale)) / values[fixed]) / scale
    return solution, vectors[:, ~fixed] / scale[:, None]
