"""Small linear algebra for the driver.

numpy's own solvers use a pool of threads, which can stall for minutes beside
Spark's in a container with few cores.  The systems here have at most a few
hundred unknowns, for which plain array operations are fast enough.
"""

from __future__ import annotations

import numpy as np


def invert_positive(matrix: np.ndarray) -> np.ndarray:
    """The inverse of a symmetric positive definite matrix, by sweeping out each row."""
    a = np.array(matrix, dtype=float)
    for k in range(len(a)):
        pivot, row, column = a[k, k], a[k] / a[k, k], a[:, k].copy()
        a -= np.multiply.outer(column, row)
        a[k], a[:, k] = row, -column / pivot
        a[k, k] = 1 / pivot
    return a


def times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """The product of a matrix and a vector."""
    return np.einsum("ij,j->i", matrix, vector)
