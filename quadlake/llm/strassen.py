"""Exact integer matrix multiplication using Strassen's algorithm (1969).

Each level uses seven half-size products instead of eight. The extra additions would lose precision
in floating point, but not in 64-bit integers: a sum that overflows is still correct modulo 2**64,
so every result that fits the type is exact.
"""

import numpy as np

# At or below this dimension, another recursion level costs more in additions than it saves.
LEAF_SIZE = 16


def _zero_pad(matrix: np.ndarray, rows: int, columns: int) -> np.ndarray:
    padded = np.zeros((rows, columns), np.int64)
    padded[: matrix.shape[0], : matrix.shape[1]] = matrix
    return padded


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    rows = matrix.shape[0] // 2
    columns = matrix.shape[1] // 2
    halves = matrix[:rows], matrix[rows:]
    return [
        quadrant
        for half in halves
        for quadrant in (half[:, :columns], half[:, columns:])
    ]


def _multiply(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return left @ right
    (a, b, c, d), (e, f, g, h) = _split_quadrants(left), _split_quadrants(right)
    factors = (
        (a + d, e + h),
        (c + d, e),
        (a, f - h),
        (d, g - e),
        (a + b, h),
        (c - a, e + f),
        (b - d, g + h),
    )
    m1, m2, m3, m4, m5, m6, m7 = (_multiply(*pair, levels - 1) for pair in factors)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Return the inner product of each row of ``left`` with each row of ``right``.

    Both are zero-padded to a common width and to dimensions that can be halved at every level.
    """
    dims = len(left), max(left.shape[1], right.shape[1]), len(right)
    levels = (max(min(dims) - 1, 0) // leaf_size).bit_length()
    rows, width, columns = (dim + -dim % 2**levels for dim in dims)
    product = _multiply(
        _zero_pad(left, rows, width), _zero_pad(right, columns, width).T, levels
    )
    return product[: len(left), : len(right)]
