"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The matrix has the size of one vector's dimension, so it is solved where it was added up.
"""

from __future__ import annotations

from math import sqrt

import numpy as np


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvalues become -1 and 1.

    QR-based, dynamically weighted Halley steps (QDWH). ``low`` bounds the least singular value from
    below and fixes each step's weights; from 1e-16 it reaches 1 in six or seven steps.
    """
    n = len(a)
    x, low, eye = a / np.linalg.norm(a), 1e-16, np.eye(n)
    while 1 - low > 1e-15:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = sqrt(1 + d)
        p = root + sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([sqrt(r) * x, eye]))[0]
        x = q / r * x + (p - q / r) / sqrt(r) * basis[:n] @ basis[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (p + q * square) / (1 + r * square))
    return x


def halves(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces of ``a`` above and below a shift.

    The shift is the mean eigenvalue, or near it should an eigenvalue lie there. None if all are equal.
    """
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / sqrt(n)
    for step in (0.0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        sign = polar_factor(a - (mean + step * spread) * np.eye(n))
        above = int(round((np.trace(sign) + n) / 2))
        if 0 < above < n and np.abs(sign @ sign - np.eye(n)).max() < 1e-10:
            projector = (sign + np.eye(n)) / 2
            upper = np.linalg.qr(projector @ rng.normal(size=(n, above)))[0]
            both = np.linalg.qr(projector @ upper, mode="complete")[0]
            return both[:, :above], both[:, above:]
    return None


def leading_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of ``a``, falling, and their unit eigenvectors as columns.

    Every eigenvector's largest entry is positive. Subspaces are split from the top, and only
    as far as they are asked for.
    """
    rng = np.random.default_rng(7)
    size = np.linalg.norm(a)
    open_parts, found = [np.eye(len(a))], []
    while open_parts and len(found) < most:
        basis = open_parts.pop()
        own = basis.T @ a @ basis
        own = (own + own.T) / 2
        apart = np.linalg.norm(own - np.trace(own) / len(own) * np.eye(len(own)))
        parts = halves(own, rng) if apart > 1e-15 * size else None
        if parts:
            open_parts += [basis @ parts[1], basis @ parts[0]]
        else:
            found += list(basis.T)
    vectors = np.array(found).reshape(-1, len(a)).T
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")[:most]
    vectors = vectors[:, order]
    flip = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], 0) < 0
    return values[order], np.where(flip, -vectors, vectors)
