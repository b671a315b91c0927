"""Leading eigenpairs of a symmetric matrix that is known only by its products.

This is the Jacobi-Davidson method for several pairs at once. Each step takes
the best pairs within a growing subspace (Rayleigh-Ritz), and extends the
subspace by an approximate solution of every open pair's correction equation.
Pairs whose residual has reached double precision are locked: they stay in the
subspace and need no more corrections.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

INNER_STEPS = 4  # MINRES steps for each correction
PRECISION = 1e-14  # residual of a locked pair, relative to the largest eigenvalue and the root of the size

Product = Callable[[np.ndarray], np.ndarray]


def _lengths(block: np.ndarray) -> np.ndarray:
    return np.sqrt((block**2).sum(axis=0))


def solve_columns(product: Product, wanted: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column, by MINRES.

    All columns advance together, so a step costs one product of a block.
    """
    tiny = np.finfo(float).tiny
    before = direction = older = solution = np.zeros_like(wanted)
    beta = _lengths(wanted)
    current, left = wanted / np.maximum(beta, tiny), beta.copy()
    cosine = last_cosine = np.ones(wanted.shape[1])
    sine = last_sine = np.zeros(wanted.shape[1])
    for _ in range(steps):
        following = product(current)
        alpha = (current * following).sum(axis=0)
        following = following - alpha * current - beta * before
        gamma = _lengths(following)
        # Rotate the new column of the tridiagonal matrix into triangular form.
        diagonal = cosine * alpha - last_cosine * sine * beta
        length = np.maximum(np.hypot(diagonal, gamma), tiny)
        near, far = sine * alpha + last_cosine * cosine * beta, last_sine * beta
        older, direction = direction, (current - near * direction - far * older) / length
        last_cosine, last_sine, cosine, sine = cosine, sine, diagonal / length, gamma / length
        solution = solution + cosine * left * direction
        left = -sine * left
        before, current, beta = current, following / np.maximum(gamma, tiny), gamma
    return solution


def _extension(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Orthonormal columns that add the directions of ``block`` to an orthonormal basis."""
    block = block / np.maximum(_lengths(block), np.finfo(float).tiny)
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    new = left[:, sizes > 1e-10]
    new = new - basis @ (basis.T @ new)
    return np.linalg.qr(new)[0] if new.shape[1] else new


def leading_eigenpairs(
    product: Product, size: int, count: int, largest_basis: int | None = None, steps: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the positive semidefinite matrix by a block of
    columns. A smaller matrix gives ``size`` pairs. The subspace is cut back to
    its best ``2 * count`` vectors when it outgrows ``largest_basis``. Raises
    an error if some pair is still open after ``steps`` steps.
    """
    count = min(count, size)
    largest_basis = largest_basis or 8 * count
    basis = np.linalg.qr(np.random.default_rng(11).standard_normal((size, min(size, count + 4))))[0]
    images = product(basis)
    for _ in range(steps):
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, moved = basis @ turn[:, :count], images @ turn[:, :count]
        residuals = moved - vectors * values[:count]
        largest = max(values[0], np.finfo(float).tiny)
        open_pairs = np.flatnonzero(_lengths(residuals) > PRECISION * largest * np.sqrt(size))
        if not len(open_pairs):
            return values[:count], vectors
        if basis.shape[1] + len(open_pairs) > max(largest_basis, 3 * count) and basis.shape[1] > 2 * count:
            basis = np.linalg.qr(basis @ turn[:, : 2 * count])[0]
            images = product(basis)
        shifts = values[open_pairs]

        def without_found(block: np.ndarray, found: np.ndarray = vectors) -> np.ndarray:
            return block - found @ (found.T @ block)

        def corrected(block: np.ndarray, shifts: np.ndarray = shifts) -> np.ndarray:
            block = without_found(block)
            return without_found(product(block) - block * shifts)

        wanted = -without_found(residuals[:, open_pairs])
        new = _extension(basis, solve_columns(corrected, wanted, INNER_STEPS))
        if new.shape[1]:
            basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
        else:  # nothing left to add: renew the products, whose rounding errors have grown
            basis = np.linalg.qr(basis @ turn)[0]
            images = product(basis)
    raise ArithmeticError(f"{len(open_pairs)} of {count} eigenpairs did not converge in {steps} steps")
