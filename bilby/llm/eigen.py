"""Leading eigenpairs of a symmetric matrix that is only known by its products with vectors.

This is the Jacobi-Davidson method for several pairs at once. The best pairs within a subspace
(Rayleigh-Ritz) are improved by solving a correction equation for each, restricted to what is
orthogonal to the pairs, by a few MINRES steps. All equations take their steps together, so that a
step costs one product with a block of vectors. The corrections enlarge the subspace, and pairs
whose residuals are down to rounding errors are locked.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

# Steps for each correction, and the share of the residual at which they may end earlier.
INNER_STEPS = 8
INNER_TOLERANCE = 0.02
# Vectors in the subspace, for each pair still sought, before it shrinks to the best pairs again.
SPACE = 3
GUARD = 4
MAX_ROUNDS = 200


def minres(product: Product, right: np.ndarray, steps: int = INNER_STEPS, tolerance: float = INNER_TOLERANCE) -> np.ndarray:
    """Approximate solutions of independent symmetric systems, one for each column of ``right``.

    ``product`` applies each column's own matrix to that column.
    """
    norm = np.linalg.norm(right, axis=0)
    left, target = norm.copy(), norm * tolerance
    v_old, w_old, w, x = (np.zeros_like(right) for _ in range(4))
    v = right.copy()
    c_old, c, s_old, s = np.ones_like(norm), np.ones_like(norm), np.zeros_like(norm), np.zeros_like(norm)
    for _ in range(steps):
        going = (abs(left) > target) & (norm > 0)
        if not going.any():
            break
        v = v / np.where(norm > 0, norm, 1)
        av = product(v)
        diagonal = (v * av).sum(axis=0)
        v_next = av - diagonal * v - norm * v_old
        norm_next = np.linalg.norm(v_next, axis=0)
        top = c * diagonal - c_old * s * norm
        length = np.hypot(top, norm_next)
        going &= length > 0
        length = np.where(length > 0, length, 1)
        w_old, w = w, (v - s_old * norm * w_old - (s * diagonal + c_old * c * norm) * w) / length
        c_old, c, s_old, s = c, top / length, s, norm_next / length
        x += np.where(going, c * left, 0) * w
        left = np.where(going, -s * left, left)
        v_old, v, norm = v, v_next, norm_next
    return x


def orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """Orthonormal vectors that span what ``new`` adds to the spaces of ``bases``; numerically dependent ones go."""
    known = np.concatenate(bases, axis=1)
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = new - known @ (known.T @ new)
    u, size, _ = np.linalg.svd(new, full_matrices=False)
    new = u[:, size > 1e-10]
    for _ in range(2):
        new = np.linalg.qr(new - known @ (known.T @ new))[0]
    return new


def leading_eigenpairs(product: Product, dimensions: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues, falling, and their unit eigenvectors as columns.

    A pair is done once its residual is at most ``dimensions`` rounding units of the greatest
    eigenvalue. Rounding errors of the products may keep it somewhat above that; then it is done
    when a further correction no longer halves it, or the subspace is the whole space.
    """
    rng = np.random.default_rng(seed)
    count = min(count, dimensions)
    values, locked = np.zeros(0), np.zeros((dimensions, 0))
    space = np.linalg.qr(rng.standard_normal((dimensions, min(count + GUARD, dimensions))))[0]
    image = product(space)
    last = np.full(count, np.inf)
    for _ in range(MAX_ROUNDS):
        inner = space.T @ image
        theta, y = np.linalg.eigh((inner + inner.T) / 2)
        theta, y = theta[::-1], y[:, ::-1]
        wanted = count - len(values)
        limit = dimensions * np.finfo(float).eps * np.append(values[:1], abs(theta)).max()
        ritz, ritz_image = space @ y, image @ y
        residual = ritz_image - ritz * theta
        residual = (residual - locked @ (locked.T @ residual))[:, :wanted]
        size = np.linalg.norm(residual, axis=0)
        full = len(values) + space.shape[1] == dimensions
        done = (size <= limit) | (size <= 30 * limit) & (size > last[:wanted] / 2) | (size <= 1000 * limit) & full
        ready = int(np.argmin(done)) if not done.all() else wanted
        # In order, so that no greater eigenvalue is left behind.
        values, locked = np.append(values, theta[:ready]), np.append(locked, ritz[:, :ready], axis=1)
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        keep = ritz.shape[1] if ritz.shape[1] <= SPACE * wanted else wanted + GUARD
        space, image = ritz[:, ready:keep], ritz_image[:, ready:keep]
        near, shift, last = ritz[:, ready:wanted], theta[ready:wanted], size[ready:]

        def project(t: np.ndarray, near: np.ndarray = near) -> np.ndarray:
            t = t - locked @ (locked.T @ t)
            return t - near @ (near.T @ t)

        correction = minres(lambda t, shift=shift: project(product(t) - t * shift), -project(residual[:, ready:]))
        new = orthonormal(np.append(correction, rng.standard_normal((dimensions, 1)), axis=1), locked, space)
        if new.shape[1]:
            space, image = np.append(space, new, axis=1), np.append(image, product(new), axis=1)
    raise ArithmeticError(f"{count - len(values)} eigenpairs did not converge")
