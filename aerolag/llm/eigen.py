"""Symmetric eigendecomposition, computed in single precision and iteratively refined to double precision.

The refinement follows Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition" (2018): each
iteration takes a few matrix products and roughly doubles the number of correct digits. It cannot separate eigenvalues
whose gap is smaller than the current error. As in part II of that paper (2019), each such cluster is shifted to zero
and solved as a small subproblem in which the relative gaps are large.
"""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 30


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    Signs are normalized so that each eigenvector's largest-magnitude entry is positive.
    """
    if not len(matrix):
        return np.empty(0), np.empty((0, 0))
    vectors = _compute_eigenvectors(matrix)
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    order = np.argsort(-values, kind="stable")
    return values[order], (vectors * signs)[:, order]


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run one refinement iteration.

    Return the refined eigenvectors and the clusters of column indices that could only be orthogonalized.
    """
    ortho_residual, rayleigh = _compute_residuals(matrix, vectors)
    values = np.diag(rayleigh) / (1 - np.diag(ortho_residual))
    # Dividing by a gap below single precision would amplify this iteration's own rounding errors.
    error_bound = max(np.linalg.norm(ortho_residual), np.finfo(np.float32).eps)
    min_gap = 2 * (
        np.linalg.norm(rayleigh - np.diag(values)) + np.abs(values).max() * error_bound
    )

    order = np.argsort(values)
    is_cluster_start = np.diff(values[order], prepend=-np.inf) > min_gap
    cluster_ids = np.cumsum(is_cluster_start)[np.argsort(order)]
    correction = np.divide(
        rayleigh + values * ortho_residual,
        values - values[:, None],
        out=ortho_residual / 2,
        where=cluster_ids != cluster_ids[:, None],
    )
    clusters = [
        indices
        for indices in np.split(order, np.flatnonzero(is_cluster_start))
        if len(indices) > 1
    ]
    return vectors + vectors @ correction, clusters


def _compute_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    if not matrix.any():
        return np.eye(len(matrix))
    # Scale the entries to keep them within float32 range.
    matrix = matrix / np.abs(matrix).max()
    vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)
    for _ in range(_MAX_ITERATIONS):
        vectors, clusters = refine_eigenvectors(matrix, vectors)
        for indices in clusters:
            vectors[:, indices] = _resolve_cluster(matrix, vectors[:, indices])
        if _has_converged(matrix, vectors):
            return vectors
    raise ArithmeticError(
        f"The eigenvectors did not reach double precision in {_MAX_ITERATIONS} steps"
    )


def _resolve_cluster(matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Rotate the basis of a cluster's subspace into the cluster's eigenvectors."""
    image = matrix @ basis
    shift = (basis * image).sum() / (basis * basis).sum()
    shifted = basis.T @ (image - shift * basis)
    shifted -= np.diag(shifted).min() * np.eye(len(shifted))
    return basis @ _compute_eigenvectors((shifted + shifted.T) / 2)


def _compute_residuals(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the orthonormality residual ``I - V.T @ V`` and the symmetrized Rayleigh quotient ``V.T @ A @ V``."""
    rayleigh = vectors.T @ matrix @ vectors
    return np.eye(len(matrix)) - vectors.T @ vectors, (rayleigh + rayleigh.T) / 2


def _has_converged(matrix: np.ndarray, vectors: np.ndarray) -> bool:
    ortho_residual, rayleigh = _compute_residuals(matrix, vectors)
    off_diagonal_error = np.abs(np.triu(rayleigh, 1)).max() / np.abs(rayleigh).max()
    return (
        max(np.abs(ortho_residual).max(), off_diagonal_error)
        <= 4 * np.sqrt(len(matrix)) * np.finfo(np.float64).eps
    )
