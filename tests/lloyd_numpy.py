"""An independent single-machine Lloyd loop in NumPy, used to check fits."""

from __future__ import annotations

import hashlib

import numpy as np


def seed_order(ids, seed: int, k: int) -> list[int]:
    """Indices of the first k ids in the hex-MD5 order of '<seed>:<id>'."""
    keyed = sorted((hashlib.md5(f"{seed}:{int(i)}".encode("ascii")).hexdigest(), int(i), pos) for pos, i in enumerate(ids))
    return [pos for _, _, pos in keyed[:k]]


def distances(x: np.ndarray, centroids: np.ndarray, metric: str) -> np.ndarray:
    """Point-to-centroid distances, coordinates added left to right."""
    out = np.zeros((x.shape[0], centroids.shape[0]))
    for j, c in enumerate(centroids):
        acc = np.zeros(x.shape[0])
        for i in range(x.shape[1]):
            d = x[:, i] - c[i]
            acc = acc + (d * d if metric == "euclidean" else np.abs(d))
        out[:, j] = np.sqrt(acc) if metric == "euclidean" else acc
    return out


def lloyd(x: np.ndarray, start: dict[int, np.ndarray], max_iter: int = 20, tol: float = 1e-4, metric: str = "euclidean"):
    """Returns (centroids by id, counts by id, iterations, converged)."""
    cents = {cid: np.asarray(v, dtype=float) for cid, v in start.items()}
    counts: dict[int, int] = {}
    it, conv = 0, False
    for _ in range(max_iter):
        ids = sorted(cents)
        mat = np.stack([cents[c] for c in ids])
        d = distances(x, mat, metric)
        nearest = np.array(ids)[np.argmin(d, axis=1)]
        new, counts = {}, {}
        for cid in ids:
            members = x[nearest == cid]
            if len(members):
                new[cid] = members.mean(axis=0)
                counts[cid] = len(members)
        it += 1
        conv = len(new) == len(cents) and all(np.abs(cents[c] - v).sum() <= tol for c, v in new.items())
        cents = new
        if conv:
            break
    return cents, counts, it, conv


def sse(x: np.ndarray, cents: dict[int, np.ndarray]) -> float:
    mat = np.stack([cents[c] for c in sorted(cents)])
    d = distances(x, mat, "euclidean")
    return float((d.min(axis=1) ** 2).sum())
