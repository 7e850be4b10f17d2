"""Brute-force reference implementations for algorithms that cannot be expressed in SQL."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np


def solve_least_squares(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(matrix, rhs)[0]


def connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, ignoring self-loops."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def page_rank(
    nodes: Sequence[int], edges: Mapping[tuple[int, int], int], damping: float = 0.85
) -> dict[int, float]:
    """Compute PageRank as the stationary distribution of the dense transition matrix."""
    n = len(nodes)
    weights = np.array(
        [[edges.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = solve_least_squares(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )
    return dict(zip(nodes, scores.tolist()))


def subject_effects(
    ratings: Sequence[tuple[int, int, float]], penalty: float
) -> dict[int, float]:
    """Estimate subject effects by ridge regression on one-hot encoded subjects and raters."""
    subjects, raters, targets = (np.array(column) for column in zip(*ratings))
    levels = np.unique(subjects)
    design = (
        np.hstack([subjects[:, None] == levels, raters[:, None] == np.unique(raters)])
        * 1.0
    )
    effects = solve_least_squares(
        design.T @ design + penalty * np.eye(design.shape[1]), design.T @ targets
    )
    return dict(zip(levels.tolist(), effects.tolist()))
