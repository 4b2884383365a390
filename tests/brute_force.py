"""Brute-force reference implementations used to verify the operators."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np


def find_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = {}
    for node in nodes:
        if node not in components:
            visited, frontier = set(), {node}
            while frontier:
                visited |= frontier
                frontier = {
                    neighbour
                    for current in frontier
                    for neighbour in neighbours[current]
                } - visited
            components |= dict.fromkeys(visited, frozenset(visited))
    return components


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the haversine distance in km between two (longitude, latitude) points."""
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def huber_loss(residuals: np.ndarray, delta: float = 10.0) -> float:
    abs_error = np.abs(residuals)
    return float(
        np.mean(
            np.where(
                abs_error <= delta, abs_error**2 / 2, delta * (abs_error - delta / 2)
            )
        )
    )


def min_huber_loss(x: np.ndarray, y: np.ndarray, delta: float = 10.0) -> float:
    """Return the minimum mean Huber loss of a linear fit.

    Uses bisection on the slope, with a nested bisection on the intercept for each candidate.
    """

    def find_root(decreasing_fn, low: float, high: float) -> float:
        for _ in range(90):
            mid = (low + high) / 2
            low, high = (mid, high) if decreasing_fn(mid) > 0 else (low, mid)
        return low

    def compute_residuals(slope: float) -> np.ndarray:
        detrended = y - slope * x_centered
        return detrended - find_root(
            lambda a: np.clip(detrended - a, -delta, delta).sum(),
            detrended.min(),
            detrended.max(),
        )

    x_centered = x - x.mean()
    max_slope = np.ptp(y) / np.diff(np.unique(x)).min() + 1
    slope = find_root(
        lambda b: np.clip(compute_residuals(b), -delta, delta) @ x_centered,
        -max_slope,
        max_slope,
    )
    return huber_loss(compute_residuals(slope), delta)


def roc_auc(positive_scores: np.ndarray, negative_scores: np.ndarray) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return float((np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2)
