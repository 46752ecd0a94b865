"""Brute-force reference implementations for verifying the distributed operators."""

from collections import defaultdict

import numpy as np


def edit_distance(source: str, target: str, max_distance: int) -> int:
    """Return the Levenshtein distance, or some value above ``max_distance`` if that limit is exceeded."""
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        if min(previous_row := row) > max_distance:
            break
    return previous_row[-1]


def find_closest_match(text: str, candidates, max_distance: int) -> tuple:
    distances = [
        (edit_distance(text, c, max_distance), c)
        for c in candidates
        if abs(len(c) - len(text)) <= max_distance
    ]
    distance, candidate = min(distances, default=(max_distance + 1, None))
    return (candidate, distance) if distance <= max_distance else (None, None)


def components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_by_node = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = start
                stack += neighbours[node]
    return component_by_node


def nearest(points, k: int) -> list[tuple]:
    """Find each point's ``k`` nearest neighbours within its group.

    Takes (id, group, coordinates...) tuples and returns (id, group, rank, neighbour, squared distance) tuples.
    """
    pairs = []
    for point_id, group, *coords in points:
        candidates = sorted(
            (sum((a - b) ** 2 for a, b in zip(coords, other_coords)), other_id)
            for other_id, other_group, *other_coords in points
            if other_group == group and other_id != point_id
        )
        pairs += [
            (point_id, group, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(candidates[:k], 1)
        ]
    return sorted(pairs)


def predict_least_squares(predictors, target) -> list[float]:
    design = np.column_stack([np.ones(len(target)), np.array(predictors, float)])
    return list(
        design @ np.linalg.lstsq(design, np.array(target, float), rcond=1e-10)[0]
    )


def fit_fixed_effects_slope(panel) -> float:
    """Estimate the slope of y on x with unit and period fixed effects from (unit, period, x, y) rows."""
    units, periods, x, y = np.array(panel, float).T
    design = np.column_stack(
        [x, units[:, None] == np.unique(units), periods[:, None] == np.unique(periods)]
    )
    return np.linalg.lstsq(design, y, rcond=1e-10)[0][0]
