"""Upper bounds on how much a centroid update reduces its distance to another cluster's points.

The triangle inequality bounds the reduction by the full drift. A cluster lies within a bounding
sphere, though, and only drift towards that sphere reaches this bound
(Ryšavý and Hamerly, 2016). The reduction is symmetric around the drift axis, so the bound is
computed in the plane through that axis and the sphere's centre.
"""

from __future__ import annotations

import numpy as np


def centroid_drift_bounds(
    centre: np.ndarray,
    radius: float,
    old_centroids: np.ndarray,
    new_centroids: np.ndarray,
) -> np.ndarray:
    """Return, per centroid, an upper bound on ``|x - old| - |x - new|`` for ``x`` in the sphere.

    The bound never exceeds the drift, and is negative if the centroid moves away from the whole
    sphere.
    """
    displacements = (new_centroids - old_centroids).astype(float)
    offsets = (centre - old_centroids).astype(float)
    drifts = np.linalg.norm(displacements, axis=1)
    directions = displacements / np.where(drifts > 0, drifts, 1)[:, None]
    parallel = (offsets * directions).sum(axis=1)
    perpendicular = np.linalg.norm(offsets - parallel[:, None] * directions, axis=1)

    # Distance is convex, so it decreases fastest at the start of the displacement.
    start_bound = drifts * _max_cosine(parallel, perpendicular, radius)
    # Points of equal reduction lie on hyperbolas, inside asymptotes through the drift's midpoint.
    midpoint_offset = parallel - drifts / 2
    midpoint_bound = np.minimum(
        drifts * _max_cosine(midpoint_offset, perpendicular, radius),
        2 * (midpoint_offset + radius),
    )
    return np.minimum(start_bound, np.maximum(midpoint_bound, 0))


def _max_cosine(x: np.ndarray, y: np.ndarray, radius: float) -> np.ndarray:
    """Return the largest cosine between the x-axis and a ray that hits the circle at ``(x, y)``."""
    distance = np.hypot(x, y)
    is_outside = distance > radius
    half_angle = np.arcsin(
        np.divide(radius, distance, out=np.ones_like(distance), where=is_outside)
    )
    return np.where(is_outside, np.cos(np.maximum(np.arctan2(y, x) - half_angle, 0)), 1)
