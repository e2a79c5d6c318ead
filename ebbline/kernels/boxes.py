"""Compute the total weight of the axis-aligned boxes containing each point in a batch."""

from __future__ import annotations

import math

import numpy as np

# Maximum number of grid cells or point-box pairs held in memory at once.
_MAX_CELLS = 1 << 21


def box_sums(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Sum the weights of the boxes containing each point.

    Coordinates are integers, one row per axis. The box bounds ``low`` and ``high`` are inclusive. Points are
    recursively bisected until they can be compared directly with the overlapping boxes or fit in a small grid.
    """
    mins = points.min(axis=1, keepdims=True)
    maxs = points.max(axis=1, keepdims=True)
    overlapping = np.flatnonzero(
        (np.maximum(low, mins) <= np.minimum(high, maxs)).all(axis=0)
    )
    low = low.take(overlapping, axis=1)
    high = high.take(overlapping, axis=1)
    weight = weight.take(overlapping)
    shape = (maxs - mins + 1).ravel().tolist()
    if points.shape[1] * len(weight) <= min(math.prod(shape), _MAX_CELLS):
        inside = np.ones((points.shape[1], len(weight)), dtype=bool)
        for coords, start, end in zip(points[:, :, None], low, high):
            inside &= (coords >= start) & (coords <= end)
        return np.einsum("pb,b->p", inside, weight)
    if math.prod(shape) <= _MAX_CELLS:
        return _grid_sums(
            points - mins, np.maximum(low, mins) - mins, high - mins, weight, shape
        )

    axis = np.argmax(shape)
    sums = np.empty(points.shape[1])
    is_lower = points[axis] < mins[axis] + shape[axis] // 2
    for mask in (is_lower, ~is_lower):
        sums[mask] = box_sums(points.compress(mask, axis=1), low, high, weight)
    return sums


def _grid_sums(
    points: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    weight: np.ndarray,
    shape: list,
) -> np.ndarray:
    """Build a difference array with alternating signs at box corners, then take prefix sums along each axis."""
    strides = np.array(
        [math.prod(shape[axis + 1 :]) for axis in range(len(shape))], dtype=np.intp
    )
    box_ids = np.arange(len(weight))
    corners = strides @ low
    for start, end, length, stride in zip(low, high, shape, strides):
        in_bounds = np.flatnonzero((end + 1 < length).take(box_ids))
        end_box_ids = box_ids.take(in_bounds)
        end_corners = corners.take(in_bounds) + (
            (end + 1 - start).astype(np.intp) * stride
        ).take(end_box_ids)
        box_ids = np.concatenate([box_ids, end_box_ids])
        corners = np.concatenate([corners, end_corners])
        weight = np.concatenate([weight, -weight.take(in_bounds)])
    grid = np.bincount(corners, weight, math.prod(shape))
    for length, stride in zip(shape, strides):
        axis_view = grid.reshape(-1, length, stride)
        for i in range(1, length):
            axis_view[:, i] += axis_view[:, i - 1]
    return grid.take(strides @ points)
