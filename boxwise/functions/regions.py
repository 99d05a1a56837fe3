"""Connected regions of pixels: found as spans of rows, boxed, and traced as polygons.

A span is a stretch of marked pixels in one row: (row, first column, end).
"""

from __future__ import annotations

import numpy as np


def row_spans(mask: np.ndarray) -> np.ndarray:
    """All spans of a mask, from the top and the left."""
    edges = np.diff(np.pad(mask, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, starts = np.nonzero(edges == 1)
    return np.stack([rows, starts, np.nonzero(edges == -1)[1]], axis=1)


def joined_spans(spans: np.ndarray) -> np.ndarray:
    """The region of every span, named by its first span; spans touch where they share a column in neighbouring rows."""
    width = int(spans[:, 2].max(initial=0)) + 1
    rows, starts, ends = spans.T
    below = (rows + 1) * width
    first = np.searchsorted(rows * width + ends, below + starts, "right")
    last = np.searchsorted(rows * width + starts, below + ends, "left")
    touching = np.maximum(last - first, 0)
    upper = np.repeat(np.arange(len(spans)), touching)
    lower = np.arange(len(upper)) - np.repeat(np.cumsum(touching) - touching, touching) + np.repeat(first, touching)
    region = np.arange(len(spans))
    while True:
        least, joined = np.minimum(region[upper], region[lower]), region.copy()
        np.minimum.at(joined, region[upper], least)
        np.minimum.at(joined, region[lower], least)
        while (joined != joined[joined]).any():
            joined = joined[joined]
        if (joined == region).all():
            return region
        region = joined


def nearness(pixels: np.ndarray, colours: np.ndarray, reaches: np.ndarray) -> np.ndarray:
    """How near each pixel is to any of the colours: 1 if equal, 0 if a channel differs by more than the colour's reach."""
    best = np.zeros(pixels.shape[:2])
    for colour, reach in zip(colours.astype(np.int16), reaches, strict=True):
        apart = np.abs(pixels.astype(np.int16) - colour).max(axis=2)
        best = np.maximum(best, 1 - apart / (reach + 1.0))
    return best


def outline(spans: np.ndarray) -> np.ndarray:
    """The border of a region as one polygon of (x, y) corners; filling it gives the region back.

    Corners lie between pixels. The rings of holes hang on the outer ring by a
    line that is drawn there and back, so that it adds nothing.
    """
    top, left = spans[:, 0].min(), spans[:, 1].min()
    mask = np.zeros((spans[:, 0].max() - top + 3, spans[:, 2].max() - left + 2), np.int8)
    for row, start, end in spans:
        mask[row - top + 1, start - left + 1 : end - left + 1] = 1
    a, b, c, d = mask[:-1, :-1], mask[:-1, 1:], mask[1:, :-1], mask[1:, 1:]
    # A corner has one or three pixels of the region around it; where two touch diagonally, two corners meet.
    times = ((a ^ b ^ c ^ d) == 1) + 2 * ((a == d) & (b == c) & (a != b))
    ys, xs = np.nonzero(times)
    ys, xs = np.repeat(ys, times[ys, xs]), np.repeat(xs, times[ys, xs])
    # Along each row, and along each column, corners are joined two by two.
    across, down = np.arange(len(xs)), np.lexsort((ys, xs))
    beside, beneath = np.empty_like(across), np.empty_like(across)
    beside[across[::2]], beside[across[1::2]] = across[1::2], across[::2]
    beneath[down[::2]], beneath[down[1::2]] = down[1::2], down[::2]
    rings, seen = [], np.zeros(len(xs), bool)
    for first in range(len(xs)):
        ring, at = [], first
        while not seen[at]:
            seen[at] = seen[beside[at]] = True
            ring += [at, beside[at]]
            at = beneath[beside[at]]
        if ring:
            rings.append(ring)
    path = rings[0]
    if len(rings) > 1:
        start = rings[0][:1]
        path = sum(([*ring, ring[0], *start] for ring in rings[1:]), rings[0] + start)
    return np.stack([xs[path] + left, ys[path] + top], axis=1)
