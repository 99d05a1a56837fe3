"""Drawing on images held as arrays (height, width, 3): filled polygons, frames, blending, panels."""

from __future__ import annotations

import numpy as np


def _crossings(starts: np.ndarray, ends: np.ndarray, heights: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where edges between whole-number corners meet the lines through pixel centres: edge, row and first column beyond.

    Each edge has the height and width of its image, and is cut off there.
    """
    # Edges are taken from the top, so that both directions of an edge meet a line at the same place.
    swap = (starts[:, 1] > ends[:, 1])[:, None]
    (x0, y0), (x1, y1) = np.where(swap, ends, starts).T.astype(np.int64), np.where(swap, starts, ends).T.astype(np.int64)
    first, last = np.clip(y0, 0, heights), np.clip(y1, 0, heights)
    lines = last - first
    edge = np.repeat(np.arange(len(starts)), lines)
    rows = np.arange(len(edge)) - np.repeat(np.cumsum(lines) - lines, lines) + first[edge]
    # The line y = row + 1/2 meets the edge at x; the first centre to its right is at column ceil(x - 1/2), in whole numbers.
    rise = 2 * (y1 - y0)[edge]
    over = (2 * (rows - y0[edge]) + 1) * (x1 - x0)[edge]
    columns = x0[edge] - (rise - 2 * over) // (2 * rise)
    return edge, rows, np.clip(columns, 0, widths[edge])


def polygon_mask(points: np.ndarray, height: int, width: int) -> np.ndarray:
    """Pixels whose centre lies inside a polygon of whole-number corners, by the even-odd rule.

    Every scan line through pixel centres changes between outside and inside
    where it meets an edge. A polygon of fewer than three corners has no inside.
    """
    changes = np.zeros((height, width + 1), np.int64)
    if len(points) < 3:
        return changes[:, :width] > 0
    size = (np.full(len(points), n) for n in (height, width))
    _, rows, columns = _crossings(points, np.roll(points, -1, axis=0), *size)
    np.add.at(changes, (rows, columns), 1)
    return np.cumsum(changes, axis=1)[:, :width] % 2 == 1


def polygon_spans(owners: np.ndarray, points: np.ndarray, heights: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The pixels of :func:`polygon_mask` for many polygons at once, as spans: polygon, row, first column and end.

    ``owners`` has the polygon of each corner, in order; ``heights`` and
    ``widths`` have the size of each polygon's image.
    """
    if not len(points):
        return np.zeros((4, 0), np.int64)
    last = np.append(owners[1:] != owners[:-1], True)
    following = np.arange(1, len(points) + 1)
    following[last] = np.flatnonzero(np.append(True, last[:-1]))
    edge, rows, columns = _crossings(points, points[following], heights[owners], widths[owners])
    high, wide = int(heights.max()) + 1, int(widths.max()) + 1
    places = np.sort((owners[edge] * high + rows) * wide + columns)
    # A closed outline meets every line an even number of times.
    lines, starts, ends = places[::2] // wide, places[::2] % wide, places[1::2] % wide
    return np.stack([lines // high, lines % high, starts, ends])[:, starts < ends]


def fill_polygons(image: np.ndarray, polygons: list[np.ndarray], colours: list[tuple[int, int, int]], alpha: float) -> np.ndarray:
    """Fill polygons in order, later ones on top, and blend the result onto the image once per pixel."""
    fill, painted = np.zeros_like(image), np.zeros(image.shape[:2], bool)
    for points, colour in zip(polygons, colours, strict=True):
        inside = polygon_mask(points, *image.shape[:2])
        fill[inside], painted[inside] = colour, True
    out = image.copy()
    out[painted] = np.rint((1 - alpha) * image[painted] + alpha * fill[painted]).astype(np.uint8)
    return out


def frame_spans(boxes: np.ndarray, height: int, width: int, thickness: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end pixel, counted row by row, of all spans of the boxes' frames, and the box of each span.

    A frame lies inside its box (x1, y1, x2, y2), whose ends do not belong to it.
    """
    found = []
    for k, (x1, y1, x2, y2) in enumerate(boxes.tolist()):
        for row in range(max(y1, 0), min(y2, height)):
            solid = row < y1 + thickness or row >= y2 - thickness or x2 - x1 <= 2 * thickness
            for a, b in [(x1, x2)] if solid else [(x1, x1 + thickness), (x2 - thickness, x2)]:
                if max(a, 0) < min(b, width):
                    found.append((row * width + max(a, 0), row * width + min(b, width), k))
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def draw_frames(image: np.ndarray, boxes: np.ndarray, colours: np.ndarray) -> np.ndarray:
    """Draw the frames of boxes in order; where they cross, the later one is seen. Every pixel is written once."""
    starts, ends, owner = frame_spans(boxes, *image.shape[:2])
    sizes = ends - starts
    pixels = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    seen, last = np.unique(pixels[::-1], return_index=True)
    out = image.reshape(-1, 3).copy()
    out[seen] = colours[np.repeat(owner, sizes)[::-1][last]]
    return out.reshape(image.shape)


def side_by_side(left: np.ndarray, right: np.ndarray, band: int = 60) -> np.ndarray:
    """Two images of one size next to each other under a white band."""
    height, width = left.shape[:2]
    out = np.full((height + band, 2 * width, 3), 255, np.uint8)
    out[band:, :width], out[band:, width:] = left, right
    return out
