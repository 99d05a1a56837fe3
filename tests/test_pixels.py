"""Regions, polygons, frames and resizing against plain loops on small images made for the tests."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from boxwise.functions import painting, regions
from boxwise.functions.png import PNG_SIGNATURE, decode_bgr


def _flooded(mask):
    """Regions of a mask by flood fill, as sets of pixels."""
    left, found = {tuple(p) for p in np.argwhere(mask).tolist()}, []
    while left:
        todo = [left.pop()]
        region = set(todo)
        while todo:
            y, x = todo.pop()
            near = {(y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)} & left
            left -= near
            region |= near
            todo += near
        found.append(region)
    return sorted(map(sorted, found))


@pytest.mark.parametrize("seed", range(40))
def test_regions_and_outlines(seed):
    rng = np.random.default_rng(seed)
    mask = rng.random((rng.integers(1, 20), rng.integers(1, 20))) < rng.choice([0.3, 0.6, 0.8])
    spans = regions.row_spans(mask)
    names = regions.joined_spans(spans)
    found = []
    for name in np.unique(names):
        own = spans[names == name]
        found.append(sorted((int(y), x) for y, a, b in own for x in range(a, b)))
        filled = painting.polygon_mask(regions.outline(own), *mask.shape)
        assert sorted(map(tuple, np.argwhere(filled).tolist())) == found[-1]
    assert sorted(found) == _flooded(mask)


def _inside(points, x, y):
    """Even-odd rule with a ray to the left."""
    crossings = 0
    for (x0, y0), (x1, y1) in zip(points, np.roll(points, -1, axis=0), strict=True):
        if (y0 < y) != (y1 < y):
            crossings += x0 + (y - y0) * (x1 - x0) / (y1 - y0) <= x
    return crossings % 2 == 1


@pytest.mark.parametrize("seed", range(20))
def test_polygon_fill(seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(-5, 20, (rng.integers(1, 9), 2))
    filled = painting.polygon_mask(points, 12, 15)
    expected = [[len(points) >= 3 and _inside(points, x + 0.5, y + 0.5) for x in range(15)] for y in range(12)]
    assert (filled == np.array(expected)).all()
    turned = np.roll(points, 2, axis=0)[::-1]
    assert (painting.polygon_mask(turned, 12, 15) == filled).all()


def test_many_polygons_fill_as_one_by_one():
    rng = np.random.default_rng(5)
    shapes = [rng.integers(-4, 20, (n, 2)) for n in (5, 1, 2, 7, 3, 12)]
    heights, widths = np.array([12, 9, 9, 15, 0, 12]), np.array([15, 9, 9, 8, 7, 15])
    owners = np.repeat(np.arange(len(shapes)), [len(s) for s in shapes])
    spans = painting.polygon_spans(owners, np.concatenate(shapes), heights, widths)
    for k, points in enumerate(shapes):
        mask = np.zeros((heights[k], widths[k]), bool)
        for _, row, start, end in spans[:, spans[0] == k].T:
            mask[row, start:end] = True
        assert (mask == painting.polygon_mask(points, *mask.shape)).all()


def test_later_polygons_cover_earlier_ones_and_blend_once():
    image = np.full((4, 4, 3), 100, np.uint8)
    square = np.array([[0, 0], [3, 0], [3, 3], [0, 3]])
    out = painting.fill_polygons(image, [square, square + 1], [(200, 0, 0), (0, 200, 0)], 0.5)
    assert out[0, 0].tolist() == [150, 50, 50] and out[1, 1].tolist() == [50, 150, 50] and out[0, 3].tolist() == [100, 100, 100]


@pytest.mark.parametrize("seed", range(20))
def test_frames_equal_drawing_box_after_box(seed):
    rng = np.random.default_rng(seed)
    image, n = rng.integers(0, 255, (14, 17, 3)).astype(np.uint8), rng.integers(0, 7)
    boxes, colours = rng.integers(-4, 20, (n, 4)), rng.integers(0, 255, (n, 3)).astype(np.uint8)
    expected = image.copy()
    for (x1, y1, x2, y2), colour in zip(boxes, colours, strict=True):
        for y in range(max(y1, 0), min(y2, 14)):
            for x in range(max(x1, 0), min(x2, 17)):
                if min(x - x1, x2 - 1 - x, y - y1, y2 - 1 - y) < 2:
                    expected[y, x] = colour
    assert (painting.draw_frames(image, boxes, colours) == expected).all()


def _png(plane, depth, ctype, interlaced, palette=None):
    """A PNG written sample by sample; each row takes the next of the five filters."""

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    height, width, channels = plane.shape
    step = max(1, channels * depth // 8)
    raw = b""
    starts = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]
    for x, y, dx, dy in starts if interlaced else [(0, 0, 1, 1)]:
        part = plane[y::dy, x::dx]
        above = None
        for r, row in enumerate(part if part.size else []):
            bits = "".join(f"{int(v):0{depth}b}" for v in row.ravel())
            line = [int(bits[i : i + 8].ljust(8, "0"), 2) for i in range(0, len(bits), 8)]
            above = above or [0] * len(line)
            raw += bytes([r % 5])
            for i, value in enumerate(line):
                a, b, c = (line[i - step] if i >= step else 0), above[i], (above[i - step] if i >= step else 0)
                p = a + b - c
                nearest = a if abs(p - a) <= abs(p - b) and abs(p - a) <= abs(p - c) else b if abs(p - b) <= abs(p - c) else c
                raw += bytes([(value - [0, a, b, (a + b) // 2, nearest][r % 5]) % 256])
            above = line
    header = struct.pack(">IIBBBBB", width, height, depth, ctype, 0, 0, int(interlaced))
    colours = chunk(b"PLTE", palette.tobytes()) if palette is not None else b""
    return PNG_SIGNATURE + chunk(b"IHDR", header) + colours + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize(
    ("ctype", "depth"), [(0, 1), (0, 2), (0, 4), (0, 8), (0, 16), (2, 8), (2, 16), (3, 1), (3, 2), (3, 4), (3, 8), (4, 8), (4, 16), (6, 8), (6, 16)]
)
def test_every_png_layout_decodes(ctype, depth, interlaced):
    rng = np.random.default_rng(depth)
    for height, width in [(1, 1), (3, 2), (11, 13)]:
        plane = rng.integers(0, 1 << depth, (height, width, {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[ctype]))
        palette = rng.integers(0, 256, (1 << depth, 3)).astype(np.uint8) if ctype == 3 else None
        if ctype == 3:
            rgb = palette[plane[:, :, 0]]
        else:
            eight = plane >> 8 if depth == 16 else plane * 255 // ((1 << depth) - 1)
            rgb = eight[:, :, :3] if ctype in (2, 6) else np.repeat(eight[:, :, :1], 3, axis=2)
        got = decode_bgr(_png(plane, depth, ctype, interlaced, palette))
        assert got == (height, width, rgb[:, :, ::-1].astype(np.uint8).tobytes())
