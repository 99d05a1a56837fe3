"""Small PNG decoder used inside Arrow-batched tasks.

Image files arrive as bytes in a column. Spark's ``image`` source only decodes
from paths, so decoding happens in pandas UDFs with this helper. It covers every
PNG layout: greyscale, RGB, palette, grey+alpha and RGBA, of 1 to 16 bits,
interlaced or not, with all five row filters. Of 16 bits, the upper 8 are kept.
Other codecs and truncated or corrupt files are reported as not decodable.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# samples per pixel for each PNG colour type
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

# bits of a sample that each colour type allows
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}

# first column and row, then column and row steps, of the passes of an interlaced image
_PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


class NotDecodable(ValueError):
    pass


def _chunks(data: bytes):
    if not data.startswith(PNG_SIGNATURE):
        raise NotDecodable("not a PNG stream")
    pos = len(PNG_SIGNATURE)
    while True:
        if pos + 8 > len(data):
            raise NotDecodable("truncated chunk header")
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        end = pos + 8 + length
        if end + 4 > len(data):
            raise NotDecodable("truncated chunk")
        body = data[pos + 8 : end]
        (crc,) = struct.unpack(">I", data[end : end + 4])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise NotDecodable("bad chunk checksum")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end + 4


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the row filters; ``bpp`` is the distance in bytes to the pixel on the left."""
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    above = np.zeros(stride, dtype=np.uint8)
    for r, kind in enumerate(rows[:, 0].tolist()):
        line = rows[r, 1:]
        if kind == 0:
            out[r] = line
        elif kind == 1:
            padded = np.zeros(-(-stride // bpp) * bpp, dtype=np.uint8)
            padded[:stride] = line
            out[r] = np.cumsum(padded.reshape(-1, bpp), axis=0, dtype=np.uint8).ravel()[:stride]
        elif kind == 2:
            out[r] = line + above
        elif kind in (3, 4):
            out[r] = _from_neighbours(line.tolist(), above.tolist(), bpp, kind)
        else:
            raise NotDecodable("unknown row filter")
        above = out[r]
    return out


def _from_neighbours(line: list[int], above: list[int], bpp: int, kind: int) -> list[int]:
    """A row whose bytes are stored as differences from the mean (3) or the nearest (4) of their neighbours."""
    done = [0] * bpp
    corner = [0] * bpp + above
    for i, value in enumerate(line):
        left, up = done[i], above[i]
        if kind == 3:
            guess = (left + up) >> 1
        else:
            # Ties go to the left byte, then to the upper one.
            guess = min((left, up, corner[i]), key=lambda x, total=left + up - corner[i]: abs(total - x))
        done.append((value + guess) & 0xFF)
    return done[bpp:]


def _samples(rows: np.ndarray, count: int, depth: int) -> np.ndarray:
    """The first ``count`` samples of every row, as bytes."""
    if depth == 16:
        return rows[:, : 2 * count : 2]
    if depth == 8:
        return rows[:, :count]
    bits = np.unpackbits(rows, axis=1).reshape(len(rows), -1, depth)[:, :count]
    return bits @ (1 << np.arange(depth - 1, -1, -1, dtype=np.uint8))


def png_size(data: bytes) -> tuple[int, int]:
    """Width and height from the header, raising when the file does not fully decode."""
    width, height, _ = _decode(data, pixels=False)
    return width, height


def decode_bgr(data: bytes) -> tuple[int, int, bytes]:
    """Decode to (height, width, bytes): rows from the top, pixels as blue, green, red."""
    width, height, img = _decode(data, pixels=True)
    return height, width, img


def _decode(data: bytes, pixels: bool):
    header = None
    palette = None
    idat = []
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise NotDecodable("missing header or image data")
    width, height, depth, ctype, _, _, interlace = header
    if depth not in _DEPTHS.get(ctype, ()) or interlace > 1 or width == 0 or height == 0:
        raise NotDecodable("unknown PNG layout")
    channels = _CHANNELS[ctype]
    parts = []
    for x, y, dx, dy in _PASSES if interlace else [(0, 0, 1, 1)]:
        columns, rows = -(-(width - x) // dx), -(-(height - y) // dy)
        if columns > 0 and rows > 0:
            parts.append((x, y, dx, dy, columns, rows, -(-columns * channels * depth // 8)))
    try:
        inflater = zlib.decompressobj()
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise NotDecodable("corrupt image data") from exc
    if not inflater.eof or len(raw) < sum(rows * (stride + 1) for *_, rows, stride in parts):
        raise NotDecodable("truncated image data")
    if not pixels:
        return width, height, None
    plane = np.zeros((height, width, channels), dtype=np.uint8)
    start = 0
    for x, y, dx, dy, columns, rows, stride in parts:
        end = start + rows * (stride + 1)
        lines = _unfilter(raw[start:end], rows, stride, max(1, channels * depth // 8))
        plane[y::dy, x::dx] = _samples(lines, columns * channels, depth).reshape(rows, columns, channels)
        start = end
    if ctype == 0 and depth < 8:
        plane *= 255 // ((1 << depth) - 1)
    if ctype == 0 or ctype == 4:
        rgb = np.repeat(plane[:, :, :1], 3, axis=2)
    elif ctype == 3:
        if palette is None or int(plane.max()) >= len(palette):
            raise NotDecodable("bad palette")
        rgb = palette[plane[:, :, 0]]
    else:
        rgb = plane[:, :, :3]
    return width, height, np.ascontiguousarray(rgb[:, :, ::-1]).tobytes()


def encode_png_rgb(height: int, width: int, rgb: bytes) -> bytes:
    """Encode RGB bytes as a PNG (filter 0), used for image output and tests."""
    rows = np.frombuffer(rgb, dtype=np.uint8).reshape(height, width * 3)
    raw = np.hstack([np.zeros((height, 1), dtype=np.uint8), rows]).tobytes()

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return PNG_SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
