"""Words of many texts at once, as places in their UTF-8 bytes, and a filter for their hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BYTES = np.arange(256)
#: Everything but blanks and control characters that separate lines (space and 0x09 to 0x0D).
NO_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: ASCII letters and digits, and all of every character beyond ASCII.
LETTERS_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Words of 64 bits in a hash filter: 32 MB.
FILTER_WORDS = 1 << 22


def word_places(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, ideographs: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and row of every word, a longest stretch of bytes that are ``inside``; no word spans two rows.

    With ``ideographs``, each character from U+3000 to U+9FFF is a word of its own.
    """
    marks = np.zeros(len(data) + 2, bool)
    marks[1:-1] = inside[data]
    starts, ends = marks[1:-1] & ~marks[:-2], marks[1:-1] & ~marks[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = marks[edges + 1]
    ends[edges - 1] = marks[edges]
    if ideographs:
        lead = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))  # first of three bytes
        after, before = lead[lead + 3 < len(data)] + 3, lead[lead > 0] - 1
        starts[after], ends[before] = marks[after + 1], marks[before + 1]
        starts[lead] = ends[lead + 2] = True
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(offsets, first, "right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z as a to z."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each 64-bit hash in the only column of a table.

    The filter has a fixed size, however many hashes there are. It knows them
    all, and the more there are, the more others it takes for one of them.
    """
    name = hashes.columns[0]
    word = F.pmod(F.shiftrightunsigned(name, 6), F.lit(FILTER_WORDS))
    bits = F.bit_or(F.expr(f"shiftleft(1L, cast({name} & 63 AS INT))"))
    rows = hashes.groupBy(word.alias("word")).agg(bits.alias("bits")).toArrow()  # 16 bytes for each of at most FILTER_WORDS
    table = np.zeros(FILTER_WORDS, np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def in_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter knows each hash."""
    bits = hashes.view(np.uint64)
    return (table[(bits >> np.uint64(6)) % np.uint64(len(table))] >> (bits & np.uint64(63))) & np.uint64(1) != 0
