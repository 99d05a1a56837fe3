"""Runs of words that repeat with a period, as in loops of generated or scraped text.

Short periods are found by comparing the text with itself, shifted by each of
them. For longer ones the text is looked at on several scales: on each, the
smallest word hash of every window is picked. Inside a run the same places are
picked again one period later, so places with equal surroundings at about that
distance are seeds, and every seed is extended word by word as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwise.llm.blocks import byte_blocks, mixed, range_hashes
from boxwise.llm.words import NO_SPACE, word_places

#: A run has at least so many words, and holds its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Periods below this are compared directly; a power of two.
FIRST_SCALE = 32

RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _shifted_spans(words: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every stretch that equals itself one period later for long enough."""
    same = np.flatnonzero(words[period:] == words[:-period])
    breaks = np.flatnonzero(np.diff(same) != 1) + 1
    first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(same)]])
    sizes = last - first
    long = np.flatnonzero(sizes >= max(1, LEAST_WORDS - period, (LEAST_TIMES - 1) * period))
    return [(int(same[first[k]]), int(sizes[k]) + period, period) for k in long]


def _equal_words(one: np.ndarray, other: np.ndarray) -> int:
    """Number of equal words before the first different pair."""
    done, step = 0, 256
    while done < min(len(one), len(other)):
        size = min(step, len(one) - done, len(other) - done)
        different = np.flatnonzero(one[done : done + size] != other[done : done + size])
        if len(different):
            return done + int(different[0])
        done, step = done + size, 2 * step
    return done


def _seeds(words: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """(period, place) pairs that may lie in a run with a period of at least FIRST_SCALE, in order of both."""
    names = mixed(words.astype(np.uint64) + np.uint64(1))
    bits = np.uint64(len(words).bit_length())
    places = np.uint64((1 << int(bits)) - 1)
    least, width = (names & ~places) | np.arange(len(words), dtype=np.uint64), 1
    found = []
    while LEAST_TIMES * width <= longest:
        # A name stands for as many words as the window has; equal words have equal names.
        longer = mixed(names[:-width] * np.uint64(0x9E3779B97F4A7C15) + names[width:])
        if width >= FIRST_SCALE:
            picked = (least & places).astype(np.int64)
            picked = picked[np.concatenate([[True], picked[1:] != picked[:-1]])]
            picked = picked[picked < len(longer)]
            around = longer[picked]
            order = np.argsort(around, kind="stable")
            place, around = picked[order], around[order]
            apart = np.diff(place)
            near = (around[1:] == around[:-1]) & (apart >= width) & (apart < 2 * width)
            found.append(np.stack([apart[near], place[:-1][near]], axis=1))
        least, names, width = np.minimum(least[:-width], least[width:]), longer, 2 * width
    pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
    yield from map(tuple, pairs.tolist())


def word_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence as rows (start, length, period), in order.

    ``words`` holds a number for each word. Texts may follow each other, each
    ended by a number of its own; ``longest`` is the most words that one has.
    """
    spans = [s for p in range(1, min(FIRST_SCALE, longest // LEAST_TIMES + 1)) for s in _shifted_spans(words, p)]
    last_period, end = 0, 0
    for period, place in _seeds(words, longest):
        if period == last_period and place < end:
            continue  # inside the stretch that an earlier seed gave
        start = place - _equal_words(words[:place][::-1], words[: place + period][::-1][: place])
        end = place + _equal_words(words[place:], words[place + period :])
        last_period = period
        if end - start >= (LEAST_TIMES - 1) * period:
            spans.append((start, end - start + period, period))
    # Multiples of a run's smallest period give the same stretch again.
    found = np.array(sorted(spans), np.int64).reshape(-1, 3)
    return found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(1)])] if len(found) else found


def _block_result(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    rows = len(offsets) - 1
    starts, ends, owners = word_places(data, offsets, NO_SPACE)
    sizes = np.bincount(owners, minlength=rows)
    _, numbers = np.unique(range_hashes(data, starts, ends), return_inverse=True)
    firsts = np.cumsum(sizes + 1) - sizes - 1
    words = np.zeros(len(starts) + rows, np.int32)
    places = np.arange(len(starts)) + owners
    words[places], words[firsts + sizes] = numbers, len(starts) + np.arange(rows)
    runs = word_runs(words, int(sizes.max()))

    run_owner = np.searchsorted(firsts, runs[:, 0], "right") - 1
    fields = [pa.array(x) for x in (runs[:, 0] - firsts[run_owner], runs[:, 1], runs[:, 2])]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(run_owner, minlength=rows))]).astype(np.int32)
    found = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))

    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(repeats)[places] == 0)
    # Each kept word is copied with the byte after it, which becomes a blank; a text's last word has none.
    last = np.ones(len(kept), bool)
    last[:-1] = owners[kept][1:] != owners[kept][:-1]
    copied = ends[kept] - starts[kept] + ~last
    until = np.cumsum(copied)
    source = np.arange(until[-1] if len(kept) else 0) + np.repeat(starts[kept] - until + copied, copied)
    text = data[np.minimum(source, len(data) - 1)] if len(source) else np.zeros(0, np.uint8)
    text[until[~last] - 1] = 32
    bytes_of = np.bincount(owners[kept], copied, minlength=rows).astype(np.int64)
    text_bounds = np.concatenate([[0], np.cumsum(bytes_of)]).astype(np.int32)
    return found, pa.StringArray.from_buffers(rows, pa.py_buffer(text_bounds.tobytes()), pa.py_buffer(text.tobytes()))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in byte_blocks(batch.column(1)):
            found, text = _block_result(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], found, text], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All periodic runs of every text: ``doc_id``, ``runs`` and ``collapsed``.

    Words are what stands between blanks, tabs and line ends, numbered from 0.
    A run is a stretch whose words equal those one period before, for the
    smallest such period, of at least six words and four periods, which no
    neighbouring word extends. ``runs`` is ordered by start and period.
    ``collapsed`` is the text without the repeats: of each run only the first
    period stays, and single blanks join the words.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each input
    row gives one row, repeated ids included. Texts that are null, empty or
    blank have no runs and an empty ``collapsed``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_find, f"doc_id {kind}, runs {RUNS_TYPE}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shorter
    period. Without runs its four columns are null.
    """
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    longest = F.array_min(order)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    found = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"), text.alias("lines"), "collapsed")
    length, period = -F.col("longest.less"), F.col("longest.period")
    return found.select(
        "doc_id",
        "n_runs",
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
