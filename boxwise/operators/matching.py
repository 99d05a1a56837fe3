"""Suppression and matching of detections, one image at a time.

Matching works on plain columns of many images at once. All else here works on
one row per (image, run, checkpoint): the distinct detections of that image as an
array sorted by confidence descending and det_idx ascending. The arrays of many
images are walked with one array operation a step, so no per-object shuffle is
needed. Images are bounded by the model's output, not by the size of a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwise.functions.geometry import inter_sql, iou_sql, passes_sql, union_sql

# IoU thresholds in integer percent: 50, 55, ..., 95.
THRESHOLDS = list(range(50, 100, 5))

DETECTION_FIELDS = ["det_idx", "class_id", "confidence", "x1", "y1", "x2", "y2"]

_SUPPRESSED_TYPE = (
    "array<struct<nconf:double,det_idx:int,class_id:int,confidence:double,"
    "x1:double,y1:double,x2:double,y2:double,kept_by:int>>"
)
MATCHED_TYPE = "array<struct<det_idx:int,class_id:int,confidence:double,ann_idx:int,iou:double,tp:array<boolean>>>"
CORNERS = ["x1", "y1", "x2", "y2"]
#: Detections that are matched as one table, about.
DETECTIONS_AT_ONCE = 50_000
#: Pairs of a detection and an object that are compared in one step, about.
PAIRS_AT_ONCE = 1_000_000


def detection_groups(predictions: DataFrame, keys: tuple[str, ...] = ("image_path", "run_id", "checkpoint")) -> DataFrame:
    """Distinct detections per image, run and checkpoint, in walk order.

    Copies of a delivered row are identical, so ``collect_set`` drops them
    inside the aggregation buffer; sorting on the negated confidence puts the
    most confident box first, ties by det_idx.
    """
    det = F.struct(
        (-F.col("confidence")).alias("nconf"),
        *[F.col(c) for c in DETECTION_FIELDS],
    )
    return predictions.groupBy(*keys).agg(F.array_sort(F.collect_set(det)).alias("dets"))


def _values(structs: pa.StructArray, *names: str) -> list[np.ndarray]:
    """Fields as doubles; null is not a number, so that no comparison with it holds."""
    return [structs.field(n).cast(pa.float64()).to_numpy(zero_copy_only=False) for n in names]


def list_owners(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of the lists, the row that it stands in, and the length of every list."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.repeat(np.arange(len(lists)), lengths), lengths


def lists_of(rows: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    """One list for each of ``n`` rows of the values that stand in it, in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), values)


def _overlap(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intersection and union of boxes (rows x1, y1, x2, y2), as in :mod:`boxwise.functions.geometry`."""
    wide = np.maximum(0.0, np.minimum(a[2], b[2]) - np.maximum(a[0], b[0]))
    high = np.maximum(0.0, np.minimum(a[3], b[3]) - np.maximum(a[1], b[1]))
    areas = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1])
    return wide * high, areas - wide * high


def _share(inter: np.ndarray, union: np.ndarray) -> np.ndarray:
    return np.where(union == 0, 0.0, inter / np.where(union == 0, 1.0, union))


def _suppressors(rows: np.ndarray, classes: np.ndarray, boxes: np.ndarray, iou: float) -> np.ndarray:
    """For each detection in walk order, the place of the kept one that drops it, or -1.

    The first undecided box of every image and class is kept, and decides all
    later ones that it overlaps; then comes the next one, for all images at once.
    """
    by = np.full(len(rows), -1)
    left = np.lexsort((classes, rows))
    while len(left):
        first = np.concatenate([[True], (rows[left[1:]] != rows[left[:-1]]) | (classes[left[1:]] != classes[left[:-1]])])
        leaders, left = left[np.flatnonzero(first)[np.cumsum(first) - 1]][~first], left[~first]
        dropped = _share(*_overlap(boxes[:, leaders], boxes[:, left])) > iou
        by[left[dropped]] = leaders[dropped]
        left = left[~dropped]
    return by


def suppressed(dets: str = "dets", iou: float = 0.7) -> Column:
    """Greedy non-maximum suppression per class over a sorted detection array.

    Each box gets ``kept_by``: the det_idx of the first already kept box of its
    class (in walk order) whose IoU with it exceeds ``iou``; null means kept.
    Dropped boxes never suppress others.
    """

    def suppress(lists: pa.Array) -> pa.Array:
        found, (rows, _) = lists.flatten(), list_owners(lists)
        (classes,), boxes = _values(found, "class_id"), np.stack(_values(found, *CORNERS))
        by = _suppressors(rows, classes, boxes, iou)
        names = ["nconf", *DETECTION_FIELDS]
        kept_by = found.field("det_idx").take(pa.array(by, mask=by < 0))
        return lists_of(rows, len(lists), pa.StructArray.from_arrays([*map(found.field, names), kept_by], [*names, "kept_by"]))

    return F.arrow_udf(suppress, _SUPPRESSED_TYPE)(dets)


def _best_objects(rows: np.ndarray, dets: np.ndarray, lengths: np.ndarray, objects: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each detection the place of the object that it picks (-1: none), their IoU and the number of thresholds passed.

    ``dets`` and ``objects`` have the rows class, x1, y1, x2, y2, and objects a last one, ann_idx.
    """
    best, shares, passed = np.full(len(rows), -1), np.full(len(rows), np.nan), np.zeros(len(rows), np.int64)
    starts, pairs = np.cumsum(lengths) - lengths, np.concatenate([[0], np.cumsum(lengths[rows])])
    begin = 0
    while begin < len(rows):
        end = max(begin + 1, int(np.searchsorted(pairs, pairs[begin] + PAIRS_AT_ONCE, "right")) - 1)
        n = lengths[rows[begin:end]]
        det = np.repeat(np.arange(begin, end), n)
        obj = np.arange(len(det)) + np.repeat(starts[rows[begin:end]] - (np.cumsum(n) - n), n)
        same = dets[0, det] == objects[0, obj]
        det, obj = det[same], obj[same]
        inter, union = _overlap(objects[1:5, obj], dets[1:, det])
        share = _share(inter, union)
        order = np.lexsort((objects[5, obj], -share, det))
        order = order[np.concatenate([[True], det[order[1:]] != det[order[:-1]]])] if len(order) else order
        own = det[order]
        best[own], shares[own] = obj[order], share[order]
        passed[own] = sum((100.0 * inter[order] >= t * union[order]).astype(np.int64) for t in THRESHOLDS)
        begin = end
    return best, shares, passed


def first_passes(rows: np.ndarray, best: np.ndarray, passed: np.ndarray) -> np.ndarray:
    """True-positive flags, one row for each detection in walk order and one column for each threshold.

    A detection that passes at a threshold is a true positive unless an earlier
    one of the same image has picked the same object and passed there.
    """
    order, levels = np.lexsort((best, rows)), len(THRESHOLDS) + 1
    new = np.concatenate([[True], (rows[order[1:]] != rows[order[:-1]]) | (best[order[1:]] != best[order[:-1]])])[: len(order)]
    base = np.cumsum(new) * levels
    most = np.maximum.accumulate(base + passed[order])
    earlier = np.zeros(len(rows), np.int64)
    earlier[order[1:]] = np.where(new[1:], 0, most[:-1] - base[1:])
    steps = np.arange(len(THRESHOLDS))
    return (steps < passed[:, None]) & (steps >= earlier[:, None])


def match_rows(found: pa.StructArray, ann_idx: pa.Array, iou: pa.Array, flags: np.ndarray) -> pa.StructArray:
    """Detections with the object that each picks, their IoU and one flag per threshold."""
    ends = pa.array(np.arange(len(found) + 1) * len(THRESHOLDS), pa.int32())
    columns = [*map(found.field, ("det_idx", "class_id", "confidence")), ann_idx, iou, pa.ListArray.from_arrays(ends, pa.array(flags.ravel()))]
    return pa.StructArray.from_arrays(columns, ["det_idx", "class_id", "confidence", "ann_idx", "iou", "tp"])


def _walk(groups: np.ndarray, found: pa.StructArray) -> np.ndarray:
    """Places of the distinct detections, group by group, by falling confidence and rising det_idx."""
    columns = [pc.fill_null(found.field(n).cast(pa.float64()), -np.inf).to_numpy(zero_copy_only=False) for n in DETECTION_FIELDS]
    unsure = -columns.pop(DETECTION_FIELDS.index("confidence"))
    unsure[found.field("confidence").is_null().to_numpy(zero_copy_only=False)] = -np.inf  # first, as in an ascending sort
    keys = [groups, unsure, *columns]
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([(k[order[1:]] != k[order[:-1]]) & ~((k != k)[order[1:]] & (k != k)[order[:-1]]) for k in keys], axis=0)
    return order[new]


def matched_detections(predictions: DataFrame, truth: DataFrame, iou: float = 0.7) -> DataFrame:
    """The detections that survive suppression, each with its object, IoU and one flag per threshold.

    ``predictions`` are raw model output, ``truth`` has ``image_path`` and
    ``objects``; images without truth are left out. Copies of a row count once.
    A detection picks the object of its class with the highest IoU, ties to the
    lowest ann_idx. At threshold t it is a true positive when 100 * intersection
    >= t * union and no earlier detection picked the same object and passed.

    Both tables are dealt out by image, about ``DETECTIONS_AT_ONCE`` rows to a
    part, and each part is walked as plain columns.
    """

    def match(rows: pa.Table, images: pa.Table) -> pa.Table:
        paths = pa.chunked_array([*images["true_path"].chunks, *rows["image_path"].chunks], pa.string()).combine_chunks()
        codes = paths.dictionary_encode().indices.fill_null(-1).to_numpy()
        true_codes, codes = codes[: len(images)], codes[len(images) :]
        # An inner join by path: an image that is listed twice meets its detections twice.
        by_code = np.argsort(true_codes, kind="stable")
        first, last = (np.searchsorted(true_codes[by_code], codes, side) for side in ("left", "right"))
        times = np.where(codes < 0, 0, last - first)
        places = np.repeat(np.arange(len(codes)), times)
        image = by_code[np.arange(len(places)) - np.repeat(np.cumsum(times) - times - first, times)]

        rows, groups = rows.take(pa.array(places)), image
        for name in ("run_id", "checkpoint"):
            own = rows[name].combine_chunks().dictionary_encode(null_encoding="encode")
            groups = groups * (len(own.dictionary) + 1) + own.indices.to_numpy()
        found = rows.select(DETECTION_FIELDS).combine_chunks().to_struct_array()
        found = found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found
        walk = _walk(groups, found)
        values = np.stack(_values(found.take(pa.array(walk)), "class_id", *CORNERS))
        kept_ones = np.flatnonzero(_suppressors(groups[walk], values[0], values[1:], iou) < 0)
        walk, values = walk[kept_ones], values[:, kept_ones]
        objects = images["true_objects"].combine_chunks()
        true = objects.flatten()
        best, shares, passed = _best_objects(image[walk], values, list_owners(objects)[1], np.stack(_values(true, "class_id", *CORNERS, "ann_idx")))
        none = best < 0
        picked = true.field("ann_idx").take(pa.array(best, mask=none))
        flags = first_passes(groups[walk], best, passed)
        out = match_rows(found.take(pa.array(walk)), picked, pa.array(shares, mask=none), flags)
        keys = rows.select(["run_id", "checkpoint", "image_path"]).take(pa.array(walk))
        return pa.Table.from_arrays([*keys.columns, *out.flatten()], [*keys.column_names, *(f.name for f in out.type)])

    part = F.pmod(F.xxhash64("image_path"), F.lit(1 + predictions.count() // DETECTIONS_AT_ONCE)).alias("part")
    dealt = predictions.select(part, "run_id", "checkpoint", "image_path", *DETECTION_FIELDS).groupBy("part")
    fields = MATCHED_TYPE.removeprefix("array<struct<").removesuffix(">>")
    schema = f"run_id string, checkpoint string, image_path string, {fields.replace(':', ' ').replace(',', ', ')}"
    # Predictions may come from the same images as the truth, so its columns get names of their own.
    true = truth.select(part, F.col("image_path").alias("true_path"), F.col("objects").alias("true_objects"))
    return dealt.cogroup(true.groupBy("part")).applyInArrow(match, schema)


def kept(boxes: str = "boxes", min_confidence: float | None = None) -> str:
    """SQL for the boxes that survive suppression, optionally above a confidence cut."""
    cut = "" if min_confidence is None else f" AND b.confidence > {float(min_confidence)!r}D"
    return f"filter({boxes}, b -> b.kept_by IS NULL{cut})"


def picks(dets: str, truth: str, same_class: bool = True) -> Column:
    """For each detection, the true object it picks: highest IoU, ties to the lowest ann_idx.

    ``best`` is null when the image holds no candidate object.
    """
    cands = f"filter({truth}, o -> o.class_id = d.class_id)" if same_class else truth
    best = (
        f"array_min(transform({cands}, o -> named_struct("
        f"'niou', -{iou_sql('o', 'd')}, 'ann_idx', o.ann_idx, 'true_class', o.class_id,"
        f" 'inter', {inter_sql('o', 'd')}, 'uni', {union_sql('o', 'd')})))"
    )
    return F.expr(
        f"transform({dets}, d -> named_struct('det_idx', d.det_idx, 'class_id', d.class_id,"
        f" 'confidence', d.confidence, 'best', {best}))"
    )


def true_positives(picked: str = "picked", thresholds: list[int] = THRESHOLDS) -> Column:
    """Per picked detection, one flag per threshold.

    At threshold t a detection is a true positive when 100 * intersection >=
    t * union with its object and no earlier detection in walk order picked
    the same object and passed at t.
    """
    ts = ", ".join(str(t) for t in thresholds)
    passes_d = passes_sql("d.best.inter", "d.best.uni", "t")
    passes_e = passes_sql("e.best.inter", "e.best.uni", "t")
    flags = (
        f"transform(array({ts}), t -> d.best.ann_idx IS NOT NULL AND {passes_d}"
        f" AND NOT exists(slice({picked}, 1, i), e -> coalesce(e.best.ann_idx = d.best.ann_idx, false) AND {passes_e}))"
    )
    return F.expr(
        f"transform({picked}, (d, i) -> named_struct('det_idx', d.det_idx, 'class_id', d.class_id,"
        f" 'confidence', d.confidence, 'ann_idx', d.best.ann_idx, 'true_class', d.best.true_class,"
        f" 'iou', CASE WHEN d.best.ann_idx IS NULL THEN NULL ELSE -d.best.niou END, 'tp', {flags}))"
    )
