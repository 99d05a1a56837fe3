"""Precision-recall curves and average precision without one task per class.

A curve orders every detection of a (run, checkpoint, class) group by
confidence descending, image_path, det_idx. A whole class of a large run does
not fit one task, so the order is split into buckets of about equally many
detections, wherever their confidences lie. Each bucket is sorted and ranked on
its own, for all IoU thresholds at once. What it needs of the others is small:
how many detections and true positives come before it, and the best precision
of all later buckets, which the envelope (the best precision at this or any
later rank) takes in. Groups of one bucket need neither.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 200_000
#: Detections that are handed to a task at once, about; a larger bucket stays whole.
ROWS_AT_ONCE = 100_000


def _bucketed(rows: DataFrame, group_cols: list[str], rows_per_bucket: int) -> DataFrame:
    """Add ``bucket``, counted from the highest confidences of a group; equal confidences share one.

    Detections of groups that need more than one bucket are counted in steps of a
    thousandth of their confidence, so the steps are as fine near 0, where most
    raw output lies. Each bucket but the first begins at one step, and every task
    gets these: one number for each ``rows_per_bucket`` detections. ``split``
    marks groups of more than one bucket.
    """
    step = F.floor(1000 * F.log(F.greatest(F.col("confidence"), F.lit(1e-300))))
    long = rows.groupBy(*group_cols).count().where(F.col("count") > rows_per_bucket)
    counts = rows.join(F.broadcast(long), group_cols, "left_semi").groupBy(*group_cols, step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*group_cols).orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    bucket = F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / rows_per_bucket)
    firsts = counts.withColumn("bucket", bucket).where("bucket > 0").groupBy(*group_cols, "bucket").agg(F.max("step").alias("first"))
    firsts = firsts.groupBy(*group_cols).agg(F.collect_list("first").alias("firsts")).persist()  # read by every step, and small
    passed = F.size(F.filter("firsts", lambda first: step <= first))
    found = rows.join(F.broadcast(firsts), group_cols, "left")
    found = found.withColumn("bucket", F.when(F.col("firsts").isNull(), 0).otherwise(passed))
    return found.withColumn("split", F.col("firsts").isNotNull()).drop("firsts")


class _Curve:
    """One bucket in order, with a column for each curve: true positives, ranks, precision and envelope.

    ``edge`` has what comes before the bucket and the best precision of later ones, as far as they are known.
    """

    def __init__(self, table: pa.Table, edge: dict):
        self.table = table
        self.hits = self._flags("tp")
        counted = self._flags("counted") if "counted" in table.column_names else np.ones((len(table), 1), bool)
        self.ranks, self.found = np.cumsum(counted, axis=0), np.cumsum(self.hits, axis=0)
        if before := edge.get("before"):
            self.ranks = self.ranks + np.array(before["counted"])
            self.found = self.found + np.array(before["tp"])
        self.precision = self.found / np.maximum(self.ranks, 1)
        self.envelope = np.maximum.accumulate(self.precision[::-1], axis=0)[::-1]
        if later := edge.get("later"):
            self.envelope = np.maximum(self.envelope, np.array(later))

    def _flags(self, name: str) -> np.ndarray:
        return self.table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(self.table), -1)

    def keys(self, names: list[str]) -> dict[str, pa.Array]:
        return {name: self.table[name].slice(0, 1) for name in names}


def _curves(table: pa.Table, edges: pa.Table | None, keys: list[str]) -> Iterator[_Curve]:
    """The curves of all buckets in a table."""
    table, codes = table.combine_chunks(), np.zeros(len(table), np.int64)
    for key in keys:
        own = table[key].combine_chunks().dictionary_encode(null_encoding="encode")
        codes = np.unique(codes * len(own.dictionary) + own.indices.to_numpy(), return_inverse=True)[1]
    order = [("", "ascending"), ("confidence", "descending"), ("image_path", "ascending"), ("det_idx", "ascending")]
    table = table.append_column("", pa.array(codes)).sort_by(order).drop_columns("").combine_chunks()
    known = {tuple(edge[f"edge_{key}"] for key in keys): edge for edge in (edges.to_pylist() if edges else ())}
    start = 0
    for n in np.bincount(codes).tolist():
        bucket = table.slice(start, n)
        yield _Curve(bucket, known.get(tuple(bucket[key][0].as_py() for key in keys), {}) if known else {})
        start += n


def _in_buckets(
    rows: DataFrame, group_cols: list[str], rows_per_bucket: int, summed: Callable[[_Curve], pa.Table], schema: str
) -> DataFrame:
    """What ``summed`` makes of every bucket, after each knows what it needs of the others.

    Tasks get many small buckets at once. What a bucket needs of the others comes
    beside its detections, once, and not with each of them.
    """
    keys = [*group_cols, "bucket"]
    total, largest = rows.groupBy(*group_cols).count().agg(F.sum("count"), F.max("count")).first()
    part = F.pmod(F.xxhash64(*keys), F.lit(1 + (total or 0) // ROWS_AT_ONCE))

    def dealt(buckets: DataFrame, edges: DataFrame | None, each: Callable[[_Curve], pa.Table], schema: str) -> DataFrame:
        def made(table: pa.Table, edges: pa.Table | None = None) -> pa.Table:
            return pa.concat_tables(map(each, _curves(table, edges, keys)))

        parts = buckets.withColumn("part", part).groupBy("part")
        if edges is None:
            return parts.applyInArrow(lambda table: made(table), schema)
        # Edges come from the same detections, so their keys get names of their own.
        named = edges.select(part.alias("part"), *(F.col(k).alias(f"edge_{k}") for k in keys), *(c for c in edges.columns if c not in keys))
        return parts.cogroup(named.groupBy("part")).applyInArrow(lambda table, edges: made(table, edges), schema)

    if (largest or 0) <= rows_per_bucket:
        return dealt(rows.withColumn("bucket", F.lit(0)), None, summed, schema)
    rows = _bucketed(rows, group_cols, rows_per_bucket)
    counts = ["tp", "counted"] if "counted" in rows.columns else ["tp"]
    cells = rows.where("split").select(*keys, F.posexplode(F.arrays_zip(*counts)).alias("curve", "c"))
    counted = F.sum(F.col("c.counted").cast("long")) if "counted" in counts else F.count(F.lit(1))
    cells = cells.groupBy(*keys, "curve").agg(counted.alias("counted"), F.sum(F.col("c.tp").cast("long")).alias("tp"))
    earlier = Window.partitionBy(*group_cols, "curve").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*keys, "curve", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("counted", "tp")))
    in_order = F.array_sort(F.collect_list(F.struct("curve", "counted", "tp")))
    before = cells.groupBy(*keys).agg(in_order.alias("b"))
    before = before.select(*keys, F.struct(F.col("b.counted").alias("counted"), F.col("b.tp").alias("tp")).alias("before")).persist()

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    key_schema = ", ".join(f"`{k}` {kinds[k]}" for k in keys)

    def best(curve: _Curve) -> pa.Table:
        return pa.table({**curve.keys(keys), "best": pa.array([curve.precision.max(axis=0).tolist()], pa.list_(pa.float64()))})

    tops = dealt(rows.where("split").drop("split"), before, best, f"{key_schema}, best array<double>")
    tops = tops.select(*keys, F.posexplode("best").alias("curve", "best"))
    after = Window.partitionBy(*group_cols, "curve").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select(*keys, "curve", F.coalesce(F.max("best").over(after), F.lit(0.0)).alias("best"))
    tops = tops.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("curve", "best"))).alias("t")).select(*keys, F.col("t.best").alias("later"))
    return dealt(rows.drop("split"), before.join(tops, keys), summed, schema)  # one edge for each bucket of a split group


def ranked_curve(rows: DataFrame, group_cols: list[str], flags: int = 1, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Rank, running true positives, precision and envelope per detection.

    ``rows`` holds ``group_cols``, confidence, image_path, det_idx and ``tp``,
    an array of ``flags`` booleans: one curve per flag (IoU threshold) over the
    same detection order, so every detection is ranked once for all of them.
    (image_path, det_idx) must be unique inside a group.

    Adds ``rank``, and arrays ``cum_tp``, ``precision`` and ``envelope`` with
    one entry per flag, plus ``last_of_confidence`` marking the last rank of
    each confidence value (equal confidences always share a bucket).
    """
    columns = [*group_cols, "confidence", "image_path", "det_idx", "tp"]
    rows = rows.select(*columns)

    def whole(curve: _Curve) -> pa.Table:
        ends = pa.array(np.arange(len(curve.table) + 1) * flags, pa.int32())
        lists = lambda values: pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(values).ravel()))
        confidence = curve.table["confidence"].to_numpy()
        return pa.table(
            {
                **{c: curve.table[c] for c in columns},
                "rank": curve.ranks[:, 0],
                "cum_tp": lists(curve.found),
                "precision": lists(curve.precision),
                "envelope": lists(curve.envelope),
                "last_of_confidence": np.append(confidence[1:] != confidence[:-1], True),
            }
        )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    schema = f"{kinds}, rank bigint, cum_tp array<bigint>, precision array<double>, envelope array<double>, last_of_confidence boolean"
    return _in_buckets(rows, group_cols, rows_per_bucket, whole, schema)


def average_precisions(rows: DataFrame, group_cols: list[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Average precision of every group with a true positive, as array ``ap`` with one entry per flag of ``tp``.

    ``rows`` are those of :func:`ranked_curve` with the ``support`` of their
    group. An array ``counted`` may leave detections out of some of the curves.
    With support n the k-th true positive covers (100k div n) - (100(k-1) div n)
    points of the 101-point recall grid, plus the zero point for k = 1; the
    points of all n true positives add up to 101.
    """
    optional = ["counted"] if "counted" in rows.columns else []
    rows = rows.select(*group_cols, "confidence", "image_path", "det_idx", "tp", "support", *optional)

    def covered(curve: _Curve) -> pa.Table:
        support, k = curve.table["support"][0].as_py(), curve.found
        points = np.where(curve.hits, 100 * k // support - 100 * (k - 1) // support + (k == 1), 0)
        ap = (curve.envelope * points).sum(axis=0) / 101
        return pa.table({**curve.keys(group_cols), "ap": pa.array([ap.tolist()], pa.list_(pa.float64())), "found": [bool(curve.hits.any())]})

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in group_cols) + ", ap array<double>, found boolean"
    parts = _in_buckets(rows, group_cols, rows_per_bucket, covered, schema).where("found")
    sums = parts.select(*group_cols, F.posexplode("ap").alias("curve", "ap")).groupBy(*group_cols, "curve").agg(F.sum("ap").alias("ap"))
    return sums.groupBy(*group_cols).agg(F.array_sort(F.collect_list(F.struct("curve", "ap"))).alias("s")).select(*group_cols, F.col("s.ap").alias("ap"))
