"""Dataset preparation: pair scanned images with label files and validate label lines.

A label line is ``<class id> x0 y0 x1 y1 ...`` with vertices normalised to
0..1. Every label file is parsed inside the row of its image with array
expressions, so preparing a dataset needs a single join of images to label
files and no shuffle per object.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwise.functions.expressions import INTEGER_RE, NUMBER_RE, label_path_of, parent_dir
from boxwise.functions.geometry import iou_sql
from boxwise.functions.png import NotDecodable, decode_bgr
from boxwise.sources.images import image_catalog, image_size, locate_images
from boxwise.sources.manifests import class_maps, dataset_classes, dataset_splits

OBJECT_FIELDS = ["ann_idx", "class_id", "x1", "y1", "x2", "y2"]

# A pixel place is stored as an int; lines with a coordinate that gives none are rejected.
_FITS = "try_cast(cast(t AS DOUBLE) * greatest(coalesce(width, 1), coalesce(height, 1)) AS INT) IS NOT NULL"

# Parsed label lines: number, trimmed text, tokens and the first rule the line breaks.
_PARSED_LINES = f"""
transform(
  transform(split(regexp_replace(label_text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n'),
            (l, i) -> named_struct('line_no', i + 1, 'text', regexp_replace(l, '^\\\\s+|\\\\s+$', ''))),
  l -> named_struct(
    'line_no', l.line_no,
    'text', l.text,
    'cls', try_cast(split(l.text, '\\\\s+')[0] AS INT),
    'nums', slice(split(l.text, '\\\\s+'), 2, greatest(size(split(l.text, '\\\\s+')) - 1, 0)),
    'reason', CASE
      WHEN l.text = '' THEN 'blank'
      WHEN NOT split(l.text, '\\\\s+')[0] RLIKE '{INTEGER_RE}' THEN 'bad_class'
      WHEN NOT coalesce(array_contains(map_keys(class_names),
                                       try_cast(split(l.text, '\\\\s+')[0] AS INT)), false) THEN 'unknown_class'
      WHEN NOT forall(slice(split(l.text, '\\\\s+'), 2, greatest(size(split(l.text, '\\\\s+')) - 1, 0)),
                      t -> t RLIKE '{NUMBER_RE}' AND {_FITS}) THEN 'bad_number'
      WHEN size(split(l.text, '\\\\s+')) < 2 OR size(split(l.text, '\\\\s+')) % 2 = 0 THEN 'odd_count'
    END))
"""

# Valid lines of a decodable image as objects in pixels, in file order.
_OBJECTS = """
CASE WHEN decodable THEN
  transform(filter(parsed_lines, l -> l.reason IS NULL), (l, i) -> named_struct(
    'ann_idx', i,
    'class_id', l.cls,
    'class_name', class_names[l.cls],
    'points', transform(sequence(0, size(l.nums) div 2 - 1), k -> named_struct(
        'x', try_cast(cast(l.nums[2 * k] AS DOUBLE) * width AS INT),
        'y', try_cast(cast(l.nums[2 * k + 1] AS DOUBLE) * height AS INT)))))
ELSE array() END
"""


def paired_images(manifests: DataFrame, image_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """Scanned images whose label file exists, with decoded size, label text and class map.

    ``a.jpg`` and ``a.png`` share one label file and both pair with it.
    """
    located = locate_images(image_files.select("path", "content"), dataset_splits(manifests)).filter("scanned")
    sized = located.select(
        F.col("path").alias("image_path"), "dataset", "split", "label_path", image_size(F.col("content")).alias("info")
    ).select("image_path", "dataset", "split", "label_path", "info.*")
    labels = label_files.select(F.col("path").alias("label_path"), F.col("content").alias("label_text"))
    maps = class_maps(manifests)
    return sized.join(labels, "label_path").join(maps, "dataset", "left")


def _with_objects(paired: DataFrame) -> DataFrame:
    parsed = paired.withColumn("parsed_lines", F.expr(_PARSED_LINES))
    objs = parsed.withColumn("objs", F.expr(_OBJECTS))
    return objs.withColumn(
        "objs",
        F.transform(
            "objs",
            lambda o: o.withField("x1", F.array_min(F.transform(o["points"], lambda p: p["x"])))
            .withField("y1", F.array_min(F.transform(o["points"], lambda p: p["y"])))
            .withField("x2", F.array_max(F.transform(o["points"], lambda p: p["x"])))
            .withField("y2", F.array_max(F.transform(o["points"], lambda p: p["y"]))),
        ),
    )


def prepared_images(manifests: DataFrame, image_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """Kept images, one row each, with the array of their validated objects."""
    return _with_objects(paired_images(manifests, image_files, label_files))


def prepare_annotations(manifests: DataFrame, image_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """One validated true object per label line, in pixels, for every dataset split."""
    imgs = prepared_images(manifests, image_files, label_files)
    return imgs.select("image_path", "dataset", "split", F.explode("objs").alias("o")).select(
        "image_path",
        "dataset",
        "split",
        F.col("o.ann_idx").alias("ann_idx"),
        F.col("o.class_id").alias("class_id"),
        F.col("o.class_name").alias("class_name"),
        F.col("o.points").alias("points"),
        F.col("o.x1").alias("x1"),
        F.col("o.y1").alias("y1"),
        F.col("o.x2").alias("x2"),
        F.col("o.y2").alias("y2"),
    )


def image_objects(manifests: DataFrame, image_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """Each kept image with its size, its ordered objects and, in the same order, their polygons."""
    imgs = prepared_images(manifests, image_files, label_files)
    objects = F.transform("objs", lambda o: F.struct(*[o[f].alias(f) for f in OBJECT_FIELDS]))
    return imgs.select(
        "image_path",
        "dataset",
        "split",
        F.size("objs").alias("n_objects"),
        objects.alias("objects"),
        F.transform("objs", lambda o: o["points"]).alias("polygons"),
        "width",
        "height",
    )


def objects_per_image(manifests: DataFrame, image_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """Each kept image with its ordered objects; an empty array for background images."""
    return image_objects(manifests, image_files, label_files).drop("polygons", "width", "height")


def background_images(manifests: DataFrame, image_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """Scanned images whose label file exists and is empty: they are known to show no object."""
    catalog = image_catalog(manifests, image_files, label_files)
    empty = catalog.filter("scanned AND decodable AND label_state = 'empty'")
    return empty.select(F.col("path").alias("image_path"), "dataset", "split")


def quarantine_label_lines(manifests: DataFrame, image_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """Every non-blank label line of a kept image that preparation rejects, with the reason."""
    paired = paired_images(manifests, image_files, label_files)
    per_file = paired.groupBy("label_path").agg(
        F.first("label_text").alias("label_text"),
        F.first("class_names").alias("class_names"),
        F.max("decodable").alias("any_decodable"),
        F.max("width").alias("width"),
        F.max("height").alias("height"),
    )
    lines = per_file.withColumn("parsed_lines", F.expr(_PARSED_LINES)).select(
        "label_path", "any_decodable", F.explode("parsed_lines").alias("l")
    )
    reason = F.coalesce(F.col("l.reason"), F.when(~F.col("any_decodable"), F.lit("undecodable_image")))
    return (
        lines.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull() & (F.col("reason") != "blank"))
        .select("label_path", F.col("l.line_no").alias("line_no"), "reason", F.col("l.text").alias("line"))
    )


def class_support(manifests: DataFrame, image_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """Objects and images per dataset, split and class, plus an 'all' row per split."""
    imgs = prepared_images(manifests, image_files, label_files).select(
        "image_path", "dataset", "split", F.explode_outer("objs").alias("o")
    ).select("image_path", "dataset", "split", F.col("o.class_id").alias("class_id"))
    per_class = (
        imgs.filter(F.col("class_id").isNotNull())
        .groupBy("dataset", "split", "class_id")
        .agg(F.count(F.lit(1)).alias("objects"), F.countDistinct("image_path").alias("images"))
    )
    names = dataset_classes(manifests).select("dataset", "class_id", "class_name")
    per_class = per_class.join(names, ["dataset", "class_id"], "left")
    totals = imgs.groupBy("dataset", "split").agg(
        F.count("class_id").alias("objects"), F.countDistinct("image_path").alias("images")
    )
    totals = totals.select(
        "dataset", "split", F.lit(None).cast("int").alias("class_id"), F.lit("all").alias("class_name"), "objects", "images"
    )
    cols = ["dataset", "split", "class_id", "class_name", "objects", "images"]
    return per_class.select(cols).unionByName(totals.select(cols))


def dataset_health(manifests: DataFrame, image_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """Data-quality counts per dataset split, zero where nothing applies."""
    splits = dataset_splits(manifests)
    catalog = image_catalog(manifests, image_files, label_files).filter(F.col("split").isNotNull())
    img_counts = catalog.groupBy("dataset", "split").agg(
        F.count(F.lit(1)).alias("images"),
        F.sum(F.when(~F.col("scanned"), 1).otherwise(0)).alias("unscanned"),
        F.sum(F.when(F.col("scanned") & ~F.col("decodable"), 1).otherwise(0)).alias("undecodable"),
        F.sum(F.when(F.col("scanned") & (F.col("label_state") == "missing"), 1).otherwise(0)).alias("missing_labels"),
        F.sum(F.when(F.col("scanned") & (F.col("label_state") == "empty"), 1).otherwise(0)).alias("empty_labels"),
    )
    objects = (
        prepare_annotations(manifests, image_files, label_files).groupBy("dataset", "split").agg(F.count(F.lit(1)).alias("objects"))
    )
    folders = splits.select("dataset", "split", F.col("labels_dir").alias("folder"))
    rejected = (
        quarantine_label_lines(manifests, image_files, label_files)
        .withColumn("folder", parent_dir(F.col("label_path")))
        .join(folders, "folder")
        .groupBy("dataset", "split")
        .agg(F.count(F.lit(1)).alias("rejected_lines"))
    )
    image_labels = image_files.select(label_path_of(F.col("path")).alias("path")).filter(F.col("path").isNotNull())
    orphans = (
        label_files.select("path")
        .join(image_labels, "path", "left_anti")
        .withColumn("folder", parent_dir(F.col("path")))
        .join(folders, "folder")
        .groupBy("dataset", "split")
        .agg(F.count(F.lit(1)).alias("orphan_labels"))
    )
    out = splits.select("dataset", "split")
    for part in (img_counts, objects, rejected, orphans):
        out = out.join(part, ["dataset", "split"], "left")
    counts = ["images", "unscanned", "undecodable", "missing_labels", "empty_labels", "objects", "rejected_lines", "orphan_labels"]
    return out.select("dataset", "split", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def crowded_images(manifests: DataFrame, image_files: DataFrame, label_files: DataFrame, k: int = 10) -> DataFrame:
    """The k kept images of each dataset with the most true objects.

    The rank filter on a literal plans as a per-partition top-k before the
    shuffle, so a dataset holding most images never lands in one task whole.
    """
    per_image = objects_per_image(manifests, image_files, label_files)
    w = Window.partitionBy("dataset").orderBy(F.col("n_objects").desc(), F.col("image_path"))
    return (
        per_image.select("dataset", "image_path", "n_objects", F.row_number().over(w).alias("rank"))
        .filter(F.col("rank") <= k)
        .select("dataset", "rank", "image_path", "n_objects")
    )


def duplicate_label_objects(
    manifests: DataFrame, image_files: DataFrame, label_files: DataFrame, min_iou: float = 0.9
) -> DataFrame:
    """Pairs of same-class objects in one image whose boxes overlap almost fully.

    Pairs are tested inside each image's object array and only qualifying
    pairs are emitted.
    """
    per_image = objects_per_image(manifests, image_files, label_files).filter(F.col("n_objects") > 1)
    pairs = F.expr(
        f"""flatten(transform(objects, a -> transform(
              filter(objects, b -> b.ann_idx > a.ann_idx AND b.class_id = a.class_id
                                   AND {iou_sql('a', 'b')} >= {min_iou}D),
              b -> named_struct('ann_a', a.ann_idx, 'ann_b', b.ann_idx, 'class_id', a.class_id,
                                'iou', {iou_sql('a', 'b')}))))"""
    )
    return per_image.select("image_path", F.explode(pairs).alias("p")).select(
        "image_path", "p.ann_a", "p.ann_b", "p.class_id", "p.iou"
    )


def sample_review_images(
    manifests: DataFrame,
    image_files: DataFrame,
    label_files: DataFrame,
    train_limit: int = 20,
    test_limit: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Exactly min(candidates, limit) kept images per dataset for the train and test splits.

    Candidates are ranked by the MD5 of '<seed>:<image_path>', so the sample
    is reproducible and independent of listing order.
    """
    kept = paired_images(manifests, image_files, label_files).select("image_path", "dataset", "split")
    kept = kept.filter(F.col("split").isin("train", "test"))
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("image_path")))
    w = Window.partitionBy("dataset", "split").orderBy(key, F.col("image_path"))
    limit = F.when(F.col("split") == "train", F.lit(train_limit)).otherwise(F.lit(test_limit))
    ranked = kept.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= F.lit(max(train_limit, test_limit))).filter(F.col("rank") <= limit).select(
        "dataset", "split", "image_path", "rank"
    )


_CHANNEL_SUMS = T.StructType(
    [T.StructField("n", T.LongType())]
    + [T.StructField(f"{k}_{c}", T.LongType()) for k in ("s", "q") for c in "bgr"]
)


@F.pandas_udf(_CHANNEL_SUMS)
def _channel_sums(content: pd.Series) -> pd.DataFrame:
    import numpy as np

    rows = []
    for blob in content:
        try:
            h, w, data = decode_bgr(bytes(blob))
        except (NotDecodable, TypeError):
            rows.append((0,) + (0,) * 6)
            continue
        px = np.frombuffer(data, dtype=np.uint8).reshape(-1, 3).astype(np.int64)
        s = px.sum(axis=0)
        q = (px * px).sum(axis=0)
        rows.append((h * w, int(s[0]), int(s[1]), int(s[2]), int(q[0]), int(q[1]), int(q[2])))
    return pd.DataFrame(rows, columns=[f.name for f in _CHANNEL_SUMS.fields])


def channel_statistics(manifests: DataFrame, image_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """Per dataset and colour channel, mean and population std of training pixels scaled to 0..1.

    Each image contributes exact integer sums and sums of squares; only those
    partial sums are shuffled.
    """
    kept = paired_images(manifests, image_files, label_files).filter((F.col("split") == "train") & F.col("decodable"))
    content = image_files.select(F.col("path").alias("image_path"), "content")
    sums = kept.select("image_path", "dataset").join(content, "image_path").select(
        "dataset", _channel_sums(F.col("content")).alias("s")
    )
    agg = sums.groupBy("dataset").agg(
        F.sum("s.n").alias("n"), *[F.sum(f"s.{k}_{c}").alias(f"{k}_{c}") for k in ("s", "q") for c in "bgr"]
    )
    per_channel = agg.select(
        "dataset",
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("channel"), F.col(f"s_{c}").alias("s"), F.col(f"q_{c}").alias("q"))
                    for name, c in (("R", "r"), ("G", "g"), ("B", "b"))
                ]
            )
        ).alias("c"),
    )
    mean = F.col("c.s") / F.col("n") / 255.0
    var = F.col("c.q") / F.col("n") / (255.0 * 255.0) - mean * mean
    return per_channel.filter(F.col("n") > 0).select(
        "dataset",
        F.col("c.channel").alias("channel"),
        F.col("n").alias("pixels"),
        mean.alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"),
    )
