"""Image files: decoding, cataloguing against the dataset manifests."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwise.functions.expressions import base_name, label_path_of, parent_dir, strip_ws
from boxwise.functions.png import NotDecodable, decode_bgr, png_size
from boxwise.sources.manifests import dataset_splits

#: Decoded pixels that a task holds at once, about.
PIECE_BYTES = 16 << 20

SIZE_TYPE = T.StructType(
    [
        T.StructField("decodable", T.BooleanType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ]
)

PIXELS_TYPE = T.StructType(
    [
        T.StructField("decodable", T.BooleanType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)


@F.pandas_udf(SIZE_TYPE)
def image_size(content: pd.Series) -> pd.DataFrame:
    """Decoded width and height of encoded image bytes; null size when not decodable."""
    ok, widths, heights = [], [], []
    for blob in content:
        try:
            if blob is None or len(blob) == 0:
                raise NotDecodable("empty file")
            w, h = png_size(bytes(blob))
            ok.append(True)
            widths.append(w)
            heights.append(h)
        except NotDecodable:
            ok.append(False)
            widths.append(None)
            heights.append(None)
    return pd.DataFrame(
        {
            "decodable": ok,
            "width": pd.array(widths, dtype="Int32"),
            "height": pd.array(heights, dtype="Int32"),
        }
    )


def in_pieces(rows: Iterable[tuple[int, object]], kind: pa.DataType) -> Iterator[pa.Array]:
    """Values with their sizes in bytes as arrays of about ``PIECE_BYTES``, so that a task never holds all of its pixels."""
    piece, held = [], 0
    for size, value in rows:
        piece.append(value)
        held += size
        if held >= PIECE_BYTES:
            yield pa.array(piece, kind)
            piece, held = [], 0
    if piece:
        yield pa.array(piece, kind)


@F.arrow_udf(PIXELS_TYPE)
def image_pixels(contents: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Decode to raw blue-green-red bytes; undecodable files give size -1 and no data."""

    def decoded(blob: bytes | None) -> tuple[int, dict]:
        try:
            height, width, data = decode_bgr(blob or b"")
            return len(data), {"decodable": True, "height": height, "width": width, "channels": 3, "data": data}
        except NotDecodable:
            return 0, {"decodable": False, "height": -1, "width": -1, "channels": 0, "data": b""}

    kind = pa.struct([("decodable", pa.bool_()), *((k, pa.int32()) for k in ("height", "width", "channels")), ("data", pa.binary())])
    for batch in contents:
        yield from in_pieces((decoded(blob.as_py()) for blob in batch), kind)


def locate_images(image_files: DataFrame, splits: DataFrame) -> DataFrame:
    """Attach dataset and split to image paths of the form '<dataset>/<dir>/images/<name>'.

    Paths of datasets without a manifest (such as upload inboxes) are dropped;
    a folder that is not a split folder of the manifest gives a null split.
    """
    dataset = F.regexp_extract("path", r"^([^/]+)/", 1)
    folders = splits.select("dataset", F.col("images_dir").alias("folder"), "split")
    datasets = splits.select("dataset").distinct()
    located = (
        image_files.filter(F.col("path").rlike(r"^[^/]+/.+/images/[^/]+$"))
        .withColumn("dataset", dataset)
        .withColumn("folder", parent_dir(F.col("path")))
        .join(datasets, "dataset", "left_semi")
        .join(folders, ["dataset", "folder"], "left")
    )
    name = base_name(F.col("path"))
    return located.withColumn(
        "scanned", F.col("split").isNotNull() & (name.endswith(".jpg") | name.endswith(".png"))
    ).withColumn("label_path", label_path_of(F.col("path")))


def label_states(label_files: DataFrame) -> DataFrame:
    """Label files with a state: 'objects' when any non-blank text, else 'empty'."""
    return label_files.select(
        F.col("path").alias("label_path"),
        F.when(F.length(strip_ws(F.col("content"))) > 0, F.lit("objects")).otherwise(F.lit("empty")).alias("label_state"),
    )


def image_catalog(manifests: DataFrame, image_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """Every image file in a manifest's dataset folders with split, scan flag, size and label state."""
    located = locate_images(image_files.select("path", "content"), dataset_splits(manifests))
    sized = located.withColumn("info", image_size(F.col("content")))
    return (
        sized.join(label_states(label_files), "label_path", "left")
        .select(
            "path",
            "dataset",
            "split",
            "scanned",
            F.col("info.decodable").alias("decodable"),
            F.col("info.width").alias("width"),
            F.col("info.height").alias("height"),
            F.coalesce("label_state", F.lit("missing")).alias("label_state"),
            "label_path",
        )
    )


def decode_pixels(manifests: DataFrame, image_files: DataFrame) -> DataFrame:
    """Decode every scanned image to its size and blue-green-red pixel bytes."""
    located = locate_images(image_files.select("path", "content"), dataset_splits(manifests)).filter("scanned")
    px = located.select("path", image_pixels(F.col("content")).alias("p"))
    return px.select(
        "path",
        F.col("p.decodable").alias("decodable"),
        F.col("p.height").alias("height"),
        F.col("p.width").alias("width"),
        F.col("p.channels").alias("channels"),
        F.col("p.data").alias("data"),
    )


def filter_image_paths(image_files: DataFrame, prefix: str = "", suffix: str = ".jpg", ignore: str = "result") -> DataFrame:
    """Images with a given suffix whose base name does not contain ``ignore``, case ignored."""
    name = base_name(F.col("path"))
    cond = F.col("path").endswith(suffix) & ~F.lower(name).contains(ignore.lower())
    if prefix:
        cond = cond & F.col("path").startswith(prefix.rstrip("/") + "/")
    return image_files.filter(cond).select("path", name.alias("base_name"))
