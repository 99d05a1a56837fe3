"""Dataset manifests (``<dataset>/data.yaml``): split folders and class names."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwise.functions.expressions import strip_ws

SPLIT_KEYS = ("train", "val", "test")
# How YAML writes a missing value.
ABSENT = ("", "~", "null")

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("manifest_path", T.StringType()),
        T.StructField("splits", T.MapType(T.StringType(), T.StringType())),
        T.StructField("names", T.MapType(T.IntegerType(), T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


def _parse_yaml(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import yaml

    for pdf in batches:
        out = []
        for path, text in zip(pdf["manifest_path"], pdf["yaml_text"]):
            splits, names, error = {}, {}, None
            try:
                doc = yaml.load(text, Loader=yaml.BaseLoader) or {}  # all values as written
                if not isinstance(doc, dict):
                    raise ValueError("manifest is not a mapping")
                for key in SPLIT_KEYS:
                    if doc.get(key, "") not in ABSENT:
                        splits[key] = str(doc[key])
                raw = doc.get("names") or {}
                if isinstance(raw, list):
                    raw = dict(enumerate(raw))
                for key, value in raw.items():
                    try:
                        names[int(key)] = None if value in ABSENT else str(value)
                    except (TypeError, ValueError):
                        continue
            except Exception as exc:  # a broken manifest is reported, not fatal
                error = f"{type(exc).__name__}: {exc}"
            out.append((path, splits, names, error))
        yield pd.DataFrame(out, columns=["manifest_path", "splits", "names", "error"])


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """One row per manifest with its split map and class-name map, plus ``dataset``.

    Manifests are a handful of small files read by many steps of one job, so
    the parsed table is built once per input DataFrame and kept persisted.
    """
    cached = getattr(manifests, "_parsed_manifests", None)
    if cached is not None:
        return cached
    parsed = manifests.select("manifest_path", "yaml_text").mapInPandas(_parse_yaml, PARSED_SCHEMA)
    parsed = parsed.withColumn("dataset", F.regexp_extract("manifest_path", r"([^/]+)/[^/]*$", 1)).persist()
    manifests._parsed_manifests = parsed
    return parsed


def dataset_splits(manifests: DataFrame) -> DataFrame:
    """Split folders resolved relative to the manifest; an absent split gives no row."""
    parsed = parse_manifests(manifests)
    images_dir = F.concat(F.col("dataset"), F.lit("/"), strip_ws(F.col("rel")))
    return (
        parsed.select("dataset", F.explode("splits").alias("split", "rel"))
        .withColumn("images_dir", images_dir)
        .withColumn("labels_dir", F.regexp_replace("images_dir", r"^((?:.*/)?)images((?:/[^/]+)*)$", "$1labels$2"))
        .select("dataset", "split", "images_dir", "labels_dir")
    )


def class_color(class_id: F.Column) -> F.Column:
    """A fixed drawing colour per class id, different for ids up to 2^24.

    The id times an odd number, modulo 2^24, gives the three channels.
    """
    mixed = F.pmod(class_id.cast("bigint") * 10_368_889 + 3_302_550, F.lit(1 << 24))
    return F.array(*(F.shiftright(mixed, shift).bitwiseAND(255).cast("int") for shift in (16, 8, 0)))


def dataset_classes(manifests: DataFrame) -> DataFrame:
    """Class dimension: id, name as written, report name and colour per dataset."""
    parsed = parse_manifests(manifests)
    return (
        parsed.select("dataset", F.explode("names").alias("class_id", "class_name"))
        .withColumn("report_name", F.translate("class_name", "-", "_"))
        .withColumn("color", class_color(F.col("class_id")))
        .select("dataset", "class_id", "class_name", "report_name", "color")
    )


def class_maps(manifests: DataFrame) -> DataFrame:
    """One row per dataset with its id-to-name map, for lookups inside array expressions."""
    return parse_manifests(manifests).select("dataset", F.col("names").alias("class_names"))
