"""Column expressions shared by the jobs. All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number as it appears in label and log files.
NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_RE = r"^[+-]?[0-9]+$"

def strip_ws(col: Column) -> Column:
    """Trim all surrounding white space (F.trim only removes blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parent_dir(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def stem(name: Column) -> Column:
    return F.regexp_replace(name, r"\.[^.]*$", "")


def label_path_of(image_path: Column) -> Column:
    """Label file of an image: the last '/images/' becomes '/labels/', the extension '.txt'."""
    folder = F.regexp_extract(image_path, r"^(.*)/images/[^/]*$", 1)
    name = F.regexp_extract(image_path, r"/images/([^/]*)$", 1)
    return F.when(F.length(folder) > 0, F.concat(folder, F.lit("/labels/"), stem(name), F.lit(".txt")))


def run_id_of(path: Column) -> Column:
    """Run folder of a path 'results/<run_id>/...'."""
    return F.regexp_extract(path, r"^results/([^/]+)/", 1)


def report_name(name: Column) -> Column:
    """Class name as used in report labels: '-' becomes '_'."""
    return F.translate(name, "-", "_")


def metric_slug(name: Column) -> Column:
    """Metric name as a column slug: lower case, blanks and '/' become '_'."""
    return F.translate(F.lower(name), " /", "__")


def fixed2(value: Column) -> Column:
    """Exactly two decimals, rounded half up, no grouping separators; null for null."""
    return F.when(value.isNotNull(), F.format_string("%.2f", F.round(value, 2)))
