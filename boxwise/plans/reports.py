"""Stored run reports: reading both legacy folder layouts, comparing networks,
and writing each run's report files in the same CSV layouts.

Report files are small CSVs held one per row. Each is split into lines and
cells with array expressions, and every file is read by its own header, so
files with different column orders never get mixed up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwise.functions.expressions import fixed2, strip_ws

METRICS = ["precision", "recall", "map50", "map50_95"]

# Report kinds and the file names they are stored under.
REPORT_KINDS = ["classification_report", "classification_report2", "confusion_matrix"]

# Column header of a stored class report, blank first cell included.
CLASS_REPORT_HEADER = ",precision,recall,map50,map50-95,support"

_PATH_RE = r"^reports/([^/]+)/(logs/ic|logss/id)_(classification_report2|classification_report|confusion_matrix)\.csv$"


def _report_files(report_files: DataFrame) -> DataFrame:
    m = F.regexp_extract("path", _PATH_RE, 0) != ""
    return report_files.filter(m).select(
        F.regexp_extract("path", _PATH_RE, 1).alias("network"),
        F.regexp_extract(F.regexp_extract("path", _PATH_RE, 2), r"(ic|id)$", 1).alias("layout"),
        F.regexp_extract("path", _PATH_RE, 3).alias("kind"),
        "content",
    )


def _fields(line: F.Column) -> F.Column:
    """The fields of a CSV line: split at commas outside quotes, then unquoted."""
    split = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    plain = lambda f: F.replace(F.regexp_replace(f, r'^\s*"(.*)"\s*$', "$1"), F.lit('""'), F.lit('"'))
    return F.transform(split, plain)


def stored_reports(report_files: DataFrame) -> DataFrame:
    """Every data cell of every stored report as (row label, column label, value)."""
    files = _report_files(report_files)
    lines = F.split(F.regexp_replace("content", r"(\r?\n)+$", ""), r"\r?\n")
    per_file = files.select("network", "layout", "kind", lines.alias("lines"))
    header = F.transform(_fields(F.col("lines")[0]), lambda h: strip_ws(h))
    data = F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    rows = per_file.select(
        "network", "layout", "kind", header.alias("header"), F.posexplode(data).alias("row_idx", "line")
    ).filter(strip_ws(F.col("line")) != "")
    fields = F.transform(_fields(F.col("line")), lambda v: strip_ws(v))
    cells = rows.select(
        "network",
        "layout",
        "kind",
        F.col("row_idx").cast("int").alias("row_idx"),
        fields.alias("fields"),
        "header",
    ).select(
        "network",
        "layout",
        "kind",
        "row_idx",
        F.col("fields")[0].alias("row_label"),
        F.posexplode(F.arrays_zip(F.col("header").alias("col"), F.col("fields").alias("val"))).alias("pos", "cell"),
    )
    return cells.filter(F.col("pos") > 0).select(
        "network",
        "layout",
        "kind",
        "row_idx",
        "row_label",
        F.col("cell.col").alias("col_label"),
        F.expr("try_cast(nullif(cell.val, '') AS DOUBLE)").alias("value"),
    )


def compare_runs(report_files: DataFrame) -> DataFrame:
    """Union of every complete network's class report with its parameters and FLOPs."""
    cells = stored_reports(report_files)
    kinds = _report_files(report_files).select("network", "layout", "kind").distinct()  # a file without rows counts
    complete = (
        kinds.filter(F.col("kind").isin("classification_report", "classification_report2"))
        .groupBy("network", "layout")
        .agg(F.countDistinct("kind").alias("k"))
        .filter("k = 2")
        .select("network", "layout")
    )
    report = cells.filter(F.col("kind") == "classification_report").join(complete, ["network", "layout"], "left_semi")
    wide = report.groupBy("network", "layout", "row_idx", "row_label").agg(
        *[
            F.max(F.when(F.col("col_label") == src, F.col("value"))).alias(dst)
            for src, dst in (
                ("precision", "precision"),
                ("recall", "recall"),
                ("map50", "map50"),
                ("map50-95", "map50_95"),
                ("support", "support"),
            )
        ]
    )
    cost = (
        cells.filter(F.col("kind") == "classification_report2")
        .groupBy("network", "layout")
        .agg(
            F.max(F.when(F.col("row_label") == "parameters", F.col("value"))).alias("parameters"),
            F.max(F.when(F.col("row_label") == "FLOPs", F.col("value"))).alias("flops"),
        )
    )
    return wide.join(cost, ["network", "layout"], "left").select(
        "network",
        "row_idx",
        F.col("row_label").alias("label"),
        *METRICS,
        F.col("support").cast("long").alias("support"),
        "parameters",
        "flops",
    )


def report_cells(class_report: DataFrame) -> DataFrame:
    """Heat-map cells of a class report: every metric but support, with a two-decimal label."""
    cells = class_report.select(
        "run_id",
        "row_idx",
        F.col("label").alias("row_label"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias("c"),
    )
    return cells.select("run_id", "row_idx", "row_label", "c.metric", "c.value", fixed2(F.col("c.value")).alias("label"))


def _num(col: F.Column) -> F.Column:
    """A number as text that parses back to the same value; empty for null."""
    return F.coalesce(col.cast("string"), F.lit(""))


def _file_text(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Join (keys..., order, line) rows into one text per key, newline after every line."""
    return lines.groupBy(*keys).agg(
        F.concat(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("order", "line"))), lambda s: s["line"]), "\n"),
            F.lit("\n"),
        ).alias("text")
    )


def _csv(*fields: F.Column) -> F.Column:
    """A CSV line; a field with a comma or quote is quoted."""
    quoted = lambda f: F.when(f.rlike('[,"]'), F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(f)
    return F.concat_ws(",", *(quoted(f) for f in fields))


def _with_header(lines: DataFrame, header: str) -> DataFrame:
    first = lines.select("run_id").distinct().select("run_id", F.lit(-1).alias("order"), F.lit(header).alias("line"))
    return _file_text(lines.unionByName(first), ["run_id"])


def _placed(texts: DataFrame, kind: str) -> DataFrame:
    path = F.concat(F.lit("results/"), F.col("run_id"), F.lit(f"/logss/id_{kind}.csv"))
    return texts.select("run_id", F.lit(kind).alias("kind"), path.alias("path"), "text")


def class_report_files(class_report: DataFrame) -> DataFrame:
    """Path and text of each run's class report."""
    line = _csv(F.col("label"), *[_num(F.col(m)) for m in METRICS], _num(F.col("support")))
    lines = class_report.select("run_id", F.col("row_idx").alias("order"), line.alias("line"))
    return _placed(_with_header(lines, CLASS_REPORT_HEADER), "classification_report")


def summary_files(summary: DataFrame) -> DataFrame:
    """Path and text of each run's summary."""
    lines = summary.select("run_id", F.col("row_idx").alias("order"), _csv(F.col("metric"), _num(F.col("value"))).alias("line"))
    return _placed(_with_header(lines, "metric,value"), "classification_report2")


def confusion_files(confusion: DataFrame, class_order: DataFrame) -> DataFrame:
    """Path and text of each run's confusion matrix: true classes down, predicted ones across, background last."""
    order = class_order.select("run_id", F.col("class_name").alias("name"), F.col("class_id").alias("pos"))
    place = lambda axis: order.select("run_id", F.col("name").alias(f"{axis}_class"), F.col("pos").alias(f"{axis}_pos"))
    cells = confusion.join(place("true"), ["run_id", "true_class"], "left").join(place("pred"), ["run_id", "pred_class"], "left")
    last = F.lit(2**30)
    rows = cells.groupBy("run_id", "true_class", F.coalesce("true_pos", last).alias("order")).agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("pred_pos", last).alias("pos"), "pred_class", "n"))).alias("cells")
    )
    joined = lambda field: F.array_join(F.transform("cells", field), ",")
    lines = rows.select("run_id", "order", F.concat_ws(",", _csv(F.col("true_class")), joined(lambda c: c["n"].cast("string"))).alias("line"))
    header = F.concat(F.lit(","), joined(lambda c: _csv(c["pred_class"])))
    headers = rows.groupBy("run_id").agg(F.min_by(header, "order").alias("line")).select("run_id", F.lit(-1).alias("order"), "line")
    return _placed(_file_text(lines.unionByName(headers), ["run_id"]), "confusion_matrix")


def comparison_file(compared: DataFrame) -> DataFrame:
    """Path and text of the comparison over all networks."""
    names = ["network", "label", *METRICS, "support", "parameters", "flops"]
    order = F.struct("network", "row_idx")
    lines = compared.select(order.alias("order"), _csv(*(_num(F.col(n)) for n in names)).alias("line"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("order", "line"))), lambda s: s["line"]), "\n")
    header = F.lit(",".join(names) + "\n")
    return lines.agg(F.concat(header, text, F.lit("\n")).alias("text")).select(F.lit("comparison_report.csv").alias("path"), "text")


def export_run_reports(class_report: DataFrame, summary: DataFrame, confusion: DataFrame, class_order: DataFrame) -> DataFrame:
    """Text of each run's report files in the stored layouts.

    ``class_order`` gives (run_id, class_name, class_id) for ordering the
    confusion matrix axes; background comes last.
    """
    files = class_report_files(class_report).unionByName(summary_files(summary))
    return files.unionByName(confusion_files(confusion, class_order))
