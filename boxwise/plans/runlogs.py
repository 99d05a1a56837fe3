"""Run reporting from captured validation logs and loss CSVs.

Validation log grammar: lines before the first line starting 'Ultralytics'
(the banner) are ignored, and a banner closes any open block. A line starting
'Model summary (fused)' opens a block, numbered from 1 per log. Inside a block,
blank lines and lines starting 'WARNING' are skipped; a line whose last six
whitespace tokens are numbers is a metric row, the first of them the overall
row. A line starting 'Speed' closes the block and emits it; a block never
closed emits nothing.

Each log is one file row. Lines are exploded and ordered with running windows
per run (a run's log is one file, so a window partition is one file's lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwise.functions.expressions import NUMBER_RE, metric_slug, report_name, run_id_of, strip_ws

METRICS = ["precision", "recall", "map50", "map50_95"]

# Loss columns of the run summary, in report order, after FLOPs and parameters.
SUMMARY_LOSSES = [
    "train/box_loss",
    "train/cls_loss",
    "train/dfl_loss",
    "val/box_loss",
    "val/cls_loss",
    "val/dfl_loss",
]


def _tokens(trimmed: Column) -> Column:
    return F.split(trimmed, r"\s+")


def _is_row(trimmed: Column) -> Column:
    toks = _tokens(trimmed)
    last6 = F.slice(toks, -6, 6)
    return (F.size(toks) >= 6) & (trimmed != "") & F.forall(last6, lambda t: t.rlike(NUMBER_RE))


def log_lines(log_files: DataFrame) -> DataFrame:
    """Ordered, tagged lines of every validation log."""
    content = F.col("content")
    body = F.regexp_replace(content, r"\n$", "")
    lines = F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n"))
    exploded = log_files.select(run_id_of(F.col("path")).alias("run_id"), F.posexplode(lines).alias("line_idx", "raw"))
    line = F.regexp_replace("raw", r"\r$", "")
    t = strip_ws(line)
    kind = (
        F.when(t.startswith("Ultralytics"), "banner")
        .when(t.startswith("Model summary (fused)"), "summary")
        .when(t.startswith("WARNING"), "warning")
        .when(t.startswith("Speed"), "speed")
        .when(t == "", "blank")
        .when(_is_row(t), "row")
        .otherwise("other")
    )
    return exploded.select("run_id", F.col("line_idx").cast("int").alias("line_idx"), line.alias("line"), kind.alias("kind"))


def _segmented(lines: DataFrame) -> DataFrame:
    """Lines after the first banner, with their block number and whether a block is open."""
    upto = Window.partitionBy("run_id").orderBy("line_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("run_id").orderBy("line_idx").rowsBetween(Window.unboundedPreceding, -1)
    marker = F.when(F.col("kind").isin("banner", "summary", "speed"), F.col("kind"))
    seen = F.max((F.col("kind") == "banner").cast("int")).over(upto) == 1
    with_seen = lines.withColumn("seen", seen).filter("seen")
    return (
        with_seen.withColumn("marker", marker)
        .withColumn("state", F.last("marker", ignorenulls=True).over(upto))
        .withColumn("prev_state", F.last("marker", ignorenulls=True).over(before))
        .withColumn("block", F.sum((F.col("kind") == "summary").cast("int")).over(upto).cast("int"))
    )


def _checkpoint_names(checkpoint_files: DataFrame) -> DataFrame:
    """'.pt' files of each run's weights folder with their text-order rank and epoch."""
    from boxwise.plans.runs import checkpoint_catalog

    return checkpoint_catalog(checkpoint_files).select(
        "run_id", F.col("name_rank").alias("k"), F.col("file").alias("checkpoint"), "epoch"
    )


def log_blocks(log_files: DataFrame, checkpoint_files: DataFrame) -> DataFrame:
    """One row per summary line after the first banner: span, closed flag, rows and checkpoint."""
    seg = _segmented(log_lines(log_files))
    ends = seg.groupBy("run_id").agg(
        F.max("line_idx").alias("end_line"),
        F.max(F.when(F.col("kind") == "banner", F.col("line_idx"))).alias("last_banner"),
    )
    markers = seg.filter(F.col("marker").isNotNull())
    nxt = Window.partitionBy("run_id").orderBy("line_idx")
    markers = markers.withColumn("next_kind", F.lead("kind").over(nxt)).withColumn("next_line", F.lead("line_idx").over(nxt))
    summaries = markers.filter(F.col("kind") == "summary").join(ends, "run_id")
    closed = F.coalesce(F.col("next_kind") == "speed", F.lit(False))
    last_line = F.when(closed, F.col("next_line")).when(F.col("next_line").isNotNull(), F.col("next_line") - 1).otherwise(
        F.col("end_line")
    )
    blocks = summaries.select(
        "run_id",
        "block",
        F.col("line_idx").alias("first_line"),
        last_line.cast("int").alias("last_line"),
        closed.alias("closed"),
        "last_banner",
    )
    rows = seg.filter((F.col("kind") == "row") & (F.col("state") == "summary")).groupBy("run_id", "block").agg(
        F.count(F.lit(1)).cast("int").alias("rows")
    )
    after = Window.partitionBy("run_id").orderBy("block")
    blocks = blocks.withColumn(
        "k",
        F.when(
            F.col("first_line") > F.col("last_banner"),
            F.sum((F.col("first_line") > F.col("last_banner")).cast("int")).over(
                after.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        ),
    )
    names = _checkpoint_names(checkpoint_files)
    return (
        blocks.join(rows, ["run_id", "block"], "left")
        .join(names, ["run_id", "k"], "left")
        .select(
            "run_id",
            F.col("block").cast("int").alias("block"),
            "first_line",
            "last_line",
            "closed",
            F.coalesce(F.col("rows"), F.lit(0)).cast("int").alias("rows"),
            "checkpoint",
            "epoch",
        )
    )


def parse_validation_logs(log_files: DataFrame, checkpoint_files: DataFrame) -> DataFrame:
    """One metric row per closed block and row, with the block's checkpoint and epoch."""
    seg = _segmented(log_lines(log_files))
    closed = (
        seg.filter((F.col("kind") == "speed") & (F.col("prev_state") == "summary"))
        .select("run_id", "block")
        .distinct()
    )
    rows = seg.filter((F.col("kind") == "row") & (F.col("state") == "summary")).join(closed, ["run_id", "block"], "left_semi")
    t = strip_ws(F.col("line"))
    toks = _tokens(t)
    n = F.size(toks)
    name = F.regexp_replace(t, r"(\s+\S+){6}$", "")  # blanks inside a name stay
    nums = F.slice(toks, -6, 6)
    order = Window.partitionBy("run_id", "block").orderBy("line_idx")
    parsed = rows.select(
        "run_id",
        "block",
        (F.row_number().over(order) - 1).cast("int").alias("row_idx"),
        F.when(n > 6, name).otherwise(F.lit("")).alias("class_name"),
        nums.alias("_nums"),
    )
    values = [
        F.col("_nums")[0].cast("double").try_cast("long").alias("images"),
        F.col("_nums")[1].cast("double").try_cast("long").alias("support"),
        *[F.col("_nums")[i + 2].cast("double").alias(m) for i, m in enumerate(METRICS)],
    ]
    blocks = log_blocks(log_files, checkpoint_files).select("run_id", "block", "checkpoint", "epoch")
    return parsed.select("run_id", "block", "row_idx", "class_name", *values).join(blocks, ["run_id", "block"], "left").select(
        "run_id",
        "block",
        "row_idx",
        "checkpoint",
        "epoch",
        "class_name",
        "images",
        "support",
        *METRICS,
    )


def model_cost(log_files: DataFrame) -> DataFrame:
    """Layers, parameters and GFLOPs from the last summary line after the first banner."""
    seg = _segmented(log_lines(log_files)).filter(F.col("kind") == "summary")
    last = seg.groupBy("run_id").agg(F.max_by("line", "line_idx").alias("line"))
    num = r"([0-9][0-9,]*(?:\.[0-9]+)?)"

    def before(word: str) -> Column:
        return F.regexp_replace(F.regexp_extract("line", num + r"\s+" + word, 1), ",", "")

    return last.select(
        "run_id",
        before("layers").try_cast("bigint").alias("layers"),
        before("parameters").try_cast("bigint").alias("parameters"),
        before("GFLOPs").try_cast("double").alias("gflops"),
    )


# ---- loss CSVs ---------------------------------------------------------------------------------


def _loss_rows(loss_files: DataFrame) -> DataFrame:
    """Data lines of each loss CSV as (run_id, line_no, header array, value array)."""
    lines = F.split(F.regexp_replace(F.col("content"), r"(\r?\n)+$", ""), r"\r?\n")
    per_file = loss_files.select(run_id_of(F.col("path")).alias("run_id"), lines.alias("lines"))
    header = F.transform(F.split(F.col("lines")[0], ","), lambda h: strip_ws(h))
    data = F.slice(F.col("lines"), 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    exploded = per_file.select("run_id", header.alias("header"), F.posexplode(data).alias("line_no", "line"))
    values = F.transform(F.split(F.col("line"), ","), lambda v: strip_ws(v))
    return exploded.filter(strip_ws(F.col("line")) != "").select("run_id", "line_no", "header", values.alias("values"))


def loss_history(loss_files: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every run, epoch and non-epoch column of the loss CSVs as long rows.

    For an epoch repeated after a resume, the later line wins. With
    ``columns``, only files whose header holds every requested column are kept
    and only those columns are returned.
    """
    rows = _loss_rows(loss_files)
    if columns:
        rows = rows.filter(F.forall(F.array(*[F.lit(c) for c in columns]), lambda c: F.array_contains("header", c)))
    cells = rows.select(
        "run_id",
        "line_no",
        F.get("values", (F.array_position("header", "epoch") - 1).cast("int")).alias("epoch_text"),
        F.posexplode(F.arrays_zip(F.col("header").alias("metric"), F.col("values").alias("value"))).alias("pos", "cell"),
    ).filter(F.col("cell.metric") != "epoch")
    if columns:
        cells = cells.filter(F.col("cell.metric").isin(*columns))
    cells = cells.select(
        "run_id",
        "line_no",
        F.expr("try_cast(try_cast(epoch_text AS DOUBLE) AS INT)").alias("epoch"),
        F.col("cell.metric").alias("metric"),
        F.expr("try_cast(nullif(cell.value, '') AS DOUBLE)").alias("value"),
    ).filter(F.col("epoch").isNotNull() & F.col("metric").isNotNull())
    latest = cells.groupBy("run_id", "epoch", "metric").agg(F.max_by("value", "line_no").alias("value"))
    return latest.select("run_id", F.col("epoch").cast("int").alias("epoch"), "metric", "value")


def last_epoch_losses(loss_files: DataFrame) -> DataFrame:
    """The row of each loss CSV with the highest epoch, as (run_id, metric, value)."""
    hist = loss_history(loss_files)
    top = hist.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    return hist.join(top, ["run_id", "epoch"]).select("run_id", "metric", "value")


# ---- derived run reports ---------------------------------------------------------------------------


def _blocks_by_epoch(log_files: DataFrame, checkpoint_files: DataFrame) -> DataFrame:
    """Parsed rows of blocks with an epoch; when a log repeats an epoch the later block wins."""
    rows = parse_validation_logs(log_files, checkpoint_files).filter(F.col("epoch").isNotNull())
    latest = rows.groupBy("run_id", "epoch").agg(F.max("block").alias("block"))
    return rows.join(latest, ["run_id", "epoch", "block"], "left_semi")


def _block_averages(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per block: the overall row's values ('macro') and support-weighted class means ('micro')."""
    overall = rows.filter(F.col("row_idx") == 0).select(
        *keys, F.col("support").alias("total"), *[F.col(m).alias(f"macro_{m}") for m in METRICS]
    )
    weighted = rows.filter(F.col("row_idx") > 0).groupBy(*keys).agg(
        *[F.sum(F.col("support") * F.col(m)).alias(f"wsum_{m}") for m in METRICS],
        F.sum("support").alias("class_support"),
    )
    out = overall.join(weighted, keys, "left")
    return out.select(
        *keys,
        "total",
        *[F.col(f"macro_{m}") for m in METRICS],
        *[F.expr(f"try_divide(wsum_{m}, total)").alias(f"micro_{m}") for m in METRICS],
    )


def log_metrics_long(log_files: DataFrame, checkpoint_files: DataFrame) -> DataFrame:
    """Validation metrics per run and epoch as long rows: micro, macro and one per class."""
    rows = _blocks_by_epoch(log_files, checkpoint_files)
    avgs = _block_averages(rows, ["run_id", "epoch"])
    summary = avgs.select(
        "run_id",
        "epoch",
        F.explode(
            F.array(
                *[F.struct(F.lit(f"{m} micro").alias("metric"), F.col(f"micro_{m}").alias("value")) for m in METRICS],
                *[F.struct(F.lit(f"{m} macro").alias("metric"), F.col(f"macro_{m}").alias("value")) for m in METRICS],
            )
        ).alias("c"),
    ).select("run_id", "epoch", "c.metric", "c.value")
    per_class = rows.filter(F.col("row_idx") > 0).select(
        "run_id",
        "epoch",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.concat(F.lit(f"{m} "), report_name(F.col("class_name"))).alias("metric"),
                        F.col(m).alias("value"),
                    )
                    for m in METRICS
                ]
            )
        ).alias("c"),
    ).select("run_id", "epoch", "c.metric", "c.value")
    return summary.unionByName(per_class)


def training_history(loss_files: DataFrame, log_files: DataFrame, checkpoint_files: DataFrame) -> DataFrame:
    """Losses and learning rates joined with logged validation metrics on recovered epoch."""
    losses = loss_history(loss_files).select("run_id", "epoch", metric_slug(F.col("metric")).alias("metric"), "value")
    logged = log_metrics_long(log_files, checkpoint_files)
    both = losses.select("run_id", "epoch").distinct().join(logged.select("run_id", "epoch").distinct(), ["run_id", "epoch"])
    return losses.unionByName(logged).join(both, ["run_id", "epoch"], "left_semi").select(
        "run_id", F.col("epoch").cast("int").alias("epoch"), "metric", "value"
    )


def log_class_report(log_files: DataFrame, checkpoint_files: DataFrame) -> DataFrame:
    """Final-epoch (last.pt) class rows of each run, then 'macro avg' and 'weighted avg'."""
    rows = parse_validation_logs(log_files, checkpoint_files).filter(F.col("checkpoint") == "last.pt")
    latest = rows.groupBy("run_id").agg(F.max("block").alias("block"))
    rows = rows.join(latest, ["run_id", "block"], "left_semi")
    classes = rows.filter(F.col("row_idx") > 0).select(
        "run_id",
        (F.col("row_idx") - 1).cast("int").alias("row_idx"),
        report_name(F.col("class_name")).alias("label"),
        *METRICS,
        "support",
    )
    avgs = _block_averages(rows, ["run_id"])
    n = rows.filter(F.col("row_idx") > 0).groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    avgs = avgs.join(n, "run_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    out = classes
    for offset, kind, prefix in ((0, "macro avg", "macro"), (1, "weighted avg", "micro")):
        out = out.unionByName(
            avgs.select(
                "run_id",
                (F.col("n") + offset).cast("int").alias("row_idx"),
                F.lit(kind).alias("label"),
                *[F.col(f"{prefix}_{m}").alias(m) for m in METRICS],
                F.col("total").alias("support"),
            )
        )
    return out


def run_summary(log_files: DataFrame, loss_files: DataFrame) -> DataFrame:
    """Eight ordered rows per run: FLOPs, parameters, final train and val box/cls/dfl losses."""
    runs = (
        log_files.select(run_id_of(F.col("path")).alias("run_id"))
        .unionByName(loss_files.select(run_id_of(F.col("path")).alias("run_id")))
        .distinct()
    )
    cost = model_cost(log_files)
    losses = last_epoch_losses(loss_files).filter(F.col("metric").isin(*SUMMARY_LOSSES))
    wide = runs.join(cost, "run_id", "left").join(
        losses.groupBy("run_id").pivot("metric", SUMMARY_LOSSES).agg(F.first("value")), "run_id", "left"
    )
    names = ["FLOPs", "parameters", *SUMMARY_LOSSES]
    sources = [F.col("gflops"), F.col("parameters").cast("double"), *[F.col(f"`{c}`") for c in SUMMARY_LOSSES]]
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("row_idx"), F.lit(name).alias("metric"), src.cast("double").alias("value"))
            for i, (name, src) in enumerate(zip(names, sources))
        ]
    )
    return wide.select("run_id", F.explode(cells).alias("c")).select(
        "run_id", F.col("c.row_idx").cast("int").alias("row_idx"), "c.metric", "c.value"
    )


def epoch_of_convergence(log_files: DataFrame, checkpoint_files: DataFrame, share: float = 0.95) -> DataFrame:
    """First epoch whose overall map50_95 reaches ``share`` of the run's best."""
    overall = _blocks_by_epoch(log_files, checkpoint_files).filter(F.col("row_idx") == 0)
    best = overall.groupBy("run_id").agg(F.max("map50_95").alias("best"))
    reached = overall.join(best, "run_id").filter(F.col("map50_95") >= F.lit(share) * F.col("best"))
    return reached.groupBy("run_id").agg(
        F.min_by(F.struct("epoch", "map50_95"), "epoch").alias("e"), F.first("best").alias("best")
    ).select("run_id", F.col("e.epoch").cast("int").alias("epoch"), F.col("e.map50_95").alias("map50_95"), "best")


def best_epoch_by_val_loss(loss_files: DataFrame) -> DataFrame:
    """Epoch of lowest total validation loss, the final epoch and the gap between them."""
    hist = loss_history(loss_files).filter(F.col("metric").startswith("val/") & F.col("metric").endswith("_loss"))
    per_epoch = (
        hist.groupBy("run_id", "epoch")
        .agg(F.sum("value").alias("val_loss"), F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"))
        .filter("nulls = 0")
    )
    agg = per_epoch.groupBy("run_id").agg(
        F.min(F.struct("val_loss", "epoch")).alias("best"), F.max(F.struct("epoch", "val_loss")).alias("final")
    )
    return agg.select(
        "run_id",
        F.col("best.epoch").cast("int").alias("best_epoch"),
        F.col("best.val_loss").alias("best_val_loss"),
        F.col("final.epoch").cast("int").alias("final_epoch"),
        F.col("final.val_loss").alias("final_val_loss"),
        (F.col("final.val_loss") - F.col("best.val_loss")).alias("gap"),
    )


def epoch_metrics_wide(history: DataFrame) -> DataFrame:
    """One row per run and epoch with one column per metric of the history.

    Columns follow the export order: losses and learning rates, then the
    micro and macro averages, then four columns per class. The set of metric
    names is small (a few per class), so the pivot values are gathered first.
    """
    kind = (
        F.when(F.col("metric").endswith(" micro"), 1)
        .when(F.col("metric").endswith(" macro"), 2)
        .when(F.col("metric").rlike(r"^(precision|recall|map50|map50_95) "), 3)
        .otherwise(0)
    )
    names = [
        r["metric"]
        for r in history.select("metric", kind.alias("kind")).distinct().orderBy("kind", "metric").collect()
    ]
    return history.groupBy("run_id", "epoch").pivot("metric", names).agg(F.first("value")).orderBy("run_id", "epoch")


# Tagged log lines stated in SQL over the raw log_files table.
LOG_LINES_SQL = r"""
WITH split AS (
  SELECT regexp_extract(path, '^results/([^/]+)/', 1) AS run_id,
         string_split(regexp_replace(content, '\n$', ''), chr(10)) AS parts
  FROM log_files WHERE content <> ''
), lines AS (
  SELECT run_id, CAST(i - 1 AS INTEGER) AS line_idx, regexp_replace(parts[i], '\r$', '') AS line
  FROM split, range(1, len(parts) + 1) AS r(i)
), trimmed AS (
  SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM lines
)
SELECT run_id, line_idx, line,
  CASE WHEN starts_with(t, 'Ultralytics') THEN 'banner'
       WHEN starts_with(t, 'Model summary (fused)') THEN 'summary'
       WHEN starts_with(t, 'WARNING') THEN 'warning'
       WHEN starts_with(t, 'Speed') THEN 'speed'
       WHEN t = '' THEN 'blank'
       WHEN len(string_split_regex(t, '\s+')) >= 6
            AND len(list_filter(string_split_regex(t, '\s+')[-6:],
                    lambda x: regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) = 6 THEN 'row'
       ELSE 'other' END AS kind
FROM trimmed
"""
