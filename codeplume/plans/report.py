"""The report job: resolve the configured sources, run the six analysis tasks
in a fixed order, write every output table, and write one task-status table.

Tasks, in order:

``und``
    entity export: normalised table, file/function/class splits, summary,
    four treemap node tables.
``cloc``
    line counts: required columns checked, total row dropped, filtered
    table, summary, per-language donut data.
``pmd``
    duplication reports: per-file clone coverage, summary, treemap and, when
    the entity export is present, the merged table and its sums.
``file_metrics_excel``
    directory-hierarchy workbook (summary and hierarchy sheets as tables).
``func_metrics_excel``
    function-metrics workbook (six sheets as tables).
``visualize``
    every chart dataset, one table per chart.

A task whose source is absent is not executed.  A task that raises is
marked failed with its message and later tasks still run.  Outputs are
written with ``overwrite``, so a rerun replaces them in place.  The exit
status is 1 when no source is present or every executed task failed.

Written tables keep the presentation order of the report: the hierarchy
by level and then lines descending, the clone ratio by percentage
descending, the donut data by code lines descending, distributions by value.

Intermediate tables that several outputs reuse (the normalised entity
table, the clone ratio) are written once and read back, which cuts their
lineage: later outputs do not recompute the coverage or re-parse the
sources, and a lost executor only recomputes from the written table.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codeplume.functions.paths import DEFAULT_PREFIX
from codeplume.operators import coverage, stats
from codeplume.operators.hierarchy import DEFAULT_MAX_LEVEL
from codeplume.operators.merge import entity_file_rows
from codeplume.plans import clones as clone_plans
from codeplume.plans import entities as entity_plans
from codeplume.plans import file_metrics, function_metrics, history, linecounts, merged
from codeplume.session import Scratch, fresh_folder
from codeplume.sources import cpd_check, cpd_xml, tables
from codeplume.sources.location import Source

log = logging.getLogger(__name__)

TASK_ORDER = ["und", "cloc", "pmd", "file_metrics_excel", "func_metrics_excel", "visualize"]

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("Task", T.StringType(), False),
        T.StructField("Executed", T.BooleanType(), False),
        T.StructField("Success", T.BooleanType(), False),
        T.StructField("Outputs", T.IntegerType(), False),
        T.StructField("Message", T.StringType(), True),
    ]
)

# How tables are exported as CSV: nothing trimmed, quotes doubled.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Metrics that some exports lack, and the charts that need each.
METRIC_CHARTS = {
    "AvgCyclomatic": ["loc_cyclomatic_density", "cyclomatic_box", "cyclomatic_hist", "merge_top_cyclomatic"],
    "AvgEssential": ["und_scatter_essential", "essential_violin", "essential_hist", "merge_top_essential"],
    "RatioCommentToCode": ["comment_ratio_hist", "dir_file_treemap_comment"],
    "CountLineCode": ["loc_cyclomatic_density", "loc_box", "merge_top_loc", "dir_file_sunburst", "dir_file_treemap_clone", "dir_file_treemap_comment"],
}

# Name of the task-status table in the output folder.
STATUS_TABLE = "summary_report"


@dataclass
class ReportConfig:
    """Where the inputs are and where the outputs go.

    Each source is a path (Parquet table, or the tool's CSV), ``None`` or a
    skip word.  Duplication reports are XML files or globs
    (``cpd_reports``), or the two element tables already extracted from
    them (``cpd_tables``: files table, duplications table).  Output tables
    are written as ``output_format``: ``parquet`` or ``csv`` (with header).
    """

    output: str
    entities: str | None = None
    linecounts: str | None = None
    cpd_reports: str | list[str] | None = None
    cpd_tables: tuple[str, str] | None = None
    history: str | None = None
    prefix: str | None = DEFAULT_PREFIX
    max_level: int = DEFAULT_MAX_LEVEL
    output_format: str = "parquet"

    @classmethod
    def for_folder(cls, folder: str, output: str, **overrides) -> "ReportConfig":
        """Configuration reading every input from a folder of Parquet tables."""
        base = dict(
            output=output,
            entities=tables.table_path(folder, tables.ENTITY_TABLE),
            linecounts=tables.table_path(folder, tables.LINECOUNT_TABLE),
            cpd_tables=(
                tables.table_path(folder, tables.CPD_FILES_TABLE),
                tables.table_path(folder, tables.CPD_DUPLICATIONS_TABLE),
            ),
            history=tables.table_path(folder, tables.HISTORY_TABLE),
        )
        base.update(overrides)
        return cls(**base)


@dataclass
class TaskResult:
    name: str
    executed: bool
    success: bool
    outputs: list[str] = field(default_factory=list)
    message: str = ""


@dataclass
class ReportOutcome:
    """Result of a run: status rows, exit status, warnings, status table location."""

    results: list[TaskResult]
    exit_code: int
    warnings: list[str]
    status_path: str | None
    output_format: str = "parquet"

    def status(self, spark: SparkSession) -> DataFrame:
        if self.status_path is None:
            return spark.createDataFrame([], STATUS_SCHEMA)
        if self.output_format == "csv":
            return spark.read.schema(STATUS_SCHEMA).options(**CSV_OPTIONS, multiLine=True).csv(self.status_path)
        return spark.read.parquet(self.status_path)


def _is_csv(path: str) -> bool:
    return path.lower().endswith(".csv")


class ReportJob:
    """One run of the report over a configuration."""

    def __init__(self, spark: SparkSession, config: ReportConfig):
        self.spark = spark
        self.config = config
        self.warnings: list[str] = []
        self.entities_path = self._only(config.entities, "entity export")
        self.linecount_path = self._only(config.linecounts, "line counts")
        self.history_path = None if config.history is None else self._only(config.history, "metric history")
        self.cpd_paths: list[str] = []
        self.cpd_tables: tuple[str, str] | None = None
        if config.cpd_tables is not None:
            pair = [self._only(place, "duplication table") for place in config.cpd_tables]
            self.cpd_tables = tuple(pair) if all(pair) else None
        else:
            reports = Source.of(config.cpd_reports)
            self.warnings += reports.remarks("duplication reports")
            self.cpd_paths = list(reports.locations)
        if config.output_format not in ("parquet", "csv"):
            raise ValueError(f"output_format must be parquet or csv, not {config.output_format!r}")
        if not isinstance(config.max_level, int):
            raise ValueError(f"max_level must be an integer, not {config.max_level!r}")
        self._copies: dict[str, DataFrame] = {}
        self.scratch = Scratch(spark, "report-tables")
        self._columns: list[str] | None = None
        # Written tables reused by later tasks.
        self._normalized: str | None = None
        self._splits: dict[str, str] = {}
        self._filtered: str | None = None
        self._ratio: str | None = None
        self._metrics: DataFrame | None = None
        self._merge: merged.Merge | None = None

    def _only(self, setting: str | None, name: str) -> str | None:
        """The first location of an input that is one table."""
        source = Source.of(setting)
        self.warnings += source.remarks(name)
        return source.locations[0] if source else None

    # -- inputs -------------------------------------------------------------------

    @property
    def has_clones(self) -> bool:
        return bool(self.cpd_paths) or self.cpd_tables is not None

    @property
    def has_any_source(self) -> bool:
        return bool(self.entities_path or self.linecount_path or self.has_clones)

    def read_entities(self) -> DataFrame:
        p = self.entities_path
        return tables.read_entity_csv(self.spark, p) if _is_csv(p) else tables.conform_entities(self.spark.read.parquet(p))

    def entity_table(self, kind: str | None = None) -> tuple[DataFrame, str | None]:
        """The entity rows and the prefix that their paths still have: the normalised table if it is written, else the export.

        A reader that keeps only the rows of one ``kind`` gets their own table once that is written.
        """
        written = self._splits.get(kind, self._normalized)
        return (self.read_written(written), None) if written else (self.read_entities(), self.config.prefix)

    def file_metrics(self) -> DataFrame:
        """Numeric metrics of the entity file rows, written once for every treemap and chart."""
        if self._metrics is None:
            self._metrics = self.scratch.keep(entity_plans.file_metrics(*self.entity_table("File")))
        return self._metrics

    def exported(self, column: str) -> bool:
        """Whether the entity export itself has ``column`` (decided on the schema)."""
        if self._columns is None:
            p = self.entities_path
            self._columns = (self.spark.read.option("header", True).csv(p) if _is_csv(p) else self.spark.read.parquet(p)).columns
        return column in self._columns

    def exported_all(self, columns: list[str]) -> bool:
        return all(map(self.exported, columns))

    def merge_of(self, ratio: DataFrame) -> merged.Merge:
        """The merge with the written clone table; an export without ``Kind`` merges all its rows."""
        has_kinds = self.exported("Kind")
        return merged.Merge(entity_file_rows(*self.entity_table("File" if has_kinds else None), has_kinds), ratio, written=True)

    def read_linecounts(self) -> DataFrame:
        p = self.linecount_path
        if _is_csv(p):
            return tables.read_linecount_csv(self.spark, p)
        df = self.spark.read.parquet(p)
        tables.require_columns(df, tables.LINECOUNT_REQUIRED, "line counts")
        return df

    def read_history(self) -> DataFrame:
        p = self.history_path
        return tables.read_history_csv(self.spark, p) if _is_csv(p) else self.spark.read.parquet(p)

    def read_cpd(self) -> tuple[DataFrame, DataFrame]:
        if self.cpd_tables is not None:
            return self.spark.read.parquet(self.cpd_tables[0]), self.spark.read.parquet(self.cpd_tables[1])
        return cpd_xml.read_cpd_reports(self.spark, self.cpd_paths)

    # -- output helpers ------------------------------------------------------------

    def output_path(self, name: str) -> str:
        return os.path.join(self.config.output, name)

    def write_table(self, df: DataFrame, name: str, outputs: list[str]) -> str:
        """Write an output; as CSV, from a Parquet copy that later tasks read without loss."""
        path = self.output_path(name)
        if self.config.output_format == "csv":
            self._copies[path] = self.scratch.keep(df)
            csv = self._copies[path].coalesce(1) if name == STATUS_TABLE else self._copies[path]
            csv.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        else:
            df.write.mode("overwrite").parquet(path)
        outputs.append(path)
        return path

    def read_written(self, path: str) -> DataFrame:
        return self._copies[path] if path in self._copies else self.spark.read.parquet(path)

    # -- tasks ----------------------------------------------------------------------

    def task_und(self, outputs: list[str]) -> str:
        norm = entity_plans.normalized_entities(self.read_entities(), self.config.prefix)
        self._normalized = self.write_table(norm, "und/und_metrics", outputs)
        und = self.read_written(self._normalized)
        for word, name in (("File", "und_file"), ("Function", "und_func"), ("Class", "und_class")):
            self._splits[word] = self.write_table(und.where(F.col("Kind").contains(word)), f"und/{name}", outputs)
        self.write_table(entity_plans.summary_of(und), "und_summary", outputs)
        metrics = self.file_metrics()
        for which, (size, _) in entity_plans.TREEMAPS.items():
            # An absent metric is no zero, and a treemap without nodes is none.
            if any(map(self.exported_all, entity_plans.treemap_columns(which))) and not metrics.where(F.col(size) > 0).isEmpty():
                self.write_table(entity_plans.treemap_of_metrics(metrics, which), f"und/treemap_{which}", outputs)
        return "entity tables written"

    def task_cloc(self, outputs: list[str]) -> str:
        filtered = linecounts.filtered_of(self.read_linecounts(), self.config.prefix)
        self._filtered = self.write_table(filtered, "cloc/cloc_filtered", outputs)
        kept = self.read_written(self._filtered)
        self.write_table(linecounts.summary_of(kept), "summary_cloc", outputs)
        by_language = linecounts.by_language_of(kept).orderBy(F.desc("code"), F.asc("language"))
        self.write_table(by_language, "cloc/cloc_by_language", outputs)
        return "line-count tables written"

    def task_pmd(self, outputs: list[str]) -> str:
        files, dups = self.read_cpd()
        if self.cpd_paths:
            # Read every report completely before writing anything: an unreadable
            # report fails the task with no partial output.
            cpd_check.require_readable(self.spark, self.cpd_paths)
            files, dups = self.scratch.keep(files), self.scratch.keep(dups.drop("codefragment"))
        if files.isEmpty() and dups.isEmpty():
            return "the duplication reports are empty"
        ratio = clone_plans.ratio_of(files, dups, self.config.prefix)
        # Sorting reads its input twice.
        ordered = self.scratch.keep(ratio).orderBy(F.desc("PmdCloneRatio"), F.asc("File"))
        self._ratio = self.write_table(ordered, "pmd/pmd_clone_ratio", outputs)
        ratio = self.read_written(self._ratio)
        self.write_table(coverage.clone_summary(ratio), "pmd/pmd_clone_ratio_summary", outputs)
        self.write_table(clone_plans.treemap_of(ratio), "pmd/clone_treemap", outputs)
        if self.entities_path:
            if not self.exported("File"):
                return "clone tables written; merge skipped, as the entity export has no File column"
            m = self.merge_of(ratio)
            rows = self.write_table(m.rows(), "und_pmd_merge", outputs)
            self._merge = m.keep(self.scratch.keep, self.read_written(rows))
            self.write_table(merged.summary_of(m), "pmd_summary", outputs)
        return "clone tables written"

    def task_file_metrics(self, outputs: list[str]) -> str | TaskResult:
        rows = self.scratch.keep(file_metrics.usable_file_rows(*self.entity_table("File")))
        if rows.isEmpty():
            return TaskResult(
                "file_metrics_excel", False, True, message="skipped: no file rows with a path"
            )
        self.write_table(
            file_metrics.workbook_summary_of_rows(rows, self.config.max_level),
            "file_metrics_hierarchy/summary",
            outputs,
        )
        hierarchy = self.scratch.keep(file_metrics.hierarchy_of_rows(rows, self.config.max_level))
        ordered = hierarchy.orderBy("Level", F.desc("SourceLines"), F.desc("TotalLines"), "Path")
        self.write_table(ordered, "file_metrics_hierarchy/hierarchy", outputs)
        return "directory hierarchy written"

    def task_func_metrics(self, outputs: list[str]) -> str | TaskResult:
        funcs = function_metrics.function_rows(*self.entity_table("Function"))
        if funcs.isEmpty():
            return TaskResult("func_metrics_excel", False, True, message="skipped: no function rows")
        funcs = self.read_written(self.write_table(funcs, "func_metrics/functions_with_levels", outputs))
        per_file = self.scratch.keep(function_metrics.file_sums(funcs))
        self.write_table(function_metrics.summary_of_files(per_file), "func_metrics/summary", outputs)
        self.write_table(function_metrics.level_agg_of_files(per_file), "func_metrics/level_agg", outputs)
        for metric in function_metrics.FUNCTION_METRICS:
            dist = function_metrics.distribution_of(funcs, metric).orderBy(metric)
            self.write_table(dist, f"func_metrics/dist_{metric.lower()}", outputs)
        return "function tables written"

    def chart_datasets(self) -> dict[str, DataFrame]:
        """Every chart dataset the available inputs allow, by chart name."""
        charts: dict[str, DataFrame] = {}
        if self.entities_path:
            metrics = self.file_metrics()
            scatter = entity_plans.scatter_of_metrics(metrics)
            charts["und_scatter"] = scatter.select("File", "Kind", "CountLineCode", "AvgCyclomatic", "CountLineComment")
            charts["und_scatter_essential"] = scatter.select("File", "CountLineCode", "AvgEssential")
            values = lambda column: metrics.select(F.col(column).alias("x"))
            charts["loc_cyclomatic_density"] = stats.histogram_2d(metrics, "CountLineCode", "AvgCyclomatic")
            charts["loc_box"] = stats.box_stats(values("CountLineCode"), "x")
            charts["cyclomatic_box"] = stats.box_stats(values("AvgCyclomatic"), "x")
            charts["essential_violin"] = stats.box_stats(values("AvgEssential"), "x")
            charts["essential_hist"] = stats.histogram(values("AvgEssential"), "x")
            charts["cyclomatic_hist"] = stats.histogram(values("AvgCyclomatic"), "x")
            charts["comment_ratio_hist"] = stats.histogram(values("RatioCommentToCode"), "x")
        ratio = self.read_written(self._ratio) if self._ratio else None
        if ratio is not None:
            charts["clone_ecdf"] = stats.ecdf(ratio.select("PmdCloneRatio"), "PmdCloneRatio")
            charts["clone_top_tokens"] = stats.top_n(ratio, "PmdCloneTokensSum", clone_plans.TOP_FILES)
            charts["clone_top_ratio"] = stats.top_n(ratio, "PmdCloneRatio", clone_plans.TOP_FILES)
        kept = self.read_written(self._filtered) if self._filtered else None
        if kept is not None:
            charts["cloc_stacked"] = linecounts.stacked_of(kept)
            charts["cloc_stacked100"] = linecounts.stacked100_of(kept)
        if self.entities_path and ratio is not None:
            m = self._merge or self.merge_of(ratio).keep(self.scratch.keep)
            charts["clone_bubble"] = merged.bubble_of(m)
            charts["metric_correlation"] = merged.correlation_of(m)
            charts["merge_top_loc"] = merged.top_of(m, "CountLineCode")
            charts["merge_top_cyclomatic"] = merged.top_of(m, "AvgCyclomatic")
            charts["merge_top_essential"] = merged.top_of(m, "AvgEssential")
            charts["dir_heatmap"] = merged.heatmap_of(m)
            charts["dir_file_sunburst"] = merged.dir_file_sunburst_of(m)
            charts["dir_file_treemap_clone"] = merged.dir_file_treemap_clone_of(m)
            charts["dir_file_treemap_comment"] = merged.dir_file_treemap_comment_of(m)
            charts["risk_rank"] = merged.risk_rank_of(m)
            charts["dir_radar"] = merged.radar_of(m)
            charts["risk_kpi"] = merged.risk_kpi_of(m)
            charts["risk_quadrant"] = merged.risk_quadrant_of(m)
            if kept is not None:
                charts["cloc_dir_language"] = linecounts.dir_language_of(kept, None)
        if self.entities_path:
            absent = {name for metric, names in METRIC_CHARTS.items() if not self.exported(metric) for name in names}
            charts = {name: df for name, df in charts.items() if name not in absent}
        if self.history_path:
            h = self.read_history()
            if "date" in h.columns:
                charts["history_trend"] = history.trend_of(h)
                charts["control_chart"] = history.control_chart_of(h)
                charts["loc_delta"] = history.delta_of(h)
        return charts

    def prepare_chart_inputs(self) -> None:
        """Write the tables the chart datasets are built from, without the other outputs."""
        self._normalized = self.write_table(
            entity_plans.normalized_entities(self.read_entities(), self.config.prefix), "und/und_metrics", []
        )
        self._filtered = self.write_table(linecounts.filtered_of(self.read_linecounts(), self.config.prefix), "cloc/cloc_filtered", [])
        files, dups = self.read_cpd()
        self._ratio = self.write_table(clone_plans.ratio_of(files, dups, self.config.prefix), "pmd/pmd_clone_ratio", [])

    def task_visualize(self, outputs: list[str]) -> str:
        charts = self.chart_datasets()
        for name, df in charts.items():
            self.write_table(df, f"visualizations/{name}", outputs)
        return f"chart datasets written ({len(charts)} tables)"

    # -- running the tasks ------------------------------------------------------------

    def run_task(self, name: str, present: bool, absent_message: str, body: Callable[[list[str]], object]) -> TaskResult:
        if not present:
            return TaskResult(name, False, True, message=absent_message)
        outputs: list[str] = []
        try:
            out = body(outputs)
        except Exception as exc:  # a failed task must not stop the run
            log.exception("task %s failed", name)
            return TaskResult(name, True, False, outputs, f"{name} failed: {type(exc).__name__}: {exc}")
        if isinstance(out, TaskResult):
            return out
        return TaskResult(name, True, True, outputs, str(out))

    def run(self) -> ReportOutcome:
        for w in self.warnings:
            log.warning(w)
        if not self.has_any_source:
            return ReportOutcome([], 1, self.warnings, None, self.config.output_format)
        has_und = bool(self.entities_path)
        results = [
            self.run_task("und", has_und, "skipped: no entity export", self.task_und),
            self.run_task("cloc", bool(self.linecount_path), "skipped: no line counts", self.task_cloc),
            self.run_task("pmd", self.has_clones, "skipped: no duplication reports", self.task_pmd),
            self.run_task("file_metrics_excel", has_und, "skipped: no entity export", self.task_file_metrics),
            self.run_task("func_metrics_excel", has_und, "skipped: no entity export", self.task_func_metrics),
            self.run_task("visualize", True, "", self.task_visualize),
        ]
        rows = [(r.name, r.executed, r.success, len(r.outputs), r.message) for r in results]
        status = self.spark.createDataFrame(rows, STATUS_SCHEMA)
        status_path = self.write_table(status.coalesce(1), STATUS_TABLE, [])
        executed = [r for r in results if r.executed]
        failed = [r for r in executed if not r.success]
        exit_code = 1 if executed and len(failed) == len(executed) else 0
        return ReportOutcome(results, exit_code, self.warnings, status_path, self.config.output_format)


def run_report(spark: SparkSession, config: ReportConfig) -> ReportOutcome:
    """Run the whole report for ``config``; its intermediate tables are removed at the end."""
    job = ReportJob(spark, config)
    try:
        return job.run()
    finally:
        job.scratch.remove()


# -- reports over a folder of tables ------------------------------------------------


def report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Full run over the folder's five tables into a fresh output folder; the task-status table."""
    config = ReportConfig.for_folder(folder, fresh_folder(spark, "report"))
    return run_report(spark, config).status(spark)


def report_run_partial(spark: SparkSession, folder: str) -> DataFrame:
    """Run with the entity export only (line counts and reports given as skip words)."""
    config = ReportConfig(
        output=fresh_folder(spark, "report"),
        entities=tables.table_path(folder, tables.ENTITY_TABLE),
        linecounts="none",
        cpd_reports="-",
        history=None,
    )
    return run_report(spark, config).status(spark)


def chart_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Write every chart dataset of the folder's tables; one row per chart table.

    Columns: ``chart`` (chart name), ``path`` (where its table was written),
    ``rows`` (row count of that table).
    """
    job = ReportJob(spark, ReportConfig.for_folder(folder, fresh_folder(spark, "charts")))
    listing = []
    try:
        job.prepare_chart_inputs()
        for name, df in job.chart_datasets().items():
            path = job.write_table(df, f"visualizations/{name}", [])
            listing.append((name, path))
    finally:
        job.scratch.remove()
    paths = spark.createDataFrame(listing, "chart string, path string")
    counts = [
        spark.read.parquet(p).select(F.lit(name).alias("chart"), F.count(F.lit(1)).alias("rows"))
        for name, p in listing
    ]
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return paths.join(union, "chart")


def _one_task(spark: SparkSession, folder: str, task: str, main: str, empty: T.StructType | None = None) -> DataFrame:
    """Run one task over the folder's tables into a fresh folder; its main table."""
    job = ReportJob(spark, ReportConfig.for_folder(folder, fresh_folder(spark, "report")))
    if task == "visualize":
        raise ValueError("use chart_datasets")
    bodies = {
        "und": job.task_und,
        "cloc": job.task_cloc,
        "pmd": job.task_pmd,
        "file_metrics_excel": job.task_file_metrics,
        "func_metrics_excel": job.task_func_metrics,
    }
    result = job.run_task(task, True, "", bodies[task])
    job.scratch.remove()
    if not result.success:
        raise RuntimeError(result.message)
    if not result.executed:
        return spark.createDataFrame([], empty)
    return spark.read.parquet(job.output_path(main))


FILE_WORKBOOK_SCHEMA = T.StructType(
    [
        T.StructField("Source", T.StringType()),
        T.StructField("MaxLevel", T.IntegerType()),
        T.StructField("Rows", T.LongType()),
        T.StructField("TotalSourceLines", T.LongType()),
        T.StructField("TotalLines", T.LongType()),
        T.StructField("TotalCommentLines", T.LongType()),
    ]
)

FUNC_WORKBOOK_SCHEMA = T.StructType(
    [
        T.StructField("Rows", T.LongType()),
        T.StructField("UniqueFiles", T.LongType()),
        T.StructField("UniqueLevel0", T.LongType()),
        T.StructField("MaxNestingMean", T.DoubleType()),
        T.StructField("CyclomaticMean", T.DoubleType()),
        T.StructField("EssentialMean", T.DoubleType()),
    ]
)


def und_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Entity task: writes the normalised table, kind splits, summary and treemaps; the normalised table."""
    return _one_task(spark, folder, "und", "und/und_metrics")


def cloc_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Line-count task: writes the filtered table, summary and donut data; the filtered table."""
    return _one_task(spark, folder, "cloc", "cloc/cloc_filtered")


def cpd_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Duplication task: writes clone ratio, summary, treemap and the merge; the clone ratio table."""
    return _one_task(spark, folder, "pmd", "pmd/pmd_clone_ratio")


def file_metrics_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """Directory-hierarchy task: writes summary and hierarchy; the summary row."""
    return _one_task(spark, folder, "file_metrics_excel", "file_metrics_hierarchy/summary", FILE_WORKBOOK_SCHEMA)


def func_metrics_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """Function-metrics task: writes the six sheets as tables; the summary row."""
    return _one_task(spark, folder, "func_metrics_excel", "func_metrics/summary", FUNC_WORKBOOK_SCHEMA)
