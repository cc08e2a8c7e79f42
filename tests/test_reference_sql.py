"""Every report with reference SQL equals it on the small and the odd tables."""

import importlib
import os

import pytest

from codeplume.plans import reference_sql, reference_sql_names
from tablecompare import diff_tables, duckdb_rows

PLAN_MODULES = [
    "entities",
    "file_metrics",
    "function_metrics",
    "linecounts",
    "clones",
    "merged",
    "history",
    "report",
    "clone_details",
    "coverage_check",
    "metric_audit",
    "nightly",
    "overview",
]


def report_function(name):
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"codeplume.plans.{mod}")
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_reference_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), folder_name)
    df = report_function(name)(spark, folder)
    cols, rows = duckdb_rows(folder, reference_sql(name))
    problems = diff_tables(df.columns, [tuple(r) for r in df.collect()], cols, rows)
    assert not problems, "\n".join(problems)


STREAMS = {
    "clone_ratio_stream": ("codeplume.streaming.clone_stream", "clone_ratio"),
    "und_summary_stream": ("codeplume.streaming.entity_stream", "und_summary"),
    "cloc_language_stream": ("codeplume.streaming.linecount_stream", "cloc_by_language"),
}
