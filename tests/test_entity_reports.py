"""Entity-export reports on a small hand-made export."""

import pytest
from pyspark.sql import functions as F

from codeplume.plans import entities, file_metrics, function_metrics
from fixtures import PREFIX, entity_frame


def test_kind_splits_and_summary(spark):
    und = entity_frame(spark)
    split = {r["split"]: r["count"] for r in entities.kind_split_of(und, PREFIX).groupBy("split").count().collect()}
    assert split == {"File": 4, "Function": 2, "Class": 1}
    s = entities.summary_of(und).first()
    assert tuple(s)[:4] == (4, 282, 370, 33)
    assert s["RatioCommentToCode"] == pytest.approx(33 / 282 * 100)
    files = [r["File"] for r in entities.normalized_entities(und, PREFIX).collect()]
    assert files[1] == "/core/b.c"


def test_hierarchy_rollup(spark):
    rows = {(r["Level"], r["Path"]): tuple(r)[2:] for r in file_metrics.hierarchy_of(entity_frame(spark), PREFIX).collect()}
    assert rows == {
        (0, "ALL_FILES"): (150, 210, 20, 2),
        (1, "core"): (150, 210, 20, 2),
        (2, "core/io"): (100, 160, 20, 1),
        (2, "root"): (50, 50, 0, 1),
    }
    summary = file_metrics.workbook_summary_of(entity_frame(spark), PREFIX).first()
    assert tuple(summary) == ("understand", 8, 2, 150, 210, 20)


@pytest.mark.parametrize("level,expected_levels", [(0, {0}), (1, {0, 1}), (-3, {0, 1, 2})])
def test_hierarchy_level_limit(spark, level, expected_levels):
    got = {r["Level"] for r in file_metrics.hierarchy_of(entity_frame(spark), PREFIX, level).collect()}
    assert got == expected_levels


def test_each_level_sums_to_level_zero(spark, data_root):
    from codeplume.plans.file_metrics import file_hierarchy

    h = file_hierarchy(spark, f"{data_root}/odd")
    sums = h.groupBy("Level").agg(F.sum("SourceLines").alias("s"), F.sum("FileCount").alias("n")).collect()
    assert len({(r["s"], r["n"]) for r in sums}) == 1


def test_function_metrics(spark):
    funcs = function_metrics.function_rows(entity_frame(spark), PREFIX)
    agg = function_metrics.level_agg_of(funcs).collect()
    assert len(agg) == 1
    r = agg[0]
    assert (r["Level0"], r["Level1"], r["Level2"], r["Level3"]) == ("core", "io", "a.c", "")
    assert (r["FunctionCount"], r["MaxNesting_Avg"], r["Cyclomatic_Avg"], r["Essential_Avg"]) == (2, 2.5, 3.0, 1.0)
    dist = {x["Cyclomatic"]: x["Count"] for x in function_metrics.distribution_of(funcs, "Cyclomatic").collect()}
    assert dist == {2: 1, 4: 1}
    s = function_metrics.summary_of(funcs).first()
    assert (s["Rows"], s["UniqueFiles"], s["UniqueLevel0"]) == (2, 1, 1)


def test_treemap_nodes(spark):
    nodes = {r["id"]: r for r in entities.treemap_of(entity_frame(spark), "loc_cyclomatic", PREFIX).collect()}
    assert nodes["core"]["value"] == 150 and nodes["core"]["colour"] == pytest.approx((100 * 2 + 50 * 4) / 150)
    assert nodes["top.h"]["value"] == 10 and nodes["top.h"]["colour"] == 0
    assert nodes[".ci"]["value"] == 7 and nodes[".ci"]["colour"] == 1
    assert nodes["core/io/a.c"]["parent"] == "core/io" and nodes["core/io/a.c"]["label"] == "a.c"
    assert nodes["core/io/a.c"]["depth"] == 3
    depth1 = sum(r["value"] for r in nodes.values() if r["depth"] == 1)
    assert depth1 == 167


def test_path_normalize_distinct_values(spark):
    rows = entities.path_normalize_of(entity_frame(spark), PREFIX).collect()
    assert len(rows) == 4
    by_raw = {r["raw_file"]: r for r in rows}
    x = by_raw["/home/dev/proj/.ci/x.c"]
    assert (x["File"], x["Dir"], x["hidden"], x["dir1"], x["depth"]) == ("/.ci/x.c", ".ci", True, "root", 2)
