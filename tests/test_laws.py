"""Invariants every report keeps, checked on the tables with nulls, repeats and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from codeplume.plans import clones, entities, function_metrics, linecounts, merged
from codeplume.sources import tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_treemap_values_cover_children(spark, odd):
    nodes = entities.und_treemap_loc_comment(spark, odd)
    total = entities.file_metrics(tables.entities(spark, odd)).where("CountLineCode > 0").agg(F.sum("CountLineCode")).first()[0]
    assert nodes.where("depth = 1").agg(F.sum("value")).first()[0] == pytest.approx(total)
    children = nodes.where("depth > 1").groupBy("parent").agg(F.sum("value").alias("kids"))
    short = nodes.alias("n").join(children.alias("c"), F.col("n.id") == F.col("c.parent")).where("n.value < c.kids - 1e-6")
    assert short.count() == 0


def test_clone_treemap_and_summary_laws(spark, odd):
    ratio = clones.clone_ratio(spark, odd)
    nodes = clones.clone_treemap(spark, odd)
    with_tokens = ratio.where("PmdTotalTokens > 0").agg(F.sum("PmdTotalTokens")).first()[0]
    assert nodes.where("depth = 1").agg(F.sum("value")).first()[0] == pytest.approx(with_tokens)
    s = clones.clone_summary(spark, odd).first()
    t = clones.clone_tokens(spark, odd).agg(F.sum("total_tokens"), F.sum("clone_tokens")).first()
    assert (s["TotalFileTokens"], s["CloneUniqueTokens"]) == tuple(t)


def test_two_level_trees_add_up(spark, odd):
    for df in (merged.dir_file_sunburst(spark, odd), merged.dir_file_treemap_clone(spark, odd)):
        dirs = df.where("File IS NULL").select("dir1", F.col("value").alias("d"))
        files = df.where("File IS NOT NULL").groupBy("dir1").agg(F.sum("value").alias("f"))
        bad = dirs.join(files, "dir1", "full_outer").where("abs(coalesce(d, 0) - coalesce(f, 0)) > 1e-6")
        assert bad.count() == 0


def test_shares_and_counts(spark, odd):
    shares = linecounts.cloc_by_language(spark, odd).agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(1.0)
    ratios = linecounts.cloc_stacked100(spark, odd).groupBy("language").agg(F.sum("ratio").alias("r")).collect()
    assert all(r["r"] == pytest.approx(1.0) or r["r"] == 0 for r in ratios)
    dl = linecounts.cloc_dir_language(spark, odd)
    per_dir = dl.where("level = 'dir'").select("dir1", "code").join(
        dl.where("level = 'language'").groupBy("dir1").agg(F.sum("code").alias("s")), "dir1"
    )
    assert per_dir.where("code != s").count() == 0
    und = tables.entities(spark, odd)
    n_func = function_metrics.function_rows(und).count()
    for metric in function_metrics.FUNCTION_METRICS:
        assert function_metrics.distribution_of(function_metrics.function_rows(und), metric).agg(F.sum("Count")).first()[0] == n_func
    n_files = entities.file_rows(und).count()
    assert entities.cyclomatic_hist(spark, odd).agg(F.sum("count")).first()[0] == n_files
    split = entities.und_kind_split(spark, odd).groupBy("split").count().collect()
    for r in split:
        assert r["count"] == und.where(F.col("Kind").contains(r["split"])).count()


def test_merge_row_count_law(spark, odd):
    m = merged.Merge.from_folder(spark, odd)
    rows = m.rows().count()
    left = m.file_rows.groupBy("File").count().withColumnRenamed("count", "l")
    right = m.ratio.groupBy("File").count().withColumnRenamed("count", "r")
    expected = left.join(right, "File", "full_outer").select(
        F.sum(F.greatest(F.coalesce("l", F.lit(0)), F.lit(1)) * F.greatest(F.coalesce("r", F.lit(0)), F.lit(1)))
    ).first()[0]
    assert rows == expected
    assert m.rows().where("File IS NULL").count() == 0
    corr = {(r["metric_a"], r["metric_b"]): r["corr"] for r in merged.metric_correlation(spark, odd).collect()}
    assert len(corr) == 36 and all(corr[(a, b)] == pytest.approx(corr[(b, a)]) for a, b in corr)
