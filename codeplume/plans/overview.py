"""Overview treemaps of a large repository: its upper directory levels, with the colour ranges to draw them in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.functions.paths import DEFAULT_PREFIX
from codeplume.operators.hierarchy import treemap_overview as overview_nodes
from codeplume.plans.clones import ratio_of
from codeplume.plans.entities import TREEMAPS, file_metrics
from codeplume.sources import tables

# Directory levels shown.
OVERVIEW_DEPTH = 3


def treemap_overview_of(entities: DataFrame, ratio: DataFrame, prefix: str | None = DEFAULT_PREFIX, max_depth: int = OVERVIEW_DEPTH) -> DataFrame:
    """The entity treemaps and the clone treemap in one table, cut below ``max_depth``."""
    maps = {f"und_treemap_{name}": (F.col(size), F.col(colour or "RatioCommentToCountLine")) for name, (size, colour) in TREEMAPS.items()}
    nodes = overview_nodes(file_metrics(entities, prefix), F.col("File"), maps, max_depth)
    clones = {"clone_treemap": (F.col("PmdTotalTokens"), F.col("PmdCloneRatio"))}
    return nodes.unionByName(overview_nodes(ratio, F.col("File"), clones, max_depth))


def treemap_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's five treemaps down to the third directory level."""
    ratio = ratio_of(tables.cpd_files(spark, folder), tables.cpd_duplications(spark, folder))
    return treemap_overview_of(tables.entities(spark, folder), ratio)
