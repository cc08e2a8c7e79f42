"""Preparation of a document corpus for training, in five stages.

``run`` applies the stages to the ``documents`` table of a folder.  Each takes
the documents that the stage before it kept and is written before the next one
reads it, so a failed stage can be repeated alone.  All but the last return
the columns of ``documents``.  The stages lower the number of rows that the
session hands to Python functions at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.llm import decontamination, jaccard_join, language_id, line_dedup, packing, token_counts
from codeplume.llm.storage import small_batches, table, temporary_tables, written


def _numbered(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text, document``: every row with a number of its own, as ids can be missing or shared.

    Written, so that the numbers are the same whenever they are read.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    return written(rows, "numbered-documents").selectExpr("row", "document.doc_id", "document.text", "document")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of numbered ``rows`` without the numbers in ``dropped``."""
    numbers = dropped.select(F.col("row").alias("dropped_row"))
    kept = rows.select("row", "document").join(numbers.hint("merge"), F.expr("row = dropped_row"), "left_anti")
    return kept.select("document.*")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without letters.

    The model learns from the labelled documents of the input.  Without any, no
    language can be told, and every text with letters stays.
    """
    small_batches(spark)
    model = language_id.learn(docs, "doc_id", "text", "lang")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language_id.with_language(docs, model)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of whole lines that an earlier document has.

    Documents of which less than a fifth is left are near copies and go, as what
    is left of them would no longer be recognised as such.
    """
    kept = line_dedup.dedup_lines(docs.withColumn("length_before", F.length("text")), removed_column="removed_lines")
    kept = kept.where("removed_lines = 0 or (trim(text) <> '' and 5 * length(text) >= length_before)")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.expr("if(removed_lines > 0, cast(length(text) as bigint), n_chars)"))
    return kept.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word shingles: the one with the smallest id."""
    rows = _numbered(docs)
    # Documents without an id come last.
    ordered = rows.select(F.expr("struct(doc_id is null as missing, doc_id, row)").alias("place"), "text")
    small_batches(spark)
    with temporary_tables(spark):
        groups = jaccard_join.similar_groups(ordered, "place", size=5, share=(4, 5))
        dropped = written(groups.where("component_id < place").select("place.row"), "similar-rows", keep=True)
    return _without(rows, dropped)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    rows = _numbered(docs)
    with temporary_tables(spark):
        found = decontamination.contamination(rows, table(spark, sf_dir, "benchmark"), "row")
        dropped = written(found.where("contaminated").select("row"), "contaminated-rows", keep=True)
    return _without(rows, dropped)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences by its number of tokens."""
    small_batches(spark)
    return packing.pack_documents(token_counts.count_tokens(docs))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; the placement of the documents that remain."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
