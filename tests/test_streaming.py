"""Streaming reports: rows arrive in several files and runs; a restart resumes exactly."""

import os

from pyspark.sql import functions as F

from codeplume.plans import clones, entities, linecounts
from codeplume.sources import tables
from codeplume.streaming import clone_stream, entity_stream, linecount_stream
from codeplume.streaming.common import read_latest, read_table_stream, run_available
from tablecompare import diff_tables


def split_into_files(spark, source, folder, name, parts, upto):
    """Write the first ``upto`` of ``parts`` slices of ``source`` as files of table ``name``."""
    target = tables.table_path(folder, name)
    df = source.withColumn("_slice", F.abs(F.xxhash64(*source.columns)) % parts)
    for i in range(upto):
        df.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(target)


def same(a, b):
    problems = diff_tables(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()])
    assert not problems, problems


def test_linecount_stream_restart(spark, data_root, tmp_path):
    src = spark.read.parquet(tables.table_path(f"{data_root}/odd", tables.LINECOUNT_TABLE))
    folder = str(tmp_path / "in")
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    split_into_files(spark, src, folder, tables.LINECOUNT_TABLE, 3, 1)
    run_available(linecount_stream.start(read_table_stream(spark, folder, tables.LINECOUNT_TABLE, 1), ckpt, out))
    first = read_latest(spark, out, linecount_stream.RESULT_SCHEMA).count()
    assert first > 0
    # The remaining files arrive; the restarted query resumes from its checkpoint.
    for i in (1, 2):
        df = src.withColumn("_slice", F.abs(F.xxhash64(*src.columns)) % 3)
        df.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(tables.table_path(folder, tables.LINECOUNT_TABLE))
    run_available(linecount_stream.start(read_table_stream(spark, folder, tables.LINECOUNT_TABLE, 1), ckpt, out))
    same(read_latest(spark, out, linecount_stream.RESULT_SCHEMA), linecounts.by_language_of(src))


def test_entity_summary_stream(spark, data_root, tmp_path):
    src = spark.read.parquet(tables.table_path(f"{data_root}/odd", tables.ENTITY_TABLE))
    folder = str(tmp_path / "in")
    split_into_files(spark, src, folder, tables.ENTITY_TABLE, 2, 2)
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    run_available(entity_stream.start(read_table_stream(spark, folder, tables.ENTITY_TABLE, 1), ckpt, out))
    same(read_latest(spark, out, entity_stream.RESULT_SCHEMA), entities.summary_of(src))


def test_clone_stream_restart_with_repeats(spark, data_root, tmp_path):
    odd = f"{data_root}/odd"
    files_src = spark.read.parquet(tables.table_path(odd, tables.CPD_FILES_TABLE))
    dups_src = spark.read.parquet(tables.table_path(odd, tables.CPD_DUPLICATIONS_TABLE))
    folder = str(tmp_path / "in")
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    split_into_files(spark, files_src, folder, tables.CPD_FILES_TABLE, 2, 1)
    split_into_files(spark, dups_src, folder, tables.CPD_DUPLICATIONS_TABLE, 3, 2)

    def run():
        f = read_table_stream(spark, folder, tables.CPD_FILES_TABLE, 1)
        d = read_table_stream(spark, folder, tables.CPD_DUPLICATIONS_TABLE, 1)
        run_available(clone_stream.start(f, d, ckpt, out))

    run()
    # Second run: the rest arrives, plus a repeated duplication file (no effect on coverage).
    for df, name, parts, i in ((files_src, tables.CPD_FILES_TABLE, 2, 1), (dups_src, tables.CPD_DUPLICATIONS_TABLE, 3, 2)):
        sliced = df.withColumn("_slice", F.abs(F.xxhash64(*df.columns)) % parts)
        sliced.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(tables.table_path(folder, name))
    dups_src.limit(50).coalesce(1).write.mode("append").parquet(tables.table_path(folder, tables.CPD_DUPLICATIONS_TABLE))
    run()
    same(read_latest(spark, out, clone_stream.RESULT_SCHEMA), clones.ratio_of(files_src, dups_src))
    versions = [d for d in os.listdir(out) if d.startswith("v")]
    assert len(versions) >= 3
