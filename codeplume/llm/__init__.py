"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names, reads only the columns it is
told about, and leaves its input as it is.  Modules with a ``*_report``
function also offer it as a job over a folder of Parquet tables.
"""
