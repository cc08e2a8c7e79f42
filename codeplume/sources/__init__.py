"""Readers for the report inputs (Parquet tables, entity/line-count CSV, CPD XML)."""

from codeplume.sources.cpd_xml import read_cpd_reports
from codeplume.sources.location import SKIP_WORDS, Source
from codeplume.sources.tables import (
    ENTITY_COLUMNS,
    LINECOUNT_REQUIRED,
    MissingColumnsError,
    conform_entities,
    read_entity_csv,
    read_history_csv,
    read_linecount_csv,
    read_table,
    require_columns,
)

__all__ = [
    "ENTITY_COLUMNS",
    "LINECOUNT_REQUIRED",
    "SKIP_WORDS",
    "Source",
    "MissingColumnsError",
    "conform_entities",
    "read_cpd_reports",
    "read_entity_csv",
    "read_history_csv",
    "read_linecount_csv",
    "read_table",
    "require_columns",
]
