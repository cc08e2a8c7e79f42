"""Path expressions: separator and prefix normalisation, directories, levels.

Every function here maps a column to a column and stays inside Spark's
built-in expression set, so it runs in whole-stage codegen on the executors.
Given a column *name*, the expression is written as one SQL expression
(``F.expr``), which costs a single parser call on the driver; given a
``Column``, it is built from Column operations.

Paths in the inputs are absolute build-agent paths.  A few are written with
two-character ``\\\\`` separators or as Windows paths with single
backslashes; the normalised form uses ``/`` only and has the agent's
workspace prefix removed once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeplume.functions.numeric import sql_name

# Workspace prefix of the build agents that produced the exports; stripped
# from the front of every path so that reports show repository-relative paths.
DEFAULT_PREFIX = "/var/ci/workspace/monorepo/"

# Large enough for any path: substring length argument meaning "to the end".
_TO_END = 1 << 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _prefix(prefix: str | None) -> str:
    p = (prefix or "").replace("\\", "/")
    return "" if p == "/" else p


def normalize_path(c: Column | str, prefix: str | None = DEFAULT_PREFIX) -> Column:
    """Normalised path text.

    null becomes ``''``; every two-character ``\\\\`` pair and then every
    remaining single ``\\`` becomes ``/``; a leading ``prefix`` (itself
    written with ``/``) is removed once.  An empty prefix or ``/`` strips
    nothing.
    """
    p = _prefix(prefix)
    if isinstance(c, str):
        s = f"replace(replace(coalesce(CAST({sql_name(c)} AS STRING), ''), '\\\\\\\\', '/'), '\\\\', '/')"
        if not p:
            return F.expr(s)
        return F.expr(f"CASE WHEN startswith({s}, {_sql_literal(p)}) THEN substr({s}, {len(p) + 1}) ELSE {s} END")
    s = F.coalesce(c.cast("string"), F.lit(""))
    s = F.replace(s, F.lit("\\\\"), F.lit("/"))
    s = F.replace(s, F.lit("\\"), F.lit("/"))
    if p:
        s = F.when(s.startswith(p), F.substring(s, len(p) + 1, _TO_END)).otherwise(s)
    return s


def strip_outer_slashes(c: Column | str) -> Column:
    """The text with all leading and trailing ``/`` removed."""
    if isinstance(c, str):
        return F.expr(f"btrim({sql_name(c)}, '/')")
    return F.btrim(c, F.lit("/"))


def path_parts(c: Column | str) -> Column:
    """``array<string>``: the path split at every ``/`` after stripping outer ``/``."""
    if isinstance(c, str):
        return F.expr(f"split(btrim({sql_name(c)}, '/'), '/')")
    return F.split(strip_outer_slashes(c), "/")


def directory_of(c: Column | str) -> Column:
    """Directory of a normalised file path.

    The path without its last ``/``-part, runs of ``/`` collapsed and outer
    ``/`` stripped; ``''`` when the path has no ``/``.  Only paths that
    contain a run of slashes pay for a regular expression.
    """
    if isinstance(c, str):
        f = sql_name(c)
        head = f"CASE WHEN contains({f}, '/') THEN substr({f}, 1, length({f}) - length(substring_index({f}, '/', -1)) - 1) ELSE '' END"
        collapsed = f"CASE WHEN contains({head}, '//') THEN regexp_replace({head}, '/+', '/') ELSE {head} END"
        return F.expr(f"btrim({collapsed}, '/')")
    last = F.substring_index(c, "/", -1)
    head = F.when(c.contains("/"), c.substr(F.lit(1), F.length(c) - F.length(last) - 1)).otherwise(F.lit(""))
    collapsed = F.when(head.contains("//"), F.regexp_replace(head, "/+", "/")).otherwise(head)
    return strip_outer_slashes(collapsed)


def is_hidden(c: Column | str) -> Column:
    """True when some non-empty ``/``-part of the path starts with ``.``.

    Such a part is either the first one or follows a ``/``, so the test is a
    prefix and a substring check.
    """
    if isinstance(c, str):
        f = sql_name(c)
        return F.expr(f"(startswith({f}, '.') OR contains({f}, '/.'))")
    return c.startswith(".") | c.contains("/.")


def top_directory(c: Column | str) -> Column:
    """Text before the first ``/`` (all of it when there is none), ``''`` as ``root``.

    An absolute path therefore has top directory ``root``.
    """
    if isinstance(c, str):
        return F.expr(f"CASE WHEN substring_index({sql_name(c)}, '/', 1) = '' THEN 'root' ELSE substring_index({sql_name(c)}, '/', 1) END")
    head = F.substring_index(c, "/", 1)
    return F.when(head == "", F.lit("root")).otherwise(head)


def path_depth(c: Column | str) -> Column:
    """Number of non-empty parts after stripping outer ``/``."""
    if isinstance(c, str):
        return F.expr(f"size(filter(split(btrim({sql_name(c)}, '/'), '/'), p -> p != ''))")
    return F.size(F.filter(path_parts(c), lambda part: part != ""))


def level_columns(c: Column | str, count: int = 16, name: str = "Level") -> list[Column]:
    """``count`` columns ``Level0..``: the path parts in order, ``''`` when absent."""
    if isinstance(c, str):
        parts = f"split(btrim({sql_name(c)}, '/'), '/')"
        return [F.expr(f"coalesce(get({parts}, {i}), '')").alias(f"{name}{i}") for i in range(count)]
    parts = path_parts(c)
    return [F.coalesce(F.get(parts, i), F.lit("")).alias(f"{name}{i}") for i in range(count)]
