"""Column-level building blocks: path normalisation and lenient numerics."""

from codeplume.functions.numeric import (
    PLAIN_NUMBER,
    num,
    percent,
    ratio_or_null,
    ratio_or_zero,
    round_half_even,
    truncate_to_long,
)
from codeplume.functions.paths import (
    DEFAULT_PREFIX,
    directory_of,
    is_hidden,
    level_columns,
    normalize_path,
    path_depth,
    path_parts,
    strip_outer_slashes,
    top_directory,
)

__all__ = [
    "DEFAULT_PREFIX",
    "PLAIN_NUMBER",
    "directory_of",
    "is_hidden",
    "level_columns",
    "normalize_path",
    "num",
    "path_depth",
    "path_parts",
    "percent",
    "ratio_or_null",
    "ratio_or_zero",
    "round_half_even",
    "strip_outer_slashes",
    "top_directory",
    "truncate_to_long",
]
