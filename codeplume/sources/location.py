"""Where an input of the report lies, or why there is none.

A setting may name one place or several: a list, or text with commas or colons
between the places.  A place is a path, a glob pattern or a URI.  URIs go to
Spark unchanged, which expands their patterns itself; between URIs only commas
separate, as a URI has colons of its own.  Local patterns are expanded here.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from glob import glob
from os.path import exists

# Words that stand for "no such input", in any case.
SKIP_WORDS = {"false", "none", "-", ""}

_URI = re.compile(r"\w[\w+.-]*://")
_DRIVE = re.compile(r"[A-Za-z]:[\\/]")


def _places(text: str) -> Iterable[str]:
    for part in text.split(","):
        whole = _URI.match(part.strip()) or _DRIVE.match(part.strip())
        yield from [part] if whole else part.split(":")


@dataclass(frozen=True)
class Source:
    """Locations of an input, and the places of its setting that hold nothing."""

    locations: tuple[str, ...] = ()
    unmatched: tuple[str, ...] = ()

    @classmethod
    def of(cls, setting: str | Iterable[str] | None) -> "Source":
        """The source that a setting describes."""
        texts = [setting or ""] if setting is None or isinstance(setting, str) else setting
        places = {p.strip() for t in texts for p in _places(t)}
        wanted = sorted(p for p in places if p.lower() not in SKIP_WORDS)
        matches = {p: [p] if exists(p) or (_URI.match(p) and not p.startswith("file:")) else glob(p.removeprefix("file://"), recursive=True) for p in wanted}
        return cls(tuple(sorted({x for found in matches.values() for x in found})), tuple(p for p, found in matches.items() if not found))

    def __bool__(self) -> bool:
        return bool(self.locations)

    def remarks(self, name: str) -> list[str]:
        """What a user should know about an input that is absent in part or whole."""
        if self.unmatched:
            return [f"no {name} at {place}" for place in self.unmatched]
        return [] if self else [f"no {name} configured"]
