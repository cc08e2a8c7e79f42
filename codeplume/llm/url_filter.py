"""URL filtering by a cascade of Bloom filters, exact over a known set of keys.

Level 1 holds the listed keys.  Some unlisted keys pass it by chance; level 2
holds exactly those.  Some listed keys pass level 2 too; level 3 holds them,
and so on until a level lets nothing through wrongly.  A key of the universe is
listed if the first level that rejects it is an even one (counted from 1).
The universe is every key the corpus has, so the answer is exact there and
looking a key up takes no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeplume.llm.storage import written

# Share of foreign keys that pass a level, and the largest cascade to broadcast.
FIRST_RATE = 0.1
NEXT_RATE = 0.5
MOST_BITS = 1 << 31

HASHES = ("xxhash64({0})", "xxhash64({0}, 7)")


def _positions(h1, h2, i, bits):
    """Bit positions by double hashing, on NumPy arrays."""
    return (h1 + np.uint64(i) * (h2 | np.uint64(1))) % np.uint64(bits)


def _level(keys: DataFrame, count: int, rate: float, seed: int) -> tuple[np.ndarray, int, int]:
    """The filter of one level: bytes, number of bits, number of hashes.

    Every task sets the bits of its own keys; Spark merges the words of 64
    bits, so only the filter itself, whose size is fixed by the count of the
    keys, comes to the driver.
    """
    bits = max(64, math.ceil(count * -math.log(rate) / math.log(2) ** 2 / 64) * 64)
    hashes = max(1, round(bits / count * math.log(2)))

    def words(frames):
        for f in frames:
            h1, h2 = _seeded(f.h1.to_numpy().view(np.uint64), f.h2.to_numpy().view(np.uint64), seed)
            at = np.unique(np.concatenate([_positions(h1, h2, i, bits) for i in range(hashes)])).astype(np.int64)
            first = np.flatnonzero(np.diff(at >> 6, prepend=-1))
            mask = np.bitwise_or.reduceat(np.uint64(1) << (at & 63).astype(np.uint64), first) if len(at) else np.zeros(0, np.uint64)
            yield pd.DataFrame({"word": at[first] >> 6, "mask": mask.view(np.int64)})

    merged = keys.mapInPandas(words, "word bigint, mask bigint").groupBy("word").agg(F.expr("bit_or(mask)").alias("mask")).toPandas()
    table = np.zeros(bits // 64, np.uint64)
    table[merged.word.to_numpy(np.int64)] = merged["mask"].to_numpy(np.int64).view(np.uint64)
    return table, bits, hashes


def _seeded(h1: np.ndarray, h2: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Other hashes for every level, so that levels err independently."""
    k = np.uint64(0x9E3779B97F4A7C15 * (2 * seed + 1) & (1 << 64) - 1)
    turn = lambda x: (x ^ (x >> np.uint64(29))) * k
    return turn(h1) ^ (turn(h1) >> np.uint64(32)), turn(h2) ^ (turn(h2) >> np.uint64(32))


def _passes(level: tuple[np.ndarray, int, int], h1: np.ndarray, h2: np.ndarray, seed: int) -> np.ndarray:
    table, bits, hashes = level
    h1, h2 = _seeded(h1, h2, seed)
    ok = np.ones(len(h1), bool)
    for i in range(hashes):
        at = _positions(h1, h2, i, bits)
        ok &= (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1
    return ok


def rejected_at(levels: Sequence[tuple], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Number of levels that each key passes before the first that rejects it."""
    depth, left = np.zeros(len(h1), np.int64), np.arange(len(h1))
    for i, level in enumerate(levels):
        left = left[_passes(level, h1[left], h2[left], i)]
        depth[left] += 1
    return depth


class Cascade:
    """Exact membership of a universe's keys in a list."""

    def __init__(self, spark, levels: list[tuple]):
        self.levels = levels
        self._shared = spark.sparkContext.broadcast(levels)

    def contains(self, key: str) -> Column:
        """Whether the key in SQL expression ``key`` is listed; null is not."""
        shared = self._shared

        @F.pandas_udf("boolean")
        def listed(h1: pd.Series, h2: pd.Series) -> pd.Series:
            return pd.Series(rejected_at(shared.value, h1.to_numpy(np.int64).view(np.uint64), h2.to_numpy(np.int64).view(np.uint64)) % 2 == 1)

        return F.expr(f"{key} is not null") & listed(*[F.expr(h.format(key)) for h in HASHES])


def build_cascade(universe: DataFrame, listed: DataFrame, key: str) -> Cascade | None:
    """Cascade for the keys of ``listed`` within ``universe`` (column ``key`` of both).

    Nulls are dropped and repeats count once; an empty list gives a cascade
    that contains nothing.  Listed keys outside the universe are left out, as
    nothing will ask for them.  Returns ``None`` where the list is so long that
    its filter would exceed ``MOST_BITS``; use a join then.
    """
    spark = universe.sparkSession
    marks = universe.select(F.col(key).alias("k"), F.lit(0).alias("l"), F.lit(1).alias("u")).unionByName(
        listed.select(F.col(key).alias("k"), F.lit(1).alias("l"), F.lit(0).alias("u"))
    )
    keys = marks.where("k is not null").groupBy("k").agg(F.max("l").alias("l"), F.max("u").alias("u")).where("u = 1")
    keys = written(keys.selectExpr("l = 1 as listed", HASHES[0].format("k") + " as h1", HASHES[1].format("k") + " as h2"), "url-keys")
    levels: list[tuple] = []
    inside, others = keys.where("listed"), keys.where("not listed")
    while n := inside.count():
        if n * 5 > MOST_BITS:
            return None
        level, seed = _level(inside, n, NEXT_RATE if levels else FIRST_RATE, len(levels)), len(levels)
        levels.append(level)
        box = spark.sparkContext.broadcast(level)

        def wrong(frames, box=box, seed=seed):
            for f in frames:
                yield f[_passes(box.value, f.h1.to_numpy(np.int64).view(np.uint64), f.h2.to_numpy(np.int64).view(np.uint64), seed)]

        passed = written(others.mapInPandas(wrong, others.schema), "url-level")
        inside, others = passed, inside
    return Cascade(spark, levels)


def url_parts(url: str) -> tuple[str, str]:
    """SQL for host (A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    rest = f"substring({url}, locate('://', {url}) + 3)"
    known = f"{url} is not null and locate('://', {url}) > 0"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = rf"if({known}, translate(regexp_extract({rest}, '^[^/?#]*', 0), '{upper}', '{upper.lower()}'), '')"
    path = rf"if({known}, regexp_extract({rest}, '^[^/?#]*([^?#]*)', 1), '')"
    return host, path


def longest_rule(host: str, path: str, rules: Sequence[tuple[str, str, str]]) -> tuple[str, str]:
    """SQL for the rule that decides a URL and for its verdict; null where none fits.

    Rules are ``(verdict, host, path)``.  One fits its host and every
    subdomain where the path starts with the rule's; the longest host and path
    together wins, then the longer host.
    """
    quoted = lambda s: "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
    order = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1])))
    fits = [
        (f"({host} = {quoted(h)} or endswith({host}, {quoted('.' + h)})) and startswith({path}, {quoted(p)})", quoted(h + p), quoted(v))
        for v, h, p in order
    ]
    if not fits:
        return "cast(null as string)", "cast(null as string)"
    return tuple("case " + " ".join(f"when {x[0]} then {x[k]}" for x in fits) + " end" for k in (1, 2))


def filter_urls(
    pages: DataFrame, blocked_hosts: DataFrame, rules: Sequence[tuple[str, str, str]], id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Verdict for every URL: ``id_column, host, path, rule, verdict``.

    The longest fitting rule decides.  Without one, hosts in ``blocked_hosts``
    (column ``host``) are blocked and all others allowed.  Null URLs have an
    empty host and path.  Repeated rows are judged each; other columns are not
    read.
    """
    host, path = url_parts("url")
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).selectExpr("id", f"{host} as host", f"{path} as path")
    cascade = build_cascade(urls.select("host"), blocked_hosts, "host")
    if cascade is None:
        keys = blocked_hosts.selectExpr("host").where("host is not null").distinct().withColumn("blocked", F.lit(True))
        urls = urls.join(keys, "host", "left").withColumn("blocked", F.expr("coalesce(blocked, false)"))
    else:
        urls = urls.withColumn("blocked", cascade.contains("host"))
    rule, verdict = longest_rule("host", "path", rules)
    judged = urls.selectExpr("id", "host", "path", f"{rule} as rule", f"coalesce({verdict}, if(blocked, 'block', 'allow')) as verdict")
    return judged.withColumnRenamed("id", id_column)
