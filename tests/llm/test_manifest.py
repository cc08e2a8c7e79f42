"""Hash trees and proofs against a plain recursive version, on made-up rows."""

import hashlib

import pytest

SCHEMA = "doc_id bigint, lang string, leaf string, place string, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root, and the siblings of every leaf from the bottom up."""
    groups, siblings = [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(leaves) > 1:
        pairs = [(leaves[i : i + 2], groups[i : i + 2]) for i in range(0, len(leaves), 2)]
        for nodes, members in pairs:
            for k, group in enumerate(members):
                for i in group:
                    siblings[i] += nodes[:k] + nodes[k + 1 :]
        leaves, groups = [sha(*n) for n, _ in pairs], [sum(m, []) for _, m in pairs]
    return leaves[0], siblings


def expected(rows):
    by_lang = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        by_lang.setdefault(r[1], []).append(r)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = [tree([r[2] for r in by_lang[x]]) for x in langs]
    root, above = tree([t[0] for t in trees])
    return sorted(
        ((*r, subroot, root, "".join(s + up)) for x, (subroot, below), up in zip(langs, trees, above) for r, s in zip(by_lang[x], below)),
        key=repr,
    )


@pytest.mark.parametrize("levels", [2, 10])
@pytest.mark.parametrize("langs", [["a"], ["b", None, "é", "Z", ""]])
def test_proofs_match_plain_trees(spark, levels, langs):
    from codeplume.llm import merkle

    # One group holds most rows, one a single row; ids and whole rows repeat, and one id is missing.
    rows = [(i, langs[0] if i % 3 else langs[i // 3 % len(langs)], sha(str(i)), "p", "d") for i in range(75)]
    rows += [(5, *rows[5][1:]), (5, langs[0], sha("x"), "p", "d"), (None, langs[0], sha("n"), "p", "d"), (7, "alone", sha("y"), "p", "d")]
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), "leaf", "lang", "doc_id", levels).collect()
    got = sorted(((*r[:7], "".join(s[1:] for s in r.proof)) for r in found), key=repr)
    assert got == expected(rows)
    assert all(merkle.fold(r.leaf, r.proof) == r.root for r in found)
    assert not any(merkle.fold(sha("changed"), r.proof) == r.root for r in found)


def test_one_row_and_none(spark):
    from codeplume.llm.merkle import manifest

    one = manifest(spark.createDataFrame([(1, None, sha("a"), "p", "d")], SCHEMA), "leaf", "lang", "doc_id").first()
    assert one.subroot == one.root == one.leaf and one.proof == []
    assert manifest(spark.createDataFrame([], SCHEMA), "leaf", "lang", "doc_id").collect() == []


def test_row_digest(spark):
    from pyspark.sql import functions as F

    from codeplume.llm.merkle import row_digest

    rows = spark.createDataFrame([(12, None, "é"), (None, "", "x" * 100_000)], "a bigint, b string, c string")
    got = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [sha("2:12", "-", "2:é"), sha("-", "0:", "100000:" + "x" * 100_000)]
