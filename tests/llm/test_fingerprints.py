"""SimHash groups against brute force, on made-up texts and fingerprints."""

import random

import numpy as np
import pytest
import xxhash

SCHEMA = "doc_id bigint, text string, fingerprint int, root string"


def slow_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, distance):
    """Smallest index reachable from every index."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def near(rng, value, bits):
    for b in rng.sample(range(64), bits):
        value ^= 1 << b
    return value


@pytest.fixture(scope="module")
def prints():
    """Random fingerprints, chains of close ones, a large dense group and pairs just too far apart."""
    rng = random.Random(5)
    out = [rng.getrandbits(64) for _ in range(500)]
    for p in out[:60]:
        out += [near(rng, p, 4), near(rng, p, 5), near(rng, near(rng, p, 3), 3)]
    out += [near(rng, out[0], rng.randint(1, 3)) for _ in range(300)] + [0, 1, (1 << 64) - 1]
    return sorted(set(out))


@pytest.mark.parametrize("most,large", [(1024, 1 << 20), (40, 1 << 20), (40, 30)])
def test_links_connect_exactly_the_close_fingerprints(spark, prints, most, large):
    from codeplume.llm.components import components
    from codeplume.llm.simhash import fingerprint_links

    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), 4, most, large)
    root = {r.node: r.root for r in components(links).collect()}
    want = slow_groups(prints, 4)
    pairs = {(root.get(p, p), w) for p, w in zip(signed, want)}
    assert len(pairs) == len({a for a, _ in pairs}) == len(set(want)) < len(prints) - 300


@pytest.mark.parametrize("reach", [0, 1, 2])
def test_close_values_share_a_shard(reach):
    from codeplume.llm.simhash import vantage_shards

    rng = np.random.default_rng(1)
    weights = np.zeros(1 << 16, np.int64)
    weights[rng.integers(0, 1 << 16, 600)] = rng.integers(1, 9, 600)
    values = np.flatnonzero(weights)
    together = set()
    shards = vantage_shards(weights, reach, 100)
    for s in shards:
        together |= {(a, b) for a in s.tolist() for b in s.tolist()}
    assert len(shards) > 10
    assert all((a, b) in together for a in values.tolist() for b in values.tolist() if bin(a ^ b).count("1") <= reach)


def test_groups_of_documents(spark):
    from codeplume.llm.simhash import similar_fingerprints

    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["ba", "ké", "Lo", "nu", "ß", "7"]) for _ in range(3))
    base = [word() for _ in range(400)]
    texts = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(40)]
    for _ in range(15):
        copy = list(base)
        copy[rng.randrange(400)] = word()
        texts.append(" \n".join(copy))
    texts += [texts[0], texts[0].replace(" ", "\t"), None, "", " \n", "one", "ONE", "ſ K", "x" * 30_000, "a " * 70_000]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[5])]
    got = similar_fingerprints(spark.createDataFrame([(i, t, 0, "r") for i, t in rows], SCHEMA), size=4).collect()
    prints = [slow_fingerprint(t, 4) for t in texts]
    groups = slow_groups(prints, 4)
    want = [(i, f"{prints[i]:016x}", groups[i]) for i in range(len(texts))]
    want += [want[3], (None, *want[5][1:])]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert len(set(groups[40:55])) < 10


def test_no_documents(spark):
    from codeplume.llm.simhash import similar_fingerprints

    assert similar_fingerprints(spark.createDataFrame([], SCHEMA)).collect() == []
