"""Corpus operators against plain Python versions, on small made-up texts."""

import gzip
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, n_words int, hash string"


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, exact and near copies, shared passages, odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ba", "ké", "lo", "Mi", "nu", "ß", "7"]) for _ in range(rng.randint(1, 4)))
    text = lambda n: " ".join(word() + rng.choice(["", "", ",", ".\n"]) for _ in range(n))
    shared = text(40)
    base = text(300).split(" ")
    out = [text(rng.randint(1, 200)) for _ in range(25)]
    out += [text(30) + " " + shared + "\n" + text(30) for _ in range(5)]
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = word()
        out.append(" ".join(copy))
    out += [out[0], out[0], None, "", " \n\t ", "one", "ONE", "one two", "!!! ...", "x" * 30_000, "a " * 5000, shared]
    return list(enumerate(out)) + [(3, out[3]), (None, out[5]), (None, None)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with columns whose names operators use themselves."""
    rows = [(i, t, "xx", 1, "h") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_passages_match_brute_force(documents, empty, texts):
    from codeplume.llm.passages import remove_repeats

    first = {}
    for i, t in texts:
        w = split(t)
        for k in range(len(w) - 12):
            if i is not None:
                first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), i))
    want = []
    for i, t in texts:
        w = split(t)
        gone = set()
        for k in range(len(w) - 12):
            if i is not None and first[tuple(w[k : k + 13])] < i:
                gone |= set(range(k, k + 13))
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sum(x[2] for x in want) > 100
    assert rows(remove_repeats(documents)) == sorted(want, key=repr)
    assert rows(remove_repeats(empty)) == []


def test_passages_do_not_depend_on_the_number_of_buckets(documents, monkeypatch):
    from codeplume.llm import passages

    want = rows(passages.remove_repeats(documents))
    monkeypatch.setattr(passages, "BUCKET_BYTES", documents.agg(F.sum(F.octet_length("text"))).first()[0] // 40)
    assert passages.bucket_count(documents) > 40
    assert rows(passages.remove_repeats(documents)) == want


def similar_by_brute_force(texts, size, num, den):
    """Id, number of shingles and smallest linked id of every text, from all pairs."""
    sets = []
    for _, t in texts:
        w = split((t or "").translate(LOWER))
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for (i, _), g in zip(texts, group):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return [(i, len(s), least.get(g)) for (i, _), s, g in zip(texts, sets, group)]


@pytest.mark.parametrize("size, num, den", [(3, 9, 10), (5, 4, 5)])
def test_similar_groups_match_brute_force(documents, texts, size, num, den):
    from codeplume.llm.jaccard_join import similar_groups

    want = similar_by_brute_force(texts, size, num, den)
    assert rows(similar_groups(documents, size=size, share=(num, den))) == sorted(want, key=repr)


def test_similar_groups_at_the_threshold(spark):
    from codeplume.llm.jaccard_join import similar_groups

    # Made-up copies of one text with one to three words changed: some pairs are just similar, others just not.
    rng = random.Random(5)
    base = [f"w{k}" for k in range(200)]
    texts = []
    for i in range(60):
        copy = base[: rng.randint(197, 200)]
        for k in rng.sample(range(len(copy)), rng.randint(1, 3)):
            copy[k] = f"x{rng.randrange(200)}"
        texts.append((i, " ".join(copy)))
    want = similar_by_brute_force(texts, 3, 9, 10)
    assert 1 < len({x[2] for x in want}) < 60
    found = similar_groups(spark.createDataFrame(texts, "doc_id bigint, text string"), size=3, share=(9, 10))
    assert rows(found) == sorted(want, key=repr)


def test_boxes_keep_every_possible_pair(spark):
    """A node loses no set that can be similar to another, and of two sets only those that cannot."""
    from codeplume.llm import jaccard_join

    rng = np.random.default_rng(3)
    rows = []
    for key in range(300):
        middle = rng.integers(0, 8, jaccard_join.GROUPS)
        for node in range(2 + key % 4 * (key % 2)):
            groups = [int(g) for g in np.maximum(middle + rng.integers(-1, 2, jaccard_join.GROUPS), 0)]
            rows.append((key, node, sum(groups) + 1, int(rng.integers(0, 8)), [*groups[:-1], groups[-1] + 1]))
    held = spark.createDataFrame(rows, "key bigint, node bigint, n bigint, place int, groups array<int>")
    within = held.join(jaccard_join._boxes(held), "key").where(jaccard_join._within_reach((4, 5)))
    found = {(r.key, r.node) for r in within.select("key", "node").collect()}

    def possible(x, y):
        shared = min(x[2] - x[3], y[2] - y[3], sum(map(min, x[4], y[4])))
        return 9 * shared >= 4 * (x[2] + y[2])

    nodes = {key: [r for r in rows if r[0] == key] for key in range(300)}
    needed = {x[:2] for members in nodes.values() for x in members if any(x is not y and possible(x, y) for y in members)}
    assert needed <= found
    pairs = {key for key, members in nodes.items() if len(members) == 2}
    assert {x for x in found if x[0] in pairs} == {x for x in needed if x[0] in pairs}
    assert 0 < len({x for x in needed if x[0] in pairs}) < 2 * len(pairs)


def test_similar_groups_of_nothing(empty):
    from codeplume.llm.jaccard_join import similar_groups

    assert rows(similar_groups(empty)) == []


def test_components_follow_long_chains(spark):
    from codeplume.llm.components import components

    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a bigint, b bigint")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_contamination_matches_brute_force(spark, documents, empty, texts):
    from codeplume.llm.decontamination import contamination

    find = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    items = [(1, texts[-4][1]), (2, "one"), (3, None), (4, "..."), (5, texts[2][1]), (5, texts[2][1])]
    windows = {}
    for i, t in items:
        w = find(t)
        for k in range(max(1, len(w) - 12)) if w else []:
            windows.setdefault(tuple(w[k : k + 13]), set()).add(i)
    want = []
    for i, t in texts:
        w, hit, named = find(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    named |= found
        want.append((i, len(w), len(hit), sorted(named), len(hit) > 0 and 20 * len(hit) >= len(w)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = contamination(documents, benchmark).withColumn("items", F.sort_array("items"))
    assert rows(got) == sorted(want, key=repr)
    assert sum(x[4] for x in want) > 5
    assert rows(contamination(empty, benchmark)) == []
    assert not any(r.contaminated for r in contamination(documents, benchmark.limit(0)).collect())


def test_words_near_each_other(spark):
    from codeplume.llm.decontamination import PositionalIndex

    docs = spark.createDataFrame([(1, "red x x green"), (2, "green red"), (3, "red x x x x green"), (4, "red")], "doc_id bigint, text string")
    wanted = spark.createDataFrame([(7, ["red", "green"])], "passage bigint, words array<string>")
    index = PositionalIndex(docs, "doc_id", "text", wanted.select(F.explode("words").alias("word")))
    assert {r.id for r in index.find_near(wanted, 3).join(index.documents, "row").collect()} == {1, 2}


def test_repeated_lines_go_and_the_rest_stays(spark, empty):
    from codeplume.llm.line_dedup import dedup_lines

    rng = random.Random(5)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(6))
    shared = [line() for _ in range(40)]
    own = [[line() for _ in range(6)] for _ in range(8)]
    texts = ["\n".join(own[i][:i] + shared + own[i][i:]) for i in range(6)] + ["\n".join(own[6]), None, "", "\n\n"]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id bigint, text string, removal_id string")
    got = {r.doc_id: r for r in dedup_lines(docs, removed_column="gone").collect()}
    assert got[0].text == texts[0] and [got[i].text for i in range(6, 10)] == texts[6:]
    for i in range(1, 6):
        assert got[i].text.split("\n") == own[i] and got[i].gone == 40
    assert got[1].removal_id == "k"
    assert dedup_lines(empty).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5])
def test_short_repeated_passages_go_whole(spark, size):
    from codeplume.llm.line_dedup import dedup_lines

    rng = random.Random(size)
    line = lambda words: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(words))
    # One long line, or several that are only together long enough, with an empty one among them.
    shared = [line(7)] if size == 1 else [line(max(3, 6 // (size - 1))) for _ in range(size - 1)] + [""]
    own = [[line(4) for _ in range(6)] for _ in range(12)]
    texts = ["\n".join(own[i][: i % 6] + shared + own[i][i % 6 :]) for i in range(12)]
    # Copies of whole texts, with and without a last line break, and a short line that repeats alone.
    texts += [texts[0], texts[1] + "\n", "\n".join([line(9), own[0][0][:20], line(9)]), "\n".join([line(9), own[0][0][:20], line(9)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in dedup_lines(docs, removed_column="gone").collect()}
    assert got[0].text == texts[0]
    assert all(got[i].text.split("\n") == own[i] and got[i].gone == size for i in range(1, 12))
    assert [(got[i].text, got[i].gone) for i in (12, 13)] == [("", 6 + size)] * 2
    assert [got[i].text for i in (14, 15)] == texts[14:]


def without_repeats(rows, least=40):
    """Texts without the lines of every shortest passage that stands earlier, found by comparing all of them."""
    passages = []
    for i, text in rows:
        lines, at, starts = (text or "").split("\n"), 0, []
        for x in lines:
            starts.append(at)
            at += len(x.encode()) + 1
        if lines[-1] == "":
            lines.pop()
        size = lambda a, b: starts[b] + len(lines[b].encode()) - starts[a]
        for a in range(len(lines)):
            b = next((b for b in range(a, len(lines)) if size(a, b) >= least), None)
            c = next((c for c in range(a, -1, -1) if size(c, a) >= least), None)
            passages += [("\n".join(lines[x : y + 1]), i, x, y) for x, y in {(a, b), (c, a)} if None not in (x, y)]
    first = {}
    for p, *place in passages:
        first[p] = min(first.get(p, place), place)
    gone = {(i, n) for p, i, a, b in passages for j, c, d in [first[p]] if (i, a) > (j, c) and not (i == j and a <= d) for n in range(a, b + 1)}
    return {i: [x for n, x in enumerate((text or "").split("\n")) if (i, n) not in gone] for i, text in rows}


def test_line_dedup_matches_brute_force(spark):
    from codeplume.llm.line_dedup import dedup_lines

    rng = random.Random(12)
    lines = ["é" * 30, "x" * 45, "a b c d e f g h i j", "", "short", "}", "some line of twenty b", "w" * 39]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 14)))) for i in range(60)]
    rows += [(60, None), (61, "\n".join(["twenty bytes or more."] * 3)), (62, "z" * 300_000 + "\nend"), (63, "z" * 300_000)]
    got = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), removed_column="n").collect()}
    # The break before a removed last line stays.
    assert {i: (t or "").rstrip("\n") for i, t in got.items()} == {i: "\n".join(t).rstrip("\n") for i, t in without_repeats(rows).items()}
    assert got[61] == rows[61][1] and got[63] == ""


def test_archives_round_trip(spark, tmp_path):
    from codeplume.llm.warc import ArchiveError, digest, member, read_archives, records, write_archives

    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/\r\nX: y", None), (4, "u", ""), (None, "u", "z"), (5, "u", "x" * 700_000)]
    archives = write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), "page_id", "url", "html", str(tmp_path / "w"))
    got = {r.record_id.split(":")[-1]: r for r in read_archives(archives).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "1": ("revisit", "urn:record:2"), "2": ("response", None), "3": ("revisit", "urn:record:4"), "4": ("response", None), "": ("response", None), "5": ("response", None)
    }
    for i, _, html in pages:
        raw = (html or "").encode()
        r = got["" if i is None else str(i)]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), digest(raw))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == raw

    import io

    whole = member("a", "u", b"text", digest(b"text"), None)
    assert len(list(records(io.BytesIO(whole + whole)))) == 2
    with pytest.raises(ArchiveError):
        list(records(io.BytesIO(whole + whole[:-9])))


def foreign_record(kind, block, content_type="application/http", **headers):
    """A record as other archive writers make it, with only the headers given."""
    lines = [f"WARC-Type: {kind}", f"Content-Type: {content_type}", *(f"{k.replace('_', '-')}: {v}" for k, v in headers.items())]
    head = "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"]) + "\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n")


def test_archives_of_other_writers(spark, tmp_path):
    """Headers and bodies are made up for the test."""
    from codeplume.llm.warc import digest, read_archives

    ok = b"HTTP/1.1 200 OK\r\n"
    chunked = b"4\r\nwiki\r\n6;x=y\r\npedia \r\n0\r\n\r\n"
    archive = [
        foreign_record("warcinfo", b"software: x\r\n", "application/warc-fields", WARC_Record_ID="<urn:uuid:1>"),
        foreign_record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", WARC_Target_URI="http://a/"),
        foreign_record("response", ok + b"Server: x\r\n\r\nno length", WARC_Payload_Digest=f"sha1:{digest(b'no length')}"),
        foreign_record("response", ok + b"Transfer-Encoding: chunked\r\n\r\n" + chunked, WARC_Payload_Digest=f"sha1:{digest(chunked)}"),
        foreign_record("response", ok + b"Transfer-Encoding: chunked\r\n\r\nnot in chunks", WARC_Payload_Digest="md5:0"),
        foreign_record("response", ok + b"Content-Length: 900\r\n\r\ncut", WARC_Truncated="length"),
        foreign_record("revisit", ok + b"\r\n", WARC_Refers_To="<urn:uuid:1>"),
        foreign_record("revisit", b"", WARC_Payload_Digest=f"sha1:{digest(b'')}"),
        foreign_record("resource", b"\r\n\r\nplain", "text/plain", WARC_Payload_Digest="sha1:" + hashlib.sha1(b"\r\n\r\nplain").hexdigest()),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(archive))
    names = spark.createDataFrame([(str(tmp_path / "a.warc.gz"), 1)], "path string, other int")
    got = read_archives(names).collect()
    want = [b"software: x\r\n", b"", b"no length", b"wikipedia ", b"not in chunks", b"cut", None, None, b"\r\n\r\nplain"]
    assert [None if r.payload is None else bytes(r.payload) for r in got] == want
    assert [r.payload_bytes for r in got] == [None if x is None else len(x) for x in want]
    assert (got[0].record_id, got[1].record_id, got[6].refers_to, got[6].payload_digest) == ("urn:uuid:1", None, "urn:uuid:1", None)
    assert got[5].payload_digest == digest(b"cut")

    wrong = foreign_record("response", ok + b"Content-Length: 9\r\n\r\nshort")
    (tmp_path / "b.warc.gz").write_bytes(wrong)
    with pytest.raises(Exception, match="payload length or digest mismatch"):
        read_archives(spark.createDataFrame([(str(tmp_path / "b.warc.gz"),)], "path string")).collect()


def test_no_pages_give_no_archives(spark, tmp_path):
    from codeplume.llm.warc import read_archives, write_archives

    archives = write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), "page_id", "url", "html", str(tmp_path / "w"))
    assert read_archives(archives).collect() == []


def test_cascade_is_exact_over_its_universe(spark):
    from codeplume.llm.url_filter import build_cascade, filter_urls

    universe = spark.range(5000).selectExpr("concat('h', id, '.org') as host")
    listed = universe.where("xxhash64(host) % 7 = 0")
    cascade = build_cascade(universe, listed, "host")
    assert len(cascade.levels) > 2
    got = universe.where(cascade.contains("host"))
    assert got.count() == listed.count() and got.exceptAll(listed).count() == 0
    pages = spark.createDataFrame([(1, "http://X.Bad.org/a?b"), (2, None), (3, "bad.org"), (4, "s://ok.net"), (5, "http://bad.org/keep/1")], "page_id int, url string")
    verdicts = filter_urls(pages, spark.createDataFrame([("x.bad.org",), ("bad.org",), (None,)], "host string"), [("allow", "bad.org", "/keep")])
    assert rows(verdicts) == [
        (1, "x.bad.org", "/a", None, "block"), (2, "", "", None, "allow"), (3, "", "", None, "allow"), (4, "ok.net", "", None, "allow"), (5, "bad.org", "/keep/1", "bad.org/keep", "allow")
    ]


@pytest.mark.parametrize("spread", [0.01, 3.0])
def test_products_match_brute_force(spark, spread):
    from codeplume.llm.vector_search import top_products, whole_vectors

    rng = np.random.default_rng(1)
    v = rng.normal(size=(400, 6)) * np.exp(rng.normal(size=(400, 1)) * spread)
    v[10:14] = v[9]
    data = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6)]
    vectors = whole_vectors(spark.createDataFrame(data, "id bigint, v array<double>").repartition(3), "id", "v", 256)
    whole = np.floor(256 * v)
    want = []
    for q in range(0, 400, 9):
        s = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(400), -s)) if j != q][:5]
        want += [(q, r + 1, int(j), int(s[j])) for r, j in enumerate(best)]
    assert rows(top_products(vectors.where("id % 9 = 0"), vectors, 5)) == sorted(want, key=repr)


def test_queries_in_many_blocks(spark, monkeypatch):
    from codeplume.llm import vector_search

    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    v = np.random.default_rng(2).integers(-50, 50, size=(60, 4))
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id bigint, vector array<bigint>")
    want = []
    for q in range(0, 60, 2):
        s = v @ v[q]
        best = [j for j in np.lexsort((np.arange(60), -s)) if j != q][:3]
        want += [(q, r + 1, int(j), int(s[j])) for r, j in enumerate(best)]
    queries = vectors.where("id % 2 = 0")
    assert rows(vector_search.top_products(queries, vectors, 3)) == sorted(want, key=repr)
    # Repeated query rows count once.
    assert rows(vector_search.top_products(queries.union(queries), vectors, 3)) == sorted(want, key=repr)
    assert rows(vector_search.top_products(queries, vectors.limit(0), 3)) == []
    assert rows(vector_search.top_products(queries.limit(0), vectors, 3)) == []


def test_token_counts_match_the_encoder(documents, texts):
    from tokenizers import Tokenizer

    from codeplume.llm.token_counts import count_tokens, vocabulary_text

    encoder = Tokenizer.from_str(vocabulary_text())
    want = [(i, len((t or "").encode()), len(encoder.encode(t or "", add_special_tokens=False))) for i, t in texts]
    assert rows(count_tokens(documents)) == sorted(want, key=repr)


def test_packing_places_every_token_once(spark):
    from codeplume.llm.packing import pack_documents

    sizes = [(i, n) for i, n in enumerate([5, 12, 7, 0, None, 33, 1, 1, 16, 3, 9])]
    got = pack_documents(spark.createDataFrame(sizes, "doc_id int, n_tokens int"), permitted=(4, 8, 16), overhead=1).collect()
    for i, n in sizes:
        assert sum(r.n_tokens for r in got if r.doc_id == i) == (n or 0)
    bins = {}
    for r in got:
        if r.n_tokens:
            bins.setdefault((r.sequence, r.sequence_length), []).append((r.position, r.n_tokens))
        else:
            assert r.sequence is None
    for (_, length), parts in bins.items():
        at = 0
        for position, n in sorted(parts):
            assert position == at
            at += n
        assert at <= length and not any(at <= smaller < length for smaller in (4, 8, 16))


def test_opened_lengths_follow_the_pieces():
    from codeplume.llm.packing import LENGTHS, cost, pack

    rng = np.random.default_rng(5)
    price = lambda lengths: sum(cost(int(n)) for n in lengths)
    # Pieces that fill a short sequence get one; those that would leave half of it empty share a longer one.
    assert set(pack(np.full(64, 1024))[1]) == {1024}
    assert set(pack(np.full(63, 682))[1]) == {2048}
    for _ in range(5):
        sizes = np.minimum(rng.lognormal(6, 1, 3000).astype(int) + 1, LENGTHS[-1])
        bins, lengths = pack(sizes)
        used = np.bincount(bins, sizes)
        assert used.sum() == sizes.sum() and (used <= lengths).all() and len(used) == len(lengths)
        assert price(lengths) < price(pack(sizes, LENGTHS[-1:])[1])


def test_tokens_and_sequences_of_nothing(spark, empty):
    from codeplume.llm.packing import pack_documents
    from codeplume.llm.token_counts import count_tokens

    assert rows(count_tokens(empty)) == []
    assert rows(pack_documents(count_tokens(empty))) == []


def test_languages_are_told_apart(spark):
    """Two invented languages with their own syllables."""
    from codeplume.llm.language_id import identify, learn

    rng = random.Random(2)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    kinds = {"aa": ["the", "ing", "on", "er"], "bb": ["zo", "ij", "een", "het"]}
    data = [(i, make(kinds[k]), k) for i, k in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame(data + [(90, None, "aa"), (91, "12 !?", "bb"), (92, "", None)], "doc_id bigint, text string, lang string")
    model = learn(docs.where("doc_id < 40"), "doc_id", "text", "lang")
    got = {r.doc_id: r for r in identify(docs, model).collect()}
    assert all(got[i].lang_pred == k for i, _, k in data)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (90, 91, 92))
    assert {r.lang_pred for r in identify(docs, learn(docs.limit(0), "doc_id", "text", "lang")).collect()} == {"und"}


def test_forward_sum_counts_every_segmentation():
    from codeplume.llm.language_id import LanguageModel

    p = {b"a": 0.2, b"b": 0.1, b"ab": 0.3, b"ba": 0.05, b"aba": 0.02}
    model = LanguageModel(["xx"], list(p), np.array([[x] for x in p.values()]))

    def total(word):
        return 1.0 if not word else sum(p[word[:n]] * total(word[n:]) for n in range(1, min(3, len(word)) + 1) if word[:n] in p)

    for word in (b"a", b"ab", b"abab", b"abaababbaba" * 3):
        assert np.isclose(model.word_scores([word])[0, 0], np.log(total(word)))


def test_text_without_spaces_is_scored_in_parts():
    """Parts between positions that no piece crosses, and very long ones, give the plain forward sum."""
    from codeplume.llm.language_id import LanguageModel

    rng = np.random.default_rng(6)
    pieces = [p.encode() for p in ("▁a", "a", "aa", "aaaa", "中", "文字", "字", "é", "ab", "b", "ba")]
    model = LanguageModel(["x", "y"], pieces, rng.random((len(pieces), 2)) / 9)
    texts = ["a" * 1500, "中文字é" * 90, "".join(rng.choice(list("ab中文字é?"), 700)), "ab" * 400 + "?" + "中" * 30]
    items = [("▁" + t).encode() for t in texts]
    plain = np.vstack([model._forward([x], np.array([len(x)])) for x in items])
    assert np.allclose(model.word_scores(items), plain)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(8)
    text = lambda: ". ".join(" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(8)) for _ in range(12))
    clean = [text() for _ in range(20)]
    item = text()[:200]
    data = list(enumerate(clean)) + [(50, clean[4] + " more"), (51, clean[5]), (52, item + text()[:100]), (53, None), (54, "??"), (None, text())]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, document string"
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), "d") for i, t in data], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == {*range(20), None}


def remaining(spark, folder, data, item="a b"):
    """Ids that the pipeline keeps of ``(doc_id, text, lang)`` rows."""
    import corpus_pipeline

    spark.createDataFrame(data, "doc_id bigint, text string, lang string").write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(folder / "benchmark.parquet"))
    return sorted({r.doc_id for r in corpus_pipeline.run(spark, str(folder)).collect()}, key=str)


def test_copies_of_many_lines_leave_nothing(spark, tmp_path):
    rng = random.Random(9)
    line = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(9))
    texts = ["\n".join(line() for _ in range(12)) for _ in range(10)]
    assert remaining(spark, tmp_path, [(i, t, "en") for i, t in enumerate(texts * 2)]) == list(range(10))


def test_near_copies_of_many_lines_leave_no_fragment(spark, tmp_path):
    rng = random.Random(11)
    line = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(9))
    first = [line() for _ in range(30)]
    near = [*first[:17], line(), *first[18:]]
    half = [*first[:15], *(line() for _ in range(15))]
    assert remaining(spark, tmp_path, [(i, "\n".join(t), "en") for i, t in enumerate([first, near, half])]) == [0, 2]


def test_corpus_without_labels_keeps_its_texts(spark, tmp_path):
    data = [(1, "some words of a first text", None), (2, "été à la mer avec eux", None), (3, "12 !?", None), (4, None, None)]
    assert remaining(spark, tmp_path, data) == [1, 2]


def test_rows_are_dropped_one_by_one(spark, tmp_path):
    """Ids that are missing or shared neither save a row nor cost one."""
    import corpus_pipeline

    rng = random.Random(10)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(40))
    item, first, clean, other = text(), text(), text(), text()
    data = [(1, first), (None, first + " more"), (None, item), (None, "??"), (None, clean), (7, other), (7, item), (7, "12")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in data], "doc_id bigint, text string, lang string")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.keep_one_of_similar, corpus_pipeline.drop_contaminated):
        docs = stage(spark, docs, str(tmp_path))
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(1, first), (None, clean), (7, other)}


def test_empty_corpus_passes_the_pipeline(spark, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([], "doc_id bigint, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "a b")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
