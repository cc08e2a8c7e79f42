"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary,
learnt from labelled texts.  A word can be cut into pieces in many ways; the
forward algorithm sums their probabilities, so no single segmentation has to be
right.  A text's score is the product over its words.  Words repeat, so each
distinct one is scored once per batch.

Text without spaces is one very long word.  Where no piece of the vocabulary
crosses a position, the sum is exactly the product of both sides, so such words
are cut there, and their short parts are scored together like words.
"""

from __future__ import annotations

import os
from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.llm.storage import table
from codeplume.llm.words import slices, span_hasher, span_hashes, words

VOCABULARY = "piece_bpe_32k.model"
# Texts per language that the probabilities are learnt from (expected number).
TRAINING_TEXTS = 2000
# Count added to every piece; probability of a byte that no piece covers.
SMOOTHING = 0.1
UNKNOWN_BYTE = 1e-8
REMEMBERED = 250_000
# Bytes from which a word is taken apart before it is scored, and from which a part is scored alone.
LONG_WORD, LONG_PART = 64, 512
WORD_START = "▁"
UNDETERMINED = "und"


def vocabulary_bytes(path: str | None = None) -> bytes:
    """Contents of the vocabulary file; by default the one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as fh:
        return fh.read()


class PieceTable:
    """Finds pieces by the hashes of their bytes, many at a time."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(hashes, np.uint64(0))
        self.tables, left, shift = [], np.arange(len(hashes)), 44
        while len(left):
            slots = np.full(1 << 20, len(hashes), np.int32)
            at = (hashes[left] >> np.uint64(shift)).astype(np.int64) & 0xFFFFF
            slots[at[::-1]] = left[::-1]
            self.tables.append((slots, shift))
            left, shift = left[slots[at] != left], shift - 11

    def find(self, h: np.ndarray) -> np.ndarray:
        """Piece numbers; the number of pieces where there is none."""
        none = len(self.hashes) - 1
        out = np.full(h.shape, none, np.int32)
        for slots, shift in self.tables:
            i = slots[(h >> np.uint64(shift)).astype(np.int64) & 0xFFFFF]
            out = np.where(self.hashes[i] == h, i, out)
        return out


class LanguageModel:
    """Piece probabilities of several languages, and the scores of words and texts."""

    def __init__(self, languages: list[str], pieces: list[bytes], probabilities: np.ndarray):
        self.languages = languages
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        self.longest = max(map(len, pieces), default=1)
        self.most_characters = max((len(p.decode("utf-8", "replace")) for p in pieces), default=1)
        self.table = PieceTable(span_hashes(data, np.concatenate([[0], ends[:-1]]), ends))
        # The last row stands for substrings that are no piece.
        self.p = np.vstack([probabilities, np.zeros(len(languages))])
        self._known, self._scores = np.zeros(0, np.uint64), np.zeros((0, len(languages)))

    def word_scores(self, items: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(items), len(self.languages)))
        sizes = np.array([len(x) for x in items], np.int64)
        for i in np.flatnonzero(sizes >= LONG_WORD):
            parts, times = self._parts(items[i])
            scores = [self._chain(p) if len(p) >= LONG_PART else None for p in parts]
            short = [k for k, x in enumerate(scores) if x is None]
            for k, x in zip(short, self._together([parts[k] for k in short])):
                scores[k] = x
            out[i] = times @ np.array(scores)
        short = np.flatnonzero(sizes < LONG_WORD)
        out[short] = self._together([items[i] for i in short])
        return out

    def _together(self, items: list[bytes]) -> np.ndarray:
        """Scores of short words or parts, those of similar length in one go."""
        out = np.zeros((len(items), len(self.languages)))
        sizes = np.array([len(x) for x in items], np.int64)
        order = np.argsort(sizes, kind="stable")
        for i in range(0, len(order), 20_000):
            rows = order[i : i + 20_000]
            for part in np.split(rows, np.flatnonzero(np.diff(sizes[rows] >> 5)) + 1):
                out[part] = self._forward([items[k] for k in part], sizes[part])
        return out

    def _parts(self, item: bytes) -> tuple[list[bytes], np.ndarray]:
        """The different parts of a word between positions that no piece crosses, and how often each occurs."""
        data = np.frombuffer(item, np.uint8)
        spans = span_hasher(data)
        # Pieces begin and end with whole characters.
        edges = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        crossed = np.zeros(len(edges) + 1, np.int64)
        for n in range(2, min(self.most_characters, len(edges) - 1) + 1):
            at = np.flatnonzero(self.table.find(spans(edges[:-n], edges[n:])) < len(self.p) - 1)
            crossed[at + 1] += 1
            crossed[at + n] -= 1
        cuts = edges[np.cumsum(crossed[:-1]) == 0]
        counts = Counter(item[a:b] for a, b in zip([0, *cuts[cuts > 0][:-1]], cuts[cuts > 0]))
        return list(counts), np.array(list(counts.values()), np.float64)

    def _chain(self, item: bytes) -> np.ndarray:
        """Score of one long part: its pieces are looked up together, and the sums follow byte by byte."""
        data, size = np.frombuffer(item, np.uint8), np.arange(self.longest, 0, -1)
        spans, k = span_hasher(data), len(self.languages)
        sums, scale = np.zeros((self.longest, k)), np.zeros(k)
        sums[-1] = 1
        step = max(1, (1 << 20) // (self.longest * max(1, k)))
        for first in range(1, len(data) + 1, step):
            end = np.arange(first, min(first + step, len(data) + 1))[:, None]
            found = self.table.find(spans(np.maximum(end - size, 0), np.broadcast_to(end, (len(end), len(size)))))
            p = self.p[np.where(end >= size, found, len(self.p) - 1)]
            p[:, -1] = np.maximum(p[:, -1], UNKNOWN_BYTE)
            for i, row in enumerate(p):
                now = (sums * row).sum(axis=0)
                sums[:-1] = sums[1:]
                sums[-1] = now
                if i % 8 == 0:
                    top = sums.max(axis=0)
                    sums /= top
                    scale += np.log(top)
        return np.log(np.maximum(sums[-1], 1e-300)) + scale

    def _forward(self, items: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """Scores of items in ascending order of their sizes."""
        data = np.frombuffer(b"".join(items), np.uint8)
        start = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        spans = span_hasher(data)
        n, k = len(items), len(self.languages)
        # sums[-m] is the probability of an item's first bytes up to m before the current end.
        sums, scale, out = deque([np.ones((n, k))], self.longest), np.zeros((n, k)), np.zeros((n, k))
        for end in range(1, int(sizes.max()) + 1):
            # Items that are over stand before the others.
            first = int(np.searchsorted(sizes, end))
            at, now = start[first:] + end, np.zeros((n, k))
            for m in range(1, len(sums) + 1):
                p = self.p[self.table.find(spans(at - m, at))]
                if m == 1:
                    p = np.maximum(p, UNKNOWN_BYTE)
                now[first:] += sums[-m][first:] * p
            sums.append(now)
            if end % 16 == 0:
                top = np.max(sums, axis=0)
                top[top == 0] = 1
                for x in sums:
                    x /= top
                scale += np.log(top)
            done = slice(first, int(np.searchsorted(sizes, end, "right")))
            out[done] = np.log(np.maximum(sums[-1][done], 1e-300)) + scale[done]
        return out

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Log probability of every text in each language; null and empty score 0."""
        w = words(texts)
        distinct, first, inverse = np.unique(w.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != distinct[inside]
        if new.any():
            if len(self._known) > REMEMBERED:
                self._known, self._scores, new = self._known[:0], self._scores[:0], np.ones(len(distinct), bool)
            raw, mark = w.data.tobytes(), WORD_START.encode()
            items = [mark + raw[w.start[i] : w.end[i]] for i in first[new]]
            known = np.concatenate([self._known, distinct[new]])
            order = np.argsort(known, kind="stable")
            self._known, self._scores = known[order], np.concatenate([self._scores, self.word_scores(items)])[order]
        scores = self._scores[np.searchsorted(self._known, distinct)][inverse]
        sums = np.vstack([np.zeros(len(self.languages)), np.cumsum(scores, axis=0)])
        return np.diff(sums[w.first], axis=0)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Most probable language of every text and its probability among the learnt ones."""
        letters = np.array([has_letters(t) for t in texts.to_pylist()], bool)
        if not self.languages:
            letters[:] = False
            return [UNDETERMINED] * len(letters), np.zeros(len(letters))
        scores = self.text_scores(texts)
        best = scores.argmax(axis=1)
        sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)], np.where(letters, sure, 0.0)


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def learn(labelled: DataFrame, id_column: str, text_column: str, language_column: str, texts: int = TRAINING_TEXTS, vocabulary_path: str | None = None) -> LanguageModel:
    """Learn piece probabilities from labelled texts.

    Of each language about ``texts`` rows are used, chosen by a hash of the id.
    Rows without text or language are left out.  Without any labelled row the
    model knows no language and calls every text undetermined.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    vocabulary = vocabulary_bytes(vocabulary_path)
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        model, found = SentencePieceProcessor(model_proto=shared.value), {}
        for frame in frames:
            for text, lang in zip(frame.text, frame.lang):
                found.setdefault(lang, Counter()).update(model.encode(text, num_threads=1))
        for lang, c in found.items():
            yield pd.DataFrame({"lang": lang, "piece": list(c.keys()), "n": list(c.values())})

    languages = sorted(counts)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, min(1.0, texts / counts[lang])).otherwise(share)
    sample = rows.where((F.expr("pmod(xxhash64(id), 1000003)") / 1000003.0) < share).select("text", "lang")
    found = sample.mapInPandas(count, "lang string, piece int, n bigint").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()

    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=vocabulary)
    pieces = [model.id_to_piece(i).encode() for i in range(model.get_piece_size())]
    mark = WORD_START.encode()
    # No word has a word start inside.
    used = [i for i, p in enumerate(pieces) if mark not in p[1:] and not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    n = np.full((len(pieces), len(languages)), SMOOTHING)
    n[found.piece.to_numpy(np.int64), [languages.index(x) for x in found.lang]] += found.n.to_numpy(np.float64)
    return LanguageModel(languages, [pieces[i] for i in used], (n / n.sum(axis=0))[used] if languages else np.zeros((len(used), 0)))


def identify(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, lang_pred, score)`` for every row.

    ``score`` is the language's probability among the learnt ones.  Texts that
    are null or hold no letter are ``und`` with score 0.  Other columns are not
    read; repeated rows are judged each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            languages, score = shared.value.predict(b.column("text"))
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(languages, pa.string()), pa.array(score, pa.float64())], ["id", "lang_pred", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column)


def with_language(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text has a recognisable language, unchanged; they are not shuffled."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, text_column):
            languages, _ = shared.value.predict(b.column(text_column))
            yield b.filter(pa.array([x != UNDETERMINED for x in languages], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt on two thirds of them; the rest is marked as held out."""
    documents = table(spark, folder, "documents")
    held_out = F.expr("coalesce(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, false)")
    model = learn(documents.where(~held_out), "doc_id", "text", "lang")
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
