"""Token counts of whole texts under a public vocabulary.

Texts are cut where the vocabulary's own splitting rule always cuts: at white
space, which it drops, at every digit, and between letters and other signs, as far
as both are ASCII.  So the counts of the pieces add up to the count of the whole
text.  Each distinct piece is encoded once per batch (and remembered in the
worker), in calls of about equal bytes; only lengths leave the task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.llm.storage import table
from codeplume.llm.words import slices, text_bytes

VOCABULARY = "word_bpe_49k.json"
# Bytes of text in one call of the encoder, and pieces remembered per worker.
CALL_BYTES = 1 << 16
REMEMBERED = 600_000

# Class of every byte: 0 white space or beyond ASCII, 1 letter, 2 digit, 3 other sign.
_CLASS = np.full(256, 3, np.uint8)
_CLASS[[32, *range(9, 14), *range(128, 256)]] = 0
_CLASS[[*range(65, 91), *range(97, 123)]] = 1
_CLASS[range(48, 58)] = 2
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Encoder and known piece lengths of every vocabulary used in this process.
_encoders: dict[str, tuple[object, dict[str, int]]] = {}


def vocabulary_text(path: str | None = None) -> str:
    """Contents of the vocabulary file; by default the one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as fh:
        return fh.read()


def _encoder(vocabulary: str) -> tuple[object, dict[str, int]]:
    if vocabulary not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(vocabulary)
        encoder.no_padding()
        encoder.no_truncation()
        _encoders[vocabulary] = encoder, {}
    return _encoders[vocabulary]


def piece_lengths(pieces: list[str], vocabulary: str) -> np.ndarray:
    """Number of tokens of every piece."""
    encoder, known = _encoder(vocabulary)
    new = [p for p in pieces if p not in known]
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = pieces
    # Pieces are encoded as one text; a token belongs to the piece in which it begins.
    starts = np.cumsum([0, *(len(p) + 1 for p in new)])
    i = 0
    while i < len(new):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + CALL_BYTES, "right")) - 1)
        offsets = encoder.encode(" ".join(new[i:j]), add_special_tokens=False).offsets
        begin = np.fromiter((a for a, _ in offsets), np.int64, len(offsets))
        found = np.bincount(np.searchsorted(starts[i:j] - starts[i], begin, "right") - 1, minlength=j - i)
        known.update(zip(new[i:j], found.tolist()))
        i = j
    return np.fromiter((known[p] for p in pieces), np.int64, len(pieces))


def _separated(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and a space wherever the splitting rule cuts between ASCII characters.

    Words with ``'`` or ``<`` stay whole, as they may hold an abbreviated ending or a special token.
    """
    data, bounds = text_bytes(texts)
    kind = _CLASS[data]
    cut = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    cut &= (kind[1:] > 0) & (kind[:-1] > 0)
    whole = np.flatnonzero((data == 39) | (data == 60))
    lower = _LOWER[data]
    if len(whole):
        space = np.concatenate([[-1], np.flatnonzero(_SPACE[data]), [len(data)]])
        at = np.unique(np.searchsorted(space, whole))
        for a, b in zip(space[at - 1] + 1, space[at]):
            cut[a : b - 1] = False
            lower[a:b] = data[a:b]
    after = np.flatnonzero(cut) + 1
    out = np.insert(lower, after, 32)
    bounds = bounds + np.searchsorted(after, bounds, "right")
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)])


def text_lengths(texts: pa.Array, vocabulary: str) -> np.ndarray:
    """Number of tokens of every text; null has none."""
    lists = pc.ascii_split_whitespace(_separated(texts))
    coded = lists.flatten().dictionary_encode()
    lengths = piece_lengths(coded.dictionary.to_pylist(), vocabulary)
    sums = np.concatenate([[0], np.cumsum(lengths[coded.indices.to_numpy(zero_copy_only=False)])])
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return np.diff(sums[bounds]).astype(np.int64)


def count_tokens(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", vocabulary_path: str | None = None
) -> DataFrame:
    """``(id_column, n_bytes, n_tokens)`` of every row.

    Null and empty texts have 0 of both; repeated rows are counted each.  Other
    columns of the input are not read.  The vocabulary is read by Spark's
    driver and broadcast (its size is that of the file, a few MB).
    """
    spark = documents.sparkSession
    vocabulary = spark.sparkContext.broadcast(vocabulary_text(vocabulary_path))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            texts = b.column("text")
            size = pc.binary_length(texts).cast(pa.int64()).fill_null(0)
            lengths = pa.array(text_lengths(texts, vocabulary.value), pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("id"), size, lengths], ["id", "n_bytes", "n_tokens"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_column)


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2,048-token context."""
    counts = count_tokens(table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
