"""Search for benchmark passages in training documents with a positional index.

One pass over the documents stores an index: a posting for every occurrence of
a word that the benchmark uses, with its document and position.  A passage is
looked up from its rarest words.  Their postings, each moved back by the word's
place in the passage, give the positions where the passage could start; where
those lists meet, the postings of its other words confirm the match.

Only Spark's own functions are used.  The tables that postings are joined with
are written first, so Spark knows their sizes when it chooses how to join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.llm.storage import table, written

# Words of a benchmark item that must match in a row, and how many of a
# passage's rarest words are looked up first.
WINDOW = 13
RAREST = 3

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# All ASCII characters but digits and lower-case letters separate words.
_SEPARATORS = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def split_words(text: str) -> str:
    """SQL for the words of a text column, with an empty string before the first and after the last."""
    return f"split(concat(' ', translate(coalesce({text}, ''), '{_UPPER}', '{_UPPER.lower()}'), ' '), '{_SEPARATORS}')"


def passages(items: DataFrame, id_column: str, text_column: str, size: int = WINDOW) -> DataFrame:
    """``(passage, item, words)``: every run of ``size`` words of every item, or all words of a shorter one."""
    words = items.select(F.col(id_column).alias("item"), F.expr(split_words(f"`{text_column}`")).alias("w")).where("size(w) > 2")
    runs = words.selectExpr("item", "w", f"explode(sequence(2, greatest(size(w) - {size}, 2))) as first")
    runs = runs.selectExpr("item", f"slice(w, first, least(size(w) - 2, {size})) as words").distinct()
    return runs.selectExpr("xxhash64(words) as passage", "item", "words")


class PositionalIndex:
    """Postings of the words of ``vocabulary`` (column ``word``) in all documents.

    ``documents`` has a row per input row: ``row, id, n_words``.  ``postings``
    has ``row, position, word`` with positions from 1.
    """

    def __init__(self, documents: DataFrame, id_column: str, text_column: str, vocabulary: DataFrame):
        # The empty string stands at both ends of every text, so its postings tell the number of words.
        words = vocabulary.select("word").union(vocabulary.sparkSession.sql("select ''")).distinct()
        words = written(words, "index-vocabulary")
        tokens = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.expr(split_words(f"`{text_column}`")).alias("w"))
        tokens = tokens.select("row", "id", F.posexplode("w").alias("position", "word"))
        self._all = written(tokens.join(words, "word"), "index-postings")
        self.documents = self._all.where("word = '' and position > 0").selectExpr("row", "id", "position - 1 as n_words")
        self.postings = self._all.where("word <> ''").select("row", "position", "word")

    def find(self, wanted: DataFrame) -> DataFrame:
        """Exact matches of ``wanted`` (``passage, words``): ``row, start, passage, n``."""
        terms = wanted.select("passage", "words").distinct().select("passage", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
        terms = written(terms, "passage-terms")
        # Written, as Spark can split a frequent word's passages only in a join that reads no aggregate.
        rarity = written(self.postings.groupBy("word").agg(F.count(F.lit(1)).alias("found")), "word-counts")
        ranked = terms.join(rarity, "word", "left").groupBy("passage", "n").agg(F.expr("sort_array(collect_list(struct(coalesce(found, 0) as found, place, word))) as terms"))
        # A passage with a word that no document has cannot occur.
        rare = ranked.where("terms[0].found > 0").selectExpr("passage", "n", f"least(n, {RAREST}) as needed", f"inline(slice(terms, 1, {RAREST}))")
        rare = written(rare.drop("found"), "passage-rarest")
        starts = self.postings.join(rare, "word").selectExpr("row", "position - place as start", "passage", "n", "needed")
        starts = starts.groupBy("row", "start", "passage", "n", "needed").count().where("count = needed").drop("count", "needed")
        starts = written(starts, "passage-starts")

        rows = written(starts.where(f"n > {RAREST}").select("row").distinct(), "passage-rows")
        postings = self.postings.join(rows, "row")
        expected = starts.where(f"n > {RAREST}").join(terms.drop("n"), "passage").selectExpr("row", "start", "passage", "n", "start + place as position", "word")
        whole = expected.join(postings, ["row", "position", "word"]).groupBy("row", "start", "passage", "n").count().where("count = n").drop("count")
        return whole.union(starts.where(f"n <= {RAREST}").select("row", "start", "passage", "n"))

    def find_near(self, wanted: DataFrame, within: int) -> DataFrame:
        """Places where all words of a passage lie, in any order, at most ``within`` words from its rarest one.

        Returns ``row, position, passage``; ``position`` is that of the rarest word.
        """
        terms = written(wanted.select("passage", F.explode(F.array_distinct("words")).alias("word")).distinct(), "passage-terms")
        rarity = self.postings.groupBy("word").agg(F.count(F.lit(1)).alias("found"))
        rarest = terms.join(rarity, "word", "left").groupBy("passage").agg(F.expr("min(struct(coalesce(found, 0) as found, word)).word as word"), F.count(F.lit(1)).alias("needed"))
        centres = self.postings.join(rarest, "word").selectExpr("row", "passage", "needed", "position as centre")
        others = self.postings.join(terms, "word").select("row", "passage", "position", "word")
        near = centres.join(others, ["row", "passage"]).where(f"abs(position - centre) <= {int(within)}")
        near = near.groupBy("row", "passage", "needed", "centre").agg(F.count_distinct("word").alias("words"))
        return near.where("words = needed").selectExpr("row", "centre as position", "passage")


def contamination(
    documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """``(id_column, n_words, n_hit, items, contaminated)`` of every document.

    ``n_hit`` counts the words inside a benchmark passage, ``items`` lists the
    ids of the benchmark items with such passages.  A document is contaminated
    if a twentieth of its words or more are hit.  Null and empty texts, on
    either side, have no words and match nothing.  Repeated rows are judged
    each, and other columns are not read.
    """
    wanted = written(passages(items, item_column, item_text_column), "benchmark-passages")
    index = PositionalIndex(documents, id_column, text_column, wanted.select(F.explode("words").alias("word")))
    found = written(index.find(wanted), "benchmark-matches")
    hit = found.selectExpr("row", "explode(sequence(start, start + n - 1)) as position").distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    named = found.select("row", "passage").distinct().join(wanted.select("passage", "item"), "passage")
    named = named.groupBy("row").agg(F.collect_set("item").alias("items"))
    joined = index.documents.join(hit.join(named, "row", "left"), "row", "left")
    return joined.selectExpr(
        f"id as `{id_column}`",
        "cast(n_words as bigint) as n_words",
        "coalesce(n_hit, 0) as n_hit",
        "coalesce(items, array()) as items",
        "coalesce(n_hit > 0 and 20 * n_hit >= n_words, false) as contaminated",
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items they come from."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = "array_join(sort_array(transform(items, i -> cast(i as string))), ',')"
    return found.selectExpr("doc_id", "n_words", "n_hit", "cast(size(items) as bigint) as n_items", f"sha2({names}, 256) as items_sha256", "contaminated")
