"""Index construction: documents inverted into postings, term statistics and field lengths.

When the documents come out of key deduplication they are already hash-partitioned by key,
and tokens keep that partitioning, so grouping by (field, term, id) and by (field, id) needs
no further shuffle; only the term dictionary, grouped by (field, term), shuffles, after a
map-side partial aggregation that also absorbs very common terms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardex.functions.ranking import broadcast_if_small, in_bounded_tasks
from shardex.functions.scalars import lower_simple
from shardex.operators.analysis import offset_values, std_array, text_values
from shardex.operators.conform import dedup_by_key

KEY = "id"


def latest_documents(df: DataFrame, key: str = KEY, updated: str = "updated") -> DataFrame:
    """The searchable corpus: rows with a key, one per key, the latest by ``updated``, in tasks of bounded size."""
    return dedup_by_key(in_bounded_tasks(df.filter(F.col(key).isNotNull()), key), key, updated)


def standard_tokens(values: DataFrame, keys: list[str] = [KEY]) -> DataFrame:
    """Standard word tokens, lower-cased: the analysis every search field uses."""
    return values.select(
        *keys, "field", "value_idx", F.posexplode(std_array("value")).alias("pos", "term")
    ).withColumn("term", lower_simple("term"))


def build_postings(tokens: DataFrame, key: str = KEY) -> DataFrame:
    """Per (field, term, document): term frequency and the sorted positions."""
    return tokens.groupBy("field", "term", key).agg(
        F.count(F.lit(1)).alias("tf"), F.sort_array(F.collect_list("pos")).alias("positions")
    )


def term_stats(postings: DataFrame, key: str = KEY) -> DataFrame:
    """Term dictionary: documents holding each term (df) and its total count (ttf)."""
    return postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("ttf"))


def field_lengths(tokens: DataFrame, key: str = KEY) -> DataFrame:
    """Field length per document: distinct positions, so stacked tokens count once."""
    return tokens.groupBy("field", key).agg(F.count_distinct("pos").alias("dl"))


def lengths_from_postings(postings: DataFrame, key: str = KEY) -> DataFrame:
    """Field lengths from postings: the distinct positions over a document's terms in a field,
    the same count as ``field_lengths`` gives from the tokens."""
    return postings.groupBy("field", key).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).cast("bigint").alias("dl")
    )


def field_totals(lengths: DataFrame) -> DataFrame:
    """Per field: documents with a token (n_docs) and their mean length (avgdl)."""
    return lengths.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))


def field_stats(lengths: DataFrame, key: str = KEY) -> DataFrame:
    """Lengths with the per-field totals attached (the totals have one row per field)."""
    totals = field_totals(lengths)
    return lengths.join(F.broadcast(totals), "field").select("field", key, "dl", "n_docs", "avgdl")


@dataclass
class SearchIndex:
    """The tables a search reads: postings, terms, lengths and per-field totals.

    An index read from disk serves any request.  An index built on the fly from a corpus also
    keeps its ``tokens``, so a search can aggregate postings and document frequencies for its
    own query terms only (``postings_for`` / ``terms_for``) instead of for the whole vocabulary.
    """

    postings: DataFrame
    terms: DataFrame
    lengths: DataFrame
    totals: DataFrame
    tokens: DataFrame | None = None

    @classmethod
    def from_tokens(cls, tokens: DataFrame) -> "SearchIndex":
        postings = build_postings(tokens)
        lengths = field_lengths(tokens)
        return cls(postings, term_stats(postings), lengths, field_totals(lengths), tokens)

    @classmethod
    def from_corpus(cls, corpus: DataFrame, fields: list[str]) -> "SearchIndex":
        """Index text columns of a corpus with standard, lower-cased tokens.

        Field lengths come from each value's token count, with no explode: standard tokens take
        consecutive positions, and those of a later value follow the earlier ones.
        """
        values = text_values(corpus, fields)
        tokens = standard_tokens(values)
        if any(corpus.schema[f].dataType.typeName() == "array" for f in fields):
            tokens = offset_values(tokens, [KEY])
        postings = build_postings(tokens)
        lengths = (
            values.groupBy("field", KEY)
            .agg(F.sum(F.size(std_array("value"))).cast("bigint").alias("dl"))
            .filter(F.col("dl") > 0)
        )
        return cls(postings, term_stats(postings), lengths, field_totals(lengths), tokens)

    @classmethod
    def read(cls, spark, path: str) -> "SearchIndex":
        postings = spark.read.parquet(f"{path}/postings")
        terms = spark.read.parquet(f"{path}/terms")
        lengths = spark.read.parquet(f"{path}/lengths")
        return cls(postings, terms, lengths, field_totals(lengths))

    def postings_for(self, wanted: DataFrame) -> DataFrame:
        """Postings of the (field, term) pairs in ``wanted`` (derived from requests).

        The pairs are broadcast when counting shows them small; a larger request table is
        semi-joined with a shuffle instead.
        """
        pairs = broadcast_if_small(wanted.select("field", "term").distinct())
        if self.tokens is not None:
            return build_postings(self.tokens.join(pairs, ["field", "term"], "left_semi"))
        return self.postings.join(pairs, ["field", "term"], "left_semi")

    def terms_for(self, wanted: DataFrame) -> DataFrame:
        """Dictionary rows (df, ttf) of the (field, term) pairs in ``wanted``."""
        if self.tokens is not None:
            return term_stats(self.postings_for(wanted))
        pairs = broadcast_if_small(wanted.select("field", "term").distinct())
        return self.terms.join(pairs, ["field", "term"], "left_semi")


def postings_with_lengths(index: SearchIndex) -> DataFrame:
    """Postings joined with their document's field length (both keyed by field and id)."""
    return index.postings.join(index.lengths, ["field", KEY])


def window_by_doc(key: str = KEY) -> Window:
    return Window.partitionBy("field", key)
