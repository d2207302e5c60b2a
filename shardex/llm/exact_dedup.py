"""Find documents with identical text by naming, without trusting any hash.

Every text is cut into blocks of fixed size, and every distinct block gets an integer name.  Then
the names of adjacent blocks are named as pairs, again and again, until one name is left for each
document: two documents of as many blocks share it exactly when their texts are equal.

A name is a 64-bit hash with the block's rank among the distinct blocks of that hash, in sort
order.  Each turn counts the distinct blocks of every hash over the whole table, so the rank is 0
unless two blocks really collide; the few that do are looked up by content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardex.session import ensure_checkpoint_dir

BLOCK_CHARS = 4096


def colliding_ranks(contents: DataFrame, hashed: Callable[[Column], Column]) -> dict[str, int]:
    """Rank of every content (column ``c``) whose hash another content shares; nearly always empty."""
    keyed = contents.select(hashed(F.col("c")).alias("h"), "c")
    shared = keyed.groupBy("h").agg(F.count_distinct("c").alias("n")).filter("n > 1").select("h")
    ranks: dict[str, int] = {}
    if hashes := [r.h for r in shared.collect()]:
        last, rank = None, 0
        for h, c in keyed.filter(F.col("h").isin(hashes)).distinct().orderBy("h", "c").collect():
            last, rank = h, rank + 1 if h == last else 0
            ranks[c] = rank
    return ranks


def _name(content: Column, ranks: dict[str, int], hashed: Callable[[Column], Column]) -> Column:
    rank = F.lit(0)
    if ranks:
        known = F.create_map(*[F.lit(x) for item in ranks.items() for x in item])
        rank = F.coalesce(F.try_element_at(known, content), rank)
    return F.struct(hashed(content).alias("h"), rank.alias("r"))


def name_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS, hashed: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """``doc_id``, ``text_sha256``, ``n_blocks`` and ``name``; equal (n_blocks, name) means equal text."""
    ensure_checkpoint_dir(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.regexp_extract_all(whole, F.lit("(?s).{1,%d}" % block_chars), F.lit(0))
    blocks = F.when(whole == "", F.array(F.lit(""))).otherwise(found)
    ranks = colliding_ranks(docs.select(F.explode(blocks).alias("c")), hashed)
    named = docs.select(
        F.col(doc_id).alias("doc_id"), F.sha2(whole, 256).alias("text_sha256"), F.transform(blocks, lambda b: _name(b, ranks, hashed)).alias("names")
    ).withColumn("n_blocks", F.size("names")).checkpoint()
    left = named.agg(F.max("n_blocks")).first()[0] or 0
    while left > 1:
        names = F.col("names")
        pairs = F.transform(
            F.sequence(F.lit(0), F.size(names) - 1, F.lit(2)),
            lambda i: F.concat_ws(" ", names[i]["h"], names[i]["r"], F.get(names, i + 1)["h"], F.get(names, i + 1)["r"]),
        )
        long = F.size(names) > 1
        ranks = colliding_ranks(named.filter(long).select(F.explode(pairs).alias("c")), hashed)
        again = F.transform(F.when(long, pairs).otherwise(F.array()), lambda p: _name(p, ranks, hashed))
        named = named.withColumn("names", F.when(long, again).otherwise(names)).checkpoint()
        left = -(-left // 2)
    return named.select("doc_id", "text_sha256", "n_blocks", F.col("names")[0].alias("name"))


def group_equal_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document, the one of its group of equal texts that stays: the largest id.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row per row.
    A null text equals an empty one.  A missing id never wins over a present one.  Rows that
    repeat both id and text are the same document, so all of them count as kept or none.
    """
    named = name_documents(docs, doc_id, text)
    groups = named.groupBy("n_blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
