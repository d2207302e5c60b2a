"""Ready-made jobs of ``(spark, folder)`` that prepare training data from a folder of tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as Parquet.  Every job reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardex.llm.alignment import align_texts, with_link_counts
from shardex.llm.exact_dedup import group_equal_texts
from shardex.llm.licenses import scan_licenses
from shardex.llm.line_dedup import keep_bitmaps, kept_lines, with_bitmaps
from shardex.llm.mixing import mix_sources
from shardex.llm.near_dedup import fingerprint_text, near_duplicate_groups
from shardex.llm.packing import pack_documents
from shardex.llm.quality_classifier import score_quality
from shardex.llm.quality_rules import judge_quality
from shardex.llm.toxicity import score_toxicity
from shardex.llm.trie_bpe import decode_ids, encode_texts
from shardex.llm.url_filter import UrlRule, host_of, judge_urls, path_of
from shardex.llm.whitening import whiten
from shardex.session import ensure_checkpoint_dir
from shardex.sources.parquet import table

TOKENIZER, BYTE_TOKENIZER, PIECE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
URL_RULES = (
    UrlRule("com/", "allow"), UrlRule("example.com/en/", "block"), UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"), UrlRule("net/fr/", "block"),
)


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The JSON text of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_definition())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, and where the plain phrases stand."""
    scanned = scan_licenses(table(spark, folder, "documents"))
    phrases = F.filter("found", lambda f: f["phrase"] == 1)

    def joined(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return scanned.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"), joined(F.col("phrases")).alias("base_labels"), joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.agreement"), F.lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page.

    A page's outcome is that of the document whose number ends its path: bad if labelled toxic or of
    poor quality.
    """
    ensure_checkpoint_dir(spark)
    pages, labels = table(spark, folder, "pages"), table(spark, folder, "labels")
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0)
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})(?:\.html|/)?$", 1).try_cast("long")
    outcomes = pages.select(host_of(F.col("url")).alias("host"), number.alias("doc_id")).join(labels.select("doc_id", bad.alias("bad")), "doc_id")
    return judge_urls(pages, outcomes, URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document."""
    mix = mix_sources(table(spark, folder, "documents")).withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("equal_rows").cast("int"))))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text."""
    return group_equal_texts(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", fingerprint_text().alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts that quality rules work on, and their verdict, for every document."""
    judged = judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines that five or more documents share stand in one only."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    marked = with_bitmaps(docs, keep_bitmaps(docs, min_chars=40, min_docs=5))

    def digest(batches):
        import hashlib

        import pyarrow as pa

        for b in batches:
            n, kept = [], []
            for text, keep in zip(b.column("text"), b.column("_keep"), strict=True):
                lines, left = kept_lines(text.as_py() or b"", keep.as_py())
                n.append(lines)
                kept.append(hashlib.sha256(left).hexdigest())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(n, pa.int64()), b.column("n_dropped"), pa.array(kept)], ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    rows = marked.select("doc_id", F.col("text").cast("binary").alias("text"), "_keep", F.coalesce("_n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
    return rows.mapInArrow(digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their first eight principal components."""
    return whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer go together in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER), "rb") as f:
        pieces = f.read()
    aligned = align_texts(table(spark, folder, "documents"), tokenizer_definition(name=BYTE_TOKENIZER), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = tokenizer_definition()
    encoded = encode_texts(table(spark, folder, "documents"), tokenizer).withColumn("ids_sha256", F.sha2(F.array_join("ids", " "), 256))
    decoded = decode_ids(encoded.withColumn("n_tokens", F.size("ids").cast("long")), tokenizer, ("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
