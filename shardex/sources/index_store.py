"""An index on disk: a folder of Parquet tables, with the ``fields`` table as completion marker.

``docs`` is partitioned by ``shard`` and sorted by key inside each file; ``postings`` and
``lengths`` are partitioned by ``field`` (so a search for one field prunes the rest) and
postings are sorted by term.  Tables are written through Spark's output committer in
overwrite mode, so a rerun replaces whatever a stopped attempt left, and ``fields`` is written
last: an index is complete only when ``fields`` holds rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardex.functions.scalars import shard_of
from shardex.operators.conform import FIELD_COLUMNS

DATA_TABLES = ("docs", "postings", "terms", "lengths")
MARKER = "fields"


@dataclass
class IndexTables:
    """The tables of one index build.  ``key`` names the document key column of ``docs``."""

    docs: DataFrame
    postings: DataFrame
    terms: DataFrame
    lengths: DataFrame
    fields: DataFrame
    key: str = "id"
    quarantine: DataFrame | None = None


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the index at ``path`` has a committed, non-empty ``fields`` table."""
    if not path_exists(spark, f"{path}/{MARKER}/_SUCCESS"):
        return False
    return spark.read.parquet(f"{path}/{MARKER}").limit(1).count() > 0


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the table at ``path``; an empty one is left with a file that holds its schema."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if not partition_by:
        w.parquet(path)
        return
    w.partitionBy(partition_by).parquet(path)
    fs, p = _fs_path(df.sparkSession, path)
    if not any(f.isDirectory() for f in fs.listStatus(p)):
        df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)


def _sorted(df: DataFrame, *columns: str) -> DataFrame:
    """Rows in the order of ``columns`` over as many tasks as their volume needs."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def write_index(tables: IndexTables, path: str) -> None:
    """Write every table, then the marker.

    An existing marker is first replaced by an empty one, so readers never take a half-written
    index for a complete one; each table then replaces its folder whole (old shards included)
    through the committer.  Documents are range-partitioned by (shard, key), which keeps each
    file sorted by key and lets a large shard spread over several writers.
    """
    write_documents(tables.docs, path, tables.key)
    write_derived(tables, path)


def invalidate(spark: SparkSession, path: str) -> None:
    """Replace an existing marker by an empty one, so the folder reads as incomplete."""
    if path_exists(spark, f"{path}/{MARKER}"):
        _write(spark.createDataFrame([], FIELD_COLUMNS), f"{path}/{MARKER}")


def write_documents(docs: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``docs`` (after invalidating any marker) and return them as read back from disk."""
    spark = docs.sparkSession
    invalidate(spark, path)
    ordered = docs.repartitionByRange("shard", key).sortWithinPartitions("shard", key)
    _write(ordered, f"{path}/docs", "shard")
    return spark.read.parquet(f"{path}/docs")


def write_postings(postings: DataFrame, path: str) -> DataFrame:
    """Write the postings and return them as read back.

    They are range-partitioned by (field, term, document), so a very common term spreads over tasks.
    """
    _write(_sorted(postings, "field", "term", "id"), f"{path}/postings", "field")
    return postings.sparkSession.read.parquet(f"{path}/postings")


def write_derived(tables: IndexTables, path: str, postings_written: bool = False) -> None:
    """Write postings (unless already written), terms, lengths and quarantine, then the marker."""
    if not postings_written:
        write_postings(tables.postings, path)
    _write(tables.terms.orderBy("field", "term"), f"{path}/terms")
    _write(_sorted(tables.lengths, "field", "id"), f"{path}/lengths", "field")
    spark, quarantine = tables.docs.sparkSession, f"{path}/quarantine"
    if tables.quarantine is not None:
        _write(tables.quarantine, quarantine)
    elif path_exists(spark, f"{quarantine}/_SUCCESS"):  # of an earlier build
        _write(spark.createDataFrame([], spark.read.parquet(quarantine).schema), quarantine)
    _write(tables.fields.coalesce(1), f"{path}/{MARKER}")


def read_index(spark: SparkSession, path: str, key: str = "id") -> IndexTables:
    """Read a complete index; a folder without its marker is refused."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete index at {path}")
    t = {name: spark.read.parquet(f"{path}/{name}") for name in (*DATA_TABLES, MARKER)}
    q = spark.read.parquet(f"{path}/quarantine") if path_exists(spark, f"{path}/quarantine/_SUCCESS") else None
    return IndexTables(t["docs"], t["postings"], t["terms"], t["lengths"], t["fields"], key, q)


def table_counts(spark: SparkSession, path: str) -> DataFrame:
    """``table_name, n_rows`` for every table of a written index, read back from disk."""
    out = None
    for name in (*DATA_TABLES, MARKER):
        c = spark.read.parquet(f"{path}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        out = c if out is None else out.unionByName(c)
    return out


def rebuild_index(tables: IndexTables, path: str) -> None:
    """Replace the index at ``path`` whole: no shard or table of the old build survives."""
    write_index(tables, path)


def publish_if_absent(tables: IndexTables, path: str) -> bool:
    """Publish only when no complete index is at ``path``; a partial one is replaced whole.

    Returns whether this call wrote the target.  A complete target is left untouched, and a
    failed write raises instead of being reported and ignored.
    """
    spark = tables.docs.sparkSession
    if is_complete(spark, path):
        return False
    write_index(tables, path)
    return True


def compact_index(spark: SparkSession, src: str, dst: str, key: str = "id", files_per_shard: int = 1) -> None:
    """Rewrite an index into at most ``files_per_shard`` sorted files per shard, at a new path.

    Every row is kept as it is.  Hash-partitioning on (shard, file bucket) puts each bucket of a
    shard in one task, so each shard folder gets exactly that many files.  The other tables are
    sorted over as many tasks as their volume needs.
    """
    s, d = src.rstrip("/"), dst.rstrip("/")
    if d == s or d.startswith(s + "/") or s.startswith(d + "/"):
        raise ValueError("compaction must write to a new path, never over its source")
    t = read_index(spark, s, key)
    bucket = F.pmod(F.xxhash64(key), F.lit(files_per_shard))
    docs = t.docs.repartition(F.col("shard"), bucket).sortWithinPartitions("shard", key)
    _write(docs, f"{d}/docs", "shard")
    _write(_sorted(t.postings, "field", "term", "id"), f"{d}/postings", "field")
    _write(_sorted(t.terms, "field", "term"), f"{d}/terms")
    _write(_sorted(t.lengths, "field", "id"), f"{d}/lengths", "field")
    if t.quarantine is not None:
        _write(_sorted(t.quarantine, *t.quarantine.columns[:1]), f"{d}/quarantine")
    _write(t.fields.coalesce(1), f"{d}/{MARKER}")


def shard_manifest(docs: DataFrame, key: str = "id") -> DataFrame:
    """Per non-empty shard: document count and smallest and largest key (binary order)."""
    return docs.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_docs"), F.min(key).alias("min_id"), F.max(key).alias("max_id")
    ).select(F.col("shard").cast("int"), "n_docs", "min_id", "max_id")


def export_documents(docs: DataFrame, path: str) -> None:
    """Sparse JSON lines a search server can load, one folder per shard.

    Null fields are left out (empty arrays are already null), instants are ISO-8601 UTC with
    milliseconds, binary is base64 and decimals are numbers with their digits.
    """
    (
        docs.write.mode("overwrite")
        .partitionBy("shard")
        .option("ignoreNullFields", "true")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
        .option("timeZone", "UTC")
        .json(path)
    )


def read_exported(spark: SparkSession, path: str, key: str = "id") -> DataFrame:
    """``key, shard, json`` from exported JSON lines."""
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").alias(key), F.col("shard").cast("int"), F.col("value").alias("json"))


def verify_index(spark: SparkSession, path: str, key: str = "id", n_shards: int = 100) -> DataFrame:
    """Every consistency violation of a written index as ``check, detail``; empty when sound."""
    schema = "check string, detail string"
    if not is_complete(spark, path):
        return spark.createDataFrame([("fields_table_missing", path)], schema)
    t = read_index(spark, path, key)
    docs = t.docs
    dup = docs.groupBy(key).count().filter("count > 1").select(F.lit("duplicate_key").alias("check"), F.col(key).alias("detail"))
    wrong = docs.filter(F.col("shard") != shard_of(key, n_shards)).select(F.lit("wrong_shard").alias("check"), F.col(key).alias("detail"))
    ids = docs.select(F.col(key).alias("id")).distinct()
    orphan = t.postings.select("id").distinct().join(ids, "id", "left_anti").select(
        F.lit("posting_without_document").alias("check"), F.col("id").alias("detail")
    )
    recount = t.postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df2"), F.sum("tf").alias("ttf2"))
    stats = t.terms.join(recount, ["field", "term"], "full_outer").filter(
        ~F.coalesce((F.col("df") == F.col("df2")) & (F.col("ttf") == F.col("ttf2")), F.lit(False))
    ).select(F.lit("term_stats_mismatch").alias("check"), F.concat_ws(":", "field", "term").alias("detail"))
    with_tokens = t.postings.select("field", "id").distinct().withColumn("_p", F.lit(True))
    lens = t.lengths.select("field", "id").withColumn("_l", F.lit(True))
    len_bad = with_tokens.join(lens, ["field", "id"], "full_outer").filter(F.col("_p").isNull() | F.col("_l").isNull()).select(
        F.when(F.col("_l").isNull(), F.lit("length_missing")).otherwise(F.lit("length_without_tokens")).alias("check"),
        F.concat_ws(":", "field", "id").alias("detail"),
    )
    return dup.unionByName(wrong).unionByName(orphan).unionByName(stats).unionByName(len_bad)


def docs_as_of(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a complete index."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete index at {path}")
    return spark.read.parquet(f"{path}/docs")
