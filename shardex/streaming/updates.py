"""Structured Streaming jobs that keep an index current while records arrive.

Both jobs read Parquet files as a stream and do their work in ``foreachBatch``; the stream's
checkpoint records which files each micro-batch took, so a restart neither loses nor repeats
input.  Each batch's effect is idempotent (the highest version per key wins, and a replayed
batch rewrites the same result), so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shardex.functions.scalars import shard_of
from shardex.operators.conform import VERSION, dedup_by_key
from shardex.operators.index_build import build_postings, standard_tokens
from shardex.operators.analysis import text_values
from shardex.sources.index_store import path_exists

COMMITTED = "_committed"


def _read_stream(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    schema = spark.read.parquet(source).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


# ----------------------------------------------------------------------------- latest documents
#
# State of the document stream, under ``<out>``:
#   log/batch=N/        the newest row per key of micro-batch N (key, columns, _version_, shard)
#   quarantine/batch=N/ the rows of micro-batch N without a key
#   committed/batch=N/  a marker written after both, so readers see whole batches only
#   base/upto=N/        every key's newest version up to batch N, written by compaction
# An upsert appends one batch and its marker, so its cost follows the batch, not the table;
# the newest version of a key wins when the table is read (``current_documents``).


def upsert_documents(
    spark: SparkSession, batch: DataFrame, out: str, batch_id: int,
    key: str, order_by: str, columns: list[str], shards: int,
) -> None:
    """Upsert one micro-batch: its rows without a key to quarantine, its newest row per key to
    the log, then its commit marker.  A replay overwrites the same partitions."""
    part = f"batch={batch_id}"
    batch.filter(F.col(key).isNull()).write.mode("overwrite").parquet(f"{out}/quarantine/{part}")
    fresh = dedup_by_key(batch, key, order_by).select(
        *columns, F.col(order_by).cast("bigint").alias(VERSION), shard_of(key, shards).alias("shard")
    )
    fresh.write.mode("overwrite").parquet(f"{out}/log/{part}")
    spark.createDataFrame([(batch_id,)], "id bigint").coalesce(1).write.mode("overwrite").parquet(f"{out}/{COMMITTED}/{part}")


def _newest_base(spark: SparkSession, out: str, done: list[int]) -> int | None:
    bases = [u for u in _batches(spark, f"{out}/base", "upto") if u in done and path_exists(spark, f"{out}/base/upto={u}/_SUCCESS")]
    return bases[-1] if bases else None


def current_documents(spark: SparkSession, out: str, key: str = "doc_id") -> DataFrame | None:
    """The newest version of every key: the newest complete base plus the committed batches
    after it, deduplicated by key on ``_version_`` (one shuffle by key).  None before any batch."""
    done = _batches(spark, f"{out}/{COMMITTED}")
    if not done:
        return None
    upto = _newest_base(spark, out, done)
    later = [b for b in done if upto is None or b > upto]
    parts = []
    if upto is not None:
        parts.append(spark.read.parquet(f"{out}/base/upto={upto}"))
    log = _log(spark, out, "log", later)
    if log is not None:
        parts.append(log.drop("batch"))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return dedup_by_key(rows, key, VERSION)


def compact_documents(spark: SparkSession, out: str, key: str = "doc_id") -> int | None:
    """Write the current documents as a base covering every committed batch, partitioned by
    shard and sorted by key, so readers merge fewer log files.  Returns the batch covered."""
    done = _batches(spark, f"{out}/{COMMITTED}")
    if not done:
        return None
    upto = done[-1]
    docs = current_documents(spark, out, key)
    (
        docs.repartitionByRange("shard", key).sortWithinPartitions("shard", key)
        .write.mode("overwrite").partitionBy("shard").parquet(f"{out}/base/upto={upto}")
    )
    return upto


def stream_latest_documents(
    spark: SparkSession, source: str, out: str, key: str = "doc_id", order_by: str = "batch_seq",
    columns: list[str] | None = None, shards: int = 100, files_per_batch: int = 1,
) -> StreamingQuery:
    """Start the stream that keeps the newest version of each key under ``out``.

    Rows without a key go to ``<out>/quarantine``; ``<out>/checkpoint`` makes it restartable.
    A late row still wins when its version is higher.  Read the result with
    ``current_documents``.
    """
    cols = columns or [key, "raw_data"]
    stream = _read_stream(spark, source, files_per_batch)

    def run(batch: DataFrame, batch_id: int) -> None:
        upsert_documents(spark, batch, out, batch_id, key, order_by, cols, shards)

    return (
        stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


# ----------------------------------------------------------------------------- term statistics
#
# State of the term-statistics stream, under ``<out>/state``, all partitioned by ``batch``:
#   docs/      key and version of every document version a batch accepted, and the batch it replaces
#   postings/  (field, term, key, tf) of those versions
#   deltas/    per (field, term) the change a batch made to df and ttf
#   committed/ one marker per finished batch, written last
#   snapshot/  the dictionary folded up to some committed batch (``upto``), written by compaction
# A batch writes only its own partitions (overwritten if it is replayed), so its cost follows
# the batch size, not the corpus; readers consider committed batches only.


def _batches(spark: SparkSession, folder: str, name: str = "batch") -> list[int]:
    """Partition values ``name=N`` present under ``folder`` (an empty list if it is absent)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    prefix = f"{name}="
    return sorted(int(st.getPath().getName()[len(prefix):]) for st in fs.listStatus(p) if st.getPath().getName().startswith(prefix))


def _committed(spark: SparkSession, state: str, before: int | None = None) -> list[int]:
    done = _batches(spark, f"{state}/{COMMITTED}")
    return [b for b in done if before is None or b < before]


def _term_counts(docs: DataFrame, fields: list[str], key: str) -> DataFrame:
    tokens = standard_tokens(text_values(docs, fields, [key]), [key])
    return build_postings(tokens, key).select("field", "term", key, "tf")


def _log(spark: SparkSession, state: str, table: str, batches: list[int]) -> DataFrame | None:
    """Rows of ``table`` written by the given batches (partition-pruned), or None."""
    if not batches:
        return None
    return spark.read.parquet(f"{state}/{table}").filter(F.col("batch").isin(batches))


def apply_term_batch(
    spark: SparkSession, batch: DataFrame, state: str, batch_id: int, key: str, updated: str, fields: list[str]
) -> None:
    """Fold one micro-batch into the term dictionary.

    The batch's newest row per key wins when it is newer than the key's committed version; a
    winner adds its term counts and the version it replaces (found through the key and version
    columns of the committed log) subtracts the counts stored for it; only the batches that hold
    replaced versions have their postings read.  The batch writes its
    winners, their postings and the resulting delta under ``batch=<batch_id>`` and then its
    marker, so a replay after a failure rewrites the same partitions.
    """
    done = _committed(spark, state, batch_id)
    fresh = dedup_by_key(batch.filter(F.col(key).isNotNull()).select(key, updated, *fields), key, updated)
    logged = _log(spark, state, "docs", done)
    if logged is not None:
        prev = dedup_by_key(logged.join(fresh.select(key), key, "left_semi"), key, updated).select(
            key, F.col(updated).alias("_old"), F.col("batch").alias("_old_batch")
        )
        cand = fresh.join(prev, key, "left")
    else:
        cand = fresh.withColumn("_old", F.lit(None).cast(fresh.schema[updated].dataType)).withColumn("_old_batch", F.lit(None).cast("int"))
    part = f"batch={batch_id}"
    winners = cand.filter(F.col("_old").isNull() | (F.col(updated) > F.col("_old")))
    # Each table is written once and read back by the next, so no step is computed twice.
    winners.select(key, updated, F.col("_old_batch").cast("int").alias("replaces")).write.mode("overwrite").parquet(f"{state}/docs/{part}")
    won = spark.read.parquet(f"{state}/docs/{part}")
    _term_counts(fresh.join(won.select(key), key, "left_semi"), fields, key).write.mode("overwrite").parquet(f"{state}/postings/{part}")
    deltas = spark.read.parquet(f"{state}/postings/{part}").select("field", "term", F.lit(1).alias("_s"), "tf")
    replaced = won.filter(F.col("replaces").isNotNull()).select(key, F.col("replaces").alias("batch"))
    old_batches = [r["batch"] for r in replaced.select("batch").distinct().collect()]  # batch numbers only
    postings = _log(spark, state, "postings", old_batches)
    if postings is not None:
        minus = postings.join(replaced, [key, "batch"], "left_semi")
        deltas = deltas.unionByName(minus.select("field", "term", F.lit(-1).alias("_s"), "tf"))
    delta = deltas.groupBy("field", "term").agg(
        F.sum("_s").cast("bigint").alias("ddf"), F.sum(F.col("_s") * F.col("tf")).cast("bigint").alias("dttf")
    ).filter((F.col("ddf") != 0) | (F.col("dttf") != 0))
    delta.write.mode("overwrite").parquet(f"{state}/deltas/{part}")
    spark.createDataFrame([(batch_id,)], "id bigint").coalesce(1).write.mode("overwrite").parquet(f"{state}/{COMMITTED}/{part}")


def stream_term_stats(
    spark: SparkSession, source: str, out: str, key: str = "id", updated: str = "updated",
    fields: list[str] | None = None, files_per_batch: int = 1,
) -> StreamingQuery:
    """Start the stream that keeps ``field, term, df, ttf`` current as documents change."""
    flds = fields or ["body_txt_en", "title_t"]
    stream = _read_stream(spark, source, files_per_batch)

    def run(batch: DataFrame, batch_id: int) -> None:
        apply_term_batch(spark, batch, f"{out}/state", batch_id, key, updated, flds)

    return (
        stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


_EMPTY_TERMS = "field string, term string, df bigint, ttf bigint"


def current_terms(spark: SparkSession, out: str) -> DataFrame:
    """The term dictionary after the committed batches: the newest snapshot plus later deltas."""
    state = f"{out}/state"
    done = _committed(spark, state)
    snaps = [
        u for u in _batches(spark, f"{state}/snapshot", "upto")
        if u in done and path_exists(spark, f"{state}/snapshot/upto={u}/_SUCCESS")
    ]
    upto = snaps[-1] if snaps else None
    parts = []
    if upto is not None:
        parts.append(spark.read.parquet(f"{state}/snapshot/upto={upto}").select(
            "field", "term", F.col("df").alias("ddf"), F.col("ttf").alias("dttf")))
    later = [b for b in done if upto is None or b > upto]
    deltas = _log(spark, state, "deltas", later)
    if deltas is not None:
        parts.append(deltas.select("field", "term", "ddf", "dttf"))
    if not parts:
        return spark.createDataFrame([], _EMPTY_TERMS)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy("field", "term").agg(
        F.sum("ddf").cast("bigint").alias("df"), F.sum("dttf").cast("bigint").alias("ttf")
    ).filter(F.col("df") > 0)


def compact_term_state(spark: SparkSession, out: str) -> int | None:
    """Fold the committed deltas into a snapshot of the dictionary, so readers sum fewer files.

    The snapshot is written under ``upto=<last committed batch>``; a reader uses it only once it
    is complete (its ``_SUCCESS`` marker), and the deltas stay for the batches after it.
    Returns the batch the snapshot covers, or None when nothing is committed.
    """
    state = f"{out}/state"
    done = _committed(spark, state)
    if not done:
        return None
    upto = done[-1]
    terms = current_terms(spark, out)
    terms.write.mode("overwrite").parquet(f"{state}/snapshot/upto={upto}")
    return upto
