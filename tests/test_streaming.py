"""The term-statistics stream's batch step: replays, uncommitted attempts and compaction."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shardex.operators import index_build as IB
from shardex.operators.analysis import text_values
from shardex.streaming import updates as U

SCHEMA = "id string, updated timestamp, title_t string"


def _t(h: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, h)


# Three arrivals: new documents, a newer and an older version of d1, a late new d3, and a
# row without a key.
BATCHES = [
    [("d1", _t(1), "red fox"), ("d2", _t(1), "red dog dog")],
    [("d1", _t(3), "blue fox"), ("d1", _t(2), "green fox"), ("d2", _t(0), "stale words"), (None, _t(5), "no key")],
    [("d3", _t(1), "red red sky"), ("d2", _t(4), "dog")],
]


def _brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    latest = IB.latest_documents(df, "id", "updated")
    postings = IB.build_postings(IB.standard_tokens(text_values(latest, ["title_t"])))
    return sorted(map(tuple, IB.term_stats(postings).collect()))


def _apply(spark, state, i, rows):
    U.apply_term_batch(spark, spark.createDataFrame(rows, SCHEMA), state, i, "id", "updated", ["title_t"])


def test_batches_replays_and_compaction_give_the_batch_dictionary(spark):
    out = tempfile.mkdtemp(prefix="shardex-stream-test-")
    state = f"{out}/state"
    _apply(spark, state, 0, BATCHES[0])
    assert sorted(map(tuple, U.current_terms(spark, out).collect())) == _brute_force(spark, BATCHES[0])

    _apply(spark, state, 1, BATCHES[1])
    _apply(spark, state, 1, BATCHES[1])  # a replay of the same batch changes nothing
    want = _brute_force(spark, BATCHES[0] + BATCHES[1])
    assert sorted(map(tuple, U.current_terms(spark, out).collect())) == want

    assert U.compact_term_state(spark, out) == 1
    assert sorted(map(tuple, U.current_terms(spark, out).collect())) == want

    # An attempt at batch 2 that stopped before its marker is invisible, then redone.
    spark.createDataFrame([("zzz", "junk", 9, 9)], "field string, term string, ddf bigint, dttf bigint").write.parquet(
        f"{state}/deltas/batch=2"
    )
    assert sorted(map(tuple, U.current_terms(spark, out).collect())) == want
    _apply(spark, state, 2, BATCHES[2])
    got = sorted(map(tuple, U.current_terms(spark, out).collect()))
    assert got == _brute_force(spark, BATCHES[0] + BATCHES[1] + BATCHES[2])
    assert ("title_t", "blue", 1, 1) in got and not any(t[1] in ("green", "stale") for t in got)


def test_no_batches_give_an_empty_dictionary(spark):
    out = tempfile.mkdtemp(prefix="shardex-stream-test-")
    assert U.current_terms(spark, out).count() == 0
    assert U.compact_term_state(spark, out) is None


DOC_SCHEMA = "doc_id string, raw_data string, batch_seq bigint"

# Made-up records: k1 gets a newer version later and a stale one after that; k3 arrives late
# with a higher version; one row has no key.
DOC_BATCHES = [
    [("k1", "a", 1), ("k2", "b", 1), ("k1", "a0", 0)],
    [("k1", "c", 5), (None, "no key", 9), ("k3", "d", 2)],
    [("k1", "stale", 4), ("k3", "e", 3), ("k2", "b", 1)],
]


def _upsert(spark, out, i, rows):
    df = spark.createDataFrame(rows, DOC_SCHEMA)
    U.upsert_documents(spark, df, out, i, "doc_id", "batch_seq", ["doc_id", "raw_data"], 4)


def _docs(spark, out):
    return sorted((r["doc_id"], r["raw_data"], r["_version_"]) for r in U.current_documents(spark, out).collect())


def test_document_upserts_keep_the_newest_version(spark):
    out = tempfile.mkdtemp(prefix="shardex-docs-test-")
    assert U.current_documents(spark, out) is None
    _upsert(spark, out, 0, DOC_BATCHES[0])
    _upsert(spark, out, 1, DOC_BATCHES[1])
    _upsert(spark, out, 1, DOC_BATCHES[1])  # replayed batch
    assert U.compact_documents(spark, out) == 1
    # An attempt at batch 2 that stopped before its marker is invisible.
    spark.createDataFrame([("k9", "junk", 99, 0)], "doc_id string, raw_data string, _version_ bigint, shard int").write.parquet(
        f"{out}/log/batch=2"
    )
    assert _docs(spark, out) == [("k1", "c", 5), ("k2", "b", 1), ("k3", "d", 2)]
    _upsert(spark, out, 2, DOC_BATCHES[2])
    assert _docs(spark, out) == [("k1", "c", 5), ("k2", "b", 1), ("k3", "e", 3)]
    assert spark.read.parquet(f"{out}/quarantine").filter(F.col("doc_id").isNull()).count() == 1
