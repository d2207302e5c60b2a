"""What became of the source rows, what changed between builds and what a request log finds."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shardex.operators import conform as C
from shardex.plans import jobs as J
from shardex.plans import queries as q
from shardex.session import work_path

SPECS = [
    C.FieldSpec("doc_id", "string", True, True, False, True, True), C.FieldSpec("n", "pint"),
    C.FieldSpec(C.VERSION, "plong", True, True, False, False, False),
]
# Made-up rows: repeats, a tie, a key that only has bad rows, a missing key, a bad newest row.
ROWS = [
    ("a", "1", 1), ("a", "1", 1), ("a", "2", 2), ("b", "x1.5", 1), ("b", "3", 1), ("c", "1.5", 2), (None, "4", 2), (None, None, 3),
    ("d", "1.5", 3), ("d", "5", 1), ("A", "6", 3), ("a ", "7", 3),
]
SCHEMA = "doc_id string, n string, batch_seq bigint"


def _build(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df, J.build_declared(df, SPECS, work_path(spark, "accounting"), shards=4)


def test_every_row_has_one_fate(spark):
    df, built = _build(spark, ROWS)
    got = {r[0]: tuple(r[1:]) for r in J.reconcile(df, SPECS, built).collect()}
    bad = {(r["doc_id"], r["row_text"]) for r in built.quarantine.collect()}
    assert len(bad) == sum(v[1] for v in got.values())
    assert {b: v[0] for b, v in got.items()} == Counter(r[2] for r in ROWS)
    assert all(v[0] == sum(v[1:]) for v in got.values())
    indexed = Counter(r[C.VERSION] for r in built.docs.collect())
    assert {b: v[3] for b, v in got.items() if v[3]} == indexed


def test_rows_that_a_build_lost_are_reported(spark):
    df, _ = _build(spark, ROWS)
    _, short = _build(spark, ROWS[:-1])
    with pytest.raises(J.UnaccountedRows):
        J.reconcile(df, SPECS, short)


def test_nothing_to_account_for(spark):
    df, built = _build(spark, [])
    assert J.reconcile(df, SPECS, built).count() == 0


def test_delta_turns_the_old_build_into_the_new(spark):
    _, old = _build(spark, [("same", "1", 5), ("gone", "2", 1), ("moved", "3", 1)])
    _, new = _build(spark, [("same", "1", 5), ("moved", "4", 2), ("fresh", "5", 7), ("Same", "6", 5)])
    path = work_path(spark, "delta-test")
    changes = sorted(map(tuple, J.export_delta(old.docs, new.docs, "doc_id", path).collect()))
    assert changes == [("Same", "add", None, 5), ("fresh", "add", None, 7), ("gone", "delete", 1, None), ("moved", "update", 1, 2)]

    def lines(name):
        folder = Path(path.removeprefix("file:")) / name
        return [json.loads(x) for f in folder.rglob("*.json") for x in f.read_text().splitlines()]

    assert {d["doc_id"]: d["n"] for d in lines("documents")} == {"Same": 6, "fresh": 5, "moved": 4}
    assert lines("deleted") == [{"doc_id": "gone"}]
    assert J.index_delta(new.docs, new.docs, "doc_id").isEmpty()


def test_request_log_counts_what_the_searches_return(spark, sf):
    got = {r["query_id"]: r["n_found"] for r in q.answer_request_log(spark, sf).collect()}
    log = spark.read.parquet(f"{sf}/search_requests.parquet")
    assert len(got) == log.count()
    plain = [q.match_terms, q.match_phrase, q.match_wildcard, q.match_path_below, q.match_path_above, q.get_by_key]
    want = Counter()
    for search in plain:
        want.update({r["query_id"]: r["n"] for r in search(spark, sf).groupBy("query_id").agg(F.count("*").alias("n")).collect()})
    ranked = {r["query_id"] for r in log.filter(F.col("kind").isin("bm25", "prefix")).collect()}
    assert {i: n for i, n in got.items() if n and i not in ranked} == dict(want)
    for search in (q.rank_bm25, q.suggest_prefix):
        for r in search(spark, sf).groupBy("query_id").agg(F.count("*").alias("n"), F.max("rank").alias("last")).collect():
            assert got[r["query_id"]] >= r["n"] == r["last"]
