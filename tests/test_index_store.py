"""Builds and sinks, checked by reading back from new folders."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shardex.operators.conform import FieldSpec
from shardex.plans import jobs as J
from shardex.plans import queries as q
from shardex.sources import index_store as IS

RAW = [FieldSpec("doc_id", "string", True, True, False, True, True), FieldSpec("raw_data", "string", False, True),
       FieldSpec("_version_", "plong")]


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="shardex-index-")


@pytest.fixture(scope="module")
def records(spark):
    # Made-up records: repeats, a newer version with a null payload, a missing key and a tie.
    rows = [("a", "old", 1), ("a", None, 2), ("b", "x", 1), ("b", "x", 1), (None, "orphan", 3), ("c", "y", 5),
            (" a", "spaced", 1), ("A", "upper", 1)]
    return spark.createDataFrame(rows, "doc_id string, raw_data string, batch_seq bigint")


def _docs(t):
    return sorted((r["doc_id"], r["raw_data"], r["_version_"]) for r in t.docs.collect())


def test_declared_build_round_trip(spark, records, out):
    t = J.build_declared(records, RAW, out, shards=4)
    assert _docs(t) == [(" a", "spaced", 1), ("A", "upper", 1), ("a", None, 2), ("b", "x", 1), ("c", "y", 5)]
    assert IS.is_complete(spark, out)
    assert [r["doc_id"] for r in t.quarantine.collect()] == [None]
    counts = {r["table_name"]: r["n_rows"] for r in IS.table_counts(spark, out).collect()}
    assert counts == {"docs": 5, "postings": 5, "terms": 5, "lengths": 5, "fields": 3}
    assert IS.verify_index(spark, out, "doc_id", 4).count() == 0
    assert set(os.listdir(f"{out}/docs")) >= {f"shard={s}" for s in {r["shard"] for r in t.docs.collect()}}


def test_fail_mode_raises(records, out):
    with pytest.raises(Exception, match="missing_required:doc_id"):
        J.build_declared(records, RAW, out, shards=4, on_error="fail")


def test_results_do_not_depend_on_shard_count(spark, records):
    a = J.build_declared(records, RAW, tempfile.mkdtemp(), shards=3)
    b = J.build_declared(records.repartition(5), RAW, tempfile.mkdtemp(), shards=11)
    assert _docs(a) == _docs(b)


def test_rebuild_with_fewer_shards_leaves_no_old_shard(spark, records, out):
    J.build_declared(records, RAW, out, shards=50)
    J.build_declared(records.filter(F.col("batch_seq") <= 1), RAW, out, shards=2)
    shards = {d for d in os.listdir(f"{out}/docs") if d.startswith("shard=")}
    assert shards <= {"shard=0", "shard=1"}
    assert sorted(r["doc_id"] for r in spark.read.parquet(f"{out}/docs").collect()) == [" a", "A", "a", "b"]


def test_publish_twice(spark, records, out):
    staged = tempfile.mkdtemp()
    t = J.build_declared(records, RAW, staged, shards=4)
    target = os.path.join(out, "target")
    assert IS.publish_if_absent(t, target) is True
    before = sorted(os.listdir(f"{target}/docs"))
    assert IS.publish_if_absent(t, target) is False
    assert sorted(os.listdir(f"{target}/docs")) == before


def test_partial_target_is_replaced(spark, records, out):
    records.write.parquet(f"{out}/docs/shard=99")
    t = J.build_declared(records, RAW, tempfile.mkdtemp(), shards=4)
    assert IS.publish_if_absent(t, out) is True
    assert "shard=99" not in os.listdir(f"{out}/docs")


def test_compaction_keeps_content(spark, records, out):
    src = tempfile.mkdtemp()
    t = J.build_declared(records.repartition(6), RAW, src, shards=3)
    IS.compact_index(spark, src, out, "doc_id", 1)
    c = IS.read_index(spark, out, "doc_id")
    assert _docs(c) == _docs(t)
    for name in ("postings", "terms", "lengths"):
        assert sorted(map(tuple, getattr(c, name).collect())) == sorted(map(tuple, getattr(t, name).collect()))
    for d in os.listdir(f"{out}/docs"):
        if d.startswith("shard="):
            assert len([f for f in os.listdir(f"{out}/docs/{d}") if f.endswith(".parquet")]) == 1
    with pytest.raises(ValueError):
        IS.compact_index(spark, src, src, "doc_id")


def test_merged_halves_equal_one_build(spark, records):
    whole = J.build_declared(records, RAW, tempfile.mkdtemp(), shards=4)
    a, b = tempfile.mkdtemp(), tempfile.mkdtemp()
    J.build_declared(records.filter(F.col("batch_seq") <= 1), RAW, a, shards=4)
    J.build_declared(records.filter(F.col("batch_seq") >= 1), RAW, b, shards=4)
    merged = J.merge_indexes(spark, [a, b], RAW, "doc_id", tempfile.mkdtemp())
    assert _docs(merged) == _docs(whole)
    assert sorted(map(tuple, merged.terms.collect())) == sorted(map(tuple, whole.terms.collect()))


def test_export_is_sparse_json(spark, sf, out):
    docs, _ = J.inferred_documents(spark.read.parquet(f"{sf}/gene_profiles.parquet"), "gene_id", 1, 4)
    IS.export_documents(docs, out)
    rows = IS.read_exported(spark, out).collect()
    assert len(rows) == docs.count()
    for r in rows[:50]:
        obj = json.loads(r["json"])
        assert obj["id"] == r["id"] and all(v is not None and v != [] for v in obj.values())
        if "updated_at" in obj:
            assert obj["updated_at"].endswith("Z") and len(obj["updated_at"]) == 24


def test_inferred_build_types(spark, sf, out):
    t = J.build_inferred(spark.read.parquet(f"{sf}/gene_profiles.parquet"), out, "gene_id", 3, 4)
    types = dict((f.name, f.dataType.simpleString()) for f in t.docs.schema.fields)
    assert types["id"] == "string" and types["tier"] == "int" and types["first_seen"] == "timestamp"
    assert types["counts_by_stage"] == "string" and types["ortholog"] == "string" and types["dosage_ratio"] == "decimal(10,4)"
    assert t.docs.filter(F.col("_version_") != 3).count() == 0
    assert t.docs.count() == t.docs.select("id").distinct().count()


def test_verify_reports_damage(spark, records, out):
    t = J.build_declared(records, RAW, out, shards=4)
    bad = tempfile.mkdtemp()
    damaged = IS.IndexTables(t.docs.unionByName(t.docs.limit(1)), t.postings, t.terms.filter(F.col("term") != "a"),
                             t.lengths, t.fields, "doc_id")
    IS.write_index(damaged, bad)
    checks = {r["check"] for r in IS.verify_index(spark, bad, "doc_id", 4).collect()}
    assert {"duplicate_key", "term_stats_mismatch"} <= checks


def test_declared_job_on_test_tables(spark, sf):
    docs = q.build_declared_index(spark, sf)
    assert docs.count() == docs.select("doc_id").distinct().count()
    assert docs.filter(F.col("doc_id").isNull()).count() == 0


def test_lengths_and_terms_from_written_postings_equal_token_statistics(spark, out):
    """Statistics read from the written postings match those counted from the tokens, holes
    (a removed word) and stacked tokens (two terms at one position) included."""
    from shardex.operators import index_build as IB

    docs = spark.createDataFrame([("d1", 0), ("d2", 0)], "id string, shard int")
    tokens = spark.createDataFrame(
        [("d1", "t", 0, 0, "red"), ("d1", "t", 0, 2, "fox"), ("d1", "t", 0, 2, "fix"), ("d1", "t", 0, 3, "red"),
         ("d2", "t", 0, 0, "dog"), ("d2", "u", 0, 5, "dog")],
        "id string, field string, value_idx int, pos int, term string",
    )
    specs = [FieldSpec("id", "string", True, True, False, True, True)]
    t = J.write_from_docs(spark, docs, specs, "id", out, None, lambda written: tokens)
    assert sorted(map(tuple, t.lengths.select("field", "id", "dl").collect())) == sorted(
        map(tuple, IB.field_lengths(tokens).select("field", "id", "dl").collect())
    ) == [("t", "d1", 3), ("t", "d2", 1), ("u", "d2", 1)]
    assert sorted(map(tuple, t.terms.select("field", "term", "df", "ttf").collect())) == sorted(
        map(tuple, IB.term_stats(IB.build_postings(tokens)).select("field", "term", "df", "ttf").collect())
    )
