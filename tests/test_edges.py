"""Cases at the edge: ties of several values, empty builds, exact numbers and keys, and what a scan reads."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shardex.functions.scalars import parse_instant, text_to_double, text_to_long
from shardex.operators import analysis as A
from shardex.operators import index_build as IB
from shardex.operators import search as S
from shardex.operators.chains import Lists, analyze_corpus
from shardex.operators.conform import FieldSpec, assign_keys
from shardex.plans import jobs as J
from shardex.plans import queries as q
from shardex.session import work_path
from shardex.sources import index_store as IS

SPECS = [
    FieldSpec("doc_id", "string", True, True, False, True, True), FieldSpec("note", "string", True, True, False, True, False),
]


@pytest.mark.parametrize(("job", "columns"), [
    (q.match_path_below, {"id", "updated", "path_descendent_path"}),
    (q.build_postings, {"id", "updated", "title_t", "body_txt_en"}),
])
def test_scans_read_only_needed_columns(spark, sf, job, columns):
    plan = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    read = [set(re.findall(r"(\w+):", s)) for s in re.findall(r"ReadSchema: struct<(.*)>", plan)]
    assert columns in read and all("updated" not in r or r == columns for r in read)


def test_phrases_stay_within_one_value(spark):
    corpus = spark.createDataFrame([("a", ["red fox", "blue dog"]), ("b", ["fox", "a red dog"])], "id string, tags array<string>")
    index = IB.SearchIndex.from_corpus(corpus, ["tags"])
    req = spark.createDataFrame([(1, "phrase", "tags", "red dog", None)], "query_id long, kind string, field string, text string, k int")
    assert [r.id for r in S.match_phrase(index, req).collect()] == ["b"]
    assert {r.id: r.dl for r in index.lengths.collect()} == {"a": 4, "b": 4}
    assert {r.id: r.dl for r in IB.field_lengths(index.tokens).collect()} == {"a": 4, "b": 4}


@pytest.mark.parametrize("rows", [[], [("k", None, 1)]])
def test_builds_without_a_good_row_are_complete(spark, rows):
    path = work_path(spark, "edge")
    built = J.build_declared(spark.createDataFrame(rows, "doc_id string, note string, batch_seq long"), SPECS, path, "batch_seq")
    assert built.docs.count() == 0 and built.postings.count() == 0 and built.quarantine.count() == len(rows)


def test_a_rebuild_leaves_no_old_quarantine(spark):
    path = work_path(spark, "edge")
    J.build_declared(spark.createDataFrame([("k", None, 1), ("m", "x", 1)], "doc_id string, note string, batch_seq long"), SPECS, path, "batch_seq")
    built = J.build_inferred(spark.createDataFrame([("a", 1), (None, 2), (None, 3)], "gene_id string, n int"), path, "gene_id")
    assert built.quarantine.count() == 0
    assert sorted(r.n for r in built.docs.collect()) == [1, 2, 3]  # rows without a key are kept too


def test_a_common_term_and_long_field_spread_over_tasks(spark):
    postings = spark.range(4000).select(F.lit("f").alias("field"), F.lit("the").alias("term"), F.col("id").cast("string").alias("id"), F.lit(1).alias("tf"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert IS._sorted(postings, "field", "term", "id").select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_exact_numbers_dates_links_and_keys(spark):
    texts = ["5\n", "9007199254740994.0", "9007199254740993", "9.007199254740994e15", "1.5", "9223372036854775808"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", text_to_long("t").alias("n"), text_to_double("t").alias("d"))
    got = {r.i: (r.n, r.d is None) for r in rows.collect()}
    assert got == {0: (None, True), 1: (9007199254740994, False), 2: (9007199254740993, False), 3: (9007199254740994, False), 4: (None, False), 5: (None, False)}
    one = spark.range(1).select(parse_instant(F.lit("2020-01-01\n")).alias("t"), F.lit("see https://x.example/a b").alias("value"), F.lit("f").alias("field"), F.lit(0).alias("value_idx"), F.lit("1").alias("id"))
    assert one.first().t is None
    assert [r.term for r in A.extract_emails_urls(one.drop("t")).collect()] == ["https://x.example/a"]
    times = spark.sql("select timestamp'2020-01-01 00:00:00.000001' t union all select timestamp'2020-01-01 00:00:00.000002'")
    assert assign_keys(times, None, "key").select("key").distinct().count() == 2


def test_chains_for_suggestions_and_joined_words(spark):
    rules = spark.createDataFrame([(1, "group", ["go", "walk on"], None)], "rule_id long, kind string, terms array<string>, targets array<string>")
    lists = Lists(spark.createDataFrame([("stop_en", "the", None)], "list_name string, word string, mapped string"), rules)
    corpus = spark.createDataFrame([("1", "go Gold"), ("2", "The Wi-Fi genes")], "id string, t string")

    def terms(key, kind, side="index"):
        return sorted(r.term for r in analyze_corpus(corpus.filter(F.col("id") == key), {"t": kind}, lists, side).collect())

    assert terms("1", "text_ngram") == sorted(["g", "go", "walk", "on", "g", "go", "walk", "on", "gol", "gold"])
    assert terms("1", "text_ngram", "query") == ["go", "gold"]
    assert terms("2", "text_en_splitting_tight") == ["gene", "wifi"]


def test_gene_documents(spark):
    genes = spark.createDataFrame([("g1", "A"), ("g1", "A"), ("g2", None)], "gene_id string, symbol string")
    records = spark.sql("select * from values ('r1','g1','P2','c',timestamp'2020-01-01 00:00:00.0019'), ('r1','g1','P1',null,timestamp'2019-01-01'), (null,'gx','P1','c',timestamp'2020-01-01') as t(doc_id,gene_acc,procedure_code,centre,loaded_at)")
    notes = spark.createDataFrame([("a", "g1", ["y", None, "x"]), (None, "g1", ["x"]), ("b", "g1", None)], "id string, gene_acc_s string, tags_ss array<string>")
    built = J.build_genes(genes, records, notes, work_path(spark, "genes"))
    got = {r.id: r for r in built.docs.collect()}
    one, two = got["g1"], got["g2"]
    assert (one.n_records, one.procedures, one.centres, one.n_annotations, one.tags) == (1, ["P1", "P2"], ["c"], 2, ["x", "y"])
    assert one.last_loaded.microsecond == 1000 and (two.n_records, two.tags, two.last_loaded) == (0, None, None)
    assert built.quarantine.count() == 1
