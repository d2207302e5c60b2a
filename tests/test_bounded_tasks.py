"""Work per task stays bounded while documents and requests grow."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from shardex.functions import ranking
from shardex.operators.index_build import SearchIndex, latest_documents
from shardex.operators.search import _scored_postings, match_wildcard, suggest_prefix


def above_last_join(df) -> str:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan[: plan.index("Join")]


def test_documents_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(ranking, "DOCUMENTS_PER_TASK", 10)
    rows = spark.range(400).selectExpr("string(id % 200) AS id", "id AS updated")
    latest = latest_documents(rows)
    tasks = [r["n"] for r in latest.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(tasks) == 200 and max(tasks) <= 20
    assert latest.agg(F.min("updated")).first()[0] == 200


def test_requests_with_the_same_prefix_share_one_ranking(spark):
    corpus = spark.createDataFrame([("a", "tab"), ("b", "tab tax"), ("c", "tab"), ("d", "cab")], "id string, title string")
    requests = spark.createDataFrame([(1, "ta", 1), (2, " TA", None), (3, "ta", 2)], "query_id long, text string, k int")
    found = suggest_prefix(corpus, requests, "title")
    assert "Window" not in above_last_join(found)
    assert sorted((r["query_id"], r["rank"], r["id"], r["n_words"]) for r in found.collect()) == [(1, 1, "b", 2), (2, 1, "b", 2), (2, 2, "a", 1), (2, 3, "c", 1), (3, 1, "b", 2), (3, 2, "a", 1)]


def test_requests_with_the_same_pattern_share_one_search(spark):
    index = SearchIndex.from_corpus(spark.createDataFrame([("a", "tab tax tab"), ("b", "cab"), ("c", None)], "id string, text string"), ["text"])
    requests = spark.createDataFrame([(1, "text", "ta*"), (2, "text", "TA*"), (3, "text", "*ab"), (4, "title", "ta*")], "query_id long, field string, text string")
    found = match_wildcard(index, requests)
    assert "Aggregate" not in above_last_join(found)
    assert sorted((r["query_id"], r["id"], r["n_terms"]) for r in found.collect()) == [(1, "a", 2), (2, "a", 2), (3, "a", 1), (3, "b", 1)]


def test_lengths_are_joined_before_postings_are_kept(spark):
    index = SearchIndex.from_corpus(spark.createDataFrame([("a", "red fox", "red"), ("b", "dog", None)], "id string, text string, title string"), ["text", "title"])
    wanted = spark.createDataFrame([("text", "red"), ("title", "red")], "field string, term string")
    scored = _scored_postings(index, wanted)
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
    assert sorted((r["field"], r["id"]) for r in scored.collect()) == [("text", "a"), ("title", "a")]
