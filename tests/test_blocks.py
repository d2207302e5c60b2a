"""Requests answered within blocks of documents: right results over many blocks, and no shuffle of pairs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shardex.functions.scalars import text_to_double
from shardex.operators import search as S

REQ = "query_id bigint, field string, text string, op string, k int, must array<string>, should array<string>, must_not array<string>"


@pytest.fixture(scope="module")
def corpus(spark):
    texts = {"d1": "red fox", "d2": "red red dog", "d3": "blue dog runs far", "d4": "fox red fox red dog", "d5": "dog"}
    return spark.createDataFrame([(i, t, "red" if i == "d5" else None, [i, "x"]) for i, t in texts.items()], "id string, text string, title string, tags array<string>")


@pytest.fixture
def texts(spark):
    return spark.createDataFrame([(1, "text", "red dog", None, 2, None, None, None), (2, "text", "fox", None, 9, None, None, None)], REQ)


def answers(df, *columns):
    """The rows in order, after checking that no pair of request and document is shuffled on its own."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\((query|request)_id#\d+L?, id#", plan)
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture
def clauses(spark):
    rows = [("OR", ["red"], ["fox"], ["blue"]), ("AND", ["red"], ["fox", "dog"], None), ("OR", None, ["fox", "blue"], ["runs"]), ("OR", None, None, ["red"])]
    return spark.createDataFrame([(i, "text", None, op, None, *c) for i, (op, *c) in enumerate(rows)], REQ)


def test_ranges_find_a_document_once(spark):
    docs = spark.createDataFrame([("a", [1.0, 2.0, 2.0, 7.0]), ("b", [5.0, None]), ("c", None), ("d", [float("nan"), 3.0])], "id string, v array<double>")
    rows = [(1, "1", "7", True, True), (2, "2", None, False, True), (3, None, "2", True, False), (4, "6", "2", True, True)]
    req = spark.createDataFrame([(i, "v", *r) for i, *r in rows], "request_id bigint, field string, lo string, hi string, lo_inclusive boolean, hi_inclusive boolean")
    found = S.filter_range(docs, req, "v", F.col("v"), text_to_double, is_array=True)
    assert answers(found, "request_id", "id") == [(1, "a"), (1, "b"), (1, "d"), (2, "a"), (2, "b"), (2, "d"), (3, "a")]
