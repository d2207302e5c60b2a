"""Range, box and wildcard searches meet their requests by equality joins and lose no match."""

from __future__ import annotations

import fnmatch
import random

import pytest
from pyspark.sql import functions as F

from shardex.functions.intervals import bucket_of, buckets_between, range_cuts
from shardex.operators import search as S
from shardex.operators.index_build import SearchIndex


@pytest.mark.parametrize("max_cuts", [1, 4, 63])
def test_every_value_meets_its_ranges(spark, max_cuts):
    rng = random.Random(max_cuts)
    values = [None, float("inf"), float("-inf"), *(float(rng.randint(-20, 20)) for _ in range(60))]
    ranges = [(i, *(rng.choice([None, float(rng.randint(-20, 20))]) for _ in range(2))) for i in range(60)]
    asked = spark.createDataFrame(ranges, "r int, lo double, hi double")
    cuts = range_cuts(asked, ["lo", "hi"], max_cuts)
    assert len(cuts) <= max_cuts
    wanted = asked.withColumn("b", F.explode(buckets_between(F.col("lo"), F.col("hi"), cuts)))
    given = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").withColumn("b", bucket_of(F.col("v"), cuts))
    inside = (F.col("lo").isNull() | (F.col("v") >= F.col("lo"))) & (F.col("hi").isNull() | (F.col("v") <= F.col("hi")))
    got = [(x["r"], x["i"]) for x in given.join(wanted, "b").filter(inside).collect()]
    want = [
        (r, i) for r, lo, hi in ranges for i, v in enumerate(values)
        if v is not None and (lo is None or v >= lo) and (hi is None or v <= hi) and not (lo is not None and hi is not None and lo > hi)
    ]
    assert sorted(got) == sorted(want)


def test_no_ranges_at_all(spark):
    none = spark.createDataFrame([], "lo double, hi double")
    assert range_cuts(none, ["lo", "hi"]) == []


def _index(spark, words):
    rows = [(w, "t", w, 1, [0]) for w in words]
    postings = spark.createDataFrame(rows, "id string, field string, term string, tf int, positions array<int>")
    return SearchIndex(postings=postings, terms=postings.select("field", "term"), lengths=None, totals=None)


def test_wildcards_match_like_a_plain_comparison(spark):
    words = ["a", "ab", "abc", "abcd", "xabc", "b", "cab", "gene", "genes", "eugene", "%_", "é"]
    patterns = ["*", "a*", "*c", "abc", "a?c", "abcd*", "*abc*", "?", "*gene", "gen*s", "%*", "?_", "é*", "zz*", "*abcd", "", "*bc*", "*b?d*", "?en*", "*e*e*", "*_*", "a*ene*", "*xyz*", "??"]
    asked = spark.createDataFrame(list(enumerate(patterns)), "query_id int, text string").withColumn("field", F.lit("t"))
    got = {(r["query_id"], r["id"]) for r in S.match_wildcard(_index(spark, words), asked).collect()}
    assert got == {(i, w) for i, p in enumerate(patterns) for w in words if fnmatch.fnmatchcase(w, p)}


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()
