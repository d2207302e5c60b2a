"""Index statistics and retrieval on a three-document corpus with known answers."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shardex.operators import index_build as IB
from shardex.operators import search as S
from shardex.operators.conform import FieldSpec, conform_declared

REQ = "query_id bigint, kind string, field string, text string, op string, k int, must array<string>, should array<string>, must_not array<string>"


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(
        [("d1", "red fox", "/a/b", ["x", "y"]), ("d2", "red red dog", "/a/bc", ["x"]), ("d3", "blue dog runs far", "/a", None)],
        "id string, text string, path string, tags array<string>",
    )


@pytest.fixture(scope="module")
def index(corpus):
    return IB.SearchIndex.from_corpus(corpus, ["text"])


def _req(spark, rows):
    return spark.createDataFrame(rows, REQ)


def test_field_stats(index):
    totals = index.totals.first()
    assert totals["n_docs"] == 3 and totals["avgdl"] == 3.0


def test_bm25(spark, index):
    req = _req(spark, [(1, "bm25", "text", "red", None, None, None, None, None),
                       (2, "bm25", "text", "Red DOG", None, None, None, None, None),
                       (3, "bm25", "nope", "red", None, None, None, None, None),
                       (4, "bm25", "text", None, None, None, None, None, None)])
    got = [(r["query_id"], r["rank"], r["id"], r["score"]) for r in S.rank_bm25(index, req).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, "d2", 0.646255), (1, 2, "d1", 0.544215),
                   (2, 1, "d2", 1.116259), (2, 2, "d1", 0.544215), (2, 3, "d3", 0.413603)]


def test_bm25_top_k_and_filter(spark, index):
    req = _req(spark, [(1, "bm25", "text", "red dog", None, 1, None, None, None)])
    assert [r["id"] for r in S.rank_bm25(index, req).collect()] == ["d2"]
    allowed = spark.createDataFrame([("d3",)], "id string")
    assert [r["id"] for r in S.rank_bm25(index, req, allowed=allowed).collect()] == ["d3"]


def test_minimum_match_equals_brute_force(spark):
    docs = {"a": ("red fox", "runs"), "b": ("red", "Red red"), "c": (None, "fox red den"), "d": ("den", None), "e": ("", "owl")}
    asked = {1: "red fox", 2: "Red RED", 3: "fox den red", 4: "newt", 5: None, 6: "..."}
    corpus = spark.createDataFrame([(k, *v) for k, v in docs.items()], "id string, title string, body string")
    found = IB.SearchIndex.from_corpus(corpus, ["title", "body"])
    req = spark.createDataFrame([(i, "title", t, None) for i, t in asked.items()], "query_id int, field string, text string, k int")
    held = {k: {w.lower() for v in values if v for w in v.split()} for k, values in docs.items()}
    words = {i: {w for w in (t or "").lower().split() if w.isalpha()} for i, t in asked.items()}
    want = {(i, m): sum(len(w & h) >= m for h in held.values()) for i, w in words.items() for m in range(1, len(w) + 1)}
    got = S.count_by_min_match(found, req, ["title", "body"]).collect()
    assert len(got) == len(want) and {(r.query_id, r.min_match): r.n_found for r in got} == want
    for least in (1, 2, 3):
        ranked = S.rank_multi_field(found, req, {"title": 2.0, "body": 1.0}, min_match=least).collect()
        assert {(r.query_id, r.id) for r in ranked} == {
            (i, k) for i, w in words.items() for k, h in held.items() if w and len(w & h) >= min(least, len(w))
        }


def test_boolean_terms(spark, index):
    req = _req(spark, [(1, "terms", "text", None, "AND", None, ["red", "DOG"], [], []),
                       (2, "terms", "text", None, "OR", None, [], ["dog"], ["red"]),
                       (3, "terms", "text", None, "OR", None, [], [], []),
                       (4, "terms", "text", None, "AND", None, [], ["red", "fox"], None)])
    got = sorted((r["query_id"], r["id"]) for r in S.match_terms(index, req).collect())
    assert got == [(1, "d2"), (2, "d3"), (4, "d1")]


def test_phrase(spark, index):
    req = _req(spark, [(1, "phrase", "text", "red dog", None, None, None, None, None),
                       (2, "phrase", "text", "red", None, None, None, None, None),
                       (3, "phrase", "text", "dog red", None, None, None, None, None)])
    got = sorted((r["query_id"], r["id"], r["n_matches"]) for r in S.match_phrase(index, req).collect())
    assert got == [(1, "d2", 1), (2, "d1", 1), (2, "d2", 2)]


def test_wildcards(spark, index):
    req = _req(spark, [(1, "wildcard", "text", "*o*", None, None, None, None, None),
                       (2, "wildcard", "text", "r?d", None, None, None, None, None),
                       (3, "wildcard", "text", "RED", None, None, None, None, None),
                       (4, "wildcard", "text", "%", None, None, None, None, None)])
    got = sorted((r["query_id"], r["id"], r["n_terms"]) for r in S.match_wildcard(index, req).collect())
    assert got == [(1, "d1", 1), (1, "d2", 1), (1, "d3", 1), (2, "d1", 1), (2, "d2", 1), (3, "d1", 1), (3, "d2", 1)]


def test_paths(spark, corpus):
    below = _req(spark, [(1, "path_below", "path", "/a/b", None, None, None, None, None)])
    assert sorted(r["id"] for r in S.match_path_below(corpus, below, "path").collect()) == ["d1"]
    above = _req(spark, [(2, "path_above", "path", "/a/b/c", None, None, None, None, None)])
    assert sorted(r["id"] for r in S.match_path_above(corpus, above, "path").collect()) == ["d1", "d3"]


def test_facets_rank_every_value(spark, corpus):
    got = [(r["field"], r["value"], r["n"], r["rank"]) for r in S.facet_counts(corpus, ["tags"], {"tags"}).orderBy("rank").collect()]
    assert got == [("tags", "x", 2, 1), ("tags", "y", 1, 2)]


def test_suggest(spark):
    corpus = spark.createDataFrame([("d1", "Gene gel"), ("d2", "general"), ("d3", "other")], "id string, title string")
    req = _req(spark, [(1, "prefix", "title", " GE ", None, None, None, None, None), (2, "prefix", "title", "", None, None, None, None, None)])
    got = [(r["query_id"], r["rank"], r["id"], r["n_words"]) for r in S.suggest_prefix(corpus, req, "title").orderBy("rank").collect()]
    assert got == [(1, 1, "d1", 2), (1, 2, "d2", 1)]


def test_sorts(spark):
    corpus = spark.createDataFrame([("a", "b"), ("b", None), ("c", "a"), ("d", "B")], "id string, v string")
    rows = S.sort_missing_last(corpus, F.lower("v"), 10).collect()
    asc = [r["id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["direction"] == "asc"]
    desc = [r["id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["direction"] == "desc"]
    assert asc == ["c", "a", "d", "b"] and desc == ["a", "d", "c", "b"]
    r1 = [r["id"] for r in S.sort_random(corpus, 42, 4).orderBy("rank").collect()]
    r2 = [r["id"] for r in S.sort_random(corpus.repartition(3), 42, 4).orderBy("rank").collect()]
    assert r1 == r2 and sorted(r1) == ["a", "b", "c", "d"]


def test_decimals_survive_a_build(spark):
    value = Decimal("1.123456789012345678901234")
    df = spark.createDataFrame([(value, "2.123456789012")], "price decimal(30,24), text string")
    got = conform_declared(df, [FieldSpec("price", "decimal"), FieldSpec("text", "decimal")]).first()
    assert got.price == value and got.text == Decimal("2.123456789012")


def test_bm25_without_broadcasts_matches(spark, index, monkeypatch):
    """Request tables too large to broadcast take shuffle joins and rank the same."""
    req = _req(spark, [(1, "bm25", "text", "red dog", None, 2, None, None, None),
                       (2, "bm25", "text", "blue", None, None, None, None, None)])
    want = sorted(S.rank_bm25(index, req).collect())
    monkeypatch.setattr(S, "is_small", lambda df, max_rows=0: False)
    monkeypatch.setattr(IB, "broadcast_if_small", lambda df, max_rows=0: df)
    plan = S.rank_bm25(index, req)
    assert sorted(plan.collect()) == want


def test_bm25_over_analysed_terms_matches_brute_force(spark):
    """Ranking with a field's chain (stop words, Porter stems) equals BM25 computed by hand from
    the chain's own tokens; plain word matching finds none of these stems."""
    import math

    from shardex.operators.chains import Lists, analyze, analyze_corpus

    corpus = spark.createDataFrame(
        [("d1", "The running dogs run"), ("d2", "a cat runs"), ("d3", "Cats and dogs"), ("d4", None)],
        "id string, body string",
    )
    lists = Lists(
        spark.createDataFrame([("stop_en", "the", None), ("stop_en", "a", None), ("stop_en", "and", None)],
                              "list_name string, word string, mapped string"),
        spark.createDataFrame([], "rule_id bigint, kind string, terms array<string>, targets array<string>"),
    )
    tokens = analyze_corpus(corpus, {"body": "text_en"}, lists, "index")
    req = _req(spark, [(1, "bm25", "body", "Running", None, None, None, None, None),
                       (2, "bm25", "body", "the dogs", None, 2, None, None, None)])
    values = req.select("query_id", "field", F.lit(0).alias("value_idx"), F.col("text").alias("value"))
    qterms = analyze(values, "text_en", lists, "query", ["query_id"]).select("query_id", "field", "term")
    got = sorted(map(tuple, S.rank_bm25(IB.SearchIndex.from_tokens(tokens), req, terms=qterms).collect()))

    toks = [(r["id"], r["term"], r["pos"]) for r in tokens.collect()]
    docs = {d for d, _, _ in toks}
    dl = {d: len({p for x, _, p in toks if x == d}) for d in docs}
    avgdl = sum(dl.values()) / len(docs)
    tf = {}
    for d, t, _ in toks:
        tf[(d, t)] = tf.get((d, t), 0) + 1
    df = {t: len({d for d, x, _ in toks if x == t}) for _, t, _ in toks}
    want = []
    for qid, k in ((1, 10), (2, 2)):
        terms = [r["term"] for r in qterms.filter(F.col("query_id") == qid).collect()]
        scores = {}
        for d in docs:
            s = 0.0
            for t in terms:
                if (d, t) in tf:
                    idf = math.log(1 + (len(docs) - df[t] + 0.5) / (df[t] + 0.5))
                    f = tf[(d, t)]
                    s += idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * dl[d] / avgdl))
            if s > 0:
                scores[d] = round(s, 6)
        ranked = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]
        want += [(qid, i + 1, d, s) for i, (d, s) in enumerate(ranked)]
    assert got == sorted(want)
    assert [g[2] for g in got if g[0] == 1] == ["d1", "d2"]
    plain = S.rank_bm25(IB.SearchIndex.from_corpus(corpus, ["body"]), req.filter(F.col("query_id") == 1)).collect()
    assert [r["id"] for r in plain] == ["d1"]
