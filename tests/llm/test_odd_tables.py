"""Few labels, long repetitive texts and columns named like those the operators use inside."""

from __future__ import annotations

import time

from shardex.llm.licenses import NOTICES, PHRASES, NoticeIndex
from shardex.llm.line_dedup import drop_shared_lines
from shardex.llm.mixing import mix_sources, repeat_documents
from shardex.llm.quality_classifier import score_quality

CLASHING = ("_id", "_doc", "_keep", "_copies", "_copy", "_version", "id", "row", "hash", "of", "version", "doc", "keep", "copies", "component_id", "left")


def clashing(docs):
    for name in CLASHING:
        docs = docs.selectExpr("*", f"concat('{name} of ', doc_id) AS {name}")
    return docs


def test_quality_scores_when_nothing_tells_the_classes_apart(spark):
    docs = spark.createDataFrame([(i, "the same few words") for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3 and 1) for i in range(60)], "doc_id long, quality int")
    scores = {round(r.score, 6) for r in score_quality(docs, labels).collect()}
    assert len(scores) == 1 and 0.5 < scores.pop() < 0.8


def test_quality_scores_learned_from_few_labels(spark):
    docs = spark.createDataFrame([(i, "good long text " * 30 if i % 2 else "bad") for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    assert score_quality(docs, labels).filter("score between 0 and 1").count() == 40


def test_stages_keep_columns_of_any_name(spark):
    shared = "a line that is well over forty characters long and shared"
    docs = clashing(spark.createDataFrame([(i, f"{shared}\nown {i}", "s") for i in range(6)], "doc_id long, text string, source string"))
    left = drop_shared_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {i: f"own {i}" for i in range(5)} | {5: f"{shared}\nown 5"}
    mixed = repeat_documents(docs, mix_sources(docs))
    assert mixed.columns == docs.columns and sorted(mixed.collect()) == sorted(docs.collect())


def test_scan_time_grows_with_the_text_not_its_square():
    index = NoticeIndex(PHRASES, NOTICES)
    seconds = []
    for n in (4_000, 16_000):
        words, began = b"mit license".split() * n, time.process_time()
        found = index.find(words)
        seconds.append(time.process_time() - began)
        assert [(f[0], f[2]) for f in found if f[4]] == [(2 * i, "mit") for i in range(n)]
    assert seconds[1] < 8 * seconds[0]
