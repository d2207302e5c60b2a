"""Classifiers on held-out made-up rows, text counts by brute force, licence places and url verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardex.llm import licenses as L
from shardex.llm import toxicity as X
from shardex.llm.quality_classifier import score_quality
from shardex.llm.quality_rules import judge_quality, learn_rules
from shardex.llm.statistics import COUNTS, count_text
from shardex.llm.url_filter import UrlRule, host_of, judge_urls, path_of

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st")]


def made_up(n: int, seed: int = 0):
    """Invented texts; a third are poor (many symbols), a third hold an invented insult, ``zworg``."""
    rng, rows, labels = random.Random(seed), [], []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randint(60, 120))
        if poor := i % 3 == 0:
            words = [w + "###" for w in words]
        if toxic := i % 3 == 1:
            words[rng.randrange(len(words))] = "zworg"
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(not poor), int(toxic)))
    return rows + [(n, None, "x"), (n + 1, "", "x"), (n + 2, "word " * 3000, "x"), (None, "a", "x")], labels


@pytest.fixture(scope="module")
def tables(spark):
    rows, labels = made_up(600)
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("job", "label"), [(score_quality, "quality"), (X.score_toxicity, "toxic")])
def test_scores_separate_held_out_documents(tables, job, label):
    docs, labels = tables
    scored = job(docs, labels)
    assert scored.count() == docs.count() and scored.filter("score between 0 and 1").count() == docs.count()
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    right = np.mean([r.predicted == r[label] for r in rows])
    assert len(rows) > 80 and right > 0.95


@pytest.mark.parametrize("job", [score_quality, X.score_toxicity, judge_quality])
def test_missing_labels_and_empty_tables(tables, job):
    docs, labels = tables
    assert job(docs, labels.limit(0)).count() == docs.count()
    assert job(docs.limit(0), labels).count() == 0


def test_network_gradients_equal_small_differences():
    rng = np.random.default_rng(1)
    p = {k: v.astype(float) for k, v in X._start().items()}
    x, real, pull = rng.normal(size=(5, 3, X.WIDTH)), np.ones((5, 3), bool), rng.normal(size=3)
    real[3:, 1] = False
    _, kept = X.forward(p, x, real, keep=True)
    g, to_x = X.gradients(p, x, kept, pull)
    for array, gradient in [(p[k], g[k]) for k in g] + [(x, to_x)]:
        for _ in range(5):
            at = tuple(rng.integers(0, s) for s in array.shape)
            old, sides = array[at], []
            for step in (1e-5, -1e-5):
                array[at] = old + step
                sides.append(float(X.forward(p, x, real) @ pull))
            array[at] = old
            assert gradient[at] == pytest.approx((sides[0] - sides[1]) / 2e-5, abs=1e-5)


def test_windows_cover_every_word():
    for n in (0, 1, 31, 32, 33, 100):
        windows, first, counts = X._cut([np.arange(n), np.arange(3)], X.STEP)
        assert set(windows[: counts[0]].ravel()) - {-1} == set(range(n)) and first.tolist() == [0, counts[0]]


def test_a_passage_of_half_a_window_stands_whole_in_one():
    size = X.WINDOW // 2
    windows, *_ = X._cut([np.arange(200)], X.STEP)
    assert all(any(set(range(at, at + size)) <= set(w) for w in windows.tolist()) for at in range(200 - size + 1))


def test_counts_equal_brute_force():
    rng = random.Random(6)
    for _ in range(80):
        text = "".join(rng.choices(["a", "b", "B ", " ", "\n", "é", "# ", "|", "a b a b ", "\x0b", "\u00a0", "7!"], k=rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = {i + k for i, r in enumerate(runs) if Counter(runs)[r] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        got = dict(zip(COUNTS, count_text(text.encode()), strict=True))
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"]) == (len(words), sum(map(len, words)), len(twice))
        assert (got["n_symbols"], got["n_dup_lines"]) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))


def test_rules_reject_poor_documents_only(tables):
    docs, labels = tables
    judged = judge_quality(docs, labels, whole_rows=True).select("row.*", "kept", "base_failed").join(labels, "doc_id")
    assert judged.filter((F.col("quality") == 1) != F.col("kept")).count() == 0
    assert learn_rules({"x": np.zeros(50)}, np.arange(50) % 2 == 0) == []


def test_rules_hold_their_precision_when_the_sample_evens_out_the_classes(spark):
    """One good text in 16 looks like a poor one: rejecting them all is right 6 times in 10, and 9 in 10 in an even sample."""
    rows = [(i, ("ab### " if i % 11 == 0 or i % 16 == 1 else "ab ") * 60, int(i % 11 != 0)) for i in range(3300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    for per_class in (100, 4000):
        assert judge_quality(table, table, per_class=per_class).filter("rule is not null").count() == 0


def test_licence_places_and_labels(spark):
    notice = next(n.words for n in L.NOTICES if n.label == "bsd")
    texts = ["MIT License, mit-license; MIT\nLicense", "the GNU General Public License", f"so {notice.replace('source', 'code', 1)} end", f"so {notice} end",
             "Licensed under CC BY-NC 4.0.", "license mit", None, "apache\u00e9 license"]
    got = {r.doc_id: (r.n_words, [(f.start, f.label, f.phrase) for f in r.found]) for r in L.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0] == (6, [(0, "mit", 1), (2, "mit", 1), (4, "mit", 1)])
    assert (2, "gpl", 1) in got[1][1] and got[2][1] == []  # the key phrase is broken
    assert got[3][1] == [(1, "bsd", 0)] and got[4][1] == [(0, "cc-by-nc", 0)]
    assert got[5] == (2, []) and got[6] == (0, []) and got[7] == (2, [])


def test_notices_survive_words_put_in_or_left_out():
    index = L.NoticeIndex(L.PHRASES, L.NOTICES)

    def notices(text):
        return [(start, length, label, round(share, 2)) for start, length, label, share, plain in index.find(L.words_of(text.encode())) if not plain]

    apache = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    assert notices(apache) == [(0, 22, "apache", 1.0)]
    bsd = "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the following conditions are met"
    assert notices(f"so {bsd} end") == [(1, 22, "bsd", 1.0)]
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"
    assert [n[2] for n in notices(f"{isc}. {isc}.")] == ["isc", "isc"]
    lesser = "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    assert [n[2] for n in notices(lesser)] == ["lgpl"] and [n[2] for n in notices(lesser.replace("Lesser ", ""))] == ["gpl"]
    assert notices("Licensed under CC BY-NC-SA 4.0") == []


def test_url_rules_and_reputation(spark):
    rules = [UrlRule("com/", "allow"), UrlRule("example.com/en/", "block")]
    urls = ["https://A.Example.com/en/1?x=/", "http://example.com/de", "http://badexample.com/en/", "x://bad.org/1", "x://good.org/1#a", "x://new.bad.org", None, "no host"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = spark.createDataFrame([("bad.org", 1)] * 40 + [("good.org", 0)] * 40 + [("fine.net", 0)] * 40, "host string, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, seen, rules).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block") and got[1][2:] == ("com/", "allow") and got[2][2:] == ("com/", "allow")
    assert got[3] == ("bad.org", "/1", None, "block") and got[4] == ("good.org", "/1", None, "allow") and got[6] == got[7] == ("", "", None, "allow")
    assert pages.limit(0).select(host_of(F.col("url")), path_of(F.col("url"))).count() == 0 and judge_urls(pages.limit(0), seen, rules).count() == 0
