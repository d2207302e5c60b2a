"""Tokenizers and token filters on hand-written inputs, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from shardex.operators import analysis as A


def _values(spark, texts, field="f"):
    rows = [(f"d{i}", field, 0, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "id string, field string, value_idx int, value string")


def _terms(df, doc="d0"):
    return [(r["pos"], r["term"]) for r in df.filter(F.col("id") == doc).orderBy("pos", "term").collect()]


def test_standard_tokens(spark):
    toks = A.tokenize_standard(_values(spark, ["O'Neil's wi-fi 3.14 end. 1,000 a.b", None, ""]))
    assert [t for _, t in _terms(toks)] == ["O'Neil's", "wi", "fi", "3.14", "end", "1", "000", "a.b"]
    assert toks.filter(F.col("id") != "d0").count() == 0


def test_whitespace_tokens_keep_punctuation(spark):
    toks = A.tokenize_whitespace(_values(spark, ["  sa,   b　c\t"]))
    assert _terms(toks) == [(0, "sa,"), (1, "b"), (2, "c")]


def test_thai_words(spark):
    toks = A.tokenize_thai(_values(spark, ["การที่ได้ต้องแสดงว่างานดี"]))
    assert [t for _, t in _terms(toks)] == ["การ", "ที่", "ได้", "ต้อง", "แสดง", "ว่า", "งาน", "ดี"]


def test_path_prefixes(spark):
    toks = A.expand_paths(_values(spark, ["/a/b/c", "/a/b/", "//proc", "plain", "a/b"]))
    assert _terms(toks, "d0") == [(0, "/a"), (1, "/a/b"), (2, "/a/b/c")]
    assert [t for _, t in _terms(toks, "d1")] == ["/a", "/a/b"]
    assert [t for _, t in _terms(toks, "d2")] == ["/", "//proc"]
    assert [t for _, t in _terms(toks, "d3")] == ["plain"]
    assert [t for _, t in _terms(toks, "d4")] == ["a", "a/b"]


def test_emails_and_urls(spark):
    # Made-up addresses on reserved domains.
    text = "ask a@example.org or see https://example.org/x). Mail b.c+d@mail.example, then (http://x.test/y."
    rows = A.extract_emails_urls(_values(spark, [text])).orderBy("pos").collect()
    assert [(r["kind"], r["term"]) for r in rows] == [
        ("email", "a@example.org"), ("url", "https://example.org/x"), ("email", "b.c+d@mail.example"), ("url", "http://x.test/y")
    ]


def test_fold_case_languages(spark):
    df = spark.createDataFrame([("ISPARTA", "tr"), ("nAthair", "ga"), ("ΆΣ", "el"), ("İx", "en")], "term string, lang string")
    out = {}
    for lang in ("tr", "ga", "el", "en"):
        out[lang] = A.fold_case(df.filter(F.col("lang") == lang), lang).first()["term"]
    assert out == {"tr": "ısparta", "ga": "n-athair", "el": "ασ", "en": "ix"}


def test_stopwords_leave_holes(spark):
    toks = A.fold_case(A.tokenize_standard(_values(spark, ["The rate of growth"])))
    words = spark.createDataFrame([("the",), ("OF",)], "word string")
    assert _terms(A.remove_stopwords(toks, words)) == [(1, "rate"), (3, "growth")]


def test_clitics(spark):
    toks = A.tokenize_standard(_values(spark, ["l'avion qu'elle aujourd'hui", "dog's O'Neil's ta’S"]))
    arts = spark.createDataFrame([("l",), ("qu",)], "word string")
    fr = A.strip_elision(toks.filter(F.col("id") == "d0"), arts)
    assert [t for _, t in _terms(fr)] == ["avion", "elle", "aujourd'hui"]
    en = A.strip_possessive(toks.filter(F.col("id") == "d1"))
    assert [t for _, t in _terms(en, "d1")] == ["dog", "O'Neil", "ta"]


def test_german_and_width(spark):
    toks = A.normalize_german(A.fold_case(A.tokenize_standard(_values(spark, ["Größe Müller Maße"]))))
    assert [t for _, t in _terms(toks)] == ["grosse", "muller", "masse"]
    row = spark.createDataFrame([("ＡＢＣ１２ ｶﾀｶﾅ 東京",)], "v string").select(A.fold_width("v").alias("w")).first()
    assert row["w"] == "ABC12 カタカナ 東京"


def test_clean_and_edge_ngrams(spark):
    toks = A.fold_case(A.tokenize_whitespace(_values(spark, ["sa, 54.31 abcdefghijklmnopqrstu ok"])))
    assert _terms(A.clean_tokens(toks)) == [(0, "sa"), (3, "ok")]
    grams = A.edge_ngrams(A.tokenize_whitespace(_values(spark, ["gene", ""])), 1, 100)
    assert [t for _, t in _terms(grams)] == ["g", "ge", "gen", "gene"]
    assert grams.filter(F.col("id") == "d1").count() == 0


def test_synonyms_shift_positions(spark):
    rules = spark.createDataFrame(
        [(1, "group", ["big", "large"], None), (2, "oneway", ["Zap"], ["stinding", "two words"])],
        "rule_id bigint, kind string, terms array<string>, targets array<string>",
    )
    toks = A.fold_case(A.tokenize_standard(_values(spark, ["large cat", "zap dog run"])))
    out = A.expand_synonyms(toks, rules)
    assert _terms(out, "d0") == [(0, "big"), (0, "large"), (1, "cat")]
    assert _terms(out, "d1") == [(0, "stinding"), (0, "two"), (1, "words"), (2, "dog"), (3, "run")]
    narrow = A.expand_synonyms(toks, rules, expand=False)
    assert _terms(narrow, "d0") == [(0, "big"), (1, "cat")]


def test_word_parts(spark):
    out = A.split_word_parts(_values(spark, ["Wi-Fi PowerShot500 ta's x"]))
    assert _terms(out) == [(0, "Wi"), (0, "WiFi"), (1, "Fi"), (2, "Power"), (2, "PowerShot"), (3, "Shot"), (4, "500"), (5, "ta"), (6, "x")]


def test_shingles_respect_holes(spark):
    out = A.word_shingles(_values(spark, ["one two three a four five six", "1 22 333"]))
    assert _terms(out) == [(0, "one two three"), (4, "four five six")]
    assert out.filter(F.col("id") == "d1").count() == 0


def test_cjk_bigrams(spark):
    out = A.cjk_bigrams(_values(spark, ["東京都 Tokyo 京 カタカナ"]))
    assert [t for _, t in _terms(out)] == ["東京", "京都", "tokyo", "京", "カタ", "タカ", "カナ"]


def test_dedup_tokens(spark):
    df = spark.createDataFrame([("d", "f", 0, 0, "go"), ("d", "f", 0, 0, "go"), ("d", "f", 0, 1, "go")],
                               "id string, field string, value_idx int, pos int, term string")
    assert _terms(A.dedup_tokens(df), "d") == [(0, "go"), (1, "go")]


def test_offset_positions(spark):
    df = spark.createDataFrame([("d", ["red fox", None, "", "blue dog"])], "id string, tags array<string>")
    out = A.offset_positions(df, "tags").orderBy("pos").collect()
    assert [(r["value_idx"], r["pos"], r["term"]) for r in out] == [(0, 0, "red"), (0, 1, "fox"), (2, 202, "blue"), (2, 203, "dog")]
