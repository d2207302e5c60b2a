"""Chains of languages with their own articles, letter forms or stem lists, against hand-written tokens."""

from __future__ import annotations

from shardex.operators.chains import Lists, analyze

# Short lists made up for these tests.
WORDS = [
    ("articles_it", "l", None), ("articles_it", "dell", None), ("stop_it", "il", None),
    ("articles_ca", "d", None), ("stop_ca", "el", None),
    ("articles_ga", "b", None), ("hyphenations_ga", "t", None), ("stop_ga", "an", None),
    ("stop_nl", "de", None), ("stem_override_nl", "kinderen", "kind"), ("stem_override_nl", "fietsen", "fiets"),
    ("stop_ar", "في", None), ("stop_fa", "و", None), ("stop_hi", "का", None),
]
TEXTS = {
    "it": ("Il gatto dell’amico, L'arte", [(1, "gatto"), (2, "amico"), (3, "arte")]),
    "ca": ("el vi d'Olot", [(1, "vi"), (2, "olot")]),
    "ga": ("an tAthair b'fhearr nÉirinn t", [(1, "t-athair"), (2, "fhearr"), (3, "n-éirinn")]),
    "nl": ("De kinderen Fietsen snel", [(1, "kind"), (2, "fiets"), (3, "snel")]),
    "ar": ("مدرسة في أحمـد إلى كَتَبَ", [(0, "مدرسه"), (2, "احمد"), (3, "الي"), (4, "كتب")]),
    "fa": ("کتاب و می‌روم", [(0, "كتاب"), (2, "مي"), (3, "روم")]),
    "hi": ("हिन्दी किताब ज़मीन", [(0, "हिंदि"), (1, "किताब"), (2, "जमिन")]),
}


def test_tokens_of_each_language(spark):
    lists = Lists(
        spark.createDataFrame(WORDS, "list_name string, word string, mapped string"),
        spark.createDataFrame([], "rule_id long, kind string, terms array<string>, targets array<string>"),
    )
    found = None
    for lang, (text, _) in TEXTS.items():
        values = spark.createDataFrame([(lang, "f", 0, text), (lang, "f", 1, None), (lang, "f", 2, "")], "id string, field string, value_idx int, value string")
        tokens = analyze(values, f"text_{lang}", lists).select("id", "pos", "term")
        found = tokens if found is None else found.unionByName(tokens)
    got = found.collect()
    assert {lang: sorted((r.pos, r.term) for r in got if r.id == lang) for lang in TEXTS} == {lang: want for lang, (_, want) in TEXTS.items()}
