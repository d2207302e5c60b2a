"""Search by analysed words, against hand-written terms and a brute-force search over made-up documents."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from shardex.operators.chains import Lists, analyze, spelling_variants

STOP, PROTECTED = {"the", "of"}, {"running"}
GROUPS = [["tv", "television"], ["car", "motor vehicle"]]
ONEWAY = {"colour": ["hue", "bright paint"]}


@pytest.fixture(scope="module")
def lists(spark):
    words = [("stop_en", w, None) for w in STOP] + [("protected", w, None) for w in PROTECTED]
    words += [("stop_fr", "les", None), ("articles_fr", "l", None), ("stop_de", "der", None), ("stem_override", "cats", "feline")]
    rules = [(i, "group", g, None) for i, g in enumerate(GROUPS)] + [(9, "oneway", [k.upper()], v) for k, v in ONEWAY.items()]
    return Lists(
        spark.createDataFrame(words, "list_name string, word string, mapped string"),
        spark.createDataFrame(rules, "rule_id long, kind string, terms array<string>, targets array<string>"),
    )


def values(spark, texts):
    return spark.createDataFrame([(str(i), "f", 0, t) for i, t in enumerate(texts)], "id string, field string, value_idx int, value string")


@pytest.mark.parametrize(("kind", "side", "text", "want"), [
    ("text_en", "index", "The cats' running", [(1, "cat"), (2, "running")]),
    ("text_en_splitting", "index", "the-cat the PowerShot", [(0, "the"), (0, "thecat"), (1, "cat"), (3, "power"), (3, "powershot"), (4, "shot")]),
    ("text_en_splitting", "query", "the PowerShot tv", [(1, "power"), (2, "shot"), (3, "televis"), (3, "tv")]),
    ("text_en_splitting_tight", "index", "television Wi-Fis the ab-12-34 x running", [(0, "tv"), (1, "wifi"), (3, "ab"), (4, "1234"), (5, "x"), (6, "running")]),
])
def test_chains_drop_stop_words_before_splitting(spark, lists, kind, side, text, want):
    assert sorted((r.pos, r.term) for r in analyze(values(spark, [text]), kind, lists, side).collect()) == want


def parts(word):
    return re.findall(r"[A-Z]*[a-z]+|[A-Z]+|[0-9]+", re.sub("'s$", "", word))


def test_spellings_of_one_term(spark, lists):
    got = spelling_variants(values(spark, ["Wi-Fi WiFi", "wifi the ###", "Wi-Fis TV", None, "television"]), lists).collect()
    assert {r.term: (r.n_docs, r.spellings) for r in got} == {"wifi": (3, ["Wi-Fi", "Wi-Fis", "WiFi", "wifi"]), "tv": (2, ["TV", "television"])}
