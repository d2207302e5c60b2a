"""Find licence notices in texts by the relative position of their rarest words.

A small index knows, for every notice, where its rarest words stand.  When a text holds one, the
notice is laid over the text at that place, and the words that agree there, or in the same order a
few words off, are weighed by how rare they are among all notices.  So a word put in or left out
costs no more than itself.  A notice counts when enough of it agrees and its key phrase stands
inside; a plain phrase counts only when all its words agree in place.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardex.llm.texts import TextWork, map_texts

#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Notice:
    label: str
    words: str
    key_phrase: str
    least: float = 0.8  # share of the notice, weighed by rarity, that must agree


#: Opening sentences of common licence notices, lower-cased and without punctuation.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge to any person"),
    Notice("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4", 1.0),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa", 1.0),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", 1.0),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd", 1.0),
)
ANCHORS = 4
SLACK = 3  # how many words off its place a word of a notice may stand

_BLANKS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case."""
    return text.lower().translate(_BLANKS).split()


class NoticeIndex:
    """Where the rarest words of each notice stand, and how rare every word is among the notices."""

    def __init__(self, phrases: dict[str, str], notices: Iterable[Notice]):
        entries = [(label, phrase, phrase, 1.0, True) for phrase, label in phrases.items()]
        entries += [(n.label, n.words, n.key_phrase, n.least, False) for n in notices]
        self.entries = [(label, words_of(w.encode()), words_of(k.encode()), least, plain) for label, w, k, least, plain in entries]
        holds = Counter(w for _, words, *_ in self.entries for w in set(words))
        self.rarity = {w: math.log(1 + len(self.entries) / n) for w, n in holds.items()}
        self.places: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, words, *_) in enumerate(self.entries):
            rarest = sorted(set(words), key=lambda w: (-self.rarity[w], w))[:ANCHORS]
            for place, word in enumerate(words):
                if word in rarest:
                    self.places[word].append((i, place))

    def _lay(self, notice: list[bytes], words: list[bytes], start: int, slack: int) -> tuple[float, int, int]:
        """Weight of the notice's words found in order, at most ``slack`` off their places, and the shifts of the first and last."""
        lo = max(start - slack, 0)
        near = words[lo : start + len(notice) + slack]
        row = [(0.0, start, start)] * (len(near) + 1)
        for place, word in enumerate(notice):
            above, row = row, row[:1]
            for j, w in enumerate(near):
                best = max(above[j + 1], row[j], key=lambda r: r[0])
                shift = lo + j - place
                if w == word and abs(shift - start) <= slack and above[j][0] + self.rarity[word] > best[0]:
                    best = (above[j][0] + self.rarity[word], above[j][1] if above[j][0] else shift, shift)
                row.append(best)
        return row[-1]

    def find(self, words: list[bytes]) -> list[tuple[int, int, str, float, int]]:
        """Start, length, label, agreement (0 to 1) and whether it is a plain phrase, for every notice found."""
        places = self.places
        at = {(i, p - place) for p, w in enumerate(words) if w in places for i, place in places[w]}
        found = []
        for i, start in at:
            label, notice, key, least, plain = self.entries[i]
            slack = SLACK if least < 1 else 0
            near, whole = set(words[max(start - slack, 0) : start + len(notice) + slack]), sum(self.rarity[n] for n in notice)
            if sum(self.rarity[n] for n in notice if n in near) < (least - 1e-9) * whole:
                continue
            agree, first, last = self._lay(notice, words, start, slack)
            lo, hi = max(first, 0), min(last + len(notice), len(words))
            if agree >= (least - 1e-9) * whole and any(words[j : j + len(key)] == key for j in range(lo, hi - len(key) + 1)):
                found.append((-min(agree / whole, 1.0), abs(last - first), lo, hi, i))
        # Rare words before and after a gap lead to the same notice; the place where most agrees stands for it.
        # Kept places of one notice don't overlap, so only the neighbours in text order can.
        kept: dict[int, list[tuple[int, int, float]]] = defaultdict(list)
        for share, _, lo, hi, i in sorted(found):
            before = bisect.bisect_left(kept[i], (lo,))
            if all(hi <= a or b <= lo for a, b, _ in kept[i][max(before - 1, 0) : before + 1]):
                kept[i].insert(before, (lo, hi, -share))
        return sorted((lo, hi - lo, self.entries[i][0], share, int(self.entries[i][4])) for i, places in kept.items() for lo, hi, share in places)


def scan_licenses(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES, notices: Iterable[Notice] = NOTICES
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found``, one row per row.

    ``found`` lists every place of a phrase or notice in text order: ``start`` and ``length`` in
    words, ``label``, ``agreement`` (0 to 1) and ``phrase`` (1 for a plain phrase, 0 for a notice).
    Null and empty texts have no words and an empty list.
    """
    notices = tuple(notices)

    def start() -> TextWork:
        index = NoticeIndex(phrases, notices)

        def scan(texts: list[bytes]):
            columns: tuple[list, ...] = ([], [], [], [], [], [])
            for t in texts:
                words = words_of(t)
                places = index.find(words)
                columns[0].append(len(words))
                for k in range(5):
                    columns[k + 1].append([p[k] for p in places])
            return columns

        return scan

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    parts = {"start": "array<long>", "length": "array<long>", "label": "array<string>", "agreement": "array<double>", "phrase": "array<long>"}
    return map_texts(rows, ["doc_id"], "text", start, {"n_words": "long"} | parts).select("doc_id", "n_words", F.arrays_zip(*parts).alias("found"))
