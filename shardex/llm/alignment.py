"""Align the tokens of two tokenizers over a corpus, and count which tokens go together.

Both tokenizers encode the same text: a byte-level one of the ``tokenizers`` library (A) and a
sentencepiece model (B).  Where a token of each ends at the same byte, the text is cut; the tokens
between two cuts form a group, and every A token of a group is linked with every B token of it.

Character offsets of A and the spans of B's result give the cuts of plain text.  Characters of several
bytes can be split between tokens, which neither offsets nor spans show, so there the ends come from the
decoded bytes of the tokens.  Text between two words is aligned once for each task that meets it.
"""

from __future__ import annotations

import functools
import itertools
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardex.llm.trie_bpe import token_bytes
from shardex.session import work_path

ROWS_AT_ONCE = 256
# Pieces of up to this many characters are remembered between batches, at most so many of them.
REMEMBERED_LENGTH, REMEMBERED_PIECES = 48, 400_000
# At most so many of the commonest links are sent to every task.
COMMON_LINKS = 250_000

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<long>"


class Aligner:
    """Aligns texts; ``a`` is the JSON definition of A, ``b`` the serialized model of B."""

    def __init__(self, a: str, b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(a), SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True
        special = {i for i, t in self.a.get_added_tokens_decoder().items() if t.special}
        self.a_bytes = {i: w.encode() if i in special else token_bytes(w) for w, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(w[3:5], 16)]) if self.b.is_byte(i) else w.replace("▁", " ").encode() for i, w in enumerate(pieces)]
        self.a_size, self.b_size = (np.array([len(w[i]) for i in range(len(w))]) for w in (self.a_bytes, self.b_bytes))
        self.spelled = [f"{i}{mark}" for i in range(max(len(self.a_size), len(self.b_size))) for mark in ",|;"]
        # A space between two words parts them for B unless some piece holds a space after a letter.
        self.parted = not any("▁" in w.lstrip("▁") for w in pieces)
        self.known: dict[str, tuple | None] = {}

    def pieces(self, text: str) -> list[str]:
        """``text`` after a leading space, cut before each single space that stands between two words."""
        if not self.parted:
            return [" " + text]
        if re.search(r"\s\s|^\s|\s$", text):
            return re.split(r"(?<=\S)(?= \S)", " " + text)
        return [" " + words for words in text.split(" ")]

    def align(self, piece: str, encoded, spans) -> tuple | None:
        """Counts, groups and links of one piece, which starts with a space; None if bytes differ."""
        a, raw, found = encoded.ids, piece.encode(), [(s.id, s.end + 1) for s in spans]
        b = [i for i, _ in found]
        if b"".join([self.a_bytes[i] for i in a]) != raw or b"".join([self.b_bytes[i] for i in b]) != raw:
            return None
        if len(raw) == len(piece) and len(piece.split()) == 1:
            a_ends, b_ends = [end for _, end in encoded.offsets], [end for _, end in found]
        else:
            a_ends = list(itertools.accumulate([len(self.a_bytes[i]) for i in a]))
            b_ends = list(itertools.accumulate([len(self.b_bytes[i]) for i in b]))
        groups, links, i, j, next_b = [], array("q"), 0, 0, dict(zip(b_ends, range(1, len(b) + 1), strict=True))
        for i_end, cut in enumerate(a_ends, 1):
            if not (j_end := next_b.get(cut)):
                continue
            if i_end - i == j_end - j == 1:
                groups.append(f"{a[i]}|{b[j]}")
                links.append(a[i] << 32 | b[j])
                links.append(1)
            else:
                of_a, of_b = a[i:i_end], b[j:j_end]
                groups.append(f"{','.join(map(str, of_a))}|{','.join(map(str, of_b))}")
                if len(of_a) * len(of_b) < 64:
                    links.extend([n for x in of_a for y in of_b for n in (x << 32 | y, 1)])
                else:
                    in_b = Counter(of_b).items()
                    links.extend([k for x, n in Counter(of_a).items() for y, m in in_b for k in (x << 32 | y, n * m)])
            i, j = i_end, j_end
        return len(a), len(b), len(groups), sum(links[1::2]), ";".join(groups), links.tobytes()

    def align_words(self, pieces: list[str]) -> Iterator[tuple | None]:
        """The same for many pieces that start and end with a word, aligned as one text.

        Both tokenizers part such pieces, so every piece ends a group.  Where that or the bytes don't
        hold, or a group is very large, the pieces are aligned one by one.
        """
        text = "".join(pieces)
        encoded, spans, raw = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="proto").pieces, text.encode()
        found = [(s.id, s.end + 1) for s in spans]
        a, (b, b_ends) = np.array(encoded.ids), np.array(found, np.int64).reshape(-1, 2).T
        ends = np.cumsum([len(p.encode()) for p in pieces])
        if len(raw) == len(text):
            a_ends = np.array([end for _, end in encoded.offsets])
        else:
            a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        cuts = a_ends[np.append(b_ends, -1)[np.searchsorted(b_ends, a_ends)] == a_ends]
        a_stop, b_stop = np.searchsorted(a_ends, cuts) + 1, np.searchsorted(b_ends, cuts) + 1
        of_a, of_b = np.diff(a_stop, prepend=0), np.diff(b_stop, prepend=0)
        g_stop = np.searchsorted(cuts, ends) + 1
        same = all(b"".join([w[i] for i in ids.tolist()]) == raw for w, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        if not same or g_stop[-1] > len(cuts) or (cuts[g_stop - 1] != ends).any() or (of_a * of_b).max() > 4096:
            for piece in pieces:
                yield self.align(piece, self.a.encode(piece, add_special_tokens=False), self.b.encode(piece[1:], return_type="proto").pieces)
            return
        # All pairs of a group, numbered through, give its links.
        per_group = of_a * of_b
        group, l_stop = np.repeat(np.arange(len(cuts)), per_group), np.cumsum(per_group)
        at = np.arange(len(group)) - (l_stop - per_group)[group]
        links = np.ones((len(group), 2), np.int64)
        links[:, 0] = a[(a_stop - of_a)[group] + at // of_b[group]] << 32 | b[(b_stop - of_b)[group] + at % of_b[group]]
        # A tokens of a group, then its B tokens, each with the mark that follows it.
        words = np.empty(len(a) + len(b), np.int64)
        words[np.arange(len(a)) + np.repeat(b_stop - of_b, of_a)] = a * 3
        words[np.arange(len(b)) + np.repeat(a_stop, of_b)] = b * 3
        words[a_stop + b_stop - of_b - 1] += 1
        words[a_stop + b_stop - 1] += 2
        spelled = list(map(self.spelled.__getitem__, words.tolist()))
        stops = np.stack([a_stop[g_stop - 1], b_stop[g_stop - 1], g_stop, l_stop[g_stop - 1]], axis=1)
        counts = np.diff(stops, axis=0, prepend=0)
        w = l = 0
        for (n_a, n_b, n_groups, n_links) in counts.tolist():
            yield n_a, n_b, n_groups, n_links, "".join(spelled[w : w + n_a + n_b])[:-1], links[l : l + n_links].tobytes()
            w, l = w + n_a + n_b, l + n_links

    def align_texts(self, texts: list[str]) -> Iterator[tuple]:
        """One tuple per text, as in ``ALIGNED``."""
        cut = [self.pieces(t) if t else [] for t in texts]
        new = set().union(*cut)
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {p: self.known[p] for p in new if p in self.known}
        new.difference_update(self.known)
        words = {p for p in new if self.parted and p[1:2].strip() and p[-1].strip() and "▁" not in p}
        plain = [p for p in words if p.isascii()]
        for alike in (plain, list(words.difference(plain))):
            if alike:
                self.known.update(zip(alike, self.align_words(alike), strict=True))
        for p in new - words:
            self.known[p] = self.align(p, self.a.encode(p, add_special_tokens=False), self.b.encode(p[1:], return_type="proto").pieces)
        for pieces in cut:
            found = [self.known[p] for p in pieces]
            if not found or None in found:
                yield 0, 0, 0, 0, "", [], []
                continue
            n_a, n_b, n_groups, n_links, groups, links = zip(*found)
            pairs = np.frombuffer(b"".join(links), np.int64).reshape(-1, 2)
            pairs = pairs[np.argsort(pairs[:, 0])]
            first = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1))
            yield sum(n_a), sum(n_b), sum(n_groups), sum(n_links), ";".join(groups), pairs[first, 0], np.add.reduceat(pairs[:, 1], first)
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del self.known[piece]


@functools.lru_cache(maxsize=1)
def aligner(a: str, b: bytes) -> Aligner:
    """One aligner for all tasks that a worker process runs."""
    return Aligner(a, b)


def align_texts(docs: DataFrame, a: str, b: bytes, keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The tokens of two tokenizers over every whole text, grouped between common ends.

    Returns the keys; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, ids in order as in
    ``a1,a2|b1;a3|b2,b3``; and the distinct ``links`` (A's id times 2**32 plus B's) with how many
    ``times`` each occurs.  Null and empty texts, and texts that either tokenizer changes, have no
    tokens.  Other columns are neither read nor returned.
    """
    rows = docs.select(*keys, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    made = T.StructType.fromDDL(ALIGNED)
    kinds = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = aligner(a, b)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                columns = zip(*work.align_texts(batch.column(len(keys)).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, columns, kinds)], [*keys, *made.names])

    return rows.mapInArrow(run, T.StructType(rows.schema.fields[:-1] + made.fields))


def with_link_counts(aligned: DataFrame, common: int = COMMON_LINKS) -> DataFrame:
    """Add what the whole corpus says about each row's links, in place of ``links`` and ``times``.

    A link's count is the number of rows that hold it.  ``count_sum`` adds up the counts of a row's
    links, ``n_best`` says how many of them have the highest count of their A token (ties included).

    The commonest links, at most ``common`` of them, go to every task; the others, none of which is
    frequent, meet their counts in a shuffle.
    """
    spark = aligned.sparkSession
    base = work_path(spark, "alignment")
    aligned.select(F.struct(*[c for c in aligned.columns if c not in ("links", "times")]).alias("row"), "links", "times").withColumn(
        "_row", F.monotonically_increasing_id()
    ).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")).write.parquet(f"{base}/counts")
    counts = spark.read.parquet(f"{base}/counts").withColumn("a", F.shiftright("link", 32))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "a").select("link", "n", (F.col("n") == F.col("highest")).cast("int").alias("best"))

    steps = [2**k for k in range(63)]
    at_least = counts.agg(*[F.count_if(F.col("n") >= s) for s in steps]).first()
    limit = next(s for s, n in zip(steps, at_least, strict=True) if n <= common)
    links = rows.select("_row", F.inline(F.arrays_zip(F.col("links").alias("link"), "times")))
    met = links.join(F.broadcast(counts.filter(F.col("n") >= limit)), "link", "left" if limit > 1 else "inner")
    if limit > 1:
        rare = met.filter(F.col("n").isNull()).select("link", "_row", "times").join(counts.filter(F.col("n") < limit), "link")
        met = met.filter(F.col("n").isNotNull()).unionByName(rare)
    sums = met.groupBy("_row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return rows.select("_row", "row").join(sums, "_row", "left").select(
        "row.*", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum")
    )
