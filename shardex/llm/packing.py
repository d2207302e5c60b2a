"""Pack documents into token sequences of fixed capacity, with a proof of how few suffice.

Every document becomes token ids plus an end id; only documents longer than a sequence are cut.
The pieces are spread over groups by row, and each group packs its pieces best-fit decreasing.
Lower bounds from dual-feasible functions certify a group whose number of sequences cannot be
beaten.  Groups with a gap give up the sequences that are not full, exchange those pieces among
each other and pack them again, as long as that saves sequences.
"""

from __future__ import annotations

import functools
import itertools
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardex.llm.texts import TextWork, map_texts
from shardex.session import ensure_checkpoint_dir

PIECES_PER_GROUP = 50_000


class WordIds(dict):
    """Token ids of text, as little-endian 32-bit numbers, remembered by word.

    Where the tokenizer drops white space and case and parts words from punctuation, the ids of a text
    are those of its words in order.  Other tokenizers encode whole texts.  The memory is emptied when
    it holds ``limit`` words.
    """

    def __init__(self, tokenizer: str, limit: int = 700_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer), limit
        self.model = self.tokenizer.model
        whole, parts = (self.tokenizer.encode_batch(t, add_special_tokens=False) for t in (["Some words,\nAPART."], ["some", "words", ",", "apart", "."]))
        self.by_word = whole[0].ids == [i for p in parts for i in p.ids]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        body, end = (word[:-1], word[-1]) if word[-1:] in (".", ",") else (word, "")
        if end and body.isalpha():
            ids = self[body] + self[end]
        elif word.isascii() and word.isalpha():
            lower = word.lower()
            ids = self[lower] if lower != word else _packed([t.id for t in self.model.tokenize(word)])
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= 48:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if not self.by_word:
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """One memory of words for all tasks that a worker process runs."""
    return WordIds(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, keys: list[str], text: str = "text", end_id: int = 0) -> DataFrame:
    """One row per piece of each document: its place among the document's ids, length and checksum."""
    end = _packed([end_id])

    def start() -> TextWork:
        ids = word_ids(tokenizer)

        def cut(texts: list[bytes]):
            lengths, sums = [], []
            for t in texts:
                own = memoryview(ids.of(t.decode("utf-8", "replace")) + end)
                pieces = [own[i : i + 4 * capacity] for i in range(0, len(own), 4 * capacity)]
                lengths.append([len(p) // 4 for p in pieces])
                sums.append([zlib.crc32(p) for p in pieces])
            return lengths, sums

        return cut

    cut = map_texts(docs, keys, text, start, {"_lengths": "array<long>", "_sums": "array<long>"})
    return cut.select(*keys, F.posexplode(F.arrays_zip("_lengths", "_sums")).alias("piece", "_p")).select(
        *keys, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        F.col("_p._lengths").alias("length"), F.col("_p._sums").alias("ids_crc32"),
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of every piece, and the number of sequences.

    Sequences are kept by free space; a bit set of the free spaces in use finds the tightest fit.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: dict[int, list[int]] = {}
    used, n = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = used >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            here = by_space[space]
            s = here.pop()
            if not here:
                used ^= 1 << space
        else:
            space, s, n = capacity, n, n + 1
        sequence[i], offset[i] = s, capacity - space
        left = space - size
        if left:
            by_space.setdefault(left, []).append(s)
            used |= 1 << left
    return sequence, offset, n


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """The largest lower bound on the number of sequences that two families of dual-feasible functions give.

    Such a function maps lengths so that whatever fits in one sequence sums to at most 1; the
    sum over all pieces is then a bound.  One family rounds lengths beyond a margin up to a whole
    sequence and drops those below it; the other rounds multiples of the length down to whole steps.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    pieces, total = np.r_[0, np.cumsum(count)], np.r_[0, np.cumsum(count * size)]
    margin = np.arange(0, capacity // 2 + 1)
    whole = pieces[-1] - pieces[capacity - margin + 1]
    between = total[capacity - margin + 1] - total[margin]
    best = int((whole + -(-between // capacity)).max())
    for k in range(1, 101):
        steps = (k + 1) * size
        value = np.where(steps % capacity == 0, k * size, steps // capacity * capacity)
        best = max(best, -(-int((count * value).sum()) // (k * capacity)))
    return best


def _pack_groups(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Pack each group on its own; ``_gap`` is how far its sequences lie above the bound."""
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_group", "_gap", "_full", "_first")]
    dealt = pieces.select(*names, F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(groups)).alias("_group"))
    added = T.StructType.fromDDL("sequence_id long, offset long, _gap long, _full boolean, _first boolean")

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_row")
        lengths = rows.column("length").to_numpy()
        sequence, offset, n = best_fit_decreasing(lengths, capacity)
        gap = n - sequences_needed(lengths, capacity)
        base = (turn << 48) + (rows.column("_group")[0].as_py() << 20)
        full = np.bincount(sequence, lengths, n)[sequence] == capacity
        for name, values in (("sequence_id", base + sequence), ("offset", offset), ("_gap", np.full(len(lengths), gap)), ("_full", full), ("_first", offset == 0)):
            rows = rows.append_column(name, pa.array(values))
        return rows

    return dealt.groupBy("_group").applyInArrow(pack, T.StructType(dealt.schema.fields + added.fields))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the JSON definition itself, so no task needs the file.  Returns the keys,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    A null or empty text is one piece that holds the end id alone.  Repeated rows and repeated
    or missing keys are packed row by row.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys_ = list(keys)
    pieces = token_pieces(docs, tokenizer, capacity, keys_, text).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1
    packed = _pack_groups(pieces, groups, 0, capacity).checkpoint()
    done = []
    for turn in itertools.count(1):
        loose = packed.filter((F.col("_gap") > 0) & ~F.col("_full"))
        n, before, parties = loose.agg(F.count("*"), F.count_if("_first"), F.count_distinct("_group")).first()
        if parties < 2:
            break
        again = _pack_groups(loose, -(-n // PIECES_PER_GROUP), turn, capacity).checkpoint()
        if again.filter("_first").count() >= before:
            break
        done.append(packed.filter((F.col("_gap") <= 0) | F.col("_full")))
        packed = again
    result = functools.reduce(DataFrame.unionByName, done, packed)
    return result.select(*keys_, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
