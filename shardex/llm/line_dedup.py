"""Drop lines that many documents share, everywhere but in one document.

Each long line becomes a 128-bit hash with its document and position.  The hashes are range
partitioned and sorted by hash, then document from the largest id down, then position, so one
pass over a task meets a line's keeper first and streams the rest as dropped.  A very common
line spreads over several tasks; what such a task can't know alone is settled from a summary of
at most two lines a task.  The result is one compressed bitmap per changed document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardex.llm.texts import TextWork, map_texts
from shardex.session import ensure_checkpoint_dir

CHUNK = 8192


def line_key(line: bytes) -> bytes:
    """White space at both ends removed, A-Z lower-cased."""
    return line.strip().lower()


def _line_rows(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """One row per line of at least ``min_chars`` characters."""

    def start() -> TextWork:
        def hashed(texts: list[bytes]):
            counts, places, highs, lows = [], [], [], []
            for t in texts:
                lines = t.split(b"\n")
                place, high, low = [], [], []
                for i, line in enumerate(lines):
                    if len(line) < min_chars:
                        continue
                    key = line_key(line)
                    if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars):
                        h = xxhash.xxh3_128_intdigest(key)
                        place.append(i)
                        high.append((h >> 64) - (1 << 63))
                        low.append((h & (1 << 64) - 1) - (1 << 63))
                counts.append(len(lines))
                places.append(place)
                highs.append(high)
                lows.append(low)
            return counts, places, highs, lows

        return hashed

    rows = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    kinds = {"n_lines": "long", "_at": "array<long>", "_high": "array<long>", "_low": "array<long>"}
    lists = map_texts(rows, ["doc", "version"], "text", start, kinds)
    return lists.select("doc", "version", "n_lines", F.explode(F.arrays_zip("_at", "_high", "_low")).alias("l")).select(
        "doc", "version", "n_lines", F.col("l._at").alias("at"), F.col("l._high").alias("high"), F.col("l._low").alias("low")
    )


def _first_occurrences(min_docs: int):
    """Stream the sorted lines of one task: emit dropped lines, and those of its first and last hash that stay open."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        hash_, docs, last, held, edge = None, 0, None, [], True

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) if out else [()] * 7
            out.clear()
            names = ("doc", "version", "n_lines", "at", "high", "low", "docs")
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        def settle() -> None:
            out.extend((*row, *hash_, 0 if i else docs) for i, row in enumerate(held))

        for batch in batches:
            for doc, version, n_lines, at, high, low in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (high, low) != hash_:
                    if hash_ is not None:
                        if edge:
                            settle()
                        edge = False
                    else:
                        edge = True
                    hash_, docs, held = (high, low), 0, []
                if not docs or doc != last:
                    docs, last = docs + 1, doc
                    if docs == min_docs:
                        keeper = held[0][0] if held else doc
                        out.extend((*row, None, None, None) for row in held if row[0] != keeper)
                        held = [row for row in held if row[0] == keeper]
                if docs < min_docs or docs == 1:
                    held.append((doc, version, n_lines, at))
                else:
                    out.append((doc, version, n_lines, at, None, None, None))
                if len(out) >= CHUNK:
                    yield flush()
        if hash_ is not None:
            settle()
        yield flush()

    return scan


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines each changed document keeps.

    A line counts by its text without white space at the ends, in lower case.  Where at least
    ``min_docs`` documents hold a line of ``min_chars`` characters or more, only the document with
    the largest id keeps it (every time it stands there).

    Returns ``doc``, ``version`` (hash of the text, which tells apart rows that share an id),
    ``keep`` (zlib-compressed bits, first line in the highest bit) and ``n_dropped``; documents
    that lose nothing have no row.  Rows that share an id are one document; a missing id sorts
    below all others.  ``doc_id`` must be an integer.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _line_rows(docs.withColumn(doc_id, F.col(doc_id).cast("long")), doc_id, text, min_chars).checkpoint()
    order = [F.col("high"), F.col("low"), F.col("doc").desc_nulls_last()]
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order, "at")
    found = ranged.mapInArrow(_first_occurrences(min_docs), "doc long, version long, n_lines long, at long, high long, low long, docs long").checkpoint()
    unsettled = found.filter(F.col("high").isNotNull())
    shared = unsettled.groupBy("high", "low").agg(F.sum("docs").alias("all_docs"), F.max("doc").alias("keeper")).filter(F.col("all_docs") >= min_docs)
    # At most two hashes of each task are unsettled.
    settled = unsettled.join(F.broadcast(shared), ["high", "low"]).filter(~F.col("doc").eqNullSafe(F.col("keeper")))
    place = ["doc", "version", "n_lines", "at"]
    dropped = found.filter(F.col("high").isNull()).select(*place).unionByName(settled.select(*place))
    lists = dropped.groupBy("doc", "version", "n_lines").agg(F.collect_set("at").alias("at"))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep, n = [], []
            for n_lines, at in zip(b.column("n_lines").to_pylist(), b.column("at").to_pylist(), strict=True):
                mask = np.ones(n_lines, bool)
                mask[at] = False
                keep.append(zlib.compress(np.packbits(mask).tobytes()))
                n.append(len(at))
            yield pa.RecordBatch.from_arrays([b.column("doc"), b.column("version"), pa.array(keep, pa.binary()), pa.array(n, pa.int64())], ["doc", "version", "keep", "n_dropped"])

    return lists.mapInArrow(bits, "doc long, version long, keep binary, n_dropped long")


def kept_lines(text: bytes, keep: bytes | None) -> tuple[int, bytes]:
    """Number of lines of a text, and the text with only the lines its bitmap keeps."""
    lines = text.split(b"\n")
    if keep is None:
        return len(lines), text
    mask = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return len(lines), b"\n".join(line for line, k in zip(lines, mask.tolist(), strict=True) if k)


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs``, with ``_keep`` and ``_n_dropped`` of each row's bitmap (null: every line stays)."""
    b = bitmaps.toDF("_doc", "_version", "_keep", "_n_dropped")
    match = F.col(doc_id).cast("long").eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_version"))
    return docs.join(b, match, "left").drop("_doc", "_version")


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with the lines of :func:`keep_bitmaps` applied to the text; all columns stay, whatever their names."""
    bitmaps = keep_bitmaps(docs, doc_id, text, min_chars, min_docs)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("hash"), F.struct(*docs.columns).alias("row"))

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, keeps: pd.Series) -> pd.Series:
        pairs = zip(texts, keeps, strict=True)
        return pd.Series([t if k is None else kept_lines(t.encode(), k)[1].decode() for t, k in pairs], dtype=object)

    marked = rows.join(bitmaps, F.col("id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("version")), "left")
    left = marked.select("row", shortened(F.col("row")[text], F.col("keep")).alias("left"))
    return left.select(*[F.col("left").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
