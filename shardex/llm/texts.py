"""Shared steps of the text operators: run a function over whole texts, draw labelled rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARROW_TYPES = {
    "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()), "array<string>": pa.list_(pa.string()),
}
ROWS_AT_ONCE = 512

TextWork = Callable[[list[bytes]], Sequence[Sequence]]


def map_texts(docs: DataFrame, keys: list[str], text: str, start: Callable[[], TextWork], result: dict[str, str]) -> DataFrame:
    """Add computed columns to the key columns of ``docs``, one row per row.

    ``start()`` runs once in each task and returns a function from a list of whole texts, as
    UTF-8, to one list per result column.  A null text arrives as an empty one.  Only the keys
    and the text are read, so other columns of any name do no harm.
    """
    rows = docs.select(*keys, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    made = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in result.items()))
    schema = T.StructType([rows.schema[k] for k in keys] + made.fields)
    names, kinds = [*keys, *result], [ARROW_TYPES[kind] for kind in result.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                columns = work(part.column(len(keys)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(keys))] + [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names
                )

    return rows.mapInArrow(run, schema)


def held_out(doc_id: str) -> Column:
    """One document in five, by the checksum of its id; a missing id counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def class_counts(labels: DataFrame, label: str, doc_id: str) -> tuple[int, int]:
    """How many documents that are not held out have label 0, and how many label 1."""
    known = labels.filter(~held_out(doc_id) & F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("label")).count()
    counts = {r["label"]: r["count"] for r in known.collect()}
    return counts.get(0, 0), counts.get(1, 0)


def log_odds(labels: DataFrame, label: str, doc_id: str) -> float:
    """Natural logarithm of label 1 against label 0 among all documents that are not held out."""
    zeros, ones = class_counts(labels, label, doc_id)
    return math.log((ones + 0.5) / (zeros + 0.5))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, doc_id: str, text: str, per_class: int) -> DataFrame:
    """Texts with a 0/1 label to learn from: at most ``per_class`` labelled ids of each class.

    Held-out documents never take part.  The choice follows a hash of the id, so it is the same
    on every run; the chosen ids are few by construction and are broadcast to the texts.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label")).filter(
        ~held_out("_id") & F.col("label").isin(0, 1)
    )
    few = [known.filter(F.col("label") == c).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for c in (0, 1)]
    chosen = few[0].unionByName(few[1]).dropDuplicates(["_id"])
    return docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), "_id")
