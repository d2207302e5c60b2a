"""Mix sources to target weights by entropy balancing.

Each source has a target number of words.  Among all rates that meet it, entropy balancing takes
those closest to one copy of each document: ``exp(multiplier * size)``, at most ``max_copies``.  The
multiplier of each source solves a convex dual problem by Newton steps whose sums Spark takes over
the whole size distribution.  Rates are then rounded to whole copies so that the error of one
document is made good by the next, smaller one.

All sums are exact integers and no step depends on the order of rows, so reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardex.session import ensure_checkpoint_dir

DOCS_PER_GROUP = 5_000
UNIT = 1 << 20  # sums of rates are taken in this fraction of a word
TURNS = 60


def capped_shares(sizes: Sequence[int], weights: Sequence[float], times: float) -> list[float]:
    """Share the total of ``sizes`` by weight; what lies above ``times`` a size is shared again among the rest."""
    target, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        over = sorted(i for i in free if unit * weights[i] > times * sizes[i])
        for i in over or sorted(free):
            target[i] = float(times * sizes[i]) if over else unit * weights[i]
        if not over:
            break
        left -= sum(target[i] for i in over)
        free -= set(over)
    return target


def _multipliers(spread: DataFrame, sources: list[Row], targets: list[float], max_copies: int) -> list[tuple[int, float, float]]:
    """Source number, multiplier and size unit, by safeguarded Newton steps on all sources at once.

    ``spread`` has the number of documents of each source and size.
    """
    spark = spread.sparkSession
    unit = [max(1.0, s.total / max(1, s.n)) for s in sources]
    at, low, high = [0.0] * len(sources), [-1.0] * len(sources), [1.0] * len(sources)
    open_ = {i for i, s in enumerate(sources) if 0 < targets[i] < max_copies * s.total * (1 - 1e-9)}
    for i, s in enumerate(sources):
        if i not in open_:
            at[i] = math.inf if targets[i] > 0 else -math.inf
    bounded = [[False, False] for _ in sources]
    for _ in range(TURNS):
        if not open_:
            break
        now = F.broadcast(spark.createDataFrame([(i, at[i], unit[i]) for i in sorted(open_)], "source_no int, at double, unit double"))
        rate = F.exp(F.least(F.col("at") * F.col("size") / F.col("unit"), F.lit(50.0)))
        words = F.col("docs") * F.col("size") * F.least(rate, F.lit(float(max_copies)))
        slope = F.when(rate < max_copies, words * F.col("size") / F.col("unit")).otherwise(0.0)
        exact = [F.sum(F.round(c * UNIT).cast("decimal(38,0)")).alias(n) for c, n in ((words, "words"), (slope, "slope"))]
        for r in spread.join(now, "source_no").groupBy("source_no").agg(*exact).collect():
            i, off, slope_ = r.source_no, float(r.words) / UNIT - targets[r.source_no], float(r.slope) / UNIT
            if abs(off) <= max(0.5, 1e-9 * targets[i]):
                open_.discard(i)
                continue
            side = off > 0
            bounded[i][side] = True
            (high if side else low)[i] = at[i]
            step = at[i] - off / slope_ if slope_ > 0 else math.inf if off < 0 else -math.inf
            if all(bounded[i]):
                at[i] = step if low[i] < step < high[i] else (low[i] + high[i]) / 2
            else:
                reach = max(1.0, 2 * abs(at[i]))
                at[i] = min(max(step, at[i] - reach), at[i] + reach)
    return [(i, at[i], unit[i]) for i in range(len(sources))]


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3, doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """How often the mix takes each document.

    Sources in code-point order, a missing one last, take the ``weights`` in turn.  Together they
    get as many words as the table has; no source gets more than ``max_copies`` times its own.
    The driver holds a few numbers for each source.

    Returns ``doc_id``, ``version`` (hash of the text), ``source``, ``size`` in words, ``source_size``,
    ``target``, ``copies`` and ``equal_rows``.  Rows that repeat id, text and source are one unit
    with ``equal_rows`` over 1, and all of them get the same copies.  Documents without words
    get the copies of the shortest ones.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    units = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), F.col(source).alias("source"), size.alias("size")).groupBy(
        "doc_id", "version", "source", "size"
    ).agg(F.count("*").alias("equal_rows")).checkpoint()
    by_source = units.groupBy("source").agg(F.sum(F.col("size") * F.col("equal_rows")).alias("total"), F.sum("equal_rows").alias("n"))
    sources = sorted(by_source.collect(), key=lambda r: (r.source is None, r.source or ""))
    if not sources:
        empty = "source_size long, target double, copies int"
        return units.join(spark.createDataFrame([], empty)).select("doc_id", "version", "source", "size", "source_size", "target", "copies", "equal_rows")
    targets = capped_shares([s.total for s in sources], [weights[i % len(weights)] for i in range(len(sources))], max_copies)
    numbers = spark.createDataFrame([(s.source, i, s.total, targets[i], s.n) for i, s in enumerate(sources)], "name string, source_no int, source_size long, target double, n long")
    placed = units.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    spread = placed.groupBy("source_no", "size").agg(F.sum("equal_rows").alias("docs")).checkpoint()
    solved = spark.createDataFrame(_multipliers(spread, sources, targets, max_copies), "source_no int, at double, unit double")
    rate = F.least(F.exp(F.least(F.col("at") * F.greatest(F.col("size"), F.lit(1)) / F.col("unit"), F.lit(50.0))), F.lit(float(max_copies)))
    groups = F.ceil(F.col("n") / DOCS_PER_GROUP)
    rated = placed.join(F.broadcast(solved), "source_no").withColumn("rate", rate).withColumn("deal", F.pmod(F.xxhash64("doc_id", "version"), groups)).drop("at", "unit", "n")

    def whole_copies(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending"), ("version", "ascending")])
        carry, copies = 0.0, []
        for size, rate, n in zip(*(rows.column(c).to_pylist() for c in ("size", "rate", "equal_rows")), strict=True):
            words = size * n
            least = math.floor(rate + 1e-6)
            wanted = rate + carry / words if words else rate
            take = min(max(round(wanted), least), min(max_copies, math.ceil(rate - 1e-6)))
            carry += (rate - take) * words
            copies.append(take)
        return rows.append_column("copies", pa.array(copies, pa.int32()))

    schema = T.StructType([*rated.schema.fields, T.StructField("copies", T.IntegerType())])
    return rated.groupBy("source_no", "deal").applyInArrow(whole_copies, schema).select(
        "doc_id", "version", "source", "size", "source_size", "target", "copies", "equal_rows"
    )


def repeat_documents(docs: DataFrame, mix: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes it; all columns stay, whatever their names."""
    taken = mix.filter("copies > 0").select("doc_id", "version", "source", "copies")
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), F.col(source).alias("of"), F.struct(*docs.columns).alias("row"))
    match = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("version")) & F.col("of").eqNullSafe(F.col("source"))
    return rows.join(taken, match).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
