"""Ranking helpers: per-group top-k, whole-table ranks and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardex.session import ensure_checkpoint_dir

# A lookup side is broadcast only when it has at most this many rows; bigger sides are left
# to the planner, which shuffles them (or broadcasts them at run time when AQE measures them
# small enough).
BROADCAST_MAX_ROWS = 200_000
DOCUMENTS_PER_TASK = 5_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Count at most ``max_rows + 1`` rows of ``df`` to tell whether it may be broadcast."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting (at most ``max_rows + 1``) rows of the side.

    Use it on sides computed from small inputs (requests, word lists, rules); a side derived
    from the corpus should be bounded by counting the small input it came from instead.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def spread(df: DataFrame) -> int:
    """Partitions for a small table whose join multiplies its rows: small ones would be merged into a few tasks."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_bounded_tasks(documents: DataFrame, key: str) -> DataFrame:
    """Deal documents out by key, a few thousand to a task however large the table is.

    Spark merges partitions by their bytes as shuffled, but analysis makes many rows of each document
    within the same task.  Counting the rows of a Parquet table reads only the files' footers.
    """
    tasks = documents.count() // DOCUMENTS_PER_TASK
    return documents.repartition(tasks, key) if tasks > 1 else documents


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    A literal ``k`` lets Spark put a partial group limit before the shuffle, so each map task
    sends at most ``k`` rows per group and a hot group never lands whole in one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= F.lit(k))


def global_rank(df: DataFrame, part_cols: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row within its partition group by a total order, with no group in one task.

    The rows are range-partitioned and sorted by (group, order), so a group may span many
    tasks.  Each row's index inside its task, plus the row counts of the tasks before it, gives
    its global position; subtracting the group's first position gives its rank.  The sorted
    rows are checkpointed so both uses see one materialized order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc() for c in part_cols] + list(order)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id()
    indexed = ordered.withColumn("_pid", pid).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    ).checkpoint(eager=True)
    per_task = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_task.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    placed = indexed.join(F.broadcast(offsets), "_pid").withColumn("_gpos", F.col("_offset") + F.col("_idx"))
    starts = placed.groupBy(*part_cols).agg(F.min("_gpos").alias("_start"))
    return (
        placed.join(starts, part_cols, "inner")
        .withColumn(rank_col, (F.col("_gpos") - F.col("_start") + 1).cast("int"))
        .drop("_pid", "_idx", "_offset", "_gpos", "_start")
    )
