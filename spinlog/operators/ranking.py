"""Exact positions in a global order without gathering rows in one task.

A window with an ORDER BY and no PARTITION BY moves every row into a single
task.  Instead the rows are range-partitioned and sorted, each row takes its
index within its sorted partition, the per-partition counts (one small row per
partition and group) give each partition's starting offset, and
offset + index is the row's position.  The sorted rows are checkpointed to the
shared checkpoint folder so both uses of them see the same partitions, also
when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def ordered_positions(
    df: DataFrame,
    order: list[Column],
    group_cols: list[str] | None = None,
    out: str = "position",
    checkpoint: bool = True,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` within its group.

    ``group_cols`` must have few distinct values (for example a class label);
    the order must be total for positions to be reproducible.
    """
    groups = list(group_cols or [])
    sort_cols = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    ranked = (
        df.orderBy(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    if checkpoint:
        shared_dir(ranked.sparkSession)
        ranked = ranked.checkpoint(eager=True)
    per_part = ranked.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_start")
    )
    w = Window.partitionBy(*groups).orderBy("_pid") if groups else Window.orderBy("_pid")
    offsets = per_part.withColumn(
        "_offset", F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", *groups, "_offset", "_start")
    # One row per partition and group: bounded by the partition count.
    joined = ranked.join(F.broadcast(offsets), ["_pid", *groups], "inner")
    return joined.withColumn(out, F.col("_offset") + F.col("_local") - F.col("_start")).drop(
        "_pid", "_local", "_offset", "_start"
    )


def top_rows(df: DataFrame, measure: str, ties: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest integer ``measure``, ties by ``ties``
    ascending (NULLs last), without merging candidates in one task.

    A histogram of the measure (one row per distinct value) gives the
    smallest value the answer can hold; only rows at or above it are
    range-sorted and numbered, and the first ``k`` positions are kept.  For
    the small ``k`` of a dashboard ranking, ``orderBy().limit()`` is cheaper.
    """
    hist = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    cum = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per distinct measure value: small for a count measure.
    reach = hist.withColumn("_reach", F.sum("_n").over(cum)).filter(F.col("_reach") >= k)
    cutoff_row = reach.agg(F.max(measure).alias("_cut")).first()
    cutoff = cutoff_row["_cut"] if cutoff_row is not None else None
    candidates = df if cutoff is None else df.filter(F.col(measure) >= F.lit(cutoff))
    order = [F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ties]]
    ranked = ordered_positions(candidates, order, out="_position")
    return ranked.filter(F.col("_position") < k).orderBy("_position").drop("_position")
