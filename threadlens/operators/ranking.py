"""Top-k helpers that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, spread: int = 64, spread_by: Sequence[str] = ()
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with ``rank`` 1..k.

    A first pass ranks within (group, hash bucket) so that a group with
    millions of rows is ranked by ``spread`` tasks; only ``k`` rows per
    bucket survive to the final per-group ranking.  ``order`` must be a
    total order (end it with a unique column) for the result to be stable.
    """
    cols = list(spread_by) or [c for c in df.columns if c not in group]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(spread))
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    pre = df.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k).drop("_bucket", "_r")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows overall with ``rank`` 1..k (per-task top-k, then a merge)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
