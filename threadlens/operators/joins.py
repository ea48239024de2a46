"""Join helpers that stay safe when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def salted_lookup(
    left: DataFrame, lookup: DataFrame, key: str, how: str = "left", buckets: int = 32, salt_by: list[str] | None = None
) -> DataFrame:
    """Join ``left`` to a lookup table that is unique on ``key``, skew-proof.

    Each left row gets a deterministic salt from a hash of its columns, or of
    ``salt_by`` (so a retried task sees the same salt), and each lookup row is replicated once
    per salt.  A key holding a third of the left rows is then spread over
    ``buckets`` tasks instead of one.  The lookup side grows ``buckets``-fold,
    which is cheap because it has one row per key.
    """
    cols = salt_by or left.columns
    salted_left = left.withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)))
    salted_lookup_df = lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_left.join(salted_lookup_df, [key, SALT], how).drop(SALT)
