"""Joins of loans to copies that spread the placeholder copy over many tasks.

About a tenth of all loans are pre-catalogued loans on the placeholder copy
(-1).  Hashing them to one reducer would give one task a tenth of the loan
history, so loans of a known hot copy also carry a bucket number taken from
their id, and that copy's row is repeated once per bucket.  Loans are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import predicates as P

# Buckets over which the loans of one hot copy are spread.
HOT_BUCKETS = 256


def join_copies(facts: DataFrame, copy_side: DataFrame, key: str = "target_copy",
                how: str = "left", hot_keys: tuple[int, ...] = (P.PLACEHOLDER_COPY,)) -> DataFrame:
    """Join ``facts`` (rows with an ``id``) to ``copy_side`` on ``key`` (``how`` is inner or left).

    ``copy_side`` holds at most one row per key (copy ids are unique).
    """
    is_hot = F.col(key).isin(list(hot_keys))
    bucket = F.when(is_hot, F.pmod("id", F.lit(HOT_BUCKETS)).cast("int")).otherwise(F.lit(0))
    buckets = F.when(is_hot, F.sequence(F.lit(0), F.lit(HOT_BUCKETS - 1))).otherwise(F.array(F.lit(0)))
    return (facts.withColumn("hot_bucket", F.coalesce(bucket, F.lit(0)))
            .join(copy_side.withColumn("hot_bucket", F.explode(buckets)), [key, "hot_bucket"], how)
            .drop("hot_bucket"))
