"""Select the most frequently used rows that fit in a size-limited broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows with similar usage counts are split into this many hash buckets, so the budget can be filled in small steps.
NUM_HASH_BUCKETS = 256


def most_used_within_budget(
    df: DataFrame, key: str, use_count: Column, size: Column, budget: int
) -> Column:
    """Return a predicate for the rows with the highest ``use_count`` whose total ``size`` is at most ``budget``.

    The cutoff comes from a histogram with one bin per hash bucket and power of two of ``use_count``, which avoids
    sorting or collecting the rows.
    """
    rank = F.floor(F.log2(use_count)) * NUM_HASH_BUCKETS + F.pmod(
        F.hash(key), F.lit(NUM_HASH_BUCKETS)
    )
    for bin_rank, bin_size in sorted(
        df.groupBy(rank).agg(F.sum(size)).collect(), reverse=True
    ):
        budget -= bin_size
        if budget < 0:
            return rank > bin_rank
    return F.lit(True)
