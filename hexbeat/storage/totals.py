"""Stored tables of running totals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.plans.lineage import materialize
from hexbeat.storage.store import Commit, Store, Table


def upsert_totals(
    store: Store,
    commit: Commit,
    table: Table,
    increments: DataFrame,
    maxima: Sequence[str] = (),
) -> None:
    """Add ``increments`` to the stored rows with matching keys, and write only those rows.

    Columns listed in ``maxima`` are aggregated with max; the others are summed. A row whose sums all reach
    zero is deleted.
    """
    totals = increments = materialize(increments)
    if store.has(table):
        totals = (
            store.read(table, increments)
            .join(increments, list(table.key), "left_semi")
            .unionByName(increments)
        )
    sum_cols = [
        name for name in increments.columns if name not in (*table.key, *maxima)
    ]
    agg_exprs = [F.sum(name).alias(name) for name in sum_cols] + [
        F.max(name).alias(name) for name in maxima
    ]
    totals = totals.groupBy(*table.key).agg(*agg_exprs)
    has_nonzero_sum = reduce(or_, [F.col(name) != 0 for name in sum_cols])
    commit.upsert(
        table, totals.filter(has_nonzero_sum), cleared=totals.filter(~has_nonzero_sum)
    )
