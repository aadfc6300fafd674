"""Global row numbers and running aggregates that avoid a single-partition window.

The table is range-partitioned and each partition is scanned independently. The contribution of all preceding
partitions is applied as a single offset per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexbeat.plans.lineage import materialize

# Maps each aggregate name to functions that aggregate a column, combine two values, and combine two columns.
_RUNNING_AGGREGATES = {
    "sum": (
        F.sum,
        add,
        lambda offset, local: F.zeroifnull(offset) + F.zeroifnull(local),
    ),
    "min": (F.min, min, F.least),
    "max": (F.max, max, F.greatest),
}


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number by ``order_by``, which must have no ties. The result is sorted in that order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.count("*"), F.min("_id")).collect()
    )
    start_rows = accumulate((n_rows for _, n_rows, _ in partition_stats), initial=1)
    offsets = {
        partition_id: start_row - first_id
        for (partition_id, _, first_id), start_row in zip(partition_stats, start_rows)
    }
    return partitioned_df.withColumn(
        output_col, F.col("_id") + _lookup_by_slice(offsets)
    ).drop("_slice", "_id")


def with_running_aggregate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    agg_name: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum, min or max of the non-null ``value_col`` by ``order_by``, excluding the current row.

    The first row gets 0 for a sum and null otherwise. ``order_by`` must have no ties.
    """
    agg_func, combine_values, combine_columns = _RUNNING_AGGREGATES[agg_name]
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
    partition_totals = sorted(
        partitioned_df.groupBy("_slice").agg(agg_func(value_col)).collect()
    )
    running_totals = accumulate(
        (total for _, total in partition_totals), combine_values
    )
    offsets = {
        partition_id: total
        for (partition_id, _), total in zip(partition_totals[1:], running_totals)
    }
    local_agg = agg_func(value_col).over(
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partitioned_df.withColumn(
        output_col, combine_columns(_lookup_by_slice(offsets), local_agg)
    ).drop("_slice")


def _lookup_by_slice(values: dict[int, object]) -> Column:
    """Look up the row's partition id (``_slice``) in ``values``, returning null if it is missing."""
    return F.get(
        F.lit(
            [
                values.get(partition_id)
                for partition_id in range(max(values, default=0) + 1)
            ]
        ),
        F.col("_slice"),
    )
