"""Skew-resistant running sums and maxima over groups of any size.

A window partitioned by a key sends all of that key's rows to one task. Here the rows are
range-partitioned by (key, order) into slices of equal size, so a large group spans many slices.
Windows run within each slice, and the contribution of a group's earlier slices is joined in from a
carryover table with at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    spark_partition_id,
    zeroifnull,
)

from ticketlake.sources.scratch import materialize_with_metrics

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows or the whole group, with a function to combine partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False

    def over(self, value: Column | str, window: WindowSpec) -> Column:
        """Aggregate `value` over an ordered window, using this aggregate's frame."""
        end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a sum over the group's preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda carryover, local: zeroifnull(carryover) + zeroifnull(local)
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Define a maximum over the group's preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, greatest)


def group_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over all rows of the group."""
    return RunningAggregate(value, F.sum, coalesce, whole_group=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed in `order_by` order within each group of `keys`.

    Without keys the whole table is one group. Rows that tie on `keys` and `order_by` stay in one slice,
    but their relative order is nondeterministic, so aggregate them first.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    # Range bounds are sampled. Materialize so that both consumers, and retried tasks, see the same slices.
    sliced, metrics = materialize_with_metrics(
        partitioned.withColumn(_SLICE, spark_partition_id()), last=F.max(_SLICE)
    )
    slice_count = (metrics["last"] or 0) + 1
    carryover = _compute_carryover(
        sliced if slice_count > 1 else sliced.limit(0), keys, aggregates
    )

    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    # Keep one slice per task. The window's own hash shuffle would distribute a skewed group's slices unevenly.
    repartitioned = sliced.repartitionById(slice_count, _SLICE)
    local_results = repartitioned.withColumns(
        {name: agg.over(agg.value, slice_window) for name, agg in aggregates.items()}
    )
    join_conditions = [
        col(name).eqNullSafe(col(_carryover_column_name(name)))
        for name in (_SLICE, *keys)
    ]
    combined = (
        agg.combine(col(_carryover_column_name(name)), col(name)).alias(name)
        for name, agg in aggregates.items()
    )
    # Safe to broadcast: the carryover has at most two rows per shuffle partition, regardless of data size.
    return local_results.join(broadcast(carryover), join_conditions, "left").select(
        *df.columns, *combined
    )


def _compute_carryover(
    sliced: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute other slices' contribution to each slice of a split group. Only a slice's first and last group can be split."""
    partials = sliced.groupBy(_SLICE, *keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    group_window = Window.partitionBy(*keys) if keys else Window.partitionBy()
    cross_slice_window = group_window.orderBy(_SLICE)
    return partials.select(
        *(col(name).alias(_carryover_column_name(name)) for name in (_SLICE, *keys)),
        *(
            agg.over(name, cross_slice_window).alias(_carryover_column_name(name))
            for name, agg in aggregates.items()
        ),
        count("*").over(group_window).alias("_parts"),
    ).filter(col("_parts") > 1)


def _carryover_column_name(name: str) -> str:
    return f"_carried_{name}"
