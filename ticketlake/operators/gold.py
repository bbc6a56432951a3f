"""Gold layer aggregations.

Sales are first aggregated into *totals*: four sums per group, computed for all of a feed's tables in
one scan and one shuffle. Totals are additive, so gold can be updated incrementally across batches,
and each gold table is a simple projection of them.

A few messages with extreme values can overflow a 64-bit sum. That group's sum and mean then become
null, which ranks it first in reports. Other groups are unaffected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    desc_nulls_first,
    grouping,
    inline,
    lit,
    struct,
    try_sum,
    when,
)

from ticketlake.functions.numbers import mean_to_cents, sum_or_null_on_overflow
from ticketlake.operators.frames import union_all, top_rows, top_rows_per_group
from ticketlake.operators.layers import clean_names, filter_valid_sales
from ticketlake.plans.gold import (
    MEAN_PRICE,
    QUANTITY,
    REVENUE,
    ROWS,
    UPDATED_AT,
    GoldTable,
    Measure,
)

_TOTALS = (ROWS.total, REVENUE.total, QUANTITY.total, MEAN_PRICE.total)
_STACKED_MEASURES = {
    "total_rows": ROWS,
    "total_revenue": REVENUE,
    "total_quantity": QUANTITY,
}


def compute_totals(sales: DataFrame, tables: Sequence[GoldTable]) -> DataFrame:
    """Aggregate the totals for gold tables of one feed; `grouped_by` names each row's grouping key."""
    feed = tables[0].feed
    keys = list(dict.fromkeys(table.key for table in tables))
    agg_exprs = (
        count("*").alias(ROWS.total),
        try_sum(feed.amount).alias(REVENUE.total),
        try_sum(feed.quantity).alias(QUANTITY.total),
        try_sum("price").alias(MEAN_PRICE.total),
    )
    if len(keys) == 1:
        return sales.groupBy(*keys).agg(lit(keys[0]).alias("grouped_by"), *agg_exprs)
    grouped_by = coalesce(*(when(grouping(key) == 0, key) for key in keys))
    return sales.groupingSets([[key] for key in keys], *keys).agg(
        grouped_by.alias("grouped_by"), *agg_exprs
    )


def merge_totals(*totals: DataFrame) -> DataFrame:
    """Sum partial totals into one row per group."""
    group_columns = [column for column in totals[0].columns if column not in _TOTALS]
    return (
        union_all(totals)
        .groupBy(*group_columns)
        .agg(*(sum_or_null_on_overflow(name).alias(name) for name in _TOTALS))
    )


def compute_totals_from_bronze(
    bronze: DataFrame, tables: Sequence[GoldTable]
) -> DataFrame:
    """Compute totals directly from bronze, with the same result as aggregating silver.

    Cleaning names costs several times as much as the rest of the scan, so sales are pre-aggregated
    by raw name and each distinct name is cleaned once.
    """
    feed = tables[0].feed
    totals_by_raw_name = compute_totals(filter_valid_sales(bronze, feed), tables)
    return merge_totals(clean_names(totals_by_raw_name, feed))


def with_updated_at(totals: DataFrame) -> DataFrame:
    """Add the current timestamp to the totals, so that all tables derived from them share it."""
    return totals.withColumn(UPDATED_AT, current_timestamp())


def build_gold_table(
    totals: DataFrame, table: GoldTable, *extra_columns: str
) -> DataFrame:
    """Select one gold table's key and measures from the totals."""
    measures = (
        _measure_value(measure).alias(name) for name, measure in table.measures.items()
    )
    return totals.filter(col("grouped_by") == table.key).select(
        table.key, *measures, *extra_columns
    )


def presentation_order(table: GoldTable) -> list[Column]:
    """Return the sort order for displaying a table. Ties are broken by key ascending, nulls first."""
    by_key = col(table.key).asc_nulls_first()
    return (
        [desc_nulls_first(table.column_of(table.ranked_by)), by_key]
        if table.ranked_by
        else [by_key]
    )


def get_report_rows(df: DataFrame, table: GoldTable) -> DataFrame:
    """Return the top rows of a gold table for a report, numbered in `row_rank`."""
    return top_rows(df, presentation_order(table), table.leading)


def union_gold_tables(
    tables: Mapping[GoldTable, DataFrame], *extra_columns: str
) -> DataFrame:
    """Union gold tables under a common schema, filling missing measures with null."""
    return union_all(
        df.select(
            lit(table.name).alias("gold_table"),
            *extra_columns,
            col(table.key).cast("string").alias("group_key"),
            *(
                _column_or_null(table, measure).alias(name)
                for name, measure in _STACKED_MEASURES.items()
            ),
            col(table.mean_column).alias("average"),
        )
        for table, df in tables.items()
    )


def get_all_report_rows(totals: DataFrame, tables: Sequence[GoldTable]) -> DataFrame:
    """Return the union of :func:`get_report_rows` for several tables, in one pass over their totals."""

    def build_report_struct(table: GoldTable) -> Column:
        def measure_or_null(measure: Measure) -> Column:
            return (
                _measure_value(measure)
                if table.column_of(measure)
                else lit(None).cast("bigint")
            )

        return struct(
            (col("grouped_by") == table.key).alias("applies"),
            lit(table.leading).alias("shown"),
            (
                -_measure_value(table.ranked_by)
                if table.ranked_by
                else col(table.key).cast("bigint")
            ).alias("place"),
            lit(table.name).alias("gold_table"),
            col(table.key).cast("string").alias("group_key"),
            *(
                measure_or_null(measure).alias(name)
                for name, measure in _STACKED_MEASURES.items()
            ),
            _measure_value(table.measures[table.mean_column]).alias("average"),
        )

    candidates = totals.select(inline(array(*map(build_report_struct, tables)))).filter(
        "applies"
    )
    ranked = top_rows_per_group(
        candidates,
        ["gold_table"],
        ["place", "group_key"],
        max(table.leading for table in tables),
    )
    report_rows = ranked.filter("row_rank <= shown")
    return report_rows.select(
        "gold_table", "row_rank", "group_key", *_STACKED_MEASURES, "average"
    )


def _measure_value(measure: Measure) -> Column:
    total = col(measure.total)
    return mean_to_cents(total, col(ROWS.total)) if measure.per_row else total


def _column_or_null(table: GoldTable, measure: Measure) -> Column:
    name = table.column_of(measure)
    return col(name) if name else lit(None).cast("bigint")
