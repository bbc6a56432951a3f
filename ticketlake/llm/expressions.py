"""Column expression helpers for processing arrays within a row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    concat,
    concat_ws,
    element_at,
    flatten,
    lit,
    sequence,
    sha2,
    size,
    transform,
    when,
    zip_with,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        array().cast("array<int>")
    )


def total(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def scan(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Fold an array with `step`, returning `initial` and every later state. Each step copies all earlier states."""
    return aggregate(
        values,
        array(initial),
        lambda states, value: concat(
            states, array(step(element_at(states, -1), value))
        ),
    )


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the exclusive prefix sums of an integer array, computed in blocks to limit copying on long arrays."""

    def add(acc: Column, x: Column) -> Column:
        return acc + x

    def split_into_blocks(values: Column) -> Column:
        return transform(
            indices(ceil(size(values) / _BLOCK_SIZE)),
            lambda i: F.slice(values, i * _BLOCK_SIZE + 1, _BLOCK_SIZE),
        )

    def scan_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            scan(transform(blocks, total), lit(0).cast("bigint"), add), 1, size(blocks)
        )
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(scan(block, offset, add), 1, size(block)),
            )
        )

    return let(let(numbers, split_into_blocks), scan_blocks)


def span_summary(spans: Column, counted_kinds: Sequence[str]) -> list[Column]:
    """Return flat summary columns for an array of spans with `kind`, `start`, `end` and `by_rule`.

    `n_<kind>` and `base_sha256` hold the counts and digest of the rule-based spans. `spans` lists all
    spans as comma-separated `kind:start:end` entries.
    """

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter(spans, lambda span: span.by_rule)
    digest = sha2(format_spans(rule_spans), 256)
    return [
        *map(count_spans, counted_kinds),
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
