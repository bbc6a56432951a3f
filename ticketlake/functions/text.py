"""String expressions for names, routing keys and UTF-8 decoding."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collate,
    concat,
    initcap,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from ticketlake.plans.feeds import KEY_SEPARATOR, Feed


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def clean_name(name: Column | str) -> Column:
    """Trim surrounding spaces from a name and convert it to title case.

    Non-ASCII names use an explicit collation to get full Unicode case mappings regardless of session settings.
    """

    def apply_unicode_case(case_fn: Callable[[Column], Column], text: Column) -> Column:
        return collate(case_fn(collate(text, "UTF8_LCASE")), "UTF8_BINARY")

    def capitalize(word: Column) -> Column:
        return concat(
            apply_unicode_case(initcap, left(word, lit(1))), substr(word, lit(2))
        )

    trimmed = trim(name)
    unicode_title_case = array_join(
        transform(split(apply_unicode_case(lower, trimmed), " "), capitalize), " "
    )
    return when(length(name) == octet_length(name), initcap(trimmed)).otherwise(
        unicode_title_case
    )


def routing_key(feed: Feed) -> Column:
    """Build the routing key used to publish a sale; null if any key column is null."""
    first_column, *other_columns = feed.key_columns
    return concat(
        first_column, *(concat(lit(KEY_SEPARATOR), name) for name in other_columns)
    )


def name_with_highest(measure: Column, name: Column) -> Column:
    """Aggregate to the non-null name with the highest measure, breaking ties by ascending name."""
    sort_key = struct((-measure).alias("negated"), name.alias("name"))
    return F.min(when(name.isNotNull(), sort_key))["name"]
