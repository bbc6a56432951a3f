"""Tests comparing sketch estimates and samples with exact counts."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import NOON
from tests.comparing import collect_sorted_rows
from ticketlake.operators.layers import to_bronze
from ticketlake.plans.feeds import BOOKINGS, FEEDS
from ticketlake.quality.sampling import sample_per_movie, stratified_booking_sample
from ticketlake.sketches.amounts import approx_amount_quantiles, hourly_quantiles
from ticketlake.sketches.audience import (
    DailyUserSketches,
    MovieAudience,
    approx_rolling_users,
    approx_users_per_movie,
)
from ticketlake.sketches.heavy_users import approx_heavy_users, find_heavy_users
from ticketlake.sketches.known_ids import IdBloomFilter, approx_known_bookings
from ticketlake.tables import Tables


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(true_count):
    return pytest.approx(true_count, rel=0.05, abs=2)


def assert_quantiles(estimates, values):
    """Assert that the p50, p90 and p99 estimates occur in values, with a rank error of at most n / 1000 + 1."""
    values, rank_tolerance = sorted(values), len(values) / 1000 + 1
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(values)
            <= max_rank + rank_tolerance
        )


def assert_heavy_hitters(result, counts):
    total = sum(counts.values())
    reported = collect_sorted_rows(result)
    assert {user for user, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in reported
    }
    for user, estimate, reported_total in reported:
        assert counts[user] >= 0.001 * total
        assert abs(estimate - counts[user]) <= 0.001 * total
        assert reported_total == total


def test_approx_users_per_movie_is_within_tolerance(spark, folder):
    bookings = collect_sorted_rows(
        Tables(spark, folder).sales(BOOKINGS), "movie", "user_name"
    )
    booking_counts = Counter(movie for movie, _ in bookings)
    user_counts = Counter(movie for movie, _ in set(bookings))
    assert collect_sorted_rows(approx_users_per_movie(spark, folder)) == [
        (name, booking_counts[name], approx_count(user_counts[name]))
        for name in booking_counts
    ]


def test_high_cardinality_user_estimate_ignores_duplicates(spark):
    users = spark.range(200_000).select(
        lit("Nebula").alias("movie"), col("id").cast("string").alias("user_name")
    )
    without_duplicates = MovieAudience(spark).changes(users).first()
    with_duplicates = (
        MovieAudience(spark).changes(users.union(users).repartition(5)).first()
    )
    assert (
        without_duplicates.approx_users
        == with_duplicates.approx_users
        == approx_count(200_000)
    )


def test_approx_rolling_users_is_within_tolerance(spark, folder):
    users_by_day = defaultdict(set)
    for timestamp, user in collect_sorted_rows(
        Tables(spark, folder).sales(BOOKINGS), "kafka_timestamp", "user_name"
    ):
        users_by_day[timestamp.date()].add(user)

    def expected_active_users(day, window_days):
        return approx_count(
            len(
                set().union(
                    *(
                        users_by_day.get(day - timedelta(days=offset), ())
                        for offset in range(window_days)
                    )
                )
            )
        )

    expected = [
        (
            day,
            expected_active_users(day, 1),
            expected_active_users(day, 7),
            expected_active_users(day, 28),
        )
        for day in sorted(users_by_day)
    ]
    assert collect_sorted_rows(approx_rolling_users(spark, folder)) == expected


def test_daily_sketches_merge_incrementally_with_bounded_size(spark, tmp_path):
    sketches = DailyUserSketches(spark, str(tmp_path))
    for start_id in (0, 100_000):
        users = spark.range(start_id, start_id + 200_000).select(
            col("id").cast("string").alias("user_name")
        )
        sketches.add(users.withColumn("kafka_timestamp", lit(NOON)))
    assert sketches.active_users().first().users_1d == approx_count(300_000)
    assert len(sketches.table.read().first().users) < 17_000


def test_amount_quantiles_are_within_rank_tolerance(spark, folder):
    amounts = defaultdict(list)
    for feed in FEEDS:
        for hour, amount in collect_sorted_rows(
            Tables(spark, folder).sales(feed), feed.time_part("hour"), feed.amount
        ):
            amounts[feed.name, hour].append(amount)
    result = collect_sorted_rows(approx_amount_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in result} == {
        group: len(values) for group, values in amounts.items()
    }
    for row in result:
        assert_quantiles(row[3:], amounts[row[:2]])


def test_quantiles_stay_accurate_after_sketch_compression(spark):
    sales = spark.range(400_000, numPartitions=40).selectExpr(
        "0 AS booking_hour", "id * id % 1000003 AS total_amount"
    )
    assert_quantiles(
        hourly_quantiles(sales, BOOKINGS).first()[2:],
        [n * n % 1000003 for n in range(400_000)],
    )


def test_finds_all_heavy_hitters(spark, folder):
    counts = Counter(
        user
        for (user,) in collect_sorted_rows(
            Tables(spark, folder).sales(BOOKINGS), "user_name"
        )
    )
    assert_heavy_hitters(approx_heavy_users(spark, folder), counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(split_spark):
    frequent_user_expr = "CASE WHEN id % 500 = 0 THEN '' WHEN id % 1001 = 1 THEN 'light' WHEN id % 3 = 0 THEN 'hot' END"
    bookings = split_spark.range(500_000, numPartitions=5).selectExpr(
        f"coalesce({frequent_user_expr}, string(id)) AS user_name"
    )
    assert_heavy_hitters(
        find_heavy_users(bookings),
        dict(collect_sorted_rows(bookings.groupBy("user_name").count())),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    tables = Tables(spark, folder)
    known_ids = {
        booking_id
        for (booking_id,) in collect_sorted_rows(tables.bronze(BOOKINGS), "booking_id")
    }
    landed_counts = Counter(
        booking_id
        for (booking_id,) in collect_sorted_rows(
            to_bronze(tables.landed(BOOKINGS), BOOKINGS), "booking_id"
        )
    )
    del landed_counts[None]
    result = collect_sorted_rows(approx_known_bookings(spark, folder))
    matched_ids = {booking_id for booking_id, _, maybe_known in result if maybe_known}
    assert [row[:2] for row in result] == sorted(landed_counts.items())
    assert known_ids & set(landed_counts) <= matched_ids
    assert len(matched_ids - known_ids) <= max(
        8, 0.02 * len(set(landed_counts) - known_ids)
    )


def test_bloom_filter_at_capacity_reloads_with_low_false_positive_rate(
    split_spark, tmp_path
):
    ids = split_spark.range(200_000).select(
        "id", col("id").cast("string").alias("text")
    )
    IdBloomFilter(split_spark, str(tmp_path)).build(ids.filter("id < 100000"), "text")
    matched_df = (
        IdBloomFilter(split_spark, str(tmp_path))
        .screen(ids, "text")
        .filter("maybe_known")
    )
    assert matched_df.filter("id < 100000").count() == 100_000
    assert matched_df.filter("id >= 100000").count() < 200


def test_stratified_sample_takes_up_to_20_messages_per_movie(spark, folder):
    population = set(
        collect_sorted_rows(
            Tables(spark, folder).sales(BOOKINGS),
            "movie",
            "msg_partition",
            "msg_offset",
        )
    )
    stratum_sizes = Counter(record[0] for record in population)
    sample = collect_sorted_rows(stratified_booking_sample(spark, folder))
    assert len({row[:3] for row in sample} & population) == len(sample)
    assert Counter(row[0] for row in sample) == {
        movie: min(size, 20) for movie, size in stratum_sizes.items()
    }
    assert all(row[3] == stratum_sizes[row[0]] for row in sample)
    assert sum(row[4] for row in sample) == pytest.approx(len(population))


def test_sample_is_uniform_and_ignores_order_and_duplicates(spark):
    population = spark.range(50_000).selectExpr(
        "id % 500 AS movie", "0 AS msg_partition", "id div 500 AS msg_offset"
    )
    sample = collect_sorted_rows(sample_per_movie(population))
    shuffled = population.union(population.filter("msg_offset < 10")).repartition(
        3, col("msg_offset") % 7
    )
    assert collect_sorted_rows(sample_per_movie(shuffled)) == sample
    decile_counts = Counter(row[2] // 10 for row in sample)
    assert all(880 < decile_counts[decile] < 1120 for decile in range(10))
