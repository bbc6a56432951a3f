"""Tests for the models: holdout accuracy against simple baselines, data leakage and edge cases."""

from __future__ import annotations

import logging
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_sale, make_sales_df, write_tables
from tests.comparing import collect_sorted_rows
from tests.shuffles import count_shuffled_rows
from ticketlake.models.elasticity import fit_price_elasticity
from ticketlake.models.forecast import (
    forecast_daily_totals,
    daily_bookings_forecast,
    forecast_by_city,
)
from ticketlake.models.holdout import DEFAULT_CUTOFF, HORIZON, sent_before
from ticketlake.models.match_tickets import match_ticket_model
from ticketlake.models.recommendations import Recommender, movie_recommendations
from ticketlake.models.returns import (
    fit_return_model,
    build_user_features,
    user_return_model,
    with_return_probability,
)
from ticketlake.models.segments import (
    Segmentation,
    compute_user_features,
    user_segments,
)
from ticketlake.plans.feeds import BOOKINGS, EVENTS, MATCHES
from ticketlake.tables import Tables

DAY = timedelta(days=1)


@pytest.fixture(autouse=True)
def reports_in_log(caplog):
    caplog.set_level(logging.INFO, "ticketlake")


def split_sales_at_cutoff(spark, data_dir, feed=BOOKINGS):
    sales = Tables(spark, data_dir).sales(feed).toArrow().to_pandas()
    sales["kafka_timestamp"] = sales["kafka_timestamp"].dt.tz_convert("UTC")
    return (
        sales[sales.kafka_timestamp < DEFAULT_CUTOFF],
        sales[sales.kafka_timestamp >= DEFAULT_CUTOFF],
    )


def movies_by_user(bookings):
    valid_bookings = bookings[(bookings.user_name != "") & (bookings.movie != "")]
    return valid_bookings.groupby("user_name").movie.agg(set).to_dict()


def recommend_popular_unseen(seen):
    viewer_counts = pd.Series(
        [movie for movies in seen.values() for movie in movies]
    ).value_counts()
    ranking = sorted(
        viewer_counts.index, key=lambda movie: (-viewer_counts[movie], movie)
    )
    return {
        user: [movie for movie in ranking if movie not in movies][:10]
        for user, movies in seen.items()
    }


def validate_recommendations(recommendations, seen):
    """Assert that recommendations are complete, unseen and ranked by score, then return each user's movies."""
    catalogue = set().union(*seen.values())
    recommended_by_user = {user: [] for user in seen}
    for user, rows in (
        recommendations.toPandas().sort_values("row_rank").groupby("user_name")
    ):
        assert list(rows.row_rank) == list(range(1, len(rows) + 1))
        assert np.isfinite(rows.score).all() and rows.score.is_monotonic_decreasing
        recommended_by_user[user] += list(rows.movie)
    for user, movies in recommended_by_user.items():
        assert (
            len(set(movies) & (catalogue - seen[user]))
            == len(movies)
            == min(10, len(catalogue - seen[user]))
        )
    return recommended_by_user


def test_elasticity_recovers_price_exponent(spark):
    rows = [
        make_sale(EVENTS, event_type="falling", price=2**n, tickets=4 ** (12 - n))
        for n in range(10)
    ]
    rows += [
        make_sale(EVENTS, event_type="flat", price=n + 1, tickets=7) for n in range(10)
    ]
    rows += [
        make_sale(EVENTS, event_type="one price", tickets=n + 1) for n in range(10)
    ]
    rows += [make_sale(EVENTS, event_type="few", price=n + 1) for n in range(9)]
    fits = collect_sorted_rows(
        fit_price_elasticity(make_sales_df(spark, rows, EVENTS)),
        "event_type",
        "elasticity",
        "r_squared",
    )
    assert fits == [("Falling", pytest.approx(-2), pytest.approx(1)), ("Flat", 0, None)]


def test_ticket_model_beats_mean_baseline(spark, data_dir, caplog):
    train, holdout = split_sales_at_cutoff(spark, data_dir, MATCHES)
    result = match_ticket_model(spark, data_dir).toPandas()
    assert sorted(result.match_id) == sorted(holdout.match_id)
    mae = (result.tickets_sold - result.predicted_tickets).abs().mean()
    assert mae <= 0.75 * (result.tickets_sold - train.tickets_sold.mean()).abs().mean()
    assert f"model {int(mae)}." in caplog.text


@pytest.mark.parametrize(("history", "expected"), [([], 0), ([400, 400], 400)])
def test_ticket_model_handles_unseen_categories_without_label_leakage(
    spark, tmp_path, history, expected
):
    holdout_fields = {
        "kafka_timestamp": DEFAULT_CUTOFF,
        "team1": "new",
        "stadium": "",
        "match_timestamp": None,
    }
    rows = [make_sale(MATCHES, tickets_sold=tickets) for tickets in history]
    rows += [
        make_sale(MATCHES, tickets_sold=tickets, price=2**31 - 1, **holdout_fields)
        for tickets in (1, 90_000)
    ]
    result = match_ticket_model(spark, write_tables(tmp_path, bronze_matches=rows))
    assert (
        collect_sorted_rows(result, "predicted_tickets")
        == [(pytest.approx(expected),)] * 2
    )


def test_forecast_beats_mean_baseline(spark, data_dir, caplog):
    train, holdout = split_sales_at_cutoff(spark, data_dir)
    result = daily_bookings_forecast(spark, data_dir).toPandas()
    actual = holdout.groupby(["city", holdout.kafka_timestamp.dt.date]).size()
    assert len(result) == 14 * train.city.nunique()
    assert list(result.actual_bookings) == [
        actual.get(key, 0) for key in zip(result.city, result.forecast_date)
    ]
    baseline = result.city.map(
        train[train.kafka_timestamp >= DEFAULT_CUTOFF - 70 * DAY].city.value_counts()
        / 70
    )
    squared_error = ((result.actual_bookings - result.forecast_bookings) ** 2).sum()
    assert squared_error < ((result.actual_bookings - baseline.fillna(0)) ** 2).sum()
    assert f"forecast {int(squared_error)}." in caplog.text


def test_forecast_ignores_bookings_after_cutoff(spark, awkward_dir):
    bookings = Tables(spark, awkward_dir).sales(BOOKINGS)
    columns = ("city", "forecast_date", "forecast_bookings")
    train_only_forecast = collect_sorted_rows(
        forecast_by_city(bookings.where(sent_before(DEFAULT_CUTOFF)), DEFAULT_CUTOFF),
        *columns,
    )
    assert (
        collect_sorted_rows(forecast_by_city(bookings, DEFAULT_CUTOFF), *columns)
        == train_only_forecast
    )
    assert all(0 <= forecast < np.inf for *_, forecast in train_only_forecast)


def test_daily_forecast_captures_weekly_seasonality_despite_outlier():
    weekly_pattern = np.array([10.0, 10, 10, 10, 20, 40, 0])
    history = np.tile(weekly_pattern, 10)
    history[30] = 500
    assert forecast_daily_totals(history, 14) == pytest.approx(
        np.tile(weekly_pattern, 2), rel=0.02
    )
    assert forecast_daily_totals(np.array([3.0]), 2) == pytest.approx([3, 3])


def test_forecast_uses_bookings_older_than_baseline_window(spark):
    rows = [
        make_sale(kafka_timestamp=DEFAULT_CUTOFF - age * DAY) for age in range(71, 200)
    ]
    forecast = collect_sorted_rows(
        forecast_by_city(make_sales_df(spark, rows), DEFAULT_CUTOFF),
        "forecast_bookings",
        "baseline",
    )
    assert [(0.1 < predicted < 1, baseline) for predicted, baseline in forecast] == [
        (True, 0)
    ] * 14


def test_return_model_meets_auc_threshold_without_leakage(spark, data_dir, caplog):
    train, holdout = split_sales_at_cutoff(spark, data_dir)
    result = (
        user_return_model(spark, data_dir)
        .toPandas()
        .set_index("user_name")
        .sort_index()
    )
    returning_users = holdout[
        holdout.kafka_timestamp < DEFAULT_CUTOFF + HORIZON
    ].user_name
    assert result.past_bookings.to_dict() == train.user_name.value_counts().to_dict()
    assert list(result.booked_again) == list(result.index.isin(returning_users))
    positives = result.booked_again.sum()
    negatives = (~result.booked_again).sum()
    rank_sum = result.return_probability.rank()[result.booked_again].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.70
    assert "area under the ROC curve" in caplog.text

    past_bookings = (
        Tables(spark, data_dir).sales(BOOKINGS).where(sent_before(DEFAULT_CUTOFF))
    )
    train_only_scores = with_return_probability(
        build_user_features(past_bookings, DEFAULT_CUTOFF),
        fit_return_model(past_bookings, DEFAULT_CUTOFF),
    )
    assert dict(
        collect_sorted_rows(train_only_scores, "user_name", "return_probability")
    ) == pytest.approx(result.return_probability.to_dict())


@pytest.mark.parametrize("ages_in_days", [[1], [20], [20, 1]])
def test_return_model_handles_sparse_history(spark, tmp_path, ages_in_days):
    rows = [
        make_sale(kafka_timestamp=DEFAULT_CUTOFF - age * DAY) for age in ages_in_days
    ]
    (user,) = user_return_model(
        spark, write_tables(tmp_path, bronze_bookings=rows)
    ).collect()
    assert 0 <= user.return_probability <= 1


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    spark, data_dir
):
    users = user_segments(spark, data_dir).toPandas()
    features = np.log(users[["total_bookings", "avg_seats", "avg_price"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        squared_distances[users.index, users.segment].sum()
        <= 0.6 * (features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("users", range(1, 6))
def test_segmentation_assigns_distinct_segments_with_few_users(spark, users):
    features = compute_user_features(
        make_sales_df(
            spark,
            [
                make_sale(user_name=f"u{n}", price=3**n, seats=n + 1)
                for n in range(users)
            ],
        )
    )
    assert collect_sorted_rows(
        Segmentation.fit(features).place(features), "segment"
    ) == list(zip(range(users)))


@pytest.mark.parametrize("job", [match_ticket_model, user_return_model, user_segments])
def test_retraining_saves_new_model_version(spark, tmp_path, job):
    train_fields = {"kafka_timestamp": DEFAULT_CUTOFF - 20 * DAY}
    input_dir = write_tables(
        tmp_path / "data",
        bronze_matches=[make_sale(MATCHES)],
        bronze_bookings=[make_sale(**train_fields)],
    )
    for _ in range(2):
        job(spark, input_dir, keep_in=f"{tmp_path}/model")
    assert sorted(
        version_dir.name for version_dir in (tmp_path / "model").iterdir()
    ) == ["version-0", "version-1"]


def test_saved_segmentation_assigns_segments_to_new_users(spark, tmp_path):
    train_rows = [
        make_sale(user_name=name, price=price)
        for name, price in (("a", 10), ("b", 10), ("c", 1000))
    ]
    Segmentation.fit(compute_user_features(make_sales_df(spark, train_rows))).save(
        spark, f"{tmp_path}/segments.json"
    )
    all_features = compute_user_features(
        make_sales_df(
            spark, [*train_rows, make_sale(user_name="new", price=900, seats=5)]
        )
    )
    assignments = Segmentation.load(spark, f"{tmp_path}/segments.json").place(
        all_features
    )
    segments = dict(collect_sorted_rows(assignments, "user_name", "segment"))
    assert segments["A"] == segments["B"] != segments["C"] == segments["New"]


def test_recommendations_beat_popularity_baseline(spark, data_dir, caplog):
    seen, holdout_movies = map(movies_by_user, split_sales_at_cutoff(spark, data_dir))

    def count_hits(recommended_by_user):
        return sum(
            bool(set(movies) & holdout_movies.get(user, set()))
            for user, movies in recommended_by_user.items()
        )

    personalized = validate_recommendations(
        movie_recommendations(spark, data_dir), seen
    )
    baseline = recommend_popular_unseen(seen)
    assert count_hits(personalized) > count_hits(baseline)
    assert (
        f"{count_hits(personalized)} by taste, {count_hits(baseline)} by audience"
        in caplog.text
    )


def test_recommendations_are_complete_without_broadcast(split_spark, awkward_dir):
    seen = movies_by_user(split_sales_at_cutoff(split_spark, awkward_dir)[0])
    recommender = Recommender(
        Tables(split_spark, awkward_dir).sales(BOOKINGS), DEFAULT_CUTOFF
    )
    validate_recommendations(recommender.by_taste(), seen)
    assert validate_recommendations(
        recommender.by_audience(), seen
    ) == recommend_popular_unseen(seen)


def test_recommends_related_long_tail_movie_in_large_catalogue(spark):
    def make_bookings(movie, user_prefix, count):
        return [
            make_sale(movie=movie, user_name=f"{user_prefix}-{i}") for i in range(count)
        ]

    popular_rows = [row for i in range(1050) for row in make_bookings(f"hit{i}", i, 9)]
    rows = [
        *popular_rows,
        *make_bookings("niche a", "fan", 8),
        *make_bookings("niche b", "fan", 7),
    ]
    recommendations = Recommender(
        make_sales_df(spark, rows), DEFAULT_CUTOFF, count=1
    ).by_taste()
    assert collect_sorted_rows(
        recommendations.where("user_name = 'Fan-7'"), "movie"
    ) == [("Niche B",)]


def test_recommender_avoids_shuffling_each_booking_and_related_movie_pair(spark):
    rng = np.random.default_rng(6)
    rows = [
        make_sale(user_name=f"user {user}", movie=f"genre {user % 4} part {part}")
        for user in range(800)
        for part in rng.choice(40, 15, replace=False)
    ]
    recommender = Recommender(make_sales_df(spark, rows), DEFAULT_CUTOFF)
    assert recommender.related_movies().count() > 160 * 35
    recommendations = recommender.by_taste()
    assert count_shuffled_rows(recommendations) < 2 * len(rows)
    genres = [
        (int(user.split()[1]) % 4, int(movie.split()[1]))
        for user, movie in collect_sorted_rows(recommendations, "user_name", "movie")
    ]
    assert len(genres) == 8000 and all(
        preferred == recommended for preferred, recommended in genres
    )
