"""Definitions of the twelve gold tables: grouping keys, measures and report ordering."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from ticketlake.plans.feeds import BOOKINGS, EVENTS, MATCHES, Feed

# Audit column that records when a stored gold table was computed.
UPDATED_AT = "gold_updated_at"


@dataclass(frozen=True)
class Measure:
    """One of a group's additive totals, reported either directly or as a per-row mean."""

    total: str
    per_row: bool = False


ROWS = Measure("row_total")
REVENUE = Measure("revenue_total")
QUANTITY = Measure("quantity_total")
MEAN_REVENUE = Measure("revenue_total", per_row=True)
MEAN_QUANTITY = Measure("quantity_total", per_row=True)
MEAN_PRICE = Measure("price_total", per_row=True)


@dataclass(frozen=True, eq=False)
class GoldTable:
    """An aggregation of one feed, grouped by one silver column.

    Rows are sorted by `ranked_by` descending, or by `key` ascending if `ranked_by` is None.
    `leading` is the row limit for reports.
    """

    name: str
    feed: Feed
    key: str
    measures: Mapping[str, Measure]
    ranked_by: Measure | None
    leading: int = 20

    def column_of(self, measure: Measure) -> str | None:
        """Return the column name for a measure, or None if this table does not include it."""
        return next(
            (name for name, candidate in self.measures.items() if candidate == measure),
            None,
        )

    @property
    def mean_column(self) -> str:
        """The name of the table's only mean column."""
        return next(name for name, measure in self.measures.items() if measure.per_row)


REVENUE_PER_MOVIE = GoldTable(
    "revenue_per_movie",
    BOOKINGS,
    key="movie",
    measures={
        "total_revenue": REVENUE,
        "total_bookings": ROWS,
        "avg_ticket_price": MEAN_PRICE,
        "total_seats_sold": QUANTITY,
    },
    ranked_by=REVENUE,
)
REVENUE_PER_CITY = GoldTable(
    "revenue_per_city",
    BOOKINGS,
    key="city",
    measures={
        "total_revenue": REVENUE,
        "total_bookings": ROWS,
        "avg_booking_value": MEAN_REVENUE,
    },
    ranked_by=REVENUE,
    leading=10,
)
SEATS_PER_MOVIE = GoldTable(
    "seats_per_movie",
    BOOKINGS,
    key="movie",
    measures={
        "total_seats_sold": QUANTITY,
        "total_bookings": ROWS,
        "avg_seats_per_booking": MEAN_QUANTITY,
    },
    ranked_by=QUANTITY,
)
BOOKINGS_BY_HOUR = GoldTable(
    "bookings_by_hour",
    BOOKINGS,
    key="booking_hour",
    measures={
        "total_bookings": ROWS,
        "total_revenue": REVENUE,
        "avg_revenue_per_booking": MEAN_REVENUE,
    },
    ranked_by=None,
    leading=24,
)

REVENUE_PER_ARTIST = GoldTable(
    "revenue_per_artist",
    EVENTS,
    key="artist",
    measures={
        "total_revenue": REVENUE,
        "total_events": ROWS,
        "avg_ticket_price": MEAN_PRICE,
        "total_tickets_sold": QUANTITY,
    },
    ranked_by=REVENUE,
)
REVENUE_PER_EVENT_TYPE = GoldTable(
    "revenue_per_event_type",
    EVENTS,
    key="event_type",
    measures={
        "total_revenue": REVENUE,
        "total_events": ROWS,
        "avg_event_revenue": MEAN_REVENUE,
        "total_tickets_sold": QUANTITY,
    },
    ranked_by=REVENUE,
)
TICKETS_PER_LOCATION = GoldTable(
    "tickets_per_location",
    EVENTS,
    key="location_name",
    measures={
        "total_tickets_sold": QUANTITY,
        "total_events": ROWS,
        "avg_tickets_per_event": MEAN_QUANTITY,
        "total_revenue": REVENUE,
    },
    ranked_by=QUANTITY,
    leading=10,
)
EVENTS_BY_HOUR = GoldTable(
    "events_by_hour",
    EVENTS,
    key="event_hour",
    measures={
        "total_events": ROWS,
        "total_revenue": REVENUE,
        "avg_revenue_per_event": MEAN_REVENUE,
    },
    ranked_by=None,
    leading=24,
)

REVENUE_PER_TEAM = GoldTable(
    "revenue_per_team",
    MATCHES,
    key="team1",
    measures={
        "total_revenue": REVENUE,
        "total_matches": ROWS,
        "avg_ticket_price": MEAN_PRICE,
        "total_tickets_sold": QUANTITY,
    },
    ranked_by=REVENUE,
)
REVENUE_PER_STADIUM = GoldTable(
    "revenue_per_stadium",
    MATCHES,
    key="stadium",
    measures={
        "total_revenue": REVENUE,
        "total_matches": ROWS,
        "avg_match_revenue": MEAN_REVENUE,
        "total_tickets_sold": QUANTITY,
    },
    ranked_by=REVENUE,
)
TICKETS_PER_TEAM = GoldTable(
    "tickets_per_team",
    MATCHES,
    key="team1",
    measures={
        "total_tickets_sold": QUANTITY,
        "total_matches": ROWS,
        "avg_tickets_per_match": MEAN_QUANTITY,
    },
    ranked_by=QUANTITY,
)
MATCHES_BY_HOUR = GoldTable(
    "matches_by_hour",
    MATCHES,
    key="match_hour",
    measures={
        "total_matches": ROWS,
        "total_revenue": REVENUE,
        "avg_revenue_per_match": MEAN_REVENUE,
    },
    ranked_by=None,
    leading=24,
)

GOLD_TABLES = {
    BOOKINGS: (REVENUE_PER_MOVIE, REVENUE_PER_CITY, SEATS_PER_MOVIE, BOOKINGS_BY_HOUR),
    EVENTS: (
        REVENUE_PER_ARTIST,
        REVENUE_PER_EVENT_TYPE,
        TICKETS_PER_LOCATION,
        EVENTS_BY_HOUR,
    ),
    MATCHES: (REVENUE_PER_TEAM, REVENUE_PER_STADIUM, TICKETS_PER_TEAM, MATCHES_BY_HOUR),
}
