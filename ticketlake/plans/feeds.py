"""The three ticketing feeds.

Every feed carries sales with the same structure (an id, three names, a quantity, a price and a
timestamp) under its own column names. Jobs are written once against :class:`Feed`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maps column names to the JSON field names that producers use, where they differ.
_JSON_NAMES = {"user_name": "user", "location_name": "location"}

# Separates the parts of a composite routing key.
KEY_SEPARATOR = "_vs_"


@dataclass(frozen=True)
class Feed:
    """A stream of sales and its column names."""

    name: str
    topic: str
    route: str
    id_column: str
    name_columns: tuple[str, ...]
    key_columns: tuple[str, ...]
    place_column: str
    quantity: str
    amount: str
    time_prefix: str
    optional_names: tuple[str, ...] = ()
    # Optional payload fields added to a lake's schema, with their SQL types. Excluded from feed equality.
    added_fields: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def event_time(self) -> str:
        """The name of the event time column, which records the sale time by the producer's clock."""
        return self.time_part("timestamp")

    @property
    def required_names(self) -> tuple[str, ...]:
        """The name columns that must be non-null for a sale to reach silver."""
        return tuple(
            name for name in self.name_columns if name not in self.optional_names
        )

    @property
    def payload_types(self) -> dict[str, str]:
        """The seven columns parsed from a message's payload, with their SQL types."""
        string_columns = dict.fromkeys((self.id_column, *self.name_columns), "string")
        return {
            **string_columns,
            self.quantity: "int",
            "price": "int",
            self.event_time: "timestamp",
        }

    def time_part(self, part: str) -> str:
        """Return the column name for one part of the event time, such as its hour."""
        return f"{self.time_prefix}_{part}"

    def json_name(self, column: str) -> str:
        """Return the name of the JSON payload field that a column is read from."""
        return (
            "timestamp"
            if column == self.event_time
            else _JSON_NAMES.get(column, column)
        )


# Each feed's topic, routing label and column names, as used by its producers and consumers.
BOOKINGS = Feed(
    name="bookings",
    topic="movies",
    route="MOVIE BOOKING",
    id_column="booking_id",
    name_columns=("user_name", "movie", "city"),
    optional_names=("city",),
    key_columns=("movie",),
    place_column="city",
    quantity="seats",
    amount="total_amount",
    time_prefix="booking",
)

EVENTS = Feed(
    name="events",
    topic="events",
    route="EVENT BOOKING",
    id_column="event_id",
    name_columns=("event_type", "artist", "location_name"),
    key_columns=("event_type",),
    place_column="location_name",
    quantity="tickets",
    amount="total_revenue",
    time_prefix="event",
)

MATCHES = Feed(
    name="matches",
    topic="ipl2026",
    route="IPL MATCH",
    id_column="match_id",
    name_columns=("team1", "team2", "stadium"),
    key_columns=("team1", "team2"),
    place_column="stadium",
    quantity="tickets_sold",
    amount="total_revenue",
    time_prefix="match",
)

FEEDS = (BOOKINGS, EVENTS, MATCHES)
