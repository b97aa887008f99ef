"""Declared schemas of the seven stored hotel tables and the five incoming feeds.

Every rule declared for the tables is kept here as data, so
validation jobs (``hostelry.operators.quality``) and ingest jobs read one source of truth.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

STORED_TABLES = (
    "client",
    "suite_type",
    "suite_type_spec",
    "suite",
    "service",
    "reservation",
    "service_request",
)

FEEDS = ("guest_batch", "booking_batch", "request_batch", "service_batch", "stay_change")


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "client": _struct(
        ("passport_number", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("birth_date", T.DateType()),
        ("permanent_residence", T.StringType()),
        ("temporary_residence", T.StringType()),
        ("phone_number", T.StringType()),
        ("email", T.StringType()),
        ("registration_date", T.TimestampNTZType()),
    ),
    "suite_type": _struct(
        ("id", T.LongType()),
        ("name", T.StringType()),
        ("capacity", T.IntegerType()),
        ("price", MONEY),
    ),
    "suite_type_spec": _struct(
        ("suite_type_id", T.LongType()),
        ("suite_variant", T.StringType()),
        ("beds_count", T.IntegerType()),
        ("rooms_count", T.IntegerType()),
    ),
    "suite": _struct(
        ("suite_number", T.IntegerType()),
        ("suite_type_id", T.LongType()),
        ("suite_status", T.ShortType()),
    ),
    "service": _struct(
        ("id", T.LongType()),
        ("service_name", T.StringType()),
        ("service_price", MONEY),
        ("service_status", T.ShortType()),
    ),
    "reservation": _struct(
        ("id", T.LongType()),
        ("client_passport", T.StringType()),
        ("suite_number", T.IntegerType()),
        ("arrival", T.DateType()),
        ("departure", T.DateType()),
        ("payment_option", T.StringType()),
        ("sum", MONEY),
    ),
    "service_request": _struct(
        ("id", T.LongType()),
        ("service_request_date", T.DateType()),
        ("service_id", T.LongType()),
        ("reservation_id", T.LongType()),
    ),
    "guest_batch": _struct(
        ("seq", T.LongType()),
        ("sent_at", T.TimestampNTZType()),
        ("passport_number", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("birth_date", T.StringType()),
        ("permanent_residence", T.StringType()),
        ("temporary_residence", T.StringType()),
        ("phone_number", T.StringType()),
        ("email", T.StringType()),
    ),
    "booking_batch": _struct(
        ("seq", T.LongType()),
        ("sent_at", T.TimestampNTZType()),
        ("client_passport", T.StringType()),
        ("suite_number", T.IntegerType()),
        ("arrival", T.StringType()),
        ("departure", T.StringType()),
        ("payment_option", T.StringType()),
    ),
    "request_batch": _struct(
        ("seq", T.LongType()),
        ("sent_at", T.TimestampNTZType()),
        ("service_request_date", T.StringType()),
        ("service_id", T.LongType()),
        ("reservation_id", T.LongType()),
    ),
    "service_batch": _struct(
        ("seq", T.LongType()),
        ("sent_at", T.TimestampNTZType()),
        ("service_name", T.StringType()),
        ("service_price", MONEY),
        ("service_status", T.StringType()),
    ),
    "stay_change": _struct(
        ("seq", T.LongType()),
        ("sent_at", T.TimestampNTZType()),
        ("reservation_id", T.LongType()),
        ("suite_number", T.IntegerType()),
        ("arrival", T.DateType()),
        ("departure", T.DateType()),
        ("payment_option", T.StringType()),
    ),
}

# Row key of each table: its first column; feeds are keyed by arrival order.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}
for _feed in FEEDS:
    KEYS[_feed] = "seq"

# Declared widths in UTF-8 bytes, per table and column.
_CLIENT_WIDTHS = {
    "passport_number": 16,
    "first_name": 32,
    "last_name": 32,
    "permanent_residence": 128,
    "temporary_residence": 128,
    "phone_number": 16,
    "email": 64,
}
_RESERVATION_WIDTHS = {"client_passport": 16, "payment_option": 4}
_SERVICE_WIDTHS = {"service_name": 255}
WIDTHS: dict[str, dict[str, int]] = {
    "client": _CLIENT_WIDTHS,
    "guest_batch": _CLIENT_WIDTHS,
    "suite_type": {"name": 255},
    "suite_type_spec": {"suite_variant": 255},
    "service": _SERVICE_WIDTHS,
    "service_batch": _SERVICE_WIDTHS,
    "reservation": _RESERVATION_WIDTHS,
    "booking_batch": _RESERVATION_WIDTHS,
}

_GUEST_COLUMNS = [
    "passport_number",
    "first_name",
    "last_name",
    "birth_date",
    "permanent_residence",
    "temporary_residence",
    "phone_number",
    "email",
]
# Columns declared NOT NULL; an empty string also counts as missing.
REQUIRED: dict[str, list[str]] = {
    "client": _GUEST_COLUMNS,
    "suite_type": ["id", "name", "capacity", "price"],
    "suite_type_spec": ["suite_type_id", "suite_variant", "beds_count", "rooms_count"],
    "suite": ["suite_number"],
    "service": ["id", "service_name", "service_price", "service_status"],
    "reservation": [
        "id",
        "client_passport",
        "suite_number",
        "arrival",
        "departure",
        "payment_option",
        "sum",
    ],
    "service_request": ["id", "service_request_date", "service_id", "reservation_id"],
    "guest_batch": _GUEST_COLUMNS,
    "booking_batch": ["client_passport", "suite_number", "arrival", "departure", "payment_option"],
    "request_batch": ["service_request_date", "service_id", "reservation_id"],
    "service_batch": ["service_name", "service_price", "service_status"],
}

# Columns whose values together identify a row besides its key.
UNIQUE_KEYS: dict[str, list[str]] = {
    "suite_type": ["name"],
    "suite_type_spec": ["suite_variant", "beds_count", "rooms_count"],
}

# Allowed value sets (CHECK ... IN), compared exactly.
SUITE_VARIANTS = ("ROOM", "APARTMENT")
STATUSES = (0, 1)
PAYMENT_OPTIONS = ("CASH", "CARD")

# Suite numbers are four digits whose first digit is the floor.
SUITE_NUMBER_MIN = 1001
SUITE_NUMBER_MAX = 9998

# Contact formats, anchored at the very end of the text (no final newline allowed).
PHONE_PATTERN = r"^\+?[0-9]+\z"
EMAIL_PATTERN = r"^[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+\z"

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("suite_type_spec", "suite_type_id", "suite_type", "id"),
    ("suite", "suite_type_id", "suite_type", "id"),
    ("reservation", "client_passport", "client", "passport_number"),
    ("reservation", "suite_number", "suite", "suite_number"),
    ("service_request", "service_id", "service", "id"),
    ("service_request", "reservation_id", "reservation", "id"),
    ("booking_batch", "client_passport", "client", "passport_number"),
    ("booking_batch", "suite_number", "suite", "suite_number"),
    ("request_batch", "service_id", "service", "id"),
    ("request_batch", "reservation_id", "reservation", "id"),
)


class Tables:
    """The seven stored tables as lazy DataFrames.

    Tables can be given directly, or read on first use through ``loader`` (a function of
    the table name), so a job that touches two tables never opens the other five."""

    __slots__ = ("_frames", "_loader")

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(STORED_TABLES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        if loader is None and len(frames) != len(STORED_TABLES):
            raise TypeError(f"missing tables: {sorted(set(STORED_TABLES) - set(frames))}")
        self._frames = dict(frames)
        self._loader = loader

    def get(self, name: str) -> DataFrame:
        if name not in STORED_TABLES:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in STORED_TABLES:
            return self.get(name)
        raise AttributeError(name)

    def replace(self, **changes: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames.update(changes)
        return Tables(self._loader, **frames)
