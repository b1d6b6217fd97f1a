"""Explicit schemas for the input tables. Schema inference is never used.

Required (non-nullable) fields are enforced by the wire formats. Stored tables are read permissively, so downstream
code must still handle nulls in those fields.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kerbside import steps

# Field metadata key that lists the allowed values (enum symbols) of a string field.
SYMBOLS_METADATA_KEY = "symbols"

TRAFFIC_LEVELS = ("LOW", "MEDIUM", "HIGH", "SEVERE")

_TEXT = StringType()
_INT = IntegerType()
_FLOAT = FloatType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()


def _required_fields(**field_types: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in field_types.items()
    ]


def _optional_fields(**field_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in field_types.items()]


_LOCATION = StructType(
    _required_fields(latitude=_DOUBLE, longitude=_DOUBLE)
    + _optional_fields(address=_TEXT)
    + _required_fields(city=_TEXT)
)
_RIDE_DETAILS = StructType(
    _optional_fields(
        distance_km=_FLOAT,
        estimated_duration_minutes=_INT,
        actual_duration_minutes=_INT,
        vehicle_type=_TEXT,
        base_fare=_FLOAT,
        surge_multiplier=_FLOAT,
        total_fare=_FLOAT,
    )
)
_PAYMENT = StructType(
    _optional_fields(payment_method=_TEXT, payment_status=_TEXT, payment_id=_TEXT)
)
_RATINGS = StructType(
    _optional_fields(
        user_to_driver_rating=_FLOAT,
        driver_to_user_rating=_FLOAT,
        user_comment=_TEXT,
        driver_comment=_TEXT,
    )
)
_CANCELLATION = StructType(
    _optional_fields(
        canceled_by=_TEXT, cancellation_reason=_TEXT, cancellation_fee=_FLOAT
    )
)
_TRAFFIC = StructType(
    _optional_fields(traffic_level=_TEXT, estimated_delay_minutes=_INT)
)
_DRIVER_LOCATION = StructType(
    _required_fields(latitude=_DOUBLE, longitude=_DOUBLE)
    + _optional_fields(heading=_FLOAT, speed_kmh=_FLOAT)
)

RIDE_EVENT = StructType(
    _required_fields(event_id=_TEXT, ride_id=_TEXT)
    + [
        StructField(
            "event_type",
            _TEXT,
            nullable=False,
            metadata={SYMBOLS_METADATA_KEY: list(steps.SCHEMA_EVENT_TYPES)},
        )
    ]
    + _required_fields(timestamp=_INSTANT, user_id=_TEXT)
    + _optional_fields(
        driver_id=_TEXT,
        pickup_location=_LOCATION,
        dropoff_location=_LOCATION,
        ride_details=_RIDE_DETAILS,
        payment_info=_PAYMENT,
        ratings=_RATINGS,
        cancellation_info=_CANCELLATION,
        traffic_conditions=_TRAFFIC,
        driver_location=_DRIVER_LOCATION,
    )
    + _required_fields(app_version=_TEXT, platform=_TEXT, session_id=_TEXT)
)

VENUE_EVENT = StructType(
    _required_fields(
        type=_TEXT,
        name=_TEXT,
        venue_zone=_TEXT,
        venue_location=StructType(
            _required_fields(
                latitude=_FLOAT, longitude=_FLOAT, address=_TEXT, city=_TEXT
            )
        ),
        event_start=_TEXT,
        event_end=_TEXT,
        arrivals_start=_TEXT,
        arrivals_end=_TEXT,
        departures_start=_TEXT,
        departures_end=_TEXT,
        arrival_rides=_INT,
        departure_rides=_INT,
        estimated_attendees=_INT,
    )
)

MESSAGE = StructType(
    _required_fields(message_id=LongType(), topic_partition=_INT, enqueued_at=_INSTANT)
    + _optional_fields(value=BinaryType())
)

USER_STATIC = StructType(
    _required_fields(
        user_id=_TEXT,
        first_name=_TEXT,
        last_name=_TEXT,
        age=_INT,
        gender=_TEXT,
        email=_TEXT,
        phone_number=_TEXT,
        signup_date=_TEXT,
        city=_TEXT,
    )
)

USER_DYNAMIC = StructType(
    _required_fields(
        user_id=_TEXT,
        rides_taken=_INT,
        money_spent=_DOUBLE,
        avg_rating_given=_DOUBLE,
        cancellation_rate=_DOUBLE,
        last_ride_date=_TEXT,
        last_updated=_INSTANT,
    )
    + _optional_fields(platform=_TEXT, rides_per_month=_DOUBLE)
)

DRIVER_STATIC = StructType(
    _required_fields(
        driver_id=_TEXT,
        first_name=_TEXT,
        last_name=_TEXT,
        age=_INT,
        gender=_TEXT,
        phone_number=_TEXT,
        email=_TEXT,
        license_number=_TEXT,
        vehicle=_TEXT,
    )
    + _optional_fields(vehicle_type=_TEXT, vehicle_powertrain=_TEXT)
    + _required_fields(account_creation_date=_TEXT)
)

DRIVER_DYNAMIC = StructType(
    _required_fields(
        driver_id=_TEXT,
        rating=_DOUBLE,
        no_of_rides=_INT,
        cancellation_rate=_DOUBLE,
        money_earned=_DOUBLE,
        time_driven=_DOUBLE,
        last_updated=_INSTANT,
    )
)

DISRUPTION = StructType(
    _required_fields(type=_TEXT, severity=_TEXT, event_start=_TEXT, event_end=_TEXT)
    + _optional_fields(
        weather_type=_TEXT,
        affected_zones=ArrayType(_TEXT),
        traffic_factor=_DOUBLE,
        demand_factor=_DOUBLE,
        cancellation_increase=_DOUBLE,
        duration_minutes=_INT,
        failure_rate=_DOUBLE,
        cancellation_rate=_DOUBLE,
    )
)

CITY_ZONE = StructType(
    _required_fields(
        zone_key=_TEXT,
        priority=_INT,
        name=_TEXT,
        center=ArrayType(_DOUBLE),
        radius=_DOUBLE,
    )
    + _optional_fields(
        popularity=_DOUBLE,
        business_coefficient=_DOUBLE,
        nightlife_coefficient=_DOUBLE,
        residential_coefficient=_DOUBLE,
    )
)

CALENDAR_FACTOR = StructType(_required_fields(curve=_TEXT, slot=_INT, factor=_DOUBLE))

HOLIDAY = StructType(
    _required_fields(holiday_date=DateType()) + _optional_fields(name=_TEXT)
)

TABLES = {
    "ride_events": RIDE_EVENT,
    "ride_messages": MESSAGE,
    "venue_events": VENUE_EVENT,
    "users_static": USER_STATIC,
    "users_dynamic": USER_DYNAMIC,
    "drivers_static": DRIVER_STATIC,
    "drivers_dynamic": DRIVER_DYNAMIC,
    "disruptions": DISRUPTION,
    "city_zones": CITY_ZONE,
    "calendar_factors": CALENDAR_FACTOR,
    "holidays": HOLIDAY,
}
# User and driver dimension tables. The first column of each is the entity ID.
DIMENSION_TABLES = (
    "users_static",
    "users_dynamic",
    "drivers_static",
    "drivers_dynamic",
)
