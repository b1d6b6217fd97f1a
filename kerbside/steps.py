"""Ride lifecycle event types, as they appear in the ``event_type`` field."""

REQUESTED = "RIDE_REQUESTED"
ASSIGNED = "DRIVER_ASSIGNED"
ARRIVED = "DRIVER_ARRIVED"
STARTED = "RIDE_STARTED"
COMPLETED = "RIDE_COMPLETED"
PAID = "PAYMENT_COMPLETED"
USER_RATED = "USER_RATED_DRIVER"
DRIVER_RATED = "DRIVER_RATED_USER"
USER_CANCELED = "RIDE_CANCELED_BY_USER"
DRIVER_CANCELED = "RIDE_CANCELED_BY_DRIVER"
SYSTEM_CANCELED = "RIDE_CANCELED_BY_SYSTEM"

# Reports treat user and driver cancellations as terminal, but not system cancellations.
CANCELED = (USER_CANCELED, DRIVER_CANCELED)
TERMINAL_EVENT_TYPES = (COMPLETED, *CANCELED)

# Event types allowed by the ride schema. Avro encodes enums by index, so this order is part of the wire format.
SCHEMA_EVENT_TYPES = (
    REQUESTED,
    ASSIGNED,
    STARTED,
    COMPLETED,
    USER_CANCELED,
    DRIVER_CANCELED,
    ARRIVED,
    PAID,
    USER_RATED,
    DRIVER_RATED,
)

# Maps each event type to the types that may directly follow it.
VALID_TRANSITIONS = {
    REQUESTED: (ASSIGNED, USER_CANCELED, SYSTEM_CANCELED),
    ASSIGNED: (ARRIVED, DRIVER_CANCELED),
    ARRIVED: (STARTED,),
    STARTED: (COMPLETED,),
    COMPLETED: (PAID,),
    PAID: (USER_RATED, DRIVER_RATED),
    USER_RATED: (DRIVER_RATED,),
    DRIVER_RATED: (),
    USER_CANCELED: (),
    DRIVER_CANCELED: (),
    SYSTEM_CANCELED: (),
}
