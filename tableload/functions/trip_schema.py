"""Declared schemas of the taxi trip feeds."""

from __future__ import annotations

from tableload.functions.values import BIGINT, DOUBLE, STRING, TIMESTAMP

# Column names of a yellow-cab monthly CSV file, in the order its header lists them.
YELLOW_FIELDS: tuple[str, ...] = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
)

# Declared type of each yellow column, bound by name.  Integers are nullable
# 64-bit, amounts are doubles, the flag stays text.
YELLOW_TYPES: dict[str, str] = {
    "VendorID": BIGINT,
    "passenger_count": BIGINT,
    "trip_distance": DOUBLE,
    "RatecodeID": BIGINT,
    "store_and_fwd_flag": STRING,
    "PULocationID": BIGINT,
    "DOLocationID": BIGINT,
    "payment_type": BIGINT,
    "fare_amount": DOUBLE,
    "extra": DOUBLE,
    "mta_tax": DOUBLE,
    "tip_amount": DOUBLE,
    "tolls_amount": DOUBLE,
    "improvement_surcharge": DOUBLE,
    "total_amount": DOUBLE,
    "congestion_surcharge": DOUBLE,
}

# Yellow columns parsed as wall-clock timestamps; a load fails without them.
YELLOW_TIMESTAMPS: tuple[str, ...] = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def yellow_declared() -> dict[str, str]:
    """Every declared yellow column with its type, timestamps included."""
    out = dict(YELLOW_TYPES)
    out.update({c: TIMESTAMP for c in YELLOW_TIMESTAMPS})
    return out


# Charge components whose sum should equal total_amount.
CHARGE_COMPONENTS: tuple[str, ...] = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge",
)

# Columns yellow and green trips share, with the type both are widened to.
SHARED_TRIP_COLUMNS: tuple[tuple[str, str], ...] = (
    ("VendorID", BIGINT), ("store_and_fwd_flag", STRING), ("RatecodeID", BIGINT),
    ("PULocationID", BIGINT), ("DOLocationID", BIGINT), ("passenger_count", BIGINT),
    ("trip_distance", DOUBLE), ("fare_amount", DOUBLE), ("extra", DOUBLE),
    ("mta_tax", DOUBLE), ("tip_amount", DOUBLE), ("tolls_amount", DOUBLE),
    ("improvement_surcharge", DOUBLE), ("total_amount", DOUBLE),
    ("payment_type", BIGINT), ("congestion_surcharge", DOUBLE),
)
