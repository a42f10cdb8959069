"""Declared schemas of the stored tables and of the nested outputs.

Nothing is inferred at read time: every reader passes one of these.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


POINT = _s(("lon", DoubleType()), ("lat", DoubleType()))
RING = ArrayType(POINT)

CONTRACT_COLUMNS = [
    "contract_id", "category", "category_desc", "name", "company", "email", "phone",
    "tax_id", "premises_type", "borough", "district", "zone", "lat", "lon", "meters",
]

SERVICE_CONTRACTS = _s(
    ("contract_id", StringType()), ("category", StringType()), ("category_desc", StringType()),
    ("name", StringType()), ("company", StringType()), ("email", StringType()),
    ("phone", StringType()), ("tax_id", LongType()), ("premises_type", StringType()),
    ("borough", StringType()), ("district", StringType()), ("zone", StringType()),
    ("lat", DoubleType()), ("lon", DoubleType()), ("meters", ArrayType(StringType())),
)

READING_COLUMNS = [
    "meter_id", "ts", "antenna", "model", "status", "register", "consumption",
    "installed_on", "charge_usd",
]

METER_READINGS = _s(
    ("meter_id", StringType()), ("ts", TimestampType()), ("antenna", IntegerType()),
    ("model", StringType()), ("status", StringType()), ("register", IntegerType()),
    ("consumption", IntegerType()), ("installed_on", DateType()),
    ("charge_usd", DecimalType(12, 2)),
)

IOT_ERRORS = _s(("meter_id", StringType()), ("ts", TimestampType()), ("error_type", StringType()))

FEED = _s(
    ("batch_id", LongType()), ("arrived_at", TimestampType()), ("file", StringType()),
    ("pos", IntegerType()), ("body", StringType()),
)

METER_ASSIGNMENTS = _s(
    ("meter_id", StringType()), ("assigned_at", TimestampType()), ("contract_id", StringType()), ("zone", StringType()),
)

SEARCH_TERMS = _s(("search_id", LongType()), ("asked_at", TimestampType()), ("term", StringType()))

DISTRICT_BOUNDARIES = _s(("name", StringType()), ("ring", RING))

AREA_SHEET = _s(
    ("row_no", IntegerType()), ("borough", StringType()), ("district", StringType()),
    ("zone", StringType()),
)

CATEGORY_SHEET = _s(("row_no", IntegerType()), ("description", StringType()), ("category", StringType()))

TABLES = {
    "service_contracts": SERVICE_CONTRACTS,
    "contract_feed": FEED,
    "meter_readings": METER_READINGS,
    "iot_errors": IOT_ERRORS,
    "reading_feed": FEED,
    "meter_assignments": METER_ASSIGNMENTS,
    "search_terms": SEARCH_TERMS,
    "district_boundaries": DISTRICT_BOUNDARIES,
    "area_sheet": AREA_SHEET,
    "category_sheet": CATEGORY_SHEET,
}

NESTED_READING = _s(
    ("meter_id", StringType()), ("model", StringType()), ("status", StringType()),
    ("ts", StringType()), ("register", IntegerType()), ("consumption", IntegerType()),
    ("charge", StringType()),
)
NESTED_READINGS = ArrayType(NESTED_READING)
