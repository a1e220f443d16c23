"""Source table schemas and shared column name constants."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
# Taxi meters record local wall-clock time, so all timestamps in this library are timezone-naive.
TIMESTAMP_NTZ = TimestampNTZType()


def schema_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The columns of a published trip file, in file order.
TRIP_SCHEMA = schema_of(
    vendorid=INT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    ratecodeid=LONG,
    store_and_fwd_flag=TEXT,
    pulocationid=INT,
    dolocationid=INT,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
)
DELIVERED_TRIP_SCHEMA = StructType([StructField("delivery_id", LONG), *TRIP_SCHEMA])
DELIVERY_SCHEMA = schema_of(
    delivery_id=LONG,
    file_name=TEXT,
    file_month=TEXT,
    fetched_at=TIMESTAMP_NTZ,
    status=TEXT,
    detail=TEXT,
)
ZONE_SCHEMA = schema_of(locationid=LONG, borough=TEXT, zone=TEXT, service_zone=TEXT)
ZONE_UPDATE_SCHEMA = StructType(
    [*ZONE_SCHEMA, *schema_of(valid_from=TIMESTAMP_NTZ, update_id=LONG)]
)
LOOKUP_LINE_SCHEMA = schema_of(line_id=LONG, edition=INT, line_no=INT, line_text=TEXT)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
MONTH = "pickup_month"
DATE = "pickup_date"
ZONE_KEY = "locationid"

TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")
ROUTE_KEY = ("pulocationid", "dolocationid")
# Records have no ID, so these columns form the natural key of a ride.
RIDE_KEY = ("vendorid", PICKUP_TIME, DROPOFF_TIME, *ROUTE_KEY)
# The amounts that should add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Zones are a role-playing dimension. Each role maps a column prefix to the trip's zone foreign key.
PICKUP_ROLE = {"pu": "pulocationid"}
DROPOFF_ROLE = {"do": "dolocationid"}
ZONE_ROLES = PICKUP_ROLE | DROPOFF_ROLE
ROLE_COLUMNS = tuple(
    f"{role}_{name}" for role in ZONE_ROLES for name in ZONE_ATTRIBUTES
)
SILVER_SCHEMA = StructType(
    [*TRIP_SCHEMA, *(StructField(name, TEXT) for name in ROLE_COLUMNS)]
)
SILVER_COLUMNS = tuple(SILVER_SCHEMA.names)
MONTHLY_SILVER_SCHEMA = StructType([*SILVER_SCHEMA, StructField(MONTH, TEXT)])
