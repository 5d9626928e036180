"""Schemas for all job input and output records."""

from pyspark.sql.types import DataType, StructType


def make_schema(*base_schemas: StructType, **fields: str | DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given ``name="type"`` fields."""
    schema = StructType(
        [field for base_schema in base_schemas for field in base_schema.fields]
    )
    for name, data_type in fields.items():
        schema.add(name, data_type)
    return schema


# A message's partition and offset. Trips have no natural key, so this also identifies a trip.
POSITION_SCHEMA = make_schema(partition_id="long", msg_offset="long")
MESSAGE_SCHEMA = make_schema(
    POSITION_SCHEMA, arrived_at="timestamp", msg_key="string", msg_value="string"
)
COMMIT_SCHEMA = make_schema(
    partition_id="long", next_offset="long", committed_at="timestamp"
)
FILE_LINE_SCHEMA = make_schema(object_key="string", line_no="long", line_text="string")

MEASURED_TRIP_SCHEMA = make_schema(
    vendor_id="string",
    pickup_ts="timestamp",
    dropoff_ts="timestamp",
    trip_minutes="integer",
    distance="float",
    avg_speed="float",
    pickup_location_id="string",
    dropoff_location_id="string",
)
TRIP_SCHEMA = make_schema(MEASURED_TRIP_SCHEMA, ingest_ts="long")
ROUTE = make_schema(pickup_location_id="string", dropoff_location_id="string")

DOCUMENT_KEY = make_schema(index_name="string", doc_id="string")
DOCUMENT = make_schema(DOCUMENT_KEY, doc_version="long", doc="string")

HOURLY_CELLS = make_schema(series_id="long", hourly="string", trading_volume="string")
FORECAST_REQUEST = make_schema(
    request_id="long", series_id="long", target_hour="integer"
)

REJECTED_MESSAGE = make_schema(POSITION_SCHEMA, msg_value="string", reason="string")
REJECTED_LINE = make_schema(object_key="string", line_text="string", reason="string")
REJECTED_DOCUMENT = make_schema(DOCUMENT, reason="string")
REJECTED_CELLS = make_schema(
    source_file="string", hourly="string", trading_volume="string", reason="string"
)
