"""Builders for small test inputs. All trips, lines and documents here are synthetic."""

from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterline import schemas

RAW_HEADER = "VendorID,pickup,dropoff,passengers,miles,rate,flag,from,to,payment,fare,extra,tax,tip,tolls,a,total,b"


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_raw_line(
    vendor: str = "2",
    pickup: str = "2024-03-05 07:04:09",
    dropoff: str = "2024-03-05 07:08:57",
    distance: str = "1.20",
    origin: str = "41",
    destination: str = "87",
    flag: str = "N",
) -> str:
    """Build a raw CSV line. Defaults to a 288-second trip (4 whole minutes, giving 18 miles per hour)."""
    return f"{vendor},{pickup},{dropoff},1,{distance},1,{flag},{origin},{destination},1,7,1,0.5,2,0,0.3,10.8,0"


def make_stored_trip(**overrides) -> dict:
    return {
        "vendor_id": "2",
        "pickup_ts": at("2024-02-05 07:04:09"),
        "dropoff_ts": at("2024-02-05 07:08:57"),
        "trip_minutes": 4,
        "distance": 1.2,
        "avg_speed": 18.0,
        "pickup_location_id": "41",
        "dropoff_location_id": "87",
        "ingest_ts": int(at("2024-02-05 07:09:00").timestamp()),
    } | overrides


def make_message_rows(
    values: list[str | None],
    first_offset: int = 0,
    arrived: str = "2024-03-05 07:09:00",
) -> list[tuple]:
    return [
        (0, first_offset + i, at(arrived), None, value)
        for i, value in enumerate(values)
    ]


def make_arrow_table(rows: list[tuple | dict], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[tuple | dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_messages_df(
    spark: SparkSession, values: list[str | None], **kwargs
) -> DataFrame:
    return make_df(spark, make_message_rows(values, **kwargs), schemas.MESSAGE_SCHEMA)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(
        spark,
        list(enumerate(values)),
        schemas.make_schema(place="long", value=data_type),
    ).repartition(1)
    return [
        result for _, result in collect_rows(df.select("place", function(col("value"))))
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def write_files(root: Path, text_by_path: dict[str, str]) -> Path:
    for relative_path, text in text_by_path.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(text.encode())
    return root


class Outage(RuntimeError):
    """A simulated failure injected by a test."""


def fail(*arguments, **options) -> None:
    raise Outage
