"""JSON encoding and decoding of trip search documents, and daily index naming."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    right,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)

from meterline.functions.parsing import (
    finite_or_null,
    parse_document_time,
    parse_integer,
    parse_number,
)

INDEX_PREFIX = "trip_info_"
DOCUMENT_TYPE = "_doc"

# The column-to-JSON-key mapping and timestamp format. Downstream dashboards depend on both.
DOCUMENT_KEYS = {
    "vendor_id": "vendorID",
    "pickup_ts": "puDT",
    "dropoff_ts": "doDT",
    "trip_minutes": "diffDT",
    "distance": "distance",
    "avg_speed": "avgSpeed",
    "pickup_location_id": "puLID",
    "dropoff_location_id": "doLID",
    "ingest_ts": "ts",
}
DOCUMENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

_FLOAT_COLUMNS = ("distance", "avg_speed")
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxStringLen"), str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Group 1 is the text before the next unquoted number. Group 2 is that number, which must be a complete JSON value.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])'


@cache
def encode_document() -> Column:
    """Serialize the trip in the current row as a JSON document.

    Null values are omitted, as are NaN and infinite values, which JSON cannot represent.
    """
    fields = [
        (
            finite_or_null(col(column)) if column in _FLOAT_COLUMNS else col(column)
        ).alias(key)
        for column, key in DOCUMENT_KEYS.items()
    ]
    options = {
        "timestampFormat": DOCUMENT_TIME_FORMAT,
        "timeZone": "UTC",
        "ignoreNullFields": "true",
    }
    return to_json(struct(*fields), options)


def daily_index_name(date: Column, prefix: str = INDEX_PREFIX) -> Column:
    """Return the index name for a date, e.g. ``trip_info_20240305`` for 2024-03-05."""
    return concat(lit(prefix), replace(date.cast("string"), lit("-")))


def index_date(index_name: Column, prefix: str = INDEX_PREFIX) -> Column:
    """Parse the date from a daily index name; null if the name does not match the format."""
    date = regexp_replace(
        right(index_name, lit(8)), r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"
    ).try_cast("date")
    return when(daily_index_name(date, prefix) == index_name, date)


def bulk_action(
    index_name: Column,
    doc_id: Column | None = None,
    doc_version: Column | None = None,
    document_type: str | None = DOCUMENT_TYPE,
) -> Column:
    """Build a document's bulk API action line. With ``doc_version``, only a newer version overwrites a document."""
    metadata = [
        index_name.alias("_index"),
        lit(document_type).cast("string").alias("_type"),
    ]
    if doc_id is not None:
        metadata.append(doc_id.alias("_id"))
    if doc_version is not None:
        metadata += [
            doc_version.alias("version"),
            when(doc_version.isNotNull(), "external").alias("version_type"),
        ]
    return to_json(
        struct(struct(*metadata).alias("index")), {"ignoreNullFields": "true"}
    )


def parse_document(doc: Column) -> Column:
    """Parse a document once into the struct that ``extract_valid_body`` reads.

    Spark's parser stops after the first JSON value and ignores the rest. To detect trailing text, the
    document is wrapped in an array, followed by a sentinel element containing its hash. Numbers are quoted
    first, because the parser would otherwise reformat them and reject documents with very long ones.
    """
    quoted = regexp_replace(doc, _NEXT_NUMBER_PATTERN, '$1"$2"')
    wrapped = concat(
        lit('{"items":['), quoted, lit(',{"seal":'), _end_sentinel(doc), lit("}]}")
    )
    fields_ddl = ", ".join(f"{key} string" for key in (*DOCUMENT_KEYS.values(), "seal"))
    return from_json(
        wrapped,
        f"items array<struct<{fields_ddl}>>, fault string",
        _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS,
    )


def extract_valid_body(doc: Column, parsed: Column) -> Column:
    """Return the known fields as strings; null unless the document is exactly one well-formed JSON object."""
    items = parsed["items"]
    has_valid_sentinel = (array_size(items) == 2) & (
        get(items, 1)["seal"] == _end_sentinel(doc)
    )
    return when(has_valid_sentinel & parsed["fault"].isNull(), get(items, 0))


@cache
def decode_document(
    doc_column: str, body_column: str, bare_ids: bool = True
) -> Mapping[str, Column]:
    """Decode the output of ``extract_valid_body`` into trip columns. Missing, nested or invalid values become null.

    Quoted and unquoted scalars are both accepted, except that IDs must be JSON strings if ``bare_ids`` is false.
    """
    doc, body = col(doc_column), col(body_column)

    def get_field(column: str) -> Column:
        return body[DOCUMENT_KEYS[column]]

    def parse_id(column: str) -> Column:
        looks_nested = get_field(column).substr(1, 1).isin("{", "[")
        needs_type_check = (
            looks_nested if bare_ids else _may_be_unquoted(doc, DOCUMENT_KEYS[column])
        )
        return when(
            ~needs_type_check | _is_json_string(doc, DOCUMENT_KEYS[column]),
            get_field(column),
        )

    return {
        "vendor_id": parse_id("vendor_id"),
        "pickup_ts": parse_document_time(get_field("pickup_ts")),
        "dropoff_ts": parse_document_time(get_field("dropoff_ts")),
        "trip_minutes": parse_integer(get_field("trip_minutes"), "int"),
        "distance": parse_number(get_field("distance")),
        "avg_speed": parse_number(get_field("avg_speed")),
        "pickup_location_id": parse_id("pickup_location_id"),
        "dropoff_location_id": parse_id("dropoff_location_id"),
        "ingest_ts": parse_integer(get_field("ingest_ts")),
    }


def _end_sentinel(doc: Column) -> Column:
    return xxhash64(doc).cast("string")


def _may_be_unquoted(doc: Column, key: str) -> Column:
    """Check cheaply whether the key's value may be unquoted, so that most documents skip a second parse.

    Documents with a Unicode escape always match, because an escaped key would be missed by the regex.
    """
    return doc.rlike(rf'"{key}"\s*+:\s*+[^"]') | doc.contains("\\u")


def _is_json_string(doc: Column, key: str) -> Column:
    zeroed_doc = regexp_replace(doc, _NEXT_NUMBER_PATTERN, "$1 0")
    return (
        schema_of_variant(
            from_json(zeroed_doc, f"{key} variant", _UNLIMITED_JSON_OPTIONS)[key]
        )
        == "STRING"
    )
