"""Build, decode, update and reindex trip search documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    when,
)

from meterline.functions.clock import epoch_seconds_to_date, utc_date
from meterline.functions.documents import (
    INDEX_PREFIX,
    extract_valid_body,
    daily_index_name,
    decode_document,
    encode_document,
    parse_document,
)
from meterline.operators.columns import with_columns_once
from meterline.schemas import DOCUMENT_KEY, POSITION_SCHEMA

FIRST_VERSION = 1
_ID_SEPARATOR = ":"


def processing_day_index(prefix: str = INDEX_PREFIX) -> Column:
    """Return a trip's daily index name, based on its ingestion date rather than its event date."""
    return daily_index_name(epoch_seconds_to_date(col("ingest_ts")), prefix)


def trip_documents(trips: DataFrame, prefix: str = INDEX_PREFIX) -> DataFrame:
    """Return ``index_name`` and ``doc`` for each trip, leaving the index to auto-generate the ids."""
    return trips.select(
        processing_day_index(prefix).alias("index_name"), encode_document().alias("doc")
    )


def trip_documents_with_ids(trips: DataFrame, prefix: str = INDEX_PREFIX) -> DataFrame:
    """Build documents with ids derived from the source message's partition and offset.

    This makes redelivery idempotent while preserving identical trips from different messages.
    """
    return trips.select(
        processing_day_index(prefix).alias("index_name"),
        concat_ws(_ID_SEPARATOR, *POSITION_SCHEMA.names).alias("doc_id"),
        lit(FIRST_VERSION).cast("long").alias("doc_version"),
        encode_document().alias("doc"),
    )


def source_position() -> list[Column]:
    """Parse the source message's ``partition_id`` and ``msg_offset`` from a position-based ``doc_id``."""
    id_parts = split("doc_id", _ID_SEPARATOR)
    return [
        id_parts[i].cast("long").alias(name)
        for i, name in enumerate(POSITION_SCHEMA.names)
    ]


def decode_documents(docs: DataFrame, bare_ids: bool = True) -> DataFrame:
    """Add the nine trip columns decoded from ``doc``. All are null unless ``doc`` is a complete JSON object."""
    doc = col("doc")
    parsed_df = docs.withColumn("parsed", parse_document(doc))
    bodies_df = with_columns_once(
        parsed_df, {"body": extract_valid_body(doc, col("parsed"))}
    )
    return bodies_df.withColumns(decode_document("doc", "body", bare_ids)).drop(
        "parsed", "body"
    )


def incomplete_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that are missing a required field, with a rejection ``reason``."""
    return updates.withColumn("reason", _missing_field_reason()).filter(
        isnotnull("reason")
    )


def select_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the highest-version complete update for each document, breaking ties by the greatest ``doc`` value."""
    return select_latest_documents(updates.filter(_missing_field_reason().isNull()))


def select_latest_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by index and id, keeping the highest version.

    Uses an aggregation so that hot keys are reduced map-side before the shuffle.
    """
    other_cols = [
        name
        for name in docs.columns
        if name not in (*DOCUMENT_KEY.names, "doc_version", "doc")
    ]
    latest = F.max(struct("doc_version", "doc", *other_cols))
    return (
        docs.groupBy(*DOCUMENT_KEY.names)
        .agg(latest.alias("newest"))
        .select(*DOCUMENT_KEY.names, "newest.*")
    )


def reindex_by_pickup_day(docs: DataFrame, prefix: str = INDEX_PREFIX) -> DataFrame:
    """Assign each document to the index for its pickup date, recording its source index as ``origin``.

    Documents without a parseable pickup time keep their current index. Id collisions are resolved by
    highest version, then by latest source index.
    """
    target_index = coalesce(
        daily_index_name(utc_date("pickup_ts"), prefix), col("index_name")
    )
    return (
        decode_documents(docs)
        .withColumns({"origin": col("index_name"), "index_name": target_index})
        .groupBy(*DOCUMENT_KEY.names)
        .agg(F.max(struct("doc_version", "origin", "doc")).alias("winner"))
        .select(*DOCUMENT_KEY.names, "winner.*")
    )


def _missing_field_reason() -> Column:
    return (
        when(isnull("doc_id"), "no_id")
        .when(isnull("doc_version"), "no_version")
        .when(isnull("doc"), "no_doc")
    )
