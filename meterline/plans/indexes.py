"""Plans that build, read and maintain the document indexes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, from_json, lit, when

from meterline.jobs import indexing
from meterline.operators.documents import (
    decode_documents,
    trip_documents_with_ids,
    source_position,
    trip_documents,
)
from meterline.operators.reconciliation import TRIP_KEY
from meterline.operators.trips import enrich_messages
from meterline.schemas import DOCUMENT, DOCUMENT_KEY, REJECTED_DOCUMENT, TRIP_SCHEMA
from meterline.sinks.bulk_requests import DOCUMENTS_PER_REQUEST, BulkRequestFileSink
from meterline.sinks.document_index import DocumentIndex
from meterline.sinks.log_table import LogTable
from meterline.sources.datasets import read_table
from meterline.storage.delivery import Delivery
from meterline.storage.scratch import create_scratch_dir

RETENTION_START_DATE = date(2024, 3, 1)


def trip_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each trip from the input topic as a JSON document and return the contents of the daily indexes."""
    index = DocumentIndex(spark, create_scratch_dir(spark, "index"))
    index.add(
        trip_documents_with_ids(
            enrich_messages(read_table(spark, data_dir, "trip_messages"))
        )
    )
    return index.read().select(*source_position(), "index_name", "doc")


def encode_trip_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored trip to a JSON document and return it with its daily index name."""
    return trip_documents(read_table(spark, data_dir, "stored_trips"))


def decode_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse indexed documents into the trip schema, with nulls for unparseable fields."""
    return decode_documents(read_table(spark, data_dir, "index_documents")).select(
        *DOCUMENT_KEY.names, *TRIP_SCHEMA.names
    )


def bulk_index_requests(
    spark: SparkSession, data_dir: str, per_request: int = DOCUMENTS_PER_REQUEST
) -> DataFrame:
    """Write bulk requests that rebuild the indexes from the trip table and summarize them per index."""
    request_sink = BulkRequestFileSink(
        spark, create_scratch_dir(spark, "bulk") / "requests", per_request
    )
    indexing.rebuild_indexes(read_table(spark, data_dir, "stored_trips"), request_sink)
    entries = request_sink.read().withColumn(
        "doc", from_json("doc", "diffDT int, ts bigint")
    )
    return entries.groupBy("index_name").agg(
        count("*").alias("documents"),
        F.sum("doc.diffDT").alias("total_minutes"),
        F.min("doc.ts").alias("first_ts"),
        F.max("doc.ts").alias("last_ts"),
        count_if(col("place") == 0).alias("requests"),
    )


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending updates into the indexes and return every document with its merge outcome."""
    scratch_dir = create_scratch_dir(spark, "upsert")
    index = DocumentIndex(spark, scratch_dir / "index")
    delivery = Delivery()
    index.add(read_table(spark, data_dir, "index_documents"))
    quarantine = LogTable(spark, scratch_dir / "quarantine", REJECTED_DOCUMENT)
    indexing.upsert(
        read_table(spark, data_dir, "document_updates"), index, quarantine, delivery
    )
    outcome = when(col("origin") == delivery.label, col("action")).otherwise("kept")
    return index.read().select(*DOCUMENT.names, outcome.alias("outcome"))


def repair_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bulk requests for stored trips missing from the indexes and return those trips."""
    trips = read_table(spark, data_dir, "stored_trips")
    documents = read_table(spark, data_dir, "index_documents")
    request_sink = BulkRequestFileSink(
        spark, create_scratch_dir(spark, "repair") / "requests"
    )
    return indexing.repair_indexes(trips, documents, request_sink).select(
        *TRIP_KEY, "index_name", "ingest_ts"
    )


def reindex_by_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex documents into new daily indexes by pickup date."""
    target_index = DocumentIndex(spark, create_scratch_dir(spark, "reindex"))
    indexing.reindex(read_table(spark, data_dir, "index_documents"), target_index)
    return target_index.read().select(
        col("index_name").alias("target_index"),
        "doc_id",
        col("origin").alias("source_index"),
        "doc_version",
        "doc",
    )


def expire_daily_indexes(
    spark: SparkSession, data_dir: str, keep_from: date = RETENTION_START_DATE
) -> DataFrame:
    """Archive expired daily indexes to the cold table and return every document with its location in ``held_in``."""
    scratch_dir = create_scratch_dir(spark, "expire")
    index = DocumentIndex(spark, scratch_dir / "index")
    cold_table = LogTable(spark, scratch_dir / "cold", DOCUMENT)
    index.add(read_table(spark, data_dir, "index_documents"))
    indexing.expire(index, cold_table, keep_from)
    retained_documents = index.read().select(
        *DOCUMENT.names, lit("index").alias("held_in")
    )
    return retained_documents.unionByName(
        cold_table.read().withColumn("held_in", lit("cold"))
    )
