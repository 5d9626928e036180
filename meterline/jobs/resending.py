"""Resend records that never reached the output topic."""

from pyspark.sql import DataFrame

from meterline.operators.reconciliation import unsent_trips
from meterline.sources.topics import Topic
from meterline.storage.scratch import materialize


def repair_topic(trips: DataFrame, topic: Topic, retention_start: int) -> DataFrame:
    """Send one unkeyed record per stored trip missing from the topic's retention window, and return those trips.

    ``retention_start`` is the oldest ingestion time the topic retains, in epoch seconds. Reruns are idempotent.
    """
    missing_trips = materialize(
        unsent_trips(trips, topic.read(), retention_start), "unsent"
    )
    if not missing_trips.isEmpty():
        topic.send(missing_trips.select("msg_value"))
    return missing_trips
