"""File sink for bulk requests, each ready to be posted to a search cluster's ``_bulk`` endpoint."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    get_json_object,
    posexplode,
    shiftright,
    split,
    substring_index,
)

from meterline.functions.documents import bulk_action
from meterline.storage.paths import PathLike, StoragePath

DOCUMENTS_PER_REQUEST = 5_000


class BulkRequestFileSink:
    """Writes one file per request, partitioned by index, with an action line and a source line per document."""

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        documents_per_request: int = DOCUMENTS_PER_REQUEST,
    ):
        if documents_per_request < 1:
            raise ValueError("a request must hold at least one document")
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.documents_per_request = documents_per_request

    def write(self, documents: DataFrame) -> int:
        """Write ``index_name`` and ``doc`` rows as requests without document ids, and return the document count.

        No shuffle is needed. Tasks open files lazily, so no request is empty, and a large index is
        written in parallel by every task that reads part of it. Fails if the output directory
        exists, since posting two sets of requests would index every trip twice.
        """
        observation = Observation()
        entries = documents.select(
            "index_name", concat_ws("\n", bulk_action(col("index_name")), "doc")
        )
        (
            entries.observe(observation, count("*").alias("documents"))
            .write.partitionBy("index_name")
            .option("maxRecordsPerFile", self.documents_per_request)
            .text(str(self.path))
        )
        return observation.get.get("documents", 0)

    def read(self) -> DataFrame:
        """Return each ``doc`` with its ``index_name``, file name (``request``) and position in the file (``place``)."""
        requests = self.spark.read.text(
            self.path.literal, wholetext=True, recursiveFileLookup=True
        )
        index_name = get_json_object(
            substring_index("value", "\n", 1), "$.index._index"
        )
        return (
            requests.select(
                index_name.alias("index_name"),
                col("_metadata.file_name").alias("request"),
                "value",
            )
            .select(
                "index_name",
                "request",
                posexplode(split("value", "\n")).alias("line", "doc"),
            )
            .filter(col("line") % 2 == 1)
            .select(
                "index_name", "doc", "request", shiftright("line", 1).alias("place")
            )
        )
