"""Spark sessions and session settings."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Spark's default Parquet timestamp type (INT96) is slower to write and has no statistics for data skipping.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# None of these settings affect results.
_RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Without this, Spark averages block sizes above 2,000 shuffle partitions and cannot detect skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}
_CACHED_PLAN_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying recommended settings not already set by the caller or the cluster."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _filter_unset_settings(
        spark, _RECOMMENDED_SETTINGS | PARQUET_SETTINGS | get_shuffle_settings(spark)
    ).items():
        spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_settings(
    spark: SparkSession, partitions: int | None = None
) -> dict[str, str]:
    """Return the shuffle partition setting, defaulting to one per core in local mode and no override on a cluster."""
    if not partitions and is_local_mode(spark):
        partitions = spark.sparkContext.defaultParallelism
    return {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the block, skipping keys that the session has already set.

    Applied keys are unset on exit rather than restored, so blocks in concurrent threads do not leak settings.
    """
    applied_settings = _filter_unset_settings(spark, settings)
    for key, value in applied_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied_settings:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so lost cache blocks are recomputed."""
    with default_settings(rows.sparkSession, _CACHED_PLAN_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, so straggler tasks and commits overlap with other work.

    Actions run in the ``spark`` session and the caller's job group. All finish before the first failure is raised.
    """

    def run_in_session(action: Callable[[], object]) -> None:
        getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
            spark._jsparkSession
        )
        action()

    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), action)
            for action in actions
        ]
    for future in futures:
        future.result()


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
