"""Automatic restarts for streaming jobs after broker and storage outages."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql.streaming import StreamingQuery

_POLL_INTERVAL_SECONDS = 1
_MAX_BACKOFF_SECONDS = 300

log = logging.getLogger(__name__)


def supervise_jobs(
    jobs: Mapping[str, Callable[[], StreamingQuery]],
    *,
    until_idle: bool = False,
    max_failures: int = 10,
    first_pause_seconds: float = 1.0,
) -> Counter[str]:
    """Run jobs concurrently, restart failed ones from their checkpoints, and return the restart counts.

    Retries use exponential backoff. If a job fails ``max_failures`` times without completing a batch
    in between, all jobs are stopped and the error is raised. With ``until_idle``, the jobs stop once
    each, in the order given, has caught up with its input.
    """
    queries: dict[str, StreamingQuery] = {}
    restarts: Counter[str] = Counter()
    failures: Counter[str] = Counter()

    def poll_job(name: str) -> bool:
        try:
            if name not in queries:
                restarts[name] += 1
                queries[name] = jobs[name]()
            _poll_query(queries[name], until_idle)
        except Exception as error:
            failed_query = queries.pop(name, None)
            if failed_query:
                failed_query.stop()
            failures[name] = (
                1 if failed_query and failed_query.lastProgress else failures[name] + 1
            )
            if failures[name] >= max_failures:
                raise
            backoff_seconds = min(
                first_pause_seconds * 2 ** (failures[name] - 1), _MAX_BACKOFF_SECONDS
            )
            log.warning(
                "%s failed and starts again in %.1f s: %s",
                name,
                backoff_seconds,
                str(error).partition("\n")[0],
            )
            time.sleep(backoff_seconds)
            return False
        return True

    try:
        # Fail fast on the initial start: an error here means misconfiguration, which a retry would not fix.
        for name, start_job in jobs.items():
            queries[name] = start_job()
        while True:
            healthy = [poll_job(name) for name in jobs]
            if all(healthy) and (
                until_idle or all(map(_has_finished, queries.values()))
            ):
                return restarts
    finally:
        for query in queries.values():
            query.stop()


def _poll_query(query: StreamingQuery, until_idle: bool) -> None:
    if until_idle:
        # Call twice: the first call can return based on a source poll that was already in progress.
        query.processAllAvailable()
        query.processAllAvailable()
    else:
        query.awaitTermination(_POLL_INTERVAL_SECONDS)


def _has_finished(query: StreamingQuery) -> bool:
    return not query.isActive and query.exception() is None
