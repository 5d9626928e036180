"""All-pairs shortest travel times, computed from the median durations of frequent routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, shiftleft, shiftright

from meterline.operators.routes import travel_times
from meterline.operators.traffic import DEFAULT_LIMITS, TripLimits
from meterline.storage.scratch import materialize, write_scratch_table

PAIR_KEYS = ["from_location_id", "to_location_id"]

# A path's cost is packed into one integer, with minutes in the high bits and the link count in the low
# bits. Costs are additive, and the minimum cost selects the fastest path, breaking ties by fewest links.
_LINK_BITS = 24


def build_frequent_links(
    trips: DataFrame, min_trips: int = 3, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return routes between distinct locations with at least ``min_trips`` trips, and their median ``direct_minutes``."""
    cross_location_trips = trips.filter(
        col("pickup_location_id") != col("dropoff_location_id")
    )
    return (
        travel_times(cross_location_trips, limits)
        .filter(col("trips") >= min_trips)
        .select(
            col("pickup_location_id").alias("from_location_id"),
            col("dropoff_location_id").alias("to_location_id"),
            col("median_minutes").alias("direct_minutes"),
        )
    )


def find_shortest_paths(links: DataFrame) -> DataFrame:
    """Return ``fastest_minutes``, the hop count ``links`` and any ``direct_minutes`` for each connected location pair.

    Each iteration adds one link to only the paths that improved in the previous iteration, until convergence.
    The best paths are checkpointed after every iteration, so losing an executor costs at most one iteration.
    """
    cost = shiftleft(col("direct_minutes").cast("long"), _LINK_BITS) + 1
    edges = paths = materialize(
        links.withColumns({"cost": cost, "improved": lit(True)}), "links"
    )
    prev_checkpoint = None
    while not paths.filter("improved").isEmpty():
        checkpoint = write_scratch_table(
            _keep_min_cost_paths(paths, _extend_paths(paths.filter("improved"), edges)),
            "chains",
        )
        if prev_checkpoint:
            prev_checkpoint.release()
        paths = checkpoint.rows
        prev_checkpoint = checkpoint
    return paths.select(
        *PAIR_KEYS,
        shiftright("cost", _LINK_BITS).alias("fastest_minutes"),
        col("cost").bitwiseAND((1 << _LINK_BITS) - 1).cast("int").alias("links"),
        "direct_minutes",
    )


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each path by one link, returning the candidate cost as ``offer``.

    The input is small but fans out in the join, so it is repartitioned by origin first. All candidates for
    a pair are then produced in one task, where partial aggregation keeps only the cheapest.
    """
    next_hops = edges.select(
        col("from_location_id").alias("stop"),
        "to_location_id",
        col("cost").alias("step"),
    )
    return (
        paths.select("from_location_id", col("to_location_id").alias("stop"), "cost")
        .repartition(
            paths.sparkSession.sparkContext.defaultParallelism, "from_location_id"
        )
        .join(next_hops, "stop")
        .filter(col("from_location_id") != col("to_location_id"))
        .select(*PAIR_KEYS, (col("cost") + col("step")).alias("offer"))
    )


def _keep_min_cost_paths(best_paths: DataFrame, candidates: DataFrame) -> DataFrame:
    current_cost = F.min("cost")
    candidate_cost = F.min("offer")
    return (
        best_paths.unionByName(candidates, allowMissingColumns=True)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min("direct_minutes").alias("direct_minutes"),
            least(current_cost, candidate_cost).alias("cost"),
            coalesce(candidate_cost < current_cost, current_cost.isNull()).alias(
                "improved"
            ),
        )
    )
