"""A model that predicts trip duration from features available at pickup time."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    floor,
    from_json,
    greatest,
    least,
    lit,
    log,
    log2,
    pmod,
    when,
)

from meterline.functions.clock import HOURS_PER_DAY, day_of_week, hour_of_day
from meterline.operators.traffic import DEFAULT_LIMITS, TripLimits
from meterline.session import cached
from meterline.storage.paths import PathLike, StoragePath

_DISTANCE_BANDS = 80
_BANDS_PER_DOUBLING = 5
_LOCATION_BUCKETS = 4_096
_FRIDAY = 5


class Factor(NamedTuple):
    """A categorical trip feature with a fixed number of ``levels``.

    ``half_trust`` controls shrinkage: a level observed in that many trips has its effect halved.
    """

    level: Callable[[], Column]
    levels: int
    half_trust: int


def _distance_band() -> Column:
    band = floor(log2("distance") * _BANDS_PER_DOUBLING) + _DISTANCE_BANDS // 2
    return least(greatest(band, lit(0)), lit(_DISTANCE_BANDS - 1)).cast("int")


def _time_slot() -> Column:
    return hour_of_day("pickup_ts") + when(
        day_of_week("pickup_ts") > _FRIDAY, HOURS_PER_DAY
    ).otherwise(0)


def _location_factor(column: str) -> Factor:
    return Factor(
        lambda: pmod(F.hash(column), lit(_LOCATION_BUCKETS)),
        _LOCATION_BUCKETS,
        half_trust=100,
    )


# Factors are fitted in this order. Factors in the same stage share one scan of the trips.
_STAGES = (
    {
        "overall": Factor(lambda: lit(0), 1, half_trust=0),
        "distance": Factor(_distance_band, _DISTANCE_BANDS, half_trust=1),
        "time": Factor(_time_slot, 2 * HOURS_PER_DAY, half_trust=5),
    },
    {
        "pickup": _location_factor("pickup_location_id"),
        "dropoff": _location_factor("dropoff_location_id"),
    },
)
FACTORS = {name: factor for stage in _STAGES for name, factor in stage.items()}


@dataclass(frozen=True)
class DurationModel:
    """A multiplicative model: duration is distance times a pace scaled by distance, time and location factors.

    Log pace is the sum of one entry from ``effects`` per factor. Every factor has a fixed number of
    levels (locations use feature hashing), so the model has a few thousand parameters regardless of
    data size, unseen IDs need no special handling and scoring needs no join.
    """

    effects: Mapping[str, list[float]]

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Train on trips, which must have a pickup time and a positive distance and duration."""
        model = cls({})
        for stage in _STAGES:
            residual = log(col("trip_minutes") / col("distance")) - model.log_pace()
            level_cols = [factor.level().alias(name) for name, factor in stage.items()]
            residual_sums = trips.groupBy(*level_cols).agg(
                F.sum(residual).alias("unexplained"), count("*").alias("trips")
            )
            with cached(residual_sums):
                model = cls({**model.effects, **_fit_effects(residual_sums, stage)})
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> DurationModel:
        return cls(
            json.loads(spark.read.text(StoragePath(spark, path).literal).first().value)
        )

    def save(self, spark: SparkSession, path: PathLike) -> None:
        """Write the model as one line of JSON. Fails if the directory already exists."""
        spark.range(0, 1, 1, 1).select(lit(json.dumps(self.effects))).write.text(
            str(path)
        )

    def log_pace(self) -> Column:
        """Return the log of the predicted pace (minutes per mile) for the current row."""
        return sum(
            (
                _lookup_by_index(effects, FACTORS[name].level())
                for name, effects in self.effects.items()
            ),
            lit(0.0),
        )

    def predict(
        self, trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
    ) -> DataFrame:
        """Add ``predicted_minutes``, clamped to the duration range in ``limits``."""
        minutes = greatest(
            col("distance") * exp(self.log_pace()), lit(limits.min_minutes)
        )
        return trips.withColumn(
            "predicted_minutes", least(minutes, lit(limits.max_minutes))
        )


def _fit_effects(
    residual_sums: DataFrame, factors: Mapping[str, Factor]
) -> dict[str, list[float]]:
    """Fit each factor to the residuals of the previous ones. Collects one row per level to the driver."""
    effects, residual = {}, col("unexplained")
    for name, factor in factors.items():
        effect_by_level = dict(
            residual_sums.groupBy(name)
            .agg(F.sum(residual) / (F.sum("trips") + factor.half_trust))
            .collect()
        )
        effects[name] = [
            effect_by_level.get(level, 0.0) for level in range(factor.levels)
        ]
        residual -= col("trips") * _lookup_by_index(effects[name], col(name))
    return effects


def _lookup_by_index(values: list[float], index: Column) -> Column:
    """Return ``values[index]``. The list is sent as one JSON literal, which Spark constant-folds into an array."""
    return from_json(lit(json.dumps(values)), "array<double>")[index]
