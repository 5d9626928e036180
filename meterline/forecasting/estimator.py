"""The pooled trend line as a Spark ML model that can be saved, loaded and applied to new data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from meterline.storage.paths import PathLike


@dataclass(frozen=True)
class TrendEstimator:
    """An unregularised linear model of volume on hour of day."""

    model: LinearRegressionModel

    @classmethod
    def fit(cls, hourly_means: DataFrame) -> TrendEstimator:
        """Train on the output of ``mean_by_hour``. With only one distinct hour, the model predicts the mean."""
        regression = LinearRegression(
            labelCol="mean_volume",
            weightCol="points",
            predictionCol="predicted",
            solver="normal",
            tol=1e-15,
        )
        return cls(regression.fit(_with_features(hourly_means)))

    @classmethod
    def load(cls, path: PathLike) -> TrendEstimator:
        return cls(LinearRegressionModel.load(str(path)))

    def save(self, path: PathLike) -> None:
        """Save the model. Fails if the directory already exists."""
        self.model.save(str(path))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the model's ``coefficient`` and ``intercept`` and its ``predicted`` volume at ``hour_of_day``."""
        return self.model.transform(_with_features(df)).select(
            *df.columns,
            lit(float(self.model.coefficients[0])).alias("coefficient"),
            lit(self.model.intercept).alias("intercept"),
            "predicted",
        )


def mean_by_hour(points: DataFrame) -> DataFrame:
    """Aggregate points into at most 24 weighted means, which give exactly the same least-squares fit."""
    return points.groupBy("hour_of_day").agg(
        avg("volume").alias("mean_volume"), count("*").alias("points")
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(array(col("hour_of_day").cast("double")))
    )
