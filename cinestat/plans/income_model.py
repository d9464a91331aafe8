"""Box-office income of movies that report none, estimated from the others."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from cinestat.functions import publish_year

MEASURES = ["cost", "popularity", "duration"]
FEATURES = [f"{prefix}_{name}" for name in MEASURES for prefix in ("log", "has")] + ["age", "has_year"]


def income_examples(movies: DataFrame) -> DataFrame:
    """One row per movie: its greatest income above 0 (NULL without one) and
    its features. A measure that is missing or 0 has a flag of its own."""
    greatest = lambda name: F.max(F.when(F.col(name) > 0, F.col(name))).alias(name)
    rows = movies.groupBy("movie_id").agg(greatest("income"), *map(greatest, MEASURES), F.max(publish_year("publish_date")).alias("year"))
    logs = [column for name in MEASURES for column in (
        F.coalesce(F.log(name), F.lit(0.0)).alias(f"log_{name}"), F.col(name).isNotNull().cast("double").alias(f"has_{name}"))]
    return rows.select("movie_id", "income", F.log("income").alias("log_income"), *logs,
                       F.coalesce((F.col("year") - 2000) / 10.0, F.lit(0.0)).alias("age"),
                       F.col("year").isNotNull().cast("double").alias("has_year"))


def fit_income_model(examples: DataFrame) -> PipelineModel:
    """A ridge regression of the logarithm of income: money is multiplied
    rather than added, so errors are counted as ratios."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_income", predictionCol="log_predicted", regParam=1e-4,
                         solver="normal")]).fit(examples)


def predict_income(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """movie_id, actual and predicted income."""
    return model.transform(examples).select("movie_id", F.col("income").alias("actual"), F.exp("log_predicted").alias("predicted"))
