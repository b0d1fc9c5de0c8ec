"""Cancellation risk: a logistic regression over carrier, route, month, weekday and hour.

Categorical inputs are hashed into a fixed-width sparse vector
(``FeatureHasher``), so no step collects the set of carriers, airports or
routes on the driver and the model size does not grow with the data.
MLlib's logistic regression computes its gradients with a tree aggregate
over the partitions. Records are split into training and held-out parts by
a hash of the record, so the split is the same on every run and every
partition count.
"""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import integer_of
from linework.session import cut_lineage
from linework.sources.flights import flight_line, flight_records
from linework.sources.tables import read_table

FEATURES = ("unique_carrier", "origin", "dest", "route", "month", "day_of_week", "hour")
# One record in five (by hash) is held out for evaluation.
HOLDOUT_BUCKETS = 5


def scheduled_flights(records: DataFrame) -> DataFrame:
    """Records with a known outcome and valid schedule fields, as model inputs."""
    month = integer_of("month")
    dow = integer_of("day_of_week")
    crs = integer_of("crs_dep_time")
    ok = F.col("cancelled").isin("0", "1") & month.between(1, 12) & dow.between(1, 7) & crs.between(0, 2400)
    line = flight_line()
    return records.filter(ok).select(
        line.alias("line"),
        F.coalesce("unique_carrier", F.lit("NA")).alias("unique_carrier"),
        F.coalesce("origin", F.lit("NA")).alias("origin"),
        F.coalesce("dest", F.lit("NA")).alias("dest"),
        F.concat_ws("-", F.coalesce("origin", F.lit("NA")), F.coalesce("dest", F.lit("NA"))).alias("route"),
        month.cast("string").alias("month"),
        dow.cast("string").alias("day_of_week"),
        (F.floor(crs / 100) % 24).cast("string").alias("hour"),
        (F.col("cancelled") == "1").cast("double").alias("label"),
        (F.abs(F.xxhash64(line)) % HOLDOUT_BUCKETS == 0).alias("held_out"),
    )


def train_cancellation_model(flights: DataFrame, reg_param: float = 0.01, max_iter: int = 300,
                             num_features: int = 1 << 18) -> PipelineModel:
    """Fit the pipeline on the training part of the scheduled flights.

    Flights alike in every feature and in their outcome are counted first. The
    fit weighs each combination by its flights, which has the same optimum.
    """
    train = cut_lineage(
        scheduled_flights(flight_records(flights)).filter(~F.col("held_out"))
        .groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("flights"))
    )
    hasher = FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=num_features,
                           categoricalCols=list(FEATURES))
    # Indicators are left unscaled: standardising would divide rare ones by a
    # tiny deviation and let single routes dominate the fit.
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="flights", regParam=reg_param,
                            maxIter=max_iter, standardization=False)
    model = Pipeline(stages=[hasher, lr]).fit(train)
    if model.stages[-1].summary.totalIterations >= max_iter:
        warnings.warn(f"the cancellation model has not converged after {max_iter} iterations", stacklevel=2)
    return model


def score_flights(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Each scheduled flight with its predicted chance of cancellation."""
    scored = model.transform(scheduled_flights(flight_records(flights)))
    return scored.select(
        *[c for c in FEATURES if c != "route"],
        F.col("label").cast("boolean").alias("cancelled"),
        "held_out",
        vector_to_array("probability").getItem(1).alias("p_cancel"),
        "line",
    )


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four fifths of the scheduled flights and score all of them."""
    flights = read_table(spark, data_dir, "flights")
    return score_flights(train_cancellation_model(flights), flights)
