"""The cancellation model is judged on records it did not see during training.

The larger tables are used: the held-out fifth of the smaller ones has too few
cancellations for a stable ranking score.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from linework.plans.models import cancellation_risk_model


def test_held_out_ranking_beats_chance_and_base_rate_is_kept(spark, data_root):
    scored = cancellation_risk_model(spark, str(data_root / "sf0.1")).cache()
    held = scored.filter("held_out")
    assert 0.1 < held.count() / scored.count() < 0.3
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
        held.select(F.col("p_cancel").alias("rawPrediction"), F.col("cancelled").cast("double").alias("label"))
    )
    assert auc > 0.6
    mean_p, rate = held.agg(F.avg("p_cancel"), F.avg(F.col("cancelled").cast("double"))).first()
    assert abs(mean_p - rate) < 0.02
    assert scored.filter((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).count() == 0
