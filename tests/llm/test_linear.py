"""The regression that is fitted on a bounded share of rows."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from freightbook.llm.linear import fit


def test_model_works_in_a_session_that_observed_rows(spark):
    counts = Observation()
    spark.range(3).observe(counts, F.count("*").alias("n")).collect()
    assert counts.get == {"n": 3}
    rows = spark.createDataFrame([(Vectors.dense(float(x)), float(x > 0)) for x in range(-5, 6)], ["features", "label"])
    assert all(r["prediction"] == r["label"] for r in fit(rows).transform(rows).collect() if abs(r["features"][0]) > 1)
